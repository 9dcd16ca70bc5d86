"""DataFrame operators of the hire database: searches, reports, rules and audits."""
