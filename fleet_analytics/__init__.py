"""Analytics for a vehicle-hire business on Apache Spark.

The package loads the hire database (cars, customers, staff, branches and
the rental feed) into typed tables, reports on demand, revenue, availability
and overdue returns, recomputes derived fields in bulk, audits keys,
references and value ranges, and keeps rental tables current from a
streaming change feed.  Everything runs as Spark DataFrame plans.
"""

from fleet_analytics.sources.database import HireDatabase, open_database

__all__ = ["HireDatabase", "open_database"]
