"""Run a named query or job over a hire database folder.

    python -m fleet_analytics --list
    python -m fleet_analytics popular_vehicles /data/hire --show 20
    python -m fleet_analytics revenue_summary /data/hire --out /data/reports/revenue

``--out`` writes the result as Parquet to a new folder; ``--show`` prints the
first rows.  Jobs that write tables also need ``spark.checkpoint.dir`` set
to a folder the whole cluster shares.
"""

from __future__ import annotations

import argparse
import sys

from fleet_analytics.plans.catalog import named_queries


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleet_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="name of the query or job")
    parser.add_argument("folder", nargs="?", help="folder holding one Parquet dataset per raw table")
    parser.add_argument("--list", action="store_true", help="list the named queries and jobs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    args = parser.parse_args(argv)

    queries = named_queries()
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in queries or not args.folder:
        parser.error("give a known query name and a folder (see --list)")

    from fleet_analytics.session import build_session

    spark = build_session(f"fleet-analytics {args.query}")
    result = queries[args.query](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
