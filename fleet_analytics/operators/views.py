"""The standing reports published as named views.

Registering a view stores its logical plan under a name; a query over the
view is inlined by the analyzer, so filters on the view are pushed through it
like filters on any other plan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleet_analytics import schema as S
from fleet_analytics.operators import reports as R
from fleet_analytics.operators import search as Q
from fleet_analytics.sources.database import HireDatabase

VIEWS: dict[str, Callable[[HireDatabase], DataFrame]] = {
    "popular_vehicles": R.popular_vehicles,
    "available_vehicles": Q.available_vehicles,
    "overdue_rentals": Q.overdue_rentals,
    "revenue_summary": R.revenue_summary,
    "customer_rentals": Q.customer_rentals,
    "revenue_over_threshold": R.revenue_over_threshold,
    "search_employees": Q.search_employees,
    "search_vehicles": Q.search_vehicles,
    "available_sedans": Q.available_sedans,
}


# The database's established SQL names: its tables, and its views with their columns.
SQL_TABLES = {
    "Vehicle": "vehicle",
    "Address": "address",
    "Branch": "branch",
    "Employee": "employee",
    "Customer": "rental_customer",
    "Rental_transaction": "rental_transaction",
    "Vehicle_maintenance": "vehicle_maintenance",
    "Vehicle_availability": "vehicle_availability",
    "Card": "card",
    "Banking_information": "banking_information",
}
_CAR = ("vehicle_id", "vehicle_type", "vehicle_colour")
SQL_VIEWS = {
    "Popular_Vehicles": ("popular_vehicles", ("vehicle_type", "rental_count")),
    "Available_vehicles": ("available_vehicles", _CAR),
    "Overdue_Rentals": (
        "overdue_rentals",
        ("rental_id", "rental_end_date", "vehicle_type", "vehicle_colour", "customer_name", "customer_surname"),
    ),
    "Revenue_Summary": ("revenue_summary", ("total_revenue", "rental_date")),
    "Customer_Rentals": (
        "customer_rentals",
        ("rental_id", "rental_start_date", "rental_end_date", "vehicle_type", "vehicle_colour"),
    ),
    "Total_Revenue_Per_Day_over_R5000": ("revenue_over_threshold", ("rental_date", "total_revenue")),
    "Search_Employees": (
        "search_employees",
        ("employee_id", "employee_name", "employee_surname", "employee_phone", "employee_email"),
    ),
    "Search_Vehicles": ("search_vehicles", (*_CAR, "vehicle_availability")),
    "Available_sedans": ("available_sedans", (*_CAR, "vehicle_rental_price")),
}


def publish_sql_names(db: HireDatabase, as_of: str | None = None) -> DataFrame:
    """Publish every table and report under its established SQL name.

    Existing scripts then run as Spark SQL.  The names read the rentals that are current
    now; overdue ones are those past their end on ``as_of`` (by default today).  Text columns compare ignoring case and
    accents, and ``"double quotes"`` name columns, which is set for the whole
    session.  Returns one row per name: ``object_name``, ``object_kind``,
    ``column_names`` and ``row_count``.
    """
    db.spark.conf.set("spark.sql.ansi.enabled", "true")
    db.spark.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    db.materialize_current_rentals()
    views = VIEWS | {"overdue_rentals": lambda hire: Q.overdue_rentals(hire, as_of)}
    objects = [(name, "table", db.typed(table)) for name, table in SQL_TABLES.items()]
    objects += [(name, "view", views[view](db).select(*columns)) for name, (view, columns) in SQL_VIEWS.items()]
    listed = []
    for name, kind, rows in objects:
        text = {f.name: F.collate(f.name, "UNICODE_CI_AI") for f in rows.schema if isinstance(f.dataType, StringType)}
        rows.withColumns(text).createOrReplaceTempView(name)
        count = F.count(F.lit(1)).alias("row_count")
        about = [F.lit(v).alias(n) for n, v in (("object_name", name), ("object_kind", kind), ("column_names", ",".join(rows.columns)))]
        listed.append(rows.agg(count).select(*about, "row_count"))
    return reduce(DataFrame.unionAll, listed)


def register_tables(db: HireDatabase, prefix: str = "") -> list[str]:
    """Register the ten typed tables as temporary views for Spark SQL.

    ``rental_transaction`` is the typed current-rental table, with its
    generated duration.  Text compares in binary in Spark SQL; to compare
    ignoring case and accents, collate the column:
    ``WHERE collate(vehicle_type, 'UNICODE_CI_AI') = 'sedan'``, or
    ``contains(collate(employee_position, 'UNICODE_CI_AI'), 'manager')``.
    """
    names = []
    for table in S.DATABASE_TABLES:
        db.typed(table).createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    return names


def register_views(db: HireDatabase, prefix: str = "") -> list[str]:
    """Register every standing report as a temporary view; return the names."""
    names = []
    for name, build in VIEWS.items():
        build(db).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def query_view(db: HireDatabase, view: str, where: Column | None = None, prefix: str = "") -> DataFrame:
    """Publish the report ``view`` of this database and read it, optionally filtered.

    The view is registered again on every call, so a name never points at
    another database's plan.
    """
    VIEWS[view](db).createOrReplaceTempView(prefix + view)
    df = db.spark.table(prefix + view)
    return df if where is None else df.where(where)
