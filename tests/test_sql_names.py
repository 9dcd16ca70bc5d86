"""Existing SQL scripts over the established names."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fleet_analytics.operators.views import SQL_TABLES, SQL_VIEWS, publish_sql_names
from tests.seed import SEED, T0, build

CARS = [
    (1, "red", "SEDAN", None, None, Decimal("10.00"), None, None),
    (2, "Blue", "Sedan", None, None, Decimal("20.00"), None, None),
    (3, "Red", "Van", None, None, Decimal("30.00"), None, None),
]
STATES = [(i, i, "Good", "available") for i in (1, 2, 3)]


@pytest.fixture
def names(spark):
    keys = ("spark.sql.ansi.enabled", "spark.sql.ansi.doubleQuotedIdentifiers")
    before = {k: spark.conf.get(k) for k in keys}
    rental = lambda i, cost: (i, 201, 1, 101, "2024-01-01", "2024-01-02", cost, None, "Returned", T0)
    db = build(spark, vehicle=CARS, vehicle_availability=STATES, rental_transaction=[rental(1, Decimal("5.50")), rental(2, Decimal("6.00"))])
    yield {r.object_name: r for r in publish_sql_names(db).collect()}
    for key, value in before.items():
        spark.conf.set(key, value)


def test_every_name_is_listed_with_its_columns_and_rows(names):
    assert set(names) == set(SQL_TABLES) | set(SQL_VIEWS) and len(names) == 19
    assert names["Customer"].row_count == len(SEED["rental_customer"])
    assert names["Revenue_Summary"].column_names == "total_revenue,rental_date"
    assert names["Vehicle"].column_names.endswith("maintenance_id,vehicle_make")
    assert (names["Available_sedans"].object_kind, names["Available_sedans"].row_count) == ("view", 2)


def test_documented_queries_run_unchanged(spark, names):
    red = spark.sql("SELECT * FROM Available_sedans WHERE VEHICLE_COLOUR = 'Red'").collect()
    assert [r.vehicle_id for r in red] == [1]
    managers = spark.sql("SELECT * FROM Search_Employees").collect()
    assert len(managers) == names["Search_Employees"].row_count
    total = spark.sql('SELECT SUM(RENTAL_COST) AS "Total Money Made!" FROM Rental_transaction').first()
    assert total["Total Money Made!"] == Decimal("11.50")


def test_views_hold_the_rows_of_their_queries(spark, small_dir):
    from fleet_analytics.plans import reports, search

    keys = ("spark.sql.ansi.enabled", "spark.sql.ansi.doubleQuotedIdentifiers")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        listed = {r.object_name: r.row_count for r in search.publish_sql_names(spark, small_dir).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for name, (query, _) in SQL_VIEWS.items():
        run = getattr(search, query, None) or getattr(reports, query)
        assert listed[name] == run(spark, small_dir).count(), name
