"""Amounts beyond the target columns still count in the reports."""

from __future__ import annotations

from decimal import Decimal

from fleet_analytics.operators import reports as R
from tests.seed import T0, build

LARGE = Decimal("100000000.00")


def test_large_prices_count_and_stay(spark):
    cars = [(1, "Red", "Sedan", None, None, LARGE, None, None), (2, "Red", "Sedan", None, None, Decimal("0.01"), None, None)]
    db = build(spark, vehicle=cars)
    stats = R.vehicle_price_stats(db).first()
    assert (stats.vehicle_count, stats.avg_price, stats.min_price) == (2, Decimal("50000000.005000"), Decimal("0.01"))
    assert {r.vehicle_id: r.rounded_amount for r in R.rounded_prices(db).collect()} == {1: LARGE, 2: Decimal("0.01")}


def test_large_costs_count_in_the_average(spark):
    rental = lambda i, cost: (i, 201, 301, 101, "2024-01-01", "2024-01-02", cost, None, "Returned", T0)
    db = build(spark, rental_transaction=[rental(1, LARGE), rental(2, Decimal("2.00")), rental(3, None)])
    assert {r.avg_salary for r in R.rentals_with_avg_cost(db).collect()} == {Decimal("50000001.000000")}


def test_revenue_of_a_period_adds_up(spark):
    rental = lambda i, day, cost: (i, 201, 301, 101, day, None, cost, None, "Rented", T0)
    days = ["2024-01-01", "2024-01-31", "2024-02-01", "2024-02-30", "2023-12-31"]
    db = build(spark, rental_transaction=[rental(i, d, Decimal(10**i)) for i, d in enumerate(days)])
    period = lambda a, b: tuple(R.revenue_in_period(db, a, b).first())[2:]
    assert period("2024-01-01", "2024-01-31") == (2, Decimal("11.00"))
    assert period("2024-02-01", "2024-02-29") == (1, Decimal("100.00"))
    assert period("2024-01-01", "2024-02-29") == (3, Decimal("111.00"))
    assert period("2024-03-01", "2024-01-01") == (0, None)
