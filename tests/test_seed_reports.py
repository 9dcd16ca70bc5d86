"""Fleet, staff and revenue reports on the seed database, with hand-derived results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleet_analytics.operators import reports as R
from tests.seed import SEED, build

D0 = Decimal("0.00")


def test_fleet_status_report(spark):
    got = {r.vehicle_id: tuple(r)[1:] for r in R.fleet_status_report(build(spark)).collect()}
    assert got == {
        301: ("Sedan", "Good", "Available", 1, dt.date(2024, 5, 1), 1),
        302: ("Compact", "Excellent", "Available", 0, None, 1),
        303: ("SUV", "Fair", "Not available", 1, dt.date(2024, 5, 5), 1),
    }


def test_branch_staff_roster(spark):
    got = {r.branch_id: tuple(r)[1:] for r in R.branch_staff_roster(build(spark)).collect()}
    assert got == {
        1: ("Johannesburg Branch", "John", "Doe", "Johannesburg", 0),
        2: ("Cape Town Branch", "Jane", "Smith", "Cape Town", 0),
        3: ("Durban Branch", "Michael", "Johnson", "Durban", 0),
    }
    staff = [row[:6] + (1,) for row in SEED["employee"]]
    got = {r.branch_id: r.staff_count for r in R.branch_staff_roster(build(spark, employee=staff)).collect()}
    assert got == {1: 3, 2: 0, 3: 0}


def test_vehicle_service_history_counts_resends_once(spark):
    maintenance = SEED["vehicle_maintenance"] + [SEED["vehicle_maintenance"][0], (603, 999, "Windscreen", None, None)]
    got = {r.maintenance_id: tuple(r)[1:] for r in R.vehicle_service_history(build(spark, vehicle_maintenance=maintenance)).collect()}
    assert got == {
        601: (301, "Sedan", "Oil change", dt.date(2024, 5, 1), "Michael", "Johnson"),
        602: (303, "SUV", "Tire rotation", dt.date(2024, 5, 5), "Michael", "Johnson"),
        603: (999, None, "Windscreen", None, None, None),
    }


def test_agent_customer_and_status_totals(spark):
    db = build(spark)
    agents = {r.agent_id: tuple(r)[1:] for r in R.agent_rental_counts(db).collect()}
    assert agents == {101: ("John", "Doe", 1, D0), 102: ("Jane", "Smith", 1, D0), 103: ("Michael", "Johnson", 1, D0)}
    assert [r.customer_id for r in R.revenue_per_customer(db).collect()] == [201, 202, 203]
    assert {r.rental_status: r.rental_count for r in R.rentals_by_status(db).collect()} == {"Returned": 2, "Not returned": 1}
    assert R.vehicles_never_rented(db).count() == 0
    more_cars = SEED["vehicle"] + [(304, "Grey", "Van", None, None, Decimal("90.00"), None, None)]
    assert [tuple(r) for r in R.vehicles_never_rented(build(spark, vehicle=more_cars)).collect()] == [(304, "Van")]


def test_monthly_and_branch_revenue(spark):
    db = build(spark)
    assert [tuple(r) for r in R.monthly_revenue(db).collect()] == [(dt.date(2024, 5, 1), 3, D0)]
    assert [tuple(r) for r in R.branch_revenue(db).collect()] == [(None, None, 3, D0)]
    staff = [row[:6] + (2,) for row in SEED["employee"]]
    assert [tuple(r) for r in R.branch_revenue(build(spark, employee=staff)).collect()] == [(2, "Cape Town Branch", 3, D0)]
