"""Searches and reports on the seed database and on hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleet_analytics.operators import reports as R
from fleet_analytics.operators import search as Q
from tests.seed import AS_OF, SEED, T0, D, build


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_searches_on_seed(spark):
    db = build(spark)
    assert ids(Q.search_employees(db), "employee_id") == [101]
    assert sorted((r.customer_name, r.customer_surname) for r in Q.search_customers(db).collect()) == [
        ("Alice", "Brown"),
        ("David", "Wilson"),
    ]
    assert ids(Q.available_vehicles(db), "vehicle_id") == [301, 302]
    assert ids(Q.overdue_rentals(db, AS_OF), "rental_id") == [501, 502, 503]
    assert ids(Q.overdue_rentals(db, AS_OF, open_only=True), "rental_id") == [503]
    assert ids(Q.customer_rentals(db), "rental_id") == [501, 502, 503]
    assert ids(Q.customer_rentals(db, 202), "rental_id") == [502]
    assert [tuple(r) for r in Q.search_vehicles(db).collect()] == [(301, "Sedan", "Red", "Available")]
    assert [tuple(r) for r in Q.available_sedans(db).collect()] == [(301, "Sedan", "Red", Decimal("350.00"))]
    assert [r.employee_surname for r in Q.employees_by_surname(db).collect()] == ["Doe", "Johnson", "Smith"]
    assert [r.vehicle_id for r in Q.vehicle_preview(db).collect()] == [301, 302]
    assert Q.vehicle_preview(db).columns == [
        "vehicle_id", "vehicle_colour", "vehicle_type", "availabilty_id",
        "vehicle_mileage", "vehicle_rental_price", "maintenance_id",
    ]


def test_reports_on_seed(spark):
    db = build(spark)
    assert sorted(tuple(r) for r in R.popular_vehicles(db).collect()) == [("Compact", 1), ("SUV", 1), ("Sedan", 1)]
    days = {r.rental_date.isoformat(): r.total_revenue for r in R.revenue_summary(db).collect()}
    assert days == {"2024-05-01": Decimal("0.00"), "2024-05-05": Decimal("0.00"), "2024-05-10": Decimal("0.00")}
    assert R.revenue_over_threshold(db).count() == 0
    assert tuple(R.vehicle_price_stats(db).first()) == (
        3, Decimal("250.000000"), Decimal("350.00"), Decimal("150.00"),
    )
    assert R.total_revenue(db).first()[0] == Decimal("0.00")
    assert {r.avg_salary for r in R.rentals_with_avg_cost(db).collect()} == {Decimal("0.000000")}
    assert [tuple(r) for r in R.vehicle_type_length(db).collect()] == [(301, "Sedan", 5)]
    assert sorted(r.rounded_amount for r in R.rounded_prices(db).collect()) == [
        Decimal("150.00"), Decimal("250.00"), Decimal("350.00"),
    ]
    assert R.rentals_in_year(db, 2019).count() == 0
    assert R.rentals_in_year(db, 2024).count() == 3


def test_substring_and_whole_value_type_matches(spark):
    # A blue 'Luxury SEDAN' that is available, and a red car with no state row.
    vehicles = SEED["vehicle"] + [
        (304, "Blue", "Luxury SEDAN", None, D("1.00"), D("500.00"), None, None),
        (305, "red", "Van", None, D("1.00"), D("90.00"), None, None),
    ]
    availability = SEED["vehicle_availability"] + [(404, 304, "Good", "available")]
    db = build(spark, vehicle=vehicles, vehicle_availability=availability)
    found = ids(Q.search_vehicles(db), "vehicle_id")
    assert 304 in found and 305 not in found
    assert ids(Q.available_sedans(db), "vehicle_id") == [301]
    assert 305 not in ids(Q.available_vehicles(db), "vehicle_id")


def test_spellings_group_and_label_by_smallest(spark):
    vehicles = [
        (1, "Red", "sedan", None, None, D("1.00"), None, None),
        (2, "Red", "Sedan", None, None, D("1.00"), None, None),
        (3, "Red", "Sedan ", None, None, D("1.00"), None, None),
        (4, "Red", "Coupé", None, None, D("1.00"), None, None),
        (5, "Red", "Coupe", None, None, D("1.00"), None, None),
        (6, "Red", None, None, None, D("1.00"), None, None),
    ]
    rentals = [
        (10 + i, None, v, None, "2024-01-01", "2024-01-02", D("1.00"), None, "Rented", T0)
        for i, v in enumerate([1, 2, 3, 4, 5, 6, 6, 99, None])
    ]
    db = build(spark, vehicle=vehicles, rental_transaction=rentals)
    got = {r.vehicle_type: r.rental_count for r in R.popular_vehicles(db).collect()}
    assert got == {"Sedan": 2, "Sedan ": 1, "Coupe": 2, None: 2}
    rows = R.popular_vehicles(db).collect()
    assert [r.rental_count for r in rows] == sorted([r.rental_count for r in rows], reverse=True)


def test_customer_prefix_and_surname_search(spark):
    customers = [
        (1, "adam", "Brown", None, None, None, "1990-01-01", None, None),
        (2, "Zoe", "Brown", None, None, None, "1990-01-01", None, None),
        (3, "Zoe", "Wilson", None, None, None, "1990-01-01", None, None),
        (4, None, "brown", None, None, None, "1990-01-01", None, None),
        (5, "Ana", None, None, None, None, "1990-01-01", None, None),
    ]
    db = build(spark, rental_customer=customers)
    assert ids(Q.search_customers(db), "customer_id") == [1, 3]


def test_surname_order_nulls_first_case_insensitive(spark):
    staff = [
        (1, "A", "Smith", None, None, None, None),
        (2, "B", "doe", None, None, None, None),
        (3, "C", None, None, None, None, None),
        (4, "D", "Doe", None, None, None, None),
    ]
    db = build(spark, employee=staff)
    assert [r.employee_id for r in Q.employees_by_surname(db).collect()] == [3, 2, 4, 1]


def test_overdue_boundaries_and_missing_customer(spark):
    rentals = [
        (1, 201, 301, None, "2024-05-01", "2024-06-01", D("10.00"), None, "Rented", T0),
        (2, 201, 301, None, "2024-05-01", None, D("10.00"), None, "Rented", T0),
        (3, None, 301, None, "2024-05-01", "2024-05-02", D("10.00"), None, "Rented", T0),
        (4, 201, 301, None, "2024-05-01", "2024-05-31", D("10.00"), None, "Rented", T0),
        (5, 201, 301, None, "2024-05-01", "2024-05-31", D("10.00"), None, "returned", T0),
        (6, 201, 301, None, "2024-05-01", "2024-05-31", D("10.00"), None, None, T0),
    ]
    db = build(spark, rental_transaction=rentals)
    assert ids(Q.overdue_rentals(db, AS_OF), "rental_id") == [4, 5, 6]
    assert ids(Q.overdue_rentals(db, AS_OF, open_only=True), "rental_id") == [4, 6]
    assert 3 not in ids(Q.customer_rentals(db), "rental_id")
    assert {r.rental_count for r in R.popular_vehicles(db).collect()} == {6}
    assert R.revenue_summary(db).first().total_revenue == Decimal("60.00")


def test_revenue_threshold_is_strict(spark):
    rentals = [
        (1, None, None, None, "2024-01-01", None, D("5000.00"), None, None, T0),
        (2, None, None, None, "2024-01-02", None, D("4000.00"), None, None, T0),
        (3, None, None, None, "2024-01-02", None, D("1000.01"), None, None, T0),
        (4, None, None, None, "2024-01-03", None, None, None, None, T0),
    ]
    db = build(spark, rental_transaction=rentals)
    assert [(r.rental_date.isoformat(), r.total_revenue) for r in R.revenue_over_threshold(db).collect()] == [
        ("2024-01-02", Decimal("5000.01"))
    ]
    days = {r.rental_date.isoformat(): r.total_revenue for r in R.revenue_summary(db).collect()}
    assert days["2024-01-03"] is None


def test_price_stats_on_empty_fleet(spark):
    db = build(spark, vehicle=[])
    assert tuple(R.vehicle_price_stats(db).first()) == (0, None, None, None)


def test_rounding_halves_away_from_zero(spark):
    vehicles = [
        (1, None, None, None, None, D("2.25"), None, None),
        (2, None, None, None, None, D("-2.25"), None, None),
        (3, None, None, None, None, None, None, None),
    ]
    db = build(spark, vehicle=vehicles)
    got = {r.vehicle_id: r.rounded_amount for r in R.rounded_prices(db, 1).collect()}
    assert got == {1: Decimal("2.3"), 2: Decimal("-2.3"), 3: None}


def test_current_version_wins_and_resends_count_once(spark):
    later = T0 + dt.timedelta(days=3)
    rentals = [
        (1, 201, 301, None, "2024-05-01", "2024-05-02", D("1.00"), None, "Rented", T0),
        (1, 201, 302, None, "2024-05-03", "2024-05-04", D("7.00"), None, "Returned", later),
        (1, 201, 302, None, "2024-05-03", "2024-05-04", D("7.00"), None, "Returned", later),
        (2, 202, 301, None, "2024-05-01", "2024-05-02", D("2.00"), None, "Rented", T0),
    ]
    db = build(spark, rental_transaction=rentals)
    assert R.total_revenue(db).first()[0] == Decimal("9.00")
    assert {r.vehicle_id: r.rental_count for r in R.rentals_per_vehicle(db).collect()} == {301: 1, 302: 1}


def test_rental_duration_signs(spark):
    rentals = [
        (1, None, None, None, "2024-05-01", "2024-05-01", None, None, None, T0),
        (2, None, None, None, "2024-05-03", "2024-05-01", None, None, None, T0),
        (3, None, None, None, "2024-05-01", "2024-02-30", None, None, None, T0),
        (4, None, None, None, "2024-05-01", "2024-05-11", None, None, None, T0),
    ]
    db = build(spark, rental_transaction=rentals)
    got = {r.rental_id: r.rental_duration_in_days for r in R.rental_duration(db).collect()}
    assert got == {1: 0, 2: -2, 3: None, 4: 10}


def test_expired_cards(spark):
    # Made-up card numbers for the test.
    cards = [("1111", "2024-05-31"), ("2222", "2024-06-01"), ("3333", None), ("4444", "2024-02-30")]
    banking = [
        (1, "B", "1111", "1", "S"),
        (2, "B", "2222", "2", "S"),
        (3, "B", "3333", "3", "S"),
        (4, "B", "4444", "4", "S"),
        (5, "B", "9999", "5", "S"),
    ]
    db = build(spark, card=cards, banking_information=banking)
    assert ids(R.expired_cards(db, AS_OF), "customer_id") == [1]


def test_repeated_rows_in_lookup_tables(spark):
    # Car 301 has two availability rows; customer 201 is delivered twice.
    availability = SEED["vehicle_availability"] + [(405, 301, "Good", "AVAILABLE")]
    customers = SEED["rental_customer"] + [
        (201, "Alicia", "Brown", None, None, None, "1980-05-15", None, None),
    ]
    db = build(spark, vehicle_availability=availability, rental_customer=customers)
    assert [r.vehicle_id for r in Q.search_vehicles(db).collect()] == [301, 301]
    assert ids(Q.available_vehicles(db), "vehicle_id") == [301, 302]
    assert ids(Q.customer_rentals(db), "rental_id") == [501, 502, 503]
    names = {r.rental_id: r.customer_name for r in Q.overdue_rentals(db, AS_OF).collect()}
    assert names[501] == "Alice"
    assert sorted(r.customer_id for r in Q.search_customers(db).collect()) == [201, 201, 202]
