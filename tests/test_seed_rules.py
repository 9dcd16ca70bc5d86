"""Business rules, audits and deletes on the seed database and edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fleet_analytics.operators import bookings as B
from fleet_analytics.operators import deletes as X
from tests.seed import SEED, build


def by_key(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_delete_restrict(spark):
    db = build(spark)
    request = spark.createDataFrame([(301,), (302,)], "vehicle_id long")
    tables, blocked = X.delete_restrict(db, "vehicle", request)
    assert {(r.vehicle_id, r.blocking_table, r.blocking_rows) for r in blocked.collect()} == {
        (301, "vehicle_availability", 1),
        (301, "vehicle_maintenance", 1),
        (302, "vehicle_availability", 1),
    }
    assert tables["vehicle"].count() == 3
    with pytest.raises(ValueError):
        X.delete_set_null(db, "vehicle", request)


def test_delete_restrict_clears_rentals_of_deleted_cars(spark):
    availability = [r for r in SEED["vehicle_availability"] if r[1] != 302]
    db = build(spark, vehicle_availability=availability)
    tables, blocked = X.delete_restrict(db, "vehicle", spark.createDataFrame([(302,)], "vehicle_id long"))
    assert blocked.count() == 0
    assert sorted(r.vehicle_id for r in tables["vehicle"].collect()) == [301, 303]
    cars = {r.rental_id: r.vehicle_id for r in tables["rental_transaction"].collect()}
    assert cars == {501: 301, 502: None, 503: 303}


def test_defaults_only_fill_omitted_columns(spark):
    omitted = spark.createDataFrame([(1,)], "rental_id long")
    filled = B.apply_defaults(omitted).first()
    assert (filled.late_fee_rate, filled.rental_status) == (Decimal("100.00"), "Rented")
    explicit = spark.createDataFrame([(1, None, None)], "rental_id long, late_fee_rate decimal(5,2), rental_status string")
    kept = B.apply_defaults(explicit).first()
    assert (kept.late_fee_rate, kept.rental_status) == (None, None)
