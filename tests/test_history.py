"""Version history, restoring the table as of a moment, and restated revenue."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleet_analytics.operators import history as H
from fleet_analytics.operators import reports as R
from fleet_analytics.plans.history import write_history
from fleet_analytics.sources.database import open_database
from fleet_analytics.sources.store import TableStore, new_job_folder
from tests.helpers import multiset, rows_of
from tests.seed import build, frame

UTC = dt.timezone.utc


def version(rid, day, start="2024-05-03", cost="1.00", status="Rented"):
    return (rid, 201, 301, 101, start, "2024-05-09", None if cost is None else Decimal(cost), None, status, day)


def at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def test_periods_follow_each_other_and_repeats_count_once(spark):
    rows = [version(1, at(5, 9), status="Returned"), version(1, at(5, 1)), version(1, at(5, 1)), version(2, at(5, 2))]
    got = {(r.rental_id, r.version_no): (r.valid_from, r.valid_to, r.rental_status) for r in H.version_history(frame(spark, "rental_transaction", rows)).collect()}
    naive = lambda m, d: at(m, d).replace(tzinfo=None)
    assert {k: (v[0].astimezone(UTC).replace(tzinfo=None), v[1] and v[1].astimezone(UTC).replace(tzinfo=None), v[2]) for k, v in got.items()} == {
        (1, 1): (naive(5, 1), naive(5, 9), "Rented"),
        (1, 2): (naive(5, 9), None, "Returned"),
        (2, 1): (naive(5, 2), None, "Rented"),
    }


@pytest.fixture(scope="module")
def feed(spark):
    return open_database(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).raw("rental_transaction")


def test_deliveries_may_be_shuffled_and_repeated(spark, feed):
    once = multiset(rows_of(H.version_history(feed)))
    again = feed.unionByName(feed.sample(0.5, seed=1)).orderBy(F.rand(2))
    assert multiset(rows_of(H.version_history(again))) == once


def test_a_history_can_be_extended_by_late_deliveries(spark, feed):
    late = feed.where("rental_id % 3 = 0 AND day(recorded_at) % 2 = 0")
    early = feed.join(late.select("rental_id", "recorded_at"), ["rental_id", "recorded_at"], "left_anti")
    extended = H.extend_history(H.version_history(early), late.unionByName(late))
    assert multiset(rows_of(extended)) == multiset(rows_of(H.version_history(feed)))


def test_the_table_is_restored_as_of_any_moment(spark, feed, small_dir):
    store = TableStore(spark, new_job_folder(spark, "test_history"))
    history = write_history(open_database(spark, small_dir), store)
    for moment in (dt.datetime(2017, 1, 1, tzinfo=UTC), dt.datetime(2021, 6, 1, 12, tzinfo=UTC), dt.datetime(2030, 1, 1, tzinfo=UTC)):
        seen = feed.where(F.col("recorded_at") <= F.lit(moment))
        then = open_database(spark, small_dir).replace(rental_transaction=seen).current_rentals()
        restored = H.rentals_as_of(history, moment)
        assert restored.columns == feed.columns
        assert multiset(rows_of(restored)) == multiset(rows_of(then))
    newest = history.where("valid_to IS NULL")
    assert newest.count() == feed.select("rental_id").distinct().count()


def test_restored_rentals_serve_as_a_database(spark):
    rows = [version(1, at(5, 1), cost="5.00"), version(1, at(6, 1), cost="8.00")]
    history = H.version_history(frame(spark, "rental_transaction", rows))
    db = build(spark, rental_transaction=rows)
    then = db.replace(rental_transaction=H.rentals_as_of(history, at(5, 15)))
    assert R.total_revenue(then).first()[0] == Decimal("5.00")
    assert R.total_revenue(db).first()[0] == Decimal("8.00")


def test_restoring_filters_the_stored_file(spark, small_dir):
    store = TableStore(spark, new_job_folder(spark, "test_history"))
    then = H.rentals_as_of(write_history(open_database(spark, small_dir), store), at(5, 1))
    pushed = then._jdf.queryExecution().executedPlan().toString().split("PushedFilters", 1)[1].split("ReadSchema")[0]
    assert "valid_to" in pushed and "valid_from" in pushed


def test_restatements_compare_the_close_with_now(spark):
    rows = [
        version(1, at(5, 3), cost="10.00"), version(1, at(5, 31, 23), cost="12.00"), version(1, at(6, 1), cost="15.00"),
        version(2, at(6, 2), cost="7.00"),  # reported late
        version(3, at(5, 4), cost=None), version(3, at(6, 4), start="2024-06-04", cost="3.00"),  # moved to June
        version(4, at(5, 4), start="2024-02-30", cost="99.00"),
    ]
    history = H.version_history(frame(spark, "rental_transaction", rows + rows[:2]))
    got = {r.month.isoformat(): tuple(r)[1:] for r in H.revenue_restatements(history).collect()}
    D = Decimal
    assert got == {
        "2024-05-01": (2, D("12.00"), 2, D("22.00"), D("10.00")),
        "2024-06-01": (1, D("3.00"), 1, D("3.00"), D("0.00")),
    }
