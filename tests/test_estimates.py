"""Approximate estimates stay within their stated bounds of the exact values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleet_analytics.functions.text import regroup_spellings
from fleet_analytics.operators import estimates as E
from fleet_analytics.sources.database import open_database
from tests.conftest import data_root
from tests.seed import build


@pytest.fixture(scope="module")
def db(spark):
    return open_database(spark, os.path.join(data_root(), "sf0.01"))


def test_distinct_renters_within_five_percent(db):
    got = {r.vehicle_type: r.approx_customers for r in E.approx_distinct_renters_by_type(db).collect()}
    pairs = (
        db.current_rentals()
        .join(db.raw("vehicle").select("vehicle_id", "vehicle_type"), "vehicle_id")
        .groupBy("vehicle_type")
        .agg(F.collect_set("customer_id").alias("ids"))
    )
    exact = regroup_spellings(pairs, "vehicle_type", F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"))
    exact = {r.vehicle_type: len(r.ids) for r in exact.collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_cost_quantiles_within_rank_tolerance(db):
    costs = sorted(r.rental_cost for r in db.current_rentals().where(F.col("rental_cost").isNotNull()).collect())
    n = len(costs)
    rows = E.rental_cost_quantiles(db).collect()
    assert [r.p for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        positions = [i for i, c in enumerate(costs) if c == r.cost]
        assert positions, r
        assert min(abs(i + 1 - r.p * n) for i in positions) <= 0.01 * n + 1


def test_cost_quantiles_without_costs(spark, db):
    empty = db.replace(rental_transaction=db.raw("rental_transaction").withColumn("rental_cost", F.lit(None)))
    rows = E.rental_cost_quantiles(empty).collect()
    assert [(r.p, r.cost) for r in rows] == [(0.5, None), (0.9, None), (0.99, None)]


def test_heavy_renters_bounds(db):
    counts = {
        r.customer_id: r["count"]
        for r in db.current_rentals().where(F.col("customer_id").isNotNull()).groupBy("customer_id").count().collect()
    }
    n = sum(counts.values())
    got = {r.customer_id: r.approx_rentals for r in E.heavy_renters(db).collect()}
    for c, k in counts.items():
        if k > n / 100:
            assert c in got
    for c, k in got.items():
        assert counts[c] >= n / 1000
        assert abs(k - counts[c]) <= n / 1000


def test_every_heavy_renter_is_reported(spark):
    rentals = spark.range(2000).select(
        F.col("id").alias("rental_id"), (F.when(F.col("id") < 1000, F.col("id") % 20).otherwise(F.col("id"))).alias("customer_id")
    )
    light = E.heavy_renters(build(spark).replace(rental_transaction=rentals), min_share=0.01)
    assert {(r.customer_id, r.approx_rentals) for r in light.collect()} == {(i, 50) for i in range(20)}
