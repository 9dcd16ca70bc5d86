"""Joins split a hot key when the lookup is too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleet_analytics.operators import search as Q
from tests.seed import build, frame, T0

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@pytest.fixture
def no_broadcasts(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_overdue_rentals_of_a_hot_customer_are_split(spark, no_broadcasts):
    db = build(spark)
    ids = spark.range(0, 60000, numPartitions=8)
    who = F.when(F.col("id") % 2 == 0, 201).otherwise(F.col("id") + 1000)
    rentals = ids.select(
        F.col("id").alias("rental_id"), who.alias("customer_id"), (F.col("id") % 3 + 301).alias("vehicle_id"),
        F.lit("2024-01-01").alias("rental_start_date"), F.lit("2024-01-02").alias("rental_end_date"),
        F.lit("Rented").alias("rental_status"), F.lit(T0).alias("recorded_at"),
    )
    customers = ids.select((F.col("id") + 1000).alias("customer_id"), F.lit("A").alias("customer_name"), F.lit("B").alias("customer_surname"))
    known = frame(spark, "rental_customer", [(201, "C", "D", None, None, None, None, None, None)])
    customers = customers.unionByName(known.select(*customers.columns))
    late = Q.overdue_rentals(db.replace(rental_transaction=rentals, rental_customer=customers), as_of="2024-06-01")
    assert len(late.collect()) == 60000
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
