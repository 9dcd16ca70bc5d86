"""Rendezvous sharding: balance, few moves, gapless slots."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleet_analytics.llm.sharding import number_slots, shard_of, with_shard
from tests.llm.helpers import documents


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20000).select(shard_of(F.col("id"), [1.0] * 10).alias("old"), shard_of(F.col("id"), [1.0] * 11).alias("new"))
    counts = keys.groupBy("old", "new").count().collect()
    assert all(r.old == r.new or r.new == 10 for r in counts)
    moved = sum(r["count"] for r in counts if r.new == 10)
    assert abs(moved - 20000 / 11) < 200


def test_weights_set_the_shares(spark):
    shares = spark.range(20000).groupBy(shard_of(F.col("id"), [1.0, 3.0]).alias("s")).count().collect()
    assert abs({r.s: r["count"] for r in shares}[1] / 20000 - 0.75) < 0.02


def test_slots_are_gapless_with_null_and_hot_keys(spark):
    rows = [(i if i % 3 else None, f"t{i}") for i in range(300)]
    docs = documents(spark, rows).withColumn("slot_", F.lit(1)).withColumn("Row", F.lit(2)).repartition(5)
    found = number_slots(with_shard(docs, [1.0] * 4)).collect()
    assert len(found) == 300
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.doc_id is None}) == 1


def test_empty_table(spark):
    assert number_slots(with_shard(documents(spark, []), [1.0])).count() == 0
