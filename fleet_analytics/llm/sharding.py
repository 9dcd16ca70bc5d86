"""Sharding by rendezvous hashing.

Every record scores each shard with a hash of (key, shard) bent by the shard's
weight, and goes to the shard with the highest score.  Only the key, the shard
numbers and their weights decide, so a record never moves between old shards:
one more shard takes rows only into itself, about one in (shards + 1).

Everything is column arithmetic.  Numbering the rows of a shard needs no
shuffle of the records either: each input partition is sorted by shard, so a
shard's rows form one run per partition, and a row's slot is the rows before its
run plus its place in the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_analytics.llm.common import read_table, spare_name, stored

RESOLUTION = 1 << 52
PARTITION_BITS = 33  # monotonically_increasing_id() keeps the partition above these


def shard_score(key: Column, shard: int, weight: float) -> Column:
    """``-weight / ln(u)`` with ``u`` uniform in (0, 1) per (key, shard), and the shard."""
    if weight <= 0:
        raise ValueError("shard weights must be positive")
    u = (F.pmod(F.xxhash64(F.lit(shard), key), F.lit(RESOLUTION)) + F.lit(0.5)) / F.lit(float(RESOLUTION))
    return F.struct((F.lit(-float(weight)) / F.log(u)).alias("score"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that ``key`` belongs to.

    Rows with a null key share one shard; repeated keys stay together.
    """
    scores = [shard_score(key, i, w) for i, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_shard(records: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """``records`` with a ``shard`` column; an existing column of that name is replaced."""
    return records.withColumn("shard", shard_of(F.col(key), weights))


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``: gapless numbers from 0 within each ``shard``.

    A hot key or shard needs no special care: a run is never longer than an
    input partition.  Slots follow the order of the input files.  An empty
    table gives an empty result.
    """
    row, part, first, before = (spare_name(placed, n) for n in ("row", "part", "first", "before"))
    rows = stored(placed.sortWithinPartitions("shard").withColumn(row, F.monotonically_increasing_id()), "sharding")
    rows = rows.withColumn(part, F.shiftright(row, PARTITION_BITS))
    runs = rows.groupBy("shard", part).agg(F.min(row).alias(first), F.count(F.lit(1)).alias(before))
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    slot = (F.col(before) + F.col(row) - F.col(first)).alias("slot")
    return rows.join(runs, ["shard", part]).select(*placed.columns, slot)


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` equal shards by its ``doc_id``.

    ``size`` is the text's bytes plus one (a null text has none), ``text_crc32``
    its checksum (null counts as empty), and ``grown_shard`` where the document
    would be if there were one shard more.
    """
    docs = read_table(spark, folder, "documents")
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, [1.0] * shards).alias("shard"),
        shard_of(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
