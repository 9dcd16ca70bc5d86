"""From raw documents to training shards.

Each stage takes the documents that the one before kept, reads them from Parquet
and returns what it keeps itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_analytics.llm.common import read_table, stored
from fleet_analytics.llm.decontamination import drop_contaminated
from fleet_analytics.llm.mixing import draw_mix
from fleet_analytics.llm.near_duplicates import drop_near_duplicates
from fleet_analytics.llm.sharding import with_shard
from fleet_analytics.llm.toxicity import drop_toxic

SHARDS = 16


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact or near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose sources, languages and kinds of text follow their targets."""
    return draw_mix(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their training shard."""
    return with_shard(docs, [1.0] * SHARDS)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the stored result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
