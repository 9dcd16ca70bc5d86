"""Pieces that the corpus operators share: reading, storing steps, spare names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_analytics.sources.store import new_job_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder (one Parquet dataset per table)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts lineage: a lost executor replays from the stored files, and
    values such as generated row numbers stay as they were first written.
    """
    path = new_job_folder(df.sparkSession, f"llm/{name}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't use yet, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name
