"""A Spark session configured for the hire analytics jobs.

The settings are the ones the plans rely on:

* adaptive execution re-plans joins and shuffles from runtime sizes: small
  join sides are broadcast only when their measured size is under the
  broadcast threshold, skewed shuffle partitions (one customer holding a
  large share of the rentals) are split, and small partitions coalesced;
* the session time zone is UTC, so timestamps and dates never shift;
* the checkpoint folder must be shared by the whole cluster: jobs write
  their output and cut lineage there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split hot keys also where a later step then has to shuffle again.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app: str = "fleet-analytics", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the library's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark
