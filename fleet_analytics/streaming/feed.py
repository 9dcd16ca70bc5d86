"""Structured Streaming jobs over the rental change feed.

The feed arrives as Parquet files.  Every job reads it with the declared
schema, keeps its progress in a checkpoint folder, and
appends each micro-batch to its own ``batch_id=<n>`` folder followed by a
commit marker.  Readers use one committed attempt per batch, so a batch
replayed after a failure is neither lost nor counted twice, and no output
is ever overwritten.

Readers fold the batch folders into the current picture, the newest version per
rental, so the tables stay correct whatever the
arrival order, re-sends or lateness of the feed rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_analytics import schema as S
from fleet_analytics.functions.dates import as_of_date, iso_date
from fleet_analytics.functions.text import same_text
from fleet_analytics.operators.search import one_row_per_customer
from fleet_analytics.operators.versions import latest_rows
from fleet_analytics.sources.current_table import merge_into_current_table, read_current_table
from fleet_analytics.sources.database import HireDatabase
from fleet_analytics.sources.store import TableStore


def one_file_glob(path: str) -> str:
    """A glob that matches exactly the file ``path``.

    A file stream source watches a folder or a glob; this names a single
    Parquet file as a one-file glob.
    """
    folder, name = os.path.split(path.rstrip("/"))
    return f"{folder}/[{name[0]}]{name[1:]}"


# Files per micro-batch: a large backlog is drained in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The rental feed as a stream, read with its declared schema."""
    reader = spark.readStream.schema(S.raw_schema("rental_transaction"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _batch_writer(target: str, prepare=None):
    """A foreachBatch sink that appends each micro-batch and then commits it.

    Every attempt at a batch appends its rows under ``batch_id=<n>``, tagged
    with a fresh attempt id, and only then writes a commit marker naming
    that attempt.  A batch replayed after a failure is recomputed from the
    same offsets and state, so any committed attempt holds the same rows;
    readers keep one of them.  Nothing is overwritten or deleted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if prepare is None else prepare(batch)
        attempt = uuid.uuid4().hex
        out.withColumn("_attempt", F.lit(attempt)).write.mode("append").parquet(f"{target}/batch_id={batch_id}")
        marker = batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{target}/_commits/{batch_id}-{attempt}")

    return write


def read_committed(spark: SparkSession, target: str, after_batch: int = -1) -> DataFrame:
    """The rows of a stream's output, one committed attempt per micro-batch.

    Only batches after ``after_batch`` are read.
    """
    commits = (
        spark.read.schema("batch_id long, attempt string")
        .json(f"{target}/_commits/*")
        .where(F.col("batch_id") > after_batch)
        .groupBy("batch_id")
        .agg(F.min("attempt").alias("_attempt"))
    )
    rows = spark.read.parquet(target).where(F.col("batch_id") > after_batch)
    return rows.join(commits, ["batch_id", "_attempt"], "left_semi").drop("_attempt")


def newest_versions(batch: DataFrame) -> DataFrame:
    """For every rental of a micro-batch, its newest version in that batch.

    Nothing is remembered between batches: readers pick the newest version over
    all of them, so neither arrival order nor the clock matters, and the stream
    has no state that grows with the rentals.
    """
    return latest_rows(batch, "rental_id", "recorded_at")


def _keep(stream: DataFrame, table: str, checkpoint: str, once: bool, prepare) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(_batch_writer(table, prepare)).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def keep_current_rentals(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain the current-rental table from the feed stream."""
    return _keep(stream, table, checkpoint, once, newest_versions)


def read_current_rentals(spark: SparkSession, table: str, after_batch: int = -1) -> DataFrame:
    """The newest version per rental over all batches, or over those after ``after_batch``."""
    rows = read_committed(spark, table, after_batch)
    return latest_rows(rows, "rental_id", "recorded_at").select(*[f.name for f in S.raw_schema("rental_transaction")])


def keep_daily_revenue(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain what the daily revenue report needs of each rental."""

    def day_and_cost(batch: DataFrame) -> DataFrame:
        day = iso_date("rental_start_date").alias("rental_date")
        return newest_versions(batch).select("rental_id", "recorded_at", day, "rental_cost")

    return _keep(stream, table, checkpoint, once, day_and_cost)


def read_daily_revenue(spark: SparkSession, table: str) -> DataFrame:
    """Daily revenue over current rentals.

    A newer version replaces the older one, also when it moves the rental to
    another day.  A day whose current rentals all lack a cost has a NULL total.
    """
    current = latest_rows(read_committed(spark, table), "rental_id", "recorded_at")
    return current.groupBy("rental_date").agg(F.sum("rental_cost").cast("decimal(20,2)").alias("total_revenue"))


def publish_daily_revenue(spark: SparkSession, table: str, store: TableStore) -> DataFrame:
    """Write the report as a new version of ``daily_revenue``, for readers without this library."""
    version = store.save({"daily_revenue": read_daily_revenue(spark, table)})
    return store.read_version(version, "daily_revenue")


# Overdue alerts -------------------------------------------------------------

ALERT_COLUMNS = ("rental_id", "rental_end_date", "vehicle_type", "vehicle_colour", "customer_name", "customer_surname")


def alert_states(db: HireDatabase, as_of: str | None = None):
    """The per-batch step that decides each touched rental's alert state.

    The customer lookup (one name per customer id) is computed once, before
    the stream starts, and checkpointed to the shared folder.  In each
    micro-batch the car and customer tables are first cut down to the keys
    the batch names, with semi joins whose small batch side can be
    broadcast, so a batch never shuffles the whole static tables.
    """
    cars = db.raw("vehicle").select("vehicle_id", "vehicle_type", "vehicle_colour", F.lit(True).alias("_car"))
    customers = one_row_per_customer(db).withColumn("_customer", F.lit(True)).checkpoint()

    def decide(batch: DataFrame) -> DataFrame:
        rows = batch.select(
            "rental_id",
            "recorded_at",
            "vehicle_id",
            "customer_id",
            "rental_status",
            iso_date("rental_end_date").alias("rental_end_date"),
        )
        named_cars = cars.join(rows.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
        named_customers = customers.join(rows.select("customer_id").distinct(), "customer_id", "left_semi")
        joined = rows.join(named_cars, "vehicle_id", "left").join(named_customers, "customer_id", "left")
        overdue = (
            (F.col("rental_end_date") < as_of_date(as_of))
            & ~F.coalesce(same_text("rental_status", "Returned"), F.lit(False))
            & F.col("_car").isNotNull()
            & F.col("_customer").isNotNull()
        )
        return joined.select(
            "rental_id", "recorded_at", F.coalesce(overdue, F.lit(False)).alias("alert"), *ALERT_COLUMNS[1:]
        )

    return decide


def keep_overdue_alerts(
    stream: DataFrame, db: HireDatabase, table: str, checkpoint: str, as_of: str | None = None, once: bool = True
) -> StreamingQuery:
    """Raise and withdraw overdue alerts as rental versions arrive.

    Each micro-batch records, for every rental whose newest version changed,
    whether it is overdue now: a raised alert, or a withdrawal when a later
    version closed it.  Cars and customers are static lookups joined inside
    the batch.
    """
    decide = alert_states(db, as_of)
    return _keep(stream, table, checkpoint, once, lambda batch: decide(newest_versions(batch)))


def read_overdue_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts standing now: each rental's latest alert state, if raised."""
    events = read_committed(spark, table)
    latest = latest_rows(events, "rental_id", "recorded_at")
    return latest.where(F.col("alert")).select(*ALERT_COLUMNS)


def compact_current_rentals(spark: SparkSession, stream_table: str, table: str) -> DataFrame:
    """Fold a stream's micro-batches into the stored current-rental table.

    The stream appends a folder per micro-batch; compaction merges the batches
    since the last compaction into the block-partitioned current table at ``table``,
    and notes the last one there.  If it fails in between, the next run merges the
    same batches again, which changes nothing.
    Reports can then read it with
    ``open_database(..., current_rentals=read_current_table(spark, table))``.
    """
    store = TableStore(spark, table)
    position = store.read("stream_position")
    after = -1 if position is None else position.first().batch_id
    commits = spark.read.schema("batch_id long, attempt string").json(f"{stream_table}/_commits/*")
    last = commits.agg(F.max("batch_id")).first()[0]
    if last is None or last <= after:
        return read_current_table(spark, table)
    merged = merge_into_current_table(spark, table, read_current_rentals(spark, stream_table, after))
    store.save({"stream_position": spark.createDataFrame([(last,)], "batch_id long")})
    return merged
