"""Loading jobs: typed full refresh, quarantine, booking inserts, feed merges
and physical layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_analytics import schema as S
from fleet_analytics.functions.dates import iso_date
from fleet_analytics.operators import bookings as B
from fleet_analytics.operators.integrity import check_domains, domain_failures, union_all
from fleet_analytics.operators.versions import current_rentals
from fleet_analytics.plans.sql_text import CURRENT_RENTALS, iso_date as iso_date_sql
from fleet_analytics.plans.audit import sql_domain_failure
from fleet_analytics.sources.database import (
    STORED_RENTAL_COLUMNS,
    HireDatabase,
    open_database,
    read_typed_rentals,
    stored_rentals,
)
from fleet_analytics.sources.current_table import RENTAL_BLOCK_SIZE, merge_into_current_table
from fleet_analytics.sources.store import TableStore, new_job_folder


def load_database(db: HireDatabase, store: TableStore) -> DataFrame:
    """Full refresh of the ten typed tables from the raw tables.

    Every raw table is read with its declared schema.  The domain check runs
    on the raw values and is written first; then each table is cast to its
    targets, and all of them are written concurrently to the same new version,
    which is published only after every write has succeeded.  No business rule is applied.  The
    rental duration is a generated column: it is not stored, and is added
    when the table is read.  Returns the typed rental table read back.
    """
    version = store.new_version()
    tables = {table: db.stored(table) for table in S.DATABASE_TABLES}
    store.write(version, "domain_violations", check_domains(db))
    store.write_all(version, tables)
    store.publish(version, ["domain_violations", *S.DATABASE_TABLES])
    return read_typed_rentals(store.read_version(version, "rental_transaction"))


def open_loaded(store: TableStore) -> HireDatabase:
    """The database a published load holds, ready for every report."""
    tables = {t: store.read(t) for t in S.DATABASE_TABLES}
    return HireDatabase.from_typed_tables(store.spark, tables)


def load_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ten typed tables into a new folder; return the rental table."""
    store = TableStore(spark, new_job_folder(spark, "load_typed_tables"))
    return load_database(open_database(spark, folder), store)


LOAD_TYPED_TABLES_SQL = f"""
WITH {CURRENT_RENTALS}, d AS (
  SELECT *, {iso_date_sql('rental_start_date')} AS s, {iso_date_sql('rental_end_date')} AS e FROM cur)
SELECT rental_id, customer_id, vehicle_id, agent_id, s AS rental_start_date, e AS rental_end_date,
       CAST(datediff('day', s, e) AS INTEGER) AS rental_duration_in_days,
       TRY_CAST(rental_cost AS DECIMAL(10,2)) AS rental_cost,
       TRY_CAST(late_fee_rate AS DECIMAL(5,2)) AS late_fee_rate, rental_status
FROM d
"""

QUARANTINED_TABLES = (*S.DATABASE_TABLES, "rental_booking")


def _failing_values(table: str):
    """An array of (column_name, raw_value) for each failing value of a row."""
    return F.array_compact(
        F.array(
            *[
                F.when(test, F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).cast("string").alias("raw_value")))
                for c, test in domain_failures(table)
            ]
        )
    )


def quarantine_database(db: HireDatabase, store: TableStore) -> DataFrame:
    """Set rows with failing values aside and load the clean rows.

    Rows holding a value that doesn't fit its target column are written
    whole to ``quarantine_<table>``; the other rows are cast and written to
    the typed tables.  The report lists every distinct failing value as
    ``(table_name, key_value, column_name, raw_value)``.  All rental
    versions are checked, not only current ones.
    """
    version = store.new_version()
    flagged = {t: db.raw(t).withColumn("_failing", _failing_values(t)) for t in QUARANTINED_TABLES}
    quarantined = {f"quarantine_{t}": df.where(F.size("_failing") > 0) for t, df in flagged.items()}
    clean = {}
    for table, df in flagged.items():
        if table == "rental_transaction":
            df = current_rentals(df)  # first, so that no older version stands in for a bad current one
        rows = df.where(F.size("_failing") == 0).drop("_failing")
        if table == "rental_transaction":
            clean[table] = stored_rentals(rows)
        elif table == "rental_booking":
            clean[table] = B.typed_bookings(rows)
        else:
            clean[table] = HireDatabase(db.spark, frames={table: rows}).typed(table)
    # The quarantined and the clean tables are independent writes; submitting
    # them together lets the scheduler overlap all of them.
    bad_paths = store.write_all(version, {**quarantined, **clean})
    reports = []
    for table in QUARANTINED_TABLES:
        key = S.TABLES[table][0].name
        bad = db.spark.read.parquet(bad_paths[f"quarantine_{table}"])
        reports.append(
            bad.select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                F.explode("_failing").alias("_f"),
            ).select("table_name", "key_value", "_f.column_name", "_f.raw_value")
        )
    store.write(version, "quarantine_report", union_all(reports).distinct())
    store.publish(version, ["quarantine_report", *QUARANTINED_TABLES, *[f"quarantine_{t}" for t in QUARANTINED_TABLES]])
    return store.read_version(version, "quarantine_report")


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows with invalid values, load the rest; return the failing values."""
    store = TableStore(spark, new_job_folder(spark, "quarantine_invalid_rows"))
    return quarantine_database(open_database(spark, folder), store)


def _sql_quarantine() -> str:
    parts = []
    for t in QUARANTINED_TABLES:
        key = S.TABLES[t][0].name
        for c in S.TABLES[t]:
            test = sql_domain_failure(c)
            if test:
                parts.append(
                    f"SELECT DISTINCT '{t}' AS table_name, CAST({key} AS VARCHAR) AS key_value, "
                    f"'{c.name}' AS column_name, CAST({c.name} AS VARCHAR) AS raw_value FROM {t} WHERE {test}"
                )
    return "\nUNION\n".join(parts)


QUARANTINE_INVALID_ROWS_SQL = _sql_quarantine()


def apply_booking_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The booking feed with the rental table's defaults filled in."""
    bookings = B.apply_defaults(open_database(spark, folder).raw("rental_booking"))
    return bookings.select("rental_id", "batch_id", "late_fee_rate", "rental_status")


APPLY_BOOKING_DEFAULTS_SQL = """
SELECT rental_id, batch_id, CAST(100.00 AS DECIMAL(5,2)) AS late_fee_rate, 'Rented' AS rental_status
FROM rental_booking
"""


def append_bookings(db: HireDatabase, store: TableStore, rentals_table: str = "rental_transaction") -> DataFrame:
    """Append the accepted booking batches to the stored typed rental table.

    Rejected batches leave the table unchanged and are recorded with their
    reasons in ``booking_rejections``.  Rental ids are checked against the raw
    feed and against the stored table as it is now, so inserting the same
    batches again changes nothing.  Returns the appended rows.
    """
    bookings = db.raw("rental_booking")
    target = store.current_path(rentals_table)
    known = db.raw("rental_transaction").select("rental_id")
    if target is not None:
        known = known.union(db.spark.read.parquet(target).select("rental_id"))
    problems = B.batch_problems(
        bookings,
        known,
        db.raw("rental_customer"),
        db.raw("vehicle"),
        db.raw("employee"),
    )
    status = B.resolve_batches(bookings, problems)
    version = store.new_version()
    store.write(version, "booking_status", status)
    status = store.spark.read.parquet(store.table_path(version, "booking_status"))
    accepted_batches = status.where(F.col("accepted")).select("batch_id")
    accepted = B.typed_bookings(bookings).join(accepted_batches, "batch_id", "left_semi").select(*B.BOOKING_COLUMNS)
    rejections = status.where(~F.col("accepted")).select("batch_id", "reason")
    store.write_all(version, {"booking_appended": accepted, "booking_rejections": rejections})
    store.publish(version, ["booking_status", "booking_appended", "booking_rejections"])
    appended = store.read_version(version, "booking_appended")
    if target is not None:
        rows = appended.select(*STORED_RENTAL_COLUMNS)
        rows.write.mode("append").parquet(target)
    return appended


def append_booking_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed rental table, then append the accepted booking batches."""
    db = open_database(spark, folder)
    store = TableStore(spark, new_job_folder(spark, "append_booking_batches"))
    store.save({"rental_transaction": db.stored("rental_transaction")})
    return append_bookings(db, store)


def merge_rental_feed(spark: SparkSession, table: str, feed: DataFrame, block_size: int = RENTAL_BLOCK_SIZE) -> DataFrame:
    """Merge a rental change feed into the stored current-rental table at ``table``.

    New rental ids are inserted and older versions replaced by newer ones;
    an older version arriving later never wins, because the newest
    ``recorded_at`` decides.  Merging is associative, commutative and
    idempotent, so the final table doesn't depend on how the feed is split
    into runs, in which order they run, or whether a run is repeated.  Only
    the id blocks the feed touches are read and rewritten.
    """
    return merge_into_current_table(spark, table, feed, block_size)


def upsert_current_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole rental feed into a stored current-rental table."""
    table = new_job_folder(spark, "upsert_current_rentals") + "/rental_current"
    return merge_rental_feed(spark, table, open_database(spark, folder).raw("rental_transaction"))


UPSERT_CURRENT_RENTALS_SQL = f"WITH {CURRENT_RENTALS} SELECT * FROM cur"


def lay_out_by_start_day(store: TableStore, rentals: DataFrame, table: str = "rentals_by_start_day") -> DataFrame:
    """Store rentals range-partitioned and sorted by their start day.

    Each output file covers a narrow range of start days and carries
    min/max statistics, so a date-range filter on ``rental_start_day`` is
    pushed into the Parquet scan and skips the files and row groups outside
    the range.
    """
    laid = (
        rentals.withColumn("rental_start_day", iso_date("rental_start_date"))
        .repartitionByRange("rental_start_day")
        .sortWithinPartitions("rental_start_day")
    )
    version = store.save({table: laid})
    return store.read_version(version, table)


def clustered_rental_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store current rentals laid out by start date and read them back."""
    store = TableStore(spark, new_job_folder(spark, "clustered_rental_layout"))
    stored = lay_out_by_start_day(store, open_database(spark, folder).current_rentals())
    return stored.select("rental_id", "rental_start_day", "rental_status", "rental_cost", "recorded_at")


CLUSTERED_RENTAL_LAYOUT_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT rental_id, {iso_date_sql('rental_start_date')} AS rental_start_day, rental_status, rental_cost, recorded_at
FROM cur
"""


def add_column(df: DataFrame, name: str, data_type) -> DataFrame:
    """Schema evolution: append a nullable column; existing rows read NULL."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def read_evolved(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read files written under older and newer schemas of ``table`` as one.

    The declared (widest) schema is imposed on the read, so files that lack
    a later column yield NULL for it.
    """
    return spark.read.schema(S.raw_schema(table)).parquet(path)
