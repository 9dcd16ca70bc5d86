"""The hire database as a set of DataFrames read with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_analytics import schema as S
from fleet_analytics.functions.dates import iso_date
from fleet_analytics.functions.money import to_decimal
from fleet_analytics.operators.versions import current_rentals


def typed_columns(df: DataFrame, table: str) -> list:
    """Columns of a raw table cast to their targets, in declared order.

    Money narrows to its target decimal (NULL when it doesn't fit), date
    text parses strictly as ISO dates (NULL otherwise); ids, text and
    timestamps pass through, text untrimmed and in its own spelling.
    """
    cols = []
    for c in S.TABLES[table]:
        if c.name not in df.columns:
            continue
        if c.kind == "money":
            cols.append(to_decimal(c.name, c.precision, c.scale).alias(c.name))
        elif c.kind == "date":
            cols.append(iso_date(c.name).alias(c.name))
        elif c.kind == "number":
            cols.append(F.col(c.name).cast(c.target_type).alias(c.name))
        else:
            cols.append(F.col(c.name))
    return cols


def with_rental_duration(rentals: DataFrame) -> DataFrame:
    """Add the generated ``rental_duration_in_days``: end minus start, in days.

    Zero for the same day, negative when the end comes first, NULL when
    either date is NULL.  Expects typed (``date``) start and end columns.
    """
    return rentals.withColumn(
        "rental_duration_in_days", F.datediff("rental_end_date", "rental_start_date").cast("int")
    )


TYPED_RENTAL_COLUMNS = (
    "rental_id",
    "customer_id",
    "vehicle_id",
    "agent_id",
    "rental_start_date",
    "rental_end_date",
    "rental_duration_in_days",
    "rental_cost",
    "late_fee_rate",
    "rental_status",
)


# The stored rental table: the typed columns without the generated duration,
# which is computed whenever the table is read.
STORED_RENTAL_COLUMNS = tuple(c for c in TYPED_RENTAL_COLUMNS if c != "rental_duration_in_days")


def stored_rentals(current: DataFrame) -> DataFrame:
    """Current rental rows (raw columns) cast for storage, without the duration."""
    return current.select(*typed_columns(current, "rental_transaction")).select(*STORED_RENTAL_COLUMNS)


def read_typed_rentals(stored: DataFrame) -> DataFrame:
    """A stored rental table with its generated duration column added on read."""
    return with_rental_duration(stored).select(*TYPED_RENTAL_COLUMNS)


def typed_rentals(current: DataFrame) -> DataFrame:
    """The typed rental table from current rental rows (raw columns)."""
    return read_typed_rentals(stored_rentals(current))


class HireDatabase:
    """Tables of the hire database, read lazily with their declared schemas.

    A database is either a folder holding one Parquet dataset per table
    (``<folder>/<table>.parquet``) or a mapping of DataFrames, as tests and
    multi-step jobs supply.  Nothing is read until a query runs.

    ``current_rentals`` may give a stored current-rental table (one row per
    rental, raw columns) as a path or a DataFrame, such as the table the feed
    merge keeps; reports then read it instead of picking the newest versions
    from the whole feed on every query.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        current_rentals: str | DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames = dict(frames or {})
        self._cache: dict[str, DataFrame] = {}
        if current_rentals is not None:
            schema = S.raw_schema("rental_transaction")
            if isinstance(current_rentals, str):
                current_rentals = spark.read.schema(schema).parquet(current_rentals)
            self._cache["__current_rentals__"] = current_rentals.select(*schema.fieldNames())

    @classmethod
    def from_typed_tables(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> HireDatabase:
        """A database over loaded (typed) tables, such as a published load.

        Typed dates and narrowed money read back as the raw forms every
        operator accepts (ISO text, ``decimal(12,2)``), and the stored rental
        table already holds one current row per rental, so it serves as the
        current rentals directly, without the newest-version shuffle.
        """
        db = cls(spark, frames=tables)
        rentals = db.raw("rental_transaction")
        db._cache["__current_rentals__"] = rentals
        return db

    def path(self, table: str) -> str:
        if self.folder is None:
            raise ValueError("database has no folder")
        return f"{self.folder}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        """The table as delivered, with its declared raw schema."""
        if table not in self._cache:
            if table in self._frames:
                frame = self._frames[table]
                schema = S.raw_schema(table)
                cols = [
                    (F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in schema.fields
                ]
                self._cache[table] = frame.select(*cols)
            else:
                self._cache[table] = self.spark.read.schema(S.raw_schema(table)).parquet(self.path(table))
        return self._cache[table]

    def typed(self, table: str) -> DataFrame:
        """The table cast to its target types.

        For ``rental_transaction`` this is the typed rental table: current
        rows only, with the generated duration column and without the
        capture time.
        """
        if table == "rental_transaction":
            return typed_rentals(self.current_rentals())
        df = self.raw(table)
        return df.select(*typed_columns(df, table))

    def stored(self, table: str) -> DataFrame:
        """The table as it is written: typed, and for rentals without the
        generated duration, which is added again on read."""
        if table == "rental_transaction":
            return stored_rentals(self.current_rentals())
        return self.typed(table)

    def current_rentals(self) -> DataFrame:
        """Current rentals: the newest version of each rental, raw columns."""
        key = "__current_rentals__"
        if key not in self._cache:
            self._cache[key] = current_rentals(self.raw("rental_transaction"))
        return self._cache[key]

    def materialize_current_rentals(self) -> HireDatabase:
        """Compute the current rentals once and keep them in the checkpoint folder.

        For jobs that read the current rentals several times: the latest
        version is picked by one shuffle of the feed, written to reliable
        storage, and every later use reads that copy with a cut lineage.
        """
        self._cache["__current_rentals__"] = self.current_rentals().checkpoint()
        return self

    def replace(self, **frames: DataFrame) -> HireDatabase:
        """A new database in which the given tables are replaced; the others
        are still read from this database's folder or frames."""
        return HireDatabase(self.spark, self.folder, {**self._frames, **frames})


def open_database(spark: SparkSession, folder: str, current_rentals: str | DataFrame | None = None) -> HireDatabase:
    """Open the hire database stored in ``folder``.

    ``current_rentals`` optionally gives a stored current-rental table (a
    path or a DataFrame) to read instead of deriving it from the feed.
    """
    return HireDatabase(spark, folder, current_rentals=current_rentals)
