"""Generic table operations: scans, validated inserts and clustered writes."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_analytics import schema as S
from fleet_analytics.operators.bookings import apply_defaults
from fleet_analytics.operators.integrity import failing_columns, orphans
from fleet_analytics.sources.database import HireDatabase


def scan_table(db: HireDatabase, table: str) -> DataFrame:
    """Every row of a typed table in declared column order."""
    return db.typed(table)


def insert_problems(db: HireDatabase, table: str, batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Why an insert batch must be rejected: one row per (problem, detail).

    A batch names its columns; omitted ones take NULL or, for rentals, the
    table's defaults.  It is rejected when a value doesn't fit its column,
    a key repeats inside the batch or is already stored, or a reference
    names a row that doesn't exist.  Empty output means the batch is clean.
    ``stored`` gives further stored rows of the table whose keys are taken.
    """
    rows = _complete(table, batch)
    key = list(S.PRIMARY_KEYS[table])
    taken = _stored(db, table).select(*key)
    if stored is not None:
        taken = taken.union(stored.select(*key))
    problems = [
        rows.select(F.explode(failing_columns(table)).alias("detail")).distinct().select(
            F.lit("domain").alias("problem"), "detail"
        ),
        rows.groupBy(*key).count().where(F.col("count") > 1).select(
            F.lit("key repeated in batch").alias("problem"), _key_text(key)
        ),
        rows.join(taken, key, "left_semi").select(
            F.lit("key already stored").alias("problem"), _key_text(key)
        ),
    ]
    for ref in (r for r in S.REFERENCES if r.child == table):
        missing = orphans(rows, ref.column, _stored(db, ref.parent), ref.key)
        detail = F.col(ref.column).cast("string").alias("detail")
        problems.append(missing.select(F.lit(f"unknown {ref.column}").alias("problem"), detail))
    return reduce(DataFrame.unionByName, problems)


def _key_text(key: list[str]):
    return F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("detail")


def _stored(db: HireDatabase, table: str) -> DataFrame:
    return db.current_rentals() if table == "rental_transaction" else db.raw(table)


def _complete(table: str, batch: DataFrame) -> DataFrame:
    """The batch with every raw column, omitted ones NULL or defaulted."""
    if table == "rental_transaction":
        batch = apply_defaults(batch)
    cols = []
    for f in S.raw_schema(table).fields:
        value = F.col(f.name) if f.name in batch.columns else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def clustered_write(df: DataFrame, path: str, by: list[str]) -> None:
    """Write ``df`` range-partitioned and sorted by ``by``.

    Each file then covers a narrow range of the clustering columns, and its
    row-group statistics let filters on them skip files and row groups,
    which is what an index on those columns would serve.
    """
    df.repartitionByRange(*by).sortWithinPartitions(*by).write.mode("errorifexists").parquet(path)


def append_rows(db: HireDatabase, table: str, batch: DataFrame, path: str) -> DataFrame:
    """Append a validated batch to the stored table at ``path``.

    Returns the problems found; when there is any, nothing is written (one
    bad row rejects the whole batch).  Keys are checked against the files that
    ``path`` holds now, so appending the same batch twice stores it once.
    """
    problems = insert_problems(db, table, batch, _read_now(db, table, path)).checkpoint()
    if problems.limit(1).count() == 0:
        _complete(table, batch).write.mode("append").parquet(path)
    return problems


def _read_now(db: HireDatabase, table: str, path: str) -> DataFrame | None:
    """The table's files as they are at this moment; nothing where there are none yet."""
    try:
        return db.spark.read.schema(S.raw_schema(table)).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
