"""Data-quality reports on the raw feeds (spelling variants, re-sends, late captures)
and the cleaning of category spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_analytics import schema as S
from fleet_analytics.functions.dates import iso_date, utc_date
from fleet_analytics.functions.text import ci
from fleet_analytics.operators.integrity import union_all
from fleet_analytics.sources.database import HireDatabase


def status_spelling_variants(db: HireDatabase, columns=S.CATEGORY_COLUMNS) -> DataFrame:
    """Spellings of category values that differ only in case or accents.

    Each column is first counted per exact spelling (a hash aggregate, so
    its output is as small as the column's vocabulary).  Only then are the
    spellings grouped under the collation: one row per spelling of every
    group with two or more spellings, labelled by the group's smallest
    spelling.  Spaces count, so ``'Returned '`` is its own value.
    """
    counts = union_all(
        [
            db.raw(table)
            .where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(col).alias("spelling"),
                "row_count",
            )
            for table, col in columns
        ]
    )
    group = Window.partitionBy("table_name", "column_name", ci("spelling"))
    return (
        counts.select(
            "table_name",
            "column_name",
            "spelling",
            F.min("spelling").over(group).alias("group_label"),
            F.count(F.lit(1)).over(group).alias("_spellings"),
            "row_count",
        )
        .where(F.col("_spellings") > 1)
        .drop("_spellings")
    )


def rental_feed_duplicates(feed: DataFrame) -> DataFrame:
    """Rentals sent more than once: rows, distinct versions and exact re-sends.

    Rows with equal rental id and capture time are identical, so the rows
    beyond one per version are re-sends.
    """
    per_version = feed.groupBy("rental_id", "recorded_at").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_version.groupBy("rental_id")
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
        .where(F.col("row_count") > 1)
        .select("rental_id", "row_count", "version_count", (F.col("row_count") - F.col("version_count")).alias("resent_rows"))
    )


def late_arriving_rentals(feed: DataFrame, days: int = 30) -> DataFrame:
    """Rental rows captured more than ``days`` after the rental ended.

    The capture day is the UTC calendar date of ``recorded_at``; rows without
    a valid end date are left out, and re-sent copies appear once.
    """
    end = iso_date("rental_end_date")
    late = F.datediff(utc_date("recorded_at"), end)
    return (
        feed.select("rental_id", "recorded_at", end.alias("rental_end_date"), late.cast("int").alias("days_late"))
        .where(F.col("days_late") > days)
        .distinct()
    )


def canonical_spellings(df: DataFrame, column: str, prefer: str = "most_common") -> DataFrame:
    """Rewrite ``column`` so every spelling of a value takes one canonical form.

    Spellings that differ only in case or accents form a group (spaces
    count).  The canonical form is the group's most common spelling (ties
    broken by the smaller spelling), or with ``prefer='smallest'`` its
    smallest spelling in code-point order, as the reports label groups.
    The spelling map is built from per-spelling counts, so it is as small
    as the column's vocabulary; NULL stays NULL.
    """
    if prefer not in ("most_common", "smallest"):
        raise ValueError("prefer must be 'most_common' or 'smallest'")
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(ci(column))
    if prefer == "smallest":
        canonical = F.min(column).over(group)
    else:
        ranked = Window.partitionBy(ci(column)).orderBy(F.col("_n").desc(), F.col(column))
        canonical = F.first(column).over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    mapping = counts.select(F.col(column).alias("_spelling"), canonical.alias("_canonical"))
    joined = df.join(mapping, df[column] == mapping["_spelling"], "left")
    return joined.withColumn(column, F.coalesce("_canonical", F.col(column))).select(*df.columns)


def spelling_changes(db: HireDatabase, columns=S.CATEGORY_COLUMNS) -> DataFrame:
    """What to write instead of each category value that isn't in its group's own spelling.

    Values that differ only in case, accents or spaces at either end form a group.  Its
    spelling is the most frequent one, counted and written without end spaces; of equally
    frequent ones the smallest in code-point order.  Only per-spelling counts are
    grouped, which are as few as the column's vocabulary.
    """
    counts = union_all(
        [
            db.raw(table).where(F.col(name).isNotNull()).groupBy(F.col(name).alias("old_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "old_value", "row_count")
            for table, name in columns
        ]
    )
    trimmed = counts.withColumn("spelling", F.trim("old_value"))
    column = ["table_name", "column_name"]
    uses = F.sum("row_count").over(Window.partitionBy(*column, "spelling"))
    ranked = Window.partitionBy(*column, ci("spelling")).orderBy(F.desc("uses"), "spelling")
    return (
        trimmed.withColumn("uses", uses)
        .select(*column, "old_value", F.first("spelling").over(ranked).alias("new_value"), "row_count")
        .where(F.col("old_value") != F.col("new_value"))
    )


def respelled_tables(db: HireDatabase, changes: DataFrame) -> dict[str, DataFrame]:
    """The tables with category values replaced as ``changes`` says, all else unchanged."""
    tables: dict[str, DataFrame] = {}
    for table, name in S.CATEGORY_COLUMNS:
        rows = tables.get(table, db.raw(table))
        new = changes.where((F.col("table_name") == table) & (F.col("column_name") == name))
        new = new.select(F.col("old_value").alias(name), "new_value")
        joined = rows.join(new, name, "left").withColumn(name, F.coalesce("new_value", name))
        tables[table] = joined.select(*rows.columns)
    return tables
