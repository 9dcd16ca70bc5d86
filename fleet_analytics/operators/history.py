"""The rental table through time: every recorded version with its period of validity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_analytics import schema as S
from fleet_analytics.functions.dates import MICROS_PER_DAY, iso_date

RENTAL_COLUMNS = tuple(c for c in S.raw_schema("rental_transaction").fieldNames() if c not in ("rental_id", "recorded_at"))


def version_history(feed: DataFrame) -> DataFrame:
    """Every version of each rental: ``valid_from`` up to, but not including, ``valid_to``.

    Rows with equal rental id and capture time are identical re-sends and count once,
    so neither the order nor the number of deliveries changes the result.  The repeats
    are combined in every map task before the shuffle.  ``version_no`` counts a rental's
    versions from 1, oldest first; ``valid_to`` is NULL for its newest.
    """
    versions = feed.select("rental_id", "recorded_at", *RENTAL_COLUMNS).distinct()
    by_rental = Window.partitionBy("rental_id").orderBy("recorded_at")
    return versions.select(
        "rental_id",
        F.row_number().over(by_rental).alias("version_no"),
        F.col("recorded_at").alias("valid_from"),
        F.lead("recorded_at").over(by_rental).alias("valid_to"),
        *RENTAL_COLUMNS,
    )


def extend_history(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """The history after one more delivery of the feed, late and repeated rows included.

    Only the rentals that the delivery names are worked out anew.
    """
    named = delivery.select("rental_id").distinct()
    known = history.join(named, "rental_id", "left_semi").withColumnRenamed("valid_from", "recorded_at")
    columns = ["rental_id", "recorded_at", *RENTAL_COLUMNS]
    renewed = version_history(known.select(*columns).unionByName(delivery.select(*columns)))
    return history.join(named, "rental_id", "left_anti").select(*renewed.columns).unionByName(renewed)


def rentals_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The rental table as it stood at ``moment``: one row per rental recorded by then.

    Raw columns, so a database can take the result as its current rentals.  In a
    history stored in order of ``valid_to``, versions replaced earlier are skipped
    file by file.
    """
    moment = F.lit(moment)
    valid = F.col("valid_to").isNull() | (F.col("valid_to") > moment)
    rows = history.where(valid & (F.col("valid_from") <= moment)).withColumnRenamed("valid_from", "recorded_at")
    return rows.select(*S.raw_schema("rental_transaction").fieldNames())


def _midnight(day: Column) -> Column:
    """Microseconds since the epoch at which a day starts in UTC."""
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)


def revenue_restatements(history: DataFrame) -> DataFrame:
    """Revenue per start month as reported when the month's books closed, and as it is now.

    A month closes at the start of the next one (UTC).  What was reported comes from
    the versions valid just before that moment, so one pass over the history gives both
    figures.  A NULL cost adds nothing; months without rentals in either are left out.
    """
    month = F.trunc(iso_date("rental_start_date"), "month")
    close = _midnight(F.add_months("month", 1))
    reported = (F.unix_micros("valid_from") < close) & (F.col("valid_to").isNull() | (F.unix_micros("valid_to") >= close))
    current = F.col("valid_to").isNull()
    money = lambda which: F.coalesce(F.sum(F.when(which, F.col("rental_cost"))), F.lit(0)).cast("decimal(20,2)")
    totals = history.withColumn("month", month).where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.when(reported, 1)).alias("reported_rentals"),
        money(reported).alias("reported_revenue"),
        F.count(F.when(current, 1)).alias("current_rentals"),
        money(current).alias("current_revenue"),
    )
    change = (F.col("current_revenue") - F.col("reported_revenue")).cast("decimal(20,2)")
    return totals.where("reported_rentals > 0 OR current_rentals > 0").withColumn("restatement", change)
