"""Current versions of rows that arrive as a change feed.

The rental feed holds one row per recorded version of a rental.  The current
rental is the row with the newest ``recorded_at``; rows with equal
``rental_id`` and ``recorded_at`` are identical re-sends, so any one of them
may stand for the version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def own_shuffle(key: str) -> Column:
    """An extra grouping key that changes no group but how Spark deals the rows.

    A lookup grouped by ``key`` alone is already dealt as a join on ``key``
    needs it, and Spark then can't split a hot key of the other side.  Grouped
    by ``key`` and this value, the lookup is dealt anew for the join, like the
    other side, and adaptive execution splits the hot partition.
    """
    return F.xxhash64(key)


def latest_rows(df: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """Keep, for every ``key``, the row with the greatest ``order``.

    Planned as a window ``row_number() = 1``: Spark inserts a partial
    ``WindowGroupLimit`` before the shuffle, so every map task already keeps
    only its newest row per key and the shuffle carries at most one row per
    key and task.  Keys have a handful of versions each, so the shuffle on
    the key is free of skew.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop("_version_rank")


def current_rentals(feed: DataFrame) -> DataFrame:
    """One row per ``rental_id``: its newest recorded version, columns as given."""
    return latest_rows(feed, "rental_id", "recorded_at")
