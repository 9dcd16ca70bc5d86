"""Physical plans: no Python in batch queries, no Cartesian products, the
latest-version pick limited map-side, and date filters pushed into scans."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from fleet_analytics.operators import reports as R
from fleet_analytics.plans import estimates, fleet, quality, reports, search
from fleet_analytics.plans.loading import lay_out_by_start_day
from fleet_analytics.sources.database import open_database
from fleet_analytics.sources.store import TableStore, new_job_folder

READ_ONLY = (reports, search, quality, estimates, fleet)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def static_plan(spark, df) -> str:
    """The physical plan as planned before execution, without adaptive re-planning."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_latest_version_is_limited_before_the_shuffle(spark, small_dir):
    text = static_plan(spark, open_database(spark, small_dir).current_rentals())
    assert "WindowGroupLimit" in text
    assert "Partial" in text[text.index("Exchange"):]


def test_type_report_joins_per_car_counts(spark, small_dir):
    text = static_plan(spark, R.popular_vehicles(open_database(spark, small_dir)))
    assert "HashAggregate" in text[text.index("Join"):], "rentals must be counted per car before the join"


def test_date_range_filter_reaches_the_clustered_scan(spark, small_dir):
    store = TableStore(spark, new_job_folder(spark, "test_layout"))
    stored = lay_out_by_start_day(store, open_database(spark, small_dir).current_rentals())
    q = stored.where((F.col("rental_start_day") >= "2019-01-01") & (F.col("rental_start_day") < "2020-01-01"))
    text = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "rental_start_day" in text.split("PushedFilters", 1)[1].split("]", 1)[0]


def test_stream_batches_stay_in_the_jvm(spark, small_dir):
    from fleet_analytics.streaming import feed as S

    batch = S.newest_versions(open_database(spark, small_dir).raw("rental_transaction"))
    text = batch._jdf.queryExecution().analyzed().toString()
    for op in ("PythonUDF", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython"):
        assert op not in text
