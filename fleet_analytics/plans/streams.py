"""Named streaming jobs, each run over the whole feed until it is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_analytics.plans.reports import REPORT_DAY
from fleet_analytics.plans.search import OVERDUE_OPEN_RENTALS_SQL
from fleet_analytics.plans.reports import REVENUE_SUMMARY_SQL
from fleet_analytics.plans.loading import UPSERT_CURRENT_RENTALS_SQL
from fleet_analytics.sources.database import open_database
from fleet_analytics.sources.store import TableStore, new_job_folder
from fleet_analytics.streaming import feed as S


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return S.feed_stream(spark, S.one_file_glob(f"{folder.rstrip('/')}/rental_transaction.parquet"))


def stream_rental_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a current-rental table from the feed stream; return it when drained."""
    work = new_job_folder(spark, "stream_rental_feed")
    S.keep_current_rentals(_feed(spark, folder), f"{work}/current", f"{work}/checkpoint").awaitTermination()
    return S.read_current_rentals(spark, f"{work}/current")


STREAM_RENTAL_FEED_SQL = UPSERT_CURRENT_RENTALS_SQL


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Keep daily revenue current from the feed stream; return it when drained."""
    work = new_job_folder(spark, "stream_daily_revenue")
    S.keep_daily_revenue(_feed(spark, folder), f"{work}/rentals", f"{work}/checkpoint").awaitTermination()
    return S.publish_daily_revenue(spark, f"{work}/rentals", TableStore(spark, f"{work}/report"))


STREAM_DAILY_REVENUE_SQL = f"SELECT rental_date, total_revenue FROM ({REVENUE_SUMMARY_SQL})"


def stream_overdue_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep overdue alerts from the feed stream; return the standing alerts."""
    work = new_job_folder(spark, "stream_overdue_alerts")
    db = open_database(spark, folder)
    S.keep_overdue_alerts(_feed(spark, folder), db, f"{work}/alerts", f"{work}/checkpoint", REPORT_DAY).awaitTermination()
    return S.read_overdue_alerts(spark, f"{work}/alerts")


STREAM_OVERDUE_ALERTS_SQL = OVERDUE_OPEN_RENTALS_SQL
