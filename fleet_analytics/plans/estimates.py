"""Named approximate estimates and the unreturned-rental score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_analytics.operators import estimates as E
from fleet_analytics.operators import scoring as S
from fleet_analytics.plans.reports import REPORT_DAY
from fleet_analytics.sources.database import open_database


def approx_distinct_renters_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per car type."""
    return E.approx_distinct_renters_by_type(open_database(spark, folder))


def rental_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rental cost."""
    return E.rental_cost_quantiles(open_database(spark, folder))


def heavy_renters(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least a thousandth of all rentals."""
    return E.heavy_renters(open_database(spark, folder))


def predict_unreturned_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Open rentals scored by their chance of not being returned."""
    return S.predict_unreturned_rentals(open_database(spark, folder), REPORT_DAY)
