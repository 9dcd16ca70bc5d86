"""Approximate aggregates for dashboards over very large rental histories.

Each estimate is built from mergeable sketches, so partial results combine
map-side and across groups without ever gathering the raw values of a group
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_analytics.functions.text import regroup_spellings
from fleet_analytics.sources.database import HireDatabase

# HyperLogLog sketch size (log2 of the bucket count).  2^14 buckets give a
# relative standard error near 0.8%, and the sketches stay exact for small
# distinct counts.
HLL_LG_K = 14

# Rank accuracy of the quantile sketch: ranks are within n / 1000.
QUANTILE_ACCURACY = 1000

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_renters_by_type(db: HireDatabase, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per car type.

    One HyperLogLog sketch is built per car (a partial aggregate on the
    rental feed), joined to the car's type, unioned per spelling and then
    per type group.  Sketch unions are exact merges, so the estimate per
    group has the error of a single sketch.
    """
    per_car = (
        db.current_rentals()
        .where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))
    )
    per_spelling = (
        per_car.join(db.raw("vehicle").select("vehicle_id", "vehicle_type"), "vehicle_id")
        .groupBy("vehicle_type")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    merged = regroup_spellings(per_spelling, "vehicle_type", F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("vehicle_type", F.hll_sketch_estimate("sketch").cast("double").alias("approx_customers"))


def rental_cost_quantiles(db: HireDatabase, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the recorded cost of current rentals.

    One row per requested quantile; the cost is NULL when no rental has a
    cost.  The percentile sketch merges partial summaries from every task.
    """
    summary = db.current_rentals().agg(
        F.percentile_approx("rental_cost", list(quantiles), accuracy).alias("q")
    )
    rows = F.array(*[F.struct(F.lit(p).alias("p"), F.col("q")[i].alias("cost")) for i, p in enumerate(quantiles)])
    return summary.select(F.inline(rows))


def heavy_renters(db: HireDatabase, min_share: float = 0.001) -> DataFrame:
    """Every customer with at least ``min_share`` of all customers' current rentals.

    Counts per customer come from a hash aggregate whose map-side partial step
    combines a dominant account inside every task; the counts are exact.  At most
    ``1 / min_share`` customers can qualify, most rentals first.
    """
    counts = (
        db.current_rentals()
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("approx_rentals"))
    )
    total = counts.agg(F.sum("approx_rentals")).scalar()
    return counts.where(F.col("approx_rentals") >= total * F.lit(min_share)).orderBy(F.desc("approx_rentals"), "customer_id")
