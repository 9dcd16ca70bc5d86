"""Scoring open rentals by the chance that the car isn't returned.

The model learns from finished rentals, whose current status is either
'Returned' (label 0) or 'Not returned' (label 1), and scores rentals still
'Rented'.  Features are computed with Spark built-ins: the planned duration,
how long ago the rental was due, cost and fee rate, the car's type group,
and the customer's and car's own history of unreturned rentals (smoothed
toward the overall rate).

Rentals are split in two halves by a hash of their id, and a rental's history is
always that of the other half, when training and when scoring.  Its own outcome
thus never enters its features.  Leaving out only the rental itself would not do:
an unreturned rental would then always see a slightly better history than a
returned one of the same customer, and the model would learn that backwards.

Training is Spark ML logistic regression, fitted with distributed
aggregates; only the fitted coefficients come back to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_analytics.functions.dates import as_of_date, iso_date
from fleet_analytics.functions.money import to_decimal
from fleet_analytics.functions.text import ci, same_text
from fleet_analytics.operators.versions import own_shuffle
from fleet_analytics.sources.database import HireDatabase

# Weight of the overall rate when smoothing a customer's or car's own rate:
# a history of this many rentals counts as much as the prior.
PRIOR_WEIGHT = 10.0

NUMERIC_FEATURES = (
    "planned_days",
    "days_since_due",
    "dates_missing",
    "cost",
    "cost_missing",
    "fee_rate",
    "customer_rate",
    "customer_rentals",
    "vehicle_rate",
)


def _label() -> Column:
    unreturned = F.coalesce(same_text("rental_status", "Not returned"), F.lit(False))
    returned = F.coalesce(same_text("rental_status", "Returned"), F.lit(False))
    return F.when(unreturned, F.lit(1.0)).when(returned, F.lit(0.0))


def _type_groups(vehicles: DataFrame) -> DataFrame:
    """Each car's type group: the smallest spelling among its equal spellings."""
    spellings = vehicles.select("vehicle_type").where(F.col("vehicle_type").isNotNull()).distinct()
    group = Window.partitionBy(ci("vehicle_type"))
    labels = spellings.select("vehicle_type", F.min("vehicle_type").over(group).alias("type_group"))
    return vehicles.select("vehicle_id", "vehicle_type").join(labels, "vehicle_type", "left").select(
        "vehicle_id", F.coalesce("type_group", F.lit("unknown")).alias("type_group")
    )


def _history(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per ``key`` and half: the other half's finished and unreturned rentals."""
    return (
        rows.where(F.col(key).isNotNull() & F.col("label").isNotNull())
        .groupBy(key, (1 - F.col("half")).alias("half"), own_shuffle(key))
        .agg(F.count(F.lit(1)).alias(f"{prefix}_n"), F.sum("label").alias(f"{prefix}_bad"))
        .select(key, "half", f"{prefix}_n", f"{prefix}_bad")
    )


def _smoothed(prefix: str, prior: Column) -> Column:
    """The history's unreturned rate smoothed toward ``prior``."""
    n = F.coalesce(F.col(f"{prefix}_n"), F.lit(0))
    bad = F.coalesce(F.col(f"{prefix}_bad"), F.lit(0.0))
    return (bad + prior * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT)


def rental_features(db: HireDatabase, as_of: str | None = None) -> DataFrame:
    """One row per current rental: its label (NULL when not finished), whether
    it is open, and the numeric and categorical features."""
    rentals = db.materialize_current_rentals().current_rentals().select(
        "rental_id",
        F.pmod(F.xxhash64("rental_id"), F.lit(2)).alias("half"),
        "customer_id",
        "vehicle_id",
        iso_date("rental_start_date").alias("start"),
        iso_date("rental_end_date").alias("rental_end_date"),
        to_decimal("rental_cost", 10, 2).cast("double").alias("cost_value"),
        to_decimal("late_fee_rate", 5, 2).cast("double").alias("fee_value"),
        _label().alias("label"),
        F.coalesce(same_text("rental_status", "Rented"), F.lit(False)).alias("is_open"),
    )
    prior = rentals.agg(F.avg("label")).scalar()
    customers = _history(rentals, "customer_id", "c")
    cars = _history(rentals, "vehicle_id", "v")
    joined = (
        rentals.join(customers, ["customer_id", "half"], "left")
        .join(cars, ["vehicle_id", "half"], "left")
        .join(_type_groups(db.raw("vehicle")), "vehicle_id", "left")
    )
    planned = F.datediff("rental_end_date", "start")
    due = F.datediff(as_of_date(as_of), "rental_end_date")
    return joined.select(
        "rental_id",
        "customer_id",
        "vehicle_id",
        "rental_end_date",
        "label",
        "is_open",
        F.coalesce("type_group", F.lit("unknown")).alias("type_group"),
        F.coalesce(planned, F.lit(0)).cast("double").alias("planned_days"),
        F.coalesce(due, F.lit(0)).cast("double").alias("days_since_due"),
        (planned.isNull() | due.isNull()).cast("double").alias("dates_missing"),
        F.coalesce("cost_value", F.lit(0.0)).alias("cost"),
        F.col("cost_value").isNull().cast("double").alias("cost_missing"),
        F.coalesce("fee_value", F.lit(0.0)).alias("fee_rate"),
        F.coalesce(_smoothed("c", prior), prior).alias("customer_rate"),
        F.log1p(F.coalesce(F.col("c_n"), F.lit(0)).cast("double")).alias("customer_rentals"),
        F.coalesce(_smoothed("v", prior), prior).alias("vehicle_rate"),
    )


def unreturned_model(training: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit the logistic model on labelled feature rows.

    Logistic regression standardizes the features itself while fitting, so
    no separate scaling pass over the data is needed.
    """
    stages = [
        StringIndexer(inputCol="type_group", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_index"], outputCols=["type_vector"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "type_vector"], outputCol="features"),
        LogisticRegression(
            featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter, standardization=True
        ),
    ]
    return Pipeline(stages=stages).fit(training)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``unreturned_probability``, the model's chance of label 1."""
    scored = model.transform(rows)
    return scored.withColumn("unreturned_probability", vector_to_array("probability")[1])


def predict_unreturned_rentals(db: HireDatabase, as_of: str | None = None) -> DataFrame:
    """Score every open rental with its chance of not being returned.

    The feature table is checkpointed to the shared checkpoint folder, so
    training and scoring read it without recomputing its joins and a lost
    executor doesn't replay them.
    """
    features = rental_features(db, as_of).checkpoint()
    model = unreturned_model(features.where(F.col("label").isNotNull()))
    return score(model, features.where(F.col("is_open"))).select(
        "rental_id", "customer_id", "vehicle_id", "rental_end_date", "unreturned_probability"
    )
