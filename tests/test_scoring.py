"""The unreturned-rental score: held-out accuracy on rows with a known signal,
and calibration on the generated tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fleet_analytics.operators import scoring as S
from fleet_analytics.sources.database import open_database
from tests.seed import build

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def planted_rentals(n=2000, seed=11):
    """Rentals whose outcome depends on the car type and the planned length."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        car = rng.choice([301, 302, 303])
        days = rng.randint(1, 20)
        risky = car == 303 or days > 15
        if i % 10 == 0:
            status = "Rented"
        else:
            status = "Not returned" if rng.random() < (0.8 if risky else 0.05) else "Returned"
        start = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 400))
        end = start + dt.timedelta(days=days)
        rows.append((10_000 + i, 201 + i % 3, car, 101, start.isoformat(), end.isoformat(),
                     Decimal("100.00"), Decimal("100.00"), status, T))
    return rows


def test_held_out_accuracy_on_planted_signal(spark):
    db = build(spark, rental_transaction=planted_rentals())
    features = S.rental_features(db, "2024-06-01").where(F.col("label").isNotNull())
    bucket = F.abs(F.xxhash64("rental_id")) % 5
    model = S.unreturned_model(features.where(bucket != 0))
    held_out = S.score(model, features.where(bucket == 0))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held_out)
    assert auc > 0.85


def customer_rentals(share_unreturned, customers=60, each=40, seed=5):
    """Rentals of many customers, each with its own share of unreturned cars."""
    rng = random.Random(seed)
    rows = []
    for i in range(customers * each):
        who = i % customers
        status = "Not returned" if rng.random() < share_unreturned(who) else "Returned"
        rows.append((10_000 + i, 1000 + who, 301 + i % 3, 101, "2023-05-01", "2023-05-04", Decimal("100.00"), Decimal("100.00"), status, T))
    return rows


def history_weights(spark, rows):
    db = build(spark, rental_transaction=rows)
    features = S.rental_features(db, "2024-06-01").where(F.col("label").isNotNull()).checkpoint()
    model = S.unreturned_model(features)
    weights = dict(zip(S.NUMERIC_FEATURES, model.stages[-1].coefficients))
    spread = features.agg(F.stddev("customer_rate")).first()[0]
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(S.score(model, features))
    return weights["customer_rate"] * spread, auc


def test_a_worse_history_gives_a_higher_score(spark):
    weight, auc = history_weights(spark, customer_rentals(lambda who: 0.6 if who % 4 == 0 else 0.05))
    assert weight > 0.5 and auc > 0.75


def test_history_without_signal_weighs_little(spark):
    weight, _ = history_weights(spark, customer_rentals(lambda who: 0.15))
    assert abs(weight) < 0.2


def test_scores_every_open_rental(spark):
    db = build(spark, rental_transaction=planted_rentals(500))
    scored = S.predict_unreturned_rentals(db, "2024-06-01")
    open_ids = {r[0] for r in planted_rentals(500) if r[8] == "Rented"}
    rows = scored.collect()
    assert {r.rental_id for r in rows} == open_ids
    assert all(0.0 <= r.unreturned_probability <= 1.0 for r in rows)


def test_calibrated_on_generated_tables(spark, small_dir):
    db = open_database(spark, small_dir)
    features = S.rental_features(db, "2024-06-01").where(F.col("label").isNotNull())
    bucket = F.abs(F.xxhash64("rental_id")) % 4
    model = S.unreturned_model(features.where(bucket != 0))
    held_out = S.score(model, features.where(bucket == 0))
    got = held_out.agg(F.avg("unreturned_probability").alias("p"), F.avg("label").alias("y")).first()
    assert abs(got.p - got.y) < 0.05
