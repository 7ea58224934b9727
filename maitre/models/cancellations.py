"""Predicts reservation cancellations with logistic regression on features known at booking time.

Every feature has low cardinality, so Spark aggregates any number of reservations into exact counts
for a few thousand combinations in one pass. Fitting on those counts gives the same model as fitting
on the rows, needs no further pass and does not depend on how the rows are partitioned.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from maitre.dates import CANCELLATION_CUTOFF
from maitre.functions.times import DAY, micros_between
from maitre.operators.changes import Tables
from maitre.operators.scans import hot_slices, scan
from maitre.sources.tables import create_literal_df
from maitre.sources.warehouse import Warehouse

SCORES = "cancellation_scores"
WEIGHTS = "cancellation_weights"
QUALITY = "cancellation_quality"

# At most 56 lead time buckets, 12 party sizes and 7 weekdays.
FEATURES = {
    "intercept": "1",
    "log_lead": "round(8 * ln(1 + least(greatest(lead_days, 0), 730))) / 8",
    "too_late_to_cancel": "lead_days >= 0 AND lead_days < 1",
    "backdated": "lead_days < 0",
    "guests": "least(greatest(coalesce(guests_count, 2), 1), 12)",
    **{f"weekday_{day}": f"weekday(planned_visit_at) = {day}" for day in range(1, 7)},
}

# Keeps the weights finite when a feature perfectly separates the labels or training data is empty.
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 50


def predict_cancellations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = CANCELLATION_CUTOFF,
) -> DataFrame:
    """Train on reservations made before ``cutoff`` and score those made on or after it.

    ``cancellation_quality`` evaluates the model on the holdout reservations against two baselines:
    ranking by lead time and always predicting the historical cancellation rate.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    warehouse.publish(predict(warehouse, cutoff))
    return warehouse[SCORES]


def predict(tables: Tables, cutoff: date) -> dict[str, DataFrame]:
    """Return the scores, model weights and quality report, keyed by table name."""
    reservations = (
        tables["reservation"]
        .filter("created_at IS NOT NULL AND planned_visit_at IS NOT NULL")
        .withColumn("lead_days", micros_between("created_at", "planned_visit_at") / DAY)
        .selectExpr(
            "id AS reservation_id",
            "lead_days",
            f"created_at < TIMESTAMP_NTZ '{cutoff}' AS is_past",
            "CASE status WHEN 'cancelled' THEN 1 WHEN 'active' THEN 0 END AS label",
            *(f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in FEATURES.items()),
        )
    )
    weights, base_rate = _fit_logistic_regression(
        reservations.filter("is_past AND label IS NOT NULL")
    )
    scored = reservations.filter("NOT is_past").withColumn(
        "probability", _probability(weights)
    )
    weight_rows = [
        {"feature": name, "weight": weight} for name, weight in weights.items()
    ]
    return {
        SCORES: scored.select("reservation_id", "probability"),
        WEIGHTS: create_literal_df(
            scored.sparkSession, weight_rows, "feature string, weight double"
        ),
        QUALITY: _evaluate_predictions(scored.filter("label IS NOT NULL"), base_rate),
    }


def _fit_logistic_regression(
    training_data: DataFrame,
) -> tuple[dict[str, float], float]:
    """Fit the weights with Newton's method and return them with the cancellation base rate."""
    grouped = training_data.groupBy(*FEATURES).agg(count("*"), F.sum("label"))
    counts = np.array(sorted(grouped.collect()), dtype=float).reshape(
        -1, len(FEATURES) + 2
    )
    features = counts[:, :-2]
    total = counts[:, -2]
    cancelled = counts[:, -1]
    weights = np.zeros(len(FEATURES))
    for _ in range(_MAX_ITERATIONS):
        probability = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (cancelled - total * probability) - _L2_PENALTY * weights
        )
        hessian = (features.T * total * probability * (1 - probability)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights += step
        if np.abs(step).max() < 1e-10:
            break
    return dict(zip(FEATURES, weights.round(9).tolist())), cancelled.sum() / max(
        total.sum(), 1
    )


def _probability(weights: dict[str, float]) -> Column:
    margin = " + ".join(f"{weight!r}D * {name}" for name, weight in weights.items())
    return F.expr(f"1 / (1 + exp(-({margin})))")


def _evaluate_predictions(scored: DataFrame, base_rate: float) -> DataFrame:
    """Compute each method's exact ROC AUC and, if it outputs probabilities, its Brier score."""
    scores = scored.selectExpr(
        "label",
        f"stack(3, 'model', probability, 'lead_time', lead_days, 'past_share', {base_rate}D)"
        " AS (method, score)",
    )
    counts_by_score = scores.groupBy("method", "score").agg(
        F.expr("sum(label) AS cancelled"), F.expr("sum(1 - label) AS kept")
    )
    slices = hot_slices(scores, ["method"], "score")
    negatives_below = {"kept_below": (F.sum, col("kept"))}
    concordant_pairs = "sum(cancelled * (coalesce(kept_below, 0) + kept / 2))"
    brier_score = "sum(cancelled * pow(1 - score, 2) + kept * pow(score, 2)) / sum(cancelled + kept)"
    return (
        scan(
            counts_by_score, ["method"], "score", before=negatives_below, slices=slices
        )
        .groupBy("method")
        .agg(
            F.expr("sum(cancelled + kept) AS reservations"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(cancelled)) * sum(kept)) AS roc_area"
            ),
            F.expr(f"IF(method = 'lead_time', NULL, {brier_score}) AS squared_error"),
        )
    )
