"""Macro-averaged classification metrics and the release gates based on them.

Spark's built-in evaluator weights classes by frequency, which masks poor performance on the
rare, most severe acuities.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide, zeroifnull

METRICS = [
    "accuracy",
    "balanced_accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
]
BASELINE = "majority_class_baseline"

# Scores within this tolerance are tied, so floating-point summation order can't affect a release.
_TIE_TOLERANCE = 1e-12

Scores = dict[str, float]


def compute_classification_metrics(
    confusion_df: DataFrame, group_col: str
) -> DataFrame:
    """Compute metrics per group from counts of ``cases`` by ``truth`` and ``prediction``.

    Macro metrics average over the union of true and predicted labels; balanced accuracy averages
    over the true labels only. Ratios with a zero denominator count as 0.
    """
    correct_expr = "IF(truth = prediction, cases, 0L)"
    stack_expr = (
        f"stack(2, truth, cases, 0L, {correct_expr}, prediction, 0L, cases, 0L)"
    )
    label_counts_df = (
        confusion_df.select(
            group_col, expr(stack_expr).alias("label", "actual", "predicted", "hits")
        )
        .groupBy(group_col, "label")
        .agg(
            *(F.sum(column).alias(column) for column in ("actual", "predicted", "hits"))
        )
    )
    recall = try_divide("hits", "actual")
    return label_counts_df.groupBy(group_col).agg(
        F.sum("actual").alias("cases"),
        (F.sum("hits") / F.sum("actual")).alias("accuracy"),
        avg(recall).alias("balanced_accuracy"),
        avg(zeroifnull(try_divide("hits", "predicted"))).alias("precision_macro"),
        avg(zeroifnull(recall)).alias("recall_macro"),
        avg(2 * col("hits") / (col("actual") + col("predicted"))).alias("f1_macro"),
    )


def evaluate(
    df: DataFrame, label_col: str, predictions: Mapping[str, Column]
) -> dict[str, Scores]:
    """Evaluate several named prediction columns in one pass; metrics are NaN for empty input."""
    confusion_df = (
        df.select(
            col(label_col).alias("truth"), *(p.alias(n) for n, p in predictions.items())
        )
        .unpivot("truth", list(predictions), "model", "prediction")
        .groupBy("model", "truth", "prediction")
        .agg(count("*").alias("cases"))
    )
    model_metrics = {
        row.model: row.asDict()
        for row in compute_classification_metrics(confusion_df, "model").collect()
    }
    return {
        name: {
            metric: model_metrics.get(name, {}).get(metric, math.nan)
            for metric in METRICS
        }
        for name in predictions
    }


def no_worse(scores: Any, reference: Any) -> Any:
    """Check that macro-F1 and balanced accuracy are valid and no lower than the reference's.

    Like ``beats_baseline``, returns a bool for ``Scores`` and a Column for struct columns.
    """
    f1_ok, balanced_accuracy_ok = (
        (scores[name] <= 1 + _TIE_TOLERANCE)
        & (reference[name] >= 0)
        & (scores[name] >= reference[name] - _TIE_TOLERANCE)
        for name in ("f1_macro", "balanced_accuracy")
    )
    return f1_ok & balanced_accuracy_ok


def beats_baseline(scores: Any, baseline: Any) -> Any:
    """Check that a model is no worse than the baseline and has a strictly higher macro-F1."""
    return no_worse(scores, baseline) & (
        scores["f1_macro"] > baseline["f1_macro"] + _TIE_TOLERANCE
    )
