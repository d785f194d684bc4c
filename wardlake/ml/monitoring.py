"""Model monitoring: compare stored predictions with the acuity assigned by staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardlake.feeds import ENCOUNTER_KEY
from wardlake.layers.gold import LABEL
from wardlake.ml.metrics import beats_baseline, compute_classification_metrics
from wardlake.ml.model import PREDICTION_COL

# Written in SQL because the same queries define the published views.
MODEL_QUALITY_SQL = """
    SELECT patient_id, predicted_triage_acuity, triage_acuity AS actual_triage_acuity,
           int(predicted_triage_acuity = triage_acuity) AS correct
    FROM {predictions} JOIN {training} USING (patient_id, encounter_id)
"""
CURRENT_PREDICTIONS_SQL = """
    SELECT patient_id, encounter_id, predicted_triage_acuity,
           triage_acuity AS actual_triage_acuity,
           int(predicted_triage_acuity = triage_acuity) AS correct
    FROM {predictions} JOIN {patients} USING (patient_id, encounter_id)
"""


def model_quality(predictions_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Join each prediction to every assessment of the same encounter."""
    spark = predictions_df.sparkSession
    return spark.sql(
        MODEL_QUALITY_SQL, predictions=predictions_df, training=training_df
    )


def current_predictions(predictions_df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Join predictions for current encounters to the latest assessment."""
    spark = predictions_df.sparkSession
    return spark.sql(
        CURRENT_PREDICTIONS_SQL, predictions=predictions_df, patients=patients_df
    )


def prediction_distribution(predictions_df: DataFrame) -> DataFrame:
    """Count stored predictions per label, including invalid labels."""
    return predictions_df.groupBy(PREDICTION_COL).agg(count("*").alias("predictions"))


def confusion_counts(predictions_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Count ``model_quality`` rows by ``model_version``, ``truth`` and ``prediction``.

    Both sides are pre-aggregated by encounter and label, and their counts multiplied, to avoid
    join explosion: an encounter with a million rows per side yields a few rows, not a trillion.
    """
    prediction = col(PREDICTION_COL).alias("prediction")
    grouped_predictions = predictions_df.groupBy(
        *ENCOUNTER_KEY, "model_version", prediction
    )
    grouped_labels = training_df.groupBy(*ENCOUNTER_KEY, col(LABEL).alias("truth"))
    return (
        grouped_predictions.agg(count("*").alias("guesses"))
        .join(grouped_labels.agg(count("*").alias("truths")), ENCOUNTER_KEY)
        .groupBy("model_version", "truth", "prediction")
        .agg(F.sum(col("guesses") * col("truths")).alias("cases"))
    )


def agreement(confusion_df: DataFrame) -> DataFrame:
    """Compute the fraction of non-null predictions that match the true label."""

    def count_cases(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("cases"))))

    totals_df = confusion_df.agg(
        count_cases(lit(True)).alias("matched_rows"),
        count_cases(col("prediction").isNotNull()).alias("compared_rows"),
        count_cases(col("prediction") == col("truth")).alias("correct_rows"),
    )
    return totals_df.withColumn(
        "agreement", try_divide("correct_rows", "compared_rows")
    )


def version_metrics(confusion_df: DataFrame) -> DataFrame:
    """Compute classification metrics per model version, excluding null predictions."""
    return compute_classification_metrics(
        confusion_df.dropna(subset=["prediction"]), "model_version"
    )


def baseline_gate(confusion_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Check each version against the majority-class baseline of ``train_df`` on the same cases."""
    majority_row = train_df.groupBy(LABEL).count().orderBy(desc("count"), LABEL).first()
    majority_label = lit(majority_row and majority_row[LABEL]).cast("int")
    baseline_df = confusion_df.withColumn(
        "prediction", when(col("prediction").isNotNull(), majority_label)
    )
    gate_metrics = struct("f1_macro", "balanced_accuracy")
    baseline_metrics_df = version_metrics(baseline_df).select(
        "model_version", gate_metrics.alias("baseline")
    )
    return (
        version_metrics(confusion_df)
        .join(baseline_metrics_df, "model_version", "left")
        .select(
            "model_version",
            "cases",
            majority_label.alias("majority_label"),
            "f1_macro",
            "balanced_accuracy",
            col("baseline.f1_macro").alias("baseline_f1_macro"),
            col("baseline.balanced_accuracy").alias("baseline_balanced_accuracy"),
            beats_baseline(gate_metrics, col("baseline"))
            .eqNullSafe(True)
            .alias("passes"),
        )
    )
