"""Acceptance metrics for operator sign-off after a run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, zeroifnull

from wardlake.feeds import ENCOUNTER_KEY, TRIAGE
from wardlake.layers.silver import VALUE_RULES, first_arrivals
from wardlake.operators.expectations import filter_valid_rows
from wardlake.operators.joins import combine_aggregates
from wardlake.quality.validation import invalid_acuity


def snapshot_stats(patients: DataFrame, vitals: DataFrame) -> DataFrame:
    """Return one row of metrics on the patient snapshot's grain and consistency with vitals.

    A patient is inconsistent if their latest reading was not taken in their current encounter.
    """
    join_keys = [*ENCOUNTER_KEY, "latest_vital_ts"]
    reading_counts = (
        vitals.withColumnRenamed("event_ts", "latest_vital_ts")
        .groupBy(join_keys)
        .count()
    )
    is_missing_department = (
        col("is_currently_admitted") & col("current_department").isNull()
    )
    has_unmatched_reading = col("latest_vital_ts").isNotNull() & col("count").isNull()
    return patients.join(reading_counts, join_keys, "left").agg(
        count("*").alias("patient_rows"),
        count_distinct("patient_id").alias("unique_patients"),
        count_if(is_missing_department).alias("admitted_without_department"),
        count_if(has_unmatched_reading).alias("inconsistent_current_vitals"),
    )


def prediction_stats(predictions: DataFrame) -> DataFrame:
    """Return the prediction table's row, distinct key and invalid label counts as one row."""
    return predictions.agg(
        count("*").alias("scored_rows"),
        count_distinct("patient_id").alias("distinct_scored_patients"),
        count_distinct("encounter_id").alias("distinct_scored_encounters"),
        count_if(invalid_acuity("predicted_triage_acuity")).alias("invalid_labels"),
    )


def training_stats(training: DataFrame) -> DataFrame:
    """Return the training table's row and distinct patient counts as one row."""
    return training.agg(
        count("*").alias("training_encounter_rows"),
        count_distinct("patient_id").alias("historical_patients"),
    )


def patient_growth_stats(
    bronze_triage: DataFrame, manifests: DataFrame, since: datetime
) -> DataFrame:
    """Return observed and declared counts of new patients delivered at or after ``since``."""
    valid_triage = filter_valid_rows(first_arrivals(bronze_triage), VALUE_RULES[TRIAGE])
    patients = valid_triage.groupBy("patient_id").agg(
        F.min("landed_at").alias("known_since")
    )
    recent_manifests = manifests.filter(col("generated_at_utc") >= since)
    return combine_aggregates(
        patients.agg(count_if(col("known_since") >= since).alias("new_patients")),
        recent_manifests.agg(
            zeroifnull(F.sum("num_patients")).alias("declared_new_patients")
        ),
    )
