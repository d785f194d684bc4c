"""Batch scoring into the insert-only prediction table, which has one row per encounter."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    first,
    lit,
    when,
    zeroifnull,
)

from wardlake.feeds import ENCOUNTER_KEY, EVENT_ORDER
from wardlake.layers.gold import FEATURES
from wardlake.ml.model import PREDICTION_COL
from wardlake.ml.registry import ModelRegistry
from wardlake.operators.merge import insert_new
from wardlake.operators.ranking import first_per_key, latest_per_key
from wardlake.sources.tables import AppendTable


class NoChampionError(LookupError):
    """No model has been released yet."""


def unscored_encounters(patients: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return patients whose current encounter has no prediction, ignoring earlier encounters."""
    return patients.join(
        predictions.select(ENCOUNTER_KEY).distinct(), ENCOUNTER_KEY, "left_anti"
    )


def scoring_input(encounters: DataFrame, training_df: DataFrame) -> DataFrame:
    """Look up each encounter's features; it is ``scorable`` if it has exactly one training row."""
    # Features are kept only for single-row groups, so the choice of aggregate doesn't matter.
    encounter_features = training_df.groupBy(ENCOUNTER_KEY).agg(
        count("*").alias("feature_rows"),
        *(first(name).alias(name) for name in FEATURES),
    )
    is_scorable = col("feature_rows").eqNullSafe(1)
    return (
        encounters.select(ENCOUNTER_KEY)
        .join(encounter_features, ENCOUNTER_KEY, "left")
        .select(
            *ENCOUNTER_KEY,
            zeroifnull("feature_rows").alias("feature_rows"),
            is_scorable.alias("scorable"),
            *(when(is_scorable, col(name)).alias(name) for name in FEATURES),
        )
    )


def score_current_encounters(
    registry: ModelRegistry,
    triage: DataFrame,
    table: AppendTable,
    to_table_schema: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Insert the champion's prediction for each unscored current encounter; return the row count.

    A patient's latest triage record determines both the encounter and its features. The output
    has the keys, ``event_id``, the features, the prediction and ``model_version``;
    ``to_table_schema`` adapts it to a table with a different schema.
    """
    if (version := registry.champion_version()) is None:
        raise NoChampionError(f"no model is released in {registry.root.uri}")
    current = latest_per_key(triage, ["patient_id"], EVENT_ORDER).dropna(
        subset=ENCOUNTER_KEY
    )
    if table.exists():
        current = unscored_encounters(current, table.read())
    scored = registry.load(version).predict(
        current.select(*ENCOUNTER_KEY, "event_id", *FEATURES)
    )
    load = to_table_schema(scored.withColumn("model_version", lit(version)))
    return insert_new(table, load, ENCOUNTER_KEY)


def split_into_two_loads(predictions: DataFrame, cutoff: datetime) -> list[DataFrame]:
    """Split archived predictions by ``load_no``: 1 before ``cutoff``, 2 at or after it."""
    is_before_cutoff = col("scored_at") < cutoff
    return [
        predictions.filter(condition).withColumn("load_no", lit(load_no))
        for load_no, condition in enumerate(
            [is_before_cutoff, ~is_before_cutoff], start=1
        )
    ]


def merge_prediction_load(table: AppendTable, load: DataFrame) -> int:
    """Insert a batch of externally generated predictions; return the number of new encounters.

    Drops rows with a null key column and deduplicates to the earliest prediction per encounter.
    """
    order_by = ["scored_at", "model_version", asc_nulls_last(PREDICTION_COL)]
    deduplicated = first_per_key(
        load.dropna(subset=ENCOUNTER_KEY), ENCOUNTER_KEY, order_by
    )
    return insert_new(table, deduplicated, ENCOUNTER_KEY)
