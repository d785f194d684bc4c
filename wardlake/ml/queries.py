"""Model lifecycle jobs that run on a directory of input tables.

Jobs that persist models or predictions write to the warehouse under ``out_dir``, or to a scratch
directory if none is given.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.feeds import ENCOUNTER_KEY, TRIAGE
from wardlake.layers.access import open_layers
from wardlake.layers.gold import LABEL
from wardlake.ml import algorithms, monitoring, release, scoring, splits
from wardlake.ml.algorithms import RANDOM_FOREST, Algorithm
from wardlake.ml.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    CategoryIndex,
    Imputer,
    Scaler,
)
from wardlake.ml.model import PREDICTION_COL, fit_model
from wardlake.ml.registry import ModelRegistry
from wardlake.ml.release import ACTUAL_COL, CANDIDATE, INCUMBENT
from wardlake.ml.splits import HOLDOUT, TEST, THREE_WAY, TRAIN, SplitPlan, filter_split
from wardlake.operators.joins import union_all
from wardlake.session import run_concurrently
from wardlake.sources.dataset import DEFAULT_CLOCK
from wardlake.sources.scratch import materialize
from wardlake.sources.tables import AppendTable
from wardlake.sources.warehouse import open_warehouse

# Cutoffs for replaying the archived data as two prediction loads and two model versions.
SECOND_LOAD_FROM = datetime(2026, 3, 10, tzinfo=UTC)
INCUMBENT_TRAINED_AT = datetime(2026, 3, 9, tzinfo=UTC)

_ID_COLUMNS = ["event_id", *ENCOUNTER_KEY]


def _load_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_layers(spark, data_dir).silver(TRIAGE)


def _materialize_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize silver triage so it is deduplicated only once for training and scoring."""
    layers = open_layers(spark, data_dir)
    layers.hold_silver(TRIAGE)
    return layers.silver(TRIAGE)


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_layers(spark, data_dir).predictions()


def _materialize_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(splits.assign_split(_load_triage(spark, data_dir), HOLDOUT))


def stable_sample(spark: SparkSession, data_dir: str, n: int = 4_000) -> DataFrame:
    """Sample labelled rows deterministically by hashing the encounter key."""
    return splits.stable_sample(
        _load_triage(spark, data_dir).select(*_ID_COLUMNS, LABEL), n
    )


def _build_verified_split(
    spark: SparkSession, data_dir: str, plan: SplitPlan
) -> DataFrame:
    split_df = materialize(
        splits.assign_split(
            _load_triage(spark, data_dir).select(*_ID_COLUMNS, LABEL), plan
        )
    )
    splits.verify_split(split_df, plan)
    return split_df


def patient_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled rows 75/25 by patient into training and test sets."""
    return _build_verified_split(spark, data_dir, HOLDOUT)


def patient_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled rows 60/20/20 by patient into training, validation and test sets."""
    return _build_verified_split(spark, data_dir, THREE_WAY)


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the data and each split have enough rows, patients and classes and no leakage."""
    triage_df = _load_triage(spark, data_dir)
    return union_all(
        splits.compute_readiness(splits.assign_split(triage_df, plan), plan)
        for plan in (HOLDOUT, THREE_WAY)
    )


def _load_imputed_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CategoryIndex]:
    split_df = _materialize_holdout_split(spark, data_dir)
    imputer, categories = Imputer.fit(filter_split(split_df, TRAIN))
    imputed_df = split_df.withColumns(imputer.filled())
    return (
        imputed_df.select(
            "event_id", "split", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
        ),
        categories,
    )


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with the training set's medians and modes."""
    return _load_imputed_features(spark, data_dir)[0]


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode imputed features as z-scores and one-hot strings, fitting on the training set."""
    imputed_df, categories = _load_imputed_features(spark, data_dir)
    z_scores = Scaler.fit(filter_split(imputed_df, TRAIN)).z_scores()
    one_hot_cols = {
        f"{feature}_onehot": categories.spelled(feature)
        for feature in CATEGORICAL_FEATURES
    }
    return (
        categories.with_positions(imputed_df)
        .withColumns(z_scores | one_hot_cols)
        .drop(*CATEGORICAL_FEATURES)
    )


def _held_out_predictions(
    spark: SparkSession, data_dir: str, algorithm: Algorithm
) -> DataFrame:
    split_df = _materialize_holdout_split(spark, data_dir)
    model = fit_model(filter_split(split_df, TRAIN), algorithm)
    evaluation = release.evaluate_models(
        {algorithm.name: model}, filter_split(split_df, TEST)
    )
    return evaluation.predictions.withColumnRenamed(algorithm.name, PREDICTION_COL)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return its holdout predictions."""
    return _held_out_predictions(spark, data_dir, RANDOM_FOREST)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial logistic regression and return its holdout predictions."""
    return _held_out_predictions(spark, data_dir, algorithms.LOGISTIC_REGRESSION)


def train_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ensemble of randomized trees and return its holdout predictions."""
    return _held_out_predictions(spark, data_dir, algorithms.EXTRA_TREES)


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gradient-boosted tree model and return its holdout predictions."""
    return _held_out_predictions(spark, data_dir, algorithms.GRADIENT_BOOSTING)


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the four classifiers and the majority baseline, and test only the best model."""
    registry = ModelRegistry(open_warehouse(spark, out_dir).models)
    return release.compare_models(registry, _load_triage(spark, data_dir))


def champion_challenger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    incumbent_trained_at: datetime = INCUMBENT_TRAINED_AT,
) -> DataFrame:
    """Compare a champion fitted on earlier data with a retrained candidate, row by row."""
    registry = ModelRegistry(open_warehouse(spark, out_dir).models)
    split_df = _materialize_holdout_split(spark, data_dir)
    train_df = filter_split(split_df, TRAIN)
    test_df = filter_split(split_df, TEST)
    incumbent_train_df = train_df.filter(col("event_ts") < incumbent_trained_at)
    candidate, _ = run_concurrently(
        spark,
        [
            partial(fit_model, train_df, RANDOM_FOREST),
            partial(release.ensure_champion, registry, incumbent_train_df, test_df),
        ],
    )
    decision = release.challenge_champion(registry, candidate, test_df)
    scored_df = decision.evaluation.predictions
    incumbent_col = (
        col(INCUMBENT) if INCUMBENT in scored_df.columns else lit(None).cast("int")
    )
    return scored_df.select(
        "event_id",
        ACTUAL_COL,
        incumbent_col.alias("incumbent_prediction"),
        col(CANDIDATE).alias("candidate_prediction"),
        lit(decision.promoted).alias("promoted"),
        (col(CANDIDATE) if decision.promoted else incumbent_col).alias(
            "approved_prediction"
        ),
    )


def train_release_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, validate and release a model, then store a prediction for each current encounter."""
    warehouse = open_warehouse(spark, out_dir)
    registry = ModelRegistry(warehouse.models)
    triage_df = _materialize_triage(spark, data_dir)
    release.train_and_release(registry, triage_df)
    scoring.score_current_encounters(registry, triage_df, warehouse.predictions)
    return warehouse.predictions.read().select(
        *ENCOUNTER_KEY, "event_id", PREDICTION_COL, "model_version"
    )


def _merge_prediction_loads(
    table: AppendTable, predictions: DataFrame, second_load_from: datetime
) -> int:
    """Replay archived predictions as two loads and return the next load number."""
    loads = scoring.split_into_two_loads(predictions, second_load_from)
    for load in loads:
        scoring.merge_prediction_load(table, load)
    return len(loads) + 1


def merge_predictions_insert_only(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Merge prediction loads into a table keyed by encounter without updating existing rows."""
    table = open_warehouse(spark, out_dir).predictions
    _merge_prediction_loads(table, _load_predictions(spark, data_dir), second_load_from)
    return table.read()


def score_new_encounters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Backfill archived predictions, then run the champion on unscored current encounters."""
    warehouse = open_warehouse(spark, out_dir)
    registry = ModelRegistry(warehouse.models)
    table = warehouse.predictions
    triage_df = _materialize_triage(spark, data_dir)
    split_df = materialize(splits.assign_split(triage_df, HOLDOUT))
    next_load_no, _ = run_concurrently(
        spark,
        [
            partial(
                _merge_prediction_loads,
                table,
                _load_predictions(spark, data_dir),
                SECOND_LOAD_FROM,
            ),
            partial(
                release.ensure_champion,
                registry,
                filter_split(split_df, TRAIN),
                filter_split(split_df, TEST),
            ),
        ],
    )

    def add_load_metadata(scored_df: DataFrame) -> DataFrame:
        load_df = scored_df.withColumns(
            {"scored_at": lit(as_of), "load_no": lit(next_load_no)}
        )
        return load_df.select(table.schema().fieldNames())

    scoring.score_current_encounters(registry, triage_df, table, add_load_metadata)
    is_new = (col("load_no") == next_load_no).alias("is_new")
    return table.read().select(*ENCOUNTER_KEY, PREDICTION_COL, is_new)


def scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unscored current encounters, with their features where unambiguous."""
    layers = open_layers(spark, data_dir)
    unscored_df = scoring.unscored_encounters(
        layers.current_encounters(), layers.predictions()
    )
    return scoring.scoring_input(unscored_df, layers.triage_training())


def triage_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored predictions to the actual acuity, including past encounters."""
    return monitoring.model_quality(
        _load_predictions(spark, data_dir), _load_triage(spark, data_dir)
    )


def triage_predictions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored predictions for current encounters to the actual acuity."""
    layers = open_layers(spark, data_dir)
    return monitoring.current_predictions(
        layers.predictions(), layers.current_encounters()
    )


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored predictions per predicted acuity."""
    return monitoring.prediction_distribution(_load_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by model version, actual acuity and predicted acuity."""
    return monitoring.confusion_counts(
        _load_predictions(spark, data_dir), _load_triage(spark, data_dir)
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of stored predictions that match the actual acuity."""
    return monitoring.agreement(confusion_matrix(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, balanced accuracy and macro precision, recall and F1 per model version."""
    return monitoring.version_metrics(confusion_matrix(spark, data_dir))


def baseline_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model version beats the training set's majority-class baseline."""
    train_df = filter_split(
        splits.assign_split(_load_triage(spark, data_dir), HOLDOUT), TRAIN
    )
    return monitoring.baseline_gate(
        materialize(confusion_matrix(spark, data_dir)), train_df
    )
