"""Model evaluation on held-out patients, release gates and model comparison."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardlake.feeds import BOOLEAN, DOUBLE, ENCOUNTER_KEY, LONG, STRING, build_schema
from wardlake.layers.gold import LABEL
from wardlake.ml import splits
from wardlake.ml.algorithms import ALGORITHMS, RANDOM_FOREST, Algorithm
from wardlake.ml.metrics import BASELINE, Scores, beats_baseline, evaluate, no_worse
from wardlake.ml.model import AcuityModel, TrainingSet, fit_model
from wardlake.ml.registry import ModelRegistry
from wardlake.ml.splits import TEST, TRAIN, VALIDATION, filter_split
from wardlake.session import run_concurrently
from wardlake.sources.scratch import materialize

log = logging.getLogger(__name__)

ACTUAL_COL = "actual_triage_acuity"
CANDIDATE, INCUMBENT = "candidate", "incumbent"

LEADERBOARD_SCHEMA = build_schema(
    model=STRING,
    train_rows=LONG,
    validation_rows=LONG,
    test_rows=LONG,
    validation_macro_f1=DOUBLE,
    validation_balanced_accuracy=DOUBLE,
    test_macro_f1=DOUBLE,
    test_balanced_accuracy=DOUBLE,
    chosen=BOOLEAN,
    beats_baseline=BOOLEAN,
)


class BaselineGateError(RuntimeError):
    """The candidate did not beat the majority-class baseline."""


@dataclass(frozen=True)
class Evaluation:
    """Held-out rows with one prediction column per model, and the scores of each model."""

    predictions: DataFrame
    scores: dict[str, Scores]


@dataclass(frozen=True)
class ReleaseDecision:
    """A candidate's release outcome. ``version`` is None if it failed the baseline gate."""

    evaluation: Evaluation
    version: int | None
    promoted: bool


def evaluate_models(
    models: Mapping[str, AcuityModel], held_out: DataFrame
) -> Evaluation:
    """Evaluate the models and the first model's majority-class baseline on the same rows."""
    for name, model in models.items():
        held_out = model.predict(held_out, name)
    actual = col(LABEL).alias(ACTUAL_COL)
    predictions = materialize(
        held_out.select("event_id", *ENCOUNTER_KEY, actual, *models)
    )
    majority_label = next(iter(models.values())).preprocessing.majority_label
    prediction_cols = {name: col(name) for name in models} | {
        BASELINE: lit(majority_label)
    }
    scores = evaluate(predictions, ACTUAL_COL, prediction_cols)
    log.info("held-out metrics: %s", scores)
    return Evaluation(predictions, scores)


def challenge_champion(
    registry: ModelRegistry,
    candidate: AcuityModel,
    test: DataFrame,
    run_id: str | None = None,
) -> ReleaseDecision:
    """Apply the baseline and champion gates to a candidate, and log the outcome.

    It must beat the baseline to be registered, and be no worse than the champion to be promoted.
    The champion is re-evaluated on ``test``, since its logged metrics come from different rows.
    """
    models = {CANDIDATE: candidate}
    if (champion_version := registry.champion_version()) is not None:
        models[INCUMBENT] = registry.load(champion_version)
    evaluation = evaluate_models(models, test)
    scores = evaluation.scores
    details = {
        "run_id": run_id,
        "challenged_version": champion_version,
        "metrics": scores,
    }
    if not beats_baseline(scores[CANDIDATE], scores[BASELINE]):
        model_metadata = {
            "algorithm": candidate.algorithm,
            "settings": candidate.settings,
        }
        registry.record(version=None, promoted=False, **model_metadata, **details)
        return ReleaseDecision(evaluation, None, False)
    promoted = champion_version is None or no_worse(
        scores[CANDIDATE], scores[INCUMBENT]
    )
    return ReleaseDecision(
        evaluation, registry.register(candidate, promoted, **details), promoted
    )


def ensure_champion(
    registry: ModelRegistry,
    train: DataFrame,
    test: DataFrame,
    algorithm: Algorithm = RANDOM_FOREST,
) -> None:
    """Bootstrap a champion without release gates, e.g. when adopting a model already in use.

    Does nothing if a champion already exists or the training set is empty.
    """
    if registry.champion_version() is None and not train.isEmpty():
        model = fit_model(train, algorithm)
        scores = evaluate_models({CANDIDATE: model}, test).scores
        registry.register(model, promoted=True, metrics=scores)


def train_and_release(
    registry: ModelRegistry,
    triage: DataFrame,
    algorithm: Algorithm = RANDOM_FOREST,
    run_id: str | None = None,
) -> ReleaseDecision:
    """Fit a candidate on silver triage data and apply the release gates.

    On ``InsufficientDataError`` or ``BaselineGateError``, the champion is left unchanged.
    """
    split_df = materialize(splits.assign_split(triage, splits.HOLDOUT))
    splits.require_ready(split_df, splits.HOLDOUT)
    candidate = fit_model(filter_split(split_df, TRAIN), algorithm)
    decision = challenge_champion(
        registry, candidate, filter_split(split_df, TEST), run_id
    )
    if decision.version is None:
        raise BaselineGateError(
            f"the model did not beat the baseline: {decision.evaluation.scores}"
        )
    return decision


def _timed_fit(
    prepared: TrainingSet, algorithm: Algorithm
) -> tuple[AcuityModel, float]:
    start_time = time.perf_counter()
    return prepared.fit(algorithm), time.perf_counter() - start_time


def compare_models(
    registry: ModelRegistry,
    triage: DataFrame,
    algorithms: Sequence[Algorithm] = ALGORITHMS,
) -> DataFrame:
    """Return a leaderboard of the algorithms and the baseline; no model is registered or promoted.

    The best model is selected on the validation split. Only that model and the baseline are
    evaluated on the test split, which keeps the test scores unbiased. The models are fitted
    concurrently, so the logged fit times include resource contention.
    """
    spark = triage.sparkSession
    split_df = materialize(splits.assign_split(triage, splits.THREE_WAY))
    split_stats = splits.require_ready(split_df, splits.THREE_WAY)
    prepared = TrainingSet.prepare(filter_split(split_df, TRAIN))
    fit_results = run_concurrently(
        spark, [partial(_timed_fit, prepared, a) for a in algorithms]
    )
    models = {model.algorithm: model for model, _ in fit_results}
    val_scores = evaluate_models(models, filter_split(split_df, VALIDATION)).scores
    best = min(models, key=lambda name: (-val_scores[name]["f1_macro"], name))
    test_scores = evaluate_models(
        {best: models[best]}, filter_split(split_df, TEST)
    ).scores

    fit_times = {model.algorithm: seconds for model, seconds in fit_results}
    log.info("chose %s; seconds to fit: %s", best, fit_times)
    results = {
        "chosen": best,
        "fit_seconds": fit_times,
        VALIDATION: val_scores,
        TEST: test_scores,
    }
    registry.record(version=None, promoted=False, **results)
    leaderboard = [
        (
            name,
            *(split_stats[split].row_count for split in (TRAIN, VALIDATION, TEST)),
            scores["f1_macro"],
            scores["balanced_accuracy"],
            test_scores.get(name, {}).get("f1_macro"),
            test_scores.get(name, {}).get("balanced_accuracy"),
            name == best,
            beats_baseline(scores, val_scores[BASELINE]),
        )
        for name, scores in val_scores.items()
    ]
    return spark.createDataFrame(leaderboard, LEADERBOARD_SCHEMA)
