"""Test the model lifecycle, using small models for decision logic and full models for accuracy."""

import json
import math
from dataclasses import replace
from pathlib import Path
from statistics import fmean, mode, pstdev

import pytest
import xxhash
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, format_string, lit, md5

from tests.building import at, snapshot_file_stats, make_df, values
from wardlake.feeds import TRIAGE
from wardlake.layers.access import Layers
from wardlake.ml import algorithms, metrics, queries, release, scoring, splits
from wardlake.ml.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    CategoryIndex,
    Scaler,
)
from wardlake.ml.model import PREDICTION_COL, AcuityModel, Preprocessing, fit_model
from wardlake.ml.registry import ModelRegistry
from wardlake.sources.scratch import materialize
from wardlake.sources.tables import AppendTable

SMALL_FOREST = algorithms.RANDOM_FOREST.with_settings(numTrees=8, maxDepth=4)


@pytest.fixture(scope="module")
def triage(spark, sample_dir):
    return materialize(Layers(spark, sample_dir).silver(TRIAGE))


@pytest.fixture(scope="module")
def train(triage):
    return splits.filter_split(
        splits.assign_split(triage, splits.HOLDOUT), splits.TRAIN
    )


@pytest.fixture(scope="module")
def held_out(triage):
    return splits.filter_split(splits.assign_split(triage, splits.HOLDOUT), splits.TEST)


@pytest.fixture(scope="module")
def model(train):
    return fit_model(train, SMALL_FOREST)


def relabel_model(model, labels):
    """Return a copy of the model with its output labels remapped to degrade its predictions."""
    return replace(model, preprocessing=replace(model.preprocessing, labels=labels))


def accuracy(pairs):
    return sum(actual == predicted for actual, predicted in pairs) / len(pairs)


def test_patient_leakage_across_splits_is_rejected(spark):
    rows = [("P1", "train", 1), ("P1", "test", 2), ("P2", "test", 1)]
    leaky_df = make_df(
        spark, "patient_id string, split string, triage_acuity int", rows
    )
    with pytest.raises(splits.InsufficientDataError, match="another split"):
        splits.verify_split(leaky_df, splits.HOLDOUT)


def test_constant_feature_is_standardized_to_zero(spark):
    constants = dict.fromkeys(NUMERIC_FEATURES, lit(36.6)) | dict.fromkeys(
        CATEGORICAL_FEATURES, lit("same")
    )
    for row_count in (23, 49, 1_001):
        df = spark.range(row_count, numPartitions=7).withColumns(constants)
        scaled_df = df.withColumns(Scaler.fit(df).z_scores())
        assert values(scaled_df, "age") == pytest.approx([0] * row_count, abs=1e-9)


def test_extreme_finite_values_are_preserved_and_standardized(spark, train):
    df = train.withColumn(
        "temperature_c", expr("IF(triage_acuity < 3, 1.7e308, -1.7e308)")
    )
    preprocessing = Preprocessing.fit(df)
    features_df = preprocessing.as_numbers(df, "event_id")
    assert set(values(features_df, "temperature_c")) == {1.7e308, -1.7e308}
    z_scores = values(
        features_df.withColumns(preprocessing.scaler.z_scores()), "temperature_c"
    )
    assert (fmean(z_scores), pstdev(z_scores)) == pytest.approx((0, 1), abs=1e-4)


def test_high_cardinality_feature_is_encoded_and_fitted(spark):
    df = spark.range(20_000).withColumns(
        dict.fromkeys(NUMERIC_FEATURES, col("id") % 2)
        | dict.fromkeys(CATEGORICAL_FEATURES, lit(None).cast("string"))
        | {"sex": format_string("%05d", "id"), "triage_acuity": expr("int(1 + id % 2)")}
    )
    sample_df = df.filter("id IN (0, 12345)")
    categories = CategoryIndex.fit(df)
    one_hot_df = categories.with_positions(sample_df).select(
        categories.spelled("sex").alias("sex")
    )
    assert values(one_hot_df, "sex") == [
        "0" * 12_345 + "1" + "0" * 7_654,
        "1" + "0" * 19_999,
    ]
    model = fit_model(df, algorithms.LOGISTIC_REGRESSION.with_settings(maxIter=3))
    assert values(model.predict(sample_df), "id", PREDICTION_COL) == [
        (0, 1),
        (12_345, 2),
    ]


def test_logistic_regression_predicts_in_session_with_observed_metrics(spark):
    df = spark.range(40).withColumns(
        dict.fromkeys(NUMERIC_FEATURES, col("id") % 2)
        | dict.fromkeys(CATEGORICAL_FEATURES, lit("same"))
        | {"triage_acuity": expr("int(1 + id % 2)")}
    )
    df.observe(Observation(), count("*")).collect()
    model = fit_model(df, algorithms.LOGISTIC_REGRESSION.with_settings(maxIter=3))
    assert accuracy(values(model.predict(df), "triage_acuity", PREDICTION_COL)) == 1


def test_metrics_match_hand_computed_values(spark):
    df = make_df(spark, "truth int, guess int", [(1, 1), (1, 1), (1, 9), (2, 1)])
    assert metrics.evaluate(df, "truth", {"model": col("guess")})[
        "model"
    ] == pytest.approx(
        {
            "accuracy": 1 / 2,
            "balanced_accuracy": 1 / 3,
            "precision_macro": 2 / 9,
            "recall_macro": 2 / 9,
            "f1_macro": 2 / 9,
        }
    )


@pytest.mark.parametrize(
    "f1, balanced, no_worse, beats",
    [
        (0.4, 0.3, True, True),
        (0.1 + 0.2, 0.9, True, False),
        (0.9, 0.29, False, False),
        (0.29, 0.9, False, False),
        (math.nan, 0.9, False, False),
        (math.inf, 0.9, False, False),
    ],
)
def test_promotion_and_baseline_gates(f1, balanced, no_worse, beats):
    scores = {"f1_macro": f1, "balanced_accuracy": balanced}
    reference_scores = {"f1_macro": 0.3, "balanced_accuracy": 0.3}
    assert metrics.no_worse(scores, reference_scores) == no_worse
    assert metrics.beats_baseline(scores, reference_scores) == beats


def macro_f1_and_balanced_accuracy(pairs):
    actual, predicted = zip(*pairs)
    tp = {label: pairs.count((label, label)) for label in {*actual, *predicted}}
    return (
        fmean(
            2 * n / (actual.count(label) + predicted.count(label))
            for label, n in tp.items()
        ),
        fmean(tp[label] / actual.count(label) for label in set(actual)),
    )


DEEP_TREE_PARAMS = {
    "maxDepth": 12,
    "minInstancesPerNode": 2,
    "weightCol": "weight",
    "seed": 42,
}
BOOSTED_TREE_PARAMS = {
    "stepSize": 0.08,
    "maxDepth": 4,
    "minInstancesPerNode": 15,
    "seed": 42,
}


@pytest.mark.parametrize(
    "query, settings",
    [
        (
            queries.train_random_forest,
            {"numTrees": 96, "bootstrap": True, **DEEP_TREE_PARAMS},
        ),
        (queries.train_logistic_regression, {"family": "multinomial", "maxIter": 250}),
        (
            queries.train_extra_trees,
            {"numTrees": 80, "bootstrap": False, **DEEP_TREE_PARAMS},
        ),
        (queries.train_gradient_boosting, {"maxIter": 30, **BOOSTED_TREE_PARAMS}),
    ],
)
def test_model_uses_expected_hyperparameters_and_beats_baseline_on_holdout(
    spark, sample_dir, train, held_out, monkeypatch, query, settings
):
    fitted_models = []

    def spy_fit_model(*args):
        fitted_models.append(fit_model(*args))
        return fitted_models[-1]

    monkeypatch.setattr(queries, "fit_model", spy_fit_model)
    predictions_df = query(spark, sample_dir)
    classifier = fitted_models[0].classifier.stages[0]
    assert {name: classifier.getOrDefault(name) for name in settings} == settings
    assert values(predictions_df, "event_id") == values(held_out, "event_id")
    pairs = values(predictions_df, release.ACTUAL_COL, PREDICTION_COL)
    majority_label = mode(values(train, "triage_acuity"))
    baseline_pairs = [(actual, majority_label) for actual, _ in pairs]
    f1, balanced_accuracy = macro_f1_and_balanced_accuracy(pairs)
    baseline_f1, baseline_balanced_accuracy = macro_f1_and_balanced_accuracy(
        baseline_pairs
    )
    assert f1 > baseline_f1 and balanced_accuracy >= baseline_balanced_accuracy
    assert accuracy(pairs) > max(0.5, accuracy(baseline_pairs))


def test_baseline_gate_failure_blocks_release_and_scoring(
    spark, sample_dir, model, root, monkeypatch
):
    constant_model = relabel_model(model, [model.preprocessing.majority_label] * 5)
    monkeypatch.setattr(release, "fit_model", lambda *_: constant_model)
    with pytest.raises(release.BaselineGateError):
        queries.train_release_score(spark, sample_dir, root.uri)
    assert ModelRegistry(root / "models/triage_acuity").champion_version() is None
    assert not (root / "gold").exists()


def test_model_is_invariant_to_event_ids_and_row_order(model, train, held_out):
    shuffled_df = train.withColumn("event_id", md5("event_id")).repartition(
        5, "event_id"
    )
    predictions_df = fit_model(shuffled_df, SMALL_FOREST).predict(
        model.predict(held_out), "again"
    )
    assert accuracy(values(predictions_df, PREDICTION_COL, "again")) == 1


def test_reloaded_model_predictions_match_even_for_invalid_features(
    model, held_out, root
):
    invalid_features = {
        "age": lit(None).cast("int"),
        "temperature_c": lit(math.inf),
        "shock_index": lit(math.nan),
        "arrival_mode": lit("never seen"),
    }
    df = held_out.unionByName(held_out.withColumns(invalid_features))
    model.save(root)
    predictions_df = AcuityModel.load(root).predict(model.predict(df), "loaded")
    pairs = values(predictions_df, PREDICTION_COL, "loaded")
    assert accuracy(pairs) == 1
    assert {label for label, _ in pairs} <= {1, 2, 3, 4, 5}


def test_single_class_data_blocks_release(triage, root):
    registry = ModelRegistry(root)
    with pytest.raises(splits.InsufficientDataError):
        release.train_and_release(registry, triage.withColumn("triage_acuity", lit(3)))
    assert registry.entries() == []
    with pytest.raises(scoring.NoChampionError):
        scoring.score_current_encounters(
            registry, triage, AppendTable(root / "predictions")
        )


def test_candidate_is_promoted_only_if_no_worse_than_champion(model, held_out, root):
    registry = ModelRegistry(root)
    labels = [model.preprocessing.majority_label] * 5
    candidates = [
        model,
        relabel_model(model, labels),
        relabel_model(model, [1, 2, 3, 4, 4]),
        model,
    ]
    outcomes = []
    for candidate in candidates:
        decision = release.challenge_champion(registry, candidate, held_out)
        outcomes.append(
            (decision.version, decision.promoted, registry.champion_version())
        )
    assert outcomes == [(1, True, 1), (None, False, 1), (2, False, 1), (3, True, 3)]

    log = json.dumps(registry.entries())
    assert not any(patient_id in log for patient_id in values(held_out, "patient_id"))


def test_corrupt_registry_log_is_not_treated_as_empty(root):
    registry = ModelRegistry(root)
    assert registry.champion_version() is None
    Path(root.uri, "log").mkdir()
    # Simulate a truncated log entry.
    Path(root.uri, "log/00000001.json").write_text('{"version": 1, "promo')
    with pytest.raises(json.JSONDecodeError):
        registry.champion_version()


def test_returning_patient_is_scored_once_per_encounter(model, triage, root):
    registry = ModelRegistry(root / "models")
    table = AppendTable(root / "predictions")
    registry.register(model, promoted=True)
    assert scoring.score_current_encounters(registry, triage, table) > 0

    stats_before = snapshot_file_stats(table.location.uri)
    assert scoring.score_current_encounters(registry, triage, table) == 0
    assert snapshot_file_stats(table.location.uri) == stats_before

    return_visit = {"encounter_id": lit("again"), "event_ts": lit(at(days=30))}
    updated_df = triage.unionByName(
        triage.orderBy("event_id").limit(1).withColumns(return_visit)
    )
    assert scoring.score_current_encounters(registry, updated_df, table) == 1


def test_comparison_tests_only_best_model_and_does_not_promote(
    spark, sample_dir, triage, root
):
    registry = ModelRegistry(root / "models/triage_acuity")
    results = {
        row.model: row
        for row in queries.compare_models(spark, sample_dir, root.uri).collect()
    }
    baseline = results.pop("majority_class_baseline")
    assert set(results) == {
        "logistic_regression",
        "random_forest",
        "extra_trees",
        "gradient_boosting",
    }
    best, *others = sorted(
        results.values(), key=lambda row: (-row.validation_macro_f1, row.model)
    )

    assert [row.chosen for row in (best, *others, baseline)] == [True] + [False] * 4
    assert best.test_macro_f1 > baseline.test_macro_f1
    assert {(row.test_macro_f1, row.test_balanced_accuracy) for row in others} == {
        (None, None)
    }
    assert [row.beats_baseline for row in (best, *others, baseline)] == [True] * 4 + [
        False
    ]
    total_rows = best.train_rows + best.validation_rows + best.test_rows
    assert total_rows == splits.filter_labelled(triage).count()
    assert registry.champion_version() is None
    assert set(registry.entries()[0]["fit_seconds"]) == set(results)


@pytest.mark.parametrize("has_incumbent", [True, False])
def test_approved_prediction_comes_from_champion(
    spark, sample_dir, root, has_incumbent
):
    trained_at = at(days=-1 if has_incumbent else -100)
    rows = queries.champion_challenger(
        spark, sample_dir, root.uri, trained_at
    ).collect()
    [promoted] = {row.promoted for row in rows}
    champion_col = "candidate_prediction" if promoted else "incumbent_prediction"
    assert all(row.approved_prediction == row[champion_col] is not None for row in rows)
    assert all((row.incumbent_prediction is not None) == has_incumbent for row in rows)
    champion_version = ModelRegistry(root / "models/triage_acuity").champion_version()
    assert champion_version == has_incumbent + promoted
