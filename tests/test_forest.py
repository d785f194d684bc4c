"""Tests for random forests and extra trees, using synthetic data with known optimal splits."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col

from tests.building import snapshot_file_stats, make_df
from wardlake.ml import forest
from wardlake.ml.algorithms import (
    EXTRA_TREES,
    RANDOM_FOREST,
    SCORES_COL,
    TrainingExamples,
)

WEIGHTS = np.array([1.0, 2.3, 0.7])


@pytest.fixture(scope="module")
def points():
    random = np.random.default_rng(5)
    features = random.integers(9, size=(600, 4)).astype(float)
    noisy_target = (
        features[:, 0] + features[:, 1] * (features[:, 2] > 3) + random.normal(size=600)
    )
    return features, np.digitize(noisy_target, [4, 8])


@pytest.fixture(scope="module")
def examples(spark, points):
    rows = [(row.tolist(), float(label), WEIGHTS[label]) for row, label in zip(*points)]
    df = make_df(spark, "features array<double>, label double, weight double", rows)
    return TrainingExamples(
        df.withColumn("features", array_to_vector(col("features"))), 600, 3
    )


def scores(model, examples):
    scored_df = model.transform(examples.rows).select(vector_to_array(col(SCORES_COL)))
    return np.array([row[0] for row in scored_df.collect()])


def brute_force_tree_probabilities(features, labels, depth, min_rows):
    def weighted_counts(mask):
        return np.bincount(labels[mask], minlength=3) * WEIGHTS

    def score_split(*masks):
        return sum(
            (weighted_counts(mask) ** 2).sum() / weighted_counts(mask).sum()
            for mask in masks
        )

    all_rows = np.ones(len(labels), bool)
    probabilities = np.tile(
        weighted_counts(all_rows) / weighted_counts(all_rows).sum(), (len(labels), 1)
    )
    left_masks = [
        column <= value for column in features.T for value in np.unique(column)
    ]
    left_masks = [
        left for left in left_masks if min(left.sum(), (~left).sum()) >= min_rows
    ]
    if depth and left_masks:
        best_split = max(left_masks, key=lambda left: score_split(left, ~left))
        for mask in (best_split, ~best_split):
            child_data = features[mask], labels[mask]
            probabilities[mask] = brute_force_tree_probabilities(
                *child_data, depth - 1, min_rows
            )
    return probabilities


def test_tree_splits_minimize_weighted_impurity(examples, points):
    settings = {
        "maxDepth": 3,
        "minInstancesPerNode": 40,
        "featureSubsetStrategy": "all",
    }
    model = EXTRA_TREES.with_settings(numTrees=1, **settings).fit(examples)
    expected = brute_force_tree_probabilities(*points, depth=3, min_rows=40)
    assert scores(model, examples) == pytest.approx(expected, abs=1e-6)


def test_forest_is_independent_of_partition_count(examples, monkeypatch):
    algorithm = RANDOM_FOREST.with_settings(numTrees=5, maxDepth=2)
    [baseline_model] = algorithm.fit(examples).stages
    monkeypatch.setattr(forest, "_BYTES_PER_TASK", 900)
    [repartitioned_model] = algorithm.fit(examples).stages
    assert all(map(np.array_equal, baseline_model.trees, repartitioned_model.trees))
    assert len(np.unique(baseline_model.trees.shares, axis=0)) == 5


def test_saved_forest_is_compact_and_preserves_settings_and_scores(examples, root):
    model = RANDOM_FOREST.with_settings(maxDepth=3).fit(examples)
    model.save((root / "model").uri)
    loaded_model = PipelineModel.load((root / "model").uri)
    assert (
        loaded_model.stages[0].getOrDefault("numTrees")
        == len(loaded_model.stages[0].trees.shares)
        == 96
    )
    assert np.array_equal(scores(loaded_model, examples), scores(model, examples))
    assert sum(size for size, _ in snapshot_file_stats(root.uri).values()) < 100_000
