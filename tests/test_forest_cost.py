"""Tests that forest training and scoring avoid redundant per-row work."""

import numpy as np
import pytest

from tests.building import get_physical_plan, values
from wardlake.ml import forest
from wardlake.ml.algorithms import RANDOM_FOREST
from wardlake.ml.features import NUMERIC_FEATURES
from wardlake.ml.model import PREDICTION_COL, TrainingSet
from wardlake.ml.vectors import as_array
from wardlake.operators import quantiles


@pytest.fixture(scope="module")
def triage(spark):
    """Return synthetic triage assessments; the last ten include nulls and unseen categories."""
    return spark.range(70).selectExpr(
        "id",
        *(
            f"IF(id < 65, id % {n}, NULL) AS {feature}"
            for n, feature in enumerate(NUMERIC_FEATURES, 2)
        ),
        "string(IF(id < 60, id % 3, id)) AS arrival_mode",
        "string(NULL) AS arrival_day",
        "IF(id < 62, 'F', 'M') AS sex",
        "int(1 + id % 3) AS triage_acuity",
    )


@pytest.fixture(scope="module")
def prepared(triage):
    return TrainingSet.prepare(triage.filter("id < 60"))


def test_feature_array_matches_feature_vector(triage, prepared):
    preprocessing = prepared.preprocessing
    features_df = preprocessing.as_vectors(preprocessing.as_numbers(triage, "id"), "id")
    vectors, arrays = zip(
        *features_df.select("features", as_array(features_df, "features")).collect()
    )
    assert np.array_equal([vector.toArray() for vector in vectors], arrays)


def test_forest_training_avoids_vector_conversion(prepared, monkeypatch):
    plans, original_binned = [], forest.binned

    def binned_spy(df, *args):
        plans.append(get_physical_plan(df))
        return original_binned(df, *args)

    monkeypatch.setattr(forest, "binned", binned_spy)
    prepared.fit(RANDOM_FOREST.with_settings(numTrees=2, maxDepth=1))
    assert ["UDF(" in plan for plan in plans] == [False]


def test_exact_medians_sketches_only_high_cardinality_columns(spark, monkeypatch):
    sketched_columns = set()
    original_sketch = quantiles._sketch

    def sketch_spy(column, bracket):
        sketched_columns.add(column)
        return original_sketch(column, bracket)

    monkeypatch.setattr(quantiles, "_sketch", sketch_spy)
    df = spark.range(1000).selectExpr("double(id % 5) AS few", "double(id) AS many")
    assert quantiles.exact_medians(df, df.columns, 1000, 100) == {
        "few": 2,
        "many": 499.5,
    }
    assert sketched_columns == {"many"}


def test_forest_scores_each_row_once_without_vector_conversion(triage, prepared):
    settings = {"numTrees": 3, "maxDepth": 2, "featureSubsetStrategy": "all"}
    scored_df = prepared.fit(RANDOM_FOREST.with_settings(**settings)).predict(
        triage.filter("id < 60")
    )
    plan = get_physical_plan(scored_df)
    assert (plan.count("ArrowEvalPython"), plan.count("UDF(")) == (1, 0)
    assert values(scored_df, "id", PREDICTION_COL) == [
        (n, 1 + n % 3) for n in range(60)
    ]


@pytest.mark.parametrize("count", [20, 500])
def test_histogram_without_bootstrap_counts_rows_once_and_skips_resampling(
    monkeypatch, count
):
    monkeypatch.delattr(forest._LevelState, "_copies")
    random = np.random.default_rng(2)
    bins = random.integers(forest.NUM_BINS, size=(count, 1), dtype=np.uint8)
    labels = random.integers(2, size=count, dtype=np.int16)
    root_split = np.zeros((1, 2), np.int32), np.full((1, 2), 9, np.uint8)
    level_state = forest._LevelState(
        *root_split, np.ones(2), 1, 1, min_rows=1, bootstrap=False, seed=0
    )
    expected = np.zeros((2, 2, forest.NUM_BINS))
    for (bin_index,), label in zip(bins, labels):
        expected[int(bin_index > 9), label, bin_index] += 1
    block = {"place": [0, 0], "bins": bins.tobytes(), "labels": labels.tobytes()}
    assert np.array_equal(
        level_state._histogram(0, [block, block]), 2 * expected.ravel()
    )
