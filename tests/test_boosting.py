"""Tests for gradient boosting against Spark's binary GBTClassifier, using synthetic data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col

from tests.building import make_df
from wardlake.ml import boosting
from wardlake.ml.algorithms import GRADIENT_BOOSTING, SCORES_COL, TrainingExamples

SMALL_GBT = GRADIENT_BOOSTING.with_settings(maxIter=3, maxDepth=2)


@pytest.fixture(scope="module")
def examples(spark):
    random = np.random.default_rng(8)
    features = random.normal(size=(900, 3)).round(2)
    features[:, 2] = features[:, 2] > 0
    noisy_target = (
        features[:, 0] + features[:, 1] * features[:, 2] + random.normal(size=900) / 3
    )
    rows = zip(
        features.tolist(), np.digitize(noisy_target, [-1, -0.3, 0.3, 1]).astype(float)
    )
    df = make_df(spark, "features array<double>, label double", list(rows))
    return TrainingExamples(
        df.withColumn("features", array_to_vector(col("features"))), 900, 5
    )


def scores(model, df, column=SCORES_COL):
    scored_df = model.transform(df).select(vector_to_array(col(column)))
    return np.array([row[0] for row in scored_df.collect()])


def test_saved_model_margins_match_one_vs_rest_gbt(examples, root):
    SMALL_GBT.fit(examples).save((root / "model").uri)
    margins = scores(PipelineModel.load((root / "model").uri), examples.rows)
    for label in range(examples.classes):
        binary_df = examples.rows.withColumn(
            "label", (col("label") == label).cast("double")
        )
        binary_model = GBTClassifier(**SMALL_GBT.settings).fit(binary_df.coalesce(1))
        expected = scores(binary_model, binary_df, "rawPrediction")[:, 1]
        assert margins[:, label] == pytest.approx(expected, abs=1e-6)


def test_training_passes_are_shared_across_classes(spark, examples):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        SMALL_GBT.fit(examples)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 3 * 2 <= len(sc.statusTracker().getJobIdsForGroup("boosting")) < 3 * 2 * 5


def test_trees_are_independent_of_partition_count(examples, monkeypatch):
    [baseline_model] = SMALL_GBT.fit(examples).stages
    monkeypatch.setattr(boosting, "_LEAST_BYTES_PER_TASK", 900)
    [repartitioned_model] = SMALL_GBT.fit(examples).stages
    assert all(map(np.array_equal, baseline_model.trees, repartitioned_model.trees))
