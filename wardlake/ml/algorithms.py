"""The four classifiers and their hyperparameters.

Each is fitted on rows of ``features``, a zero-based ``label`` and a class-balancing ``weight``,
and returns pipeline stages that add a vector with one score per class.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from wardlake.ml.boosting import BoostedClassifier
from wardlake.ml.forest import ForestClassifier
from wardlake.ml.splits import SEED
from wardlake.sources.scratch import ScratchFolder

SCORES_COL = "class_scores"

_MIN_ROWS_PER_LIGHT_TASK = 20_000


@dataclass(frozen=True)
class TrainingExamples:
    """Encoded training rows, with the row count and the number of classes."""

    rows: DataFrame
    count: int
    classes: int

    def for_many_passes(self) -> DataFrame:
        """Coalesce the rows to reduce task startup overhead across hundreds of cheap passes."""
        return self.rows.coalesce(math.ceil(self.count / _MIN_ROWS_PER_LIGHT_TASK))


@dataclass(frozen=True)
class Algorithm:
    """A named training function and the hyperparameters that it passes to its estimator."""

    name: str
    trainer: Callable[..., list[Transformer]]
    settings: Mapping[str, Any]

    def fit(self, examples: TrainingExamples) -> PipelineModel:
        return PipelineModel(self.trainer(examples, **self.settings))

    def with_settings(self, **overrides: Any) -> Algorithm:
        return replace(self, settings={**self.settings, **overrides})


def _disable_extra_outputs(
    model: Transformer, output_col: str = SCORES_COL
) -> Transformer:
    """Output only raw predictions; each extra output would ship the model to the tasks again."""
    return (
        model.setRawPredictionCol(output_col).setProbabilityCol("").setPredictionCol("")
    )


def _fit_forest(examples: TrainingExamples, **settings: Any) -> list[Transformer]:
    forest = ForestClassifier(
        weightCol="weight", rawPredictionCol=SCORES_COL, **settings
    )
    return [forest.fit(examples.rows)]


def _fit_logistic_regression(
    examples: TrainingExamples, l2: float, **settings: Any
) -> list[Transformer]:
    # Spark regularizes the mean loss, so a penalty on the summed loss is divided by the row count.
    estimator = LogisticRegression(
        family="multinomial",
        regParam=l2 / examples.count,
        standardization=False,
        **settings,
    )
    model = estimator.fit(examples.for_many_passes())
    # Save and reload the model to drop its training summary. Otherwise the summary and its session
    # are serialized to the tasks, which fails once the session has observed metrics.
    path = (ScratchFolder(examples.rows.sparkSession) / "model").uri
    model.save(path)
    return [_disable_extra_outputs(type(model).load(path))]


def _fit_gradient_boosting(
    examples: TrainingExamples, **settings: Any
) -> list[Transformer]:
    return [
        BoostedClassifier(rawPredictionCol=SCORES_COL, **settings).fit(examples.rows)
    ]


_TREE_PARAMS = {
    "maxDepth": 12,
    "minInstancesPerNode": 2,
    "featureSubsetStrategy": "sqrt",
    "seed": SEED,
}

RANDOM_FOREST = Algorithm(
    "random_forest", _fit_forest, {"numTrees": 96, **_TREE_PARAMS}
)
# Every tree is trained on all rows; the trees differ by the random feature subset at each node.
EXTRA_TREES = Algorithm(
    "extra_trees", _fit_forest, {"numTrees": 80, "bootstrap": False, **_TREE_PARAMS}
)
LOGISTIC_REGRESSION = Algorithm(
    "logistic_regression",
    _fit_logistic_regression,
    {"l2": 1.0, "maxIter": 250, "tol": 1e-4},
)
# Each iteration takes four passes over the data, and later iterations add little accuracy.
GRADIENT_BOOSTING = Algorithm(
    "gradient_boosting",
    _fit_gradient_boosting,
    {
        "maxIter": 30,
        "stepSize": 0.08,
        "maxDepth": 4,
        "minInstancesPerNode": 15,
        "seed": SEED,
    },
)

ALGORITHMS = (LOGISTIC_REGRESSION, RANDOM_FOREST, EXTRA_TREES, GRADIENT_BOOSTING)
