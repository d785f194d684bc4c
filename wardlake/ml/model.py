"""Preprocessing, training, inference and persistence for the acuity model."""

from __future__ import annotations

import math
import sys
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    concat,
    element_at,
    greatest,
    least,
    lit,
    nvl,
    struct,
    zeroifnull,
)

from wardlake.layers.gold import LABEL
from wardlake.ml.algorithms import SCORES_COL, Algorithm, TrainingExamples
from wardlake.ml.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    CategoryIndex,
    Imputer,
    Scaler,
)
from wardlake.ml.splits import InsufficientDataError
from wardlake.ml.vectors import array_column_name, as_array
from wardlake.operators.layout import repartition_deterministically
from wardlake.sources.files import Location
from wardlake.sources.scratch import checkpoint

PREDICTION_COL = "predicted_triage_acuity"

_ROWS_PER_TASK = 250_000
# A forest's split search runs one task per input partition, so keep small datasets parallel too.
_MIN_TASKS = 6


def _sanitize_features(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the passthrough and feature columns, nulling out non-finite numeric features."""
    finite_exprs = [
        f"IF(abs(double({f})) < double('inf'), {f}, NULL) AS {f}"
        for f in NUMERIC_FEATURES
    ]
    return df.selectExpr(*passthrough_cols, *finite_exprs, *CATEGORICAL_FEATURES)


def _nominal_metadata(num_values: int) -> dict[str, Any]:
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


def _one_hot_encode(feature: str, size: int) -> Column:
    """One-hot encode a category index as an array of length ``size``; index ``size`` is all 0s."""
    index = col(feature).cast("int")
    zero = lit(0.0)
    one = array_repeat(lit(1.0), (index < size).cast("int"))
    return concat(array_repeat(zero, index), one, array_repeat(zero, size - 1 - index))


@dataclass(frozen=True)
class Preprocessing:
    """Preprocessing steps fitted on the training data.

    ``labels`` lists the observed acuities in ascending order; ``label_counts`` their row counts.
    """

    imputer: Imputer
    categories: CategoryIndex
    scaler: Scaler
    labels: list[int]
    label_counts: list[int]

    @classmethod
    def fit(cls, train: DataFrame) -> Preprocessing:
        if not (counts := dict(sorted(train.groupBy(LABEL).count().collect()))):
            raise InsufficientDataError("there are no training rows")
        features_df = _sanitize_features(train)
        imputer, categories = Imputer.fit(features_df)
        scaler = Scaler.fit(features_df.withColumns(imputer.filled())).rounded(6)
        return cls(imputer, categories, scaler, list(counts), list(counts.values()))

    @property
    def majority_label(self) -> int:
        """The most frequent training label, with ties broken by the lowest label."""
        return self.labels[self.label_counts.index(max(self.label_counts))]

    def as_numbers(self, df: DataFrame, passthrough_col: str) -> DataFrame:
        """Impute missing features and index the categoricals, retaining ``passthrough_col``."""
        imputed_df = _sanitize_features(df, passthrough_col).withColumns(
            self.imputer.filled()
        )
        return self.categories.with_positions(imputed_df)

    def as_vectors(self, indexed_df: DataFrame, passthrough_col: str) -> DataFrame:
        """Assemble z-scores and one-hot columns into ``features``, retaining ``passthrough_col``.

        Wide vectors are sparse. The same values are also added as a dense array for tree models.
        """
        max_float = lit(sys.float_info.max)
        z_scores = map(zeroifnull, self.scaler.z_scores().values())
        clipped_cols = (
            least(greatest(z, -max_float), max_float).alias(f)
            for f, z in zip(NUMERIC_FEATURES, z_scores)
        )
        # Unseen categories map to an extra index, which the encoder turns into all zeros.
        sizes = dict(sorted(self.categories.sizes.items()))
        index_cols = (
            nvl(f, lit(size)).alias(f, metadata=_nominal_metadata(size + 1))
            for f, size in sizes.items()
        )
        df = indexed_df.select(passthrough_col, *clipped_cols, *index_cols)
        one_hot_cols = [f"is_{f}" for f in sizes]
        if sizes:
            encoder = OneHotEncoder(inputCols=list(sizes), outputCols=one_hot_cols)
            df = encoder.fit(df).transform(df)
        assembler = VectorAssembler(
            inputCols=NUMERIC_FEATURES + one_hot_cols, outputCol="features"
        )
        dense = concat(
            array(*NUMERIC_FEATURES), *map(_one_hot_encode, sizes, sizes.values())
        )
        columns = (
            passthrough_col,
            "features",
            dense.alias(array_column_name("features")),
        )
        return assembler.transform(df).select(*columns)


@dataclass(frozen=True)
class AcuityModel:
    """A fitted classifier for raw features; handles missing values and unseen categories."""

    algorithm: str
    settings: dict[str, Any]
    preprocessing: Preprocessing
    classifier: PipelineModel

    def predict(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        """Add the predicted acuity as ``output_col``, leaving the input columns unchanged."""
        indexed_df = self.preprocessing.as_numbers(
            df.withColumn("_row", struct("*")), "_row"
        )
        scored_df = self.classifier.transform(
            self.preprocessing.as_vectors(indexed_df, "_row")
        )
        argmax = array_position("_scores", array_max("_scores")).cast("int")
        return scored_df.select(
            "_row", as_array(scored_df, SCORES_COL).alias("_scores")
        ).select(
            "_row.*",
            element_at(lit(self.preprocessing.labels), argmax).alias(output_col),
        )

    def save(self, model_dir: Location) -> None:
        """Save the classifier and its preprocessing to a new directory."""
        self.classifier.save((model_dir / "classifier").uri)
        preprocessing = self.preprocessing
        categories = self.preprocessing.categories
        categories.table.write.parquet((model_dir / "categories").uri)
        (model_dir / "model.json").write_json(
            {
                "algorithm": self.algorithm,
                "settings": self.settings,
                "imputer": asdict(preprocessing.imputer),
                "categories": {"sizes": categories.sizes, "modes": categories.modes},
                "scaler": asdict(preprocessing.scaler),
                "labels": preprocessing.labels,
                "label_counts": preprocessing.label_counts,
            }
        )

    @classmethod
    def load(cls, model_dir: Location) -> AcuityModel:
        metadata = (model_dir / "model.json").read_json()
        categories_df = model_dir.spark.read.parquet((model_dir / "categories").uri)
        preprocessing = Preprocessing(
            Imputer(**metadata["imputer"]),
            CategoryIndex(categories_df, **metadata["categories"]),
            Scaler(**metadata["scaler"]),
            metadata["labels"],
            metadata["label_counts"],
        )
        classifier = PipelineModel.load((model_dir / "classifier").uri)
        return cls(
            metadata["algorithm"], metadata["settings"], preprocessing, classifier
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is encoded once and reused across algorithms."""

    preprocessing: Preprocessing
    examples: TrainingExamples

    @classmethod
    def prepare(cls, train: DataFrame) -> TrainingSet:
        """Fit the preprocessing on all of ``train`` and encode its rows.

        Random sampling in Spark's tree models depends on partitioning and row order. Rows are
        therefore partitioned and sorted by value only, so that IDs, file order and cluster size
        cannot affect the model.
        """
        preprocessing = Preprocessing.fit(train)
        num_rows = sum(preprocessing.label_counts)
        num_classes = len(preprocessing.labels)
        num_partitions = max(_MIN_TASKS, math.ceil(num_rows / _ROWS_PER_TASK))
        indexed_df = repartition_deterministically(
            preprocessing.as_numbers(train, LABEL), num_partitions
        )
        label_position = array_position(lit(preprocessing.labels), col(LABEL)).cast(
            "int"
        )
        class_weights = lit(
            [num_rows / (num_classes * count) for count in preprocessing.label_counts]
        )
        encoded_df = preprocessing.as_vectors(checkpoint(indexed_df), LABEL).select(
            "features",
            array_column_name("features"),
            (label_position - 1)
            .cast("double")
            .alias("label", metadata=_nominal_metadata(max(2, num_classes))),
            element_at(class_weights, label_position).alias("weight"),
        )
        return cls(preprocessing, TrainingExamples(encoded_df, num_rows, num_classes))

    def fit(self, algorithm: Algorithm) -> AcuityModel:
        classifier = algorithm.fit(self.examples)
        return AcuityModel(
            algorithm.name, dict(algorithm.settings), self.preprocessing, classifier
        )


def fit_model(train: DataFrame, algorithm: Algorithm) -> AcuityModel:
    """Fit a model and its preprocessing on all of ``train``."""
    return TrainingSet.prepare(train).fit(algorithm)
