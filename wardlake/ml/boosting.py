"""Multiclass gradient-boosted trees, with all classes trained in the same passes over binned rows.

Each class is boosted one-vs-rest following ``GBTClassifier``: regression trees are fitted to the
log loss gradient, and the first tree has full weight. That estimator is binary only, and caches
every row as objects, once per class. Here a row takes one byte per feature, nothing is cached,
and tasks return only histograms per node, feature and bin.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasMaxIter, HasStepSize
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlake.ml.forest import (
    NUM_BINS,
    TreeParams,
    TreeEnsemble,
    TreeEnsembleModel,
    binned,
)
from wardlake.ml.vectors import as_array
from wardlake.shipping import ship_library
from wardlake.sources.scratch import checkpoint

_LEAST_BYTES_PER_TASK = 1 << 18
_MOST_BYTES_PER_TASK = 64 << 20
# Residuals are quantized to multiples of this, so their sums are exact regardless of partitioning.
_RESOLUTION = 2.0**-24
# Smaller differences between child means are rounding error and do not justify a split.
_EPSILON = 1e-12


def _equal_frequency_bin_ends(weights: np.ndarray) -> list[int]:
    """Return the indices at which bins end, each closest to the next equal-weight quantile."""
    cum_weights, bin_ends = np.cumsum(weights), []
    for index in range(len(cum_weights) - 1):
        target = cum_weights[-1] / NUM_BINS * (len(bin_ends) + 1)
        if abs(cum_weights[index] - target) < abs(cum_weights[index + 1] - target):
            bin_ends.append(index)
    return bin_ends


def _find_leaf_indices(
    features: np.ndarray, cuts: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index. For shallow trees, evaluating every node is fastest."""
    positions = np.zeros(columns.shape[1], np.uint8)
    for level in range(len(features).bit_length() - 1):
        goes_right = np.zeros(len(positions), bool)
        for position, node in enumerate(range(1 << level, 2 << level)):
            goes_right |= (positions == position) & (
                columns[features[node]] > cuts[node]
            )
        positions += positions + goes_right
    return positions.astype(np.intp)


@dataclass(frozen=True)
class _LevelState:
    """The ``finished`` iterations and each class's partial tree; thresholds are bin indices."""

    finished: tuple[TreeEnsemble, ...]
    features: np.ndarray
    cuts: np.ndarray
    width: int
    min_rows: int

    @property
    def _shape(self) -> tuple[int, ...]:
        return 2, *self.features.shape, self.width, NUM_BINS

    def _residuals(
        self, label: int, columns: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        signs = (labels == label) * 2.0 - 1
        margins = np.zeros(len(labels))
        if not self.finished:
            return signs
        for features, cuts, leaf_values in self.finished:
            margins += leaf_values[label].take(
                _find_leaf_indices(features[label], cuts[label], columns)
            )
        return (
            np.rint(signs * (4 / _RESOLUTION) / (1 + np.exp(2 * signs * margins)))
            * _RESOLUTION
        )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's row counts and residual sums per class, node, feature and bin."""
        histograms = np.zeros(self._shape)
        size = self.features.shape[1] * NUM_BINS
        for block in (block for batch in batches for block in batch.to_pylist()):
            columns = (
                np.frombuffer(block["bins"], np.uint8).reshape(-1, self.width).T.copy()
            )
            labels = np.frombuffer(block["labels"], np.int16)
            for label, (counts, sums) in enumerate(zip(*histograms)):
                residuals = self._residuals(label, columns, labels)
                node_offsets = (
                    _find_leaf_indices(self.features[label], self.cuts[label], columns)
                    * NUM_BINS
                )
                for feature, column in enumerate(columns):
                    bin_indices = node_offsets + column
                    counts[:, feature] += np.bincount(bin_indices, None, size).reshape(
                        -1, NUM_BINS
                    )
                    sums[:, feature] += np.bincount(
                        bin_indices, residuals, size
                    ).reshape(-1, NUM_BINS)
        nonzero = np.flatnonzero(histograms)
        yield pa.record_batch([nonzero, histograms.take(nonzero)], ["cell", "total"])

    def grown(self, blocks_df: DataFrame) -> tuple[_LevelState, np.ndarray]:
        """Return the next level and its nodes' mean residuals, using one pass over the blocks.

        If no split improves a node, all of its rows go to its left child.
        """
        partials = blocks_df.mapInArrow(self.count, "cell long, total double").toArrow()
        histograms = np.bincount(
            partials["cell"], partials["total"], math.prod(self._shape)
        )
        left = (
            histograms.reshape(self._shape)
            .cumsum(axis=-1)
            .reshape(*self._shape[:3], -1)
        )
        counts, sums = np.stack([left, left[..., -1:] - left], axis=-1)
        means = sums / np.maximum(counts, 1)
        mean_diff = np.abs(means[..., 0] - means[..., 1])
        gains = mean_diff**2 * counts.prod(axis=-1)
        gains[(counts.min(axis=-1) < self.min_rows) | (mean_diff < _EPSILON)] = 0
        best_splits = np.where(
            gains.max(axis=-1) > 0, gains.argmax(axis=-1), NUM_BINS - 1
        )
        features = np.hstack(
            [self.features, (best_splits // NUM_BINS).astype(np.int32)]
        )
        cuts = np.hstack([self.cuts, (best_splits % NUM_BINS).astype(np.uint8)])
        child_means = np.take_along_axis(means, best_splits[..., None, None], axis=2)
        return replace(self, features=features, cuts=cuts), child_means.reshape(
            len(best_splits), -1
        )


def _repartition_blocks(blocks_df: DataFrame, size: int) -> DataFrame:
    """Repartition the blocks to bound partition size and balance tasks evenly across cores."""
    n_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(size / _MOST_BYTES_PER_TASK / n_cores)
    return checkpoint(
        blocks_df.repartition(
            min(n_partitions, math.ceil(size / _LEAST_BYTES_PER_TASK))
        )
    )


class _BoostingParams(TreeParams, HasMaxIter, HasStepSize):
    def __init__(self):
        super().__init__()
        self._setDefault(maxIter=20, stepSize=0.1)


class BoostedClassifier(Estimator, _BoostingParams):
    """Gradient-boosted tree classifier. Requires finite ``features`` and a zero-based ``label``."""

    def __init__(self, **settings: Any):
        super().__init__()
        self._set(**settings)

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        depth, min_rows = map(self.getOrDefault, ("maxDepth", "minInstancesPerNode"))
        if self.getMaxIter() < 1 or not 1 <= depth <= 8:
            raise ValueError(
                "boosting needs at least one iteration, and a depth from 1 to 8"
            )
        ship_library(dataset.sparkSession)
        train_df = dataset.select(
            as_array(dataset, "features").alias("values"),
            col("label").cast("short"),
            lit(1).alias("weight"),
        )
        n_rows, n_classes = train_df.agg(F.count("*"), F.max("label") + 1).first()
        bin_edges, blocks_df = binned(
            train_df, n_rows, self.getSeed() % 2**63, _equal_frequency_bin_ends
        )
        repartitioned_df = _repartition_blocks(blocks_df, n_rows * len(bin_edges))
        finished = ()
        roots = np.zeros((n_classes, 1), np.int32), np.zeros((n_classes, 1), np.uint8)
        for _ in range(self.getMaxIter()):
            level = _LevelState(finished, *roots, len(bin_edges), min_rows)
            for _ in range(depth):
                level, means = level.grown(repartitioned_df)
            leaf_values = means * (self.getStepSize() if finished else 1)
            finished += (TreeEnsemble(level.features, level.cuts, leaf_values),)
        features, cuts, leaf_values = map(np.concatenate, zip(*finished))
        class_mask = np.tile(np.eye(n_classes), (len(finished), 1))
        leaf_scores = (leaf_values[:, :, None] * class_mask[:, None]).reshape(
            len(leaf_values), -1
        )
        return self._copyValues(
            BoostedModel(TreeEnsemble(features, bin_edges[features, cuts], leaf_scores))
        )


class BoostedModel(TreeEnsembleModel, _BoostingParams):
    """Model fitted by ``BoostedClassifier``. Scores are the one-vs-rest margins of each class."""
