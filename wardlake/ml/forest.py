"""Random forests trained level by level from histograms aggregated in Spark.

Features are binned once and stored in blocks at one byte per value. For each level, every task
computes class counts per node, feature and bin for its blocks. The histograms are shuffled by
tree, and each tree's task selects the splits that minimize Gini impurity. Only the selected
splits are collected to the driver.

Counts are integers, so the result doesn't depend on how blocks are assigned to tasks. A forest
is stored as three arrays: with one object per node, as in ``RandomForestClassifier``, deep
forests are much slower to train, broadcast and save.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasRawPredictionCol, HasSeed, HasWeightCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from wardlake.ml.vectors import array_column_name, as_array
from wardlake.shipping import ship_library
from wardlake.sources.scratch import checkpoint

NUM_BINS = 32
# Sample size for computing bin edges only. The trees are trained on all rows.
_EDGE_SAMPLE_ROWS = 10_000
_BYTES_PER_BLOCK = 1 << 20
_BYTES_PER_TASK = 48 << 20
# Minimum relative gain required to split; anything smaller is floating-point error.
_MIN_GAIN = 1e-12

_FEATURES_PER_NODE = {"all": float, "sqrt": math.sqrt, "log2": math.log2}

# Maps a random 16-bit integer to a row's bootstrap sample count (Poisson, mean 1).
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int32)

# Takes the weights of a feature's sorted values and returns the indices at which bins end.
BinningStrategy = Callable[[np.ndarray], Sequence[int]]


class TreeEnsemble(NamedTuple):
    """Decision trees stored as arrays with one row per tree.

    The root is node 1. A sample moves from node ``n`` to ``2n``, or to ``2n + 1`` if the node's
    feature exceeds its threshold. Unsplit nodes have an infinite threshold. ``shares`` holds the
    class probabilities of the leaves, flattened in node order.
    """

    features: np.ndarray
    thresholds: np.ndarray
    shares: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's class probabilities, summed over all trees."""
        num_leaves = self.features.shape[1]
        starts = np.arange(len(rows)) * rows.shape[1]
        total = np.zeros((len(rows), self.shares.shape[1] // num_leaves))
        for features, thresholds, class_probs in zip(*self):
            leaf_indices = _traverse_tree(features, thresholds, rows.ravel(), starts)
            total += _take_unchecked(class_probs.reshape(num_leaves, -1), leaf_indices)
        return total


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Take values at indices known to be valid; bounds checks would dominate the runtime."""
    return values.take(places, axis=0, mode="wrap")


def _traverse_tree(
    features: np.ndarray, thresholds: np.ndarray, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index, given row offsets ``starts`` into the flat ``values``."""
    nodes = np.ones(len(starts), np.intp)
    features = features.astype(np.intp)
    for _ in range(len(features).bit_length() - 1):
        indices = _take_unchecked(features, nodes)
        indices += starts
        go_right = _take_unchecked(values, indices) > _take_unchecked(thresholds, nodes)
        nodes += nodes
        nodes += go_right
    return nodes - len(features)


def _update_histogram(
    counts: np.ndarray, cells: np.ndarray, sample_counts: np.ndarray | None
) -> None:
    """Increment each row's histogram cell in place by its sample count (1 if not given)."""
    if sample_counts is None and len(counts) <= len(cells):
        counts += np.bincount(cells, minlength=len(counts))
    else:
        np.add.at(
            counts, cells, np.int32(1) if sample_counts is None else sample_counts
        )


def _list_array_to_matrix(array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    return array.flatten().to_numpy().reshape(len(array), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix[0].size
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _nearest_quantiles(weights: np.ndarray) -> np.ndarray:
    cdf = np.cumsum(weights)[:-1, None] / weights.sum()
    return np.unique(np.abs(cdf - np.arange(1, NUM_BINS) / NUM_BINS).argmin(axis=0))


def _compute_bin_edges(sample_df: DataFrame, bin_ends: BinningStrategy) -> np.ndarray:
    """Compute upper edges of roughly equal-weight bins per feature; unused edges are infinite."""
    value_weights = (
        sample_df.select(posexplode("values").alias("feature", "value"), "weight")
        .groupBy("feature", "value")
        .agg(F.sum(col("weight").cast("decimal(28, 8)")).cast("double"))
        .toArrow()
        .sort_by([("feature", "ascending"), ("value", "ascending")])
    )
    features, *columns = (column.to_numpy() for column in value_weights.columns)
    per_feature = (
        np.split(column, np.flatnonzero(np.diff(features)) + 1) for column in columns
    )
    edges = np.full((features[-1] + 1, NUM_BINS), np.inf)
    for feature_edges, (values, weights) in zip(edges, zip(*per_feature)):
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(midpoints) >= NUM_BINS:
            midpoints = midpoints[bin_ends(weights)]
        feature_edges[: len(midpoints)] = midpoints
    return edges


def _blocks(
    edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a partition as blocks of bin indices; the block ID ``place`` seeds bootstrapping."""
    bins, labels = [], []
    for batch in batches:
        columns = map(np.searchsorted, edges, _list_array_to_matrix(batch["values"]).T)
        bins.append(np.column_stack(list(columns)).astype(np.uint8))
        labels.append(batch["label"].to_numpy())
    if not bins:
        return
    bins, labels = np.concatenate(bins), np.concatenate(labels)
    rows_per_block = math.ceil(_BYTES_PER_BLOCK / len(edges))
    for start in range(0, len(labels), rows_per_block):
        payload = (
            [array[start : start + rows_per_block].tobytes()]
            for array in (bins, labels)
        )
        block_id = [TaskContext.get().partitionId(), start]
        yield pa.record_batch([[block_id], *payload], ["place", "bins", "labels"])


def binned(
    rows: DataFrame,
    count: int,
    seed: int,
    bin_ends: BinningStrategy = _nearest_quantiles,
) -> tuple[np.ndarray, DataFrame]:
    """Return the bin edges and all ``count`` rows of ``values`` and ``label`` as binned blocks."""
    edges = _compute_bin_edges(
        rows.sample(min(1.0, _EDGE_SAMPLE_ROWS / count), seed), bin_ends
    )
    schema = "place array<long>, bins binary, labels binary"
    return edges, rows.mapInArrow(partial(_blocks, edges), schema)


@dataclass(frozen=True)
class _LevelState:
    """Partially trained trees and their hyperparameters; ``cuts`` holds the split bin indices."""

    features: np.ndarray
    cuts: np.ndarray
    class_weights: np.ndarray
    width: int
    features_per_node: int
    min_rows: int
    bootstrap: bool
    seed: int

    @property
    def _shape(self) -> tuple[int, int, int, int]:
        return (
            self.features_per_node,
            self.features.shape[1],
            len(self.class_weights),
            NUM_BINS,
        )

    def _offered(self, tree: int) -> np.ndarray:
        """Sample distinct candidate features for each node in the level (Floyd's algorithm)."""
        num_candidates, num_nodes, *_ = self._shape
        rng = np.random.default_rng([self.seed, 0, tree, num_nodes])
        candidates = np.empty((num_candidates, num_nodes), np.intp)
        for i, max_index in enumerate(range(self.width - num_candidates, self.width)):
            sampled = rng.integers(max_index + 1, size=num_nodes)
            candidates[i] = np.where(
                (candidates[:i] == sampled).any(axis=0), max_index, sampled
            )
        return candidates

    def _copies(self, tree: int, place: list[int], rows: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, 1, tree, *place])
        return _take_unchecked(
            _POISSON_LOOKUP, rng.integers(1 << 16, size=rows, dtype=np.uint16)
        )

    def _sample(
        self, tree: int, block: dict[str, Any]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Sample a block for a tree; return row offsets, labels and bootstrap counts (or None)."""
        labels = np.frombuffer(block["labels"], np.int16)
        if not self.bootstrap:
            return np.arange(0, len(block["bins"]), self.width), labels, None
        sample_counts = self._copies(tree, block["place"], len(labels))
        rows = np.flatnonzero(sample_counts > 0)
        return (
            rows * self.width,
            _take_unchecked(labels, rows),
            _take_unchecked(sample_counts, rows),
        )

    def _histogram(self, tree: int, blocks: list[dict[str, Any]]) -> np.ndarray:
        candidates = self._offered(tree)
        counts = np.zeros(self._shape, np.int32).reshape(len(candidates), -1)
        for block in blocks:
            bins = np.frombuffer(block["bins"], np.uint8)
            starts, labels, sample_counts = self._sample(tree, block)
            nodes = _traverse_tree(self.features[tree], self.cuts[tree], bins, starts)
            bin_offsets = (nodes * len(self.class_weights) + labels) * NUM_BINS
            for hist, features in zip(counts, candidates):
                indices = _take_unchecked(features, nodes)
                indices += starts
                _update_histogram(
                    hist,
                    np.add(bin_offsets, _take_unchecked(bins, indices), out=indices),
                    sample_counts,
                )
        return counts.ravel()

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a sparse histogram with delta-encoded indices for each of the task's trees."""
        blocks = [block for batch in batches for block in batch.to_pylist()]
        for tree in {tree for block in blocks for tree in block["trees"]}:
            counts = self._histogram(
                tree, [block for block in blocks if tree in block["trees"]]
            )
            cells = np.flatnonzero(counts > 0)
            deltas = np.diff(cells, prepend=0).astype(np.int32)
            columns = [
                [tree],
                _matrix_to_list_array(deltas[None]),
                _matrix_to_list_array(counts[None, cells]),
            ]
            yield pa.record_batch(columns, ["tree", "gaps", "counts"])

    def _purity(self, counts: np.ndarray) -> np.ndarray:
        weights = counts * self.class_weights[:, None, None]
        return (weights * weights).sum(axis=0) / np.maximum(weights.sum(axis=0), 1e-300)

    def split(self, histograms: pa.Table) -> pa.Table:
        """Find one tree's best splits and the class probabilities of the resulting child nodes.

        If no candidate feature reduces a node's impurity, all its rows go to its left child.
        """
        tree, (num_candidates, num_nodes, num_classes, _) = (
            histograms["tree"][0].as_py(),
            self._shape,
        )
        counts = np.zeros(self._shape, np.int64)
        for deltas, partial_counts in zip(histograms["gaps"], histograms["counts"]):
            counts.reshape(-1)[
                np.cumsum(deltas.values.to_numpy())
            ] += partial_counts.values.to_numpy()
        nonempty = np.flatnonzero(counts[0].any(axis=(1, 2)))
        left = counts[:, nonempty].cumsum(axis=3).swapaxes(0, 2)
        left = left.reshape(num_classes, len(nonempty), num_candidates * NUM_BINS)
        parent = left[:, :, -1:]
        right = parent - left
        gains = (self._purity(left) + self._purity(right)) / self._purity(parent) - 1
        gains[np.minimum(left.sum(axis=0), right.sum(axis=0)) < self.min_rows] = 0

        best = np.full(num_nodes, NUM_BINS - 1)
        class_probs = np.zeros((num_nodes, 2, num_classes), np.float32)
        best[nonempty] = np.where(
            gains.max(axis=1) > _MIN_GAIN, gains.argmax(axis=1), NUM_BINS - 1
        )
        for child, child_counts in enumerate((left, right)):
            weights = (
                child_counts[:, np.arange(len(nonempty)), best[nonempty]].T
                * self.class_weights
            )
            class_probs[nonempty, child] = weights / np.maximum(
                weights.sum(axis=1)[:, None], 1e-300
            )
        features = self._offered(tree)[best // NUM_BINS, np.arange(num_nodes)]
        split_arrays = (
            features.astype(np.int32),
            (best % NUM_BINS).astype(np.int8),
            class_probs,
        )
        columns = [
            [tree],
            *(_matrix_to_list_array(array[None]) for array in split_arrays),
        ]
        return pa.table(columns, ["tree", "features", "cuts", "shares"])

    def grown(self, blocks_df: DataFrame) -> tuple[_LevelState, np.ndarray]:
        """Grow one level in a single pass; return the new state and its class probabilities."""
        schema = "tree long, features array<int>, cuts array<byte>, shares array<float>"
        splits = (
            blocks_df.mapInArrow(
                self.count, "tree long, gaps array<int>, counts array<int>"
            )
            .repartition(blocks_df.sparkSession.sparkContext.defaultParallelism, "tree")
            .groupBy("tree")
            .applyInArrow(lambda histograms: self.split(histograms), schema)
            .toArrow()
            .sort_by("tree")
        )
        features = np.hstack([self.features, _list_array_to_matrix(splits["features"])])
        split_bins = np.hstack(
            [self.cuts, _list_array_to_matrix(splits["cuts"]).view(np.uint8)]
        )
        return replace(self, features=features, cuts=split_bins), _list_array_to_matrix(
            splits["shares"]
        )


def _repartition_blocks(blocks_df: DataFrame, size: int, num_trees: int) -> DataFrame:
    """Repartition blocks so each task gets a size-bounded shard and a group of trees.

    Larger shards mean fewer histograms to shuffle, so extra parallelism comes from replicating
    each shard across groups of trees.
    """
    num_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(size / _BYTES_PER_TASK)
    num_groups = min(num_trees, math.ceil(num_cores * min(num_shards, 4) / num_shards))
    shard = pmod(xxhash64("place"), lit(num_shards))
    replicated_df = blocks_df.withColumn("group", explode(lit(list(range(num_groups)))))
    partitioned_df = replicated_df.repartitionById(
        num_shards * num_groups, (shard * num_groups + col("group")).cast("int")
    )
    assigned_trees = sequence("group", lit(num_trees - 1), lit(num_groups))
    return checkpoint(
        partitioned_df.select(*blocks_df.columns, assigned_trees.alias("trees"))
    )


class TreeParams(HasSeed, HasRawPredictionCol):
    maxDepth = Param(
        Params._dummy(), "maxDepth", "the most splits between root and leaf"
    )
    minInstancesPerNode = Param(
        Params._dummy(), "minInstancesPerNode", "the fewest rows in a leaf"
    )

    def __init__(self):
        super().__init__()
        self._setDefault(maxDepth=5, minInstancesPerNode=1, seed=0)


class _ForestParams(TreeParams, HasWeightCol):
    numTrees = Param(Params._dummy(), "numTrees", "the number of trees")
    featureSubsetStrategy = Param(
        Params._dummy(), "featureSubsetStrategy", "all, sqrt or log2"
    )
    bootstrap = Param(
        Params._dummy(), "bootstrap", "whether each tree resamples the rows"
    )

    def __init__(self):
        super().__init__()
        self._setDefault(numTrees=20, featureSubsetStrategy="sqrt", bootstrap=True)


class ForestClassifier(Estimator, _ForestParams):
    """Forest estimator; expects finite ``features``, a zero-based ``label`` and class weights."""

    def __init__(self, **settings: Any):
        super().__init__()
        self._set(**settings)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        get_param = self.getOrDefault
        seed = self.getSeed() % 2**63
        num_trees = get_param("numTrees")
        max_depth = get_param("maxDepth")
        if num_trees < 1 or not 1 <= max_depth <= 16:
            raise ValueError(
                "a forest needs at least one tree, and a depth from 1 to 16"
            )
        ship_library(dataset.sparkSession)
        train_df = dataset.select(
            as_array(dataset, "features").alias("values"),
            col("label").cast("short"),
            col(self.getWeightCol()).alias("weight"),
        )
        class_stats = (
            train_df.groupBy("label").agg(F.count("*"), F.max("weight")).collect()
        )
        labels, class_counts, weights = map(list, zip(*class_stats))
        edges, blocks_df = binned(train_df, sum(class_counts), seed)
        partitioned_df = _repartition_blocks(
            blocks_df, sum(class_counts) * len(edges), num_trees
        )
        features_per_node = _FEATURES_PER_NODE[get_param("featureSubsetStrategy")](
            len(edges)
        )
        state = _LevelState(
            features=np.zeros((num_trees, 1), np.int32),
            cuts=np.zeros((num_trees, 1), np.uint8),
            class_weights=np.bincount(labels, weights),
            width=len(edges),
            features_per_node=max(1, math.ceil(features_per_node)),
            min_rows=get_param("minInstancesPerNode"),
            bootstrap=get_param("bootstrap"),
            seed=seed,
        )
        for _ in range(max_depth):
            state, class_probs = state.grown(partitioned_df)
        ensemble = TreeEnsemble(
            state.features, edges[state.features, state.cuts], class_probs
        )
        return self._copyValues(ForestModel(ensemble))


class TreeEnsembleModel(Model, TreeParams, MLReadable, MLWritable):
    """Computes per-class scores from ``features`` and adds them as vector and array columns."""

    def __init__(self, trees: TreeEnsemble | None = None):
        super().__init__()
        self.trees = trees
        self._sent: Broadcast | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_library(dataset.sparkSession)
        self._sent = broadcast_trees = (
            self._sent or dataset.sparkSession.sparkContext.broadcast(self.trees)
        )

        def score_batch(features: pa.Array) -> pa.Array:
            return _matrix_to_list_array(
                broadcast_trees.value.scores(_list_array_to_matrix(features))
            )

        output_col = self.getRawPredictionCol()
        scores = arrow_udf(score_batch, "array<double>")(as_array(dataset, "features"))
        scored_df = dataset.withColumn(array_column_name(output_col), scores)
        return scored_df.withColumn(
            output_col, array_to_vector(as_array(scored_df, output_col))
        )

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)


class ForestModel(TreeEnsembleModel, _ForestParams):
    """Fitted forest whose scores are leaf class probabilities summed over all trees."""


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        trees = pa.table(
            list(map(_matrix_to_list_array, self.instance.trees)),
            list(TreeEnsemble._fields),
        )
        indexed_trees = trees.append_column("tree", pa.array(range(len(trees))))
        self.sparkSession.createDataFrame(indexed_trees).write.parquet(f"{path}/trees")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> TreeEnsembleModel:
        model = super().load(path)
        trees = (
            self.sparkSession.read.parquet(f"{path}/trees").toArrow().sort_by("tree")
        )
        model.trees = TreeEnsemble(
            *(_list_array_to_matrix(trees[name]) for name in TreeEnsemble._fields)
        )
        return model
