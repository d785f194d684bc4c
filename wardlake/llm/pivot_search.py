"""Exact top-k inner-product search with a pivot table (LAESA: Micó, Oncina and Vidal, 1994).

Each vector's distances to a few pivots are precomputed. By the triangle inequality, the largest
difference between two vectors' pivot distances is a lower bound on the distance between them.
Since ``2 <q, x> = |q|^2 + |x|^2 - |q - x|^2``, this gives an upper bound on their score. Candidates
are scored in descending order of that bound until none of the rest can reach the k-th best score.

Queries and candidates are cogrouped on a grid of bounded-size blocks; neither side is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from wardlake.llm.batches import list_array
from wardlake.operators.ranking import top_per_key
from wardlake.shipping import ship_library
from wardlake.sources.scratch import materialize

# Number of vectors sampled for pivot selection. The choice of pivots only affects performance.
PIVOT_SAMPLE = 2048

_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, as a long.

    Returns null if any component is null or non-finite, or if the squared norm reaches 2^63,
    where scores could overflow.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    return when(squared_norm_bound < 2.0**63, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_pivots: int = 32,
    query_block_size: int = 512,
    candidate_block_size: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the smaller id. Rows with a null id or vector are dropped, and rows are deduplicated
    by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded. Other
    columns are ignored, and the result is empty if either input is. The remaining parameters only
    affect performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(candidates.sparkSession)
    queries = materialize(_deduplicate_vectors(queries))
    candidates = materialize(_deduplicate_vectors(candidates))
    sample = candidates.orderBy(xxhash64("vec_id")).limit(PIVOT_SAMPLE).toArrow()
    pivots = farthest_first(_to_padded_matrix(sample["vector"]), n_pivots)

    def compute_distances(vectors: pa.Array) -> pa.Array:
        distances = pivot_distances(_to_padded_matrix(vectors, pivots.shape[1]), pivots)
        return list_array(
            distances.ravel(), np.arange(len(distances) + 1) * len(pivots)
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    block_counts = {
        "query_block": max(1, math.ceil(queries.count() / query_block_size)),
        "candidate_block": max(1, math.ceil(candidates.count() / candidate_block_size)),
    }
    n_cells = math.prod(block_counts.values())
    n_partitions = min(
        n_cells,
        16 * int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def group_by_grid_cell(df: DataFrame, block_col: str, replica_col: str):
        return (
            df.withColumn(
                "distances", arrow_udf(compute_distances, "array<double>")("vector")
            )
            .withColumn(
                block_col,
                pmod(xxhash64("vec_id"), lit(block_counts[block_col])).cast("int"),
            )
            .withColumn(
                replica_col,
                explode(sequence(lit(0), lit(block_counts[replica_col] - 1))),
            )
            .repartition(n_partitions, *block_counts)
            .groupBy(*block_counts)
        )

    hits = (
        group_by_grid_cell(queries, "query_block", "candidate_block")
        .cogroup(group_by_grid_cell(candidates, "candidate_block", "query_block"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_hits = top_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.groupBy("vec_id").agg(F.min("vector").alias("vector")).dropna()


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def farthest_first(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from ``sample`` by farthest-first traversal, with the origin as the first."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.inf
    while len(pivots) < min(n_pivots, len(sample) + 1):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(float))
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    pivots = np.pad(pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1])))
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], axis=1
    )


class PivotTable:
    """Search index for one block of candidates. ``scored`` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.scored = 0
        self.distances = np.ascontiguousarray(distances.T, np.float32)
        self.farthest = float(distances.max())
        self.squares = np.square(vectors, dtype=float).sum(axis=1)

    def _upper_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score, with tolerances for rounding error."""
        lower_bounds = np.zeros(len(self.ids), np.float32)
        for candidate_dists, query_dist in zip(
            self.distances, distances.astype(np.float32)
        ):
            np.maximum(
                lower_bounds, np.abs(candidate_dists - query_dist), out=lower_bounds
            )
        lower_bounds = np.maximum(
            lower_bounds.astype(float) - 1e-6 * (self.farthest + distances.max()), 0
        )
        squared_norm_sums = self.squares + np.square(query, dtype=float).sum()
        return (squared_norm_sums * (1 + 1e-9) - lower_bounds**2) / 2

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, highest score first, excluding ``query_id``."""
        upper_bounds = self._upper_bounds(query, distances)
        pending = np.argsort(-upper_bounds)
        pending = pending[self.ids[pending] != query_id]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size = 4 * k
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            self.scored += len(batch)
            ids = np.concatenate([ids, self.ids[batch]])
            scores = np.concatenate([scores, self.vectors.take(batch, axis=0) @ query])
            if len(ids) > k:
                kth_score = np.partition(scores, -k)[-k]
                ids = ids[scores >= kth_score]
                scores = scores[scores >= kth_score]
                pending = pending[upper_bounds[pending] >= kth_score]
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not (len(queries) and len(candidates)):
        return _HITS_SCHEMA.empty_table()
    query_vectors = _to_padded_matrix(queries["vector"])
    candidate_vectors = _to_padded_matrix(candidates["vector"], query_vectors.shape[1])
    query_vectors = _to_padded_matrix(queries["vector"], candidate_vectors.shape[1])
    table = PivotTable(
        candidates["vec_id"].to_numpy(),
        candidate_vectors,
        _to_padded_matrix(candidates["distances"]),
    )
    query_ids = queries["vec_id"].to_numpy()
    query_rows = zip(query_ids, query_vectors, _to_padded_matrix(queries["distances"]))
    ids, scores = zip(*(table.search(*query, k) for query in query_rows))
    query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.table(
        [query_ids, np.concatenate(ids), np.concatenate(scores)], schema=_HITS_SCHEMA
    )
