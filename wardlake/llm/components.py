"""Distributed connected components for corpus-scale graphs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from wardlake.llm.batches import Columns, map_batches
from wardlake.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the ``root`` node of its component.

    In each iteration, every task finds the local components of a size-bounded edge partition, and
    every node is contracted into the node with the lowest random rank that any task connected it
    to. This shrinks any graph by at least a constant factor, so the number of iterations is
    logarithmic even for a long path (Łącki, Mirrokni and Włodarczyk, 2018). Edges are partitioned
    round-robin, including those of high-degree nodes.
    """
    roots = None
    for seed in count():
        edges = materialize(edges.filter(col("a") != col("b")).select("a", "b"))
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        rank_columns = {
            f"rank_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in "ab"
        }
        ranked_edges = edges.repartition(num_partitions).withColumns(rank_columns)
        local_roots = map_batches(
            ranked_edges, _find_local_roots, "node long, root long, rank long"
        )
        new_roots = materialize(
            local_roots.groupBy("node").agg(min_by("root", "rank").alias("root"))
        )
        roots = (
            new_roots
            if roots is None
            else materialize(relabel(roots, "root", new_roots))
        )
        if num_partitions == 1:
            return roots
        edges = relabel(relabel(edges, "a", new_roots), "b", new_roots).distinct()


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Map each node to the lowest-ranked node of its partition-local component using union-find."""
    if not (batches := list(batches)):
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.concat_batches(batches).columns
    )
    ranks, first_idx, endpoints = np.unique(
        [rank_a, rank_b], return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_idx]
    parents = np.arange(len(ranks))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield {"node": nodes, "root": nodes[parents], "rank": ranks[parents]}


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    roots = roots.select(col("node").alias(column), col("root").alias("_root"))
    joined = df.join(roots, column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(df.columns)
