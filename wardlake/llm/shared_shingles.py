"""Ordering shingles by document frequency, the number of sets that contain them.

Sets are processed in groups called packs. Each pack pre-aggregates its shingle counts and
hash-partitions them into buckets. Each bucket sums the counts and returns to each pack the
shingles that occur in multiple sets. A shingle is therefore shuffled once per pack regardless of
its frequency, and as an array element rather than as a separate row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from wardlake.llm.batches import Columns, list_array, map_batches
from wardlake.llm.words import lengths_to_offsets, offsets_to_segment_ids

SKETCH_WORDS = 4

_SETS_PER_BATCH = 1024
_SHINGLES_PER_BUCKET = 100_000
# Counting never materializes a whole pack, so its packs can be as large as an int16 can index.
_SETS_PER_COUNT_BATCH = 1 << 15
_MULTIPLE_OWNERS = -1


def count_unshared(sets: DataFrame, total: int) -> DataFrame:
    """Count the ``shingles`` unique to each ``set_id`` as ``unshared``, omitting sets with none.

    ``total`` is the approximate number of shingles across all sets. Each task processes one batch
    or bucket at a time, whereas grouping by shingle would keep an aggregation entry for nearly
    every shingle in an input split.
    """
    n_buckets = max(1, math.ceil(total / _SHINGLES_PER_BUCKET))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            packs, positions = np.divmod(
                batch["set_id"].to_numpy(), _SETS_PER_COUNT_BATCH
            )
            for pack in np.unique(packs):
                pack_sets = batch["shingles"].filter(packs == pack)
                shingles = pack_sets.flatten().to_numpy()
                owners = np.repeat(
                    positions[packs == pack], pack_sets.value_lengths().to_numpy()
                )
                shingles, owners = _find_unique_owners(
                    shingles, owners.astype(np.int16)
                )
                yield _build_bucket_requests(pack, n_buckets, shingles, places=owners)

    request_schema = "bucket long, pack long, shingles array<long>, places array<short>"
    return (
        map_batches(sets.select("set_id", "shingles"), build_requests, request_schema)
        .groupBy("bucket")
        .applyInArrow(_find_unshared_positions, "pack long, places array<short>")
        .groupBy("pack")
        .applyInArrow(_count_unshared_per_set, "set_id long, unshared long")
    )


def with_shared_shingles(sets: DataFrame) -> DataFrame:
    """Reduce stored sets (``set_id``, ``size``, ``digest``, ``shingles``) to their shared shingles.

    ``shared`` lists the shingles that also occur in another set, rarest first, and ``holders``
    their document frequencies. ``sketch`` holds the parity of the shared shingle count in each of
    256 buckets. The Hamming distance between two sketches is a lower bound on the number of shared
    shingles in which the sets differ.
    """
    total = sets.agg(zeroifnull(F.sum("size"))).first()[0]
    n_buckets = max(1, math.ceil(total / _SHINGLES_PER_BUCKET))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            packs = batch["pack"].to_numpy()
            for pack in np.unique(packs):
                pack_shingles = (
                    batch["shingles"].filter(packs == pack).flatten().to_numpy()
                )
                shingles, counts = np.unique(pack_shingles, return_counts=True)
                yield _build_bucket_requests(
                    pack, n_buckets, shingles, counts=counts.astype(np.int16)
                )

    def assign_packs() -> DataFrame:
        return sets.withColumn("pack", expr(f"set_id div {_SETS_PER_BATCH}"))

    request_schema = "bucket long, pack long, shingles array<long>, counts array<short>"
    responses = (
        map_batches(
            assign_packs().select("pack", "shingles"), build_requests, request_schema
        )
        .groupBy("bucket")
        .applyInArrow(
            _lookup_shared_shingles,
            "pack long, repeated array<long>, holders array<long>",
        )
    )
    array_fields = "shared array<long>, holders array<long>, sketch array<long>"
    grouped = (
        assign_packs()
        .select("pack", "set_id", "size", "digest", "shingles")
        .groupBy("pack")
    )
    grouped = grouped.cogroup(responses.groupBy("pack"))
    return grouped.applyInArrow(
        _reduce_to_shared_shingles,
        f"set_id long, size long, digest binary, {array_fields}",
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _build_bucket_requests(
    pack: int, n_buckets: int, shingles: np.ndarray, **extra_columns: np.ndarray
) -> Columns:
    """Partition a pack's sorted shingles and their per-shingle values into one row per bucket."""
    buckets, first_indices = np.unique(
        (shingles >> 32) * n_buckets >> 32, return_index=True
    )
    offsets = np.append(first_indices, len(shingles))
    return {
        "bucket": buckets,
        "pack": np.full(len(buckets), pack),
        "shingles": list_array(shingles, offsets),
        **{name: list_array(values, offsets) for name, values in extra_columns.items()},
    }


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, each with its sole owner or ``_MULTIPLE_OWNERS``."""
    order = np.argsort(shingles)
    distinct, first_indices, counts = np.unique(
        shingles[order], return_index=True, return_counts=True
    )
    return distinct, np.where(
        counts == 1, owners[order[first_indices]], _MULTIPLE_OWNERS
    )


def _find_unshared_positions(requests: pa.Table) -> pa.Table:
    """Return, per pack, the owner's position for each shingle that occurs once in this bucket."""
    requests = requests.sort_by("pack")
    (shingles, offsets), (positions, _) = _flatten_lists(
        requests["shingles"]
    ), _flatten_lists(requests["places"])
    codes, _ = pd.factorize(shingles)
    unshared_indices = np.flatnonzero(
        (np.bincount(codes)[codes] == 1) & (positions != _MULTIPLE_OWNERS)
    )
    packs, first_indices = np.unique(requests["pack"].to_numpy(), return_index=True)
    offsets = np.searchsorted(
        unshared_indices, np.append(offsets[first_indices], offsets[-1])
    )
    return pa.table(
        [packs, list_array(positions[unshared_indices], offsets)], ["pack", "places"]
    )


def _count_unshared_per_set(answers: pa.Table) -> pa.Table:
    counts = np.zeros(_SETS_PER_COUNT_BATCH, np.int64)
    for positions in answers["places"]:
        np.add.at(counts, positions.values.to_numpy(), 1)
    positions = np.flatnonzero(counts)
    first_id = answers["pack"][0].as_py() * _SETS_PER_COUNT_BATCH
    return pa.table([first_id + positions, counts[positions]], ["set_id", "unshared"])


def _lookup_shared_shingles(requests: pa.Table) -> pa.Table:
    shingles, offsets = _flatten_lists(requests["shingles"])
    codes, _ = pd.factorize(shingles)
    doc_freqs = np.bincount(codes, _flatten_lists(requests["counts"])[0]).astype(
        np.int64
    )[codes]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    lists = (
        list_array(values[shared_indices], offsets) for values in (shingles, doc_freqs)
    )
    return pa.table([requests["pack"], *lists], ["pack", "repeated", "holders"])


def _reduce_to_shared_shingles(sets: pa.Table, answers: pa.Table) -> pa.Table:
    (repeated, _), (doc_freqs, _) = _flatten_lists(answers["repeated"]), _flatten_lists(
        answers["holders"]
    )
    # Deduplicate: a pack that spans several input batches gets a response for each batch.
    repeated, first_indices = np.unique(repeated, return_index=True)
    doc_freqs = doc_freqs[first_indices]
    freq_order = np.argsort(doc_freqs, kind="stable")
    repeated = repeated[freq_order]
    doc_freqs = doc_freqs[freq_order]
    shingles, offsets = _flatten_lists(sets["shingles"])
    ranks = pd.Index(repeated).get_indexer(shingles)
    sorted_keys = np.sort((offsets_to_segment_ids(offsets) << 32 | ranks)[ranks >= 0])
    rows = sorted_keys >> 32
    ranks = sorted_keys & 0xFFFFFFFF
    shared = repeated[ranks]
    offsets = np.searchsorted(rows, np.arange(len(sets) + 1))
    n_bits = 64 * SKETCH_WORDS
    parities = (
        np.bincount(rows * n_bits + shared % n_bits, minlength=len(sets) * n_bits) % 2
    )
    sketches = np.packbits(parities).view(np.int64)
    return (
        sets.select(["set_id", "size", "digest"])
        .append_column("shared", list_array(shared, offsets))
        .append_column("holders", list_array(doc_freqs[ranks], offsets))
        .append_column(
            "sketch", list_array(sketches, np.arange(len(sets) + 1) * SKETCH_WORDS)
        )
    )
