"""An exact, size-aware Jaccard similarity self-join on word shingles.

The join uses prefix filtering: under any global shingle order, similar sets have overlapping
prefixes. With shingles ordered rarest first, a *small* set enumerates the two-element subsets of
its prefix and is compared only with sets that share a subset. A *large* set has too many subsets,
so it scans the posting list of each prefix shingle instead. The size boundary is chosen to
minimize estimated cost (after Deng, Tao and Li, 2018). Candidates are verified on their shingles.

Three optimizations keep this cheap on a real corpus without introducing false negatives:

- Identical sets are deduplicated and joined once, through a representative.
- Sets with too many unique shingles are pruned early, based on a sample of their shingles.
- When computing components, each posting list is first compared with a single leader. Only members
  still in different groups are then paired, so a huge near-duplicate cluster takes linear work.

Shingles are 64-bit hashes. A pair is misclassified only if two of its own shingles collide.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.llm.batches import Columns, list_array, map_texts
from wardlake.llm.components import connected_components, relabel
from wardlake.llm.corpus import text_hash
from wardlake.llm.shared_shingles import (
    SKETCH_WORDS,
    count_unshared,
    with_shared_shingles,
)
from wardlake.llm.shingles import shingle_sets
from wardlake.llm.words import lengths_to_offsets
from wardlake.operators.joins import KeyFilter, lookup_join, null_safe_join, prefilter
from wardlake.sources.scratch import materialize, materialized

# Upper limit for the size boundary, which caps the number of subsets enumerated per row.
_MAX_SMALL_SET_SIZE = 96
# Cost of scanning one posting list entry, relative to shuffling one signature.
_SCAN_COST = 0.02
# Posting lists are split into blocks of about this size so that no task gets an entire hot list.
_BLOCK_MEMBERS = 1024


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their ``words``-word shingles meets ``threshold``.

    Methods accept sizes as integers, NumPy arrays or columns, and use exact integer arithmetic.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and a threshold above 0 up to 1"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def least_overlap(self, size):
        """Return the minimum number of shingles a set of this size must share with any match."""
        numerator, denominator = self._ratio
        return _ceil_div(size * numerator, denominator)

    def holds(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        numerator, denominator = self._ratio
        overlap = overlap.cast("long")
        return overlap * denominator >= (size_a + size_b - overlap) * numerator


def _ceil_div(dividend, divisor: int):
    if isinstance(dividend, Column):
        return call_function("div", dividend + (divisor - 1), lit(divisor))
    return -(-dividend // divisor)


def near_duplicate_components(
    docs: DataFrame, similarity: Similarity = Similarity(), boundary: int | None = None
) -> DataFrame:
    """Assign each input row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ``doc_id``) and
    ``component_size`` (its row count); a component includes the row itself. Texts are compared in
    full, regardless of length. Null, empty and blank texts have no shingles and never match. Rows
    with a duplicate ``doc_id`` are each compared on their own text, and null ids are ignored when
    choosing ``component_id``. Other columns are ignored, and empty input gives an empty result.
    ``boundary`` overrides the maximum size of a small set and does not affect the result.
    """
    return _compute_components(docs, similarity, boundary).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Texts without words form singleton components and are kept. If several rows in a component
    have that ``doc_id``, one is kept per distinct text. Only texts that are candidates for removal
    are shuffled.
    """
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    duplicate_keys = materialize(
        _compute_components(docs, similarity, None)
        .groupBy("doc_id", "text_hash")
        .agg(bool_or(is_representative).alias("one_stays"), count("*").alias("copies"))
        .filter(~col("one_stays") | (col("copies") > 1))
    ).select(struct("doc_id", "text_hash").alias("key"), "one_stays")
    keyed_docs = docs.select(
        struct("doc_id", text_hash()).alias("key"),
        struct("*").alias("row"),
    )
    key_filter = KeyFilter(duplicate_keys, ["key"], duplicate_keys.count())
    # Force a sort-merge join: the keys are many times larger in memory than their size on disk.
    keys_to_drop = duplicate_keys.filter(~col("one_stays")).hint("merge")
    deduplicated = (
        key_filter.possible(keyed_docs)
        .join(keys_to_drop, "key", "left_anti")
        .dropDuplicates(["key"])
    )
    return deduplicated.unionByName(key_filter.others(keyed_docs)).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), boundary: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The first DataFrame has ``class_a`` <= ``class_b`` and their ``jaccard`` similarity. The second
    has each row's ``doc_id`` and ``class_id``, the smallest id with an identical set. The number
    of pairs is quadratic in cluster size, so prefer ``near_duplicate_components`` for clustering.
    Edge cases are handled as in that function.
    """
    summaries, sets = _prepare_shingle_sets(docs, similarity)
    classes = (
        summaries.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"))
    )
    postings = _build_postings(sets, similarity, boundary).withColumn(
        "group", col("member.set_id")
    )
    edges = _verified(
        _all_candidates(_get_unresolved_postings(postings), similarity),
        sets,
        similarity,
    )
    set_classes = sets.join(classes, "digest").select(
        "set_id", struct("class_id", "digest")
    )
    for side in "ab":
        edges = edges.join(set_classes.toDF(side, f"of_{side}"), side)
    endpoints = least("of_a", "of_b").alias("a"), greatest("of_a", "of_b").alias("b")
    pairs = (
        edges.filter(col("of_a") != col("of_b"))
        .select(*endpoints, "jaccard")
        .distinct()
    )
    membership = lookup_join(summaries, classes, ["digest"])
    return (
        pairs.select("a.class_id", "b.class_id", "jaccard").toDF(
            "class_a", "class_b", "jaccard"
        ),
        membership.select("doc_id", coalesce("class_id", "doc_id").alias("class_id")),
    )


def _compute_components(
    docs: DataFrame, similarity: Similarity, boundary: int | None
) -> DataFrame:
    summaries, sets = _prepare_shingle_sets(docs, similarity)
    groups = _cluster_sets(
        sets, _build_postings(sets, similarity, boundary), similarity
    )
    classes = (
        summaries.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .join(
            groups.groupBy("digest").agg(F.min("group").alias("group")),
            "digest",
            "left",
        )
    )
    group_stats = (
        classes.dropna(subset="group")
        .groupBy("group")
        .agg(F.min("first_id").alias("group_id"), F.sum("copies").alias("group_size"))
    )
    return lookup_join(
        summaries, lookup_join(classes, group_stats, ["group"]), ["digest"]
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("group_id", "first_id", "doc_id").alias("component_id"),
        coalesce("group_size", "copies", lit(1)).alias("component_size"),
        "text_hash",
    )


def _prepare_shingle_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return a summary of every row, and the distinct shingle sets that may have a match.

    Shingles unique to one set can't contribute to an overlap. They count as first in the set's
    order but are not stored, and sets with too many of them are pruned.
    """
    docs = docs.select("doc_id", "text")
    summaries = _prefilter_documents(docs, similarity)
    representatives = (
        summaries.filter("suspect")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    representatives = materialize(representatives.select("doc_id"))
    prefiltered = prefilter(docs, representatives, ["doc_id"], representatives.count())
    candidate_docs = null_safe_join(
        prefiltered, representatives, ["doc_id"], "left_semi"
    )
    with materialized(
        _shingle_documents(candidate_docs, similarity.words, lambda size: size)
    ) as full_sets:
        has_min_overlap = F.size("shared") >= similarity.least_overlap(col("size"))
        return summaries, materialize(
            with_shared_shingles(full_sets.filter("size > 0")).filter(has_min_overlap)
        )


def _shingle_documents(
    docs: DataFrame, shingle_words: int, prefix_length_fn
) -> DataFrame:
    """Compute each row's set ``size``, ``digest`` and ``prefix_length_fn(size)`` lowest hashes."""

    def summarize_sets(texts: pa.Array) -> Columns:
        sets = shingle_sets(texts, shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        prefixes = [
            shingles[:length] for shingles, length in zip(sets, prefix_length_fn(sizes))
        ]
        return {
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            "shingles": list_array(
                np.concatenate(prefixes), lengths_to_offsets(list(map(len, prefixes)))
            ),
        }

    summary = map_texts(
        "text", summarize_sets, "size long, digest binary, shingles array<long>"
    )
    shingled_docs = docs.select("doc_id", text_hash(), summary.alias("set"))
    return shingled_docs.select(
        "doc_id", "text_hash", "set.*", monotonically_increasing_id().alias("set_id")
    )


def _prefilter_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's set size and digest, flagging rows that may have a match as ``suspect``.

    If hash-ordered prefixes are extended by ``c - 1`` shingles, matching sets share at least ``c``
    prefix shingles. Setting ``c`` to 5% of the set size rules out most documents, even those with
    some boilerplate, while counting only about 20% of all shingles.
    """

    def get_extension(size):
        return _ceil_div(size, 20)

    def get_prefix_length(size):
        return size - similarity.least_overlap(size) + get_extension(size)

    with materialized(
        _shingle_documents(docs, similarity.words, get_prefix_length)
    ) as prefixes:
        size = col("size")
        prefix_size = least(get_prefix_length(size), size)
        unshared_counts = count_unshared(
            prefixes, prefixes.agg(zeroifnull(F.sum(prefix_size))).first()[0]
        )
        n_shared = prefix_size - zeroifnull("unshared")
        is_candidate = (size > 0) & (
            n_shared >= get_extension(similarity.least_overlap(size))
        )
        summaries = prefixes.join(unshared_counts, "set_id", "left").withColumn(
            "suspect", is_candidate
        )
        return materialize(
            summaries.select("doc_id", "text_hash", "size", "digest", "suspect")
        )


def _prefix(column: str, similarity: Similarity, min_shared: int) -> Column:
    """Return the set prefix that must share at least ``min_shared`` shingles with any match."""
    length = F.size(column) - similarity.least_overlap(col("size")) + min_shared
    return F.slice(column, lit(1), length.cast("int"))


def choose_size_boundary(sets: DataFrame, similarity: Similarity) -> int:
    """Return the size cutoff at which subset enumeration saves the most over list scans, or 0."""
    prefix_size = F.size(_prefix("holders", similarity, 2))
    list_sizes = _prefix("holders", similarity, 1)
    scan_cost = F.size(list_sizes) + _SCAN_COST * aggregate(
        list_sizes, lit(0.0), lambda a, b: a + b
    )
    savings_by_size = (
        sets.filter(col("size") <= _MAX_SMALL_SET_SIZE)
        .groupBy("size")
        .agg(F.sum(scan_cost - prefix_size * (prefix_size - 1) / 2))
        .collect()
    )
    sizes, savings = zip((0, 0.0), *sorted(savings_by_size))
    return sizes[np.argmax(np.cumsum(savings))]


def _build_postings(
    sets: DataFrame, similarity: Similarity, boundary: int | None
) -> DataFrame:
    """Build an inverted index with one row per ``signature`` and ``member``.

    Any two matching sets share a signature. A small set is also indexed by individual shingles if
    it could match a large set, or match on a single shingle.
    """
    if boundary is None:
        boundary = choose_size_boundary(sets, similarity)
    size = col("size")
    prefix = _prefix("shared", similarity, 2)

    def hash_with_preceding(second: Column, i: Column) -> Column:
        return transform(
            F.slice("shared", lit(1), i), lambda first: xxhash64(first, second)
        )

    subsets = flatten(transform(prefix, hash_with_preceding))
    can_match_large = size >= similarity.least_overlap(boundary + 1)
    needs_shingle_postings = can_match_large | (similarity.least_overlap(size) < 2)
    signatures = concat(
        when(size <= boundary, subsets).otherwise(array()),
        when(needs_shingle_postings, _prefix("shared", similarity, 1)).otherwise(
            array()
        ),
    )
    member = struct("set_id", "size", F.size("shared").alias("n_shared"), "sketch")
    return materialize(
        sets.select(member.alias("member"), explode(signatures).alias("signature"))
    )


def _is_candidate_pair(a: Column, b: Column, similarity: Similarity) -> Column:
    """Return false only if the sizes and sketches of the two members rule out a match."""
    distances = (
        bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i]))
        for i in range(SKETCH_WORDS)
    )
    max_overlap = shiftright(a["n_shared"] + b["n_shared"] - reduce(add, distances), 1)
    return similarity.holds(
        least(max_overlap, a["n_shared"], b["n_shared"]), a["size"], b["size"]
    )


def _get_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of lists that span more than one ``group``, with per-list statistics.

    ``members`` is the list size, ``main`` its largest group, and ``outsiders`` the number of
    members in other groups. ``leader`` is the member outside ``main`` with the fewest unique
    shingles, which is the most likely to be the original.
    """
    leader_rank = struct(col("member.n_shared") / col("member.size"), "member", "group")
    group_stats = postings.groupBy("signature", "group").agg(
        count("*").alias("members"), F.max(leader_rank).alias("leader")
    )
    list_stats = group_stats.groupBy("signature").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(struct("members", "group"))["group"].alias("main"),
        F.max(struct(-col("members"), "leader"))["leader"].alias("leader"),
    )
    return materialize(
        lookup_join(
            postings, list_stats.filter("outsiders > 0"), ["signature"], "inner"
        )
    )


def _leader_candidates(lists: DataFrame, similarity: Similarity) -> DataFrame:
    cross_group = lists.filter(col("group") != col("leader.group"))
    return _filter_candidate_pairs(
        cross_group, col("member"), col("leader.member"), similarity
    )


def _all_candidates(lists: DataFrame, similarity: Similarity) -> DataFrame:
    """Generate all cross-group candidate pairs in each posting list, using a salted self-join."""

    def count_blocks(count_col: str) -> Column:
        return _ceil_div(col(count_col), _BLOCK_MEMBERS)

    def assign_blocks(postings: DataFrame, side: str, other_side: str) -> DataFrame:
        return postings.select(
            "signature",
            struct("member", "group").alias(side),
            pmod(xxhash64("member.set_id"), count_blocks(side)).alias(f"{side}_block"),
            explode(sequence(lit(0), count_blocks(other_side) - 1)).alias(
                f"{other_side}_block"
            ),
        )

    pairs = assign_blocks(
        lists.filter(col("group") != col("main")), "outsiders", "members"
    ).join(
        assign_blocks(lists, "members", "outsiders"),
        ["signature", "outsiders_block", "members_block"],
    )
    cross_group = pairs.filter(col("outsiders.group") != col("members.group"))
    return _filter_candidate_pairs(
        cross_group, col("outsiders.member"), col("members.member"), similarity
    )


def _filter_candidate_pairs(
    pairs: DataFrame, a: Column, b: Column, similarity: Similarity
) -> DataFrame:
    set_ids = a["set_id"], b["set_id"]
    candidates = pairs.filter(_is_candidate_pair(a, b, similarity))
    return materialize(
        candidates.select(least(*set_ids), greatest(*set_ids)).toDF("a", "b").distinct()
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the materialized ``candidates`` that match, shuffling only the sets they reference."""
    candidate_ids = candidates.select(explode(array("a", "b")).alias("set_id"))
    sets = prefilter(
        sets.select("set_id", "size", "shared"),
        candidate_ids,
        ["set_id"],
        2 * candidates.count(),
    )
    for side in "ab":
        candidates = candidates.join(
            sets.toDF(side, f"size_{side}", f"shared_{side}"), side
        )
    overlap = F.size(array_intersect("shared_a", "shared_b"))
    size_a, size_b = col("size_a"), col("size_b")
    edges = candidates.filter(similarity.holds(overlap, size_a, size_b))
    return edges.select(
        "a", "b", (overlap / (size_a + size_b - overlap)).alias("jaccard")
    )


def _cluster_sets(
    sets: DataFrame, postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Label each set's ``digest`` with a ``group`` that identifies its connected component.

    Leader passes repeat as long as each one halves the remaining comparisons and those far
    outnumber the postings. The remaining pairs are then compared exhaustively.
    """
    groups = sets.select("set_id", "digest", col("set_id").alias("group"))
    unresolved = _get_unresolved_postings(
        postings.withColumn("group", col("member.set_id"))
    )
    edges = _verified(_leader_candidates(unresolved, similarity), sets, similarity)
    prev_comparisons = float("inf")
    while True:
        roots = connected_components(edges)
        groups = materialize(relabel(groups, "group", roots))
        unresolved = _get_unresolved_postings(
            relabel(unresolved.select("signature", "member", "group"), "group", roots)
        )
        n_postings, n_comparisons = unresolved.agg(
            count("*"), F.sum(col("outsiders") * 1.0)
        ).first()
        if not n_postings:
            return groups
        is_last_pass = (
            n_comparisons * _SCAN_COST <= n_postings
            or 2 * n_comparisons > prev_comparisons
        )
        candidates = (_all_candidates if is_last_pass else _leader_candidates)(
            unresolved, similarity
        )
        set_to_group = groups.select("set_id", "group").toDF("node", "root")
        edges = _verified(candidates, sets, similarity)
        edges = relabel(relabel(edges, "a", set_to_group), "b", set_to_group)
        if is_last_pass:
            return relabel(groups, "group", connected_components(edges))
        prev_comparisons = n_comparisons
