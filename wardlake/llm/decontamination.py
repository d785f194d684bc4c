"""Benchmark contamination detection with SimHash, using only built-in Spark functions.

A window is a run of consecutive document words with the same length as a benchmark item. It
matches the item if their 64-bit SimHash fingerprints are within a Hamming radius and their
weighted shingle similarity meets a threshold. Fingerprints are searched with multi-index hashing
(Norouzi, Punjani and Fleet, 2012): when split into ``m`` blocks, two fingerprints within radius
``r`` must have a block within ``r // m`` bits, so the index has no false negatives.

Nearly all windows contain too few benchmark shingles to meet the threshold for any item of their
length. These are pruned before fingerprinting, which saves work without changing the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    bit_count,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.functions.text import lower_case
from wardlake.llm.corpus import text_hash
from wardlake.operators.joins import (
    MAX_BROADCAST_KEYS,
    KeyFilter,
    lookup_join,
    prefilter,
)
from wardlake.operators.ranking import first_per_key
from wardlake.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_BLOCKS, _BLOCK_BITS = 4, 16
# Weights are scaled to integers so that their sums don't depend on summation order.
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document window to a benchmark item.

    The fingerprint is computed over words; replacing 10% of them flips about 9 bits.
    Similarity is the weighted Jaccard similarity of the distinct shingles. Item shingles have the
    IDF weight ``ln(1 + items / items containing the shingle)``, which downweights templates shared
    by all items. Shingles that appear only in the window get the maximum weight.
    """

    radius: int = 15
    threshold: float = 0.4
    shingle_words: int = 3

    def __post_init__(self):
        if not (
            0 <= self.radius < 24
            and 0 < self.threshold <= 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "need a radius under 24, a threshold in (0, 1] and a shingle width"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    The result has ``doc_id``, ``item_id`` and the best window's ``first_word`` (zero-based),
    ``n_words``, ``hamming`` and ``similarity``; ties go to the earlier window. Words are runs
    of letters and digits; case, punctuation and whitespace are ignored. Windows start at every
    word of the full text and are truncated at its end.

    Null and empty texts never match. Items shorter than one shingle provide no evidence and are
    ignored. Duplicate rows on either side are reported once, and null is treated as a regular
    id. Other columns are ignored. If either input is empty, the result is empty.
    """
    return _find_matches(docs, benchmark, rule).select(
        "key.doc_id", "item_id", "first_word", "n_words", "hamming", "similarity"
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_leaks`` match, preserving all columns."""
    leaked_keys = materialize(
        _find_matches(docs, benchmark, rule).select("key").distinct()
    )
    keyed_docs = docs.select(_document_key(), struct("*").alias("row"))
    return _selective_anti_join(keyed_docs, leaked_keys, "key").select("row.*")


def _document_key() -> Column:
    return struct("doc_id", text_hash()).alias("key")


def _selective_inner_join(
    rows: DataFrame, narrow_rows: DataFrame, key: str
) -> DataFrame:
    """Inner join for cases where few of ``rows`` match, without shuffling the unmatched rows.

    Broadcasts ``narrow_rows`` if it is small, or a Bloom filter of its join keys otherwise.
    """
    if (row_count := narrow_rows.count()) <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(narrow_rows), key)
    return prefilter(rows, narrow_rows, [key], row_count).join(narrow_rows, key)


def _selective_anti_join(
    rows: DataFrame, narrow_rows: DataFrame, key: str
) -> DataFrame:
    """Return the unmatched ``rows``, using the same strategy as ``_selective_inner_join``."""
    if (row_count := narrow_rows.count()) <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(narrow_rows), key, "left_anti")
    key_filter = KeyFilter(narrow_rows, [key], row_count)
    return key_filter.others(rows).unionByName(
        key_filter.possible(rows).join(narrow_rows, key, "left_anti")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda evaluated: func(evaluated))[0]


def hash_words(text: Column | str) -> Column:
    """Hash each word case-insensitively, treating ß as equal to its uppercase form SS."""
    casefolded = replace(lower_case(text), lit("ß"), lit("ss"))
    return transform(
        regexp_extract_all(casefolded, lit(_WORD_PATTERN), 0),
        lambda word: xxhash64(word),
    )


def _shingles(words: Column, width: int) -> Column:
    def hash_shingles(hashes: Column) -> Column:
        start_words = F.slice(
            hashes, lit(1), greatest(size(hashes) - (width - 1), lit(0))
        )
        return transform(
            start_words,
            lambda word, i: xxhash64(word, *(hashes[i + n] for n in range(1, width))),
        )

    return _evaluate_once(words, hash_shingles)


def simhash(words: Column, max_words: int) -> Column:
    """Compute the SimHash (strict bitwise majority) of an array of up to ``max_words`` hashes.

    Several bit counters are packed into one long. Each starts at an offset chosen so that its
    second-highest bit is set exactly when the count exceeds half, and its highest bit is never set.
    """
    width = next(bits for bits in (8, 16, 32) if max_words < 1 << (bits - 1))
    mask = sum(1 << bit for bit in range(0, 64, width))
    offsets = ((1 << (width - 2)) - 1 - shiftright(size(words), 1)).cast("long") * mask

    def compute_majority_bits(shift: int) -> Column:
        counters = aggregate(
            words,
            offsets,
            lambda acc, word: acc + shiftright(word, shift).bitwiseAND(mask),
        )
        return shiftleft(shiftright(counters, width - 2).bitwiseAND(mask), shift)

    return reduce(
        lambda acc, bits: acc.bitwiseOR(bits), map(compute_majority_bits, range(width))
    )


def hamming_join(probes: DataFrame, indexed: DataFrame, radius: int) -> DataFrame:
    """Join rows with equal ``n_words`` whose fingerprints are within Hamming distance ``radius``.

    ``probes`` must have a ``fingerprint`` column and ``indexed`` an ``item_fingerprint`` column.
    Item fingerprints are indexed under every value within the per-block radius of each block, so
    probing is an equi-join. Each matching pair is returned once.
    """
    block_radius = radius // _BLOCKS
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(block_radius + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    ]

    def split_blocks(bits: Column) -> list[Column]:
        shifted = (shiftright(bits, _BLOCK_BITS * block) for block in range(_BLOCKS))
        return [value.bitwiseAND((1 << _BLOCK_BITS) - 1) for value in shifted]

    def explode_blocks(rows: DataFrame, column: str) -> DataFrame:
        block_values = array(split_blocks(col(column)))
        return rows.select("*", posexplode(block_values).alias("block", "value"))

    index = (
        explode_blocks(indexed, "item_fingerprint")
        .withColumn("flip", explode(expr(f"array({', '.join(map(str, flip_masks))})")))
        .withColumn("value", col("value").bitwiseXOR(col("flip")))
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    block_matches = array(
        [bit_count(block) <= block_radius for block in split_blocks(diff_bits)]
    )
    return (
        probes.transform(explode_blocks, "fingerprint")
        .join(index.hint("merge"), ["n_words", "block", "value"])
        .withColumn("hamming", bit_count(diff_bits))
        .filter(
            (col("hamming") <= radius)
            & (array_position(block_matches, True) == col("block") + 1)
        )
        .drop("block", "value", "flip")
    )


def _find_matches(docs: DataFrame, benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    docs = docs.select(_document_key(), "text")
    items = materialize(
        benchmark.select("item_id", hash_words("text").alias("words"))
        .distinct()
        .withColumns({"n_words": size("words"), "item": monotonically_increasing_id()})
        .filter(col("n_words") >= rule.shingle_words)
    )
    n_items, max_words = items.agg(count("*"), zeroifnull(F.max("n_words"))).first()
    shingles = materialize(_weighted_shingles(items, n_items, rule))
    fingerprint = simhash(col("words"), max_words)
    windows = materialize(
        _find_candidate_windows(docs, shingles, rule).withColumns(
            {"fingerprint": fingerprint, "window": monotonically_increasing_id()}
        )
    )
    candidates = hamming_join(
        windows.select("window", "n_words", "fingerprint"),
        items.select(
            "item", "item_id", "n_words", fingerprint.alias("item_fingerprint")
        ),
        rule.radius,
    )
    item_weights = shingles.groupBy("item").agg(
        collect_list(struct("shingle", "weight")).alias("weighted"),
        F.sum("weight").alias("item_weight"),
    )
    pairs = lookup_join(
        candidates.join(windows.drop("n_words"), "window"), item_weights, ["item"]
    )
    scored = pairs.withColumn("similarity", _similarity(n_items, rule))
    matches = scored.select(
        "key", "item_id", "first_word", "n_words", "hamming", "similarity"
    )
    order_by = [desc("similarity"), "first_word", "n_words", "hamming"]
    best_matches = first_per_key(matches, ["key", "item_id"], order_by)
    return best_matches.filter(col("similarity") >= rule.threshold)


def _weighted_shingles(items: DataFrame, n_items: int, rule: MatchRule) -> DataFrame:
    distinct_shingles = array_distinct(_shingles(col("words"), rule.shingle_words))
    shingles = items.select(
        "item", "n_words", explode(distinct_shingles).alias("shingle")
    )
    weight = F.round(_WEIGHT_SCALE * log1p(n_items / count("*"))).cast("long")
    weights = shingles.groupBy("shingle").agg(weight.alias("weight"))
    return lookup_join(shingles, weights, ["shingle"])


def _similarity(n_items: int, rule: MatchRule) -> Column:
    max_weight = round(_WEIGHT_SCALE * math.log1p(n_items))

    def compute_weighted_jaccard(shingles: Column) -> Column:
        common = F.filter(
            "weighted", lambda entry: array_contains(shingles, entry["shingle"])
        )
        overlap = aggregate(common["weight"], lit(0).cast("long"), lambda a, b: a + b)
        n_window_only = size(array_except(shingles, col("weighted.shingle"))).cast(
            "long"
        )
        return overlap / (col("item_weight") + n_window_only * max_weight)

    return _evaluate_once(
        _shingles(col("words"), rule.shingle_words), compute_weighted_jaccard
    )


def _find_candidate_windows(
    docs: DataFrame, shingles: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the ``words`` of windows with enough shingle hits to match an item of their length."""
    by_item = Window.partitionBy("item")
    preceding = by_item.orderBy(desc("weight")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_fraction = zeroifnull(F.sum("weight").over(preceding)) / F.sum(
        "weight"
    ).over(by_item)
    min_hits_by_length = (
        shingles.withColumn("is_needed", preceding_fraction < rule.threshold)
        .groupBy("item", "n_words")
        .agg(count_if("is_needed").cast("int").alias("needed"))
        .groupBy("n_words")
        .agg(F.min("needed").alias("needed"))
    )
    shingle_index = materialize(
        lookup_join(
            shingles.select("shingle", "n_words").distinct(),
            min_hits_by_length,
            ["n_words"],
        )
    )
    # Use posexplode_outer so that Spark doesn't recompute the array just to filter out empty ones.
    exploded_shingles = posexplode_outer(
        _shingles(hash_words("text"), rule.shingle_words)
    )
    spans = materialize(
        docs.select("key", exploded_shingles.alias("at", "shingle"))
        .transform(_selective_inner_join, shingle_index, "shingle")
        .groupBy("key", "n_words", "needed")
        .agg(sort_array(collect_set("at")).alias("hits"))
        .filter(size("hits") >= col("needed"))
        .select("key", "n_words", explode(_window_starts(rule)).alias("first_word"))
        .groupBy("key")
        .agg(collect_list(struct("first_word", "n_words")).alias("places"))
    )

    def extract_windows(words: Column) -> Column:
        def slice_window(span: Column) -> Column:
            return span.withField(
                "words", F.slice(words, span["first_word"] + 1, span["n_words"])
            )

        return transform("places", slice_window)

    texts = prefilter(docs, spans, ["key"], spans.count()).dropDuplicates(["key"])
    return texts.join(spans, "key").select(
        "key", inline(_evaluate_once(hash_words("text"), extract_windows))
    )


def _window_starts(rule: MatchRule) -> Column:
    """Return the distinct start offsets of windows covering at least ``needed`` sorted ``hits``."""
    hits, min_hits = col("hits"), col("needed")

    def get_starts_for_first_hit(hit: Column, i: Column) -> Column:
        lower_bound = hits[i + min_hits - 1] - (col("n_words") - rule.shingle_words)
        min_start = greatest(lower_bound, get(hits, i - 1) + 1, lit(0))
        return when(min_start <= hit, sequence(min_start, hit)).otherwise(array())

    first_hits = F.slice(hits, lit(1), greatest(size(hits) - min_hits + 1, lit(0)))
    return flatten(transform(first_hits, get_starts_for_first_hit))
