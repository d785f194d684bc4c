"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated, and split into fixed-size
blocks. The mix is a sequence of slots. Slot ``i`` maps to the golden-ratio point
``i * stride mod slots``, and the cumulative weights assign that point to a source. A source's n-th
slot gets its n-th block. Any contiguous range of the mix therefore approximates the target
proportions, and since the points are a permutation of the slots, the full mix matches them exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.llm.corpus import text_hash
from wardlake.llm.words import WORD_PATTERN
from wardlake.operators.joins import null_safe_join
from wardlake.operators.totals import with_exclusive_running_total
from wardlake.sources.scratch import materialize

_POINTS_PER_CELL = 256
_SLOTS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a data mix.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``,
    its source's ``target``, and the number of words ``taken`` from it, including repeats.
    ``pieces`` is the mix itself: each row places ``n_words`` words of ``doc_id``, starting from
    ``first_word``, at ``position`` within ``slot``, and records the ``source`` and ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame

    def resample(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of ``docs`` as many times as the mix samples it, keeping all columns.

        Texts are never truncated: the document that straddles a source's target is included if
        at least half of it fits. Texts without words are never sampled.
        """
        repeats = F.round(try_divide("taken", "size")).cast("long")
        repeat_counts = self.documents.groupBy("key").agg(
            F.sum(repeats).alias("repeats")
        )
        unique_docs = docs.select(
            _document_key().alias("key"), struct("*").alias("row")
        ).dropDuplicates(["key"])
        return (
            unique_docs.join(repeat_counts.filter("repeats > 0"), "key")
            .select("row", explode(sequence(lit(1), "repeats")))
            .select("row.*")
        )


def _document_key() -> Column:
    return struct("doc_id", "source", text_hash())


def _int_div(dividend: Column | str, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_exclusive_running_total(
        sources, [], [asc_nulls_last("source")], lit(1), "rank"
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select("source", weights[col("rank") % len(cycle)].alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``fraction`` times the corpus's words, split by ``weights`` (source, weight).

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the
    others by weight. Each source contributes its target rounded to the nearest word. The result
    is deterministic for a given input and ``seed``, regardless of partitioning.

    A null text has size 0 and is never sampled. A null source is treated as a regular source.
    Sources without a positive weight contribute nothing. Long documents span multiple blocks.
    Duplicate rows, and rows with a duplicate or null ``doc_id``, count as separate documents.
    Other columns are ignored, and empty input produces an empty mix.
    """
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", _document_key().alias("key"), size.alias("size")
    )
    doc_sizes = materialize(doc_sizes.withColumn("row", monotonically_increasing_id()))
    sources = materialize(_with_targets(doc_sizes, weights, fraction, max_epochs))
    docs_with_targets = null_safe_join(doc_sizes, sources, ["source"], "inner")
    blocks = _split_into_blocks(docs_with_targets, block_words, seed)
    pieces = null_safe_join(
        blocks, _schedule_blocks(sources, block_words), ["source", "block"], "inner"
    )
    sampled_words = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = docs_with_targets.join(sampled_words, "row", "left").withColumn(
        "taken", zeroifnull("taken")
    )
    return Mix(
        documents.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "key"
        ),
        pieces.select(
            "slot", "position", "source", "epoch", "doc_id", "first_word", "n_words"
        ),
    )


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its word target and quota, allocated by water-filling.

    The words per unit of weight are increased until no additional source reaches its cap.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(null_safe_join(totals, weights, ["source"], "left"))
    weight = zeroifnull("weight").cast("double")
    cap = col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        n_capped, uncapped_weight, remaining_words = sources.agg(
            count_if(is_capped),
            F.sum(when(~is_capped, weight)),
            F.sum("source_size") * fraction - F.sum(when(is_capped, cap).otherwise(0)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped
    target = least(cap.cast("double"), weight * words_per_weight)
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )


def _split_into_blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document pieces in each ``block`` of each source, up to the source's quota."""
    last_epoch = call_function("div", col("quota") - 1, col("source_size"))
    doc_epochs = (
        docs.filter((col("size") > 0) & (col("quota") > 0))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("draw", shiftrightunsigned(xxhash64(lit(seed), "epoch", "key"), 11))
    )
    # Use sqrt(n) buckets of about sqrt(n) rows to keep both levels of the running total small.
    bucket = floor(col("draw") / 2.0**53 * sqrt("source_rows"))
    order_by = ["draw", "key", "row"]
    bucket_key = struct("epoch", bucket.alias("part"))
    doc_offsets = with_exclusive_running_total(
        doc_epochs, ["source"], order_by, col("size"), "start", bucket_key
    )
    start = col("start")
    end = least(col("start") + col("size"), col("quota"))
    block_ids = sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    return (
        doc_offsets.filter(start < col("quota"))
        .withColumn("block", explode(block_ids))
        .withColumns(
            {
                "position": piece_start - block_start,
                "first_word": piece_start - start,
                "n_words": least(end, block_start + block_words) - piece_start,
            }
        )
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block`` (its rank among that source's slots)."""
    spark = sources.sparkSession
    n_blocks = _int_div(col("quota") + (block_words - 1), block_words)
    block_counts = sources.filter("quota > 0").select(
        "source", n_blocks.alias("n_blocks")
    )
    n_slots = block_counts.agg(zeroifnull(F.sum("n_blocks"))).first()[0]
    low = col("low")
    high = col("low") + col("n_blocks") - 1
    cells = sequence(_int_div(low, _POINTS_PER_CELL), _int_div(high, _POINTS_PER_CELL))
    intervals = with_exclusive_running_total(
        block_counts, [], ["source"], col("n_blocks"), "low"
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_slots // _SLOTS_PER_TASK
    )
    point = (
        col("id").cast("decimal(19)") * golden_ratio_stride(n_slots) % max(n_slots, 1)
    )
    slots = (
        spark.range(n_slots, numPartitions=n_partitions)
        .select(col("id").alias("slot"), point.cast("long").alias("point"))
        .withColumn("cell", _int_div("point", _POINTS_PER_CELL))
        .join(intervals.withColumn("cell", explode(cells)), "cell")
        .filter(col("point").between(low, high))
        .select("slot", "source")
    )
    bucket_key = _int_div("slot", math.isqrt(n_slots) + 1)
    return with_exclusive_running_total(
        slots, ["source"], ["slot"], lit(1), "block", bucket_key
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return the stride near ``n_slots`` / phi whose multiples cover all slots most evenly.

    The discrepancy of the points is bounded by the sum of the terms of the continued fraction
    of ``stride / n_slots``, which are all 1 for the golden ratio itself.
    """

    def discrepancy_bound(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = sorted(
        range(max(1, ideal - 100), ideal + 101), key=lambda s: abs(s - ideal)
    )
    return min(
        (s for s in candidates if math.gcd(s, n_slots) == 1), key=discrepancy_bound
    )
