"""Score documents by their code length under prediction by partial matching (PPM).

The model predicts each byte from the longest context in which it occurred during training. Each
backoff from a longer context costs an escape, estimated by method C (Moffat, 1990): a context seen
``n`` times with ``d`` distinct successors escapes with probability ``d / (n + d)``. After an escape,
that context's successors are excluded from lower orders. The empty context backs off to a uniform
distribution over all 256 symbols, one of which marks the end of the text.

The context trie is a table with one level per order, and is never pruned. A node has at most 256
successors and 256 longer contexts, so no window or join over it has a hot key.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log10,
    octet_length,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from wardlake.llm.lookup import MAX_HOT_KEYS, KeyTable, count_keys, sum_lookup_values
from wardlake.llm.words import Words, byte_ngrams
from wardlake.session import run_concurrently
from wardlake.sources.scratch import materialize

MAX_ORDER = 6
_SYMBOLS = 256
_END_TOKEN = 0


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 4, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score every row's full ``text``.

    ASCII letters are lowercased first. Returns one row per input row with:

    - ``doc_id`` and ``held_out``;
    - ``score``: the PPM model's log10 probability of the text, including its end marker, and
      ``bits_per_byte``, which is comparable between texts of different lengths;
    - ``base_score``: the log10 probability under a baseline word unigram model with add-one
      smoothing. Its tokens are the words plus one end marker. ``n_tokens`` counts them,
      ``n_known`` counts those seen in training, and ``train_tokens`` is the total number of
      training tokens. Words are identified by 64-bit hashes.

    A null text is treated as empty, so only its end marker is scored. Duplicate rows count
    separately in training and scoring. With no training rows, every byte costs eight bits. Other
    columns are ignored, and empty input produces an empty result. ``max_hot_keys`` limits the
    broadcast size and does not affect the result.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    flagged_docs = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    training = flagged_docs.withColumn("counted", ~col("held_out"))
    extract_ngrams = partial(_lower_case_grams, length=order + 1)
    tokens, trie = run_concurrently(
        docs.sparkSession,
        [
            lambda: materialize(count_keys(training, _tokenize)),
            lambda: materialize(
                _add_log_probabilities(
                    materialize(count_keys(training, extract_ngrams)), order
                )
            ),
        ],
    )
    seen = col("count") > 0
    train_tokens, vocab_size = tokens.agg(
        zeroifnull(F.sum("count")), count_if(seen)
    ).first()
    token_metrics = {
        "n_tokens": lit(1),
        "n_known": seen.cast("int"),
        "log_counts": log10(col("count") + 1),
    }
    lookup_tables = [
        KeyTable(_tokenize, tokens.withColumns(token_metrics), list(token_metrics)),
        KeyTable(extract_ngrams, trie, ["score"]),
    ]
    docs_with_sizes = flagged_docs.withColumn(
        "n_symbols", zeroifnull(octet_length("text")) + 1
    )
    log_total = math.log10(train_tokens + vocab_size + 1)
    return sum_lookup_values(docs_with_sizes, lookup_tables, max_hot_keys).select(
        "doc_id",
        "held_out",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        "score",
        (-col("score") * math.log2(10) / col("n_symbols")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return keys, words.bounds + np.arange(len(words.bounds))


def _lower_case_grams(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    return byte_ngrams(pc.ascii_lower(texts), length)


def _add_log_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Add ``score`` to n-gram counts: the log10 probability of the last byte given its context."""
    return _build_trie_level(ngrams, order).select("key", "uses", "score")


def _build_trie_level(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's ``score`` and its context's ``total`` of counts and escapes."""
    backoff_key = shiftright("key", 8)
    if order == 0:
        uniform = {"count": 1, "total": _SYMBOLS, "score": -math.log10(_SYMBOLS)}
        backoff = struct(*(lit(value).alias(name) for name, value in uniform.items()))
        level = ngrams.withColumn("shorter", backoff)
    else:
        counts = ngrams.groupBy(backoff_key.alias("key")).agg(
            F.sum("count").alias("count")
        )
        backoff_level = _build_trie_level(counts, order - 1).select(
            struct("*").alias("shorter")
        )
        level = ngrams.join(backoff_level, backoff_key == col("shorter.key"))

    def sum_over_context(value: Column) -> Column:
        context = col("key").bitwiseAND((1 << 8 * order) - 1)
        return F.sum(when(seen, value).otherwise(0)).over(Window.partitionBy(context))

    seen = col("count") > 0
    escape_count = sum_over_context(lit(1))
    total = sum_over_context(col("count") + 1)
    # Renormalize the lower-order distribution after excluding this context's successors.
    remaining_total = col("shorter.total") - sum_over_context(col("shorter.count"))
    backoff_score = log10(
        escape_count / total * col("shorter.total") / remaining_total
    ) + col("shorter.score")
    score = (
        when(seen, log10(col("count") / total))
        .when(total > 0, backoff_score)
        .otherwise(col("shorter.score"))
    )
    return level.select(*ngrams.columns, total.alias("total"), score.alias("score"))
