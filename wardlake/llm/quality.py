"""Text quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed words and word shapes gives each text a latent score, and
ordered thresholds map scores to grades: ``P(grade > k) = sigmoid(score - threshold[k])``. Tail
probabilities are therefore monotonic, and rare grades benefit from the examples of all grades.

Informative words are rare among hundreds of neutral ones, so a uniform penalty would let the
model overfit the neutral words. Each weight's prior scale therefore grows with the difference in
its feature's frequency between adjacent grades (following Wang and Manning, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct, xxhash64

from wardlake.llm.batches import Columns, list_array, map_texts
from wardlake.llm.training import Adam, sample_labelled_docs, sigmoid
from wardlake.llm.words import (
    Words,
    lengths_to_offsets,
    normalize_letters,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    splitmix64,
)
from wardlake.operators.totals import with_exclusive_running_total
from wardlake.sources.scratch import materialized

_BUCKET_BITS = 18
_BATCH, _EPOCHS, _LEAST_STEPS = 256, 8, 200
# Prior scale: the baseline for a neutral feature, the increase per unit of log frequency ratio,
# and the number of standard errors subtracted from that ratio first.
_NEUTRAL_WIDTH = 0.5
_WIDTH_PER_LOG_RATIO = 10
_STANDARD_ERRORS = 3


def _byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte > 0x7F or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in CSR format, with one row per text."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Features:
        """Compute the square roots of the relative word and word shape frequencies of each text.

        A shape encodes the character classes of a token's first and last two characters, which
        captures all-caps text, tables and symbol noise.
        """
        words = Words.in_bytes(*normalize_letters(texts))
        tokens = Words.of(texts)
        positions = (
            tokens.starts,
            np.maximum(tokens.ends - 2, tokens.starts),
            tokens.ends - 1,
        )
        shapes = sum(
            _BYTE_SHAPES[tokens.data[pos]] << 8 * i for i, pos in enumerate(positions)
        )
        feature_groups = (words.hashes(), words.bounds), (
            splitmix64(shapes),
            tokens.bounds,
        )
        keys = [
            offsets_to_segment_ids(offsets) << _BUCKET_BITS
            | (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
            for hashes, offsets in feature_groups
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> _BUCKET_BITS
        values = np.sqrt(
            counts / np.diff(words.bounds + tokens.bounds)[rows], dtype=np.float32
        )
        buckets = (keys & ((1 << _BUCKET_BITS) - 1)).astype(np.int32)
        return cls(buckets, values, np.searchsorted(rows, np.arange(len(texts) + 1)))

    def take(self, rows: np.ndarray) -> Features:
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return Features(
            self.buckets[indices], self.values[indices], lengths_to_offsets(lengths)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.buckets] * self.values, self.bounds)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        weighted_values = self.values * np.repeat(row_weights, np.diff(self.bounds))
        return np.bincount(self.buckets, weighted_values, 1 << _BUCKET_BITS)


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending ``grades``, ascending ``thresholds`` between them, and weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= g)`` for each grade ``g``, with one row per text."""
        scores = Features.of(texts).times(self.weights)
        return sigmoid(scores[:, None] - np.concatenate([[-np.inf], self.thresholds]))


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    wanted_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``selected`` for each row.

    The tail probability is ``P(grade >= wanted_grade)``, computed from the full ``text``. A row
    is selected if that is at least ``min_probability``. Null, empty and blank texts get the lowest
    grade with probability 1. Duplicate rows are each graded, other columns are ignored, and empty
    input gives an empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def grade_batch(texts: pa.Array) -> Columns:
        grades = model_bc.value.grades
        tail_probs = model_bc.value.tails(texts)
        tail_probs[np.diff(Words.of(texts).bounds) == 0, 1:] = 0
        return {
            "expected_grade": (tail_probs * np.diff(grades, prepend=0)).sum(axis=1),
            "tail_probability": (tail_probs * (grades >= wanted_grade)).max(axis=1),
        }

    graded_col = map_texts(
        "text", grade_batch, "expected_grade double, tail_probability double"
    )
    graded_df = docs.select("doc_id", graded_col.alias("graded")).select(
        "doc_id", "graded.*"
    )
    return graded_df.withColumn("selected", col("tail_probability") >= min_probability)


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 6_000_000,
    l2_penalty: float = 0.02,
) -> QualityModel:
    """Fit the model to ``ratings`` (``doc_id`` and a numeric ``grade`` with few distinct values).

    Whole documents are sampled by a hash of their ids until there are ``max_examples`` of them or
    they total ``max_entries`` non-zero features. ``l2_penalty`` is the regularization strength
    relative to the summed log loss. Null ids and grades are skipped. With a single distinct grade
    the model always predicts it, and with no ratings it always predicts 0.
    """

    def featurize(texts: pa.Array) -> Columns:
        features = Features.of(texts)
        return {
            "buckets": list_array(features.buckets, features.bounds),
            "values": list_array(features.values, features.bounds),
        }

    labels = ratings.select("doc_id", col("grade").cast("double").alias("label"))
    features_col = map_texts(
        "text", featurize, "buckets array<int>, values array<float>"
    )
    sample_key = struct(
        xxhash64("doc_id").alias("by_id"), xxhash64("text").alias("by_text")
    )
    sample = sample_labelled_docs(docs, labels, max_examples)
    sample = sample.select(sample_key.alias("draw"), "label", features_col.alias("of"))
    with materialized(
        sample.dropDuplicates(["draw"]).select("draw", "label", "of.*")
    ) as examples:
        sizes = examples.select("draw", size("buckets").alias("entries"))
        running_totals = with_exclusive_running_total(
            sizes, [], ["draw"], col("entries"), "before"
        )
        table = examples.join(
            running_totals.filter(col("before") < max_entries), "draw"
        ).toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in ("before", "entries", "label")]
    )
    buckets, values = (
        table[name].combine_chunks().flatten() for name in ("buckets", "values")
    )
    matrix = Features(
        buckets.to_numpy(),
        values.to_numpy(),
        lengths_to_offsets(table["entries"].to_numpy()),
    )
    return fit_cumulative_link(matrix, table["label"].to_numpy(), l2_penalty)


def fit_cumulative_link(
    features: Features, ratings: np.ndarray, l2_penalty: float
) -> QualityModel:
    """Maximize the penalized likelihood with mini-batch Adam.

    Thresholds are parameterized as the first threshold plus positive gaps to keep them ordered.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(1 << _BUCKET_BITS)
    if len(grades) < 2:
        return QualityModel(
            grades if len(grades) else np.zeros(1), np.empty(0), weights
        )
    prior_scales = compute_prior_scales(features, levels)
    features = replace(
        features, values=features.values * prior_scales[features.buckets]
    )
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    first_threshold = logits[:1].copy()
    log_gaps = np.log(np.diff(logits))

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)]))

    n_steps = max(_LEAST_STEPS, _EPOCHS * len(levels) // _BATCH)
    optimizer = Adam(
        {"weights": weights, "first": first_threshold, "log_gaps": log_gaps},
        0.2,
        n_steps,
    )
    rng = np.random.default_rng(0)
    for _ in range(n_steps):
        rows = rng.choice(len(levels), min(_BATCH, len(levels)), replace=False)
        batch = features.take(rows)
        score_grad, threshold_grad = link_gradients(
            batch.times(weights), compute_thresholds(), levels[rows]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1]
        l2_grad = l2_penalty * len(rows) / len(levels) * weights
        optimizer.step(
            {
                "weights": batch.transposed_times(score_grad) + l2_grad,
                "first": increment_grad[:1],
                "log_gaps": increment_grad[1:] * np.exp(log_gaps),
            }
        )
    return QualityModel(grades, compute_thresholds(), weights * prior_scales)


def compute_prior_scales(features: Features, levels: np.ndarray) -> np.ndarray:
    """Compute each weight's relative prior scale from its document frequency at each level."""
    lengths = np.diff(features.bounds)
    buckets_by_level = (
        features.buckets[np.repeat(levels == n, lengths)]
        for n in range(levels.max() + 1)
    )
    doc_freqs = np.stack(
        [
            np.bincount(buckets, minlength=1 << _BUCKET_BITS) + 0.5
            for buckets in buckets_by_level
        ]
    )
    totals = np.bincount(levels, lengths)[:, None] + 1
    log_ratios = np.abs(np.diff(np.log(doc_freqs / totals), axis=0))
    std_errors = np.sqrt(1 / doc_freqs[1:] + 1 / doc_freqs[:-1])
    excess_log_ratios = np.maximum(log_ratios - _STANDARD_ERRORS * std_errors, 0).max(
        axis=0
    )
    return (_NEUTRAL_WIDTH + _WIDTH_PER_LOG_RATIO * excess_log_ratios).astype(
        np.float32
    )


def link_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log likelihood's gradients with respect to scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[levels] - scores
    upper = cutpoints[levels + 1] - scores
    # The likelihood factors into sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper)).
    prob_below = sigmoid(lower)
    prob_above = sigmoid(-upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    cutpoint_grad = np.bincount(levels, prob_below + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(levels + 1, prob_above + gap_term, len(cutpoints))
    return prob_above - prob_below, cutpoint_grad[1:-1]
