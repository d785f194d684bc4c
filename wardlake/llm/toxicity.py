"""Classify text as toxic or non-toxic by which of two Zstandard dictionaries compresses it better.

Each window of a text is compressed with both dictionaries. Its *gain* is the number of bytes
that the toxic dictionary saves over the non-toxic one. Out-of-fold gains calibrate both the
score and the threshold above which a single window marks the text as toxic.

Abusive words are usually a small share of a text, and in raw text their gain is masked by random
matches on word fragments. Two design choices prevent this. First, each word is encoded as a fixed
eight-byte code, so only whole words and stems match. Second, the dictionaries are trained
contrastively: each holds the codes that are frequent in its class and rare in the other, followed
by the codes that are common overall, which cost the same under both dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, pmod, when, xxhash64, zeroifnull

from wardlake.llm.batches import Columns, map_batches, map_texts, pieces
from wardlake.llm.shingles import shingle_sets
from wardlake.llm.training import sample_labelled_docs, sigmoid
from wardlake.llm.words import (
    Words,
    lengths_to_offsets,
    normalize_letters,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from wardlake.operators.joins import union_all
from wardlake.operators.ranking import first_per_key
from wardlake.sources.scratch import materialized

WINDOW_CODES = 64

_CODE_BYTES, _STEM_BYTES = 8, 6
_DISTINCTIVE_CODES, _COMMON_CODES = 4096, 64
# A distinctive code's minimum document frequency in its class, and minimum ratio to the other class.
_LEAST_EXAMPLES, _LEAST_RATIO = 3, 12
_NUM_FOLDS = 4
# The window threshold keeps a margin above all but this fraction of the non-toxic examples' peak
# window gains, and above the maximum gain of a single word.
_WINDOW_FALSE_ALARMS, _WINDOW_MARGIN = 0.001, 2
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 17,
    "hash_log": 17,
    "chain_log": 16,
    "search_log": 3,
    "min_match": 6,
}


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the two Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: total gain, peak window gain and length in codes."""
        codes, offsets = _encode_words(texts)
        n_windows = np.maximum(-(-np.diff(offsets) // WINDOW_CODES), 1)
        window_offsets = lengths_to_offsets(n_windows)
        text_ids = offsets_to_segment_ids(window_offsets)
        starts = offsets[text_ids] + WINDOW_CODES * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        stops = np.minimum(starts + WINDOW_CODES, offsets[text_ids + 1])
        # Pad with leading zeros so that even the shortest window is worth compressing.
        windows = [
            bytes(64) + codes[start:stop].tobytes()
            for start, stop in zip(starts, stops)
        ]
        gains = _compressed_lengths(windows, self.ordinary)
        gains -= _compressed_lengths(windows, self.toxic)
        peak_gains = np.maximum.reduceat(gains, window_offsets[:-1])
        return np.stack(
            [segment_sums(gains, window_offsets), peak_gains, np.diff(offsets)], axis=1
        )


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    coefficients: np.ndarray
    window_threshold: float

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1), total ``gain`` and peak ``window_gain``."""

        def score_batch(texts: pa.Array) -> Columns:
            gains = self.dictionaries.gains(texts)
            scores = sigmoid(
                (_gains_to_features(gains) * self.coefficients).sum(axis=1)
            )
            scores = np.maximum(scores, 0.5 * (gains[:, 1] > self.window_threshold))
            scores[gains[:, 2] == 0] = 0
            return {"score": scores, "gain": gains[:, 0], "window_gain": gains[:, 1]}

        return map_texts(text, score_batch, "score double, gain long, window_gain long")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``gain`` and ``window_gain`` for each input row.

    The score depends only on the full ``text``; ``predicted`` is 1 if the score is at least 0.5.
    A text that is null, empty or has no letters scores 0. Duplicate rows are each scored,
    other columns are ignored, and an empty input gives an empty result.
    """
    scored_df = docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", "score", predicted, "gain", "window_gain")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, keeping all columns."""
    return docs.where(model.assess("text")["score"] < 0.5)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Near-duplicates count once; otherwise every word of a heavily duplicated toxic text would look
    toxic. With no toxic examples, or no examples at all, the model predicts nothing to be toxic.
    """
    valid_labels_df = labels.where(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").alias("label")
    )
    sample_df = sample_labelled_docs(docs, valid_labels_df, max_examples)
    sample_df = sample_df.withColumn(
        "family", map_texts("text", _compute_minhash, "family long")["family"]
    )
    deduplicated_df = first_per_key(sample_df, ["family", "label"], ["doc_id", "text"])
    fold_class_id = pmod(xxhash64("family"), lit(_NUM_FOLDS)) * 2 + col("label").cast(
        "int"
    )
    with materialized(
        deduplicated_df.select("text", fold_class_id.alias("cell"))
    ) as examples_df:
        with materialized(_code_counts(examples_df)) as counts_df:
            *fold_dictionaries, final_dictionaries = _build_dictionaries(counts_df)
        gains, is_toxic, weights = _out_of_fold_gains(examples_df, fold_dictionaries)
    peak_gains = np.append(np.repeat(gains[~is_toxic, 1], weights[~is_toxic]), 0)
    threshold = _WINDOW_MARGIN * max(
        np.quantile(peak_gains, 1 - _WINDOW_FALSE_ALARMS), _CODE_BYTES
    )
    return ToxicityModel(
        final_dictionaries,
        _fit_logistic(_gains_to_features(gains), is_toxic, weights),
        threshold,
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word codes and the per-text offsets.

    A word longer than its stem is preceded by the stem's code.
    """
    words = Words.in_bytes(*normalize_letters(texts))
    long_words = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stem_edges = (words.starts[long_words, None] + [0, _STEM_BYTES]).ravel()
    stems = Words(words.data, stem_edges, np.searchsorted(long_words, words.bounds))
    codes = np.insert(words.hashes(), long_words, stems.hashes())
    return codes.view(np.int64), words.bounds + stems.bounds


def _compressed_lengths(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _compute_minhash(texts: pa.Array) -> Columns:
    """Return each text's minimum shingle hash, which near-duplicates are likely to share."""
    return {
        "family": [
            shingles[0] if len(shingles) else 0 for shingles in shingle_sets(texts, 3)
        ]
    }


def _code_counts(examples_df: DataFrame) -> DataFrame:
    """Return the document frequency of each ``code``, with one column per fold and class."""
    count_cols = [f"n{fold_class_id}" for fold_class_id in range(2 * _NUM_FOLDS)]

    def count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in pieces(batch, 8 << 20):
                codes, offsets = _encode_words(chunk["text"])
                sorted_codes = (np.sort(doc) for doc in np.split(codes, offsets[1:-1]))
                distinct_codes = [
                    doc[np.diff(doc, prepend=~doc[:1]) != 0] for doc in sorted_codes
                ]
                fold_class_ids = np.repeat(
                    chunk["cell"].to_numpy(), list(map(len, distinct_codes))
                )
                codes, inverse = np.unique(
                    np.concatenate(distinct_codes), return_inverse=True
                )
                counts = np.bincount(
                    fold_class_ids * len(codes) + inverse,
                    minlength=len(count_cols) * len(codes),
                )
                yield {
                    "code": codes,
                    **dict(
                        zip(count_cols, counts.reshape(len(count_cols), len(codes)))
                    ),
                }

    partial_counts_df = map_batches(
        examples_df,
        count_codes,
        ", ".join(f"{name} long" for name in ["code", *count_cols]),
    )
    return partial_counts_df.groupBy("code").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _build_dictionaries(counts_df: DataFrame) -> list[CompressionDictionaries]:
    """Build one dictionary pair per held-out fold, followed by one trained on all examples."""
    holdouts = range(_NUM_FOLDS + 1)

    def get_doc_freq(label: int, holdout: int) -> Column:
        return sum(
            col(f"n{2 * fold + label}") for fold in range(_NUM_FOLDS) if fold != holdout
        )

    subsets = [(label, holdout) for holdout in holdouts for label in (0, 1)]
    sums = counts_df.agg(
        *(zeroifnull(F.sum(get_doc_freq(*subset))) + 1 for subset in subsets)
    ).first()
    totals = dict(zip(subsets, sums))

    def select_top_codes(score: Column, limit: int, name: str) -> DataFrame:
        scored_df = counts_df.select(
            lit(name).alias("name"), score.cast("double").alias("merit"), "code"
        )
        return scored_df.dropna().orderBy(desc("merit"), "code").limit(limit)

    top_dfs = [
        select_top_codes(
            get_doc_freq(0, _NUM_FOLDS) + get_doc_freq(1, _NUM_FOLDS),
            _COMMON_CODES,
            "common",
        )
    ]
    for label, holdout in subsets:
        class_freq = get_doc_freq(label, holdout)
        other_freq = get_doc_freq(1 - label, holdout)
        ratio = (
            class_freq
            / (other_freq + 1)
            * (totals[1 - label, holdout] / totals[label, holdout])
        )
        score = when(
            (class_freq >= _LEAST_EXAMPLES) & (ratio >= _LEAST_RATIO),
            class_freq * log(ratio),
        )
        top_dfs.append(
            select_top_codes(score, _DISTINCTIVE_CODES, f"{label}-{holdout}")
        )
    top_codes = union_all(top_dfs).toArrow().to_pandas().sort_values(["merit", "code"])

    def get_codes(name: str) -> np.ndarray:
        return top_codes["code"][top_codes["name"] == name].to_numpy(np.int64)

    def build_pair(holdout: int) -> CompressionDictionaries:
        toxic = get_codes(f"1-{holdout}")
        non_toxic = get_codes(f"0-{holdout}")
        common = np.setdiff1d(get_codes("common"), np.concatenate([toxic, non_toxic]))
        # Pad with zeros because Zstandard doesn't index the very ends of a dictionary.
        return CompressionDictionaries(
            *(
                np.concatenate([[0], codes, common, [0]]).tobytes()
                for codes in (toxic, non_toxic)
            )
        )

    return [build_pair(holdout) for holdout in holdouts]


def _out_of_fold_gains(
    examples_df: DataFrame, fold_dictionaries: list[CompressionDictionaries]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct rows of out-of-fold gains, with each row's toxic flag and count."""

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            folds = batch["cell"].to_numpy() // 2
            for fold in np.unique(folds):
                for chunk in pieces(batch.filter(folds == fold)):
                    total, peak, length = fold_dictionaries[fold].gains(chunk["text"]).T
                    is_toxic = chunk["cell"].to_numpy() % 2
                    yield {
                        "total": total,
                        "peak": peak,
                        "length": length,
                        "toxic": is_toxic,
                    }

    gains_df = map_batches(
        examples_df, compute_gains, "total long, peak long, length long, toxic long"
    )
    table = gains_df.groupBy(gains_df.columns).count().toArrow()
    rows = table.to_pandas().sort_values(gains_df.columns).to_numpy(np.int64)
    return rows[:, :3], rows[:, 3] == 1, rows[:, 4]


def _gains_to_features(gains: np.ndarray) -> np.ndarray:
    """Build the feature matrix for the logistic regression.

    Gains behave like counts, so a square-root transform is applied. Length is included because
    longer texts gain more by chance.
    """
    total, peak, length = np.sqrt(np.maximum(gains, 0)).T
    return np.stack(
        [np.ones(len(gains)), total, peak, length / 16, 16 * total / (length + 8)],
        axis=1,
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with Newton's method.

    A weak prior centered on "nothing is toxic" keeps the coefficients finite.
    """
    prior = np.zeros(features.shape[1])
    prior[0] = -4
    coefficients = prior.copy()
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + (coefficients - prior)
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients
