"""Detect PII with strict regex patterns supplemented by a character-level BiLSTM-CRF.

The tagger processes every text in full using overlapping windows. Each character is scored by
the window whose core contains it, and a single Viterbi pass decodes the whole text, so spans are
never split at a window boundary. A predicted span is reported only if it matches a known format
for its kind, passes its checksum, and overlaps no strict pattern match. Strict pattern matches
are always kept.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wardlake.llm.batches import Columns, map_batches, map_texts, pieces, sanitize_text
from wardlake.llm.lstm_crf import OUTSIDE, BiLstmCrf
from wardlake.llm.pii_patterns import (
    KINDS,
    Span,
    sort_spans,
    is_plausible,
    passes_checksum,
    pattern_spans,
    augment_pii_format,
)
from wardlake.llm.training import Adam
from wardlake.llm.words import lengths_to_offsets
from wardlake.operators.ranking import first_per_key

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_CORE, _OVERLAP, _WINDOWS_AT_ONCE = 384, 32, 1024
_TRAINING_WINDOW, _TRAINING_BATCH = 72, 64

# Encode one symbol per code point: lowercase letters, map digits to 0 and whitespace to a space,
# and map all non-ASCII characters to a single symbol.
_SPACE, _N_SYMBOLS = ord(" "), 128
_SYMBOL_TABLE = bytes(
    (
        ord("0")
        if chr(byte) in "0123456789"
        else min(max(ord(chr(byte).lower()), _SPACE), 127)
    )
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_DIGIT = re.compile("[0-9]")
_SPAN_TRIM_PATTERN = re.compile(r"[\w+(](?:.*\w)?", re.DOTALL)


def find_pii(docs: DataFrame, tagger: BiLstmCrf | None) -> DataFrame:
    """Detect PII, returning ``doc_id``, ``pattern_spans`` and ``spans`` for each input row.

    ``spans`` combines the pattern matches with the tagger's predictions. Each span has a ``kind``,
    a ``start`` and an exclusive ``end``, in code points. Spans are sorted by start, then in
    ``KINDS`` order.

    Texts of any length are scanned in full; null or empty texts have no spans. Duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty result. If ``tagger``
    is None (as when training finds no spans), only pattern matches are returned.
    """

    def detect_spans(texts: pa.Array) -> Columns:
        strict_spans = _pattern_spans(texts)
        all_spans = [list(spans) for spans in strict_spans]
        for row, predicted in tag_spans(tagger, texts).items() if tagger else ():
            text = texts[row].as_py()
            all_spans[row] = sort_spans(
                [
                    *strict_spans[row],
                    *_filter_new_spans(text, predicted, strict_spans[row]),
                ]
            )
        return {"pattern_spans": strict_spans, "spans": all_spans}

    detections = map_texts(
        "text", detect_spans, f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    )
    return docs.select("doc_id", detections.alias("found")).select("doc_id", "found.*")


def _pattern_spans(texts: pa.Array) -> list[list[Span]]:
    mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    return [
        pattern_spans(texts[i].as_py()) if may_match else []
        for i, may_match in enumerate(mask)
    ]


def _filter_new_spans(
    text: str, predicted: list[Span], strict_spans: list[Span]
) -> Iterator[Span]:
    covered = np.zeros(len(text), bool)
    for span in strict_spans:
        covered[span.start : span.end] = True
    for kind, start, end in predicted:
        trimmed = _SPAN_TRIM_PATTERN.search(text, start, end)
        is_new = trimmed and not covered[trimmed.start() : trimmed.end()].any()
        if (
            is_new
            and is_plausible(kind, trimmed[0])
            and passes_checksum(kind, trimmed[0])
        ):
            yield Span(kind, *trimmed.span())


def _encode_symbols(utf8: bytes) -> bytes:
    return utf8.translate(_SYMBOL_TABLE, _CONTINUATION_BYTES)


def tag_spans(tagger: BiLstmCrf, texts: pa.Array) -> dict[int, list[Span]]:
    """Return the tagger's unfiltered span predictions, keyed by index in ``texts``."""
    encoded = [
        _encode_symbols(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    lengths = np.array([len(symbols) for symbols in encoded])
    # Pad with spaces so that each text starts a new window and is isolated from the next text.
    padded_lengths = -(-(lengths + _OVERLAP) // _CORE) * _CORE
    offsets = lengths_to_offsets(padded_lengths)
    padding = b" " * _OVERLAP
    stream = b"".join(
        [
            padding,
            *(symbols.ljust(size) for symbols, size in zip(encoded, padded_lengths)),
            padding,
        ]
    )
    windows = sliding_window_view(
        np.frombuffer(stream, np.uint8), _CORE + 2 * _OVERLAP
    )[::_CORE]
    scores = np.empty((len(KINDS) + 1, len(windows), _CORE), np.float32)
    for batch in np.array_split(
        np.arange(len(windows)), -(-len(windows) // _WINDOWS_AT_ONCE)
    ):
        core_scores = tagger.emissions(windows[batch].T.copy())[_OVERLAP:-_OVERLAP]
        scores[:, batch[0] : batch[-1] + 1] = core_scores.transpose(1, 2, 0)
    scores = scores.reshape(len(scores), -1)
    for pad_start, pad_end in zip(offsets[:-1] + lengths, offsets[1:]):
        scores[OUTSIDE, pad_start:pad_end] = np.inf
    tags = tagger.best_tags(scores)
    changes = np.flatnonzero(np.diff(tags, prepend=np.int8(OUTSIDE)) != 0)
    spans_by_row: dict[int, list[Span]] = {}
    for start, end, row in zip(
        changes, changes[1:], np.searchsorted(offsets, changes, "right") - 1
    ):
        if tags[start] != OUTSIDE:
            span = Span(
                KINDS[tags[start] - 1],
                int(start - offsets[row]),
                int(end - offsets[row]),
            )
            spans_by_row.setdefault(int(row), []).append(span)
    return spans_by_row


def train_tagger(
    docs: DataFrame,
    labels: str | None = None,
    excerpts_per_kind: int = 1000,
    steps: int = 400,
    seed: int = 0,
) -> BiLstmCrf | None:
    """Train a tagger on excerpts of ``docs.text``, or return None if they contain no spans.

    ``labels`` names a ``SPANS_TYPE`` column of labelled spans. If omitted, the strict patterns
    provide the labels. The sample is stratified, with at most ``excerpts_per_kind`` excerpts for
    each span kind, for digits outside spans, and for random positions. Spans are augmented with an
    alternative format half of the time, so the tagger learns to detect what the patterns miss.
    """

    def extract_excerpt_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in pieces(batch):
                if labels:
                    rows = chunk["spans"].to_pylist()
                    spans = [
                        [Span(**span) for span in row or () if span] for row in rows
                    ]
                else:
                    spans = _pattern_spans(chunk["text"])
                labelled = zip(chunk["text"].to_pylist(), spans)
                if excerpts := [
                    excerpt for pair in labelled for excerpt in _extract_excerpts(*pair)
                ]:
                    yield dict(
                        zip(("about", "text", "spans"), map(list, zip(*excerpts)))
                    )

    label_cols = [col(labels).cast(SPANS_TYPE).alias("spans")] if labels else []
    texts = docs.select(sanitize_text("text").alias("text"), *label_cols)
    excerpts = map_batches(
        texts, extract_excerpt_batches, f"about string, text string, spans {SPANS_TYPE}"
    )
    # Sample one excerpt per hash bucket to avoid shuffling an entire category to a single task.
    excerpt_hash = xxhash64("text", "spans")
    bucketed = excerpts.withColumn("place", pmod(excerpt_hash, lit(excerpts_per_kind)))
    sample = sorted(
        first_per_key(bucketed, ["about", "place"], [excerpt_hash]).collect()
    )
    examples = [(row["text"], [Span(*span) for span in row["spans"]]) for row in sample]
    return (
        fit_tagger(examples, steps, seed)
        if any(spans for _, spans in examples)
        else None
    )


def _extract_excerpts(
    text: str, spans: list[Span]
) -> Iterator[tuple[str, str, list[Span]]]:
    """Yield ``(category, text, spans)`` per excerpt, with span offsets relative to the excerpt."""
    spans = [
        s for s in spans if s.kind in KINDS and None not in s and 0 <= s.start < s.end
    ]
    spans = sort_spans(spans)
    centres = [(span.kind, (span.start + span.end) // 2) for span in spans]
    if text:
        random_pos = zlib.crc32(text[:256].encode(), len(text)) % len(text)
        centres.append(("anything", random_pos))
        digit = _DIGIT.search(text, random_pos)
        if digit and not any(span.start <= digit.start() < span.end for span in spans):
            centres.append(("digits", digit.start()))
    starts = np.array([span.start for span in spans])
    max_ends = np.maximum.accumulate([span.end for span in spans])
    for category, centre in centres:
        low, high = max(centre - _TRAINING_WINDOW, 0), min(
            centre + _TRAINING_WINDOW, len(text)
        )
        nearby = spans[
            np.searchsorted(max_ends, low, "right") : np.searchsorted(starts, high)
        ]
        clipped = [
            Span(s.kind, max(s.start, low) - low, min(s.end, high) - low)
            for s in nearby
        ]
        yield category, text[low:high], [
            span for span in clipped if span.start < span.end
        ]


def fit_tagger(
    examples: list[tuple[str, list[Span]]], steps: int, seed: int
) -> BiLstmCrf:
    """Fit a tagger on short texts and their labelled spans."""
    tagger = BiLstmCrf(_N_SYMBOLS, len(KINDS) + 1, seed=seed)
    rng = Random(seed)
    optimizer = Adam(tagger.parameters, 0.02, steps)
    for _ in range(steps):
        batch = rng.choices(examples, k=_TRAINING_BATCH)
        symbols, tags = (
            np.frombuffer(b"".join(sequences), np.uint8).reshape(_TRAINING_BATCH, -1).T
            for sequences in zip(
                *(_sample_training_window(*example, rng) for example in batch)
            )
        )
        _, grads = tagger.gradients(symbols, tags)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        optimizer.step(
            {name: grad / max(grad_norm, 1.0) for name, grad in grads.items()}
        )
    return tagger


def _sample_training_window(
    text: str, spans: list[Span], rng: Random
) -> tuple[bytes, bytes]:
    """Randomly augment an excerpt and return the symbols and tags of a window near its centre."""
    symbols, tags, prev_end = b"", b"", 0
    for kind, start, end in spans:
        if start < prev_end:
            continue
        value = text[start:end]
        if rng.random() < 0.5 and is_plausible(kind, value):
            value = augment_pii_format(kind, value, rng)
        symbols += _encode_symbols((text[prev_end:start] + value).encode())
        tags += bytes(start - prev_end) + bytes([KINDS.index(kind) + 1]) * len(value)
        prev_end = end
    pad_len = _TRAINING_WINDOW
    symbols = (
        b" " * pad_len
        + symbols
        + _encode_symbols(text[prev_end:].encode())
        + b" " * pad_len
    )
    tags = (bytes(pad_len) + tags).ljust(len(symbols), b"\0")
    offset = (len(symbols) - _TRAINING_WINDOW) // 2 + rng.randint(-16, 16)
    return (
        symbols[offset : offset + _TRAINING_WINDOW],
        tags[offset : offset + _TRAINING_WINDOW],
    )
