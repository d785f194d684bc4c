"""Extract words and byte n-grams from a text column as flat NumPy arrays.

All operations are vectorized over a batch of texts. Null texts are treated as empty. Offset arrays,
including ``Words.bounds``, have one more entry than there are texts: text ``i`` spans
``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel for the start and end of a text; this byte never occurs in UTF-8.
TEXT_BOUNDARY = b"\xff"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 if empty. Rounding is independent of other segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_utf8_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``; return the concatenated UTF-8 bytes and offsets."""
    before, after, empty = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    binary_texts = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets_buffer, data = pc.binary_join_element_wise(
        before, binary_texts, after, empty
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, replace non-letter ASCII characters with spaces and append a space."""
    data, offsets = concat_utf8_bytes(pc.utf8_lower(texts), after=b" ")
    return (
        np.frombuffer(data.tobytes().translate(_LETTER_TRANSLATION_TABLE), np.uint8),
        offsets,
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 starting at byte ``i``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def byte_ngrams(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and at each text's end sentinel, and their offsets.

    Each n-gram is ``length`` bytes packed into a little-endian integer; ``length`` is at most 7.
    """
    pad_length = length - 1
    data, offsets = concat_utf8_bytes(texts, TEXT_BOUNDARY * pad_length, TEXT_BOUNDARY)
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[offsets[1:, None] - np.arange(1, length)] = False
    ngrams = (_sliding_uint64_view(data) & _LOW_BYTE_MASKS[length])[is_valid_start]
    return ngrams.view(np.int64), offsets - pad_length * np.arange(len(offsets))


@dataclass(frozen=True)
class Words:
    """The matches of ``WORD_PATTERN`` in a text column."""

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        return cls.in_bytes(*concat_utf8_bytes(texts, after=b" "))

    @classmethod
    def in_bytes(cls, data: np.ndarray, byte_offsets: np.ndarray) -> Words:
        """Split concatenated texts into words. Each text must end in a space."""
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(data, edges, np.searchsorted(edges[0::2], byte_offsets))

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @cached_property
    def heads(self) -> np.ndarray:
        """Each word's prefix of up to eight bytes, as a uint64."""
        lengths = np.minimum(self.ends - self.starts, 8)
        return _sliding_uint64_view(self.data)[self.starts] & _LOW_BYTE_MASKS[lengths]

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as binary values."""
        offsets = pa.py_buffer(np.append(self.edges, len(self.data)))
        buffers = [None, offsets, pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), buffers
        )
        return words_and_separators.take(2 * indices)

    def hashes(self) -> np.ndarray:
        """Return a uint64 hash of each word, computed over all of its bytes."""
        starts = self.starts
        lengths = self.ends - self.starts
        uint64_view = _sliding_uint64_view(self.data)
        hashes = splitmix64(
            lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ self.heads
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : self.ends[index]]
            )
        return hashes
