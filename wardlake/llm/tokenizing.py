"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlake.llm.words import Words, lengths_to_offsets, concat_ranges

# Capacity of a worker's word-to-token-ids cache during one job, at about 50 bytes per word.
_REMEMBERED_WORDS = 1 << 21
_WORDS_PER_CALL = 128


class TextEncoder:
    """A tokenizer that can be broadcast, so only the machine that builds it needs the file.

    Set ``wordwise`` only for a tokenizer that drops whitespace and never merges a letter with a
    following period or comma. Each distinct word is then tokenized once and cached, which
    produces the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str | Path, wordwise: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._wordwise = wordwise
        self._known = _WordTokenCache(0)
        self.vocabulary = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        if not self._wordwise:
            ids, lengths = self._one_by_one([text or "" for text in texts.to_pylist()])
            return ids, lengths_to_offsets(lengths)
        words = _split_trailing_punctuation(Words.of(texts))
        if self._known.room < words.bounds[-1]:
            self._known = _WordTokenCache(max(_REMEMBERED_WORDS, int(words.bounds[-1])))
        cache_indices, misses = self._known.numbers(words)
        self._known.add(
            *self._tokenize_words(words.strings(misses).cast(pa.large_string()))
        )
        ids, word_offsets = self._known.ids(cache_indices)
        return ids, word_offsets[words.bounds]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask of the token ids with the model's end-of-word suffix, if it has one."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        is_word_end = np.zeros(self.vocabulary, bool)
        for token, token_id in self._tokenizer.get_vocab().items():
            is_word_end[token_id] = bool(suffix) and token.endswith(suffix)
        return is_word_end

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _one_by_one(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each text separately; return the flattened ids and per-text token counts."""
        ids = list(map(self._ids, texts))
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
            map(len, ids), np.int64
        )

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_one_by_one``, but tokenize purely alphabetic words in batches."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        strings = words.to_numpy(zero_copy_only=False)
        batches = np.split(
            strings[is_alpha], range(_WORDS_PER_CALL, is_alpha.sum(), _WORDS_PER_CALL)
        )
        results = [
            self._one_by_one(strings[~is_alpha]),
            *map(self._in_one_call, batches),
        ]
        ids, lengths = map(np.concatenate, zip(*results))
        order = np.argsort(np.argsort(is_alpha, kind="stable"))
        return (
            ids[concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])],
            lengths[order],
        )

    def _in_one_call(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self._ids(" ".join(words)), np.int32)
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._one_by_one(words)
        return ids, np.diff(word_ends, prepend=-1)


class _WordTokenCache:
    """A hash table mapping up to ``capacity`` words to token ids, with vectorized linear probing.

    Each word is keyed by its first eight bytes and a 64-bit hash of the whole word.
    """

    def __init__(self, capacity: int):
        self.room = capacity
        self._slots = np.full(1 << (2 * capacity - 1).bit_length(), -1, np.int32)
        self._hashes, self._heads = np.empty((2, capacity), np.uint64)
        self._count = 0
        self._ids = bytearray()
        self._byte_bounds = bytearray(8)

    def numbers(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache index and the positions of the newly inserted words.

        The caller must ``add`` the token ids of the new words in that order.
        """
        hashes, prefixes = words.hashes(), words.heads
        cache_indices = np.empty(len(hashes), np.intp)
        pending = np.arange(len(hashes))
        slots = hashes.view(np.int64)
        misses = [pending[:0]]
        while len(pending):
            slots = (slots + 1) & (len(self._slots) - 1)
            entries = self._slots[slots].astype(np.intp)
            empty = np.flatnonzero(entries < 0)
            new_slots, first, inverse = np.unique(
                slots[empty], return_index=True, return_inverse=True
            )
            new_entries = self._count + np.arange(len(new_slots))
            first = empty[first]
            self._slots[new_slots], entries[empty] = new_entries, new_entries[inverse]
            self._hashes[new_entries], self._heads[new_entries] = (
                hashes[first],
                prefixes[first],
            )
            self._count, self.room = self._count + len(new_entries), self.room - len(
                new_entries
            )
            misses.append(pending[first])
            cache_indices[pending] = entries
            collisions = np.flatnonzero(
                (self._hashes[entries] != hashes) | (self._heads[entries] != prefixes)
            )
            pending = pending[collisions]
            slots = slots[collisions]
            hashes = hashes[collisions]
            prefixes = prefixes[collisions]
        return cache_indices, np.concatenate(misses)

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._byte_bounds += (len(self._ids) + 4 * np.cumsum(lengths)).tobytes()
        self._ids += ids.tobytes()

    def ids(self, cache_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the given cache entries and the per-word offsets."""
        buffers = [None, pa.py_buffer(self._byte_bounds), pa.py_buffer(self._ids)]
        ids_by_word = pa.Array.from_buffers(pa.large_binary(), self._count, buffers)
        _, byte_offsets, data = ids_by_word.take(cache_indices).buffers()
        offsets = np.frombuffer(byte_offsets, np.int64, len(cache_indices) + 1) >> 2
        return np.frombuffer(data, np.int32, offsets[-1]), offsets


def _split_trailing_punctuation(words: Words) -> Words:
    """Split a trailing period or comma into a separate word if it follows an ASCII letter."""
    last_bytes = words.data[words.ends - 1]
    to_split = np.flatnonzero((last_bytes == ord(".")) | (last_bytes == ord(",")))
    prev_bytes = words.data[words.ends[to_split] - 2] | 0x20
    to_split = to_split[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
    split_offsets = np.repeat(words.ends[to_split] - 1, 2)
    edges = np.insert(words.edges, np.repeat(2 * to_split + 1, 2), split_offsets)
    return Words(
        words.data, edges, words.bounds + np.searchsorted(to_split, words.bounds)
    )
