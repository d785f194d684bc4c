"""Tests for the vectorized word helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import split_words
from wardlake.llm.batches import pieces
from wardlake.llm.shingles import shingle_sets
from wardlake.llm.words import Words

TEXTS = st.lists(st.none() | st.text("ab \n\x0b\x00é ", max_size=150), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_and_hashed_by_byte_content(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.strings(np.arange(len(expected))).to_pylist() == expected
    assert np.diff(words.bounds).tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_single_byte_difference_changes_word_hash():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words.of(pa.array([" ".join(variants)])).hashes())) == 100


@given(TEXTS)
@settings(deadline=None)
def test_hashed_shingle_set_sizes_and_overlaps_match_reference(texts):
    def build_reference_shingles(words):
        return {
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        }

    expected = [build_reference_shingles(split_words(text)) for text in texts]
    hashed = shingle_sets(pa.array(texts, pa.string()), 3)
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_batch_splitting_preserves_rows_and_order():
    texts = ["a" * 7, None, "b" * 100, "", "c" * 6, "d" * 6]
    chunks = [
        batch["text"].to_pylist()
        for batch in pieces(pa.record_batch({"text": texts}), 10)
    ]
    assert sum(chunks, []) == texts and len(chunks) > 1
