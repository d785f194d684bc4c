"""Tests that word-by-word tokenization, range coding and storage preserve token ids exactly."""

import os
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import values
from tests.llm.texts import documents, make_edge_case_rows, prose
from wardlake.llm import queries, stages, tokenizing
from wardlake.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from wardlake.llm.token_files import read_token_store, write_token_store
from wardlake.llm.tokenizing import TextEncoder

FRAGMENTS = [*"aZ9.,'!~ \n\t\x0c\x1c\x85 ́ΣİßéJ̌東😀", "'s", "<|endoftext|>", "word"]


def vocabulary(filename=stages.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(vocabulary(), wordwise=True)


def as_lists(ids, offsets):
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("size", [1, 2, 49_408, MAX_VOCABULARY])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 70_001])
def test_random_ids_round_trip(size, count):
    ids = np.random.default_rng(count).integers(0, size, count)
    assert decode_block(encode_block(ids, size)).tolist() == ids.tolist()


@given(st.lists(st.sampled_from([0, 1, 2, 999]), max_size=300), st.integers(1, 8))
@settings(deadline=None, max_examples=20)
def test_repetitive_ids_round_trip(pattern, repeats):
    ids = np.array(pattern * repeats, np.int32)
    assert decode_block(encode_block(ids, 1000)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    random = np.random.default_rng(0)
    order0_ids = random.integers(0, 16, 200_000)
    order1_ids = np.tile(random.permutation(1000), 200)
    # Each id has about ten successors, but a pair of ids almost always determines the next one.
    order2_ids = np.tile(
        np.concatenate([random.permutation(200) for _ in range(10)]), 100
    )
    bits_per_token = [
        8 * len(encode_block(ids, 50_000)) / len(ids)
        for ids in (order0_ids, order1_ids, order2_ids)
    ]
    assert bits_per_token[0] < 4.7 and bits_per_token[1] < 1 and bits_per_token[2] < 2


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    block = encode_block(np.arange(100), 100)
    for i in range(len(block)):
        # Corrupt the block by truncating it or flipping a bit at this byte.
        for corrupted in (
            block[:i],
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)
    with pytest.raises(ValueError, match="outside the vocabulary"):
        encode_block(np.array([100]), 100)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
@settings(deadline=None)
def test_wordwise_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert as_lists(*encoder.encode(pa.array(texts))) == list(map(plain_ids, texts))


def test_encoding_stays_correct_when_full_word_cache_resets(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 64)
    encoder = TextEncoder(vocabulary(), wordwise=True)
    random = Random(1)
    for num_words in (20, 20, 20, 20, 500, 20):
        text = prose(random, num_words)
        assert as_lists(*encoder.encode(pa.array([text]))) == [plain_ids(text)]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer_path = vocabulary("byte_bpe_50k.json")
    text = "Two  spaces,\nand a line."
    [ids] = as_lists(*TextEncoder(tokenizer_path).encode(pa.array([text])))
    assert Tokenizer.from_file(tokenizer_path).decode(ids) == text


def test_token_store_contains_all_rows_in_order(spark, root, encoder, plain_ids):
    random = Random(2)
    rows = [
        (doc_id, prose(random, 30)) for doc_id in random.sample(range(-50, 50), 60)
    ] + make_edge_case_rows()
    path = (root / "store").uri
    write_token_store(documents(spark, rows), path, encoder, end_id=1, block_ids=500)
    assert spark.read.parquet(path).count() > 5

    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = np.array([*plain_ids(text), 1], "<u4")
        expected.append((start, doc_id, len(ids), ids.tobytes()))
        start += len(ids)
    assert (
        values(read_token_store(spark, path), "start", "doc_id", "n_tokens", "ids")
        == expected
    )


def test_empty_table_produces_empty_token_store(spark, root, encoder):
    write_token_store(documents(spark, []), (root / "store").uri, encoder, end_id=1)
    assert read_token_store(spark, (root / "store").uri).count() == 0


def test_query_returns_token_checksum_per_document(spark, sample_dir, plain_ids):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    ids_per_doc = [np.array([*plain_ids(doc["text"]), 1], "<u4") for doc in docs]
    starts = np.cumsum([0, *map(len, ids_per_doc)])
    assert values(queries.range_coded_tokens(spark, sample_dir)) == [
        (doc["doc_id"], start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, ids_per_doc)
    ]
