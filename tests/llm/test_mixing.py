"""Test source mixing against hand-computed targets and general invariants."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.building import make_df, values
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    count_text_shuffles,
    split_words,
)
from wardlake.llm import queries
from wardlake.llm.mixing import (
    golden_ratio_stride,
    mix_sources,
    assign_round_robin_weights,
)


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    sources = ["hot"] * 6 + ["B", "a", "é", None]
    base_rows = [(n, prose(rng, rng.randrange(60))) for n in range(300)]
    return [
        (*row, rng.choice(sources))
        for row in base_rows + make_edge_case_rows(longest=3000)
    ]


def mixed(docs):
    return mix_sources(
        docs, assign_round_robin_weights(docs, [5, 2, 1]), block_words=16
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mixed(documents(spark, rows, "source string"))


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    sizes = {"A": 10, "a": 50, "b": 440, None: 500}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    mix = mixed(documents(spark, rows, "source string"))
    assert values(mix.documents, "doc_id", "source_size", "target", "taken") == [
        (0, 10, 30, 30),
        (1, 50, 150, 150),
        (2, 440, pytest.approx(820 / 6), 137),
        (3, 500, pytest.approx(820 * 5 / 6), 683),
    ]


def test_lists_all_rows_and_meets_source_targets(mix, rows):
    actual = mix.documents.collect()
    assert Counter((row.doc_id, row["size"]) for row in actual) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    targets = {row.source: row.target for row in actual}
    sampled_words = Counter()
    for row in actual:
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row["size"]
            <= row.taken
            <= math.ceil(epochs) * row["size"]
        )
        assert epochs <= 3
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in actual))


def test_slots_are_full_blocks_and_every_prefix_approximates_weights(mix):
    sizes, source_by_slot = defaultdict(int), {}
    pieces = values(mix.pieces, "slot", "position", "source", "n_words")
    for slot, position, source, n_words in pieces:
        assert (position, source) == (
            sizes[slot],
            source_by_slot.setdefault(slot, source),
        )
        sizes[slot] += n_words
    totals = Counter(source_by_slot.values())
    cumulative = Counter()
    assert list(sizes) == list(range(len(sizes)))
    assert max(sizes.values()) == 16 and sum(n < 16 for n in sizes.values()) <= len(
        totals
    )
    for slot, source in source_by_slot.items():
        cumulative[source] += 1
        assert all(
            abs(cumulative[s] - n * (slot + 1) / len(sizes)) < 4
            for s, n in totals.items()
        )


def test_mix_is_independent_of_row_order(spark, mix, rows):
    reordered_mix = mixed(documents(spark, rows[::-1], "source string").repartition(5))
    assert values(reordered_mix.pieces) == values(mix.pieces)


def test_resampling_repeats_whole_rows_and_excludes_unweighted_sources(spark):
    rows = [(1, "a b", "in"), (1, "a b", "in"), (None, "c", "in"), (2, None, "in")]
    rows += [(3, "d " * 99, "out")]
    docs = documents(spark, rows, "source string")
    weights = make_df(
        spark, "source string, weight double", [("in", 1.0), ("absent", 9.0)]
    )
    resampled_df = mix_sources(docs, weights).resample(docs)
    assert resampled_df.columns == docs.columns
    assert count_text_shuffles(resampled_df) == 1
    assert (
        values(resampled_df, "doc_id", "text") == [(1, "a b")] * 6 + [(None, "c")] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    mix = mixed(documents(spark, rows, "source string"))
    assert values(mix.documents, "target", "taken") == [(0, 0)] * len(rows)


@pytest.mark.parametrize("slots", [1, 2, 6, 210, 1000, 2**40])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_ratio_stride(slots), slots) == 1


def test_source_mix_query_preserves_total_word_count(spark, sample_dir):
    sizes, sampled_words = zip(
        *values(queries.source_mix(spark, sample_dir), "size", "taken")
    )
    assert sum(sampled_words) == pytest.approx(sum(sizes), abs=10)
