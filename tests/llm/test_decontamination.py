"""Test leak detection against a brute-force check of every window for every benchmark item."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.building import make_df, get_physical_plan, values
from tests.llm.texts import documents, edited, make_edge_case_rows, prose
from wardlake.llm import decontamination, queries
from wardlake.llm.decontamination import (
    MatchRule,
    drop_leaks,
    find_leaks,
    hamming_join,
    simhash,
    hash_words,
)
from wardlake.operators import joins
from wardlake.session import session_setting

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_simhash(hashes):
    return 2 * (np.array(hashes)[:, None] >> np.arange(64) & 1).sum(axis=0) > len(
        hashes
    )


def find_best_windows(docs, items, rule):
    def get_shingles(words):
        return set(zip(*(words[offset:] for offset in range(rule.shingle_words))))

    item_freqs = Counter(
        shingle for words in items.values() for shingle in get_shingles(words)
    )

    def sum_idf(shingles, item_set):
        counts = (
            item_freqs[shingle] if shingle in item_set else 1 for shingle in shingles
        )
        return sum(round(1000 * math.log1p(len(items) / count)) for count in counts)

    for doc_id, words in docs.items():
        for item_id, item in items.items():
            item_set, matches = get_shingles(item), []
            for start in range(len(words)):
                window = words[start : start + len(item)]
                window_set = get_shingles(window)
                similarity = sum_idf(item_set & window_set, item_set) / sum_idf(
                    item_set | window_set, item_set
                )
                if similarity >= rule.threshold:
                    hamming = (
                        reference_simhash(window) != reference_simhash(item)
                    ).sum()
                    matches += [(-similarity, start, hamming)] * int(
                        hamming <= rule.radius
                    )
            if matches:
                neg_similarity, start, hamming = min(matches)
                yield doc_id, item_id, start, len(item), hamming, -neg_similarity


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(radius=9, threshold=0.2, shingle_words=2)]
)
def test_find_leaks_matches_brute_force(spark, rule):
    rng = Random(6)
    template = "which of these is the right answer"
    items = [prose(rng, length) for length in (3, 14, 30, 30, 140)]
    items += [f"{template} {prose(rng, 12)}" for _ in range(3)]
    texts = [
        f"{prose(rng, prefix_words)} {edited(rng, item, edits)} {prose(rng, 20 - prefix_words)}"
        for item in items
        for edits, prefix_words in ((0, 0), (1, 20), (3, 7), (5, 7), (9, 7))
    ]
    texts += [
        " ".join(items[2].split()[:24]),
        f"{template} {prose(rng, 40)}",
        items[1] * 3,
    ]
    docs = documents(spark, list(enumerate(texts)))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    word_hashes = [
        dict(df.select(df[0], hash_words("text")).collect()) for df in (docs, benchmark)
    ]
    expected = sorted(find_best_windows(*word_hashes, rule))
    assert len(expected) > 15
    assert values(find_leaks(docs, benchmark, rule)) == expected


@pytest.mark.parametrize("count", [1, 2, 127, 128, 40_000])
def test_simhash_counts_every_bit_without_overflow(spark, count):
    rng = np.random.default_rng(count)
    hash_lists = [
        rng.integers(-(2**63), 2**63, count).tolist(),
        [-1] * count,
        [0] * count,
    ]
    df = make_df(spark, "n int, words array<long>", list(enumerate(hash_lists)))
    actual = values(df.select("n", simhash(col("words"), count).alias("bits")))
    for (_, fingerprint), hashes in zip(actual, hash_lists):
        assert (reference_simhash([fingerprint]) == reference_simhash(hashes)).all()


@pytest.mark.parametrize("radius", [0, 3, 8, 15])
def test_hamming_join_returns_each_match_within_radius_once(spark, radius):
    rng = Random(radius)
    balanced = [
        [block * 16 + bit for bit in range(6) for block in range(4)][:n]
        for n in range(20)
    ]
    flips = balanced + [rng.sample(range(63), n % 20) for n in range(200)]
    probes = [
        (n, 5, -12345 ^ sum(1 << bit for bit in bits)) for n, bits in enumerate(flips)
    ]
    matches_df = hamming_join(
        make_df(spark, "n int, n_words int, fingerprint long", probes),
        make_df(
            spark, "n_words int, item_fingerprint long", [(5, -12345), (6, -12345)]
        ),
        radius,
    )
    assert values(matches_df, "n") == [
        n for n, bits in enumerate(flips) if len(bits) <= radius
    ]


def test_drops_reformatted_leaks_and_keeps_edge_cases_without_udfs(
    spark, stored_plans, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", 0)
    item = "Die große Straße führt über den Fluß, and then on to the sea."
    variant = "!! ".join(item.upper().split())
    contaminated = [
        (1, variant),
        (1, variant),
        (None, f"{prose(Random(7), 30_000)}\n{item}"),
    ]
    docs = documents(
        spark, [*make_edge_case_rows(), (1, "the same id, but clean"), *contaminated]
    )
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, [(7, item), (7, item), (8, None), (9, "x"), (None, "")]
    )
    leaks = values(
        find_leaks(docs, benchmark), "doc_id", "item_id", "first_word", "similarity"
    )
    assert leaks == [(1, 7, 0, 1), (None, 7, 30_000, 1)]
    clean_df = drop_leaks(docs, benchmark)
    assert (clean_df.columns, clean_df.count()) == (
        docs.columns,
        len(make_edge_case_rows()) + 1,
    )
    plans = "".join([*stored_plans, get_physical_plan(clean_df)])
    assert not any(
        operator in plans for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_filters_before_shuffle_when_benchmark_exceeds_broadcast_limit(
    spark, stored_plans, monkeypatch
):
    for module in (decontamination, joins):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", 4)
    rng = Random(8)
    items = [prose(rng, 20) for _ in range(12)]
    texts = [f"{prose(rng, 15)} {suffix}" for suffix in [*items, *[""] * 50]]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        docs = documents(spark, [*enumerate(texts), (None, None)])
        clean_df = drop_leaks(
            docs, make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
        )
        assert values(clean_df, "doc_id") == [*range(12, 62), None]
        [lookup_plan] = [plan for plan in stored_plans if "collect_set(at" in plan]
        assert "bit_or" in lookup_plan and "bit_or" in get_physical_plan(clean_df)


def test_empty_documents_or_benchmark_returns_no_leaks(spark):
    rows = [(1, "one two three four")]
    for docs, items in (([], rows), (rows, [])):
        assert (
            find_leaks(
                documents(spark, docs), make_df(spark, BENCHMARK_SCHEMA, items)
            ).count()
            == 0
        )


def test_benchmark_leaks_query_matches_substring_search(spark, larger_sample_dir):
    docs, items = (
        spark.read.parquet(f"{larger_sample_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        (d.doc_id, i.item_id)
        for d in docs
        for i in items
        if i.text.upper() in d.text.upper()
    }
    actual = set(
        values(queries.benchmark_leaks(spark, larger_sample_dir), "doc_id", "item_id")
    )
    assert actual == expected != set()
