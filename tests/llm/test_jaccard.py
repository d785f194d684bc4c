"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.building import make_df, values
from tests.comparing import assert_same_table
from tests.llm.texts import (
    by_text,
    documents,
    edited,
    make_edge_case_rows,
    prose,
    run_sql,
    count_text_shuffles,
    split_words,
)
from wardlake.llm import jaccard, queries
from wardlake.llm.components import connected_components
from wardlake.llm.jaccard import Similarity
from wardlake.llm.shared_shingles import with_shared_shingles
from wardlake.session import session_setting


def shingles(text, width):
    words = split_words(text)
    return frozenset(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def find_reference_pairs(sets, threshold):
    pairs = ((a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] & sets[b])
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: score
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def find_reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        labels = [labels[a] if label == labels[b] else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def rows():
    """Build near-threshold clusters of varied text length, a transitive chain and boilerplate."""
    rng = Random(3)
    boilerplate, texts = prose(rng, 60), []
    for length in (1, 3, 4, 5, 8, 15, 30, 60, 95, 100, 200):
        base = prose(rng, length)
        texts += [base, base.upper(), f"{base} {boilerplate}"]
        texts += [f"{base} {prose(rng, 1 + length // n)}" for n in (4, 6, 7, 12, 300)]
        texts += [edited(rng, base, length // n) for n in (20, 30, 45, 60)]
    chain_words = prose(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 200, 5)]
    return list(zip(rng.sample(range(5000), len(texts)), texts)) + make_edge_case_rows()


@pytest.mark.parametrize(
    "similarity, boundary", [(Similarity(4, 0.85), None), (Similarity(2, 0.5), 40)]
)
def test_components_match_brute_force(spark, rows, similarity, boundary):
    sets = [shingles(text, similarity.words) for _, text in rows]
    labels = find_reference_components(
        len(rows), find_reference_pairs(sets, similarity.threshold)
    )

    def get_min_doc_id(component):
        ids = (doc_id for (doc_id, _), label in zip(rows, labels) if label == component)
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (doc_id, len(shingle_set), get_min_doc_id(label), labels.count(label))
        for (doc_id, _), shingle_set, label in zip(rows, sets, labels)
    ]
    actual_df = jaccard.near_duplicate_components(
        documents(spark, rows), similarity, boundary
    )
    assert sorted(values(actual_df), key=by_text) == sorted(expected, key=by_text)


@pytest.mark.parametrize("boundary", [0, 58, 300])
def test_size_boundary_and_blocking_preserve_all_pairs(
    spark, rows, boundary, monkeypatch
):
    monkeypatch.setattr(jaccard, "_BLOCK_MEMBERS", 3)
    min_id_by_set = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        min_id_by_set.setdefault(shingles(text, 5), doc_id)
    ids = list(min_id_by_set.values())
    expected = find_reference_pairs(list(min_id_by_set), 0.8)
    pairs, members = jaccard.find_similar_pairs(
        documents(spark, rows), boundary=boundary
    )
    assert values(pairs) == [
        (ids[a], ids[b], float(score)) for (a, b), score in expected.items()
    ]
    assert members.count() == len(rows)


def test_deduplicates_at_exact_similarity_threshold(spark):
    words = [f"w{n}" for n in range(30)]
    texts = [words[:14], words[:12], words[15:29], words[15:26]]
    rows = [*enumerate(map(" ".join, texts)), *make_edge_case_rows(longest=10)]
    docs = documents(spark, rows)
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert count_text_shuffles(deduped_df) == 1
    assert Counter(values(deduped_df, "doc_id", "text")) == Counter({*rows} - {rows[1]})


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    rng = Random(4)
    original_verify = jaccard._verified
    candidate_counts = []

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    base = prose(rng, 150)
    docs = documents(spark, [(n, edited(rng, base, 1)) for n in range(3000)])
    assert set(values(jaccard.near_duplicate_components(docs), "component_id")) == {0}
    assert sum(candidate_counts) < 10 * 3000


def test_shingle_frequency_counts_each_set_once_across_arrow_batches(spark):
    sets = [(n, 3, b"%d" % n, [7, 10 + n // 2, 100 + n]) for n in range(4)]
    sets_df = make_df(
        spark, "set_id long, size long, digest binary, shingles array<long>", sets
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
        actual = with_shared_shingles(sets_df).orderBy("set_id").collect()
    expected = [([10 + n // 2, 7], [2, 4]) for n in range(4)]
    assert [(row.shared, row.holders) for row in actual] == expected


def test_size_boundary_increases_with_posting_list_length(spark):
    def get_boundary(doc_freq):
        sets = [(size, [doc_freq] * size) for size in (10, 40, 90)]
        return jaccard.choose_size_boundary(
            make_df(spark, "size long, holders array<long>", sets), Similarity()
        )

    assert [get_boundary(doc_freq) for doc_freq in (2, 300, 5000)] == [0, 40, 90]


def test_connected_components_resolves_chain_and_star_graphs_across_tasks(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1300)]
    roots = dict(
        values(
            connected_components(
                make_df(spark, "a long, b long", edges), edges_per_task=60
            )
        )
    )
    assert sorted(Counter(roots.values()).values()) == [300, 301]
    assert roots[0] == roots[300] != roots[1000]


def test_empty_input_returns_no_components(spark):
    assert jaccard.near_duplicate_components(documents(spark, [])).count() == 0


def test_jaccard_components_query_matches_sql_definition(spark, larger_sample_dir):
    expected = run_sql("jaccard_components", larger_sample_dir)
    assert_same_table(queries.jaccard_components(spark, larger_sample_dir), expected)
