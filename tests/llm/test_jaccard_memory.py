"""Test that near-duplicate removal avoids shuffling individual shingles and retained text."""

from collections import Counter
from random import Random

import pytest

from tests.building import make_df, values
from tests.llm.texts import documents, make_edge_case_rows
from tests.usage import usage
from wardlake.llm import jaccard, shared_shingles
from wardlake.operators import joins
from wardlake.session import session_setting
from wardlake.sources.scratch import materialize


def test_deduplication_avoids_shuffling_unique_texts_and_individual_shingles(spark):
    # Use synthetic random words so that compression can't hide the shuffle size.
    texts = [Random(n % 99).randbytes(32_000).hex(" ", 16) for n in range(100)]
    docs = materialize(documents(spark, list(enumerate(texts))))
    with usage(spark) as metrics:
        deduped_df = materialize(jaccard.drop_near_duplicates(docs))
    assert values(deduped_df, "doc_id") == list(range(99))
    assert metrics["shuffled_rows"] < 5_000
    assert metrics["shuffled_bytes"] < sum(map(len, texts)) / 4


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_counts_unshared_shingles_across_batches_and_buckets(
    spark, monkeypatch, batch_rows
):
    monkeypatch.setattr(shared_shingles, "_SHINGLES_PER_BUCKET", 50)
    rng = Random(1)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    ids = [base_id + n for base_id in (0, 2**15 - 10, 5 << 33) for n in range(20)]
    sets = [(set_id, rng.sample(hashes, set_id % 25)) for set_id in ids] + [
        (9 << 33, [])
    ]
    doc_freqs = Counter(s for _, shingles in sets for s in shingles)
    expected = Counter(
        set_id for set_id, shingles in sets for s in shingles if doc_freqs[s] == 1
    )
    sets_df = make_df(spark, "set_id long, shingles array<long>", sets)
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        assert (
            dict(values(shared_shingles.count_unshared(sets_df, doc_freqs.total())))
            == expected
        )


def test_saturated_key_filter_false_positives_are_not_dropped(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    edge_cases = make_edge_case_rows(longest=10) * 2
    rows = [(n, f"text number {n % 30}") for n in range(90)]
    deduped_df = jaccard.drop_near_duplicates(documents(spark, rows + edge_cases))
    assert Counter(values(deduped_df, "doc_id", "text")) == Counter(
        {*rows[:30], *edge_cases}
    )
