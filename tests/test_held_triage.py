"""Test that a job that trains and then scores deduplicates the triage feed only once."""

import pytest

from wardlake.ml import algorithms, queries


@pytest.mark.parametrize(
    "query", [queries.score_new_encounters, queries.train_release_score]
)
def test_training_and_scoring_deduplicate_triage_once(
    spark, sample_dir, stored_plans, monkeypatch, query
):
    monkeypatch.setitem(algorithms.RANDOM_FOREST.settings, "maxDepth", 3)
    assert not query(spark, sample_dir).isEmpty()
    assert "".join(stored_plans).count("hashpartitioning(event_id") == 1
