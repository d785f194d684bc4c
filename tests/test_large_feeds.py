"""Test that deduplicating a large feed ranks only the records with duplicate IDs."""

import pytest

from tests.building import records, values
from wardlake.feeds import VITALS
from wardlake.layers import queries, silver
from wardlake.layers.access import Layers


@pytest.fixture
def ranked(spark, root, monkeypatch):
    """Write a feed above the size threshold and return a list that captures ranked event IDs."""
    rows = (
        {"event_id": event_id, "spo2": n} for n, event_id in enumerate([*"abacd", None])
    )
    records(spark, VITALS, *rows).write.parquet((root / "vitals_feed.parquet").uri)
    ranked_ids = []
    original_first_arrivals = silver.first_arrivals

    def spy_first_arrivals(bronze):
        ranked_ids.extend(values(bronze, "event_id"))
        return original_first_arrivals(bronze)

    monkeypatch.setattr(silver, "MAX_SHUFFLED_RECORDS", 2)
    monkeypatch.setattr(silver, "first_arrivals", spy_first_arrivals)
    return ranked_ids


def test_writing_silver_ranks_only_duplicate_ids(spark, root, ranked):
    silver_df = queries.silver_vitals(spark, root.uri)
    assert values(silver_df, "event_id", "spo2") == [*zip("abcd", (0, 1, 3, 4))]
    assert ranked == ["a", "a"]


def test_materializing_silver_ranks_only_duplicate_ids(spark, root, ranked):
    layers = Layers(spark, root.uri)
    layers.hold_silver()
    assert values(layers.silver(VITALS), "event_id", "spo2") == [
        *zip("abcd", (0, 1, 3, 4))
    ]
    assert ranked == ["a", "a"]
