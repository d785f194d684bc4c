"""Test that the large-batch code paths, which reduce shuffle and storage, return the same rows."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import date_from_unix_date

from tests.building import make_df, records, values
from wardlake.feeds import ADT, TRIAGE, VITALS
from wardlake.operators import joins, merge
from wardlake.operators.repeats import repeats_among
from wardlake.sources import landing
from wardlake.sources.tables import AppendTable, DailyTable
from wardlake.streaming import dedup


def test_publish_compresses_only_large_feeds(spark, root, monkeypatch):
    monkeypatch.setattr(landing, "MAX_PLAIN_RECORDS", 2)
    area = landing.LandingArea(root)
    df = records(spark, VITALS, {}, {}, {"source": "é"})
    area.publish({VITALS: df, ADT: records(spark, ADT, {}, {})}, "r1")

    files = list(Path(root.uri).glob("events/*/*/*.json.gz"))
    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert sorted(json.loads(line)["event_id"] for line in lines) == values(
        df, "event_id"
    )
    assert values(area.read(VITALS), *df.columns) == values(df)


def test_only_rows_with_repeated_keys_are_duplicate_candidates(spark):
    df = make_df(
        spark, "key string", [(key,) for key in ("a", "b", "a", None, "c", None)]
    )
    with repeats_among(df) as duplicates:
        assert values(duplicates.suspects(df), "key") == ["a", "a", None, None]
        assert values(duplicates.unique(df), "key") == ["b", "c"]


@pytest.mark.parametrize("broadcast_keys", [1, 1_000])
def test_large_batch_keeps_first_record_per_new_id(
    spark, root, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(dedup, "MAX_SHUFFLED_RECORDS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    table = AppendTable(root)
    batches = [
        [("a", 1), ("b", 2), ("a", 3), ("invalid", -1)],
        [("b", 4), ("c", 5), ("c", 6), ("d", 7), ("invalid", 8)],
        [("e", 9)],
        [("e", 10)],
    ]
    for batch_id, batch in enumerate(batches):
        df = records(
            spark, TRIAGE, *({"event_id": event, "age": age} for event, age in batch)
        )
        dedup.SilverWriter(TRIAGE, table).append(df, batch_id)
    assert values(table.read(), "event_id", "age") == [*zip("abcde", (1, 2, 5, 7, 9))]
    assert [table.summary(batch_id)["repeated_rows"] for batch_id in range(4)] == [
        1,
        3,
        0,
        1,
    ]


def test_large_upsert_preserves_unchanged_rows_in_affected_partitions(
    spark, root, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_COMPACTING_CHANGES", 0)
    table = DailyTable(root)
    partition_date = date_from_unix_date("on")
    batches = [("a", 1, 0), ("b", 1, 0), (None, 1, 0), ("c", 2, 0)], [
        ("a", 1, 1),
        (None, 1, 1),
    ]
    for version, batch in enumerate(batches):
        df = make_df(spark, "key string, on int, value int", batch)
        merge.upsert_day_partitions(table, df, ["key"], partition_date, version)
    assert values(table.read()) == [("a", 1, 1), ("b", 1, 0), ("c", 2, 0), (None, 1, 1)]
