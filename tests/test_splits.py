"""Tests that sort tasks read bounded input splits, regardless of feed size."""

from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.building import records
from wardlake import session
from wardlake.feeds import VITALS
from wardlake.layers.access import Layers
from wardlake.sources.landing import LandingArea
from wardlake.sources.replay import delivery_by_landing_day, replay_as_batches
from wardlake.sources.tables import AppendTable, SnapshotTable

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def vitals(spark, root, monkeypatch):
    """Return a feed backed by one file with many row groups, several times the sort split size."""
    monkeypatch.setattr(session, "SORTED_SPLIT_BYTES", 8_000)
    df = records(spark, VITALS, *[{}] * 1_000).coalesce(1)
    df.write.option("parquet.block.size", 1_000).parquet(
        (root / "vitals_feed.parquet").uri
    )
    return Layers(spark, root.uri).feed(VITALS)


def test_overlapping_contexts_restore_config_on_last_exit(spark):
    original_value = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    first_context = session.small_splits(spark)
    first_context.__enter__()
    with session.small_splits(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(
            session.SORTED_SPLIT_BYTES
        )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_value


def test_table_write_uses_small_splits(vitals, root):
    stored_df = SnapshotTable(root / "table").replace(
        vitals.select(spark_partition_id().alias("n"))
    )
    assert stored_df.distinct().count() > 1


def test_replay_staging_uses_small_splits(vitals, root):
    raw = AppendTable(root / "raw")
    replay_as_batches(
        {VITALS: raw}, {VITALS: vitals}, delivery_by_landing_day(), lambda: None
    )
    assert len(raw.read().inputFiles()) > 1 and raw.read().count() == 1_000


def test_landing_publish_uses_small_splits(vitals, root):
    LandingArea(root).publish({VITALS: vitals}, delivery_by_landing_day())
    assert len(list(Path(root.uri).glob("events/vitals/*/*.json"))) > 1


def test_silver_materialization_uses_small_splits(spark, vitals, root, monkeypatch):
    partition_tagged_df = vitals.withColumn("spo2", spark_partition_id())
    monkeypatch.setattr(Layers, "bronze", lambda *_: partition_tagged_df)
    layers = Layers(spark, root.uri)
    layers.hold_silver()
    assert layers.silver(VITALS).select("spo2").distinct().count() > 1
