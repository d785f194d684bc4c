"""Tests for table writes and merges: idempotency, failure recovery and validation."""

import pytest
from pyspark.sql.functions import lit

from tests.building import at, snapshot_file_stats, make_df, values
from wardlake.functions.time import utc_date
from wardlake.operators.merge import (
    MergeError,
    insert_new,
    upsert_day_partitions,
    upsert_with_change_log,
)
from wardlake.sources.files import Location
from wardlake.sources.scratch import ScratchFolder, materialized
from wardlake.sources.tables import AppendTable, DailyTable, SnapshotTable


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, value int", list(rows))


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    folder = ScratchFolder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.uri.startswith(checkpoint_dir)


def test_materialized_files_are_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        file = Location(spark, df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_append_is_idempotent_per_batch_id(root, pairs):
    table = AppendTable(root)
    for batch_id in (0, 0, 1):
        table.append(pairs(("a", batch_id)), batch_id)
    assert values(table.read(), "value") == [0, 1]


def test_failed_write_preserves_previous_version(spark, root, pairs):
    table = SnapshotTable(root)
    first_version_df = table.replace(pairs(("a", 1)))
    failing_df = spark.range(4).selectExpr(
        "'b' AS key", "int(IF(id = 3, raise_error('stop'), id))"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("key", "value"))
    assert values(table.read()) == [("a", 1)]

    assert values(table.replace(pairs())) == []
    assert values(first_version_df) == [("a", 1)]
    assert table.superseded() == [table.folder(0)]


def test_insert_new_does_not_update_existing_rows(root, pairs):
    table = AppendTable(root)
    assert insert_new(table, pairs(("a", 1)), ["key"]) == 1
    source_df = pairs(("a", 9), ("b", 2)).select("value", "key")
    assert insert_new(table, source_df, ["key"]) == 1
    stats_before = snapshot_file_stats(root.uri)
    assert insert_new(table, source_df, ["key"]) == 0
    assert snapshot_file_stats(root.uri) == stats_before
    assert values(table.read()) == [("a", 1), ("b", 2)]


def test_insert_new_rejects_invalid_keys_and_schema_mismatch(root, pairs):
    table = AppendTable(root)
    for source_df in (pairs(("a", 1), ("a", 2)), pairs((None, 1))):
        with pytest.raises(MergeError, match="load"):
            insert_new(table, source_df, ["key"])
    assert not table.exists()

    table.append(pairs(("a", 1), ("a", 2)))
    with pytest.raises(MergeError, match="columns differ"):
        insert_new(table, pairs(("b", 1)).toDF("key", "other"), ["key"])
    with pytest.raises(MergeError, match="target has 1 repeated"):
        insert_new(table, pairs(("b", 1)), ["key"])


def upsert(root, source_df, load_id):
    table = SnapshotTable(root / "table")
    log = AppendTable(root / "log")
    upsert_with_change_log(table, log, source_df, ["key"], lit(load_id).alias("load"))
    return values(table.read()), values(log.read())


def test_upsert_logs_only_changed_rows(root, pairs):
    upsert(root, pairs(("gone", 1), ("same", None), ("edited", None)), 1)
    updates_df = pairs(("same", None), ("edited", 5), ("new", None))
    rows, log = upsert(root, updates_df, 2)
    assert rows == [("edited", 5), ("gone", 1), ("new", None), ("same", None)]
    assert [entry[1:] for entry in log if entry[0] == 2] == [
        ("insert", "new", None),
        ("update_postimage", "edited", 5),
        ("update_preimage", "edited", None),
    ]
    assert upsert(root, updates_df, 3) == (rows, log)
    with pytest.raises(MergeError, match="columns differ"):
        upsert(root, updates_df.toDF("key", "other"), 4)


def test_upsert_interrupted_after_logging_completes_on_retry(root, pairs, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    upsert(root, pairs(("a", 1)), 1)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SnapshotTable, "replace", interrupt)
        upsert(root, pairs(("a", 2)), 2)
    assert values(SnapshotTable(root / "table").read()) == [("a", 1)]

    rows, log = upsert(root, pairs(("a", 2)), 2)
    assert rows == [("a", 2)]
    assert len(log) == 3


def test_upsert_day_partitions_rewrites_only_affected_partition(spark, root):
    table = DailyTable(root)
    schema = "key string, ts timestamp, value int"
    initial_rows = [("a", at(0), 1), (None, at(24), 1), ("c", at(25), 1)]
    for version, rows in enumerate([initial_rows, [(None, at(24), 2)], []]):
        upsert_day_partitions(
            table, make_df(spark, schema, rows), ["key"], utc_date("ts"), version
        )
    assert values(table.read(), "key", "value") == [("a", 1), ("c", 1), (None, 2)]
    assert table.folder(1).partition_values("day") == ["2026-03-11"]


def test_generated_sql_reflects_subsequent_writes(spark, root, pairs):
    snapshot = SnapshotTable(root / "s")
    daily = DailyTable(root / "d")
    day = lit(at(0).date())
    snapshot.replace(pairs(("a", 1)))
    daily.replace_days(pairs(), day, 0)
    queries = snapshot.as_sql(), daily.as_sql()
    for version, rows in enumerate([[("b", 2)], [("c", 3)]], start=1):
        snapshot.replace(pairs(*rows))
        daily.replace_days(pairs(*rows), day, version)
        assert [values(spark.sql(query)) for query in queries] == [rows, rows]
    snapshot.replace(pairs())
    assert spark.sql(queries[0]).count() == 0
