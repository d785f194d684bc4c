"""Test the landing area: immutable runs, their manifests, and ingestion into bronze."""

import json
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.building import at, snapshot_file_stats, make_df, records, values
from tests.comparing import assert_matches_definition
from wardlake.feeds import ADT, COMPLAINTS, VITALS
from wardlake.quality.reconciliation import reconcile_landing
from wardlake.sources import queries
from wardlake.sources.drop_folder import DropFolder
from wardlake.sources.files import Location
from wardlake.sources.fingerprints import InputChangedError
from wardlake.sources.landing import LandingArea, InvalidRunIdError
from wardlake.sources.partner_json import parse_events
from wardlake.sources.replay import (
    delivery_by_landing_day,
    replay_as_batches,
    replay_as_files,
)
from wardlake.sources.tables import AppendTable
from wardlake.streaming.dedup import SilverWriter, silver_job
from wardlake.streaming.ingest import bronze_job, drop_folder_job, partner_job
from wardlake.streaming.queries import (
    bronze_adt,
    ingest_vitals_json,
    stream_department_hourly,
)


def read_landed_lines(root, feed):
    files = Path(root.uri).rglob(f"events/{feed.name}/*/*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@contextmanager
def stopping_before(published_path, monkeypatch):
    """Inject a failure just before the move to `published_path` and assert the block raises it."""
    original_move = Location.move_to

    def move_or_fail(source, target):
        if target.uri.endswith(published_path):
            raise RuntimeError("stopped by the test")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Location, "move_to", move_or_fail)
        yield


def test_publish_writes_utc_json_lines_and_manifest(spark, root):
    landing = LandingArea(root)
    df = records(
        spark, COMPLAINTS, {"event_ts": at(microseconds=7)}, {"patient_id": None}
    )
    assert landing.publish({COMPLAINTS: df.select(COMPLAINTS.fields)}, "_r-1") == [
        "_r-1"
    ]

    timestamps = {line["event_ts"] for line in read_landed_lines(root, COMPLAINTS)}
    assert timestamps == {"2026-03-10T00:00:00.000007Z", "2026-03-10T00:00:00.000000Z"}
    [manifest] = landing.manifests().collect()
    assert (manifest.run_id, manifest.num_patients) == ("_r-1", 1)
    assert tuple(manifest.row_counts) == (0, 0, 0, 2)
    assert tuple(manifest.identified_counts) == (0, 0, 0, 1)


@pytest.mark.parametrize("run_id", ["", "../up", "a b", "x" * 41, "ok\n", "used"])
def test_invalid_or_duplicate_run_id_leaves_files_unchanged(spark, root, run_id):
    landing = LandingArea(root)
    feeds = {ADT: records(spark, ADT, {})}
    if run_id == "used":
        landing.publish(feeds, run_id)
    stats_before = snapshot_file_stats(root.uri)
    with pytest.raises(InvalidRunIdError):
        landing.publish(feeds, run_id)
    assert snapshot_file_stats(root.uri) == stats_before


def test_interrupted_run_cannot_be_republished_but_can_be_resumed(
    spark, root, monkeypatch
):
    landing = LandingArea(root)
    feeds = {VITALS: records(spark, VITALS, {}), ADT: records(spark, ADT, {})}
    with stopping_before("events/adt/run=r1", monkeypatch):
        landing.publish(feeds, "r1")
    assert landing.run_ids() == []
    with pytest.raises(InvalidRunIdError, match="interrupted"):
        landing.publish(feeds, "r1")

    for _ in range(2):
        landing.ensure_published(feeds, "r1")
    assert landing.run_ids() == ["r1"]
    assert [landing.read(feed).count() for feed in feeds] == [1, 1]
    with pytest.raises(InputChangedError):
        landing.ensure_published(feeds | {ADT: records(spark, ADT, {})}, "r1")


def test_bronze_ingests_each_file_once_with_lineage_and_drop_counts(spark, root):
    landing = LandingArea(root / "landing")
    table = AppendTable(root / "bronze")
    landing.publish({ADT: records(spark, ADT, {}, {"event_ts": None})}, "r1")
    for _ in range(2):
        bronze_job(landing, ADT, table).catch_up()
    landing.publish({ADT: records(spark, ADT, {}, {})}, "r2")

    def get_reconciliation_results():
        report_df = reconcile_landing(landing.manifests(), {"bronze_adt": table.read()})
        return values(
            report_df.filter("asset = 'bronze_adt'"),
            "run_id",
            "observed_rows",
            "status",
        )

    assert get_reconciliation_results() == [("r1", 1, "pass"), ("r2", 0, "fail")]
    bronze_job(landing, ADT, table).catch_up()
    assert get_reconciliation_results() == [("r1", 1, "pass"), ("r2", 2, "pass")]
    assert table.summary(0) == {"checked_rows": 2, "adt_has_ids": 1}
    assert None not in values(table.read(), "_ingest_ts")


@pytest.mark.parametrize(
    "stop_at", ["events/adt/run=002", "manifests/run=001.json", "batch=1"]
)
def test_replay_resumes_after_failure(spark, odd_dir, root, monkeypatch, stop_at):
    with stopping_before(stop_at, monkeypatch):
        bronze_adt(spark, odd_dir, root.uri)
    assert_matches_definition(
        bronze_adt(spark, odd_dir, root.uri), "bronze_adt", odd_dir
    )


@pytest.mark.parametrize(
    "query", [bronze_adt, stream_department_hourly, ingest_vitals_json]
)
def test_rerun_rejects_changed_input_and_resumes_on_same_input(
    spark, odd_dir, root, query
):
    for table in ("adt_feed.parquet", "landing_lines.parquet"):
        df = spark.read.parquet(f"{odd_dir}/{table}")
        df.filter(df[0] % 2 == 0).write.parquet((root / "half" / table).uri)
    subset_dir = (root / "half").uri
    output_dir = (root / "out").uri
    initial_count = query(spark, subset_dir, output_dir).count()
    with pytest.raises(InputChangedError):
        query(spark, odd_dir, output_dir)
    assert query(spark, subset_dir, output_dir).count() == initial_count


def test_daily_replay_lands_only_new_days(spark, root):
    landing = LandingArea(root / "landing")
    table = AppendTable(root / "raw")
    day1_df, day2_df, day3_df = (
        records(spark, ADT, {"landed_at": at(days=n)}) for n in range(3)
    )
    for df in (day1_df, day1_df.union(day2_df), day3_df):
        replay_as_files(landing, {ADT: df}, delivery_by_landing_day(), lambda: None)
        replay_as_batches(
            {ADT: table}, {ADT: df}, delivery_by_landing_day(), lambda: None
        )
    assert landing.read(ADT).count() == table.read().count() == 3


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    tokens = [
        "-0",
        "1.5",
        "1.50",
        "12345678901234567890.123456789",
        "1E2",
        "20260305.1",
        "true",
    ]
    lines = [
        (f'{{"source": "\\"event_id\\": 1.0,", "event_id" : {token} }}',)
        for token in tokens
    ]
    df = parse_events(make_df(spark, "value string", lines), VITALS)
    assert values(df, "event_id", "source") == [
        (token, '"event_id": 1.0,') for token in tokens
    ]


def test_drop_folder_ingests_each_new_file_once_with_line_numbers(spark, root):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    folder = Location(session, root.uri) / "drop in"
    bronze, silver = (
        AppendTable(Location(session, root.uri) / name) for name in ("bronze", "silver")
    )

    def write_and_ingest(files):
        for name, lines in files.items():
            Path(folder.uri, name).parent.mkdir(parents=True, exist_ok=True)
            Path(folder.uri, name).write_bytes("\r\n".join(lines).encode())
        stats_before = snapshot_file_stats(folder.uri)
        drop_folder_job(DropFolder(folder), bronze, silver).catch_up()
        assert snapshot_file_stats(folder.uri) == stats_before
        return values(silver.read(), "file_path", "line_no", "heart_rate")

    event = {"patient_id": "P1", "event_ts": "2026-03-10T00:00Z"}
    # Synthetic test data: the first two lines are intentionally malformed.
    raw = [
        "",
        "{",
        *(json.dumps(event | {"event_id": n, "heart_rate": n}) for n in range(3, 30)),
    ]
    first = write_and_ingest(
        {"events/vitals/b+ %41.json": raw, "events/other/c.json": raw}
    )
    assert first == [("events/vitals/b+ %41.json", n, n) for n in range(3, 30)]
    csv = ["Patient ID,Recorded At,HR", *["P2,2026-03-10T00:00Z,70"] * 2, "P2,,70"]
    second = write_and_ingest(
        {"uploads/monitoring/a.csv": csv, "events/vitals/resent.json": raw[:5]}
    )
    assert second == first + [("uploads/monitoring/a.csv", n, 70) for n in (2, 3)]
    assert bronze.summary(1) == {"checked_rows": 8, "is_json_object": 2, "has_ids": 1}


def test_deduplication_keeps_first_line_when_delivery_metadata_is_missing(root):
    landing = LandingArea(root / "landing")
    bronze = AppendTable(root / "bronze")
    event = {"event_id": "v1", "patient_id": "P1", "event_ts": "2026-03-10T00:00:00Z"}
    folder = Path(landing.root.uri, "events/vitals")
    folder.mkdir(parents=True)
    lines = [json.dumps(event | {"heart_rate": rate}) for rate in (70, 60, 80)]
    (folder / "sent.json").write_text("\n".join(lines))

    silver = AppendTable(root / "silver")
    bronze_job(landing, VITALS, bronze).catch_up()
    silver_job(bronze, SilverWriter(VITALS, silver)).catch_up()
    assert values(silver.read(), "heart_rate") == [70]


def test_rejected_partner_lines_are_counted(root):
    # Synthetic test data with intentionally malformed lines.
    valid_line = (
        '{"event_id": "v1", "patient_id": "P1", "event_ts": "2026-03-10T00:00:00Z"}'
    )
    lines = [
        valid_line,
        valid_line,
        valid_line[:-9],
        "",
        '{"spo2": NaN}',
        '{"event_id": "v2"}',
    ]
    folder = Path(root.uri, "inbox/file_name=a.json")
    folder.mkdir(parents=True)
    (folder / "lines.txt").write_text("\n".join(lines))

    table = AppendTable(root / "vitals")
    partner_job(root / "inbox", VITALS, table).catch_up()
    assert values(table.read(), "event_id", "file_name") == [("v1", "a.json")] * 2
    assert table.summary(0) == {"checked_rows": 6, "is_json_object": 3, "has_ids": 1}


def test_uploads_land_as_vitals_events_with_stable_ids(spark, sample_dir, root):
    def land_and_get_ids(folder):
        row_count = queries.normalize_monitoring_csv(
            spark, sample_dir, folder.uri
        ).count()
        ids = {line["event_id"] for line in read_landed_lines(folder, VITALS)}
        assert len(ids) == row_count > 0
        return ids

    assert land_and_get_ids(root / "first") == land_and_get_ids(root / "second")


def test_manifest_row_counts_match_landed_files(spark, sample_dir, root):
    inventory_df = queries.publish_landing(spark, sample_dir, root.uri)
    manifest_counts = [
        (manifest.run_id, feed, row_count)
        for manifest in LandingArea(root / "landing").manifests().collect()
        for feed, row_count in manifest.row_counts.asDict().items()
    ]
    assert values(inventory_df, "run_id", "feed", "row_count") == sorted(
        manifest_counts
    )
    assert set().union(*read_landed_lines(root, ADT)) == set(ADT.fields)
    with pytest.raises(InvalidRunIdError, match="already published"):
        queries.publish_landing(spark, sample_dir, root.uri)
