"""Tests for incremental warehouse refreshes: drop metrics, reconciliation and repeated scans."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

from tests.building import at, records, values
from wardlake.feeds import ADT, TRIAGE
from wardlake.layers import gold
from wardlake.plans import queries
from wardlake.plans.refresh import Refresh, backfill
from wardlake.plans.views import ViewLayout
from wardlake.quality.ledger import RunLedger, flow_checks
from wardlake.sources.dataset import Dataset
from wardlake.sources.files import Location
from wardlake.sources.fingerprints import InputChangedError
from wardlake.sources.landing import LandingArea
from wardlake.sources.warehouse import open_warehouse


@pytest.fixture
def refresh(spark, root):
    return Refresh(LandingArea(root / "landing"), open_warehouse(spark, root.uri))


def land(refresh, run_id, *triage_rows):
    refresh.landing.publish(
        {TRIAGE: records(refresh.warehouse.spark, TRIAGE, *triage_rows)}, run_id
    )
    RunLedger(refresh.warehouse).open_run(refresh.landing.manifest(run_id))


def get_unreconciled_assets(refresh, run_id):
    return values(
        RunLedger(refresh.warehouse).account(run_id).filter("status = 'fail'"), "asset"
    )


def patients(refresh):
    return values(refresh.warehouse.gold["patient_360"].read(), "patient_id")


def test_refresh_reports_dropped_rows_and_skips_rescan_without_new_files(
    refresh, stored_plans
):
    land(
        refresh,
        "r1",
        {"event_id": "a"},
        {"event_id": None},
        {"age": -1, "triage_acuity": None},
    )
    assert +refresh.run(at(1)) == {
        "triage_has_ids": 1,
        "valid_acuity": 1,
        "age_in_demo_range": 1,
    }
    land(
        refresh,
        "r2",
        {"patient_id": "on the cutoff", "event_ts": at(-24)},
        {"patient_id": "just in time", "event_ts": at(-24, microseconds=1)},
        {"patient_id": "repeat", "event_id": "a"},
    )
    assert +refresh.run(at(2)) == {"triage_late": 1, "triage_repeated": 1}
    assert patients(refresh) == ["P1", "just in time"]

    stored_plans.clear()
    assert refresh.run(at(3)).total() == 0
    [plan] = stored_plans
    assert plan.count("FileScan") == 1 and "event_id" not in plan
    kpi_df = refresh.warehouse.gold["hospital_command_center"].read()
    assert values(kpi_df, "snapshot_ts") == [at(3)]


def test_batch_lists_each_table_once(spark, refresh, monkeypatch):
    _, _, job, _ = refresh.feed_jobs()
    listing_counts = Counter()
    original_children = Location.children
    monkeypatch.setattr(
        Location,
        "children",
        lambda loc: listing_counts.update([loc.uri]) or original_children(loc),
    )
    for run_id in ("r1", "r2"):
        refresh.landing.publish({ADT: records(spark, ADT, {})}, run_id)
        listing_counts.clear()
        job.catch_up()
    tables = refresh.warehouse.bronze[ADT], refresh.warehouse.silver[ADT]
    assert [listing_counts[table.location.uri] for table in tables] == [1, 1]


def test_detects_corrupt_record_stale_gold_table_and_future_event(refresh):
    land(refresh, "r1", {}, {"patient_id": "damaged", "event_ts": at(1)})
    for file in Path(refresh.landing.root.uri).glob("events/triage/*/*.json"):
        # Corrupt the timestamp by replacing it with an arbitrary epoch-milliseconds value.
        file.write_text(
            file.read_text().replace('"2026-03-10T01:00:00.000000Z"', "1772704800000")
        )
        file.with_name(f".{file.name}.crc").unlink()
    refresh.run(at(1))
    assert get_unreconciled_assets(refresh, "r1") == [
        "bronze_triage",
        "triage_predictions",
    ]

    table = refresh.warehouse.gold["patient_360"]
    stale_df = table.read()
    land(
        refresh,
        "r2",
        {"patient_id": "P2"},
        {"patient_id": "P3", "event_ts": at(days=3_650)},
    )
    assert values(flow_checks(refresh.warehouse, at(2), None), "status") == ["pass"]
    assert refresh.run(at(2)).total() == 0
    assert patients(refresh) == ["P1", "P2", "P3"]
    assert get_unreconciled_assets(refresh, "r2") == ["triage_predictions"]
    assert values(flow_checks(refresh.warehouse, at(2), None)) == [
        ("cutoffs_ahead_of_clock", 1, "fail")
    ]
    table.replace(stale_df)
    assert get_unreconciled_assets(refresh, "r2") == [
        "patient_360",
        "triage_predictions",
    ]


def test_backfill_rejects_changed_input(spark, sample_dir, odd_dir, refresh):
    refresh.warehouse.bronze[ADT].append(Dataset(spark, sample_dir).feed(ADT), -1)
    with pytest.raises(InputChangedError):
        backfill(refresh.warehouse, Dataset(spark, odd_dir).feeds(), at(0))
