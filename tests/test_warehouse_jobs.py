"""End-to-end tests for warehouse jobs: the daily run, views, backfill and the CLI."""

from threading import Event

import pytest

from tests.building import at, snapshot_file_stats, records, values
from tests.comparing import assert_matches_definition
from wardlake import catalog, cli
from wardlake.feeds import TRIAGE
from wardlake.functions.time import HOUR, SECOND
from wardlake.ml.registry import ModelRegistry
from wardlake.plans import queries
from wardlake.plans.continuous import ContinuousRefresh
from wardlake.plans.daily import DailyRun
from wardlake.plans.refresh import Refresh, backfill
from wardlake.plans.views import ViewLayout, publish_views
from wardlake.sources.dataset import DEFAULT_CLOCK, Dataset
from wardlake.sources.landing import LandingArea
from wardlake.sources.warehouse import open_warehouse

LAYOUT = ViewLayout.split("daily")


def row_counts(result_df):
    return dict(values(result_df, "asset", "row_count"))


@pytest.fixture(scope="module")
def finished(spark, sample_dir, tmp_path_factory):
    """Interrupt a daily run before training, resume it, and return the warehouse and row counts."""

    def interrupt(_):
        raise InterruptedError

    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DailyRun, "train_and_score", interrupt)
        queries.daily_run(spark, sample_dir, warehouse_dir, LAYOUT)
    counts = row_counts(queries.daily_run(spark, sample_dir, warehouse_dir, LAYOUT))
    return open_warehouse(spark, warehouse_dir), counts


def test_daily_rerun_preserves_row_counts_and_skips_retraining(
    spark, finished, sample_dir
):
    warehouse, counts = finished
    assert (
        row_counts(queries.daily_run(spark, sample_dir, warehouse.root.uri, LAYOUT))
        == counts
    )
    assert len(ModelRegistry(warehouse.models).entries()) == 1
    assert_matches_definition(
        warehouse.policy_chunk_log.read(), "policy_chunk_changes", sample_dir
    )


def test_daily_run_persists_validation_results(finished):
    warehouse, _ = finished
    statuses = dict(values(warehouse.validation_report.read(), "check_name", "status"))
    for check in (
        "unreconciled_feeds",
        "empty_assets",
        "invalid_predictions",
        "stale_snapshot",
    ):
        assert statuses[check] == "pass"
    assert (
        statuses["unbalanced_run_assets"]
        == statuses["cutoffs_ahead_of_clock"]
        == "pass"
    )
    assert (
        values(warehouse.run_ledger.read(), "run_id", "status")
        == [("20260316", "pass")] * 10
    )


def test_dashboard_flags_stale_refresh(spark, finished):
    warehouse, _ = finished
    kpi_df = catalog.queries()["latest_kpi"](
        spark, warehouse.root.uri, DEFAULT_CLOCK + 31 * HOUR
    )
    assert values(kpi_df, "age_hours", "status") == [(31, "stale")]


def test_cli_validate_reports_failure_once_and_is_read_only(
    spark, finished, capsys, monkeypatch
):
    warehouse, _ = finished
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    stats_before = snapshot_file_stats(warehouse.root.uri)
    assert (
        cli.main(
            ["validate", "--warehouse", warehouse.root.uri, "--as-of", "2026-04-01"]
        )
        == 1
    )
    [stale_line] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "stale_snapshot" in line
    ]
    assert "fail" in stale_line
    assert snapshot_file_stats(warehouse.root.uri) == stats_before


@pytest.mark.parametrize("run_id, status", [("20260316", "pass"), ("unknown", "fail")])
def test_cli_validate_accepts_run_id_and_max_age(
    spark, finished, capsys, monkeypatch, run_id, status
):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    options = ["--as-of", "2026-04-01", "--max-age", "999", "--run-id", run_id]
    cli.main(["validate", "--warehouse", finished[0].root.uri, *options])
    lines = capsys.readouterr().out.splitlines()
    assert any("stale_snapshot" in line and "pass" in line for line in lines)
    assert any("unbalanced_run_assets" in line and status in line for line in lines)


def test_cli_lists_all_queries(capsys):
    assert cli.main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(catalog.queries())


def test_daily_run_on_empty_input_reports_failures_and_defers_views(
    spark, empty_dir, root
):
    result_df = queries.daily_run(spark, empty_dir, root.uri)
    passing_assets = values(result_df.filter("status = 'pass'"), "asset")
    assert passing_assets == [
        "hospital_command_center",
        "live_alerts",
        "triage_quarantine",
    ]

    views = publish_views(
        open_warehouse(spark, root.uri), ViewLayout.unified("everything")
    )
    assert len(views) == 15
    assert spark.table("everything.silver_patient_location_history").count() == 0


@pytest.mark.parametrize("schema", ["", "1st", "a-b", "a`; DROP SCHEMA b", "ok\n"])
def test_rejects_unsafe_schema_names(schema):
    with pytest.raises(ValueError, match="schema name"):
        ViewLayout.unified(schema)


def test_continuous_refresh_resumes_from_backfill(spark, sample_dir, root):
    warehouse = open_warehouse(spark, root.uri)
    landing = LandingArea(root / "landing")
    feeds = Dataset(spark, sample_dir).feeds()
    backfill(warehouse, feeds, DEFAULT_CLOCK)
    existing_id = warehouse.silver[TRIAGE].read().first().event_id
    incoming_df = records(
        spark,
        TRIAGE,
        {"patient_id": "new", "event_ts": at(days=7)},
        {"patient_id": "repeat", "event_ts": at(days=7), "event_id": existing_id},
        {"patient_id": "late", "event_ts": at(days=0)},
    )
    stop_event = Event()

    def publish_or_stop():
        if landing.run_ids():
            stop_event.set()
        else:
            landing.publish({TRIAGE: incoming_df}, "r1")

    with ContinuousRefresh(
        Refresh(landing, warehouse), SECOND, after_gold=publish_or_stop
    ) as service:
        service.serve(stop_event)
    patients = values(warehouse.gold["patient_360"].read(), "patient_id")
    assert {"new", "repeat", "late"}.intersection(patients) == {"new"}
    assert spark.streams.active == []
    with pytest.raises(ValueError, match="before the warehouse's first refresh"):
        backfill(warehouse, feeds, DEFAULT_CLOCK)
