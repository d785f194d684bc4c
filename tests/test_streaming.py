"""Tests for streaming job behavior across micro-batches and restarts."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, records, values
from wardlake.feeds import ADT, DISCHARGE, TRANSFER, TRIAGE, VITALS
from wardlake.operators import joins
from wardlake.sources.tables import AppendTable, DailyTable, SnapshotTable
from wardlake.streaming.alerts import ALERT_FEEDS, live_alerts_job
from wardlake.streaming.dedup import (
    Lateness,
    SilverWriter,
    silver_job,
    watermarked_silver_job,
)
from wardlake.streaming.locations import history_job, hourly_counts_job


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    """Run a test with both join strategies: broadcast (small batches) and shuffle (large ones)."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)


def make_event(event_id, hours=0, microseconds=0, **fields):
    return {
        "event_id": event_id,
        "event_ts": at(hours, microseconds=microseconds),
        **fields,
    }


def write_batches(spark, writer, *batches):
    for batch_id, batch in enumerate(batches):
        writer.append(records(spark, writer.feed, *batch), batch_id)
    return values(writer.table.read(), "event_id", "event_ts")


def fail_after_writing(job):
    """Run the job, injecting a failure after the batch is written but before it is committed."""

    def apply_then_fail(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        raise RuntimeError("lost before the commit")

    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        replace(job, apply_batch=apply_then_fail).catch_up()


def test_lateness_cutoff_is_exact_and_dedup_state_excludes_late_ids(spark, root):
    writer = SilverWriter(VITALS, AppendTable(root), Lateness())
    silver_rows = write_batches(
        spark,
        writer,
        [make_event("old", -1_000_000), make_event("a", 1), make_event("a", 48)],
        [
            make_event("on cutoff", 24),
            make_event("just in time", 24, 1),
            make_event("a", 49),
        ],
        [make_event("on cutoff", 30)],
    )
    assert [event_id for event_id, _ in silver_rows] == [
        "a",
        "just in time",
        "old",
        "on cutoff",
    ]
    assert dict(silver_rows)["on cutoff"] == at(30)
    summary = writer.table.summary(1)
    assert (
        summary["late_rows"],
        summary["repeated_rows"],
        summary["checked_rows"],
    ) == (1, 1, 1)


@pytest.mark.parametrize("microseconds, copies", [(0, 2), (-1, 1)])
def test_dedup_state_expires_exactly_at_retention_boundary(
    spark, root, microseconds, copies
):
    silver_rows = write_batches(
        spark,
        SilverWriter(VITALS, AppendTable(root), Lateness(forget_ids=True)),
        [make_event("a", 0)],
        [make_event("a", 48, microseconds)],
        [make_event("a", 50), make_event("a", 51)],
    )
    assert silver_rows == [("a", at(0)), ("a", at(50))][:copies]


def test_invalid_record_suppresses_valid_duplicate_in_later_batch(
    spark, root, either_join
):
    writer = SilverWriter(TRIAGE, AppendTable(root))
    silver_rows = write_batches(
        spark, writer, [make_event("a", age=121)], [make_event("a"), make_event("b")]
    )
    assert silver_rows == [("b", at(0))]
    assert writer.table.summary(0)["age_in_demo_range"] == 1


@pytest.mark.parametrize("forget_ids", [False, True])
def test_watermarked_job_matches_silver_writer_for_redelivered_events(
    spark, root, forget_ids
):
    lateness = Lateness(forget_ids=forget_ids)
    batches = [
        [make_event("a"), make_event("a"), make_event("b", 60)],
        [make_event("a", 61), make_event("late", 30)],
    ]
    raw = AppendTable(root / "raw")
    table = AppendTable(root / "watermarked")
    job = watermarked_silver_job(raw, VITALS, table, lateness)
    for batch in batches:
        raw.append(records(spark, VITALS, *batch))
        fail_after_writing(job)
        job.catch_up()

    writer = SilverWriter(VITALS, AppendTable(root / "exact"), lateness)
    expected_rows = write_batches(spark, writer, *batches)
    assert values(table.read(), "event_id", "event_ts") == expected_rows
    assert len(expected_rows) == 2 + forget_ids


def test_batch_retry_after_write_is_idempotent(spark, root):
    raw = AppendTable(root / "raw")
    hourly = DailyTable(root / "hourly")
    job = hourly_counts_job(raw, hourly)
    raw.append(records(spark, ADT, make_event("a")))
    fail_after_writing(job)
    raw.append(
        records(
            spark,
            ADT,
            make_event("a"),
            make_event("b", 0.5),
            make_event("c", patient_id="P2"),
        )
    )
    job.catch_up()
    assert values(hourly.read(), "event_count", "patient_count") == [(3, 2)]


def test_rejects_existing_table_without_checkpoint(spark, root):
    writer = SilverWriter(VITALS, AppendTable(root / "silver"))
    writer.append(records(spark, VITALS, {}), 0)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        silver_job(AppendTable(root / "raw"), writer).catch_up()


def test_out_of_order_event_splits_existing_history_version(spark, root, either_join):
    raw = AppendTable(root / "raw")
    history = DailyTable(root / "history")

    def process_batch(*events):
        raw.append(records(spark, ADT, *events))
        history_job(raw, history).catch_up()
        return dict(values(history.read(), "event_id", "end_at"))

    unrelated_event = make_event("other", 100, patient_id="P2")
    initial_end_times = process_batch(
        make_event("in"), make_event("out", 48, event_type=DISCHARGE), unrelated_event
    )
    assert initial_end_times == {"in": at(48), "out": None, "other": None}
    updated_end_times = process_batch(
        make_event("move", 30, event_type=TRANSFER), make_event("a tie", 48)
    )
    assert updated_end_times == {
        "in": at(30),
        "move": at(48),
        "a tie": at(48),
        "out": None,
        "other": None,
    }
    assert "2026-03-14" not in history.folder(1).partition_values("day")


def test_alerts_are_raised_and_cleared_by_event_time(spark, root):
    raw = {feed: AppendTable(root / feed.name) for feed in ALERT_FEEDS}
    job = live_alerts_job(raw, SnapshotTable(root / "alerts"))
    patients = ["discharged", "recovered", "returned", "stale news", "untouched"]

    def process_batch(events_by_feed):
        for feed, events in events_by_feed.items():
            raw[feed].append(records(spark, feed, *events))
        job.catch_up()
        return values(job.target.read(), "patient_id")

    low_spo2_events = [
        make_event(patient, patient_id=patient, spo2=80) for patient in patients
    ]
    assert process_batch(dict.fromkeys(ALERT_FEEDS, low_spo2_events)) == patients
    updates = {
        TRIAGE: [make_event("t", 1, patient_id="returned", encounter_id="E2")],
        VITALS: [
            make_event("v", 1, patient_id="recovered"),
            make_event("w", -1, patient_id="stale news"),
        ],
        ADT: [make_event("d", 1, patient_id="discharged", event_type=DISCHARGE)],
    }
    assert process_batch(updates) == ["stale news", "untouched"]
