"""Tests that alerts are updated incrementally from persisted state, without re-ranking it."""

from tests.building import at, records, values
from wardlake.feeds import ADT, TRIAGE, VITALS
from wardlake.sources.tables import AppendTable, SnapshotTable
from wardlake.streaming.alerts import ALERT_FEEDS, live_alerts_job


def test_normal_readings_are_filtered_at_scan(spark, root, stored_plans):
    raw_tables = {feed: AppendTable(root / feed.name) for feed in ALERT_FEEDS}
    job = live_alerts_job(raw_tables, SnapshotTable(root / "alerts"))
    for feed in (TRIAGE, ADT, VITALS):
        raw_tables[feed].append(
            records(
                spark,
                feed,
                *({"patient_id": patient_id, "spo2": 80} for patient_id in "AB")
            )
        )
    job.catch_up()
    raw_tables[VITALS].append(
        records(spark, VITALS, {"patient_id": "A", "event_ts": at(1)})
    )
    job.catch_up()
    assert values(job.target.read(), "patient_id") == ["B"]
    data_filters = [
        line.partition("DataFilters:")[2] for line in stored_plans[-1].splitlines()
    ]
    assert any(
        "operational_alert_flag" in line.partition("Format:")[0]
        for line in data_filters
    )
