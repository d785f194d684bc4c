"""Maintain the live alerts table from the triage, vitals and ADT streams."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlake.feeds import ADT, TRIAGE, VITALS, Feed
from wardlake.layers import gold
from wardlake.operators.joins import KeyFilter, union_all, union_labelled
from wardlake.session import run_concurrently
from wardlake.sources.scratch import materialized
from wardlake.sources.tables import AppendTable, SnapshotTable
from wardlake.streaming.dedup import NewEvents, SilverWriter
from wardlake.streaming.job import StreamJob

ALERT_FEEDS = (TRIAGE, VITALS, ADT)


def live_alerts_job(
    raw_tables: Mapping[Feed, AppendTable], alerts: SnapshotTable
) -> StreamJob:
    """Build a streaming job that raises and clears alerts after each micro-batch.

    Source tables must include delivery metadata, as bronze does. One query reads all three feeds,
    so the alerts table has a single writer and the feeds share batch ids. Only the latest event
    per encounter matters, so only those are kept as state and older readings are never rescanned.
    """
    latest_tables = {
        feed: SnapshotTable(alerts.location / "_newest" / feed.name)
        for feed in ALERT_FEEDS
    }

    def ingest_feed(feed: Feed, batch_df: DataFrame, batch_id: int) -> NewEvents:
        feed_df = batch_df.filter(col("_feed") == feed.name).select(
            feed.stamped_schema.fieldNames()
        )
        writer = SilverWriter(
            feed, AppendTable(alerts.location / "_events" / feed.name)
        )
        new_events = writer.append(feed_df, batch_id)
        existing_df = (
            latest_tables[feed].read() if latest_tables[feed].exists() else None
        )
        if new_events.max_rows or existing_df is None:
            latest_tables[feed].replace(
                gold.upsert_latest(existing_df, new_events.rows, new_events.max_rows),
                batch_id,
            )
        return new_events

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, compression="zstd") as materialized_df:
            tasks = [
                partial(ingest_feed, feed, materialized_df, batch_id)
                for feed in ALERT_FEEDS
            ]
            updates = run_concurrently(materialized_df.sparkSession, tasks)
        events = {feed: table.read() for feed, table in latest_tables.items()}
        alerts_df = (
            _update_alerts(alerts.read(), events, updates)
            if alerts.exists()
            else _compute_alerts(events)
        )
        alerts.replace(alerts_df, batch_id)

    sources = {
        feed.name: raw_tables[feed].stream(feed.stamped_schema) for feed in ALERT_FEEDS
    }
    return StreamJob(union_labelled(sources, "_feed"), process_batch, alerts)


def _compute_alerts(events: dict[Feed, DataFrame]) -> DataFrame:
    """Compute alerts from each encounter's latest events. Only flagged readings are shuffled."""
    patients_df = gold.with_location(
        gold.current_encounters(events[TRIAGE]), events[ADT]
    )
    return gold.live_alerts(events[VITALS], patients_df)


def _update_alerts(
    existing_df: DataFrame, events: dict[Feed, DataFrame], updates: list[NewEvents]
) -> DataFrame:
    """Recompute alerts for the patients in the batch, leaving all other alerts unchanged."""
    patients_df = union_all(update.rows.select("patient_id") for update in updates)
    key_filter = KeyFilter(
        patients_df, ["patient_id"], sum(update.max_rows for update in updates)
    )
    recomputed_df = _compute_alerts(
        {feed: key_filter.possible(df) for feed, df in events.items()}
    )
    return key_filter.others(existing_df).unionByName(recomputed_df)
