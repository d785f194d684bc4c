"""Incremental updates of the gold tables from silver.

Each gold version records which silver batches it covers. The next version recomputes only the
patients and days affected by later batches, and copies all other rows without a shuffle. If there
are no new batches, no event table is read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardlake.feeds import ADT, COMPLAINTS, FEEDS, TRIAGE, VITALS, Feed
from wardlake.functions.time import utc_date
from wardlake.layers import gold
from wardlake.operators.history import get_current_versions
from wardlake.operators.joins import KeyFilter, union_all
from wardlake.session import run_concurrently
from wardlake.sources.tables import SnapshotTable
from wardlake.sources.warehouse import Warehouse
from wardlake.streaming.dedup import NewEvents, read_new_events
from wardlake.streaming.job import INITIAL_BATCH

# Builds a table's next version from its existing rows (None on the first run) and new feed events.
IncrementalUpdate = Callable[[DataFrame | None, dict[Feed, NewEvents]], DataFrame]


def update_gold(warehouse: Warehouse, as_of: datetime) -> None:
    """Update the five gold tables; the command center is always rewritten with ``as_of``."""
    # An ADT batch is available once it is merged into the history table. Batches that streams add
    # during this update may already be visible, and are reprocessed by the next update.
    progress_tables = warehouse.silver | {ADT: warehouse.history}
    latest_offsets = {
        feed.name: table.next_number() for feed, table in progress_tables.items()
    }

    def update_table(
        table: SnapshotTable, feeds: Sequence[Feed], update_fn: IncrementalUpdate
    ) -> DataFrame:
        end_offsets = {feed.name: latest_offsets[feed.name] for feed in feeds}
        committed_offsets = (
            table.summary(table.next_number() - 1) if table.exists() else {}
        )
        if committed_offsets == end_offsets:
            return table.read()
        new_events = {
            feed: read_new_events(
                warehouse.silver[feed],
                committed_offsets.get(feed.name, INITIAL_BATCH),
                end_offsets[feed.name],
            )
            for feed in feeds
        }
        return table.replace(
            update_fn(table.read() if committed_offsets else None, new_events),
            summarize=end_offsets.copy,
        )

    def update_patient_tables() -> None:
        readings_df = update_table(
            warehouse.latest_readings, [VITALS], _update_latest_readings
        )
        patients_df = update_table(
            warehouse.gold["patient_360"],
            FEEDS,
            partial(_update_patient_360, warehouse, readings_df),
        )
        alerts_df = gold.live_alerts(readings_df, patients_df)
        metrics_df = gold.command_center(patients_df, as_of)
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    update_table,
                    warehouse.gold["live_alerts"],
                    FEEDS,
                    lambda *_: alerts_df,
                ),
                partial(warehouse.gold["hospital_command_center"].replace, metrics_df),
            ],
        )

    def build_training_set(*_) -> DataFrame:
        return gold.triage_training(warehouse.silver[TRIAGE].read())

    run_concurrently(
        warehouse.spark,
        [
            update_patient_tables,
            partial(
                update_table,
                warehouse.gold["department_hourly"],
                [ADT],
                partial(_update_department_hourly, warehouse),
            ),
            partial(
                update_table,
                warehouse.gold["triage_training"],
                [TRIAGE],
                build_training_set,
            ),
        ],
    )


def _update_latest_readings(
    stored: DataFrame | None, new: dict[Feed, NewEvents]
) -> DataFrame:
    """Upsert only the new vitals, to avoid rescanning what is by far the largest table."""
    return gold.upsert_latest(stored, new[VITALS].rows, new[VITALS].max_rows)


def _update_patient_360(
    warehouse: Warehouse,
    readings: DataFrame,
    stored: DataFrame | None,
    new: dict[Feed, NewEvents],
) -> DataFrame:
    triage_df, complaints_df = (
        warehouse.silver[feed].read() for feed in (TRIAGE, COMPLAINTS)
    )
    inputs = (
        triage_df,
        readings,
        complaints_df,
        get_current_versions(warehouse.history.read()),
    )
    if stored is None:
        return gold.patient_360(*inputs)
    affected_ids_df = union_all(
        events.rows.select("patient_id") for events in new.values()
    )
    key_filter = KeyFilter(
        affected_ids_df, ["patient_id"], sum(events.max_rows for events in new.values())
    )
    return gold.patient_360(*map(key_filter.possible, inputs)).unionByName(
        key_filter.others(stored)
    )


def _update_department_hourly(
    warehouse: Warehouse, stored: DataFrame | None, new: dict[Feed, NewEvents]
) -> DataFrame:
    events_df = warehouse.silver[ADT].read()
    if stored is None:
        return gold.department_hourly(events_df)
    # Collect dates as strings, since a faulty clock can produce one that Python cannot represent.
    affected_dates = (
        new[ADT].rows.select(col("event_date").cast("string")).distinct().collect()
    )
    days = [lit(day).cast("date") for [day] in affected_dates]
    recomputed_df = gold.department_hourly(
        events_df.filter(col("event_date").isin(days))
    )
    return recomputed_df.unionByName(stored.filter(~utc_date("event_hour").isin(days)))
