"""Incremental updates to the location history and hourly counts from ADT events.

Both tables are partitioned by day. A batch updates only the affected encounters or hours and
rewrites only their partitions. There is no lateness cutoff: late events are applied retroactively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardlake.feeds import ADT, ENCOUNTER_KEY, EVENT_ORDER
from wardlake.functions.time import truncate_to_hour, utc_date
from wardlake.layers.gold import HOURLY_KEY, department_hourly
from wardlake.layers.silver import LOCATION_FIELDS, build_location_history
from wardlake.operators.history import END, START, revise_versions
from wardlake.operators.joins import prefilter
from wardlake.operators.merge import (
    count_by_day,
    upsert_day_partitions,
    should_repartition_by_day,
)
from wardlake.sources.tables import AppendTable, DailyTable
from wardlake.streaming.dedup import NewEvents, SilverWriter
from wardlake.streaming.job import StreamJob


def merge_history(history: DailyTable, new_events: NewEvents, batch_id: int) -> None:
    """Merge a batch of silver ADT events into the stored history."""
    if history.has(batch_id):
        return
    if history.exists():
        events = new_events.rows.select(LOCATION_FIELDS)
        # Files are sorted by end time, so the scan can skip versions closed before these events.
        candidates = history.read().filter(
            col(END).isNull() | (col(END) >= new_events.not_before)
        )
        affected = prefilter(candidates, events, ENCOUNTER_KEY, new_events.max_rows)
        versions = revise_versions(affected, events, ENCOUNTER_KEY, EVENT_ORDER)
        upsert_day_partitions(
            history, versions, ["event_id"], utc_date(START), batch_id, order=[END]
        )
    else:
        versions = build_location_history(new_events.rows)
        repartition = should_repartition_by_day(
            count_by_day(new_events.rows, utc_date("event_ts"))
        )
        history.replace_days(
            versions, utc_date(START), batch_id, [END], gather=repartition
        )


def merge_hourly_counts(
    hourly: DailyTable, silver: AppendTable, new_events: NewEvents, batch_id: int
) -> None:
    """Recompute counts for the groups a batch affects; ``silver`` must already contain the batch.

    Distinct patient counts are not additive across batches, so each group is recomputed from all
    of its events. The date filter lets the scan skip files from other days.
    """
    if hourly.has(batch_id):
        return

    def add_event_hour(events: DataFrame) -> DataFrame:
        return events.withColumn("event_hour", truncate_to_hour("event_ts"))

    groups = (
        add_event_hour(new_events.rows).select("event_date", *HOURLY_KEY).distinct()
    )
    # Collect dates as strings, since a faulty clock can produce dates outside Python's range.
    groups_per_day = dict(
        groups.groupBy(col("event_date").cast("string")).count().collect()
    )
    days = [lit(day).cast("date") for day in groups_per_day]
    events = add_event_hour(silver.read().filter(col("event_date").isin(days)))
    affected = prefilter(events, groups, HOURLY_KEY, sum(groups_per_day.values()))
    upsert_day_partitions(
        hourly,
        department_hourly(affected),
        HOURLY_KEY,
        utc_date("event_hour"),
        batch_id,
    )


def history_job(raw: AppendTable, history: DailyTable) -> StreamJob:
    """Maintain ``history`` from a table of ADT records with delivery metadata, such as bronze."""
    writer = SilverWriter(ADT, AppendTable(history.location / "_events"))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_history(history, writer.append(batch_df, batch_id), batch_id)

    return StreamJob(raw.stream(ADT.stamped_schema), apply_batch, history)


def hourly_counts_job(raw: AppendTable, hourly: DailyTable) -> StreamJob:
    """Maintain ``hourly`` from a table of ADT records with delivery metadata, such as bronze."""
    writer = SilverWriter(ADT, AppendTable(hourly.location / "_events"))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_hourly_counts(
            hourly, writer.table, writer.append(batch_df, batch_id), batch_id
        )

    return StreamJob(raw.stream(ADT.stamped_schema), apply_batch, hourly)
