"""Replay archived feed tables one delivery at a time.

Used to backfill or test incremental jobs. A delivery plan is a column expression that assigns
each record a delivery id, a string of digits that sorts in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, replace, unix_micros, when, xxhash64

from wardlake.feeds import ARRIVAL_ORDER, Feed
from wardlake.functions.text import zero_pad
from wardlake.functions.time import utc_date
from wardlake.session import run_concurrently, unsorted_writes
from wardlake.sources.fingerprints import require_same_rows
from wardlake.sources.landing import LandingArea
from wardlake.sources.tables import AppendTable, write_table_files

DELIVERY_COLUMN = "delivery"

_BOUNDARY_SAMPLE_ROWS = 300


def delivery_by_landing_day() -> Column:
    """Plan one delivery per UTC landing date, with ids like ``20260303``."""
    return replace(utc_date("landed_at").cast("string"), lit("-"))


def delivery_by_cutoff(cutoff: datetime) -> Column:
    """Plan two deliveries: records that landed before ``cutoff``, then the rest."""
    return when(col("landed_at") < cutoff, "001").otherwise("002")


def delivery_by_quantile(df: DataFrame, num_deliveries: int) -> Column:
    """Plan deliveries of roughly equal size. A small hash sample only sets the boundaries."""
    landed_at, record_id = ARRIVAL_ORDER
    arrival_key = array(unix_micros(landed_at), record_id)
    sample_df = df.orderBy(xxhash64(record_id)).limit(_BOUNDARY_SAMPLE_ROWS)
    sample_keys = sorted(row[0] for row in sample_df.select(arrival_key).collect())
    delivery_number = lit(1)
    for i in range(1, num_deliveries if sample_keys else 0):
        boundary = lit(sample_keys[len(sample_keys) * i // num_deliveries]).cast(
            "array<long>"
        )
        delivery_number += (arrival_key >= boundary).cast("int")
    return zero_pad(delivery_number, 3)


def assign_quantile_deliveries(
    records: Mapping[Feed, DataFrame], num_deliveries: int
) -> dict[Feed, DataFrame]:
    """Split each feed independently into deliveries, storing the ids in ``DELIVERY_COLUMN``."""
    return {
        feed: df.withColumn(DELIVERY_COLUMN, delivery_by_quantile(df, num_deliveries))
        for feed, df in records.items()
    }


def replay_as_files(
    landing: LandingArea,
    records: Mapping[Feed, DataFrame],
    plan: Column,
    consume: Callable[[], object],
) -> None:
    """Publish deliveries in order, calling ``consume`` after each, or once if there are none.

    An interrupted replay resumes without publishing duplicates. Raises ``InputChangedError``
    if the records of an already published delivery have changed.
    """

    def release_and_consume(staged: LandingArea) -> None:
        for run_id in staged.run_ids():
            landing.release(staged, run_id)
            consume()

    if landing.run_ids():
        consume()
    for pending_area in landing.staged_areas():
        release_and_consume(pending_area)
    release_and_consume(landing.stage(records, plan, resume=True))
    if not landing.run_ids():
        consume()


def replay_as_batches(
    tables: Mapping[Feed, AppendTable],
    records: Mapping[Feed, DataFrame],
    plan: Column,
    consume: Callable[[], object],
) -> None:
    """Like ``replay_as_files``, but each delivery becomes a batch of the feed's raw table."""
    staged = {feed: tables[feed].location.unique_child("_replay") for feed in records}

    def stage_feed(feed: Feed) -> None:
        table = tables[feed]
        is_published = plan.cast("long").isin(tables[feed].numbers())
        if table.exists():
            replayed_df = records[feed].filter(is_published)
            batch_ids = [
                int(delivery_id)
                for [delivery_id] in replayed_df.select(plan).distinct().collect()
            ]
            incoming_df = replayed_df.select(feed.stamped_schema.fieldNames())
            require_same_rows(
                table.read_writes(batch_ids), incoming_df, table.location.uri
            )
        pending_df = (
            records[feed].filter(~is_published).withColumn(DELIVERY_COLUMN, plan)
        )
        with unsorted_writes(pending_df.sparkSession):
            write_table_files(pending_df, staged[feed].uri, DELIVERY_COLUMN)

    run_concurrently(
        next(iter(staged.values())).spark,
        [partial(stage_feed, feed) for feed in staged],
    )
    deliveries = {
        feed: folder.partition_values(DELIVERY_COLUMN)
        for feed, folder in staged.items()
    }
    delivery_ids = sorted(set().union(*deliveries.values()))
    if not delivery_ids or any(table.exists() for table in tables.values()):
        consume()
    for delivery_id in delivery_ids:
        for feed, folder in staged.items():
            if delivery_id in deliveries[feed]:
                tables[feed].adopt(
                    folder / f"{DELIVERY_COLUMN}={delivery_id}",
                    feed.stamped_schema,
                    int(delivery_id),
                )
        consume()
