"""Bed occupancy and availability. Bed IDs have the format ``<pool prefix>-<number>``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    length,
    lit,
    substring_index,
    when,
)

from wardlake.functions.text import zero_pad
from wardlake.functions.time import HOUR
from wardlake.layers.gold import latest_per_encounter
from wardlake.layers.silver import stays

BED_NUMBER_DIGITS = 3
# Discharge events can be missing, so an encounter inactive for longer than this releases its bed.
OCCUPANCY_TIMEOUT = 48 * HOUR


def bed_id(prefix: Column | str, number: Column) -> Column:
    """Build a bed ID from the pool prefix and the zero-padded bed number."""
    return concat(prefix, lit("-"), zero_pad(number, BED_NUMBER_DIGITS))


def occupied_beds(
    adt_df: DataFrame, as_of: datetime, timeout: timedelta = OCCUPANCY_TIMEOUT
) -> DataFrame:
    """Return the distinct occupied beds, based on each encounter's latest event.

    The latest event is selected before filtering, so that a discharge or transfer releases the
    bed recorded in an earlier event.
    """
    active_stays_df = stays(latest_per_encounter(adt_df)).filter(
        col("event_ts") >= as_of - timeout
    )
    return active_stays_df.select(col("bed_id").alias("bed")).dropna().distinct()


def match_beds_to_pools(beds_df: DataFrame, pools_df: DataFrame) -> DataFrame:
    """Return ``bed_prefix`` and ``number`` for each ``bed`` ID that exactly matches a pool bed."""
    suffix = substring_index("bed", "-", -1)
    parsed_df = beds_df.select(
        "bed",
        left("bed", length("bed") - length(suffix) - 1).alias("bed_prefix"),
        suffix.try_cast("int").alias("number"),
    )
    return (
        parsed_df.filter(col("bed") == bed_id("bed_prefix", col("number")))
        .join(pools_df, "bed_prefix")
        .filter(col("number").between(1, col("bed_count")))
        .select("bed_prefix", "number")
    )


def bed_availability(pools_df: DataFrame, occupied_df: DataFrame) -> DataFrame:
    """Return occupied and free bed counts and occupancy rate per pool, including unused pools."""
    occupied_counts_df = (
        match_beds_to_pools(occupied_df, pools_df)
        .groupBy("bed_prefix")
        .agg(count("*").alias("occupied"))
    )
    capacity = col("bed_count")
    return (
        pools_df.join(occupied_counts_df, "bed_prefix", "left")
        .fillna(0, ["occupied"])
        .withColumn("free", capacity - col("occupied"))
        .withColumn("occupancy_rate", col("occupied") / when(capacity > 0, capacity))
    )
