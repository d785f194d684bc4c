"""Patient flow reports: hourly events, arrivals, census and length of stay."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from wardlake.feeds import ADT_EVENT_TYPES
from wardlake.functions.time import HOUR, MINUTE, elapsed
from wardlake.layers.silver import stays
from wardlake.operators.history import END, START
from wardlake.operators.intervals import count_active_intervals
from wardlake.reports.common import PanelLimits, department_label

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
SKETCH_BITS = 14
STAY_PERCENTILES = (50, 90, 99)
# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def flow_by_hour(hourly_df: DataFrame) -> DataFrame:
    """Sum event counts by hour and event type across all departments."""
    return hourly_df.groupBy("event_hour", "event_type").agg(
        F.sum("event_count").alias("events")
    )


def recent_flow(flow_df: DataFrame, panel_limits: PanelLimits) -> DataFrame:
    """Return the latest flow rows within the panel's time window and row limit."""
    recent_df = flow_df.filter(panel_limits.covers("event_hour"))
    return recent_df.orderBy(desc("event_hour"), "event_type").limit(panel_limits.limit)


def flow_pivot(flow_df: DataFrame) -> DataFrame:
    """Pivot to one row per hour and one column per event type, filling missing counts with 0."""
    pivot_cols = [
        F.sum(when(col("event_type") == kind, col("events")).otherwise(0)).alias(
            kind.lower()
        )
        for kind in ADT_EVENT_TYPES
    ]
    return flow_df.groupBy("event_hour").agg(*pivot_cols)


def daily_arrivals(triage_df: DataFrame) -> DataFrame:
    """Count triaged arrivals and distinct patients per day."""
    return triage_df.groupBy("arrival_date").agg(
        count("*").alias("arrivals"), count_distinct("patient_id").alias("patients")
    )


def hourly_census(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Count each department's encounters, in total and without a bed, on the hour up to ``as_of``."""
    return count_active_intervals(
        stays(history_df).select(department_label(), "bed_id", START, END),
        groups=["department"],
        start=START,
        end=END,
        counters={"encounters": lit(True), "without_bed": col("bed_id").isNull()},
        period=HOUR,
        until=as_of,
        instant="census_hour",
    )


def department_patients(adt_df: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct patients per department for each day and its trailing ``days``-day window.

    Events are scanned once to build a HyperLogLog sketch per day and department. Each sketch is
    then merged into every window that contains its day.
    """
    # Hash first so that empty IDs are counted; the sketch would otherwise skip them.
    daily_sketches_df = adt_df.groupBy("event_date", department_label()).agg(
        count("*").alias("events"),
        hll_sketch_agg(xxhash64("patient_id"), SKETCH_BITS).alias("sketch"),
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches_df.withColumn("days_later", explode(lit(list(range(days)))))
        .groupBy(date_add("event_date", "days_later").alias("event_date"), "department")
        .agg(
            F.max(when(is_same_day, col("events"))).alias("events"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "patients_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients_week"),
        )
        .filter(col("events").isNotNull())
    )


def stay_percentiles(history_df: DataFrame) -> DataFrame:
    """Return the count, mean duration and approximate percentiles of completed stays by department."""
    stay_minutes = elapsed(START, END, MINUTE)
    fractions = [percentile / 100 for percentile in STAY_PERCENTILES]
    percentiles = percentile_approx(stay_minutes, fractions, PERCENTILE_ACCURACY)
    completed_df = stays(history_df).filter(col(END).isNotNull())
    return completed_df.groupBy(department_label()).agg(
        count("*").alias("stays"),
        avg(stay_minutes).alias("mean_minutes"),
        *(
            percentiles[index].alias(f"p{p}_minutes")
            for index, p in enumerate(STAY_PERCENTILES)
        ),
    )
