"""Monitoring reports for feed freshness and daily job runs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from wardlake.functions.time import HOUR, SECOND, elapsed, utc_date
from wardlake.operators.joins import union_labelled
from wardlake.operators.ranking import top_per_key

SUCCESS = "SUCCESS"
# Allow for daily delivery plus a grace period, and for source clocks up to an hour ahead.
STALE_AFTER_HOURS = 30
CLOCK_SKEW_HOURS = 1


def with_freshness(df: DataFrame, ts_col: str, as_of: datetime) -> DataFrame:
    """Add ``age_hours`` and ``status`` (fresh, stale, future or missing) based on ``ts_col``."""
    age_hours = elapsed(ts_col, lit(as_of), HOUR)
    status = (
        when(age_hours.isNull(), "missing")
        .when(age_hours < -CLOCK_SKEW_HOURS, "future")
        .when(age_hours > STALE_AFTER_HOURS, "stale")
        .otherwise("fresh")
    )
    return df.withColumns({"age_hours": age_hours, "status": status})


def source_freshness(
    events_by_feed: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Return the age and freshness status of each feed's latest event."""
    latest_ts = F.max("event_ts").alias("newest_event_ts")
    latest_df = union_labelled(
        {name: df.agg(latest_ts) for name, df in events_by_feed.items()}, "feed"
    )
    return with_freshness(latest_df, "newest_event_ts", as_of)


def run_coverage(job_runs_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count runs per site and day over an inclusive date range, including days with no runs."""
    deduped_df = job_runs_df.select(
        "run_id", "site_id", "started_at", "result_state"
    ).distinct()
    daily_counts_df = deduped_df.groupBy(
        "site_id", utc_date("started_at").alias("run_date")
    ).agg(
        count("*").alias("runs"),
        count_if(col("result_state") == SUCCESS).alias("successful_runs"),
    )
    date_spine = explode(sequence(lit(start_date), lit(end_date))).alias("run_date")
    return (
        job_runs_df.select("site_id")
        .distinct()
        .select("site_id", date_spine)
        .join(daily_counts_df, ["site_id", "run_date"], "left")
        .fillna(0, ["runs", "successful_runs"])
        .withColumn("is_missing", col("runs") == 0)
        .withColumn(
            "missing_days", count_if("is_missing").over(Window.partitionBy("site_id"))
        )
    )


def recent_runs(job_runs_df: DataFrame, as_of: datetime, n: int = 10) -> DataFrame:
    """Return each site's latest ``n`` runs with durations and the hours since its last success."""
    latest_first = [desc("started_at"), desc("run_id")]
    successes_by_site = job_runs_df.filter(col("result_state") == SUCCESS).groupBy(
        "site_id"
    )
    return (
        top_per_key(job_runs_df.distinct(), ["site_id"], latest_first, n, "position")
        .join(
            successes_by_site.agg(F.max("ended_at").alias("last_success")),
            "site_id",
            "left",
        )
        .select(
            "site_id",
            "position",
            "run_id",
            "started_at",
            "result_state",
            elapsed("started_at", "ended_at", SECOND).alias("duration_seconds"),
            elapsed("last_success", lit(as_of), HOUR).alias("hours_since_success"),
        )
    )
