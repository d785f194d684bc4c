"""Accounting for every delivered record: which rule dropped it, or why it was passed over."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from wardlake.feeds import HAS_REQUIRED_FIELDS, Feed
from wardlake.functions.time import DAY, shift_timestamp, utc_date
from wardlake.layers.bronze import ID_RULES, filter_required_fields
from wardlake.layers.silver import VALUE_RULES, first_arrivals, get_rejected_triage
from wardlake.operators.expectations import rule_metrics
from wardlake.operators.joins import union_all, union_labelled
from wardlake.sources.scratch import materialize

_FEED_DAY = ["feed", "landing_date"]


def expectation_metrics(records: Mapping[Feed, DataFrame]) -> DataFrame:
    """Rows checked and failed for every bronze and silver rule, each on the rows it sees."""
    return union_all(
        metrics
        for feed, rows in records.items()
        for metrics in (
            rule_metrics(rows, ID_RULES[feed]),
            rule_metrics(
                first_arrivals(filter_required_fields(rows)), VALUE_RULES[feed]
            ),
        )
    )


def rejection_reasons(triage_records: DataFrame) -> DataFrame:
    """Rejected raw triage records per landing day and reason."""
    return (
        get_rejected_triage(triage_records)
        .groupBy(utc_date("landed_at").alias("landing_date"), "rejection_reason")
        .agg(count("*").alias("records"))
    )


def late_event_report(
    records: Mapping[Feed, DataFrame], allowed: timedelta = DAY
) -> DataFrame:
    """What daily streaming would do with each day's records, worked out without a stream.

    Per feed and landing day: records without ids, late ones, repeats, and those passed on. An id
    is passed on once, on the first day it arrives in time, so repeats need no ranking.
    """
    columns = [
        utc_date("landed_at").alias("landing_date"),
        "event_id",
        when(expr(HAS_REQUIRED_FIELDS), col("event_ts")).alias("event_ts"),
    ]
    arrivals = union_labelled(
        {f.name: rows.select(columns) for f, rows in records.items()}, "feed"
    )
    calendar = Window.partitionBy("feed").orderBy("landing_date")
    earlier_days = calendar.rowsBetween(Window.unboundedPreceding, -1)
    # Once stored, these few rows have a known size, so the join below needs no shuffle.
    days = materialize(
        arrivals.groupBy(_FEED_DAY).agg(
            shift_timestamp(
                F.max(F.max("event_ts")).over(earlier_days), -allowed
            ).alias("cutoff_ts"),
            count("*").alias("delivered"),
            count("event_ts").alias("complete"),
        )
    )
    punctual = (
        arrivals.filter(col("event_ts").isNotNull())
        .join(days, _FEED_DAY)
        .filter(col("cutoff_ts").isNull() | (col("event_ts") > col("cutoff_ts")))
    )
    first_day = F.min("landing_date").alias("landing_date")
    ids = punctual.groupBy("feed", "event_id").agg(first_day)

    def per_day(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(_FEED_DAY).agg(count("*").alias(name))

    return (
        days.join(per_day(punctual, "punctual"), _FEED_DAY, "left")
        .join(per_day(ids, "passed_on"), _FEED_DAY, "left")
        .fillna(0, ["punctual", "passed_on"])
        .select(
            *_FEED_DAY,
            "cutoff_ts",
            "delivered",
            (col("delivered") - col("complete")).alias("missing_ids"),
            (col("complete") - col("punctual")).alias("late"),
            (col("punctual") - col("passed_on")).alias("repeated"),
            "passed_on",
        )
    )
