"""Full rebuilds of individual silver and gold tables from a directory of feed tables.

Each job writes its table under ``out_dir``, as a new version if the table exists, and returns
the written rows. If ``out_dir`` is omitted, it writes to a scratch directory.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.feeds import ADT, COMPLAINTS, ENCOUNTER_KEY, TRIAGE, VITALS, Feed
from wardlake.layers import gold, silver
from wardlake.layers.access import Layers, open_layers
from wardlake.operators.expectations import RuleFailureCounter
from wardlake.reports.census import latest_snapshot
from wardlake.sources.dataset import DEFAULT_CLOCK
from wardlake.sources.scratch import resolve_output_folder
from wardlake.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


def _write_snapshot(df: DataFrame, table_name: str, out_dir: str | None) -> DataFrame:
    return SnapshotTable(
        resolve_output_folder(df.sparkSession, out_dir) / table_name
    ).replace(df)


def _write_silver(
    spark: SparkSession, data_dir: str, feed: Feed, out_dir: str | None
) -> DataFrame:
    counter = RuleFailureCounter(silver.VALUE_RULES[feed])
    table = SnapshotTable(resolve_output_folder(spark, out_dir) / f"silver_{feed.name}")
    with Layers(spark, data_dir).first_arrivals(feed) as events:
        result = table.replace(
            silver.accept(feed, counter.watch(events)), summarize=counter.counts
        )
    log.info(
        "silver %s, rows checked and dropped by rule: %s", feed.name, counter.counts()
    )
    return result


def silver_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate triage events, validate acuity and age, and add derived columns."""
    return _write_silver(spark, data_dir, TRIAGE, out_dir)


def silver_vitals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate vitals readings and flag those that breach an alert threshold."""
    return _write_silver(spark, data_dir, VITALS, out_dir)


def silver_adt(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate admission, transfer and discharge events and drop unknown event types."""
    return _write_silver(spark, data_dir, ADT, out_dir)


def silver_chief_complaints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate complaints, drop blank ones, and trim and lowercase the text."""
    return _write_silver(spark, data_dir, COMPLAINTS, out_dir)


def triage_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine bronze triage records with an invalid acuity or age, with the rejection reason."""
    records = Layers(spark, data_dir).bronze(TRIAGE).select(TRIAGE.fields)
    return _write_snapshot(
        silver.get_rejected_triage(records), "triage_quarantine", out_dir
    )


def patient_location_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each encounter's department and bed."""
    return _write_snapshot(
        Layers(spark, data_dir).history(), "patient_location_history", out_dir
    )


def patient_360(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each patient's latest triage with that encounter's vitals, complaint and location."""
    return _write_snapshot(
        Layers(spark, data_dir).patient_360(), "patient_360", out_dir
    )


def hospital_command_center(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Build one row of KPIs covering admitted, emergency, ICU and alert-flagged patients."""
    kpis = Layers(spark, data_dir).command_center(as_of)
    return latest_snapshot(_write_snapshot(kpis, "hospital_command_center", out_dir))


def department_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count events and distinct patients, grouped and sorted by hour, department and event type."""
    result = _write_snapshot(
        Layers(spark, data_dir).department_hourly(), "department_hourly", out_dir
    )
    return result.orderBy(gold.HOURLY_KEY)


def live_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build alerts for admitted patients whose current encounter's latest reading is flagged."""
    return _write_snapshot(
        Layers(spark, data_dir).live_alerts(), "live_alerts", out_dir
    )


def triage_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the labeled feature table for the acuity model, with one row per accepted triage."""
    return _write_snapshot(
        Layers(spark, data_dir).triage_training(), "triage_training", out_dir
    )


def latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest vitals reading for each encounter, including past encounters."""
    return open_layers(spark, data_dir).latest(VITALS)


def current_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's latest ADT event with its department and bed."""
    locations = open_layers(spark, data_dir).latest(ADT)
    return locations.select(
        *ENCOUNTER_KEY, "department", "bed_id", "event_type", "event_ts"
    )
