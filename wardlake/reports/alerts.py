"""Operational alert reports by time, location and source system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    when,
)

from wardlake.feeds import DISCHARGE, ENCOUNTER_KEY, EVENT_ORDER
from wardlake.functions.time import truncate_to_hour
from wardlake.operators.ranking import top_rows
from wardlake.operators.sequence import asof_join
from wardlake.reports.common import PanelLimits, department_label


def alert_activity(alerts: DataFrame, panel: PanelLimits) -> DataFrame:
    """Count live alerts and falls by hour and source, newest first. Patient IDs are excluded."""
    return (
        alerts.filter(panel.covers("event_ts"))
        .groupBy(truncate_to_hour("event_ts").alias("alert_hour"), "source")
        .agg(
            count("*").alias("alert_records"),
            count_if("fall_detected").alias("fall_flag_records"),
        )
        .orderBy(desc("alert_hour"), asc_nulls_first("source"))
        .limit(panel.limit)
    )


def hourly_totals(activity: DataFrame) -> DataFrame:
    """Sum ``alert_activity`` by hour for the trend line, using only the groups the panel shows."""
    return activity.groupBy("alert_hour").agg(
        F.sum("alert_records").alias("alert_records")
    )


def alert_sources(alerts: DataFrame) -> DataFrame:
    """Count live alerts by source system."""
    return alerts.groupBy("source").agg(count("*").alias("alerts"))


def latest_alerts(alerts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most recent live alerts with their vital signs."""
    recent_alerts = top_rows(alerts, [desc("event_ts"), "patient_id"], n, "position")
    vital_cols = ["heart_rate", "spo2", "systolic_bp", "temperature_c"]
    return recent_alerts.select("position", "patient_id", "event_ts", *vital_cols)


def alerts_by_location(vitals: DataFrame, adt: DataFrame) -> DataFrame:
    """Count readings and alerts by day and the patient's department at the time of the reading.

    ``adt`` is the silver table or the location history. A reading taken before admission or
    after discharge has no department.
    """
    readings = vitals.select(
        *ENCOUNTER_KEY, "event_ts", "vital_date", "operational_alert_flag"
    )
    locations = adt.withColumn(
        "department", when(col("event_type") != DISCHARGE, adt.department)
    )
    alert_patient_id = when(col("operational_alert_flag"), col("patient_id"))
    return (
        asof_join(readings, locations, ENCOUNTER_KEY, EVENT_ORDER, ["department"])
        .groupBy("vital_date", department_label())
        .agg(
            count("*").alias("readings"),
            count_if("operational_alert_flag").alias("alert_readings"),
            count_distinct(alert_patient_id).alias("alert_patients"),
        )
    )
