"""Current hospital census reports. Each takes the patient snapshot or the subset it needs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, left, lit, struct

from wardlake.layers.gold import (
    EMERGENCY,
    ICU,
    filter_admitted,
    count_admitted,
    mean_admitted_acuity,
)
from wardlake.operators.totals import with_exclusive_running_total
from wardlake.reports.common import department_label
from wardlake.reports.job_health import with_freshness


def department_census(patients: DataFrame) -> DataFrame:
    """Count admitted patients, and those with an alert, by department."""
    by_department = filter_admitted(patients).groupBy(
        department_label("current_department")
    )
    return by_department.agg(
        count("*").alias("patient_count"),
        count_if("latest_operational_alert_flag").alias("operational_alert_count"),
    )


def busiest_departments(patients: DataFrame) -> DataFrame:
    """Rank departments by admitted patient count, breaking ties by name with nulls last."""
    department = col("current_department")
    counts = (
        filter_admitted(patients).groupBy(department).agg(count("*").alias("patients"))
    )
    # Misspelt names make cardinality unbounded, so rank in buckets rather than in a single task.
    bucket_key = struct(-col("patients"), department.isNull(), left(department, lit(2)))
    ranked = with_exclusive_running_total(
        counts, [], [department], lit(1), "position", bucket_key
    )
    return ranked.withColumn("position", (col("position") + 1).cast("int"))


def emergency_patients(patients: DataFrame) -> DataFrame:
    """Return the emergency department patient count as one row, with 0 if there are none."""
    ed_patients = filter_admitted(patients).filter(
        col("current_department") == EMERGENCY
    )
    return ed_patients.agg(count("*").alias("ed_patients"))


def triage_mix(patients: DataFrame) -> DataFrame:
    """Count patients by latest triage acuity, regardless of admission status."""
    return patients.groupBy("triage_acuity").agg(count("*").alias("patients"))


def acuity_by_department(patients: DataFrame) -> DataFrame:
    """Count admitted patients by department and acuity."""
    groups = filter_admitted(patients).groupBy(
        department_label("current_department"), "triage_acuity"
    )
    return groups.agg(count("*").alias("patients"))


def executive_summary(patients: DataFrame) -> DataFrame:
    """Return total, admitted and ICU patient counts, and mean admitted acuity to two decimals."""
    return patients.agg(
        count("*").alias("patient_360_rows"),
        count_admitted().alias("active_patients"),
        count_admitted(col("current_department").eqNullSafe(ICU)).alias("icu_patients"),
        F.round(mean_admitted_acuity(), 2).alias("avg_active_triage_acuity"),
    )


def latest_snapshot(command_center: DataFrame) -> DataFrame:
    """Return the most recent KPI snapshot row."""
    return command_center.orderBy(desc("snapshot_ts")).limit(1)


def kpi_cards(command_center: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest KPIs formatted for the dashboard, with their data freshness."""
    acuity_col = "avg_triage_acuity_active"
    cards = latest_snapshot(command_center).withColumn(
        acuity_col, F.round(acuity_col, 2)
    )
    return with_freshness(cards, "snapshot_ts", as_of)
