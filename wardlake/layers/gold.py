"""Gold layer: the current state of each patient, plus aggregates for dashboards and models.

A patient's latest triage determines the current encounter. Vitals, complaint and location come
from that encounter only, so data from earlier encounters never appears as current. Each join
input is first reduced to one row per encounter, which avoids join skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, nvl

from wardlake.feeds import DISCHARGE, ENCOUNTER_KEY, EVENT_ORDER, TRIAGE, VITALS
from wardlake.functions.time import truncate_to_hour
from wardlake.operators.joins import KeyFilter
from wardlake.operators.ranking import latest_per_key

EMERGENCY, ICU = "Emergency", "ICU"
HOURLY_KEY = ["event_hour", "department", "event_type"]

LABEL = "triage_acuity"
FEATURES = [*(field for field in TRIAGE.payload if field != LABEL), "shock_index"]

_TRIAGE_COLUMNS = [
    "age",
    "sex",
    "arrival_mode",
    "triage_acuity",
    "pain_score",
    "num_prior_visits",
    "shock_index",
]
_VITALS_COLUMNS = [
    "heart_rate",
    "spo2",
    "systolic_bp",
    "diastolic_bp",
    "temperature_c",
    "operational_alert_flag",
]
_LOCATION_ALIASES = {
    "encounter_id": "location_encounter_id",
    "department": "current_department",
    "bed_id": "current_bed_id",
    "event_type": "current_adt_event",
    "event_ts": "location_event_ts",
}


def latest_per_encounter(events: DataFrame) -> DataFrame:
    """Return the latest event for each encounter."""
    return latest_per_key(events, ENCOUNTER_KEY, EVENT_ORDER)


def upsert_latest(
    existing: DataFrame | None, new_events: DataFrame, max_events: int
) -> DataFrame:
    """Upsert events into a ``latest_per_encounter`` result without re-ranking unaffected rows."""
    if existing is None:
        return latest_per_encounter(new_events)
    key_filter = KeyFilter(new_events, ENCOUNTER_KEY, max_events)
    upserted = latest_per_encounter(
        new_events.unionByName(key_filter.possible(existing))
    )
    return upserted.unionByName(key_filter.others(existing))


def current_encounters(triage: DataFrame) -> DataFrame:
    """Return the encounter key and triage columns of each patient's latest accepted triage."""
    latest = latest_per_key(triage, ["patient_id"], EVENT_ORDER)
    return latest.select(
        *ENCOUNTER_KEY, col("event_ts").alias("triage_ts"), *_TRIAGE_COLUMNS
    )


def _join_encounter_details(
    patients: DataFrame, details: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    detail_columns = [col(column).alias(alias) for column, alias in aliases.items()]
    return patients.join(
        details.select(*ENCOUNTER_KEY, *detail_columns), ENCOUNTER_KEY, "left"
    )


def with_reading(patients: DataFrame, latest_readings: DataFrame) -> DataFrame:
    """Add the current encounter's latest vitals."""
    aliases = {"event_ts": "latest_vital_ts"} | {
        c: f"latest_{c}" for c in _VITALS_COLUMNS
    }
    return _join_encounter_details(patients, latest_readings, aliases)


def with_complaint(patients: DataFrame, latest_complaints: DataFrame) -> DataFrame:
    """Add the current encounter's latest complaint."""
    return _join_encounter_details(
        patients, latest_complaints, {"chief_complaint_clean": "chief_complaint_clean"}
    )


def with_location(patients: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the current encounter's location and admission status."""
    latest_event_type = nvl("current_adt_event", lit(DISCHARGE))
    joined = _join_encounter_details(patients, locations, _LOCATION_ALIASES)
    return joined.withColumn("is_currently_admitted", latest_event_type != DISCHARGE)


def patient_360(
    triage: DataFrame,
    latest_readings: DataFrame,
    complaints: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Build the full patient snapshot.

    ``latest_readings`` and ``locations`` must have one row per encounter.
    """
    return (
        current_encounters(triage)
        .transform(with_reading, latest_readings)
        .transform(with_complaint, latest_per_encounter(complaints))
        .transform(with_location, locations)
    )


def filter_admitted(patients: DataFrame) -> DataFrame:
    """Keep patients who are currently admitted."""
    return patients.filter("is_currently_admitted")


def count_admitted(condition: Column | bool = True) -> Column:
    """Count admitted patients matching ``condition``.

    The result is null if there are no rows or the combined predicate is null for every row.
    """
    return F.sum((col("is_currently_admitted") & condition).cast("long"))


def mean_admitted_acuity() -> Column:
    """Return the mean acuity of admitted patients, or null if there are none."""
    return expr("avg(triage_acuity) FILTER (WHERE is_currently_admitted)")


def command_center(patients: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate hospital KPIs into a single row with ``as_of`` as the snapshot timestamp."""
    metric_conditions = {
        "active_patients": True,
        "ed_patients": col("current_department") == EMERGENCY,
        "icu_patients": col("current_department") == ICU,
        "operational_alert_patients": col("latest_operational_alert_flag"),
    }
    return patients.agg(
        *(
            count_admitted(condition).alias(name)
            for name, condition in metric_conditions.items()
        ),
        mean_admitted_acuity().alias("avg_triage_acuity_active"),
        lit(as_of).alias("snapshot_ts"),
    )


def department_hourly(adt: DataFrame) -> DataFrame:
    """Count events and distinct patients by hour, department and event type."""
    grouped = adt.groupBy(
        truncate_to_hour("event_ts").alias("event_hour"), "department", "event_type"
    )
    return grouped.agg(
        count("*").alias("event_count"),
        count_distinct("patient_id").alias("patient_count"),
    )


def live_alerts(latest_readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the latest reading of each admitted patient's current encounter, if it is flagged.

    The input is the latest readings rather than all flagged readings, so that a later normal
    reading clears an alert.
    """
    return (
        latest_readings.filter("operational_alert_flag")
        .join(filter_admitted(patients), ENCOUNTER_KEY, "left_semi")
        .select(
            *ENCOUNTER_KEY,
            "event_ts",
            *VITALS.payload,
            "operational_alert_flag",
            "source",
        )
    )


def triage_training(triage: DataFrame) -> DataFrame:
    """Select the model features and label for every accepted triage, including past encounters."""
    return triage.select(*ENCOUNTER_KEY, *FEATURES, LABEL, "source")
