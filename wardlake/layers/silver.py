"""Silver layer: one valid, enriched row per event, plus the quarantine and location history.

Deduplication runs before validation, so the first record for an event is final: if it is
invalid, a later corrected record with the same event ID does not replace it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, trim, try_subtract, when

from wardlake.feeds import (
    ACUITY_RANGE,
    ADT,
    ADT_EVENT_TYPES,
    AGE_RANGE,
    ARRIVAL_ORDER,
    COMPLAINTS,
    DISCHARGE,
    ENCOUNTER_KEY,
    EVENT_ORDER,
    REQUIRED_FIELDS,
    TRIAGE,
    VITALS,
    Feed,
)
from wardlake.functions.text import lower_case
from wardlake.functions.time import utc_date, utc_hour
from wardlake.operators.expectations import Rules, first_failed_rule, filter_valid_rows
from wardlake.operators.history import build_versions
from wardlake.operators.ranking import first_per_key
from wardlake.operators.repeats import MAX_SHUFFLED_RECORDS, repeats_among

_ACUITY_IN_RANGE = "triage_acuity BETWEEN {} AND {}".format(*ACUITY_RANGE)
_AGE_IN_RANGE = "age BETWEEN {} AND {}".format(*AGE_RANGE)

# Validation rules that a deduplicated event must pass to enter silver, keyed by rule name.
VALUE_RULES: dict[Feed, Rules] = {
    TRIAGE: {"valid_acuity": _ACUITY_IN_RANGE, "age_in_demo_range": _AGE_IN_RANGE},
    VITALS: {"vital_ids": "event_id IS NOT NULL AND patient_id IS NOT NULL"},
    ADT: {"valid_adt_event": f"event_type IN {ADT_EVENT_TYPES}"},
    COMPLAINTS: {"complaint_present": "trim(chief_complaint_raw) <> ''"},
}

# Order matters: the first rule that a triage record fails is its rejection reason.
REJECTION_REASONS: Rules = {
    **{f"missing_{field}": f"{field} IS NOT NULL" for field in REQUIRED_FIELDS},
    "missing_triage_acuity": "triage_acuity IS NOT NULL",
    "invalid_triage_acuity": _ACUITY_IN_RANGE,
    "missing_age": "age IS NOT NULL",
    "invalid_age": _AGE_IN_RANGE,
}

# Operational alert thresholds, not medical guidance. A reading is flagged if any condition holds.
ALERT_CONDITIONS = (
    "spo2 < 90",
    "heart_rate > 130",
    "heart_rate < 45",
    "systolic_bp < 85",
    "temperature_c > 39.5",
    "fall_detected",
)

LOCATION_FIELDS = [field for field in ADT.fields if field != "operation"]


def _triage_columns() -> dict[str, Column]:
    systolic = col("systolic_bp")
    return {
        "shock_index": col("heart_rate") / when(systolic > 0, systolic),
        "pulse_pressure": try_subtract(systolic, "diastolic_bp"),
        "arrival_date": utc_date("event_ts"),
        "arrival_hour_event": utc_hour("event_ts"),
        "data_quality_status": lit("accepted"),
    }


def _vitals_columns() -> dict[str, Column]:
    # If no condition holds but a measurement is missing, the flag is null (unknown), not false.
    return {
        "operational_alert_flag": expr(" OR ".join(ALERT_CONDITIONS)),
        "vital_date": utc_date("event_ts"),
    }


def _adt_columns() -> dict[str, Column]:
    return {"event_date": utc_date("event_ts")}


def _complaint_columns() -> dict[str, Column]:
    return {"chief_complaint_clean": lower_case(trim("chief_complaint_raw"))}


_DERIVED_COLUMNS: dict[Feed, Callable[[], dict[str, Column]]] = {
    TRIAGE: _triage_columns,
    VITALS: _vitals_columns,
    ADT: _adt_columns,
    COMPLAINTS: _complaint_columns,
}


def first_arrivals(
    bronze: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate by event ID, keeping the first record to arrive."""
    return first_per_key(bronze, ["event_id"], order)


@contextmanager
def sifted_first_arrivals(bronze: DataFrame, max_records: int) -> Iterator[DataFrame]:
    """Yield the same rows as ``first_arrivals``; write them before the context exits.

    For large feeds, only records with a potentially duplicated ID are shuffled and sorted.
    """
    if max_records <= MAX_SHUFFLED_RECORDS:
        yield first_arrivals(bronze)
        return
    with repeats_among(bronze.select("event_id")) as dup_filter:
        yield dup_filter.unique(bronze).unionByName(
            first_arrivals(dup_filter.suspects(bronze))
        )


def accept(
    feed: Feed, events: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return valid events with ``extra_columns``, the feed's fields and its derived columns."""
    valid_events = filter_valid_rows(events, VALUE_RULES[feed]).select(
        *extra_columns, *feed.fields
    )
    return valid_events.withColumns(_DERIVED_COLUMNS[feed]())


def cleanse(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Deduplicate, validate and enrich a feed's full bronze table to produce its silver rows."""
    return accept(feed, first_arrivals(bronze))


def get_rejected_triage(records: DataFrame) -> DataFrame:
    """Return invalid triage records, including duplicates, each with a ``rejection_reason``."""
    with_reason = records.withColumn(
        "rejection_reason", first_failed_rule(REJECTION_REASONS)
    )
    return with_reason.filter(col("rejection_reason").isNotNull())


def build_location_history(adt: DataFrame) -> DataFrame:
    """Build each encounter's SCD Type 2 location history, with one version per silver event."""
    return build_versions(adt.select(LOCATION_FIELDS), ENCOUNTER_KEY, EVENT_ORDER)


def stays(history: DataFrame) -> DataFrame:
    """Return the history versions during which the patient was admitted."""
    return history.filter(col("event_type") != DISCHARGE)
