"""Read-only deployment checks. All checks are evaluated before any failure is raised.

``assets`` maps asset names to DataFrames; an absent key is treated as a missing table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when, zeroifnull

from wardlake.beds.audits import shared_beds
from wardlake.feeds import ACUITY_RANGE, ENCOUNTER_KEY, FEEDS
from wardlake.functions.time import HOUR, elapsed
from wardlake.ml.scoring import unscored_encounters
from wardlake.operators.joins import union_all, union_labelled
from wardlake.operators.merge import any_null
from wardlake.reports.job_health import CLOCK_SKEW_HOURS

PASS, WARN, FAIL = "pass", "warn", "fail"
MAX_SNAPSHOT_AGE_HOURS = 36

ALLOW_EMPTY_ASSETS = ("triage_quarantine", "live_alerts")
NON_EMPTY_ASSETS = (
    *(f"{layer}_{feed.name}" for layer in ("bronze", "silver") for feed in FEEDS),
    "patient_location_history",
    "patient_360",
    "hospital_command_center",
    "department_hourly",
    "triage_training",
    "policy_chunks",
    "triage_predictions",
)

Assets = Mapping[str, DataFrame]


class ValidationFailed(RuntimeError):
    """Raised when one or more checks fail. The message lists every failed check."""


def invalid_acuity(column: str) -> Column:
    """Return a condition matching actual or predicted acuities that are null or out of range."""
    return ~col(column).between(*ACUITY_RANGE).eqNullSafe(True)


def find_prediction_grain_violations(predictions: DataFrame) -> DataFrame:
    """Return the keys that violate the prediction grain of one valid label per encounter."""
    return (
        predictions.groupBy(ENCOUNTER_KEY)
        .agg(
            F.count("*").alias("row_count"),
            count_if(invalid_acuity("predicted_triage_acuity")).alias("invalid_labels"),
        )
        .withColumn("null_key", any_null(ENCOUNTER_KEY))
        .filter("row_count > 1 OR invalid_labels > 0 OR null_key")
    )


def single_row_df(spark: SparkSession, value: int) -> DataFrame:
    return spark.sql(f"VALUES ({value}L)")


def _row_count(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count("*"))


def asset_status(
    spark: SparkSession, assets: Assets, names: Iterable[str]
) -> DataFrame:
    """Return each named asset's ``row_count``. Missing or unexpectedly empty assets fail."""
    counts = {
        name: (
            _row_count(assets[name]) if name in assets else single_row_df(spark, 0)
        ).toDF("row_count")
        for name in names
    }
    allow_empty = col("asset").isin(
        [name for name in ALLOW_EMPTY_ASSETS if name in assets]
    )
    status = when((col("row_count") > 0) | allow_empty, PASS).otherwise(FAIL)
    return union_labelled(counts, "asset").withColumn("status", status)


def _count_empty_assets(spark: SparkSession, assets: Assets) -> DataFrame:
    """Count missing or unexpectedly empty assets, fetching at most one row from each."""
    missing_count = sum(
        name not in assets for name in (*NON_EMPTY_ASSETS, *ALLOW_EMPTY_ASSETS)
    )
    existing_names = [name for name in NON_EMPTY_ASSETS if name in assets]
    empty_flags = [
        assets[name].limit(1).agg(1 - F.count("*")) for name in existing_names
    ]
    counts = union_all(
        df.toDF("assets") for df in [single_row_df(spark, missing_count), *empty_flags]
    )
    return counts.agg(F.sum("assets"))


def _count_rows_where(condition: Column, rows: DataFrame) -> DataFrame:
    return _row_count(rows.filter(condition))


def _count_duplicate_patient_rows(patients: DataFrame) -> DataFrame:
    return patients.agg(F.count("*") - count_distinct("patient_id"))


def _count_prediction_violations(predictions: DataFrame) -> DataFrame:
    return find_prediction_grain_violations(predictions).agg(
        zeroifnull(F.sum("invalid_labels")),
        count_if(col("row_count") > 1),
        zeroifnull(F.sum(when(col("null_key"), col("row_count")))),
    )


def _count_unscored_encounters(
    patients: DataFrame, predictions: DataFrame
) -> DataFrame:
    return _row_count(unscored_encounters(patients, predictions))


def _count_shared_beds(patients: DataFrame) -> DataFrame:
    return _row_count(shared_beds(patients))


def _check_snapshot_freshness(
    as_of: datetime, max_age_hours: float, command_center: DataFrame
) -> DataFrame:
    age_hours = elapsed(F.max("snapshot_ts"), lit(as_of), HOUR)
    is_valid = (F.count("*") == 1) & age_hours.between(-CLOCK_SKEW_HOURS, max_age_hours)
    return command_center.agg(when(is_valid, 0).otherwise(1).cast("long"))


@dataclass(frozen=True)
class Check:
    """A check whose ``count`` function returns one row of violation counts, one column per name."""

    names: list[str]
    reads: list[str]
    count: Callable[..., DataFrame]
    severity: str = FAIL


def deployment_checks(as_of: datetime, max_age_hours: float) -> list[Check]:
    """Build the single-asset and cross-asset deployment checks."""
    patients = "patient_360"
    predictions = "triage_predictions"
    count_invalid_acuity = partial(_count_rows_where, invalid_acuity("triage_acuity"))
    grain_check_names = [
        "invalid_predictions",
        "repeated_prediction_keys",
        "null_prediction_keys",
    ]
    check_freshness = partial(_check_snapshot_freshness, as_of, max_age_hours)
    return [
        Check(["invalid_acuity"], ["silver_triage"], count_invalid_acuity),
        Check(["patient_grain"], [patients], _count_duplicate_patient_rows),
        Check(grain_check_names, [predictions], _count_prediction_violations),
        Check(
            ["uncovered_encounters"],
            [patients, predictions],
            _count_unscored_encounters,
        ),
        Check(["shared_beds"], [patients], _count_shared_beds, WARN),
        Check(["stale_snapshot"], ["hospital_command_center"], check_freshness),
    ]


def check_result(name: str, violations: DataFrame, severity: str = FAIL) -> DataFrame:
    """Convert a single-row violation count into a validation report row."""
    return _check_results(violations.toDF(name), severity)


def _check_results(counts: DataFrame, severity: str) -> DataFrame:
    results = counts.unpivot([], counts.columns, "check_name", "violations")
    return results.withColumn(
        "status", when(col("violations") == 0, PASS).otherwise(severity)
    )


def validate(
    spark: SparkSession,
    assets: Assets,
    as_of: datetime,
    max_age_hours: float = MAX_SNAPSHOT_AGE_HOURS,
) -> DataFrame:
    """Run all deployment checks as one query. A check fails if an input table is missing."""
    results = [check_result("empty_assets", _count_empty_assets(spark, assets))]
    for check in deployment_checks(as_of, max_age_hours):
        if all(asset in assets for asset in check.reads):
            counts = check.count(*(assets[asset] for asset in check.reads))
            results.append(_check_results(counts.toDF(*check.names), check.severity))
        else:
            results += [
                check_result(name, single_row_df(spark, 1)) for name in check.names
            ]
    return union_all(results)


def require_passing(report: DataFrame) -> None:
    """Raise one ``ValidationFailed`` listing the report's failed checks. Warnings do not raise."""
    if failures := report.filter(col("status") == FAIL).collect():
        raise ValidationFailed(
            ", ".join(f"{row.check_name} ({row.violations})" for row in failures)
        )
