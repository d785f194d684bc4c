"""Test that each data quality check passes on valid data and detects the violation it targets."""

import pytest

from tests.building import at, make_df, values
from wardlake.quality import acceptance, validation
from wardlake.quality.reconciliation import reconcile_runs
from wardlake.sources.dataset import MANIFEST_SCHEMA

VALID_ROW = {
    "patient_id": "P7-r2-1",
    "encounter_id": "E1",
    "triage_acuity": 3,
    "predicted_triage_acuity": 3,
    "is_currently_admitted": True,
    "current_department": "ICU",
    "current_bed_id": "ICU-001",
    "snapshot_ts": at(0),
}
SCHEMA = """patient_id string, encounter_id string, triage_acuity int, predicted_triage_acuity int,
    is_currently_admitted boolean, current_department string, current_bed_id string,
    snapshot_ts timestamp"""


@pytest.fixture
def table(spark):
    """Return a DataFrame factory with all assets' columns; each row is VALID_ROW plus overrides."""
    return lambda *overrides: make_df(
        spark, SCHEMA, [VALID_ROW | row for row in overrides]
    )


@pytest.fixture
def assets(table):
    names = (*validation.NON_EMPTY_ASSETS, *validation.ALLOW_EMPTY_ASSETS)
    return dict.fromkeys(names, table({})) | {"live_alerts": table()}


def get_non_passing_checks(spark, assets, as_of=at(0)):
    report_df = validation.validate(spark, assets, as_of)
    return {
        name: (count, status)
        for name, count, status in values(report_df)
        if status != "pass"
    }


@pytest.mark.parametrize(
    "age, stale", [(-1.01, True), (-1, False), (36, False), (36.01, True)]
)
def test_valid_assets_pass_while_snapshot_is_fresh(spark, assets, age, stale):
    assert get_non_passing_checks(spark, assets, at(age)) == (
        {"stale_snapshot": (1, "fail")} if stale else {}
    )


def test_all_violations_are_reported_together(spark, assets, table):
    invalid_assets = assets | {
        "bronze_adt": table(),
        "silver_triage": table({"triage_acuity": None}, {"triage_acuity": 6}),
        "patient_360": table({}, {}, {"patient_id": "P2"}),
        "triage_predictions": table(
            {}, {"predicted_triage_acuity": 0}, {"encounter_id": None}
        ),
        "hospital_command_center": table({}, {}),
    }
    assert get_non_passing_checks(spark, invalid_assets) == {
        "empty_assets": (1, "fail"),
        "invalid_acuity": (2, "fail"),
        "patient_grain": (1, "fail"),
        "invalid_predictions": (1, "fail"),
        "repeated_prediction_keys": (1, "fail"),
        "null_prediction_keys": (1, "fail"),
        "uncovered_encounters": (1, "fail"),
        "shared_beds": (1, "warn"),
        "stale_snapshot": (1, "fail"),
    }


def test_missing_table_fails_its_checks_without_aborting_others(spark, assets):
    del assets["silver_triage"]
    report_df = validation.validate(spark, assets, at(0))
    with pytest.raises(
        validation.ValidationFailed, match=r"^empty_assets \(1\), invalid_acuity"
    ):
        validation.require_passing(report_df)


def test_warning_does_not_fail_validation(spark):
    violations_df = make_df(spark, "beds long", [(2,)])
    validation.require_passing(
        validation.check_result("shared", violations_df, validation.WARN)
    )


def test_reconciliation_fails_only_missing_or_mismatched_assets(spark, assets, table):
    counts = dict.fromkeys(MANIFEST_SCHEMA["row_counts"].dataType.names, 1)
    manifests = [
        {"run_id": run, "num_patients": 1, "row_counts": counts}
        for run in ("7", "7-r2")
    ]
    del assets["silver_adt"]
    assets["bronze_vitals"] = table({}, {"patient_id": "P7-1"}, {"patient_id": "P77-1"})

    report_df = reconcile_runs(make_df(spark, MANIFEST_SCHEMA, manifests), assets)
    assert values(
        report_df.filter("status = 'fail'"), "run_id", "asset", "observed_rows"
    ) == [
        ("7", "bronze_vitals", 2),
        ("7", "silver_adt", 0),
        ("7-r2", "silver_adt", 0),
    ]


def test_detects_vitals_from_another_encounter(spark):
    schema = """patient_id string, encounter_id string, {} timestamp,
        is_currently_admitted boolean, current_department string"""
    patients = [("P1", "E2", at(0)), ("P2", "E1", at(0)), ("P3", "E1", None)]
    vitals = [("P1", "E1", at(0)), ("P2", "E1", at(0))]
    stats_df = acceptance.snapshot_stats(
        make_df(spark, schema.format("latest_vital_ts"), patients),
        make_df(spark, schema.format("event_ts"), vitals),
    )
    assert values(stats_df, "inconsistent_current_vitals") == [1]
