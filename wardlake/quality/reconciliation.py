"""Reconciliation of table contents against the counts declared in source manifests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    substr,
    when,
)

from wardlake.feeds import COMPLAINTS, FEEDS, TRIAGE
from wardlake.operators.expectations import Rules, first_failed_rule
from wardlake.operators.joins import union_labelled
from wardlake.quality.validation import FAIL, PASS
from wardlake.sources.landing import source_run_id

# Maps each asset to the manifest field holding its expected row count for a run.
_DECLARED_ROWS = {
    **{
        f"{layer}_{feed.name}": f"row_counts.{feed.name}"
        for layer in ("bronze", "silver")
        for feed in FEEDS
    },
    "patient_360": "num_patients",
    "triage_predictions": "num_patients",
}

# Rules each run must satisfy, in evaluation order, keyed by the verdict reported on failure.
_MANIFEST_RULES: Rules = {
    "missing_manifest": "has_manifest",
    "unknown_run": "is_logged",
    "patient_mismatch": "num_patients = expected_patients",
    "missing_counts": "row_counts IS NOT NULL",
    "invalid_count": " AND ".join(
        f"row_counts.{feed.name} >= num_patients" for feed in FEEDS
    ),
    "not_one_per_patient": " AND ".join(
        f"row_counts.{feed.name} = num_patients" for feed in (TRIAGE, COMPLAINTS)
    ),
}


def check_manifests(manifests: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Check that each run has a valid manifest matching the job log and return its ``verdict``."""
    logged_runs = job_runs.select(
        "run_id", "expected_patients", lit(True).alias("is_logged")
    )
    verdict = coalesce(first_failed_rule(_MANIFEST_RULES), lit("ok"))
    return (
        manifests.withColumn("has_manifest", lit(True))
        .join(logged_runs.distinct(), "run_id", "full")
        .filter(col("has_manifest") | col("expected_patients").isNotNull())
        .select("run_id", "expected_patients", "num_patients", verdict.alias("verdict"))
    )


def _explode_candidate_run_ids(patients: DataFrame) -> DataFrame:
    """Emit one row per candidate ``run_id`` in a patient ID of the form ``P<run id>-...``.

    Run IDs may contain hyphens, so the prefix before each hyphen is a candidate. This turns a
    prefix match between every patient and every run into an equi-join.
    """
    parts = col("_parts")
    return (
        patients.withColumn("_parts", split(substr("patient_id", lit(2)), "-"))
        .filter(col("patient_id").startswith("P") & col("patient_id").contains("-"))
        .withColumn("_length", explode(sequence(lit(1), size(parts) - 1)))
        .withColumn("run_id", array_join(F.slice(parts, 1, col("_length")), "-"))
    )


def _explode_expected_counts(count_fields: Mapping[str, str]) -> Column:
    """Explode each asset's manifest count field into an (``asset``, ``expected_rows``) row."""
    expected_counts = [
        struct(
            lit(asset).alias("asset"), col(field).cast("long").alias("expected_rows")
        )
        for asset, field in count_fields.items()
    ]
    return inline(array(*expected_counts))


def _union_assets(
    manifests: DataFrame, assets: Mapping[str, DataFrame], names: list[str], column: str
) -> DataFrame:
    """Union one string column across assets, labelled by ``asset``. Missing assets add no rows."""
    empty_df = manifests.select(col("run_id").alias(column)).limit(0)
    projections = {name: assets.get(name, empty_df).select(column) for name in names}
    return union_labelled(projections, "asset")


def reconcile_runs(manifests: DataFrame, assets: Mapping[str, DataFrame]) -> DataFrame:
    """Compare expected and observed row and patient counts for each run and asset.

    Rows are attributed to the run that registered the patient. An asset missing from ``assets``
    fails for every run. Rows are pre-aggregated by patient, so a heavily skewed patient ID is
    matched to its runs only once.
    """
    patient_ids = _union_assets(manifests, assets, list(_DECLARED_ROWS), "patient_id")
    observed_counts = (
        _explode_candidate_run_ids(patient_ids.groupBy("asset", "patient_id").count())
        .groupBy("run_id", "asset")
        .agg(
            F.sum("count").alias("observed_rows"), count("*").alias("observed_patients")
        )
    )
    expected_counts = manifests.select(
        "run_id",
        _explode_expected_counts(_DECLARED_ROWS),
        col("num_patients").cast("long").alias("expected_patients"),
    )
    is_reconciled = (
        col("asset").isin(list(assets))
        & (col("observed_rows") == col("expected_rows"))
        & (col("observed_patients") == col("expected_patients"))
    )
    return (
        expected_counts.join(observed_counts, ["run_id", "asset"], "left")
        .fillna(0, ["observed_rows", "observed_patients"])
        .select(
            "run_id",
            "asset",
            "expected_rows",
            "observed_rows",
            "expected_patients",
            "observed_patients",
            when(is_reconciled, PASS).otherwise(FAIL).alias("status"),
        )
    )


def reconcile_landing(
    manifests: DataFrame, assets: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each landed run's ``identified_counts`` with its bronze row counts.

    Rows are attributed by source file, so this also works for dirty feeds and returning patients.
    """
    count_fields = {
        f"bronze_{feed.name}": f"identified_counts.{feed.name}" for feed in FEEDS
    }
    observed_counts = (
        _union_assets(manifests, assets, list(count_fields), "_source_file")
        .groupBy("asset", "_source_file")
        .count()
        .groupBy(source_run_id().alias("run_id"), "asset")
        .agg(F.sum("count").alias("observed_rows"))
    )
    is_reconciled = col("asset").isin(list(assets)) & (
        col("observed_rows") == col("expected_rows")
    )
    return (
        manifests.select("run_id", _explode_expected_counts(count_fields))
        .join(observed_counts, ["run_id", "asset"], "left")
        .fillna(0, ["observed_rows"])
        .withColumn("status", when(is_reconciled, PASS).otherwise(FAIL))
    )
