"""Data quality reports for a warehouse or a directory of input tables. None raises on bad data."""

from __future__ import annotations

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession

from wardlake.feeds import ADT, FEEDS, TRIAGE, VITALS
from wardlake.layers import gold
from wardlake.layers.access import Layers, StoredLayers, open_layers
from wardlake.layers.silver import get_rejected_triage
from wardlake.operators.joins import combine_aggregates
from wardlake.quality import acceptance, accounting, reconciliation, validation
from wardlake.quality.validation import Assets
from wardlake.sources.dataset import DEFAULT_CLOCK, Dataset
from wardlake.sources.landing import archive_manifests
from wardlake.sources.scratch import materialize, resolve_output_folder
from wardlake.text.chunks import split_into_chunks, policy_chunks


def _load_assets(
    layers: Layers, as_of: datetime = DEFAULT_CLOCK
) -> dict[str, DataFrame]:
    """Load a warehouse's stored assets, or lazily derive assets from the available input tables.

    The derived patient snapshot has all its rows but only the triage columns.
    """
    if isinstance(layers, StoredLayers):
        return layers.warehouse.snapshot()
    assets = {}
    feeds = [feed for feed in FEEDS if layers.has(feed.input_table)]
    for feed in feeds:
        assets[f"bronze_{feed.name}"] = layers.bronze(feed)
        assets[f"silver_{feed.name}"] = layers.silver(feed)
    if TRIAGE in feeds:
        assets["triage_quarantine"] = get_rejected_triage(assets["bronze_triage"])
        assets["triage_training"] = layers.triage_training()
    if ADT in feeds:
        assets["patient_location_history"] = layers.history()
        assets["department_hourly"] = layers.department_hourly()
    if len(feeds) == len(FEEDS):
        assets["patient_360"] = layers.current_encounters()
        assets["hospital_command_center"] = layers.command_center(as_of)
        assets["live_alerts"] = layers.live_alerts()
    if layers.has("policy_documents"):
        chunks = policy_chunks(layers.table("policy_documents"))
        assets["policy_chunks"] = chunks.select("chunk_id").distinct()
    if layers.has("stored_predictions"):
        assets["triage_predictions"] = layers.predictions()
    return assets


def _simplify_assets_for_validation(
    layers: Layers, assets: Assets, as_of: datetime
) -> dict[str, DataFrame]:
    """Return cheaper substitutes for derived assets that give the same validation results.

    Tables that are only checked for emptiness need not be built: they are empty exactly when their
    source is. Only the command center's timestamp is read, and it does not depend on vitals.
    """
    substitutes = {}
    if "silver_adt" in assets:
        substitutes |= dict.fromkeys(
            ["patient_location_history", "department_hourly"], assets["silver_adt"]
        )
    if "policy_chunks" in assets:
        substitutes["policy_chunks"] = split_into_chunks(
            layers.table("policy_documents"), "document_id", "body"
        )
    if "patient_360" in assets:
        patients = materialize(layers.located_patients())
        patients_without_vitals = gold.with_reading(
            patients, layers.silver(VITALS).limit(0)
        )
        substitutes["patient_360"] = patients
        substitutes["hospital_command_center"] = gold.command_center(
            patients_without_vitals, as_of
        )
    return substitutes


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows checked and dropped by each named data quality rule."""
    return accounting.expectation_metrics(Dataset(spark, data_dir).feeds())


def triage_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triage rejections by landing date and reason, including those dropped before bronze."""
    return accounting.rejection_reasons(Dataset(spark, data_dir).feed(TRIAGE))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-ID, late, duplicate and emitted records by feed and landing date."""
    return accounting.late_event_report(Dataset(spark, data_dir).feeds())


def asset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each required asset and flag missing or unexpectedly empty assets."""
    layers = open_layers(spark, data_dir)
    layers.hold_silver()
    assets = _load_assets(layers)
    names = (*validation.NON_EMPTY_ASSETS, *validation.ALLOW_EMPTY_ASSETS)
    return validation.asset_status(spark, assets, names)


def validate_deployment(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Report violations for each deployment check. Use ``require_passing`` to raise on failure."""
    layers = open_layers(spark, data_dir)
    layers.hold_silver()
    assets = _load_assets(layers, as_of)
    if not isinstance(layers, StoredLayers):
        assets |= _simplify_assets_for_validation(layers, assets, as_of)
    return validation.validate(spark, assets, as_of)


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's row and patient counts in every layer against its manifest."""
    layers = open_layers(spark, data_dir)
    return reconciliation.reconcile_runs(
        layers.table("run_manifests"), _load_assets(layers)
    )


def check_manifests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that each run has a valid manifest that matches the scheduler's log."""
    dataset = Dataset(spark, data_dir)
    archive_dir = resolve_output_folder(spark, out_dir).unique_child("manifests")
    manifests = archive_manifests(dataset.table("run_manifests"), archive_dir)
    return reconciliation.check_manifests(manifests, dataset.table("job_runs"))


def check_prediction_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that violate the prediction grain of one valid label per encounter."""
    return validation.find_prediction_grain_violations(
        open_layers(spark, data_dir).predictions()
    )


def acceptance_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return one row of acceptance metrics: grain, invalid labels and the day's new patients."""
    layers = open_layers(spark, data_dir)
    midnight = datetime.combine(as_of.astimezone(UTC).date(), time(), UTC)
    return combine_aggregates(
        acceptance.snapshot_stats(layers.monitored_patients(), layers.silver(VITALS)),
        acceptance.prediction_stats(layers.predictions()),
        acceptance.training_stats(layers.triage_training()),
        acceptance.patient_growth_stats(
            layers.bronze(TRIAGE), layers.table("run_manifests"), midnight
        ),
    )
