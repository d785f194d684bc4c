"""Table definitions and storage locations for a hospital warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.feeds import FEEDS
from wardlake.sources.files import Location
from wardlake.sources.scratch import resolve_output_folder
from wardlake.sources.tables import AppendTable, DailyTable, SnapshotTable, Table

GOLD_TABLES = (
    "patient_360",
    "hospital_command_center",
    "department_hourly",
    "live_alerts",
    "triage_training",
)


class Warehouse:
    """A catalog of the tables under one root folder. Opening it creates no files or folders."""

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark
        self.bronze = {feed: AppendTable(root / "bronze" / feed.name) for feed in FEEDS}
        self.silver = {feed: AppendTable(root / "silver" / feed.name) for feed in FEEDS}
        self.quarantine = AppendTable(root / "silver/triage_quarantine")
        self.history = DailyTable(root / "silver/patient_location_history")
        self.latest_readings = SnapshotTable(root / "silver/latest_readings")
        self.gold = {name: SnapshotTable(root / "gold" / name) for name in GOLD_TABLES}
        self.complaint_categories = AppendTable(root / "gold/complaint_categories")
        self.policy_chunks = SnapshotTable(root / "gold/policy_chunks")
        self.policy_chunk_log = AppendTable(root / "gold/policy_chunk_changes")
        self.predictions = AppendTable(root / "gold/triage_predictions")
        self.validation_report = SnapshotTable(root / "audit/validation_report")
        self.run_ledger = SnapshotTable(root / "audit/run_ledger")
        self.run_notes = root / "audit/runs"
        self.models = root / "models/triage_acuity"

    def layer_tables(self) -> dict[str, Table]:
        """Return the fifteen tables maintained by a refresh, keyed by asset name."""
        return {
            **{f"bronze_{feed.name}": table for feed, table in self.bronze.items()},
            **{f"silver_{feed.name}": table for feed, table in self.silver.items()},
            "triage_quarantine": self.quarantine,
            "patient_location_history": self.history,
            **self.gold,
        }

    def assets(self) -> dict[str, Table]:
        """Return all tables produced by a complete daily run, keyed by asset name."""
        return self.layer_tables() | {
            "complaint_categories": self.complaint_categories,
            "policy_chunks": self.policy_chunks,
            "triage_predictions": self.predictions,
        }

    def snapshot(self) -> dict[str, DataFrame]:
        """Read the current snapshot of each existing asset."""
        return {
            name: table.read()
            for name, table in self.assets().items()
            if table.exists()
        }

    def superseded(self) -> list[Location]:
        """Return the folders of table versions that newer ones have replaced."""
        tables = [*self.assets().values(), self.latest_readings, self.run_ledger]
        return [folder for table in tables for folder in table.superseded()]


def open_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    """Open the warehouse in ``out_dir`` if given, otherwise a new one in a scratch folder."""
    return Warehouse(resolve_output_folder(spark, out_dir))
