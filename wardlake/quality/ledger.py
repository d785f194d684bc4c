"""Per-run row count reconciliation, from the landing area to the predictions.

Every input row of a table must be counted as late, duplicate, rejected or added. Added rows are
counted from the stored table, so a row lost at any stage makes its ledger entry fail to reconcile.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from wardlake.feeds import (
    ENCOUNTER_KEY,
    FEEDS,
    LONG,
    STRING,
    TRIAGE,
    Feed,
    build_schema,
)
from wardlake.functions.time import EPOCH, to_micros
from wardlake.layers.bronze import ID_RULES
from wardlake.operators.joins import union_all
from wardlake.quality.validation import FAIL, PASS, check_result, single_row_df
from wardlake.session import run_concurrently
from wardlake.sources.tables import SnapshotTable, Table
from wardlake.sources.warehouse import Warehouse
from wardlake.streaming.dedup import NEWEST, Lateness
from wardlake.streaming.job import INITIAL_BATCH

OUTCOMES = ("late", "repeated", "rejected", "added")
LEDGER_SCHEMA = build_schema(
    run_id=STRING,
    asset=STRING,
    offered=LONG,
    **dict.fromkeys(OUTCOMES, LONG),
    status=STRING,
)


@dataclass(frozen=True)
class _TableWrites:
    """IDs of the writes made to a table before a run (``earlier``) and during it (``own``)."""

    table: Table
    earlier: list[int]
    own: list[int]

    def rows(self, write_ids: list[int]) -> DataFrame:
        """Read the table contents produced by only the given writes."""
        return self.table.read_writes(
            write_ids[-1:] if isinstance(self.table, SnapshotTable) else write_ids
        )

    def before(self) -> DataFrame:
        return self.rows(self.earlier)

    def after(self) -> DataFrame:
        return self.rows(self.earlier + self.own)

    def added(self) -> int:
        if isinstance(self.table, SnapshotTable):
            return self.after().count() - self.before().count()
        return self.rows(self.own).count()

    def noted(self, metric: str) -> int:
        return sum(self.table.summary(write_id)[metric] for write_id in self.own)


@dataclass(frozen=True)
class RunLedger:
    """Tracks the warehouse state at the start of each run and reconciles the run's row counts."""

    warehouse: Warehouse

    def open_run(self, manifest: dict[str, Any]) -> None:
        """Register a landed run before its refresh. A resumed run keeps its original metadata."""
        runs = self._runs()
        if manifest["run_id"] not in runs:
            tables = self.warehouse.assets().items()
            start_ids = {
                name: table.next_number() for name, table in tables if table.exists()
            }
            metadata_path = self.warehouse.run_notes / f"{len(runs):08d}.json"
            metadata_path.publish_json({"manifest": manifest, "starts": start_ids})

    def _runs(self) -> dict[str, dict[str, Any]]:
        folder = self.warehouse.run_notes
        runs = (
            (folder / name).read_json()
            for name in folder.children()
            if name[0].isdigit()
        )
        return {run["manifest"]["run_id"]: run for run in runs}

    def account(self, run_id: str) -> DataFrame:
        """Return an entry for each of the run's ten assets. Unknown runs or missing tables fail."""
        runs = self._runs()
        if run_id not in runs:
            return self._as_frame(run_id, {"manifest": None})
        run, *later_runs = list(runs.values())[list(runs).index(run_id) :]
        table_writes = {}
        for name, table in self.warehouse.assets().items():
            start = run["starts"].get(name, INITIAL_BATCH)
            stop = (
                later_runs[0]["starts"].get(name, INITIAL_BATCH)
                if later_runs
                else table.next_number()
            )
            if write_ids := table.numbers():
                run_write_ids = [
                    write_id for write_id in write_ids if start <= write_id < stop
                ]
                table_writes[name] = _TableWrites(
                    table,
                    [write_id for write_id in write_ids if write_id < start],
                    run_write_ids,
                )

        def build_entry(count_fn, *required_assets: str) -> Counter | None:
            if all(name in table_writes for name in required_assets):
                return Counter(
                    count_fn(*map(table_writes.get, required_assets)),
                    added=table_writes[required_assets[0]].added(),
                )
            return None

        tasks = {}
        for feed in FEEDS:
            bronze = f"bronze_{feed.name}"
            silver = f"silver_{feed.name}"
            tasks[bronze] = partial(
                build_entry, partial(_bronze, run["manifest"], feed), bronze
            )
            tasks[silver] = partial(build_entry, _silver, silver, bronze)
        tasks["patient_360"] = partial(
            build_entry, _count_patient_outcomes, "patient_360", f"silver_{TRIAGE.name}"
        )
        tasks["triage_predictions"] = partial(
            build_entry, _count_prediction_outcomes, "triage_predictions", "patient_360"
        )
        entries = run_concurrently(self.warehouse.spark, tasks.values())
        return self._as_frame(run_id, dict(zip(tasks, entries)))

    def _as_frame(self, run_id: str, entries: dict[str, Counter | None]) -> DataFrame:
        def build_row(asset: str, counts: Counter | None) -> tuple:
            input_count, *outcomes = (
                (counts or Counter())[name] for name in ("offered", *OUTCOMES)
            )
            is_reconciled = counts is not None and input_count == sum(outcomes)
            return (
                run_id,
                asset,
                input_count,
                *outcomes,
                PASS if is_reconciled else FAIL,
            )

        rows = [build_row(asset, counts) for asset, counts in entries.items()]
        return self.warehouse.spark.createDataFrame(rows, LEDGER_SCHEMA)

    def record(self, run_id: str) -> DataFrame:
        """Write and return the run's ledger entries, replacing any existing ones for that run."""
        table = self.warehouse.run_ledger
        entries = self.account(run_id)
        matches_run = col("run_id") == run_id
        entries = (
            entries.unionByName(table.read().filter(~matches_run))
            if table.exists()
            else entries
        )
        return table.replace(entries.hint("rebalance")).filter(matches_run)


def _bronze(
    manifest: dict[str, Any], feed: Feed, bronze: _TableWrites
) -> dict[str, int]:
    """Count a bronze table's input and rejected rows.

    If the manifest has ``identified_counts``, reconciliation also detects records corrupted in
    transit.
    """
    input_count, [rule] = manifest["row_counts"][feed.name], ID_RULES[feed]
    identified_counts = manifest.get("identified_counts")
    rejected_count = (
        input_count - identified_counts[feed.name]
        if identified_counts
        else bronze.noted(rule)
    )
    return {"offered": input_count, "rejected": rejected_count}


def _silver(silver: _TableWrites, bronze: _TableWrites) -> dict[str, int]:
    drop_counts = {
        name: silver.noted(f"{name}_rows") for name in ("late", "repeated", "rejected")
    }
    return {"offered": bronze.added(), **drop_counts}


def _count_patient_outcomes(
    patients: _TableWrites, triage: _TableWrites
) -> dict[str, int]:
    incoming_ids = triage.rows(triage.own).select("patient_id").distinct()
    return _count_incoming_and_duplicates(
        incoming_ids, patients.before(), ["patient_id"]
    )


def _count_prediction_outcomes(
    predictions: _TableWrites, patients: _TableWrites
) -> dict[str, int]:
    encounters = patients.after().select(ENCOUNTER_KEY)
    rejected_count = encounters.filter(col("encounter_id").isNull()).count()
    return _count_incoming_and_duplicates(
        encounters, predictions.before(), ENCOUNTER_KEY
    ) | {"rejected": rejected_count}


def _count_incoming_and_duplicates(
    incoming: DataFrame, existing: DataFrame, join_keys: list[str]
) -> dict[str, int]:
    return {
        "offered": incoming.count(),
        "repeated": incoming.join(existing, join_keys, "left_semi").count(),
    }


def flow_checks(
    warehouse: Warehouse,
    as_of: datetime,
    ledger_entries: DataFrame | None,
    lateness: Lateness = Lateness(),
) -> DataFrame:
    """Return validation results for the feed watermarks and, if given, a run's ``ledger_entries``.

    One far-future event advances its feed's watermark past the current time. Every valid record is
    then dropped as late while the ledger still reconciles, so this needs a separate check.
    """
    threshold_micros = to_micros(as_of - EPOCH + lateness.allowed)
    tables = [table for table in warehouse.silver.values() if table.exists()]
    max_event_times = [
        table.summary(table.next_number() - 1)[NEWEST] for table in tables
    ]
    future_watermark_count = sum(
        ts is not None and ts > threshold_micros for ts in max_event_times
    )
    results = [
        check_result(
            "cutoffs_ahead_of_clock",
            single_row_df(warehouse.spark, future_watermark_count),
        )
    ]
    if ledger_entries is not None:
        unreconciled_count = ledger_entries.agg(count_if(col("status") == FAIL))
        results.append(check_result("unbalanced_run_assets", unreconciled_count))
    return union_all(results)
