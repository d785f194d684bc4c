"""The daily pipeline, from delivered feeds to a validated warehouse."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from wardlake.feeds import COMPLAINTS, TRIAGE
from wardlake.ml.registry import ModelRegistry
from wardlake.ml.release import BaselineGateError, train_and_release
from wardlake.ml.scoring import score_current_encounters
from wardlake.ml.splits import InsufficientDataError
from wardlake.operators.joins import union_all
from wardlake.plans.refresh import FeedCallbacks, Refresh
from wardlake.plans.views import ViewLayout, publish_catalog
from wardlake.quality.ledger import RunLedger, flow_checks
from wardlake.quality.reconciliation import reconcile_landing
from wardlake.quality.validation import FAIL, PASS, check_result, validate
from wardlake.session import run_concurrently
from wardlake.sources.dataset import Dataset
from wardlake.sources.landing import LandingArea
from wardlake.sources.warehouse import Warehouse
from wardlake.text.chunks import load_policies
from wardlake.text.complaints import update_categories

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """One run of the daily pipeline. Tasks are idempotent, so rerun to resume after a failure.

    Tasks share state only through stored files, so a scheduler can also call them individually.
    ``delivered`` filters the input tables to this run's records if they also contain other days.
    """

    inputs: Dataset
    landing: LandingArea
    warehouse: Warehouse
    views: ViewLayout
    as_of: datetime
    delivered: Column | str = "TRUE"

    @property
    def run_id(self) -> str:
        """The UTC date of ``as_of``, since there is one run per day."""
        return self.as_of.astimezone(UTC).strftime("%Y%m%d")

    def run(self) -> DataFrame:
        """Run all tasks in dependency order and return the validation report."""
        self.land()
        callbacks = {
            TRIAGE: self.train_and_score,
            COMPLAINTS: self.categorize_complaints,
        }
        run_concurrently(
            self.warehouse.spark,
            [partial(self.refresh, callbacks), self.update_policy_chunks],
        )
        self.publish_views()
        return self.validate()

    def land(self) -> None:
        """Publish the delivered feeds as this run's JSON files and manifest."""
        feeds = {
            feed: df.filter(self.delivered) for feed, df in self.inputs.feeds().items()
        }
        self.landing.ensure_published(feeds, self.run_id)
        RunLedger(self.warehouse).open_run(self.landing.manifest(self.run_id))

    def refresh(self, callbacks: FeedCallbacks | None = None) -> None:
        """Load new files into bronze, silver and the history table, then update gold."""
        Refresh(self.landing, self.warehouse).run(self.as_of, callbacks)

    def categorize_complaints(self) -> None:
        """Categorize new complaint texts."""
        complaints_df = self.warehouse.silver[COMPLAINTS].read()
        lexicon_df = self.inputs.table("complaint_lexicon")
        update_categories(
            self.warehouse.complaint_categories, complaints_df, lexicon_df
        )

    def update_policy_chunks(self) -> None:
        """Upsert the chunks of newly published policies."""
        policies_df = self.inputs.table("policy_documents")
        load_policies(
            self.warehouse.policy_chunks, self.warehouse.policy_chunk_log, policies_df
        )

    def train_and_score(self) -> None:
        """Train once per run and score with the champion model. Without one, validation fails."""
        registry = ModelRegistry(self.warehouse.models)
        triage_df = self.warehouse.silver[TRIAGE].read()
        released_run_ids = {
            entry.get("run_id") for entry in registry.entries() if entry["version"]
        }
        if self.run_id not in released_run_ids:
            try:
                train_and_release(registry, triage_df, run_id=self.run_id)
            except (InsufficientDataError, BaselineGateError) as error:
                log.error("run %s released no model: %s", self.run_id, error)
        if registry.champion_version() is not None:
            score_current_encounters(registry, triage_df, self.warehouse.predictions)

    def publish_views(self) -> None:
        """Register the tables in the SQL catalog. Must run after the tasks that create them."""
        publish_catalog(self.warehouse, self.views)

    def validate(self) -> DataFrame:
        """Validate the warehouse and reconcile the run's row counts; store and log the findings."""
        assets = self.warehouse.snapshot()
        reconciliation_df = reconcile_landing(self.landing.manifests(), assets)
        unreconciled_count_df = reconciliation_df.agg(count_if(col("status") == FAIL))
        ledger_df = RunLedger(self.warehouse).record(self.run_id)
        checks = [
            validate(self.warehouse.spark, assets, self.as_of),
            flow_checks(self.warehouse, self.as_of, ledger_df),
            check_result("unreconciled_feeds", unreconciled_count_df),
        ]
        report_df = self.warehouse.validation_report.replace(union_all(checks))
        for results_df in (report_df, ledger_df):
            for finding in results_df.filter(col("status") != PASS).collect():
                log.warning("run %s: %s", self.run_id, finding.asDict())
        return report_df
