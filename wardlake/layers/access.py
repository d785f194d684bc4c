"""Access to layer tables, either read from a warehouse or derived from feed tables on demand."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from wardlake.feeds import ADT, COMPLAINTS, FEEDS, TRIAGE, VITALS, Feed
from wardlake.layers import gold
from wardlake.layers.bronze import filter_required_fields
from wardlake.layers.silver import (
    accept,
    cleanse,
    build_location_history,
    sifted_first_arrivals,
)
from wardlake.session import run_concurrently, small_splits
from wardlake.sources.dataset import Dataset
from wardlake.sources.files import Location
from wardlake.sources.scratch import materialize
from wardlake.sources.warehouse import Warehouse


class Layers(Dataset):
    """Derives each table directly from the feeds, letting Spark prune unused columns."""

    def bronze(self, feed: Feed) -> DataFrame:
        return filter_required_fields(self.feed(feed))

    def first_arrivals(self, feed: Feed) -> AbstractContextManager[DataFrame]:
        """Return a context manager for deduplicated bronze rows; write them before it exits."""
        return sifted_first_arrivals(self.bronze(feed), self.feed(feed).count())

    @cached_property
    def _silver_plans(self) -> dict[Feed, DataFrame]:
        return {}

    def silver(self, feed: Feed) -> DataFrame:
        if feed not in self._silver_plans:
            self._silver_plans[feed] = cleanse(feed, self.bronze(feed))
        return self._silver_plans[feed]

    def hold_silver(self, *feeds: Feed) -> None:
        """Materialize silver for the given feeds (default: all) so deduplication runs only once."""

        def materialize_silver(feed: Feed) -> DataFrame:
            with self.first_arrivals(feed) as events:
                return materialize(accept(feed, events))

        feeds = [feed for feed in feeds or FEEDS if self.has(feed.input_table)]
        tasks = [partial(materialize_silver, feed) for feed in feeds]
        with small_splits(self.spark):
            self._silver_plans.update(zip(feeds, run_concurrently(self.spark, tasks)))

    def latest(self, feed: Feed) -> DataFrame:
        """Return the feed's latest silver event for each encounter."""
        return gold.latest_per_encounter(self.silver(feed))

    def history(self) -> DataFrame:
        return build_location_history(self.silver(ADT))

    def current_encounters(self) -> DataFrame:
        """Return the triage columns of the patient snapshot."""
        return gold.current_encounters(self.silver(TRIAGE))

    def located_patients(self) -> DataFrame:
        """Return the triage and location columns of the patient snapshot without reading vitals.

        An encounter's current version is its latest event, so there is no need to build history.
        """
        return gold.with_location(self.current_encounters(), self.latest(ADT))

    def monitored_patients(self) -> DataFrame:
        """Return the patient snapshot without the chief complaint."""
        return gold.with_reading(self.located_patients(), self.latest(VITALS))

    def patient_360(self) -> DataFrame:
        return gold.patient_360(
            self.silver(TRIAGE),
            self.latest(VITALS),
            self.silver(COMPLAINTS),
            self.latest(ADT),
        )

    def command_center(self, as_of: datetime) -> DataFrame:
        return gold.command_center(self.monitored_patients(), as_of)

    def live_alerts(self) -> DataFrame:
        return gold.live_alerts(self.latest(VITALS), self.located_patients())

    def department_hourly(self) -> DataFrame:
        return gold.department_hourly(self.silver(ADT))

    def triage_training(self) -> DataFrame:
        return gold.triage_training(self.silver(TRIAGE))

    def predictions(self) -> DataFrame:
        return self.table("stored_predictions")


class StoredLayers(Layers):
    """Reads each table from a refreshed warehouse, so a report needs only one gold table scan."""

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(Location(self.spark, str(self.data_dir)))

    def bronze(self, feed: Feed) -> DataFrame:
        return self.warehouse.bronze[feed].read()

    def silver(self, feed: Feed) -> DataFrame:
        return self.warehouse.silver[feed].read()

    def hold_silver(self, *feeds: Feed) -> None:
        """No-op: the silver tables are already materialized."""

    def history(self) -> DataFrame:
        return self.warehouse.history.read()

    def patient_360(self) -> DataFrame:
        return self.warehouse.gold["patient_360"].read()

    current_encounters = located_patients = monitored_patients = patient_360

    def command_center(self, as_of: datetime) -> DataFrame:
        """Return the stored KPIs, timestamped with their refresh time; ``as_of`` is ignored."""
        return self.warehouse.gold["hospital_command_center"].read()

    def live_alerts(self) -> DataFrame:
        return self.warehouse.gold["live_alerts"].read()

    def department_hourly(self) -> DataFrame:
        return self.warehouse.gold["department_hourly"].read()

    def triage_training(self) -> DataFrame:
        return self.warehouse.gold["triage_training"].read()

    def predictions(self) -> DataFrame:
        return self.warehouse.predictions.read()


def open_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Return stored layers if ``data_dir`` is a refreshed warehouse, otherwise derived layers."""
    stored = StoredLayers(spark, data_dir)
    return (
        stored
        if stored.warehouse.gold["patient_360"].exists()
        else Layers(spark, data_dir)
    )
