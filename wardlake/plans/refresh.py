"""Incremental refresh: load newly landed files into bronze and silver, then update gold."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wardlake.feeds import ADT, FEEDS, TRIAGE, Feed
from wardlake.layers.bronze import ID_RULES, filter_required_fields
from wardlake.layers.silver import VALUE_RULES, get_rejected_triage
from wardlake.plans.gold import update_gold
from wardlake.session import run_concurrently, side_jobs
from wardlake.sources.fingerprints import require_same_rows
from wardlake.sources.landing import LandingArea, with_lineage
from wardlake.sources.warehouse import Warehouse
from wardlake.streaming.dedup import Lateness, SilverWriter
from wardlake.streaming.ingest import append_bronze
from wardlake.streaming.job import INITIAL_BATCH, StreamJob
from wardlake.streaming.locations import merge_history

log = logging.getLogger(__name__)

# Optional downstream task per feed, depending only on that feed's silver table.
FeedCallbacks = Mapping[Feed, Callable[[], object]]


def load_batch(
    warehouse: Warehouse,
    lateness: Lateness | None,
    feed: Feed,
    records: DataFrame,
    batch: int,
) -> None:
    """Load one feed batch into bronze and silver, plus the quarantine (triage) or history (ADT).

    Source files are parsed once; later steps read the batch's bronze Parquet output.
    """
    bronze_df = append_bronze(feed, warehouse.bronze[feed], records, batch)
    if feed is TRIAGE:
        warehouse.quarantine.append(get_rejected_triage(bronze_df), batch)
    new_events = SilverWriter(feed, warehouse.silver[feed], lateness).append(
        bronze_df, batch
    )
    if feed is ADT:
        merge_history(warehouse.history, new_events, batch)


def backfill(
    warehouse: Warehouse, records: Mapping[Feed, DataFrame], as_of: datetime
) -> None:
    """Backfill a new warehouse directly from archived feed tables, without landing them as JSON.

    Later refreshes continue incrementally, taking the backfilled IDs and event times into account.
    An interrupted backfill can be rerun, but only with the same records.
    """
    if any(table.next_number() > 0 for table in warehouse.bronze.values()):
        raise ValueError("a backfill must come before the warehouse's first refresh")
    for feed, df in records.items():
        if (table := warehouse.bronze[feed]).exists():
            require_same_rows(
                table.read(), filter_required_fields(df), table.location.uri
            )
    load_tasks = [
        partial(load_batch, warehouse, None, feed, with_lineage(df), INITIAL_BATCH)
        for feed, df in records.items()
    ]
    run_concurrently(warehouse.spark, load_tasks)
    update_gold(warehouse, as_of)


@dataclass(frozen=True)
class Refresh:
    """Incrementally loads a warehouse from a landing area, storing all progress in the warehouse.

    Late records stay in bronze and can be quarantined, but never reach silver. Set ``batch_bytes``
    to process a backlog in batches of roughly that size, oldest files first. The lateness cutoff
    advances between batches, so by default all of a feed's new files form a single batch.
    """

    landing: LandingArea
    warehouse: Warehouse
    lateness: Lateness | None = Lateness()
    batch_bytes: int | None = None

    def feed_jobs(self) -> list[StreamJob]:
        """Return one stream per feed, so each runs independently with its own lateness cutoff."""
        return [
            StreamJob(
                self.landing.stream(feed, self.batch_bytes),
                partial(load_batch, self.warehouse, self.lateness, feed),
                self.warehouse.history if feed is ADT else self.warehouse.silver[feed],
            )
            for feed in FEEDS
        ]

    def run(
        self, as_of: datetime, callbacks: FeedCallbacks | None = None
    ) -> Counter[str]:
        """Process the files that have landed since the last refresh, update gold, and stop.

        Returns the number of new rows dropped by each data-quality rule, plus late and duplicate
        counts under keys such as ``vitals_late`` and ``vitals_repeated``. Each of the ``callbacks``
        starts as soon as its feed is in silver, concurrently with the rest of the refresh.
        """
        metrics_by_table = {}
        for feed in FEEDS:
            drop_metrics = {
                f"{feed.name}_{reason}": f"{reason}_rows"
                for reason in ("late", "repeated")
            }
            bronze = self.warehouse.bronze[feed]
            silver = self.warehouse.silver[feed]
            metrics_by_table[bronze] = {rule: rule for rule in ID_RULES[feed]}
            metrics_by_table[silver] = {
                rule: rule for rule in VALUE_RULES[feed]
            } | drop_metrics
        first_new_batch = {table: table.next_number() for table in metrics_by_table}

        def process_feed(feed: Feed, job: StreamJob) -> None:
            job.catch_up()
            if callbacks and feed in callbacks:
                submit(callbacks[feed])

        with side_jobs(self.warehouse.spark) as submit:
            jobs = [
                partial(process_feed, feed, job)
                for feed, job in zip(FEEDS, self.feed_jobs())
            ]
            run_concurrently(self.warehouse.spark, jobs)
            update_gold(self.warehouse, as_of)

        drop_counts: Counter[str] = Counter()
        for table, metrics in metrics_by_table.items():
            for summary in map(
                table.summary, range(first_new_batch[table], table.next_number())
            ):
                drop_counts.update(
                    {name: summary[key] for name, key in metrics.items()}
                )
        log.info(
            "refreshed %s; rows dropped by rule: %s",
            self.warehouse.root.uri,
            dict(drop_counts),
        )
        return drop_counts
