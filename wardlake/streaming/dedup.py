"""Deduplication and late-data handling across micro-batches.

Spark's ``dropDuplicates`` keeps an arbitrary duplicate within a batch, sends all duplicates of an
id to one task, and uses a millisecond-precision watermark that lags by one batch. Silver needs
the first arrival and an exact cutoff, so state is stored in the tables themselves: previously
seen ids are a Parquet column, and the maximum event time is stored with each batch.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from wardlake.feeds import ARRIVAL_ORDER, Feed
from wardlake.functions.time import DAY, SECOND, to_micros
from wardlake.layers.bronze import filter_required_fields
from wardlake.layers.silver import VALUE_RULES, accept, first_arrivals
from wardlake.operators.expectations import (
    RuleFailureCounter,
    combine_rules,
    violates_any_rule,
)
from wardlake.operators.joins import prefilter
from wardlake.operators.repeats import MAX_SHUFFLED_RECORDS, repeats_among
from wardlake.sources.tables import AppendTable, Summary
from wardlake.streaming.job import StreamJob

log = logging.getLogger(__name__)

NEWEST = "newest_event_micros"
_EARLIEST = "earliest_punctual_micros"


@dataclass(frozen=True)
class Lateness:
    """Allowed lateness, relative to the maximum event time of earlier batches.

    With ``forget_ids``, an id expires once its event time lags by twice the allowed lateness.
    This keeps the deduplication state bounded, but an id that is resent with a much later
    timestamp is accepted again.
    """

    allowed: timedelta = DAY
    forget_ids: bool = False


@dataclass(frozen=True)
class NewEvents:
    """Events appended to a silver table, with bounds on their row count and event time."""

    rows: DataFrame
    max_rows: int
    not_before: Column


def read_new_events(table: AppendTable, start: int, stop: int) -> NewEvents:
    """Read a silver table's events for batches ``start`` (inclusive) to ``stop`` (exclusive)."""
    batch_ids = [batch_id for batch_id in table.numbers() if start <= batch_id < stop]
    summaries = [table.summary(batch_id) for batch_id in batch_ids]
    min_times = [
        summary[_EARLIEST] for summary in summaries if summary[_EARLIEST] is not None
    ]
    return NewEvents(
        table.read_writes(batch_ids),
        sum(summary["checked_rows"] for summary in summaries),
        timestamp_micros(lit(min(min_times, default=0))),
    )


@dataclass(frozen=True)
class SilverWriter:
    """Appends a feed's batches to its silver table, dropping late records if ``lateness`` is set.

    If ``place`` is set, its columns determine the first arrival instead of the delivery metadata,
    and are stored with the event.
    """

    feed: Feed
    table: AppendTable
    lateness: Lateness | None = None
    place: Sequence[str] = ()

    @property
    def rejected(self) -> AppendTable:
        """The table of on-time records that failed validation. Their ids also count as seen."""
        return AppendTable(self.table.location / "_rejected")

    def append(self, records: DataFrame, batch_id: int) -> NewEvents:
        """Append the batch's on-time, unseen, valid events, checking only earlier batches."""
        if not self.table.has(batch_id):
            self._write(filter_required_fields(records), batch_id)
        log.info(
            "%s: %s", self.table.folder(batch_id).uri, self.table.summary(batch_id)
        )
        return read_new_events(self.table, batch_id, batch_id + 1)

    def _write(self, bronze: DataFrame, batch_id: int) -> None:
        rules = VALUE_RULES[self.feed]
        earlier = [
            stored_id for stored_id in self.table.numbers() if stored_id < batch_id
        ]
        max_event_micros = self.table.summary(earlier[-1])[NEWEST] if earlier else None
        is_late = self._late(max_event_micros)
        stats = bronze.agg(
            F.count("*").alias("records"),
            count_if(is_late).alias("late"),
            count_if(~is_late & violates_any_rule(rules)).alias("invalid"),
            greatest(F.max(unix_micros("event_ts")), lit(max_event_micros)).alias(
                "newest"
            ),
            F.min(when(~is_late, unix_micros("event_ts"))).alias("earliest"),
        ).first()
        on_time_records = bronze.filter(~is_late)
        if stats.invalid:
            self.rejected.append(
                on_time_records.filter(violates_any_rule(rules)), batch_id
            )

        seen_ids = self._seen(earlier, max_event_micros) if earlier else None
        counter = RuleFailureCounter({**rules, "rejected_rows": combine_rules(rules)})

        def build_summary() -> Summary:
            counts = counter.counts()
            return {
                "received_rows": stats.records,
                "late_rows": stats.late,
                "repeated_rows": stats.records - stats.late - counts["checked_rows"],
                **counts,
                NEWEST: stats.newest,
                _EARLIEST: stats.earliest,
            }

        with self._unseen_events(on_time_records, stats.records, seen_ids) as events:
            accepted = accept(self.feed, counter.watch(events), self.place)
            self.table.append(accepted, batch_id, build_summary)

    @contextmanager
    def _unseen_events(
        self, records: DataFrame, count: int, seen_ids: DataFrame | None
    ) -> Iterator[DataFrame]:
        """Yield the first arrival of each id not in ``seen_ids``, for use within the context.

        For large batches, only records whose id may be duplicated or already seen are shuffled.
        """

        def deduplicate(df: DataFrame, existing_ids: DataFrame | None) -> DataFrame:
            events = first_arrivals(df, self.place or ARRIVAL_ORDER)
            return (
                events
                if existing_ids is None
                else events.join(existing_ids, "event_id", "left_anti")
            )

        candidate_ids = (
            None
            if seen_ids is None
            else prefilter(seen_ids, records, ["event_id"], count)
        )
        if count <= MAX_SHUFFLED_RECORDS:
            yield deduplicate(records, candidate_ids)
            return
        ids = records.select("event_id")
        with repeats_among(
            ids if seen_ids is None else ids.union(candidate_ids)
        ) as duplicates:
            existing_ids = None if seen_ids is None else duplicates.suspects(seen_ids)
            deduplicated = deduplicate(duplicates.suspects(records), existing_ids)
            yield duplicates.unique(records).unionByName(deduplicated)

    def _late(self, max_event_micros: int | None) -> Column:
        """Return a predicate for records at or before the watermark set by earlier batches."""
        if self.lateness is None or max_event_micros is None:
            return lit(False)
        return unix_micros("event_ts") <= max_event_micros - to_micros(
            self.lateness.allowed
        )

    def _seen(self, earlier: list[int], max_event_micros: int | None) -> DataFrame:
        """Return the unexpired seen ids, skipping batches that contain only expired ids."""
        is_retained = lit(True)
        if self.lateness and self.lateness.forget_ids and max_event_micros is not None:
            retention_cutoff = max_event_micros - 2 * to_micros(self.lateness.allowed)
            is_retained = col("event_ts") > timestamp_micros(lit(retention_cutoff))

            def is_within_retention(batch_id: int) -> bool:
                batch_max_micros = self.table.summary(batch_id)[NEWEST]
                return (
                    batch_max_micros is not None and batch_max_micros > retention_cutoff
                )

            earlier = list(takewhile(is_within_retention, reversed(earlier)))
        seen_ids = (
            self.table.read_writes(earlier).filter(is_retained).select("event_id")
        )
        if batches_with_rejects := sorted(set(earlier) & set(self.rejected.numbers())):
            rejects = self.rejected.read_writes(batches_with_rejects).filter(
                is_retained
            )
            seen_ids = seen_ids.union(rejects.select("event_id").distinct())
        return seen_ids


def silver_job(raw: AppendTable, writer: SilverWriter) -> StreamJob:
    """Stream a table with delivery metadata, such as bronze, into the writer's silver table."""
    return StreamJob(
        raw.stream(writer.feed.stamped_schema), writer.append, writer.table
    )


def watermarked_silver_job(
    raw: AppendTable, feed: Feed, table: AppendTable, lateness: Lateness = Lateness()
) -> StreamJob:
    """Like ``silver_job``, but use Spark's watermark and state store, for triggers seconds apart.

    Ids are looked up individually, so small batches avoid a full scan of seen ids. The trade-off
    is that an arbitrary duplicate within a batch is kept; use this for sources whose duplicates
    are exact resends.
    """
    delay = f"{lateness.allowed // SECOND} seconds"
    records = filter_required_fields(raw.stream(feed.stamped_schema)).withWatermark(
        "event_ts", delay
    )
    if lateness.forget_ids:
        events = records.dropDuplicatesWithinWatermark(["event_id"])
    else:
        events = records.dropDuplicates(["event_id"])

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A retried batch must still be fully consumed so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
        table.append(accept(feed, batch_df), batch_id)

    return StreamJob(events, apply_batch, table)
