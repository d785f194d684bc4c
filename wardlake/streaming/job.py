"""Runner for streaming jobs, using an available-now or a processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.session import small_splits
from wardlake.sources.tables import Table, listing_once

# Streaming batch ids start at 0. This id is reserved for rows loaded before the first batch.
INITIAL_BATCH = -1


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its micro-batch handler, and the target table holding its checkpoint.

    On restart, Spark replays an uncommitted batch with the same rows and batch id.
    ``apply_batch`` keys every table write on that id, which makes the writes idempotent.
    """

    source: DataFrame
    apply_batch: Callable[[DataFrame, int], object]
    target: Table

    def catch_up(self) -> None:
        """Process the files that have landed since the last call, then stop."""
        self._start(availableNow=True).awaitTermination()
        self._create_tables()

    def start(self, interval: timedelta) -> StreamingQuery:
        """Keep processing new files until the returned query is stopped."""
        self.catch_up()
        return self._start(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        )

    def _start(self, **trigger) -> StreamingQuery:
        checkpoint = self.target.location / "_checkpoint"
        if self.target.next_number() > 0 and not checkpoint.exists():
            raise RuntimeError(
                f"{self.target.location.uri} has batches but no checkpoint; "
                "a new stream would reuse their numbers and lose its rows"
            )
        writer = self.source.writeStream.foreachBatch(listing_once()(self.apply_batch))
        # A streaming query captures the session configuration when it starts.
        with small_splits(self.source.sparkSession):
            return (
                writer.option("checkpointLocation", checkpoint.uri)
                .trigger(**trigger)
                .start()
            )

    def _create_tables(self) -> None:
        """Create empty tables if no files have landed yet."""
        if not self.target.exists():
            empty_df = self.source.sparkSession.createDataFrame(
                [], self.source.schema
            ).limit(0)
            self.apply_batch(empty_df, INITIAL_BATCH)
