"""Long-running refresh service that processes files as they land."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial
from threading import Event

from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.time import MINUTE
from wardlake.plans.gold import update_gold
from wardlake.plans.refresh import Refresh
from wardlake.session import run_concurrently
from wardlake.streaming.job import StreamJob


@dataclass
class ContinuousRefresh:
    """Context manager that runs the four feed streams; ``serve`` keeps gold up to date.

    It shares checkpoints with the one-off refresh, so a warehouse can switch between the two.
    Gold is updated independently of the streams: a slow update never blocks ingestion, and the
    next update covers all batches that arrived in the meantime.
    """

    refresh: Refresh
    every: timedelta = MINUTE
    clock: Callable[[], datetime] = field(default=lambda: datetime.now(UTC))
    after_gold: Callable[[], object] = field(default=lambda: None)
    _streams: list[StreamingQuery] = field(default_factory=list, init=False)
    _gold_inputs: list[int] | None = field(default=None, init=False)

    def __enter__(self) -> ContinuousRefresh:
        def start_stream(job: StreamJob) -> None:
            self._streams.append(job.start(self.every))

        try:
            start_tasks = [
                partial(start_stream, job) for job in self.refresh.feed_jobs()
            ]
            run_concurrently(self.refresh.warehouse.spark, start_tasks)
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_exc_info) -> None:
        while self._streams:
            self._streams.pop().stop()

    def serve(self, stop_event: Event) -> None:
        """Update gold periodically until ``stop_event`` is set. Re-raises any stream failure."""
        self.update_gold()
        while not stop_event.wait(self.every.total_seconds()):
            self.update_gold()

    def wait_until_current(self) -> None:
        """Block until every file landed so far is reflected in bronze, silver and gold."""
        for stream in self._streams:
            stream.processAllAvailable()
        self.update_gold()

    def update_gold(self) -> None:
        """Update gold if silver has changed since the last update."""
        for stream in self._streams:
            if error := stream.exception():
                raise error
        warehouse = self.refresh.warehouse
        input_offsets = [
            table.next_number()
            for table in (*warehouse.silver.values(), warehouse.history)
        ]
        if input_offsets != self._gold_inputs:
            update_gold(warehouse, self.clock())
            self._gold_inputs = input_offsets
            self.after_gold()
