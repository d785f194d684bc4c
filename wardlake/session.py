"""Spark session setup, temporary config overrides and concurrent job execution."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Defaults for performance and readable output; results never depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A Parquet split expands about 15x when its rows are buffered in memory for sorting.
SORTED_SPLIT_BYTES = 16 << 20
# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_setting_lock = Lock()
_active_overrides: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str] = {}


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Return a session with the recommended settings; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("wardlake").config(
        map=RECOMMENDED_SETTINGS | settings
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Apply a thread-safe, reference-counted override; the last context to exit reverts it."""
    with _setting_lock:
        if not _active_overrides[spark, key]:
            _original_values[spark, key] = spark.conf.get(key)
            spark.conf.set(key, value)
        _active_overrides[spark, key] += 1
    try:
        yield
    finally:
        with _setting_lock:
            _active_overrides[spark, key] -= 1
            if not _active_overrides[spark, key]:
                del _active_overrides[spark, key]
                spark.conf.set(key, _original_values.pop((spark, key)))


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size so that tasks can sort without spilling.

    Spark sorts each split in full before ranking rows by key and before a partitioned write.
    """
    max_split_bytes = min(spark._jconf.filesMaxPartitionBytes(), SORTED_SPLIT_BYTES)
    return _override_setting(spark, _MAX_PARTITION_BYTES_KEY, max_split_bytes)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make partitioned writes use one concurrent writer per partition instead of sorting.

    Tasks then avoid buffering rows, even if a split is a single very large Parquet row group.
    """
    return _override_setting(spark, _MAX_CONCURRENT_WRITERS_KEY, MAX_OPEN_FILES)


def _submit(
    spark: SparkSession, pool: ThreadPoolExecutor, job: Callable[[], T]
) -> Future[T]:
    """Submit a job with its own copy of Spark's thread-local properties, which every query mutates."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks don't leave executors idle.

    Results are returned in the order of ``jobs``. All jobs finish before the first failure is
    raised, so no writes are in progress when the caller sees the error.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [_submit(spark, pool, job) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[[Callable[[], object]], None]]:
    """Yield a function that submits a job to run in the background.

    On exit, wait for all submitted jobs and then raise the first failure, if any.
    """
    futures = []
    with ThreadPoolExecutor() as pool:
        yield lambda job: futures.append(_submit(spark, pool, job))
    for future in futures:
        future.result()
