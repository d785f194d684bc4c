"""Test helper for measuring resource usage from Spark stage metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def usage(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield a counter that is populated on exit with metrics for the jobs run in the context.

    ``written`` (output rows) and ``memory`` (peak execution memory, used for sorting) cover only
    stages that write output. ``shuffled_rows`` and ``shuffled_bytes`` cover all stages.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )
        if stage.outputRecords():
            metrics.update(
                written=stage.outputRecords(), memory=stage.peakExecutionMemory()
            )
