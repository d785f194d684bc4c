"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Unlike a cache they survive the loss of any executor. Only folders created here are ever removed.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlake.sources.files import Location


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


class ScratchFolder(Location):
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession):
        checkpoint_dir = Location(spark, _get_checkpoint_dir(spark))
        super().__init__(spark, checkpoint_dir.unique_child("wardlake").uri)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def hold(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Write ``rows`` to this folder as Parquet and return a DataFrame backed by the files."""
        path = (self / "rows").uri
        rows.write.parquet(path, compression=compression)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Location:
    """Return a job's output location: ``out_dir`` if given, otherwise a new scratch folder."""
    return Location(spark, str(out_dir)) if out_dir else ScratchFolder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet for reuse; each reader scans only the columns it needs."""
    return ScratchFolder(rows.sparkSession).hold(rows)


@contextmanager
def materialized(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so long-running streams don't leak files."""
    folder = ScratchFolder(rows.sparkSession)
    try:
        yield folder.hold(rows, compression)
    finally:
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` eagerly, preserving partitioning and sort order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()
