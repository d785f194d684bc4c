"""File source for partner vitals (JSON Lines) and staff-uploaded CSV exports in a drop folder.

Files are ingested as received and never modified. Following the Spark convention, a name starting
with ``.`` or ``_`` marks an in-progress upload, which is ignored until it is renamed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    lit,
    md5,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
)

from wardlake.feeds import VITALS
from wardlake.operators.joins import lookup_join, union_all
from wardlake.operators.totals import with_exclusive_running_total
from wardlake.sources.files import Location
from wardlake.sources.fingerprints import require_same_rows
from wardlake.sources.monitoring_csv import (
    MONITORING_HEADERS,
    as_vitals_events,
    normalize_csv,
)
from wardlake.sources.partner_json import parse_events

PARTNER_VITALS_FOLDER = "events/vitals/"
MONITORING_UPLOADS_FOLDER = "uploads/monitoring/"
# A record's source position, which also determines precedence among duplicate events.
LINE_POSITION_COLUMNS = ["file_path", "line_no"]

_FOLDERS = (PARTNER_VITALS_FOLDER, MONITORING_UPLOADS_FOLDER)
_SCHEME_AND_HOST = r"^[^:/]+:(?://[^/]*)?"


@dataclass(frozen=True)
class DropFolder:
    root: Location

    def stream(self) -> DataFrame:
        """Stream lines from new files in the two source folders; no other files are opened."""
        return self._lines(self.root.spark.readStream)

    def _lines(self, reader) -> DataFrame:
        source_glob = self.root / "{{{}}}".format(
            ",".join(name.rstrip("/") for name in _FOLDERS)
        )
        lines = reader.text(source_glob.uri, lineSep="\n", recursiveFileLookup=True)
        root_path = re.sub(_SCHEME_AND_HOST, "", self.root.absolute_uri()).rstrip("/")
        path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
        path = url_decode(replace(path, lit("+"), lit("%2B")))
        return lines.select(
            substr(path, lit(len(root_path) + 2)).alias("file_path"),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("line_text"),
        )

    def replay(
        self, archive: DataFrame, num_batches: int, on_batch: Callable[[], object]
    ) -> None:
        """Restore archived lines to files in path order, in up to ``num_batches`` batches.

        ``on_batch`` is called after each batch. Files that already exist must match the archive.
        """
        in_source_folder = lit(False)
        for folder in _FOLDERS:
            in_source_folder |= col("file_path").startswith(folder)
            (self.root / folder).make_folder()
        existing = self._lines(self.root.spark.read)
        if not existing.isEmpty():
            expected = archive.filter(in_source_folder).join(
                existing, "file_path", "left_semi"
            )
            actual = existing.join(archive, "file_path", "left_semi")
            require_same_rows(
                actual, expected.select("file_path", "line_text"), self.root.uri
            )
        if unsafe_row := archive.filter(
            array_contains(split("file_path", "/"), "..")
        ).first():
            raise ValueError(
                f"an archived path leaves the drop folder: {unsafe_row.file_path!r}"
            )
        is_mounted = self.root.absolute_uri().startswith("file:")
        restore = _restore_on_executors if is_mounted else _restore_by_renaming
        for lines in _split_by_path_range(archive, num_batches):
            restore(lines, self.root)
            on_batch()


def _split_by_path_range(archive: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield batches of lines for contiguous path ranges with roughly equal file counts."""
    path = col("file_path")
    files = archive.select("file_path").distinct()
    files_per_batch = max(1, -(-files.count() // num_batches))
    ranked = with_exclusive_running_total(files, [], ["file_path"], lit(1), "before")
    bounds = ranked.filter((col("before") > 0) & (col("before") % files_per_batch == 0))
    for start, stop in pairwise(
        ["", *sorted(row.file_path for row in bounds.collect()), None]
    ):
        remaining = archive.filter(path >= start)
        yield remaining if stop is None else remaining.filter(path < stop)


def _repartition_by_file(lines: DataFrame, file_col: str) -> DataFrame:
    """Partition by file and sort each file's lines, keeping parallelism even for tiny files."""
    spark = lines.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return lines.repartition(num_partitions, file_col).sortWithinPartitions(
        file_col, "line_no", "line_id"
    )


def _restore_on_executors(lines: DataFrame, root: Location) -> None:
    """Write each missing file atomically to a folder mounted on all executors."""
    root_path = re.sub(_SCHEME_AND_HOST, "", root.absolute_uri())

    def write_partition(rows: Iterator[Row]) -> None:
        for path, file_rows in groupby(rows, itemgetter(0)):
            if not (target := Path(f"{root_path}/{path}")).exists():
                target.parent.mkdir(parents=True, exist_ok=True)
                temp_path = target.with_name(f"_upload-{uuid.uuid4().hex}")
                with temp_path.open("xb") as file:
                    file.writelines(
                        (line_bytes or b"") + b"\n" for _, line_bytes in file_rows
                    )
                temp_path.rename(target)

    line_bytes = col("line_text").cast("binary")
    _repartition_by_file(lines, "file_path").select(
        "file_path", line_bytes
    ).foreachPartition(write_partition)


def _restore_by_renaming(lines: DataFrame, root: Location) -> None:
    """Write missing files on any file system, renaming part files since Spark can't name them."""
    staging_dir = root.unique_child("_staged")
    lines = lines.withColumn("file", md5("file_path"))
    _repartition_by_file(lines, "file").select("file", "line_text").write.partitionBy(
        "file"
    ).text(staging_dir.uri)
    for path, path_hash in (
        lines.select("file_path", "file").distinct().toLocalIterator()
    ):
        if not (root / path).exists():
            [part_file] = (
                partition_dir := staging_dir / f"file={path_hash}"
            ).children()
            (partition_dir / part_file).move_to(root / path)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line_no``, derived from each line's consecutive scan ``position``.

    Large files are read in splits by multiple tasks. Only the per-split line counts are sorted,
    which avoids shuffling an entire file into a single task.
    """
    splits = lines.groupBy("file_path", "split").agg(
        F.min("position").alias("first"), count("*").alias("lines")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets = splits.withColumn(
        "shift", running_total - col("lines") + 1 - col("first")
    )
    return lookup_join(lines, offsets, ["file_path", "split"]).select(
        "file_path",
        (col("position") + col("shift")).cast("int").alias("line_no"),
        regexp_replace("line_text", r"\r\z", "").alias("line_text"),
    )


def parse_vitals_records(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into vitals records with source position and a ``_readable`` flag."""
    json_lines, csv_lines = (
        lines.filter(col("file_path").startswith(folder)) for folder in _FOLDERS
    )
    readings = normalize_csv(csv_lines, MONITORING_HEADERS, VITALS.schema)
    records = [
        parse_events(json_lines.withColumnRenamed("line_text", "value"), VITALS),
        as_vitals_events(readings).withColumn("_readable", lit(True)),
    ]
    return union_all(records).select(
        *LINE_POSITION_COLUMNS, *VITALS.fields, "_readable"
    )
