"""Parquet tables with atomic, idempotent writes, safe for interrupted or retried jobs.

Spark writes to a hidden staging folder, and a single rename publishes it under its batch or version
number. Readers never see partial writes, and repeating a numbered write is a no-op, as micro-batch
retries require. Published files are immutable. A table supports one writer at a time and needs a
file system with atomic folder renames, as streaming checkpoints do.

Any auxiliary data inside a table's folder has a name that starts with an underscore, which
hides it from Spark's readers.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import insort
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from wardlake.session import small_splits
from wardlake.sources.files import Location

Summary = dict[str, Any]

_METADATA_FILE = "_write.json"

_listings: ContextVar[dict[str, list[int]]] = ContextVar("listings")


@contextmanager
def listing_once() -> Iterator[None]:
    """Cache each table's listing within the block; only the block's own writes update it."""
    token = _listings.set({})
    try:
        yield
    finally:
        _listings.reset(token)


def write_table_files(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write rows as Zstandard-compressed Parquet, using small input splits."""
    with small_splits(rows.sparkSession):
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


class Table(ABC):
    """A table stored as numbered Parquet folders; subclasses define which folders are live."""

    label: str

    def __init__(self, location: Location):
        self.location = location

    def numbers(self) -> list[int]:
        """Return the published batch or version numbers in ascending order."""
        listings = _listings.get({})
        uri = self.location.uri
        if uri not in listings:
            listings[uri] = sorted(map(int, self.location.partition_values(self.label)))
        return list(listings[uri])

    def exists(self) -> bool:
        return bool(self.numbers())

    def has(self, number: int) -> bool:
        return self.folder(number).exists()

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def folder(self, number: int) -> Location:
        return self.location / f"{self.label}={number}"

    def summary(self, number: int) -> Summary:
        """Return the summary metadata stored with the given batch or version."""
        return self._metadata(number)["summary"]

    def schema(self) -> StructType:
        if not (numbers := self.numbers()):
            raise FileNotFoundError(f"no table at {self.location.uri}")
        return StructType.fromJson(self._metadata(numbers[-1])["schema"])

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes don't affect the returned DataFrame."""
        return self._read(self.schema(), self._live_folders())

    def read_writes(self, numbers: Sequence[int]) -> DataFrame:
        """Read only the given batches or versions."""
        return self._read(
            self.schema(), [f"{self.label}={number}" for number in numbers]
        )

    @abstractmethod
    def as_sql(self) -> str:
        """Return a SELECT directly over the files that reflects the table at query time."""

    def superseded(self) -> list[Location]:
        """Return the folders replaced by newer writes, for a retention policy to expire."""
        if not (numbers := self.numbers()):
            return []
        live = {folder.split("/")[0] for folder in self._live_folders()}
        return [
            self.folder(number)
            for number in numbers
            if f"{self.label}={number}" not in live
        ]

    @abstractmethod
    def _live_folders(self) -> list[str]:
        """Return the folders in the current snapshot, relative to the table location."""

    def _select_all_writes(self) -> str:
        columns = ", ".join(map(_quote_identifier, self.schema().fieldNames()))
        return f"SELECT {columns} FROM parquet.{_quote_identifier(self.location.absolute_uri())}"

    def _metadata(self, number: int) -> dict[str, Any]:
        return (self.folder(number) / _METADATA_FILE).read_json()

    def _read(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(
            *((self.location / name).uri for name in folders)
        )

    def _publish(
        self,
        number: int | None,
        schema: StructType,
        write_files: Callable[[str], None],
        summarize: Callable[[], Summary],
    ) -> None:
        number = self.next_number() if number is None else number
        if not self.has(number):
            staged = self.location.unique_child("_staged")
            write_files(staged.uri)
            metadata = {"schema": schema.jsonValue(), "summary": summarize()}
            (staged / _METADATA_FILE).write_json(metadata)
            staged.move_to(self.folder(number))
            insort(_listings.get({}).get(self.location.uri, []), number)


class AppendTable(Table):
    """An append-only table, read as the union of its batches."""

    label = "batch"

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        summarize: Callable[[], Summary] = dict,
    ) -> None:
        """Append ``rows`` as the given or next batch. Do nothing if the batch already exists.

        ``summarize`` is called after the rows are written, so it can report observed metrics.
        """
        self._publish(
            batch_id, rows.schema, partial(write_table_files, rows), summarize
        )

    def adopt(self, source: Location, schema: StructType, batch_id: int) -> None:
        """Move a Parquet folder into the table as the given batch, unless that batch exists."""
        spark = self.location.spark
        self._publish(
            batch_id, schema, lambda path: source.move_to(Location(spark, path)), dict
        )

    def stream(self, schema: StructType) -> DataFrame:
        """Stream the given columns, reading each batch once. The table need not exist yet."""
        batch_glob = self.location / f"{self.label}=*"
        return self.location.spark.readStream.schema(schema).parquet(batch_glob.uri)

    def as_sql(self) -> str:
        return self._select_all_writes()

    def _live_folders(self) -> list[str]:
        return [f"{self.label}={batch_id}" for batch_id in self.numbers()]


class _VersionedTable(Table):
    """A table with a small manifest per version that tells SQL readers which folders are live."""

    label = "version"

    def _publish(self, *args) -> None:
        super()._publish(*args)
        self._announce()

    def _announce(self) -> Location:
        """Write the latest version's manifest if missing, and return a glob for all manifests."""
        version = self.next_number() - 1
        folder = self.location / "_live"
        if not (manifest := folder / f"v{version}.json").exists():
            manifest.publish_json({"number": version, "folders": self._live_folders()})
        return folder / "v*.json"

    def _select_live(self, folder_expr: str) -> str:
        """Build a SELECT of live folders. Spark uses the subquery to prune superseded versions."""
        manifests = f"json.{_quote_identifier(self._announce().absolute_uri())}"
        live_subquery = f"(SELECT max_by(folders, number) FROM {manifests})"
        return f"{self._select_all_writes()} WHERE array_contains({live_subquery}, {folder_expr})"


class SnapshotTable(_VersionedTable):
    """A table that is fully replaced on each write; only the latest version is live."""

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        summarize: Callable[[], Summary] = dict,
    ) -> DataFrame:
        """Write ``rows`` as the given or next version, and return the stored table."""
        self._publish(version, rows.schema, partial(write_table_files, rows), summarize)
        return self.read()

    def as_sql(self) -> str:
        return self._select_live("concat('version=', version)")

    def _live_folders(self) -> list[str]:
        return [f"{self.label}={self.numbers()[-1]}"]


class DailyTable(_VersionedTable):
    """A table partitioned by day; each partition is read from the latest version containing it.

    New events affect only a few recent days, so updates rewrite just those partitions.
    """

    def replace_days(
        self,
        rows: DataFrame,
        day: Column,
        version: int,
        sort_by: Sequence[str] = (),
        retained_df: DataFrame | None = None,
        gather: bool = True,
    ) -> None:
        """Partition ``rows`` by the ``day`` expression and overwrite the matching partitions.

        Each file is sorted by ``sort_by`` to enable data skipping on those columns.
        ``retained_df`` adds rows from this table; they are already partitioned and aren't shuffled.
        If ``gather`` is false, neither are ``rows``, and each task writes a file per day it holds.
        """
        folders = self._folder_by_day()

        def write_partitions(path: str) -> None:
            # Rebalance to produce few files per day and to split oversized partitions.
            df = rows.withColumn("day", day)
            df = df.hint("rebalance", "day") if gather else df
            if retained_df is not None:
                df = df.unionByName(retained_df.withColumn("day", day))
            write_table_files(df.sortWithinPartitions("day", *sort_by), path, "day")
            written_days = Location(rows.sparkSession, path).partition_values("day")
            if not written_days and not folders:
                # A view over an empty table still needs one file for schema inference.
                rows.limit(0).write.parquet(f"{path}/day=none")
                written_days = ["none"]
            folders.update(
                {date: f"{self.label}={version}/day={date}" for date in written_days}
            )

        self._publish(version, rows.schema, write_partitions, lambda: folders)

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the partitions for the given ISO dates without listing or opening any others."""
        folders = [
            folder for day, folder in self._folder_by_day().items() if day in days
        ]
        return self._read(self.schema(), folders)

    def as_sql(self) -> str:
        return self._select_live("concat('version=', version, '/day=', day)")

    def _folder_by_day(self) -> dict[str, str]:
        """Return the day-to-folder mapping, which every version stores as its summary."""
        versions = self.numbers()
        return self.summary(versions[-1]) if versions else {}

    def _live_folders(self) -> list[str]:
        return list(self._folder_by_day().values())
