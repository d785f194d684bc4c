"""The landing area: immutable JSON-lines files, grouped into runs that each have a manifest.

    events/<feed>/run=<run id>/*.json    the run's records, one micro-batch per file
    manifests/run=<run id>.json          the run's metadata, published after the data

Feeds that land many records at once are compressed as ``*.json.gz``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    current_timestamp,
    explode,
    expr,
    lit,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from wardlake.feeds import (
    FEEDS,
    HAS_REQUIRED_FIELDS,
    STRING,
    TIMESTAMP,
    Feed,
    build_schema,
)
from wardlake.functions.parsing import parse_as
from wardlake.operators.joins import union_labelled
from wardlake.session import run_concurrently, small_splits, unsorted_writes
from wardlake.sources.dataset import MANIFEST_SCHEMA
from wardlake.sources.files import Location
from wardlake.sources.fingerprints import InputChangedError, fingerprint, row_hash

RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9_-]{1,40}")
# Gzip files are not splittable (one task reads each file), so keep them small.
RECORDS_PER_FILE = 100_000
# Compress above this record count: plain JSON is twenty times the size of Parquet.
MAX_PLAIN_RECORDS = 100_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FIVE"}
# ISO-8601 in UTC. Spark's default format would drop the microseconds.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class InvalidRunIdError(ValueError):
    """The run id is malformed or already in use; nothing was written."""


@dataclass(frozen=True)
class LandingArea:
    """Publishes and reads runs. Landed files are never overwritten or deleted."""

    root: Location

    def publish(
        self, records: Mapping[Feed, DataFrame], run: str | Column
    ) -> list[str]:
        """Publish the records under a single run id, or split into runs by a run id column."""
        staged = self.stage(records, run)
        run_ids = staged.run_ids()
        for run_id in run_ids:
            self.release(staged, run_id)
        return run_ids

    def stage(
        self, records: Mapping[Feed, DataFrame], run: str | Column, resume: bool = False
    ) -> LandingArea:
        """Write runs to a hidden staging area with the same layout, for ``release`` to publish.

        All runs of a feed are written in one pass and without a shuffle. Existing delivery
        metadata is preserved so that readers can restore the arrival order. With ``resume``,
        already published runs are skipped; their records must not have changed.
        """
        manifests = _build_run_manifests(records, run)
        if published := sorted(set(self.run_ids() if resume else ()) & set(manifests)):
            for run_id in published:
                self._require_unchanged(manifests.pop(run_id))
            records = {
                feed: df.filter(~lit(run).isin(published))
                for feed, df in records.items()
            }
        for run_id in manifests:
            self._require_unused(run_id)
        staged = LandingArea((self.root / "_staged").unique_child("runs"))

        def write_feed(feed: Feed) -> None:
            row_count = sum(
                manifest["row_counts"][feed.name] for manifest in manifests.values()
            )
            staged._write(
                feed, records[feed], lit(run), compress=row_count > MAX_PLAIN_RECORDS
            )

        with small_splits(self.root.spark), unsorted_writes(self.root.spark):
            run_concurrently(
                self.root.spark, [partial(write_feed, feed) for feed in records]
            )
        for run_id, manifest in sorted(manifests.items()):
            files = [
                name
                for feed in records
                for name in staged._run(feed, run_id).children()
            ]
            staged._manifest(run_id).write_json(manifest | {"num_batches": len(files)})
        return staged

    def release(self, staged: LandingArea, run_id: str) -> None:
        """Publish a staged run: move each feed's folder atomically, then move the manifest."""
        for feed in FEEDS:
            if staged._run(feed, run_id).exists():
                staged._run(feed, run_id).move_to(self._run(feed, run_id))
        staged._manifest(run_id).move_to(self._manifest(run_id))

    def ensure_published(self, records: Mapping[Feed, DataFrame], run_id: str) -> None:
        """Publish the run idempotently, completing any attempt interrupted after staging.

        Raises ``InputChangedError`` if the run was published with different records.
        """
        for staged in self.staged_areas():
            if staged._manifest(run_id).exists():
                self.release(staged, run_id)
        if self._manifest(run_id).exists():
            self._require_unchanged(_build_run_manifests(records, run_id)[run_id])
        else:
            self.publish(records, run_id)

    def staged_areas(self) -> list[LandingArea]:
        """Return all areas created by ``stage``. Runs still listed in one are pending release."""
        folder = self.root / "_staged"
        return [LandingArea(folder / name) for name in folder.children()]

    def run_ids(self) -> list[str]:
        """Return the sorted ids of the runs that have a manifest."""
        names = (self.root / "manifests").partition_values("run")
        return sorted(name.removesuffix(".json") for name in names)

    def manifest(self, run_id: str) -> dict[str, Any]:
        return self._manifest(run_id).read_json()

    def manifests(self) -> DataFrame:
        """Return one row per run. ``identified_counts`` holds the expected bronze row counts."""
        counts_type = MANIFEST_SCHEMA["row_counts"].dataType
        schema = StructType(list(MANIFEST_SCHEMA)).add("identified_counts", counts_type)
        return self.root.spark.read.schema(schema).json(
            (self.root / "manifests").make_folder().uri
        )

    def read(self, feed: Feed) -> DataFrame:
        """Read all landed records of a feed, with lineage columns."""
        return self._load(self.root.spark.read, feed)

    def stream(self, feed: Feed, batch_bytes: int | None = None) -> DataFrame:
        """Like ``read``, but stream each file once, ``batch_bytes`` per micro-batch."""
        options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        return self._load(self.root.spark.readStream.options(**options), feed)

    def _load(self, reader, feed: Feed) -> DataFrame:
        """Load a feed, parsing timestamps strictly from text: Spark reads any number as seconds."""
        types = {field.name: field.dataType for field in feed.stamped_schema}
        ts_columns = [
            name for name, data_type in types.items() if data_type == TIMESTAMP
        ]
        json_reader = reader.schema(
            build_schema(**types | dict.fromkeys(ts_columns, STRING))
        )
        df = json_reader.json(
            self._events(feed).make_folder().uri, recursiveFileLookup=True
        )
        return with_lineage(
            df.withColumns({c: parse_as(col(c), TIMESTAMP) for c in ts_columns})
        )

    def _events(self, feed: Feed) -> Location:
        return self.root / "events" / feed.name

    def _run(self, feed: Feed, run_id: str) -> Location:
        return self._events(feed) / f"run={run_id}"

    def _manifest(self, run_id: str) -> Location:
        return self.root / "manifests" / f"run={run_id}.json"

    def _require_unused(self, run_id: str | None) -> None:
        if not RUN_ID_PATTERN.fullmatch(run_id or ""):
            raise InvalidRunIdError(
                f"a run id is 1 to 40 letters, digits, '_' or '-', not {run_id!r}"
            )
        if self._manifest(run_id).exists():
            raise InvalidRunIdError(f"run {run_id} is already published")
        if any(self._run(feed, run_id).exists() for feed in FEEDS):
            raise InvalidRunIdError(
                f"run {run_id} has files left by an interrupted attempt"
            )

    def _require_unchanged(self, offered: dict[str, Any]) -> None:
        run_id = offered["run_id"]
        if self.manifest(run_id).get("fingerprint") != offered["fingerprint"]:
            raise InputChangedError(
                f"run {run_id} has other records; publish new ones as another run"
            )

    def _write(self, feed: Feed, df: DataFrame, run: Column, compress: bool) -> None:
        columns = [
            name for name in feed.stamped_schema.fieldNames() if name in df.columns
        ]
        (
            df.select(*columns, run.alias("run"))
            .write.partitionBy("run")
            .options(maxRecordsPerFile=RECORDS_PER_FILE, **JSON_TIME_OPTIONS)
            .options(**(_GZIP_OPTIONS if compress else {}))
            .json(self._events(feed).uri)
        )


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ingest time and source file. ``landed_at`` defaults to the file modification time."""
    return df.withColumns(
        {
            "landed_at": coalesce("landed_at", "_metadata.file_modification_time"),
            "_ingest_ts": current_timestamp(),
            "_source_file": col("_metadata.file_path"),
        }
    )


def source_run_id() -> Column:
    """Extract the run id from the ``_source_file`` lineage column."""
    return regexp_extract("_source_file", r"/run=([^/]+)/[^/]+$", 1)


def _build_run_manifests(
    records: Mapping[Feed, DataFrame], run: str | Column
) -> dict[str, dict[str, Any]]:
    """Build a manifest for each run. A run given as a string gets one even if it is empty."""
    columns = [
        lit(run).alias("run_id"),
        "patient_id",
        expr(HAS_REQUIRED_FIELDS).alias("has_ids"),
    ]

    def hash_records(feed: Feed) -> DataFrame:
        present_fields = [name for name in feed.fields if name in records[feed].columns]
        return records[feed].select(*columns, row_hash(present_fields).alias("hash"))

    hashed_df = union_labelled(
        {feed.name: hash_records(feed) for feed in records}, "feed"
    )

    def count_by_feed(condition: Column | bool) -> Column:
        counts = [
            count_if((col("feed") == f.name) & condition).alias(f.name) for f in FEEDS
        ]
        return struct(*counts)

    agg_exprs = [
        lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("generated_at_utc"),
        count_by_feed(True).alias("row_counts"),
        count_by_feed(col("has_ids")).alias("identified_counts"),
        fingerprint(col("hash")).alias("fingerprint"),
    ]
    if isinstance(run, str):
        runs_df = hashed_df.agg(lit(run).alias("run_id"), *agg_exprs)
    else:
        runs_df = hashed_df.groupBy("run_id").agg(*agg_exprs)
    # Run the distinct count separately to avoid shuffling every other aggregate once per patient.
    patients_df = hashed_df.groupBy("run_id").agg(count_distinct("patient_id"))
    with small_splits(hashed_df.sparkSession):
        run_rows, patient_counts = run_concurrently(
            hashed_df.sparkSession, [runs_df.collect, patients_df.collect]
        )
    manifests = {
        row.run_id: row.asDict(recursive=True) | {"num_patients": 0} for row in run_rows
    }
    for run_id, count in patient_counts:
        manifests[run_id]["num_patients"] = count
    return manifests


def landing_inventory(landing: LandingArea) -> DataFrame:
    """Scan the landed files for counts and event time ranges per published run and feed."""
    columns = [source_run_id().alias("run_id"), "patient_id", "event_ts"]
    landed_df = union_labelled(
        {f.name: landing.read(f).select(columns) for f in FEEDS}, "feed"
    )
    # Split each record into an event row and a patient row to avoid shuffling the row count and
    # timestamps once per patient.
    stacked_df = landed_df.selectExpr(
        "run_id",
        "feed",
        "stack(2, true, event_ts, NULL, NULL, NULL, patient_id) AS (record, event_ts, patient_id)",
    )
    stats_df = stacked_df.groupBy("run_id", "feed").agg(
        F.count("record").alias("row_count"),
        count_distinct("patient_id").alias("patient_count"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    feed_column = explode(lit([feed.name for feed in FEEDS])).alias("feed")
    return (
        landing.manifests()
        .select("run_id", feed_column)
        .join(stats_df, ["run_id", "feed"], "left")
        .fillna(0, ["row_count", "patient_count"])
    )


def archive_manifests(manifests_df: DataFrame, folder: Location) -> DataFrame:
    """Write upstream manifests as JSON and read them back with the fixed manifest schema."""
    manifests_df.write.options(**JSON_TIME_OPTIONS).json(folder.uri)
    return folder.spark.read.schema(MANIFEST_SCHEMA).json(folder.uri)
