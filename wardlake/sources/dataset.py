"""Read a directory of input tables, with one Parquet file or subdirectory per table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from wardlake.feeds import (
    DOUBLE,
    FEEDS,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    Feed,
    build_schema,
)
from wardlake.sources.files import Location

# Default ``as_of`` timestamp for queries, fixed so that results are reproducible.
DEFAULT_CLOCK = datetime(2026, 3, 16, 6, tzinfo=UTC)

MANIFEST_SCHEMA = build_schema(
    run_id=STRING,
    generated_at_utc=TIMESTAMP,
    num_patients=INT,
    num_batches=INT,
    seconds_between_batches=DOUBLE,
    row_counts=build_schema(**{feed.name: LONG for feed in FEEDS}),
)

INPUT_SCHEMAS = {feed.input_table: feed.stamped_schema for feed in FEEDS} | {
    "landing_lines": build_schema(
        line_id=LONG, file_path=STRING, line_no=INT, line_text=STRING
    ),
    "run_manifests": MANIFEST_SCHEMA,
    "job_runs": build_schema(
        run_id=STRING,
        site_id=LONG,
        trigger_type=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        result_state=STRING,
        expected_patients=INT,
    ),
    "bed_pools": build_schema(
        bed_prefix=STRING, site_id=LONG, department=STRING, bed_count=INT
    ),
    "bed_requests": build_schema(
        request_id=LONG,
        site_id=LONG,
        department=STRING,
        start_ts=TIMESTAMP,
        end_ts=TIMESTAMP,
    ),
    "stored_predictions": build_schema(
        patient_id=STRING,
        encounter_id=STRING,
        predicted_triage_acuity=INT,
        model_version=INT,
        scored_at=TIMESTAMP,
    ),
    "policy_documents": build_schema(
        document_id=STRING,
        published_on=DateType(),
        title=STRING,
        body=STRING,
        source=STRING,
    ),
    "complaint_lexicon": build_schema(term=STRING, term_kind=STRING, category=STRING),
    "documents": build_schema(doc_id=LONG, text=STRING, source=STRING),
}


@dataclass(frozen=True)
class Dataset:
    """Reads input tables with explicit schemas to avoid schema inference jobs."""

    spark: SparkSession
    data_dir: str

    def _location(self, name: str) -> Location:
        return Location(self.spark, str(self.data_dir)) / f"{name}.parquet"

    def has(self, name: str) -> bool:
        return self._location(name).exists()

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self._location(name).uri
        )

    def feed(self, feed: Feed) -> DataFrame:
        """Read all raw records of the feed, including their delivery metadata."""
        return self.table(feed.input_table)

    def feeds(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        """Read the given feeds, or all feeds if none are specified."""
        return {feed: self.feed(feed) for feed in feeds or FEEDS}
