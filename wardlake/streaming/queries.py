"""Entry points that run the streaming jobs over a replay of archived feed tables.

Each function replays its feeds one delivery at a time under ``out_dir``, or in a scratch folder.
After every delivery the stream restarts from its checkpoint, processes the new data and stops.
The stored table is returned; calling again with the same ``out_dir`` resumes the previous run.
``InputChangedError`` is raised if the rows of an already replayed delivery have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.feeds import ADT, COMPLAINTS, TRIAGE, VITALS, Feed
from wardlake.session import session_setting
from wardlake.sources import partner_json
from wardlake.sources.dataset import Dataset
from wardlake.sources.drop_folder import PARTNER_VITALS_FOLDER, DropFolder
from wardlake.sources.landing import LandingArea
from wardlake.sources.replay import (
    DELIVERY_COLUMN,
    assign_quantile_deliveries,
    delivery_by_landing_day,
    replay_as_batches,
    replay_as_files,
)
from wardlake.sources.scratch import resolve_output_folder
from wardlake.sources.tables import AppendTable, DailyTable, SnapshotTable
from wardlake.streaming.alerts import ALERT_FEEDS, live_alerts_job
from wardlake.streaming.dedup import Lateness, SilverWriter, silver_job
from wardlake.streaming.ingest import bronze_job, drop_folder_job, partner_job
from wardlake.streaming.job import StreamJob
from wardlake.streaming.locations import history_job, hourly_counts_job

BRONZE_DELIVERIES = 2
MICRO_BATCHES = 3

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Spark's default open cost of 4 MB per file packs only a few small files into each task.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_SMALL_FILE_COST = 32 << 10


def _ingest(
    spark: SparkSession, data_dir: str, feed: Feed, out_dir: str | None
) -> DataFrame:
    root = resolve_output_folder(spark, out_dir)
    landing = LandingArea(root / "landing")
    table = AppendTable(root / f"bronze_{feed.name}")
    records = assign_quantile_deliveries(
        Dataset(spark, data_dir).feeds(feed), BRONZE_DELIVERIES
    )[feed]
    payloads = {feed: records.select(*feed.fields, DELIVERY_COLUMN)}
    replay_as_files(
        landing,
        payloads,
        col(DELIVERY_COLUMN),
        bronze_job(landing, feed, table).catch_up,
    )
    return table.read().select(feed.fields)


def bronze_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each landed triage file once, dropping only records missing ids or a timestamp."""
    return _ingest(spark, data_dir, TRIAGE, out_dir)


def bronze_vitals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each landed vitals file once, dropping only records missing ids or a timestamp."""
    return _ingest(spark, data_dir, VITALS, out_dir)


def bronze_adt(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each landed ADT file once, dropping only records missing ids or a timestamp."""
    return _ingest(spark, data_dir, ADT, out_dir)


def bronze_chief_complaints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each landed complaint file once, dropping only records missing ids or a timestamp."""
    return _ingest(spark, data_dir, COMPLAINTS, out_dir)


def ingest_vitals_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest partner vitals files with a fixed schema, tolerating malformed lines and fields."""
    root = resolve_output_folder(spark, out_dir)
    inbox = root / "partner_files"
    table = AppendTable(root / "partner_vitals")
    lines = Dataset(spark, data_dir).table("landing_lines")
    partner_json.restore_files(
        lines.filter(col("file_path").startswith(PARTNER_VITALS_FOLDER)), inbox
    )
    with _limit_listing_parallelism(spark):
        partner_job(inbox, VITALS, table).catch_up()
    return table.read()


def ingest_partner_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a drop folder of partner JSON and monitoring CSV files into silver vitals."""
    root = resolve_output_folder(spark, out_dir)
    folder = DropFolder(root / "drop")
    silver = AppendTable(root / "silver_vitals")
    job = drop_folder_job(folder, AppendTable(root / "bronze_vitals"), silver)
    archive = Dataset(spark, data_dir).table("landing_lines")
    with _limit_listing_parallelism(spark), session_setting(
        spark, _OPEN_COST, _SMALL_FILE_COST
    ):
        folder.replay(archive, BRONZE_DELIVERIES, job.catch_up)
    return silver.read()


def _limit_listing_parallelism(spark: SparkSession):
    """Cap file listing parallelism; by default Spark launches one listing task per small file."""
    return session_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def _replay_vitals_by_day(
    spark: SparkSession, data_dir: str, lateness: Lateness, out_dir: str | None
) -> DataFrame:
    root = resolve_output_folder(spark, out_dir)
    raw = AppendTable(root / "raw_vitals")
    table = AppendTable(root / "silver_vitals")
    job = silver_job(raw, SilverWriter(VITALS, table, lateness))
    vitals = Dataset(spark, data_dir).feeds(VITALS)
    replay_as_batches({VITALS: raw}, vitals, delivery_by_landing_day(), job.catch_up)
    return table.read()


def stream_silver_vitals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream vitals into silver day by day, dropping duplicates and records over a day late."""
    return _replay_vitals_by_day(spark, data_dir, Lateness(), out_dir)


def stream_dedup_bounded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate vitals day by day with bounded state, expiring ids at the retention cutoff."""
    silver = _replay_vitals_by_day(spark, data_dir, Lateness(forget_ids=True), out_dir)
    return silver.select(VITALS.fields)


def _run_micro_batches(
    dataset: Dataset, raw: dict[Feed, AppendTable], job: StreamJob
) -> DataFrame:
    records = assign_quantile_deliveries(dataset.feeds(*raw), MICRO_BATCHES)
    replay_as_batches(raw, records, col(DELIVERY_COLUMN), job.catch_up)
    return job.target.read()


def stream_location_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the location history, handling duplicate and out-of-order events."""
    root = resolve_output_folder(spark, out_dir)
    raw = AppendTable(root / "raw_adt")
    job = history_job(raw, DailyTable(root / "patient_location_history"))
    return _run_micro_batches(Dataset(spark, data_dir), {ADT: raw}, job)


def stream_department_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the hourly department counts, recomputing hours with late events."""
    root = resolve_output_folder(spark, out_dir)
    raw = AppendTable(root / "raw_adt")
    job = hourly_counts_job(raw, DailyTable(root / "department_hourly"))
    return _run_micro_batches(Dataset(spark, data_dir), {ADT: raw}, job)


def stream_live_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the live alert list from three streams, raising and clearing alerts."""
    root = resolve_output_folder(spark, out_dir)
    raw = {feed: AppendTable(root / f"raw_{feed.name}") for feed in ALERT_FEEDS}
    job = live_alerts_job(raw, SnapshotTable(root / "live_alerts"))
    return _run_micro_batches(Dataset(spark, data_dir), raw, job)
