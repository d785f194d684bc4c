"""Helpers for building test DataFrames and collecting results."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.feeds import ADMIT, Feed

START = datetime(2026, 3, 10, tzinfo=UTC)

_VALID_DEFAULTS = {
    "patient_id": "P1",
    "encounter_id": "E1",
    "event_ts": START,
    "landed_at": START,
    "age": 40,
    "triage_acuity": 3,
    "heart_rate": 80,
    "spo2": 98,
    "systolic_bp": 120,
    "temperature_c": 37.0,
    "fall_detected": False,
    "event_type": ADMIT,
    "department": "Emergency",
    "chief_complaint_raw": "cough",
}
_record_ids = count()


def at(hours: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, **more)


def make_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts; fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def records(spark: SparkSession, feed: Feed, *overrides: dict) -> DataFrame:
    """Build a feed record per override, in arrival order, from valid defaults and unique IDs."""
    rows = [
        {"record_id": record_id, "event_id": f"auto-{record_id:06d}"}
        | _VALID_DEFAULTS
        | override
        for override, record_id in zip(overrides, _record_ids)
    ]
    return make_df(spark, feed.stamped_schema, rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or several (default all) as sorted tuples; nulls last."""
    table = df.select(*columns or df.columns).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def snapshot_file_stats(directory: str | Path) -> dict[Path, tuple[int, int]]:
    """Return each file's size and modification time, for asserting that no file changed."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
