"""Normalize uploaded CSV files whose headers and column order vary between files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    lit,
    md5,
    nullifzero,
    regexp_replace,
    transform,
    try_element_at,
)
from pyspark.sql.types import StructType

from wardlake.functions.parsing import cell_text, split_csv_line, parse_as
from wardlake.functions.text import lower_case
from wardlake.operators.joins import lookup_join

# Header aliases for each vitals field, normalized to lowercase alphanumeric characters.
MONITORING_HEADERS = {
    "patient_id": ("patientid", "patientnumber"),
    "event_ts": ("eventts", "recordedat"),
    "heart_rate": ("heartrate", "heartratebpm", "hr"),
    "spo2": ("spo2", "spo2level"),
    "systolic_bp": ("systolicbp", "sbp"),
    "diastolic_bp": ("diastolicbp", "dbp"),
    "temperature_c": ("temperaturec", "bodytemperature"),
    "fall_detected": ("falldetected", "falldetection"),
}
UPLOAD_SOURCE = "monitoring_upload"


def normalize_csv(
    lines_df: DataFrame, aliases: Mapping[str, Sequence[str]], schema: StructType
) -> DataFrame:
    """Parse numbered lines from multiple CSV files into typed fields using each file's header.

    Each field comes from the leftmost matching column. Missing columns and unparseable values
    become null, and the row is kept. Each header yields one row of column positions that is joined
    to its file's lines, so one job processes all files and no file has to fit in a single task.
    """
    cells = split_csv_line(col("line_text"))
    headers = transform(
        cells, lambda name: regexp_replace(lower_case(name), "[^a-z0-9]", "")
    )

    def find_position(field: str) -> Column:
        matches = transform("_names", lambda name: name.isin(*aliases[field]))
        return nullifzero(array_position(matches, True)).cast("int").alias(field)

    def parse_field(field: str) -> Column:
        return parse_as(col(field), schema[field].dataType).alias(field)

    positions_df = (
        lines_df.filter(col("line_no") == 1)
        .dropDuplicates(["file_path"])
        .select("file_path", headers.alias("_names"))
        .select("file_path", *map(find_position, aliases))
    )
    return (
        lines_df.filter((col("line_no") != 1) & (col("line_text") != ""))
        .transform(lookup_join, positions_df, ["file_path"])
        .withColumn("_cells", cells)
        .withColumns(
            {field: cell_text(try_element_at("_cells", field)) for field in aliases}
        )
        .select("file_path", "line_no", *map(parse_field, aliases))
    )


def as_vitals_events(readings_df: DataFrame) -> DataFrame:
    """Convert normalized rows to vitals events by adding ``event_id`` and ``source``.

    The event id depends only on file path and line number, so silver deduplicates repeat uploads.
    """
    event_id = concat_ws("-", lit("CSV"), md5("file_path"), "line_no")
    return readings_df.withColumns({"event_id": event_id, "source": lit(UPLOAD_SOURCE)})
