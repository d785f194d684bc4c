"""Read and parse untrusted JSON-lines files from external partners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField

from wardlake.feeds import HAS_REQUIRED_FIELDS, STRING, TIMESTAMP, Feed, build_schema
from wardlake.functions.parsing import is_json_object, parse_as
from wardlake.operators.expectations import Rules
from wardlake.sources.files import Location
from wardlake.sources.fingerprints import require_same_rows

# A line can fail at most one of these rules.
LINE_RULES: Rules = {
    "is_json_object": "_readable",
    "has_ids": f"NOT _readable OR ({HAS_REQUIRED_FIELDS})",
}

_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def restore_files(lines_df: DataFrame, folder: Location) -> None:
    """Write archived lines back to disk, partitioned by original file name.

    Lines are independent, so oversized files are safely split across tasks. If the folder
    already exists, it must contain exactly these lines.
    """
    file_name = substring_index("file_path", "/", -1).alias("file_name")
    text_df = lines_df.select(col("line_text").alias("value"), file_name)
    if folder.exists():
        require_same_rows(_lines(folder.spark.read, folder), text_df, folder.uri)
        return
    staged = folder.parent.unique_child("_staged")
    text_df.hint("rebalance", "file_name").write.partitionBy("file_name").text(
        staged.uri
    )
    staged.move_to(folder)


def stream_lines(folder: Location) -> DataFrame:
    """Stream the lines of restored files as ``value`` and ``file_name`` columns."""
    return _lines(folder.spark.readStream, folder)


def _lines(reader, folder: Location) -> DataFrame:
    reader = reader.schema(build_schema(value=STRING, file_name=STRING))
    return reader.text(folder.uri, lineSep="\n").fillna("", ["file_name"])


def parse_events(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Replace each line's ``value`` with the feed's parsed fields and a ``_readable`` flag.

    Missing or mistyped fields become null without affecting other fields. Unknown fields are
    ignored, so a partner can never widen the schema.
    """
    raw_types = {
        f.name: STRING if f.dataType == TIMESTAMP else f.dataType for f in feed.schema
    }
    # Quote numbers in string fields, or Spark would normalize 1.50 and 1.5 to the same id.
    string_fields = "|".join(f.name for f in feed.schema if f.dataType == STRING)
    quoted_json = regexp_replace(
        "value",
        rf'("(?:{string_fields})"\s*:\s*)({_JSON_NUMBER_PATTERN})(?=\s*[,}}])',
        '$1"$2"',
    )
    parsed_df = lines_df.withColumn(
        "_event",
        from_json(quoted_json, build_schema(**raw_types), _STRICT_JSON_OPTIONS),
    )
    return parsed_df.select(
        *(_validate_field(field).alias(field.name) for field in feed.schema),
        *(column for column in lines_df.columns if column != "value"),
        is_json_object(col("value")).alias("_readable"),
    )


def _validate_field(field: StructField) -> Column:
    value = col("_event")[field.name]
    if field.dataType == TIMESTAMP:
        return parse_as(value, TIMESTAMP)
    if field.dataType != STRING:
        return value
    # Spark returns nested objects and arrays as JSON text. To distinguish them from real strings,
    # reparse only the values that look nested.
    raw_value = try_variant_get(try_parse_json("value"), f"$.{field.name}", "variant")
    looks_nested = value.startswith("{") | value.startswith("[")
    return when(
        looks_nested & (schema_of_variant(raw_value) != "STRING"), None
    ).otherwise(value)
