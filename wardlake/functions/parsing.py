"""Strict parsers for text from external sources. Malformed values become null.

Spark's built-in casts are too permissive: they accept ``"1e2"`` as a number and ``"t"`` as a
boolean, and interpret a timestamp without an offset in the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    json_array_length,
    length,
    lit,
    nullif,
    overlay,
    regexp_extract_all,
    replace,
    substring,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StringType

# The regex a value must match before it is cast to each type.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    "timestamp": (
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
        r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
    ),
}
_TRUE_WORDS = ["yes", "true", "1"]
_FALSE_WORDS = ["no", "false", "0"]

_QUOTED_CELL = r'"[^"]*+(?:""[^"]*+)*+"'
_CELL_AFTER_COMMA = rf",( *+{_QUOTED_CELL} *+(?=,|\z)|[^,]*+)"


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a string, boolean, int, double or timestamp; null if empty or malformed."""
    if isinstance(data_type, StringType):
        return nullif(text, lit(""))
    if isinstance(data_type, BooleanType):
        return when(_matches_any_word(text, _TRUE_WORDS), True).when(
            _matches_any_word(text, _FALSE_WORDS), False
        )
    type_name = data_type.simpleString()
    value = _with_seconds(text) if type_name == "timestamp" else text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z"), value.try_cast(data_type)
    )


def _matches_any_word(text: Column, words: list[str]) -> Column:
    return text.rlike(rf"(?i)\A(?:{'|'.join(words)})\z")


def _with_seconds(ts_text: Column) -> Column:
    """Add missing seconds, which are optional in ISO-8601 but Spark requires before an offset."""
    seconds_pos = len("2000-01-01T00:00") + 1
    padded = overlay(ts_text, lit(":00"), seconds_pos, 0)
    return when(substring(ts_text, seconds_pos, 1) == ":", ts_text).otherwise(padded)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of cells, preserving quotes and padding."""
    return regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA), 1)


def cell_text(cell: Column) -> Column:
    """Unquote a cell returned by ``split_csv_line`` and trim surrounding spaces."""
    trimmed = trim(cell)
    unquoted = replace(trimmed.substr(lit(2), length(trimmed) - 2), lit('""'), lit('"'))
    return when(trimmed.rlike(rf"\A{_QUOTED_CELL}\z"), trim(unquoted)).otherwise(
        trimmed
    )


def is_json_object(line: Column) -> Column:
    """Check whether the line is exactly one complete JSON object.

    Spark's JSON parser ignores anything after the first object. Wrapping the line in an array
    forces it to validate trailing content too.
    """
    num_values = json_array_length(concat(lit("["), line, lit("]")))
    return line.rlike(r"(?s)\A\s*\{.*\}\s*\z") & num_values.eqNullSafe(1)
