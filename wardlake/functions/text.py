"""Text normalization and tokenization into words and sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
)

_WORD_PATTERN = r"\p{L}+"
_SENTENCE_CHAR_PATTERN = r"[^.\p{IsWhite_Space}]"
# Matches the text between periods, excluding leading and trailing whitespace.
_SENTENCE_PATTERN = rf"{_SENTENCE_CHAR_PATTERN}(?:[^.]*{_SENTENCE_CHAR_PATTERN})?"


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules; plain ``lower`` depends on the JVM locale (e.g. Turkish I)."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def words(text: Column | str) -> Column:
    """Tokenize text into maximal sequences of Unicode letters, preserving order."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def sentences(text: Column | str) -> Column:
    """Split text on periods, trimming Unicode whitespace and dropping empty sentences."""
    return regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad ``number`` with zeros to ``width`` digits without truncating longer values."""
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")
