"""Detect changed input with fingerprints, so that a resumed job doesn't silently skip new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, count, isnull, xxhash64


class InputChangedError(ValueError):
    """Raised when incoming rows differ from those already stored under the same name."""


def row_hash(columns: Sequence[str]) -> Column:
    """Return a row hash that sums without overflow and, unlike Spark's, reflects null positions."""
    return xxhash64(*columns, array(*map(isnull, columns))).cast("decimal(28)")


def fingerprint(hash_col: Column) -> Column:
    """Aggregate row hashes into a checksum that is order-independent but sensitive to duplicates."""
    return concat_ws(":", count(hash_col), F.sum(hash_col))


def require_same_rows(stored_df: DataFrame, incoming_df: DataFrame, name: str) -> None:
    """Raise ``InputChangedError`` if the stored and incoming rows differ on the incoming columns."""
    checksum = fingerprint(row_hash(incoming_df.columns))
    if len(set(stored_df.agg(checksum).union(incoming_df.agg(checksum)).collect())) > 1:
        raise InputChangedError(
            f"{name} holds other rows; deliver only what is new, under a new name"
        )
