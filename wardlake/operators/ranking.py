"""Ranking operators that select the first, latest or top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based rank in ``rank_column``.

    For ``n`` up to 1,000, Spark plans this as a partial ``WindowGroupLimit``: each map task
    emits at most ``n`` rows per key, so even a heavily skewed key shuffles only a few rows.
    Null is treated as a regular key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_per_key(df, keys, order, 1, "_position").drop("_position")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest values in the ``order`` columns for each key."""
    return first_per_key(df, keys, [desc(column) for column in order])


def top_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of the whole table, with a 1-based rank in ``rank_column``.

    Each task keeps its local top ``n``, so the unpartitioned window ranks only the final ``n``.
    """
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn(rank_column, rank)
