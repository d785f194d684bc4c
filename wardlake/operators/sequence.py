"""Skew-tolerant window operators over each key's ordered events.

A window partitioned only by key sorts a hot key in a single task. These operators sample the rows
to find hot keys and split them on the full sort order into slices of roughly equal size, even if
all their rows share a timestamp. Each slice needs just one boundary value from its neighbours.
Those values are aggregated separately and broadcast, so the rows are shuffled only once. Sampling
only determines the split points and never affects results. Null is treated as a regular key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlake.operators.joins import null_safe_join
from wardlake.sources.scratch import checkpoint, materialize

MIN_SLICE_ROWS = 100

_SLICES_PER_TASK = 64
# Bounds the size of both broadcasts: the split points and the per-slice boundary values.
_MAX_SPLIT_POINTS = 200_000
# Keys with fewer sampled rows than this are small enough to leave unsplit.
_MIN_SPLIT_POINTS = 8

WindowFunction = Callable[[Column, WindowSpec], Column]


def _cuts(df: DataFrame, keys: Sequence[str], min_slice_rows: int) -> DataFrame | None:
    """Return each hot key's sorted split points in ``_cuts``, or None if there are no hot keys."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_slices = min(_SLICES_PER_TASK * shuffle_partitions, _MAX_SPLIT_POINTS // 2)
    stride = max(min_slice_rows, math.ceil(df.count() / target_slices))
    sample_df = df.filter(pmod(xxhash64(*keys, "_place"), lit(stride)) == 0)
    split_points_df = checkpoint(
        sample_df.limit(_MAX_SPLIT_POINTS)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
        .filter(size("_cuts") >= _MIN_SPLIT_POINTS)
    )
    return None if split_points_df.isEmpty() else split_points_df


def _find_slice_index() -> Column:
    """Count the split points in ``_cuts`` at or before sort key ``_place``, by binary search."""
    steps = lit([1 << bit for bit in reversed(range(_MAX_SPLIT_POINTS.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        can_advance = get("_cuts", index + step - 1) <= col("_place")
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    window_fn: WindowFunction,
    boundary_fn: Callable[[Column, Column], Column],
    min_slice_rows: int,
    materialize_fn: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add ``_found`` by applying ``window_fn`` to the struct ``value`` per key, in ``order``.

    ``boundary_fn`` selects the boundary value that each slice exposes to other slices. Where
    ``window_fn`` returns null within a slice, it is applied to the boundary values instead.
    ``materialize_fn`` ensures the input is computed once. Spark cleans up checkpoints
    automatically, which suits streaming; Parquet is faster to reread.
    """
    df = materialize_fn(df.withColumns({"_place": struct(*order), "_value": value}))
    value = col("_value")

    def apply_window(partition_by: Sequence[str], *order_by: Column | str) -> Column:
        return window_fn(value, Window.partitionBy(*partition_by).orderBy(*order_by))

    if (split_points_df := _cuts(df, keys, min_slice_rows)) is None:
        return df.withColumn("_found", apply_window(keys, *order))
    sliced_df = (
        null_safe_join(df, broadcast(split_points_df), keys, "left")
        .withColumn("_slice", when(col("_cuts").isNotNull(), _find_slice_index()))
        .drop("_cuts")
    )
    slice_keys = [*keys, "_slice"]
    boundaries_df = (
        sliced_df.dropna(subset="_slice")
        .groupBy(slice_keys)
        .agg(boundary_fn(value, when(value.isNotNull(), col("_place"))).alias("_value"))
        .select(*slice_keys, apply_window(keys, "_slice").alias("_carried"))
    )
    windowed_df = sliced_df.withColumn("_found", apply_window(slice_keys, "_place"))
    joined_df = null_safe_join(
        windowed_df, broadcast(boundaries_df), slice_keys, "left"
    )
    return joined_df.withColumn("_found", coalesce("_found", "_carried"))


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    output_column: str,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add ``output_column`` with the next value of ``column`` within each key, like ``lead``.

    ``order`` must be a total order within a key.
    """

    def get_next(value: Column, window: WindowSpec) -> Column:
        return lead(value).over(window)

    result_df = _apply_sliced_window(
        df, keys, order, struct(column), get_next, min_by, min_slice_rows
    )
    return result_df.select(*df.columns, col("_found")[column].alias(output_column))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    output_column: str,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add ``output_column`` with the previous value of ``column`` within each key, like ``lag``."""

    def get_previous(value: Column, window: WindowSpec) -> Column:
        return lag(value).over(window)

    result_df = _apply_sliced_window(
        df, keys, order, struct(column), get_previous, max_by, min_slice_rows
    )
    return result_df.select(*df.columns, col("_found")[column].alias(output_column))


def asof_join(
    df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add ``value_columns`` to each row from its key's latest change at or before its timestamp.

    ``order`` sorts the changes and must start with the timestamp column shared by both sides.
    Rows with no prior change, or with a null key, get nulls. The two sides are unioned into one
    timeline rather than joined, so the cost is linear even if a key is hot on both sides.
    """

    def get_last_non_null(value: Column, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(value, ignorenulls=True).over(preceding_window)

    ts_column = order[0]
    states_df = changes_df.dropna(subset=list(keys)).select(
        *keys,
        ts_column,
        struct(*order).alias("_tiebreak"),
        struct(*value_columns).alias("_state"),
    )
    # Changes have a null row ID, so they sort before rows with the same timestamp.
    numbered_df = df.withColumn("_row", monotonically_increasing_id())
    timeline_df = numbered_df.unionByName(states_df, allowMissingColumns=True)
    sort_keys = [ts_column, "_row", "_tiebreak"]
    state = col("_state")
    result_df = _apply_sliced_window(
        timeline_df,
        keys,
        sort_keys,
        state,
        get_last_non_null,
        max_by,
        min_slice_rows,
        materialize,
    )
    return result_df.dropna(subset="_row").select(*df.columns, "_found.*")
