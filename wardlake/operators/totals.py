"""Skew-tolerant running totals per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from wardlake.sources.scratch import materialize


def with_exclusive_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    output_column: str,
    slice_expr: Column | None = None,
) -> DataFrame:
    """Add ``output_column`` with the sum of ``value`` over the key's preceding rows, or 0 if none.

    ``order`` must be a total order within a key; with no keys, the total spans the whole table.
    Each key is split into slices that are summed independently, so combining them in one task
    takes only one row per slice. ``slice_expr`` assigns each row's slice and must be
    non-decreasing along ``order``. If it is omitted, rows are range-partitioned by sampling into
    slices of roughly equal size and materialized once.
    """
    if slice_expr is None:
        partitioned_df = df.repartitionByRange(*keys, *order)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
    else:
        sliced_df = df.withColumn("_slice", slice_expr)
    # A single struct join key is null-safe and lets the window reuse the join's shuffle.
    sliced_df = sliced_df.withColumn("_cell", struct(*keys, "_slice"))

    def sum_preceding(amount: Column, window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(preceding_window), lit(0))

    key_window = Window.partitionBy(*(col("_cell")[key] for key in keys)).orderBy(
        "_cell._slice"
    )
    offsets_df = (
        sliced_df.groupBy("_cell")
        .agg(F.sum(value).alias("_total"))
        .select("_cell", sum_preceding(col("_total"), key_window).alias("_carried"))
    )
    slice_window = Window.partitionBy("_cell").orderBy(*order)
    return (
        sliced_df.join(offsets_df, "_cell")
        .withColumn(output_column, col("_carried") + sum_preceding(value, slice_window))
        .select(*df.columns, output_column)
    )
