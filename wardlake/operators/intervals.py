"""Operators over half-open time intervals. A null end means the interval is unbounded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lead,
    least,
    lit,
    log2,
    pmod,
    sequence,
    stack,
    unix_micros,
    when,
    xxhash64,
)

from wardlake.functions.time import EPOCH, next_period_number, period_start
from wardlake.operators.joins import lookup_join, union_labelled
from wardlake.sources.scratch import materialize

# Grid cells are 2^bits microseconds wide; from one level to the next they grow 16-fold.
_LEVEL_STEP_BITS = 4
# Both join sides of a skewed cell are salted into blocks of about this many intervals.
INTERVALS_PER_BLOCK = 1_000
_RANGE_BLOCK_SIZE = 10_000


def find_overlapping_pairs(
    intervals: DataFrame,
    key: str,
    id_col: str,
    start: str,
    end: str,
    block_size: int = INTERVALS_PER_BLOCK,
) -> DataFrame:
    """Return pairs of intervals with the same key where each starts strictly before the other ends.

    Each pair has the key and the remaining columns of both rows, suffixed with ``_a`` and
    ``_b``. Row ``a`` has the smaller ``id_col``, which must be a unique column.

    Two intervals overlap only if the later start lies inside the other interval. Each interval
    is therefore binned into the one or two cells it overlaps on a time grid just coarse enough
    for its length, and each start probes its own cell at every grid level that its key uses.
    Only intervals close in time are compared, however many intervals a key has. Skewed cells
    are salted on both sides of the join, with block counts proportional to their size.
    Zero-length intervals cannot contain a start, so they appear only on the probe side.
    """
    value_cols = [column for column in intervals.columns if column != key]
    length = unix_micros(end) - unix_micros(start)
    with_level = materialize(intervals.withColumn("_level", _grid_level(length)))
    non_empty = with_level.filter(col(end).isNull() | (length > 0))
    levels_per_key = non_empty.groupBy(key).agg(collect_set("_level").alias("_levels"))
    sides = {
        "earlier": non_empty.withColumn(
            "_cell", explode(sequence(_cell(start), _cell(end)))
        ),
        "later": lookup_join(with_level, levels_per_key, [key])
        .withColumn("_level", explode("_levels"))
        .withColumn("_cell", _cell(start)),
    }
    cell_keys = [key, "_level", "_cell"]
    block_counts = (ceil(count_if(col("_side") == side) / block_size) for side in sides)
    skewed_cells = materialize(
        union_labelled(
            {side: df.select(cell_keys) for side, df in sides.items()}, "_side"
        )
        .groupBy(cell_keys)
        .agg(array(*block_counts).alias("_blocks"))
        .filter((array_min("_blocks") > 0) & (array_max("_blocks") > 1))
    )

    def add_salt(side: str, axis: int) -> DataFrame:
        blocks = coalesce("_blocks", lit([1, 1]))
        return (
            sides[side]
            .join(skewed_cells, cell_keys, "left")
            .withColumn(f"_block_{axis}", pmod(xxhash64(id_col), blocks[axis]))
            .withColumn(
                f"_block_{1 - axis}", explode(sequence(lit(0), blocks[1 - axis] - 1))
            )
            .alias(side)
        )

    pairs = (
        add_salt("earlier", 0)
        .join(add_salt("later", 1), [*cell_keys, "_block_0", "_block_1"])
        .filter(
            f"(earlier.{start}, earlier.{id_col}) < (later.{start}, later.{id_col})"
        )
        .filter(f"earlier.{end} IS NULL OR later.{start} < earlier.{end}")
        .filter(f"later.{end} IS NULL OR earlier.{start} < later.{end}")
    )
    return pairs.selectExpr(
        key,
        *(
            f"IF(earlier.{id_col} {op} later.{id_col}, earlier.{c}, later.{c}) AS {c}_{suffix}"
            for c in value_cols
            for suffix, op in (("a", "<"), ("b", ">"))
        ),
    )


def _cell(instant: str) -> Column:
    return expr(f"IF(_level < 0, 0, shiftright(unix_micros({instant}), _level))")


def _grid_level(length: Column) -> Column:
    """Return the finest grid level, in bits, whose cells fit ``length``; -1 if unbounded."""
    bits = ceil(log2(length + 1) / _LEVEL_STEP_BITS) * _LEVEL_STEP_BITS
    return coalesce(bits, lit(-1)).cast("int")


def count_active_intervals(
    intervals: DataFrame,
    groups: Sequence[str],
    start: str,
    end: str,
    counters: Mapping[str, Column],
    period: timedelta,
    until: datetime,
    instant: str,
) -> DataFrame:
    """Count the active intervals per group at each period boundary up to ``until``.

    ``counters`` maps each output column to the condition an interval must meet to be counted;
    boundaries at which all counters are 0 are omitted.

    Instead of being exploded, each interval emits +1 at its first boundary and -1 after its last,
    and these deltas are pre-aggregated before the shuffle. The running total then processes one
    row per group and boundary, so it scales with the time range rather than the input size.
    """
    stop_period = (until - EPOCH) // period + 1
    from_period = next_period_number(start, period)
    to_period = least(next_period_number(end, period), lit(stop_period))
    deltas = (
        intervals.filter(from_period < to_period)
        .select(
            "*",
            stack(lit(2), from_period, lit(1), to_period, lit(-1)).alias(
                "_from", "_step"
            ),
        )
        .groupBy(*groups, "_from")
        .agg(
            *(
                F.sum(when(condition, col("_step")).otherwise(0)).alias(name)
                for name, condition in counters.items()
            )
        )
    )
    window = Window.partitionBy(*groups).orderBy("_from")
    running_totals = deltas.select(
        *groups,
        "_from",
        (lead("_from").over(window) - 1).alias("_to"),
        *(F.sum(name).over(window).alias(name) for name in counters),
    ).filter(array_max(array(*counters)) > 0)
    return explode_range(running_totals, "_from", "_to", "_period").select(
        period_start(col("_period"), period).alias(instant), *groups, *counters
    )


def explode_range(
    df: DataFrame, first_col: str, last_col: str, output_col: str
) -> DataFrame:
    """Repeat each row per integer in [``first_col``, ``last_col``], in blocks across partitions."""
    block_starts = explode(sequence(first_col, last_col, lit(_RANGE_BLOCK_SIZE)))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = df.withColumn("_block", block_starts).repartition(num_partitions)
    block_end = least(col("_block") + (_RANGE_BLOCK_SIZE - 1), col(last_col))
    return blocks.withColumn(output_col, explode(sequence("_block", block_end))).drop(
        "_block"
    )
