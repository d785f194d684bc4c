"""Exact medians that scale to columns of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    expr,
    median,
    percentile_approx,
    struct,
    when,
)

# Maximum number of values per column that the final exact aggregation may collect.
MAX_EXACT_VALUES = 1_000_000

_GRID_STEPS = 1_000
_SKETCH_ACCURACY = 10 * _GRID_STEPS

Bracket = tuple[float, float]


def exact_medians(
    rows: DataFrame,
    columns: Sequence[str],
    row_count: int,
    max_values: int = MAX_EXACT_VALUES,
) -> dict[str, float | None]:
    """Return the exact median of each double column, ignoring nulls. NaN is not supported.

    Spark's ``median`` collects every distinct value in one task. For columns that may exceed
    ``max_values`` distinct values, quantile sketches first narrow a bracket around the median,
    by roughly 300x per pass. Values are then clamped to that bracket, which preserves the median
    and bounds the number of distinct values to collect.
    """
    brackets = {column: (-math.inf, math.inf) for column in columns}
    pending_columns = (
        _find_high_cardinality_columns(rows, columns, max_values)
        if row_count > max_values
        else []
    )
    while pending_columns:
        sketches = rows.agg(
            *(_sketch(c, brackets[c]).alias(c) for c in pending_columns)
        ).first()
        narrowed = {
            c: _narrow_bracket(brackets[c], sketches[c])
            for c in pending_columns
            if sketches[c].inside > max_values
        }
        pending_columns = [
            column for column in narrowed if narrowed[column] != brackets[column]
        ]
        brackets |= narrowed
    medians = [
        median(_clamp(column, brackets[column])).alias(column) for column in columns
    ]
    return rows.agg(*medians).first().asDict()


def _find_high_cardinality_columns(
    rows: DataFrame, columns: Sequence[str], max_values: int
) -> list[str]:
    """Return columns whose cardinality may exceed ``max_values``, allowing for estimation error."""
    estimates = rows.agg(
        *(approx_count_distinct(column, 0.1) for column in columns)
    ).first()
    return [
        column
        for column, cardinality in zip(columns, estimates)
        if 2 * cardinality > max_values
    ]


def _clamp(column: str, bracket: Bracket) -> Column:
    value, (low, high) = col(column), bracket
    return when(value < low, low).when(value > high, high).otherwise(value)


def _sketch(column: str, bracket: Bracket) -> Column:
    value, (low, high) = col(column), bracket
    in_range_value = when((value > low) & (value < high), value)
    fractions = ", ".join(f"{step / _GRID_STEPS}D" for step in range(_GRID_STEPS + 1))
    return struct(
        count(value).alias("total"),
        count_if(value <= low).alias("below"),
        count(in_range_value).alias("inside"),
        percentile_approx(
            in_range_value, expr(f"array({fractions})"), _SKETCH_ACCURACY
        ).alias("grid"),
    )


def _narrow_bracket(bracket: Bracket, sketch: Row) -> Bracket:
    """Return the grid points around the two middle ranks, padded by one step for sketch error."""

    def get_grid_position(rank: int) -> float:
        return (rank - sketch.below) / sketch.inside * _GRID_STEPS

    low_index = min(
        math.floor(get_grid_position((sketch.total + 1) // 2)) - 1, _GRID_STEPS
    )
    high_index = max(math.ceil(get_grid_position(sketch.total // 2 + 1)) + 1, 0)
    return (
        sketch.grid[low_index] if low_index >= 0 else bracket[0],
        sketch.grid[high_index] if high_index <= _GRID_STEPS else bracket[1],
    )
