"""Companion array columns for ML vector columns.

Building or reading a ``pyspark.ml`` vector deserializes and reserializes each row. To avoid that
cost, a DataFrame may also hold the values as an array; Spark prunes whichever column is unused.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def array_column_name(vector_col: str) -> str:
    """Return the name of a vector column's companion array column."""
    return f"_{vector_col}_array"


def as_array(df: DataFrame, vector_col: str) -> Column:
    """Return a vector column as an array, using its companion array column if present."""
    array_col = array_column_name(vector_col)
    return (
        col(array_col) if array_col in df.columns else vector_to_array(col(vector_col))
    )
