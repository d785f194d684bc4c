"""Helpers for applying NumPy functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.shipping import ship_library

# Target bytes of text per chunk. Intermediate arrays are tens of times larger.
# A text that exceeds this size starts a new chunk and is not split.
CHUNK_BYTES = 2 << 20

Columns = Mapping[str, "pa.Array | np.ndarray | list"]


def pieces(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // chunk_bytes)) + 1
    )
    for start, stop in pairwise([0, *split_indices, len(batch)]):
        yield batch.slice(start, stop - start)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of Arrow-convertible columns."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(apply, schema)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as a vectorized UDF, returning a struct that matches ``schema``.

    ``func`` receives only valid UTF-8, with nulls replaced by empty strings.
    """
    ship_library(SparkSession.active())
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        results = (func(chunk["text"]) for chunk in pieces(batch, chunk_bytes))
        batches = (
            pa.RecordBatch.from_pydict(columns, arrow_schema) for columns in results
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(apply, schema)(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))
