"""Count integer keys extracted from texts, and sum their lookup table values per text.

Key frequencies in text are highly skewed, so a bounded number of hot keys are broadcast to serve
most lookups map-side; all other keys go through a join. The split affects only the query plan,
so a table can grow with the corpus without dropping any entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from wardlake.llm.batches import (
    Columns,
    list_array,
    map_batches,
    map_texts,
    pieces,
    sanitize_text,
)
from wardlake.llm.words import segment_sums
from wardlake.sources.scratch import materialize

MAX_HOT_KEYS = 1 << 19
# Use smaller chunks than usual because every byte of text can produce a key.
_CHUNK_BYTES = 1 << 20

# Maps texts to a flat array of int64 keys and the offsets of each text's keys.
KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class _KeyCounter:
    """Counts per sorted distinct key, using memory proportional to the number of distinct keys."""

    def __init__(self):
        self.keys = self.uses = self.counts = np.empty(0, np.int64)

    def add(self, keys: np.ndarray, is_counted: bool) -> None:
        keys, occurrences = np.unique(keys, return_counts=True)
        indices = np.searchsorted(self.keys, keys)
        is_new = indices == np.searchsorted(self.keys, keys, "right")
        self.keys = np.insert(self.keys, indices[is_new], keys[is_new])
        self.uses, self.counts = (
            np.insert(n, indices[is_new], 0) for n in (self.uses, self.counts)
        )
        indices += np.cumsum(is_new) - is_new
        self.uses[indices] += occurrences
        self.counts[indices] += occurrences * is_counted


def count_keys(docs: DataFrame, key_fn: KeyFunction) -> DataFrame:
    """Count each ``key`` in all of ``docs.text`` (``uses``) and in ``counted`` rows (``count``)."""

    def count_batch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            counter = _KeyCounter()
            for chunk in pieces(batch, _CHUNK_BYTES):
                flags = chunk["counted"].to_numpy(zero_copy_only=False)
                for is_counted in (True, False):
                    counter.add(
                        key_fn(chunk["text"].filter(flags == is_counted))[0], is_counted
                    )
            yield {"key": counter.keys, "uses": counter.uses, "count": counter.counts}

    texts = docs.select(sanitize_text("text").alias("text"), "counted")
    return (
        map_batches(texts, count_batch_keys, "key long, uses long, count long")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class KeyTable:
    """A materialized table of ``key``, ``uses`` and ``values`` for every key in the input texts."""

    keys_of: KeyFunction
    rows: DataFrame
    values: Sequence[str]

    def head(self, limit: int) -> pd.DataFrame:
        """Return up to ``limit`` of the most frequent keys, using a histogram to avoid a sort."""
        frequency_bin = floor(log2("uses") * 4)
        histogram = self.rows.groupBy(frequency_bin.alias("level")).count().collect()
        min_bin, remaining = float("inf"), limit
        for row in sorted(histogram, reverse=True):
            if (remaining := remaining - row["count"]) < 0:
                break
            min_bin = row["level"]
        value_cols = (col(name).cast("double") for name in self.values)
        hot_keys = self.rows.where(frequency_bin >= min_bin).select("key", *value_cols)
        return hot_keys.toArrow().to_pandas().set_index("key")


def sum_lookup_values(
    docs: DataFrame, tables: Sequence[KeyTable], max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Replace ``text`` with the sum of each lookup value column over the text's keys."""
    hot_tables = docs.sparkSession.sparkContext.broadcast(
        [table.head(max_hot_keys) for table in tables]
    )
    key_functions = [table.keys_of for table in tables]
    tail_cols = [f"_tail_{i}" for i in range(len(tables))]

    def look_up_hot_keys(texts: pa.Array) -> Columns:
        columns = {}
        for tail_col, key_fn, hot_table in zip(
            tail_cols, key_functions, hot_tables.value
        ):
            keys, offsets = key_fn(texts)
            indices = hot_table.index.get_indexer(keys)
            for name, values in hot_table.items():
                # Missing keys have index -1, which selects the appended zero.
                columns[name] = segment_sums(np.append(values, 0.0)[indices], offsets)
            missing = np.flatnonzero(indices < 0)
            columns[tail_col] = list_array(
                keys[missing], np.searchsorted(missing, offsets)
            )
        return columns

    fields = [f"{name} double" for table in tables for name in table.values]
    fields += [f"{tail_col} array<long>" for tail_col in tail_cols]
    passthrough_cols = [name for name in docs.columns if name != "text"]
    hot_sums = map_texts("text", look_up_hot_keys, ", ".join(fields), _CHUNK_BYTES)
    partial_sums = docs.select(*passthrough_cols, hot_sums.alias("_sums"))
    partial_sums = materialize(
        partial_sums.select(
            *passthrough_cols, "_sums.*", monotonically_increasing_id().alias("_row")
        )
    )
    result = partial_sums.drop(*tail_cols)
    for tail_col, table in zip(tail_cols, tables):
        tail_sums = (
            partial_sums.select("_row", explode(tail_col).alias("key"))
            .join(table.rows, "key")
            .groupBy("_row")
            .agg(
                struct(*(F.sum(name).alias(name) for name in table.values)).alias(
                    "_rest"
                )
            )
        )
        totals = {
            name: col(name) + zeroifnull(f"_rest.{name}") for name in table.values
        }
        result = (
            result.join(tail_sums, "_row", "left").withColumns(totals).drop("_rest")
        )
    return result.drop("_row")
