"""Join and union helpers that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 8-byte key hashes to broadcast: about 60 MB as a hash table on each executor.
MAX_BROADCAST_KEYS = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame, one_per_key: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-key aggregate to rows whose join keys may be skewed.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. An aggregate on the join keys doesn't: Spark reuses its partitioning, and the
    hot key ends up in one task. Null-safe keys hash differently, which forces another shuffle of
    the small side and lets the large side be split. Null keys match each other.
    """
    return null_safe_join(rows, one_per_key, keys, how)


@dataclass(frozen=True)
class KeyFilter:
    """Splits existing rows by whether their key may be in a batch, without shuffling them.

    A small batch's key hashes are broadcast. Batches over ``MAX_BROADCAST_KEYS`` rows use a Bloom
    filter of that many words, whose false positive rate is about 5% at ten times that size and
    approaches 100% as it saturates. Either way, rows with the same key stay together.
    """

    batch: DataFrame
    keys: Sequence[str]
    batch_rows: int

    def possible(self, existing: DataFrame) -> DataFrame:
        """Return all rows whose key is in the batch, possibly with false positives."""
        return self._join(existing, "left_semi")

    def others(self, existing: DataFrame) -> DataFrame:
        """Return exactly the rows that ``possible`` excludes."""
        return self._join(existing, "left_anti")

    def _join(self, existing: DataFrame, how: str) -> DataFrame:
        key_hash = xxhash64(*self.keys)
        if self.batch_rows <= MAX_BROADCAST_KEYS:
            batch_hashes = self.batch.select(key_hash.alias("_key_hash"))
            return existing.join(
                broadcast(batch_hashes), key_hash == col("_key_hash"), how
            )
        word_index = pmod(shiftright(key_hash, 18), lit(max(MAX_BROADCAST_KEYS, 1)))
        offsets = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        bloom_df = self.batch.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        condition = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return existing.join(broadcast(bloom_df), condition, how)


def prefilter(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], batch_rows: int
) -> DataFrame:
    """Drop existing rows whose key is definitely not in the batch; an exact join must follow."""
    return KeyFilter(batch, keys, batch_rows).possible(existing)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates with different columns into one row, without a join."""
    combined = union_all(aggregates)
    return combined.agg(*(F.max(column).alias(column) for column in combined.columns))
