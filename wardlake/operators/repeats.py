"""Detection of rare duplicate keys without shuffling the full rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from wardlake.operators.joins import KeyFilter
from wardlake.session import small_splits
from wardlake.sources.scratch import materialized

# Up to this size, shuffling the whole batch is cheaper than finding its duplicate IDs first.
MAX_SHUFFLED_RECORDS = 100_000

# Collisions only add false-positive candidates, so a short hash is safe and reduces shuffle size.
_HASH_BITS = 40


@dataclass(frozen=True)
class DuplicateKeyFilter:
    """Splits rows into duplicate candidates and known unique rows, without a shuffle."""

    key_hash: Column
    repeated: KeyFilter

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return all rows with a duplicate key, possibly including false positives."""
        return self.repeated.possible(df.withColumn("_hash", self.key_hash)).drop(
            "_hash"
        )

    def unique(self, df: DataFrame) -> DataFrame:
        """Return the rows known to have a unique key: the exact complement of ``suspects``."""
        return self.repeated.others(df.withColumn("_hash", self.key_hash)).drop("_hash")


@contextmanager
def repeats_among(keys: DataFrame) -> Iterator[DuplicateKeyFilter]:
    """Yield a duplicate filter keyed on all columns of ``keys``, valid only within the context."""
    key_hash = shiftrightunsigned(xxhash64(*keys.columns), 64 - _HASH_BITS)
    counts_df = keys.groupBy(key_hash.alias("_hash")).count()
    duplicates_df = counts_df.filter(col("count") > 1).select("_hash")
    with small_splits(keys.sparkSession), materialized(duplicates_df) as hashes_df:
        yield DuplicateKeyFilter(
            key_hash, KeyFilter(hashes_df, ["_hash"], hashes_df.count())
        )
