"""DataFrame repartitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

_COPIES_PER_BUNDLE = 10_000
_ROW_GROUP_BYTES = 128 << 20


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores before expensive per-row work.

    A Parquet file with a single row group can be read by only one task. Larger tables and those
    with many files are already read in parallel, so they are returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < 2 * len(df.inputFiles()) <= num_cores:
        return df
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(num_cores)
        if 2 * size_bytes <= num_cores * _ROW_GROUP_BYTES
        else df
    )


def repartition_deterministically(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort rows so that their partition and order depend only on their values.

    Duplicate rows are shuffled in bundles, each stored as one row with a count. Each bundle of a
    very frequent row is hashed to a partition independently to avoid skew.
    """
    columns = df.columns
    bundle_starts = sequence(lit(0), col("_copies") - 1, lit(_COPIES_PER_BUNDLE))
    bundle_size = least(col("_copies") - col("_start"), lit(_COPIES_PER_BUNDLE))
    return (
        df.groupBy(columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_start", explode(bundle_starts))
        .withColumn("_place", xxhash64(*columns, "_start"))
        .repartition(num_partitions, "_place")
        .sortWithinPartitions("_place", *columns)
        .withColumn("_copy", explode(sequence(lit(1), bundle_size)))
        .select(columns)
    )
