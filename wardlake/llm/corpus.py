"""Corpus table readers and fold assignment for train/evaluation splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when, xxhash64

from wardlake.operators.layout import spread


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` (CRC-32 of its string form); false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an ID.

    The column is nullable to match its schema once written, so a struct join key containing it has
    the same type on both sides. Otherwise Spark would cast the key and shuffle the text again.
    """
    return when(col("text").isNotNull(), xxhash64("text")).alias("text_hash")
