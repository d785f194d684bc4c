"""MERGE operations for Parquet tables: insert-only, upsert with a change log, and upsert by day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from wardlake.operators.joins import KeyFilter, null_safe_join
from wardlake.sources.scratch import materialized
from wardlake.sources.tables import AppendTable, DailyTable, SnapshotTable

CHANGE_TYPE = "change_type"
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"

# Loads up to this size also compact the day partitions they touch, to avoid small-file buildup.
MAX_COMPACTING_CHANGES = 100_000
# Larger loads spanning at most this many days produce large files without repartitioning by day.
MAX_DAYS_WITHOUT_REPARTITION = 64


class MergeError(ValueError):
    """The source or target failed merge validation; nothing was written."""


def require_same_columns(target: Sequence[str], source: Sequence[str]) -> None:
    """Raise ``MergeError`` if the source and target column names differ, ignoring order."""
    if set(target) != set(source):
        raise MergeError(
            f"columns differ: only the target has {sorted(set(target) - set(source))}, "
            f"only the load has {sorted(set(source) - set(target))}"
        )


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def require_valid_keys(rows: DataFrame, keys: Sequence[str], side: str) -> int:
    """Return the row count, raising ``MergeError`` if any key is duplicated or contains a null."""
    is_invalid = (col("count") > 1) | any_null(keys)
    total, invalid_count = (
        rows.groupBy(*keys).count().agg(count("*"), count_if(is_invalid)).first()
    )
    if invalid_count:
        raise MergeError(
            f"the {side} has {invalid_count} repeated or null keys of {list(keys)}"
        )
    return total


def insert_new(table: AppendTable, source_df: DataFrame, keys: Sequence[str]) -> int:
    """Append rows whose key is not in the table, and return the number inserted.

    Creates the table if it is missing. Existing rows are never updated, so retries are idempotent
    and a source with no new keys leaves the table unchanged. Only the target's key columns are
    read, and the source is computed once.
    """
    exists = table.exists()
    if exists:
        target_df = table.read()
        require_same_columns(target_df.columns, source_df.columns)
        require_valid_keys(target_df, keys, "target")
        source_df = source_df.join(target_df.select(*keys), list(keys), "left_anti").to(
            target_df.schema
        )
    with materialized(source_df) as new_df:
        inserted_count = require_valid_keys(new_df, keys, "load")
        if inserted_count or not exists:
            table.append(new_df)
    return inserted_count


def compute_changes(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change records for upserting ``source_df``, using null-safe value comparison.

    A new key produces an insert; a key with changed values produces a preimage and a postimage.
    """
    value_columns = [column for column in source_df.columns if column not in keys]
    old, new = col("_old"), col("_new")

    def build_change(change_type: str, image: Column) -> Column:
        return struct(lit(change_type).alias(CHANGE_TYPE), image.alias("_image"))

    changes = when(old.isNull(), array(build_change(INSERT, new))).otherwise(
        array(build_change(PREIMAGE, old), build_change(POSTIMAGE, new))
    )
    return (
        source_df.select(*keys, struct(*value_columns).alias("_new"))
        .join(
            target_df.select(*keys, struct(*value_columns).alias("_old")),
            list(keys),
            "left",
        )
        .filter(~old.eqNullSafe(new))
        .select(*keys, inline(changes))
        .select(CHANGE_TYPE, *keys, "_image.*")
    )


def upsert_with_change_log(
    table: SnapshotTable,
    change_log: AppendTable,
    source_df: DataFrame,
    keys: Sequence[str],
    tag: Column,
) -> None:
    """Insert new keys and update changed rows, with no deletes; ``tag`` labels the change records.

    Changes are logged first, and the next table version is built from the log. If a load fails
    between the two steps, the previous version stays readable and the next load applies the
    pending changes.
    """
    if table.exists():
        require_same_columns(table.schema().fieldNames(), source_df.columns)
    _apply_change_log(table, change_log, keys, source_df.columns)
    with materialized(source_df) as staged_df:
        require_valid_keys(staged_df, keys, "load")
        target_df = table.read() if table.exists() else staged_df.limit(0)
        batch_id = max(table.next_number(), change_log.next_number())
        change_log.append(
            compute_changes(target_df, staged_df, keys).select(tag, "*"), batch_id
        )
    _apply_change_log(table, change_log, keys, source_df.columns)


def _apply_change_log(
    table: SnapshotTable,
    change_log: AppendTable,
    keys: Sequence[str],
    columns: list[str],
) -> None:
    """Apply pending change log batches, using the last batch ID as the new table version."""
    if not (pending_batches := range(table.next_number(), change_log.next_number())):
        return
    upserts_df = (
        change_log.read_writes(pending_batches)
        .filter(col(CHANGE_TYPE) != PREIMAGE)
        .select(columns)
    )
    if not table.exists():
        table.replace(upserts_df, pending_batches[-1])
    elif not upserts_df.isEmpty():
        unchanged_df = table.read().join(
            upserts_df.select(*keys), list(keys), "left_anti"
        )
        table.replace(upserts_df.unionByName(unchanged_df), pending_batches[-1])


def count_by_day(rows: DataFrame, day: Column) -> dict[str, int]:
    """Return row counts keyed by ISO date."""
    return dict(rows.groupBy(day.cast("string")).count().collect())


def should_repartition_by_day(rows_per_day: Mapping[str, int]) -> bool:
    """Return whether a load needs repartitioning by day to avoid writing many small files."""
    is_small = sum(rows_per_day.values()) <= MAX_COMPACTING_CHANGES
    return is_small or len(rows_per_day) > MAX_DAYS_WITHOUT_REPARTITION


def upsert_day_partitions(
    table: DailyTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    day: Column,
    version: int,
    order: Sequence[str] = (),
) -> None:
    """Upsert rows by key, rewriting only the affected day partitions.

    A key must always map to the same day. Key comparison is null-safe.
    """
    if not table.exists():
        table.replace_days(changes_df, day, version, order)
        return
    with materialized(changes_df, compression="zstd") as staged_df:
        rows_per_day = count_by_day(staged_df, day)
        target_df, unaffected_df = table.read_days(rows_per_day), None
        if (change_count := sum(rows_per_day.values())) > MAX_COMPACTING_CHANGES:
            key_filter = KeyFilter(staged_df, keys, change_count)
            target_df, unaffected_df = key_filter.possible(
                target_df
            ), key_filter.others(target_df)
        unchanged_df = null_safe_join(
            target_df, staged_df.select(*keys), keys, "left_anti"
        )
        repartition = should_repartition_by_day(rows_per_day)
        table.replace_days(
            unchanged_df.unionByName(staged_df),
            day,
            version,
            order,
            unaffected_df,
            repartition,
        )
