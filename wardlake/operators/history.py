"""SCD Type 2 history: each event creates a version that is valid until the key's next event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.operators.joins import null_safe_join
from wardlake.operators.sequence import with_next

START, END = "start_at", "end_at"


def build_versions(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each event's half-open validity interval; a key's latest version has a null end.

    ``order_by`` must start with the event time. Tied timestamps produce zero-length versions.
    """
    timestamp_col = order_by[0]
    versions = with_next(events, keys, order_by, timestamp_col, END)
    return versions.select(*events.columns, col(timestamp_col).alias(START), END)


def revise_versions(
    history: DataFrame, events: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the versions to upsert into ``history`` for new, possibly out-of-order ``events``.

    Includes the new events' versions and rebuilds the stored versions that had not ended before
    their key's earliest new event. Older versions cannot change and are excluded.
    """
    earliest = events.groupBy(*keys).agg(F.min(order_by[0]).alias("_earliest"))
    affected = null_safe_join(history, earliest, keys, "inner").filter(
        col(END).isNull() | (col(END) >= col("_earliest"))
    )
    return build_versions(
        events.unionByName(affected.select(events.columns)), keys, order_by
    )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter(col(END).isNull())
