"""First-fit bed assignment for planned stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from wardlake.beds.occupancy import bed_id, match_beds_to_pools
from wardlake.operators.allocation import FIRST_WAVE_REQUESTS, allocate_first_fit
from wardlake.operators.calendar import FOREVER
from wardlake.operators.expectations import Rules, first_failed_rule, filter_valid_rows
from wardlake.operators.joins import lookup_join
from wardlake.operators.ranking import first_per_key
from wardlake.sources.scratch import materialize

POOL_KEY = ["site_id", "department"]

# Validation rules a request must pass before allocation, keyed by the outcome reported on failure.
_REQUEST_RULES: Rules = {
    "invalid_interval": "start_ts IS NOT NULL AND (end_ts IS NULL OR end_ts > start_ts)",
    "no_pool": "bed_prefix IS NOT NULL",
}


def assign_beds(
    requests_df: DataFrame,
    pools_df: DataFrame,
    occupied_df: DataFrame,
    wave_size: int = FIRST_WAVE_REQUESTS,
) -> DataFrame:
    """Assign each stay the lowest-numbered bed in its pool that is free for the entire stay.

    Stays are processed in request order. An open-ended stay holds its bed indefinitely, and beds
    in ``occupied_df`` are never assigned. The result has one row per request, with its ``bed_id``
    and an ``outcome`` that is either ``assigned`` or the rejection reason.
    """
    department_pools_df = first_per_key(pools_df, POOL_KEY, ["bed_prefix"])
    stays_df = materialize(
        lookup_join(requests_df.distinct(), department_pools_df, POOL_KEY)
    )
    valid_requests_df = filter_valid_rows(stays_df, _REQUEST_RULES).select(
        col("bed_prefix").alias("pool"),
        "request_id",
        unix_micros("start_ts").alias("start"),
        coalesce(unix_micros("end_ts"), lit(FOREVER)).alias("end"),
        col("bed_count").alias("capacity"),
    )
    allocations_df = allocate_first_fit(
        valid_requests_df,
        match_beds_to_pools(occupied_df, pools_df).toDF("pool", "unit"),
        wave_size,
    )
    rejection_reason = first_failed_rule(
        {**_REQUEST_RULES, "pool_full": "unit IS NOT NULL"}
    )
    return stays_df.join(allocations_df, "request_id", "left").select(
        *requests_df.columns,
        bed_id("bed_prefix", col("unit")).alias("bed_id"),
        coalesce(rejection_reason, lit("assigned")).alias("outcome"),
    )
