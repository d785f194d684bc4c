"""Bed planning and audit queries over a warehouse or a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.beds import assignment, occupancy
from wardlake.feeds import ADT
from wardlake.layers.access import open_layers
from wardlake.sources.dataset import DEFAULT_CLOCK, Dataset
from wardlake.sources.scratch import materialize


def occupied_beds(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the beds occupied by open encounters with an event in the last 48 hours."""
    return occupancy.occupied_beds(open_layers(spark, data_dir).silver(ADT), as_of)


def bed_availability(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return occupied, free and total bed counts for each site and department."""
    pools_df = Dataset(spark, data_dir).table("bed_pools")
    return occupancy.bed_availability(pools_df, occupied_beds(spark, data_dir, as_of))


def assign_beds(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Assign each planned stay the lowest-numbered free bed in its pool, in request order."""
    dataset = Dataset(spark, data_dir)
    occupied_df = occupied_beds(spark, data_dir, as_of)
    return assignment.assign_beds(
        dataset.table("bed_requests"), dataset.table("bed_pools"), occupied_df
    )
