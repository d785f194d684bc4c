"""Jobs that load data into a landing area, under ``out_dir`` or in a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.feeds import VITALS
from wardlake.operators.layout import spread
from wardlake.sources.dataset import Dataset
from wardlake.sources.drop_folder import MONITORING_UPLOADS_FOLDER
from wardlake.sources.landing import LandingArea, landing_inventory
from wardlake.sources.monitoring_csv import (
    MONITORING_HEADERS,
    as_vitals_events,
    normalize_csv,
)
from wardlake.sources.replay import DELIVERY_COLUMN, delivery_by_landing_day
from wardlake.sources.scratch import materialize, resolve_output_folder


def publish_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the four feeds as one run per day and return an inventory of the written files."""
    landing = LandingArea(resolve_output_folder(spark, out_dir) / "landing")
    feeds = Dataset(spark, data_dir).feeds().items()
    records = {
        feed: df.select(*feed.fields, delivery_by_landing_day().alias(DELIVERY_COLUMN))
        for feed, df in feeds
    }
    landing.publish(records, col(DELIVERY_COLUMN))
    return landing_inventory(landing)


def normalize_monitoring_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str = "uploads",
) -> DataFrame:
    """Normalize monitoring CSV uploads to the vitals schema and publish them as vitals events."""
    lines_df = Dataset(spark, data_dir).table("landing_lines")
    uploads_df = lines_df.filter(col("file_path").startswith(MONITORING_UPLOADS_FOLDER))
    readings_df = materialize(
        normalize_csv(spread(uploads_df), MONITORING_HEADERS, VITALS.schema)
    )
    landing = LandingArea(resolve_output_folder(spark, out_dir) / "landing")
    landing.publish({VITALS: as_vitals_events(readings_df)}, run_id)
    return readings_df
