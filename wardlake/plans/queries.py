"""Entry points that run the warehouse jobs on a directory of input tables.

The warehouse and its landing area are stored under ``out_dir``, or in a scratch directory.
"""

from __future__ import annotations

import zlib
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from wardlake.feeds import COMPLAINTS, TRIAGE
from wardlake.ml.queries import SECOND_LOAD_FROM
from wardlake.ml.scoring import split_into_two_loads, merge_prediction_load
from wardlake.plans import views
from wardlake.plans.continuous import ContinuousRefresh
from wardlake.plans.daily import DailyRun
from wardlake.plans.refresh import Refresh, backfill
from wardlake.quality.validation import asset_status
from wardlake.session import run_concurrently
from wardlake.sources.dataset import DEFAULT_CLOCK, Dataset
from wardlake.sources.fingerprints import require_same_rows
from wardlake.sources.landing import LandingArea
from wardlake.sources.replay import delivery_by_cutoff, replay_as_files
from wardlake.sources.scratch import materialize
from wardlake.sources.warehouse import Warehouse, open_warehouse
from wardlake.streaming.dedup import Lateness
from wardlake.streaming.job import INITIAL_BATCH
from wardlake.text.chunks import load_policies
from wardlake.text.complaints import update_categories

# Cutoff that splits the archived feeds into two deliveries for replay.
SECOND_DELIVERY_FROM = datetime(2026, 3, 13, tzinfo=UTC)


def _get_landing_area(warehouse: Warehouse) -> LandingArea:
    return LandingArea(warehouse.root / "landing")


def _isolated_view_layout(warehouse: Warehouse) -> views.ViewLayout:
    """Derive schema names from the warehouse path to avoid replacing another warehouse's views."""
    return views.ViewLayout.split(
        f"wardlake_{zlib.crc32(warehouse.root.uri.encode()):08x}"
    )


def lakehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_delivery_from: datetime = SECOND_DELIVERY_FROM,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Land the feeds in two deliveries, refresh after each, and return the patient snapshot."""
    warehouse = open_warehouse(spark, out_dir)
    refresh = Refresh(_get_landing_area(warehouse), warehouse)
    feeds = Dataset(spark, data_dir).feeds()
    plan = delivery_by_cutoff(second_delivery_from)
    replay_as_files(refresh.landing, feeds, plan, lambda: refresh.run(as_of))
    return warehouse.gold["patient_360"].read()


def continuous_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_delivery_from: datetime = SECOND_DELIVERY_FROM,
    lateness: Lateness | None = Lateness(),
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Keep the streams running while two deliveries land, and return the final patient snapshot.

    The result matches ``lakehouse_refresh``, or a full rebuild if ``lateness`` is None.
    """
    warehouse = open_warehouse(spark, out_dir)
    refresh = Refresh(_get_landing_area(warehouse), warehouse, lateness)
    feeds = Dataset(spark, data_dir).feeds()
    plan = delivery_by_cutoff(second_delivery_from)
    with ContinuousRefresh(
        refresh, timedelta(milliseconds=200), lambda: as_of
    ) as service:
        replay_as_files(refresh.landing, feeds, plan, service.wait_until_current)
    return warehouse.gold["patient_360"].read()


def publish_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: views.ViewLayout | None = None,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Backfill a warehouse, publish its views, and return the row count of each view."""
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, out_dir)
    backfill(warehouse, dataset.feeds(), as_of)
    if dataset.has("stored_predictions"):
        table = warehouse.predictions
        predictions_df = dataset.table("stored_predictions")
        if table.exists():
            require_same_rows(table.read(), predictions_df, table.location.uri)
        table.append(predictions_df, INITIAL_BATCH)
    return views.count_rows(
        spark,
        views.publish_views(warehouse, layout or _isolated_view_layout(warehouse)),
    )


def live_sql_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: views.ViewLayout | None = None,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Publish the SQL catalog once, and query its row counts before and after a second load."""
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, out_dir)
    refresh = Refresh(_get_landing_area(warehouse), warehouse)
    prediction_loads = split_into_two_loads(
        dataset.table("stored_predictions"), SECOND_LOAD_FROM
    )

    def load_stage(stage: int) -> None:
        def filter_to_stage(df: DataFrame, column: str, cutoff: date) -> DataFrame:
            return df.filter((col(column) < cutoff) == (stage == 1))

        def load_events() -> None:
            feeds = {
                f: filter_to_stage(df, "landed_at", SECOND_DELIVERY_FROM)
                for f, df in dataset.feeds().items()
            }
            refresh.landing.ensure_published(feeds, f"{stage:03d}")
            refresh.run(as_of)
            complaints_df = warehouse.silver[COMPLAINTS].read()
            lexicon_df = dataset.table("complaint_lexicon")
            update_categories(warehouse.complaint_categories, complaints_df, lexicon_df)

        policies_df = filter_to_stage(
            dataset.table("policy_documents"),
            "published_on",
            SECOND_DELIVERY_FROM.date(),
        )
        merge_predictions = partial(
            merge_prediction_load, warehouse.predictions, prediction_loads[stage - 1]
        )
        upsert_policies = partial(
            load_policies, warehouse.policy_chunks, warehouse.policy_chunk_log
        )
        run_concurrently(
            spark,
            [load_events, merge_predictions, partial(upsert_policies, policies_df)],
        )

    def snapshot_row_counts(stage: int) -> DataFrame:
        return materialize(
            views.count_rows(spark, view_names).select(lit(stage).alias("stage"), "*")
        )

    load_stage(1)
    view_names = views.publish_catalog(
        warehouse, layout or _isolated_view_layout(warehouse)
    )
    initial_counts_df = snapshot_row_counts(1)
    load_stage(2)
    return initial_counts_df.unionByName(snapshot_row_counts(2))


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: views.ViewLayout | None = None,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Run the full daily pipeline for the date of ``as_of``, and return the size of every asset.

    The validation report is stored in the warehouse and logged; failed checks do not raise.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, out_dir)
    DailyRun(
        dataset,
        _get_landing_area(warehouse),
        warehouse,
        layout or _isolated_view_layout(warehouse),
        as_of,
    ).run()
    return asset_status(spark, warehouse.snapshot(), warehouse.assets())


def daily_run_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_delivery_from: datetime = SECOND_DELIVERY_FROM,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Execute two daily runs on one warehouse, and return each run's per-table row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, out_dir)
    is_first_delivery = col("landed_at") < second_delivery_from
    runs = [
        DailyRun(
            dataset,
            _get_landing_area(warehouse),
            warehouse,
            _isolated_view_layout(warehouse),
            run_time,
            delivery_filter,
        )
        for run_time, delivery_filter in (
            (second_delivery_from, is_first_delivery),
            (as_of, ~is_first_delivery),
        )
    ]
    for run in runs:
        run.land()
        run.refresh({TRIAGE: run.train_and_score})
        run.validate()
    run_no = array_position(lit([run.run_id for run in runs]), col("run_id")).cast(
        "int"
    )
    return (
        warehouse.run_ledger.read().select(run_no.alias("run_no"), "*").drop("run_id")
    )
