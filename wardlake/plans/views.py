"""Catalog views that expose warehouse tables by name to SQL users and dashboards."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlake.feeds import TRIAGE
from wardlake.ml.monitoring import CURRENT_PREDICTIONS_SQL, MODEL_QUALITY_SQL
from wardlake.operators.joins import union_all
from wardlake.session import run_concurrently
from wardlake.sources.tables import Table
from wardlake.sources.warehouse import Warehouse

SCHEMA_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


@dataclass(frozen=True)
class ViewLayout:
    """Catalog schema names by layer. Views in a shared schema are prefixed with their layer."""

    bronze: str
    silver: str
    gold: str

    def __post_init__(self) -> None:
        for schema in self.schemas:
            if not SCHEMA_NAME.fullmatch(schema):
                raise ValueError(
                    f"a schema name has letters, digits and '_', and no digit first: {schema!r}"
                )

    @classmethod
    def split(cls, prefix: str) -> ViewLayout:
        """Create a layout with one schema per layer, e.g. ``prefix_silver.vitals``."""
        return cls(f"{prefix}_bronze", f"{prefix}_silver", f"{prefix}_gold")

    @classmethod
    def unified(cls, schema: str) -> ViewLayout:
        """Create a layout with one schema for all layers, e.g. ``schema.silver_vitals``."""
        return cls(schema, schema, schema)

    @property
    def schemas(self) -> list[str]:
        return [self.bronze, self.silver, self.gold]

    def qualified(self, layer: str, view: str) -> str:
        schema = getattr(self, layer)
        is_shared = self.schemas.count(schema) > 1
        return f"`{schema}`.`{layer}_{view}`" if is_shared else f"`{schema}`.`{view}`"


Views = dict[tuple[str, str], str]


def publish_views(warehouse: Warehouse, layout: ViewLayout) -> Views:
    """Create or replace the layer views and return their qualified names, keyed by (layer, view).

    Views copy no data and reflect each refresh without being republished. The two prediction
    views are only created if the prediction table exists.
    """

    def build_select_sql(columns: list[str], table: Table) -> str:
        return f"SELECT {', '.join(columns)} FROM ({table.as_sql()})"

    quarantine_cols = [*TRIAGE.fields, "rejection_reason"]
    definitions = {
        **{
            ("bronze", f.name): build_select_sql(f.fields, table)
            for f, table in warehouse.bronze.items()
        },
        **{
            ("silver", feed.name): table.as_sql()
            for feed, table in warehouse.silver.items()
        },
        ("silver", "triage_quarantine"): build_select_sql(
            quarantine_cols, warehouse.quarantine
        ),
        ("silver", "patient_location_history"): warehouse.history.as_sql(),
        **{("gold", name): table.as_sql() for name, table in warehouse.gold.items()},
    }
    if warehouse.predictions.exists():
        inputs = {
            "predictions": warehouse.predictions,
            "training": warehouse.gold["triage_training"],
            "patients": warehouse.gold["patient_360"],
        }
        relations = {name: f"({table.as_sql()})" for name, table in inputs.items()}
        definitions |= {
            ("gold", "triage_model_quality"): MODEL_QUALITY_SQL.format(**relations),
            ("gold", "triage_predictions_current"): CURRENT_PREDICTIONS_SQL.format(
                **relations
            ),
        }
    return _create_views(warehouse, layout, definitions)


def publish_catalog(warehouse: Warehouse, layout: ViewLayout) -> Views:
    """Run ``publish_views`` and add views for any existing prediction and text tables."""
    tables = {
        "triage_predictions": warehouse.predictions,
        "policy_chunks": warehouse.policy_chunks,
        "chief_complaint_categories": warehouse.complaint_categories,
    }
    extra_views = {
        ("gold", name): table.as_sql()
        for name, table in tables.items()
        if table.exists()
    }
    return publish_views(warehouse, layout) | _create_views(
        warehouse, layout, extra_views
    )


def count_rows(spark: SparkSession, views: Views) -> DataFrame:
    """Query each view and return its ``layer``, ``view_name`` and ``row_count``."""
    queries = (
        f"SELECT '{layer}' AS layer, '{view}' AS view_name, count(*) AS row_count FROM {name}"
        for (layer, view), name in views.items()
    )
    return union_all(
        run_concurrently(spark, [partial(spark.sql, query) for query in queries])
    )


def _create_views(
    warehouse: Warehouse, layout: ViewLayout, definitions: Views
) -> Views:
    spark = warehouse.spark
    for schema in set(layout.schemas):
        location = (
            (warehouse.root / "schemas" / schema).absolute_uri().replace("'", r"\'")
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")
    names = {view: layout.qualified(*view) for view in definitions}
    statements = (
        f"CREATE OR REPLACE VIEW {names[view]} AS {sql}"
        for view, sql in definitions.items()
    )
    run_concurrently(spark, [partial(spark.sql, statement) for statement in statements])
    return names
