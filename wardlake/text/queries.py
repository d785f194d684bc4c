"""Entry points that run the text jobs on a folder of input tables.

Jobs that persist a table write it to the warehouse under ``out_dir``, or to a scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.feeds import COMPLAINTS
from wardlake.layers.access import open_layers
from wardlake.operators.layout import spread
from wardlake.sources.dataset import Dataset
from wardlake.sources.warehouse import Warehouse, open_warehouse
from wardlake.text import chunks, complaints


def _load_complaints_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    layers = open_layers(spark, data_dir)
    return layers.silver(COMPLAINTS), layers.table("complaint_lexicon")


def complaint_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per keyword group using ordered substring rules."""
    return complaints.keyword_counts(open_layers(spark, data_dir).silver(COMPLAINTS))


def complaint_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign a clinical category to each distinct complaint text, storing each text once."""
    table = open_warehouse(spark, out_dir).complaint_categories
    return complaints.update_categories(
        table, *_load_complaints_and_lexicon(spark, data_dir)
    )


def complaint_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints and distinct texts per clinical category."""
    return complaints.category_counts(*_load_complaints_and_lexicon(spark, data_dir))


def extract_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a body part, a symptom and a severity hint from each complaint."""
    return complaints.extract_terms(*_load_complaints_and_lexicon(spark, data_dir))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into two-sentence chunks with stable ids."""
    chunked = chunks.split_into_chunks(
        spread(Dataset(spark, data_dir).table("documents")), "doc_id", "text"
    )
    return chunked.select("chunk_id", "doc_id", "chunk_no", "text", "source")


def _build_policy_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    warehouse = open_warehouse(spark, out_dir)
    policies = Dataset(spark, data_dir).table("policy_documents")
    chunks.load_policies(warehouse.policy_chunks, warehouse.policy_chunk_log, policies)
    return warehouse


def policy_chunk_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert policy chunks in publication date order and return the resulting table."""
    return _build_policy_warehouse(spark, data_dir, out_dir).policy_chunks.read()


def policy_chunk_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the change log of policy chunks inserted or updated by each load."""
    return _build_policy_warehouse(spark, data_dir, out_dir).policy_chunk_log.read()
