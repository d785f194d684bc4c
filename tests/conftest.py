"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.building import get_physical_plan
from tests.odd_tables import write_edge_case_tables
from wardlake.session import build_session
from wardlake.sources.files import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession that exposes any dependence on time zone or row order.

    The time zone has a half-hour offset and daylight saving time. AQE partition coalescing is
    disabled so that even tiny shuffles reorder rows across partitions, as they would on a cluster.
    """
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", **spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, duplicates, ties, boundary values and messy text."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture
def root(spark, tmp_path) -> Location:
    """Return an empty per-test temporary directory."""
    return Location(spark, str(tmp_path))


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame the test writes to Parquet or checkpoints."""
    plans, df_class = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def capture_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    monkeypatch.setattr(df_class, "checkpoint", capture_and_checkpoint)
    return plans
