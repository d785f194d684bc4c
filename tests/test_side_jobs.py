"""Tests that concurrent jobs are isolated and do not block each other."""

from functools import partial
from threading import Barrier, Event

import pytest

from tests.building import at, records
from wardlake.feeds import TRIAGE
from wardlake.plans import queries, refresh
from wardlake.session import run_concurrently, side_jobs
from wardlake.sources.landing import LandingArea
from wardlake.sources.warehouse import Warehouse


def test_concurrent_jobs_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def set_and_get_description(name):
        spark.sparkContext.setJobDescription(name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.job.description")

    assert run_concurrently(
        spark, [partial(set_and_get_description, name) for name in "ab"]
    ) == ["a", "b"]


def test_side_job_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), side_jobs(spark) as submit:
        submit(lambda: 1 / 0)


def test_downstream_job_reads_silver_during_gold_update(spark, root, monkeypatch):
    landing = LandingArea(root / "landing")
    warehouse = Warehouse(root)
    read_done = Event()
    landing.publish({TRIAGE: records(spark, TRIAGE, {}, {})}, "r1")
    results = []

    def count_silver_rows():
        results.append(warehouse.silver[TRIAGE].read().count())
        read_done.set()

    monkeypatch.setattr(
        refresh, "update_gold", lambda *_: results.append(read_done.wait(120))
    )
    refresh.Refresh(landing, warehouse).run(at(), {TRIAGE: count_silver_rows})
    assert results == [2, True]


def test_ledger_run_trains_without_waiting_for_gold(spark, empty_dir, monkeypatch):
    trained = Event()

    def wait_then_interrupt(*_):
        trained.wait(60)
        raise InterruptedError

    monkeypatch.setattr(queries.DailyRun, "train_and_score", lambda _: trained.set())
    monkeypatch.setattr(refresh, "update_gold", wait_then_interrupt)
    with pytest.raises(InterruptedError):
        queries.daily_run_ledger(spark, empty_dir)
    assert trained.is_set()
