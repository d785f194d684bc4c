"""Tests that landing multiple runs in one write does not buffer records in memory."""

from tests.building import at, records, values
from tests.usage import usage
from wardlake import session
from wardlake.feeds import VITALS
from wardlake.sources.landing import LandingArea
from wardlake.sources.replay import delivery_by_landing_day


def make_interleaved_records(spark):
    return records(
        spark, VITALS, *({"landed_at": at(days=n % 4)} for n in range(12))
    ).coalesce(1)


def test_runs_are_landed_without_sorting(spark, root):
    with usage(spark) as metrics:
        assert (
            len(
                LandingArea(root).publish(
                    {VITALS: make_interleaved_records(spark)}, delivery_by_landing_day()
                )
            )
            == 4
        )
    assert (metrics["written"], metrics["memory"]) == (12, 0)


def test_no_data_loss_when_runs_exceed_max_open_files(spark, root, monkeypatch):
    monkeypatch.setattr(session, "MAX_OPEN_FILES", 2)
    landing = LandingArea(root)
    vitals_df = make_interleaved_records(spark)
    assert len(landing.publish({VITALS: vitals_df}, delivery_by_landing_day())) == 4
    assert values(landing.read(VITALS), *vitals_df.columns) == values(vitals_df)
