"""Tests that staging replay batches does not buffer records in memory."""

from tests.building import at, records, values
from tests.usage import usage
from wardlake.feeds import VITALS
from wardlake.sources.replay import delivery_by_landing_day, replay_as_batches
from wardlake.sources.tables import AppendTable


def test_replay_batches_are_staged_without_sorting(spark, root):
    vitals_df = records(
        spark, VITALS, *({"landed_at": at(days=n % 4)} for n in range(12))
    ).coalesce(1)
    raw = AppendTable(root)
    with usage(spark) as metrics:
        replay_as_batches(
            {VITALS: raw}, {VITALS: vitals_df}, delivery_by_landing_day(), lambda: None
        )
    assert (metrics["written"], metrics["memory"]) == (12, 0)
    assert len(raw.numbers()) == 4 and values(raw.read()) == values(vitals_df)
