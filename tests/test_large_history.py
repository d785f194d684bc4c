"""Test that a large batch merges into history without a second shuffle unless it spans many days."""

import pytest

from tests.building import at, records, values
from wardlake.feeds import ADT
from wardlake.layers.silver import build_location_history
from wardlake.operators import merge
from wardlake.sources.tables import AppendTable, DailyTable
from wardlake.streaming.dedup import SilverWriter
from wardlake.streaming.locations import merge_history


@pytest.mark.parametrize("days, gathered", [(3, False), (70, True)])
def test_merge_rebalances_by_day_only_when_batch_spans_many_days(
    spark, root, monkeypatch, stored_plans, days, gathered
):
    monkeypatch.setattr(merge, "MAX_COMPACTING_CHANGES", 0)
    silver = AppendTable(root / "silver")
    history = DailyTable(root / "history")
    for batch_id in range(2):
        df = records(
            spark, ADT, *({"event_ts": at(batch_id, days=day)} for day in range(days))
        )
        merge_history(history, SilverWriter(ADT, silver).append(df, batch_id), batch_id)
        assert ("REBALANCE" in stored_plans[-1]) == gathered
    assert values(history.read()) == values(build_location_history(silver.read()))
