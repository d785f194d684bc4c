"""Test the generic operators against brute-force implementations in plain Python."""

import math
import statistics
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from tests.building import at, make_df, get_physical_plan, values
from wardlake.functions.time import HOUR
from wardlake.operators import joins
from wardlake.operators.expectations import (
    first_failed_rule,
    filter_valid_rows,
    rule_metrics,
)
from wardlake.operators.intervals import (
    explode_range,
    find_overlapping_pairs,
    count_active_intervals,
)
from wardlake.operators.layout import repartition_deterministically
from wardlake.operators.quantiles import exact_medians
from wardlake.operators.ranking import latest_per_key
from wardlake.operators.sequence import asof_join, with_next, with_previous
from wardlake.operators.totals import with_exclusive_running_total

EVENTS_SCHEMA = "key string, ts timestamp, id int, value int"


def random_events(seed, count=300):
    rng = Random(seed)
    keys = ["hot"] * 5 + ["a", "b", None]
    return [
        (
            rng.choice(keys),
            at(seconds=rng.randrange(40) ** 2),
            n,
            rng.choice([n, n, None]),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize("slice_rows", [1, 7, 1_000])
def test_lead_and_lag_cross_slice_boundaries(spark, slice_rows):
    events = random_events(1)
    df = make_df(spark, EVENTS_SCHEMA, events)
    df = with_next(df, ["key"], ["ts", "id"], "value", "after", slice_rows)
    df = with_previous(df, ["key"], ["ts", "id"], "value", "before", slice_rows)

    expected = []
    for _, group in groupby(
        sorted(events, key=lambda e: (str(e[0]), e[1:3])), lambda e: e[0]
    ):
        _, _, ids, group_values = zip(*group)
        expected += zip(ids, [None, *group_values], [*group_values[1:], None])
    assert values(df, "id", "before", "after") == sorted(expected)


@pytest.mark.parametrize("slice_rows", [1, 7, 1_000])
def test_asof_join_matches_latest_change_even_if_value_is_null(spark, slice_rows):
    rows = random_events(2)
    changes = random_events(3, count=40)
    joined_df = asof_join(
        make_df(spark, EVENTS_SCHEMA, rows).drop("value"),
        make_df(spark, EVENTS_SCHEMA, changes),
        ["key"],
        ["ts", "id"],
        ["value"],
        slice_rows,
    )

    def get_value_asof(key, ts):
        prior_changes = [
            c[1:] for c in changes if key is not None and c[0] == key and c[1] <= ts
        ]
        return max(prior_changes)[2] if prior_changes else None

    assert values(joined_df, "id", "value") == [
        (n, get_value_asof(key, ts)) for key, ts, n, _ in rows
    ]


def test_latest_per_key_reduces_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", col("id") % 2)
    latest_df = latest_per_key(df, ["key"], ["id"])
    assert "Partial" in get_physical_plan(latest_df).split("Exchange")[1]
    assert values(latest_df, "id") == [98, 99]


def random_intervals(seed, count):
    rng = Random(seed)
    lengths = [timedelta(microseconds=n) for n in (0, 1, 16, 2**32, 2**32 - 1)] + [
        HOUR,
        90 * HOUR,
    ]
    starts = [at(rng.randrange(-count, count) / 2) for _ in range(count)]
    return [
        (
            rng.choice("aaaaaaab"),
            n,
            start,
            start + rng.choice(lengths) if n % 97 else None,
        )
        for n, start in enumerate(starts)
    ]


@pytest.mark.parametrize("block", [3, 1_000])
def test_overlapping_pairs_match_brute_force_for_skewed_key(spark, block):
    intervals = random_intervals(4, 1_300)
    df = make_df(spark, "key string, id int, s timestamp, e timestamp", intervals)
    expected = [
        (a[1], b[1])
        for a, b in combinations(intervals, 2)
        if a[0] == b[0]
        and (b[3] is None or a[2] < b[3])
        and (a[3] is None or b[2] < a[3])
    ]
    assert (
        values(find_overlapping_pairs(df, "key", "id", "s", "e", block), "id_a", "id_b")
        == expected
    )


def test_adjacent_intervals_avoid_pairwise_comparison(spark):
    adjacent_df = spark.range(200_000).selectExpr(
        "'one' AS key",
        "id",
        "timestamp_seconds(id) AS s",
        "timestamp_seconds(id + 1) AS e",
    )
    assert find_overlapping_pairs(adjacent_df, "key", "id", "s", "e").count() == 0


def test_zero_length_intervals_at_same_timestamp_avoid_pairwise_comparison(spark):
    intervals_df = spark.range(300_000).selectExpr(
        "'one' AS key",
        "id",
        "timestamp_seconds(sign(id)) AS s",
        "timestamp_seconds(2 - sign(id)) AS e",
    )
    assert (
        find_overlapping_pairs(intervals_df, "key", "id", "s", "e").count() == 299_999
    )


def test_hourly_active_interval_counts_match_brute_force(spark):
    intervals = random_intervals(5, 200)
    df = make_df(spark, "key string, id int, s timestamp, e timestamp", intervals)
    counts_df = count_active_intervals(
        df, ["key"], "s", "e", {"present": lit(True)}, HOUR, at(120.5), "hour"
    )
    expected = Counter(
        (hour, key)
        for hour in map(at, range(-101, 121))
        for key, _, start, end in intervals
        if start <= hour and (end is None or hour < end)
    )
    assert values(counts_df) == sorted((*group, n) for group, n in expected.items())


def test_explode_range_crosses_block_boundaries(spark):
    ranges_df = make_df(spark, "a long, b long", [(-3, 20_001), (7, 7)])
    assert values(explode_range(ranges_df, "a", "b", "n"), "n") == sorted(
        [*range(-3, 20_002), 7]
    )


@pytest.mark.parametrize("count", [20_000, 20_001])
def test_medians_remain_exact_when_search_range_is_narrowed(spark, count):
    rng = Random(6)
    columns = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(count)],
        "gap": [rng.random() + 1e6 * (n % 2) for n in range(count)],
        "hot": [rng.choice([5.0, 5.0, rng.gauss(5, 1)]) for _ in range(count)],
        "sparse": [rng.random() if n < 4 else None for n in range(count)],
        "infinite": [
            rng.choice([math.inf, math.inf, rng.random()]) for _ in range(count)
        ],
    }
    df = make_df(
        spark, ", ".join(f"{c} double" for c in columns), list(zip(*columns.values()))
    )
    df = df.withColumn("missing", lit(None).cast("double"))
    expected = {
        c: statistics.median(v for v in vs if v is not None)
        for c, vs in columns.items()
    }
    medians = exact_medians(df, df.columns, count, max_values=10)
    assert medians.pop("missing") is None
    assert medians == pytest.approx(expected, rel=1e-15)


def test_deterministic_repartition_ignores_input_order_and_distributes_duplicates(
    spark,
):
    df = spark.range(90_000).selectExpr("IF(id < 80000, -1, id % 50) AS value")

    def collect_layout(input_df):
        out_df = repartition_deterministically(input_df, 4).withColumn(
            "part", spark_partition_id()
        )
        return list(zip(*out_df.toArrow().to_pydict().values()))

    layout = collect_layout(df)
    assert layout == collect_layout(df.repartition(7))
    assert Counter(value for value, _ in layout) == {-1: 80_000} | dict.fromkeys(
        range(50), 200
    )
    assert len({partition_id for value, partition_id in layout if value == -1}) > 1


def test_prefilter_keeps_only_matching_keys_for_small_batch(spark):
    target_df = make_df(spark, "key string", [("a",), ("b",), (None,)])
    batch_df = make_df(spark, "key string", [("a",), (None,)])
    assert values(joins.prefilter(target_df, batch_df, ["key"], 2), "key") == [
        "a",
        None,
    ]


def test_large_batch_is_broadcast_as_bounded_size_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    df = spark.range(20_000)
    key_filter = joins.KeyFilter(spark.range(1_000), ["id"], 1_000)
    candidates = values(key_filter.possible(df), "id")
    pruned = values(key_filter.others(df), "id")
    assert (
        "bit_or"
        in get_physical_plan(key_filter.possible(df)).split("BroadcastExchange")[1]
    )
    assert candidates[:1_000] == list(range(1_000)) and len(candidates) < 3_000
    assert sorted(candidates + pruned) == list(range(20_000))


@pytest.mark.parametrize(
    "keys, sampled", [(["key"], True), (["key"], False), ([], True)]
)
def test_running_totals_accumulate_across_slices(spark, keys, sampled):
    events = random_events(7)
    slice_expr = None if sampled else floor(col("id") / 17)
    totals_df = with_exclusive_running_total(
        make_df(spark, EVENTS_SCHEMA, events),
        keys,
        ["id"],
        col("value"),
        "sum",
        slice_expr,
    )
    assert values(totals_df, "id", "sum") == [
        (n, sum(e[3] or 0 for e in events[:n] if not keys or e[0] == key))
        for key, _, n, _ in events
    ]


def test_lookup_join_allows_aqe_skew_join_optimization(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 50 = 0, id, 1) AS key"
    )
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "key, ts",
    [
        ("0", "timestamp_seconds(id)"),
        ("IF(id % 3 = 0, -1, id)", "timestamp_seconds(0)"),
    ],
)
def test_skewed_key_is_distributed_across_tasks_even_with_tied_timestamps(
    spark, key, ts
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    df = session.range(100_000).selectExpr(f"{key} AS key", f"{ts} AS ts", "id")
    changes_df = df.filter("id < 10").withColumn("next", col("id"))
    for result_df in (
        with_next(df, ["key"], ["ts", "id"], "id", "next"),
        asof_join(df, changes_df, ["key"], ["ts", "id"], ["next"]),
    ):
        partition_stats_df = result_df.groupBy(spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("next")
        )
        assert max(row.rows for row in partition_stats_df.collect()) < 20_000
        main_branch_plan = get_physical_plan(result_df).split("Scan ExistingRDD")[0]
        assert main_branch_plan.count("Exchange hashpartitioning") == 1


def test_rule_evaluating_to_null_counts_as_failure(spark):
    df = make_df(spark, "x int", [(1,), (7,), (-1,), (None,)])
    rules = {"positive": "x > 0", "small": "x < 5"}
    assert values(filter_valid_rows(df, rules), "x") == [1]
    assert values(rule_metrics(df, rules)) == [("positive", 4, 2), ("small", 4, 2)]
    reasons = values(df.select("x", first_failed_rule(rules).alias("reason")))
    assert reasons == [(-1, "positive"), (1, None), (7, "small"), (None, "positive")]
