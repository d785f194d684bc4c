"""Tests for bed assignment against a brute-force first-fit reference implementation."""

from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.building import at, make_df, values
from tests.comparing import run_sql_definition
from wardlake.beds import assignment, queries
from wardlake.operators.allocation import allocate_first_fit
from wardlake.operators.calendar import FOREVER, BookingCalendar
from wardlake.sources.dataset import INPUT_SCHEMAS, Dataset

FAR_FUTURE = at(days=100_000)


def simulate_bed_assignment(data_dir):
    pools = pq.read_table(f"{data_dir}/bed_pools.parquet").to_pylist()
    pools = {(pool["site_id"], pool["department"]): pool for pool in pools}
    requests = pq.read_table(f"{data_dir}/bed_requests.parquet").to_pylist()
    occupied = set(run_sql_definition("occupied_beds", data_dir)["bed"].to_pylist())
    bookings = defaultdict(list)

    def assign_bed(request):
        start = request["start_ts"]
        end = request["end_ts"] or FAR_FUTURE
        pool = pools.get((request["site_id"], request["department"]))
        if start is None or end <= start:
            return None, "invalid_interval"
        if pool is None:
            return None, "no_pool"
        for bed_number in range(1, pool["bed_count"] + 1):
            bed = f"{pool['bed_prefix']}-{bed_number:03d}"
            if bed not in occupied and all(
                e <= start or end <= s for s, e in bookings[bed]
            ):
                bookings[bed].append((start, end))
                return bed, "assigned"
        return None, "pool_full"

    requests_by_id = {request["request_id"]: request for request in requests}
    return [
        (request_id, *assign_bed(requests_by_id[request_id]))
        for request_id in sorted(requests_by_id)
    ]


def test_assignment_matches_reference_on_sample_data(spark, larger_sample_dir):
    assigned_df = queries.assign_beds(spark, larger_sample_dir)
    assert assigned_df.columns == [
        *INPUT_SCHEMAS["bed_requests"].names,
        "bed_id",
        "outcome",
    ]
    assert values(
        assigned_df, "request_id", "bed_id", "outcome"
    ) == simulate_bed_assignment(larger_sample_dir)


@pytest.mark.parametrize("wave_size", [10, 1_000])
def test_batched_assignment_matches_reference_for_oversubscribed_pools(
    spark, odd_dir, wave_size
):
    dataset = Dataset(spark, odd_dir)
    occupied_df = queries.occupied_beds(spark, odd_dir)
    assigned_df = assignment.assign_beds(
        dataset.table("bed_requests"),
        dataset.table("bed_pools"),
        occupied_df,
        wave_size,
    )
    expected = simulate_bed_assignment(odd_dir)
    assert len({outcome for *_, outcome in expected}) == 4
    assert values(assigned_df, "request_id", "bed_id", "outcome") == expected


def test_assigns_in_request_order_and_reuses_bed_for_adjacent_stays(spark):
    stays = [
        (at(2), at(4)),
        (at(1), at(3)),
        (at(4), None),
        (at(0), at(2)),
        (at(2), at(9)),
    ]
    requests = [(request_id, 1, "ICU", *stay) for request_id, stay in enumerate(stays)]
    assigned_df = assignment.assign_beds(
        make_df(spark, INPUT_SCHEMAS["bed_requests"], requests),
        make_df(spark, INPUT_SCHEMAS["bed_pools"], [("ICU", 1, "ICU", 3)]),
        make_df(spark, "bed string", [("ICU-001",), ("ICU-2",)]),
    )
    beds = [bed for _, bed in values(assigned_df, "request_id", "bed_id")]
    assert beds == ["ICU-002", "ICU-003", "ICU-002", "ICU-002", None]


@pytest.mark.parametrize("instants", [5, 100, 100_000])
def test_booking_calendar_matches_brute_force_search(instants):
    random = Random(instants)
    starts = [random.randrange(instants) for _ in range(1_500)]
    durations = [1, 1, 1 + instants // 100, 1 + instants // 10] * 50 + [FOREVER]
    ends = [min(start + random.choice(durations), FOREVER) for start in starts]
    calendar = BookingCalendar(starts + ends)
    bookings = defaultdict(list)
    for start, end in zip(starts, ends):
        free_units = (
            u
            for u in range(1, 41)
            if all(e <= start or end <= s for s, e in bookings[u])
        )
        bookings[unit := next(free_units, None)].append((start, end))
        assert calendar.lowest_free(start, end, 40, book=True) == unit


def test_allocates_large_pool_without_scanning_every_bed(spark):
    requests_df = spark.range(100_000).selectExpr(
        "'A' AS pool",
        "id AS request_id",
        "id AS start",
        "id + 9999 AS end",
        "10000 AS capacity",
    )
    allocations_df = allocate_first_fit(
        requests_df, make_df(spark, "pool string, unit int", [("A", 1)])
    )
    assert values(allocations_df) == [(n, 2 + n % 9_999) for n in range(100_000)]
