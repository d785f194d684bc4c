"""First-fit allocation of numbered units, such as beds, to requests for time intervals.

Each allocation depends on all earlier ones in its pool, so requests are processed sequentially
within a pool while pools run in parallel. Oversized pools are processed in waves. After each
wave, pending requests are checked in parallel against the existing bookings. Bookings are never
removed, so a request that no longer fits can be rejected permanently. Capacity is finite, so an
oversubscribed pool fills quickly and most of its requests are pruned before the sequential step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardlake.operators.calendar import ALWAYS, FOREVER, BookingCalendar
from wardlake.operators.joins import union_all
from wardlake.shipping import ship_library
from wardlake.sources.scratch import materialize

FIRST_WAVE_REQUESTS = 50_000

_REQUEST = ["pool", "request_id", "start", "end", "capacity"]
_BOOKING = ["pool", "request_id", "start", "end", "unit"]


def allocate_first_fit(
    requests: DataFrame, blocked_units: DataFrame, wave_size: int = FIRST_WAVE_REQUESTS
) -> DataFrame:
    """Assign each request, in ``request_id`` order, the lowest unit free for its whole interval.

    ``requests`` has ``pool``, a unique ``request_id``, the half-open interval ``start`` and
    ``end`` as long integers, and the pool's ``capacity``. ``blocked_units`` lists the ``pool`` and
    ``unit`` of units to exclude. Returns ``request_id`` and ``unit`` for the allocated requests.
    """
    pending = requests.select(_REQUEST)
    bookings = blocked_units.withColumns(
        {
            "request_id": lit(None).cast("long"),
            "start": lit(ALWAYS),
            "end": lit(FOREVER),
        }
    )
    completed: list[DataFrame] = []
    while not (oversized := _find_oversized_pools(pending, wave_size)).isEmpty():
        oversized = materialize(oversized)
        queue = pending.join(oversized, "pool", "left")
        is_deferred = coalesce(col("request_id") > col("last_in_wave"), lit(False))
        allocated = materialize(
            _allocate_requests(queue.filter(~is_deferred), bookings)
        )
        completed.append(allocated.join(oversized, "pool", "left_anti"))
        bookings = allocated.join(oversized, "pool", "left_semi")
        pending = materialize(
            _filter_feasible_requests(queue.filter(is_deferred), bookings, oversized)
        )
        wave_size *= 2
    all_bookings = union_all([*completed, _allocate_requests(pending, bookings)])
    return all_bookings.filter(col("request_id").isNotNull()).select(
        "request_id", "unit"
    )


def _find_oversized_pools(pending: DataFrame, wave_size: int) -> DataFrame:
    """Return pools with more than ``wave_size`` requests, with their wave cutoff and shard count.

    About one request in ``wave_size`` is sampled by hash as a candidate cutoff. The smallest gives
    a wave of roughly that size without sorting the pool; the cutoff never affects the result.
    """
    is_cutoff_candidate = pmod(xxhash64("request_id"), lit(wave_size)) == 0
    pools = pending.groupBy("pool").agg(
        ceil(count("*") / wave_size).alias("shards"),
        F.min(when(is_cutoff_candidate, col("request_id"))).alias("last_in_wave"),
    )
    return pools.filter((col("shards") > 1) & col("last_in_wave").isNotNull())


def _allocate_requests(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Allocate each pool's requests sequentially; return both existing and new bookings."""
    combined = union_all([requests.select(_REQUEST), bookings.select(_BOOKING)])
    return _find_units(combined.withColumn("shard", lit(0)), book=True)


def _filter_feasible_requests(
    requests: DataFrame, bookings: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Keep the requests that can still be allocated; bookings are replicated to every shard."""
    request_shard = pmod(xxhash64("request_id"), col("shards"))
    all_shards = explode(sequence(lit(0), col("shards") - 1))
    sharded_dfs = [
        requests.select(*_REQUEST, request_shard.alias("shard")),
        bookings.join(oversized, "pool").select(*_BOOKING, all_shards.alias("shard")),
    ]
    is_request = col("capacity").isNotNull()
    return (
        _find_units(union_all(sharded_dfs), book=False)
        .filter(is_request)
        .select(_REQUEST)
    )


def _find_units(df: DataFrame, book: bool) -> DataFrame:
    """Find the lowest free unit for each request that fits, and reserve it if ``book`` is true.

    Existing bookings already have a unit; they sort before a shard's requests and pass through.
    Shards are processed one at a time to limit memory use.
    """
    ship_library(df.sparkSession)

    def assign_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_shard(batches):
            assigned_units = []
            records = zip(*(column.to_pylist() for column in batch.columns))
            for _, group in groupby(records, itemgetter(0, 1)):
                *_, starts, ends, capacities, units = zip(*group)
                calendar = BookingCalendar(starts + ends)
                for start, end, capacity, unit in zip(starts, ends, capacities, units):
                    if unit is None:
                        unit = calendar.lowest_free(start, end, capacity, book)
                    else:
                        calendar.block(unit, start, end)
                    assigned_units.append(unit)
            units = pa.array(assigned_units, pa.int32())
            yield batch.drop_columns("unit").append_column("unit", units).filter(
                units.is_valid()
            )

    sorted_df = (
        df.select("shard", *_REQUEST, col("unit").cast("int"))
        .repartition("pool", "shard")
        .sortWithinPartitions("pool", "shard", asc_nulls_last("unit"), "request_id")
    )
    return sorted_df.mapInArrow(assign_units, sorted_df.schema.toNullable())


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted records so that no (pool, shard) group spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        in_last_group = pc.and_(
            *(pc.equal(batch[key], batch[key][-1]) for key in ("pool", "shard"))
        )
        if split_index := in_last_group.index(True).as_py():
            yield pa.concat_batches([*buffer, batch.slice(0, split_index)])
            buffer = []
        buffer.append(batch.slice(split_index))
    if buffer:
        yield pa.concat_batches(buffer)
