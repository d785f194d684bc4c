"""Test that the landing inventory shuffles patient IDs without per-patient min/max timestamps."""

from pyspark.sql import functions as F

from tests.building import values
from tests.usage import usage
from wardlake.feeds import VITALS
from wardlake.sources.landing import LandingArea, landing_inventory


def test_inventory_does_not_shuffle_timestamps_per_patient(spark, root):
    def measure_shuffle_bytes(name, micros_expr):
        df = spark.range(20_000).selectExpr(
            "string(id) AS event_id",
            "string(nullif(id, 0)) AS patient_id",
            f"timestamp_micros({micros_expr}) AS event_ts",
        )
        landing = LandingArea(root / name)
        landing.publish({VITALS: df}, "r1")
        with usage(spark) as metrics:
            inventory = values(landing_inventory(landing).filter("feed = 'vitals'"))
        [ts_bounds] = values(
            df.agg(F.min("event_ts"), F.max("event_ts")).toDF("first", "last")
        )
        assert inventory == [("r1", "vitals", 20_000, 19_999, *ts_bounds)]
        return metrics["shuffled_bytes"]

    random_ts_bytes = measure_shuffle_bytes(
        "scattered", f"pmod(xxhash64(id), {10**15})"
    )
    assert random_ts_bytes < 1.1 * measure_shuffle_bytes("simultaneous", "0")
