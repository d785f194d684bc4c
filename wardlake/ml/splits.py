"""Deterministic sampling and splitting of labelled data.

Splits are assigned by hashing the patient id. Each patient is in exactly one split and stays
there as data grows, so an old model can be re-evaluated on the current held-out patients.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    conv,
    count_if,
    expr,
    inline,
    lit,
    md5,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.feeds import ENCOUNTER_KEY
from wardlake.layers.gold import LABEL
from wardlake.operators.ranking import top_rows

log = logging.getLogger(__name__)

SEED = 42
MIN_CLASSES = 2
ALL = "all"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


class InsufficientDataError(ValueError):
    """The labelled data has too few rows, patients or classes, or its splits share patients."""


@dataclass(frozen=True)
class SplitPlan:
    """A job's split thresholds and minimum data requirements.

    A patient is assigned to the first split in ``held_out`` whose upper bound exceeds their hash
    fraction, and otherwise to the training split.
    """

    job: str
    held_out: Mapping[str, float]
    min_rows: int
    min_patients: int


HOLDOUT = SplitPlan("release", {TEST: 0.25}, min_rows=100, min_patients=10)
THREE_WAY = SplitPlan(
    "comparison", {TEST: 0.2, VALIDATION: 0.4}, min_rows=150, min_patients=30
)


def filter_labelled(triage: DataFrame) -> DataFrame:
    """Drop rows with a null label or a null encounter key column."""
    return triage.dropna(subset=[*ENCOUNTER_KEY, LABEL])


def patient_hash_fraction(seed: int = SEED) -> Column:
    """Hash the patient id to a value in [0, 1) that is reproducible across engines."""
    digest = md5(concat(lit(f"{seed}:"), "patient_id"))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32


def assign_split(triage: DataFrame, plan: SplitPlan) -> DataFrame:
    """Return the labelled rows with a ``split`` column."""
    cases = [
        when(patient_hash_fraction() < bound, name)
        for name, bound in plan.held_out.items()
    ]
    return filter_labelled(triage).withColumn("split", coalesce(*cases, lit(TRAIN)))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split") == split)


def compute_readiness(df: DataFrame, plan: SplitPlan) -> DataFrame:
    """Count rows, patients, classes and shared patients, overall and per split (even if empty)."""
    splits = [TRAIN, *plan.held_out]
    filters = {ALL: lit(True)} | {name: col("split") == name for name in splits}
    class_bit = expr(f"shiftleft(1L, {LABEL})")
    patient_stats = df.groupBy("patient_id").agg(
        *(count_if(cond).alias(f"{name}_rows") for name, cond in filters.items()),
        *(
            bit_or(when(cond, class_bit)).alias(f"{name}_bits")
            for name, cond in filters.items()
        ),
    )
    in_multiple_splits = (
        sum((col(f"{name}_rows") > 0).cast("int") for name in splits) > 1
    )

    def build_split_stats(name: str) -> Column:
        in_split = col(f"{name}_rows") > 0
        return struct(
            lit(name).alias("split"),
            zeroifnull(F.sum(f"{name}_rows")).alias("row_count"),
            count_if(in_split).alias("patients"),
            zeroifnull(bit_count(bit_or(f"{name}_bits"))).cast("long").alias("classes"),
            count_if(in_split & in_multiple_splits & (name != ALL)).alias(
                "shared_patients"
            ),
        )

    has_min_size = (col("row_count") >= plan.min_rows) & (
        col("patients") >= plan.min_patients
    )
    is_valid = when(col("split") == ALL, has_min_size).otherwise(
        col("shared_patients") == 0
    )
    return (
        patient_stats.agg(array(*map(build_split_stats, filters)).alias("splits"))
        .select(lit(plan.job).alias("job"), inline("splits"))
        .withColumn("ready", is_valid & (col("classes") >= MIN_CLASSES))
    )


def verify_split(df: DataFrame, plan: SplitPlan) -> dict[str, Row]:
    """Return split statistics; raise on patient leakage and warn if a split has too few classes."""
    split_stats = {row["split"]: row for row in compute_readiness(df, plan).collect()}
    for name, stats in split_stats.items():
        if stats.shared_patients:
            raise InsufficientDataError(
                f"{stats.shared_patients} patients of '{name}' are in another split too"
            )
        if stats.classes < MIN_CLASSES:
            log.warning("split '%s' has only %d classes", name, stats.classes)
    return split_stats


def require_ready(df: DataFrame, plan: SplitPlan) -> dict[str, Row]:
    """Return split statistics; raise if the dataset or any split fails its readiness checks."""
    split_stats = verify_split(df, plan)
    if failed_splits := [
        stats.asDict() for stats in split_stats.values() if not stats.ready
    ]:
        raise InsufficientDataError(f"not enough labelled data: {failed_splits}")
    return split_stats


def stable_sample(triage: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` labelled rows with the lowest key hashes; ``capped`` flags truncation."""
    hashed = filter_labelled(triage).withColumn("sample_hash", xxhash64(*ENCOUNTER_KEY))
    return (
        top_rows(hashed, ["sample_hash", "event_id"], n + 1, "_position")
        .withColumn("capped", F.max("_position").over(Window.partitionBy()) > n)
        .filter(col("_position") <= n)
        .drop("_position")
    )
