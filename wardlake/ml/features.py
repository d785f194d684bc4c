"""Impute, scale and encode the model's features, using statistics from the training set only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    min_by,
    repeat,
    rpad,
    struct,
)

from wardlake.operators.quantiles import exact_medians
from wardlake.operators.totals import with_exclusive_running_total
from wardlake.session import run_concurrently
from wardlake.sources.scratch import materialize

NUMERIC_FEATURES = [
    "age",
    "systolic_bp",
    "diastolic_bp",
    "heart_rate",
    "respiratory_rate",
    "temperature_c",
    "spo2",
    "gcs_total",
    "pain_score",
    "num_prior_visits",
    "arrival_hour",
    "shock_index",
]
CATEGORICAL_FEATURES = ["arrival_mode", "arrival_day", "sex"]

# To avoid overflow, values beyond _SAFE_TO_SQUARE are divided by _LARGE_UNIT before squaring.
# Both are powers of two, so no precision is lost.
_SAFE_TO_SQUARE, _LARGE_UNIT = 2.0**450, 2.0**600


def _to_nullable_double(feature: str) -> Column:
    """Cast the feature to double, replacing NaN with null."""
    return expr(f"nanvl(double({feature}), NULL)")


@dataclass(frozen=True)
class CategoryIndex:
    """An index of the categorical values in the training set, with no limit on cardinality.

    ``table`` has each ``feature`` and ``value`` with its ``position`` in code point order.
    ``sizes`` holds each feature's cardinality, and ``modes`` its most frequent value, with ties
    broken by the smallest. An all-null feature appears in neither.
    """

    table: DataFrame
    sizes: dict[str, int]
    modes: dict[str, str]

    @classmethod
    def fit(cls, train_df: DataFrame) -> CategoryIndex:
        values_df = train_df.unpivot(
            [], CATEGORICAL_FEATURES, "feature", "value"
        ).dropna()
        counts_df = values_df.groupBy("feature", "value").count()
        index_df = materialize(
            with_exclusive_running_total(
                counts_df, ["feature"], ["value"], lit(1), "position"
            )
        )
        mode = min_by("value", struct(-col("count"), "value"))
        stats = index_df.groupBy("feature").agg(count("*"), mode).collect()
        return cls(
            index_df,
            {f: size for f, size, _ in stats},
            {f: mode for f, _, mode in stats},
        )

    def with_positions(self, df: DataFrame) -> DataFrame:
        """Replace each categorical value with its index position, or null if unseen in training."""
        for feature in CATEGORICAL_FEATURES:
            lookup_df = self.table.filter(col("feature") == feature)
            lookup_df = lookup_df.select(
                col("value").alias("_value"), col("position").alias("_position")
            )
            df = df.join(lookup_df, col(feature) == col("_value"), "left")
            df = df.withColumn(feature, col("_position")).drop("_value", "_position")
        return df

    def spelled(self, feature: str) -> Column:
        """One-hot encode an index position as a string with a '0' or '1' per category."""
        size = self.sizes.get(feature, 0)
        position = col(feature).cast("int")
        prefix = coalesce(concat(repeat(lit("0"), position), lit("1")), lit(""))
        return rpad(prefix, size, "0")


@dataclass(frozen=True)
class Imputer:
    """Imputes missing values with the training median or mode, where one exists."""

    fills: dict[str, float | str | None]

    @classmethod
    def fit(cls, train_df: DataFrame) -> tuple[Imputer, CategoryIndex]:
        """Compute exact medians and modes. The category index shares the modes' aggregation."""
        numeric_df = train_df.select(
            *(
                _to_nullable_double(feature).alias(feature)
                for feature in NUMERIC_FEATURES
            )
        )
        medians, category_index = run_concurrently(
            train_df.sparkSession,
            [
                lambda: exact_medians(numeric_df, NUMERIC_FEATURES, train_df.count()),
                lambda: CategoryIndex.fit(train_df),
            ],
        )
        return cls(medians | category_index.modes), category_index

    def filled(self) -> dict[str, Column]:
        """Return an imputed column for each feature, with numeric features cast to double."""
        columns = {f: _to_nullable_double(f) for f in NUMERIC_FEATURES} | {
            f: col(f) for f in CATEGORICAL_FEATURES
        }
        return {
            f: coalesce(column, lit(self.fills.get(f))) for f, column in columns.items()
        }


@dataclass(frozen=True)
class Scaler:
    """Standardizes imputed numeric features to z-scores."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, imputed_df: DataFrame) -> Scaler:
        """Compute means and population standard deviations.

        A second pass is needed only for features large enough to risk overflow.
        """

        def build_stats_expr(feature: str, scale: float) -> Column:
            scaled = f"{feature} / {scale}D"
            # Force a zero stddev for constant features; merging partial sums leaves rounding error.
            stddev = f"IF(min({feature}) < max({feature}), stddev_pop({scaled}), 0) * {scale}D"
            return expr(
                f"struct(avg({scaled}) * {scale}D, {stddev}, max(abs({feature})))"
            )

        stats = dict(
            zip(
                NUMERIC_FEATURES,
                imputed_df.agg(
                    *(build_stats_expr(f, 1.0) for f in NUMERIC_FEATURES)
                ).first(),
            )
        )
        if to_rescale := [
            f for f, (*_, max_abs) in stats.items() if (max_abs or 0) > _SAFE_TO_SQUARE
        ]:
            stats |= zip(
                to_rescale,
                imputed_df.agg(
                    *(build_stats_expr(f, _LARGE_UNIT) for f in to_rescale)
                ).first(),
            )
        return cls(
            means={f: mean for f, (mean, _, _) in stats.items()},
            deviations={f: stddev or 1.0 for f, (_, stddev, _) in stats.items()},
        )

    def rounded(self, digits: int) -> Scaler:
        """Return a copy rounded to ``digits`` significant digits to remove summation-order noise."""
        return Scaler(
            *(
                {
                    f: value and float(f"{value:.{digits}g}")
                    for f, value in stats.items()
                }
                for stats in (self.means, self.deviations)
            )
        )

    def z_scores(self) -> dict[str, Column]:
        """Return a z-score column per numeric feature; null if the feature was all null in training.

        Both operands are halved before subtracting to avoid overflow.
        """
        return {
            f: (col(f) / 2 - lit(self.means[f]).cast("double") / 2)
            / self.deviations[f]
            * 2
            for f in NUMERIC_FEATURES
        }
