"""Hourly admission time series, forecasts and backtesting."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sin,
    sqrt,
)

from wardlake.feeds import ADMIT
from wardlake.functions.time import (
    EPOCH,
    HOUR,
    floor_div,
    period_number,
    period_start,
    shift_timestamp,
)
from wardlake.operators.joins import union_all
from wardlake.sources.scratch import materialize

ESTIMATE = "estimated_admissions_per_hour"
# Labels for each forecast's ``method`` column.
BASELINE_METHOD = "{hours}-hour observed moving-average baseline (synthetic demo)"
SEASONAL_METHOD = "Poisson regression on time of day and weekday"

DAILY_HARMONICS = 3
# Half-life of the exponential decay applied to the training weights.
HALF_LIFE_HOURS = 14 * 24
# Z-score for a two-sided 95% prediction interval.
INTERVAL_WIDTH = 1.96


class NoAdmissionsError(ValueError):
    """Raised when there are no admissions to build a time series from."""


def admission_series(hourly_df: DataFrame) -> DataFrame:
    """Return admissions per observed hour, with columns ``ts`` and ``admissions``.

    The series has at most one row per hour and is materialized once for downstream reuse.
    """
    admits_by_hour = hourly_df.filter(col("event_type") == ADMIT).groupBy(
        col("event_hour").alias("ts")
    )
    series = materialize(admits_by_hour.agg(F.sum("event_count").alias("admissions")))
    if series.isEmpty():
        raise NoAdmissionsError("the ADT feed holds no accepted admission")
    return series


def mark_recent(series: DataFrame, hours: int = 24) -> DataFrame:
    """Flag the last ``hours`` observed hours as ``is_recent``; they need not be consecutive."""
    cutoff_ts = series.orderBy(desc("ts")).limit(hours).agg(F.min("ts")).scalar()
    return series.withColumn("is_recent", col("ts") >= cutoff_ts)


def _last_hour(series: DataFrame) -> Column:
    return series.agg(F.max("ts")).scalar()


def _explode_forecast_hours(epoch_hour: Column, horizon: int) -> Column:
    return explode(sequence(epoch_hour + 1, epoch_hour + horizon))


def moving_average_forecast(
    series: DataFrame, hours: int = 6, horizon: int = 12, as_of: datetime | None = None
) -> DataFrame:
    """Forecast each hour as the mean of the last ``hours`` hours, ignoring hours without data.

    The forecast starts after the hour of ``as_of``, or by default after the last observed hour.
    """
    series = series.filter(col("ts") <= as_of) if as_of else series
    forecast_origin = lit(as_of) if as_of else F.max("ts")
    baseline_df = (
        series.filter(col("ts") > shift_timestamp(_last_hour(series), -hours * HOUR))
        .agg(
            forecast_origin.alias("anchor"),
            F.round(avg("admissions"), 2).alias(ESTIMATE),
        )
        .withColumn(
            "hour", _explode_forecast_hours(period_number("anchor", HOUR), horizon)
        )
    )
    return baseline_df.select(
        period_start(col("hour"), HOUR).alias("forecast_hour"),
        ESTIMATE,
        lit(BASELINE_METHOD.format(hours=hours)).alias("method"),
    )


def _calendar_features() -> Column:
    """Build a vector of daily Fourier terms and one-hot weekdays from the ``hour`` column."""
    angle = pmod("hour", lit(24)) * (2 * math.pi / 24)
    weekday = pmod(floor_div(col("hour"), 24), lit(7))
    fourier_terms = [
        fn(angle * k) for k in range(1, DAILY_HARMONICS + 1) for fn in (sin, cos)
    ]
    weekday_indicators = [(weekday == day).cast("double") for day in range(7)]
    return array_to_vector(array(*fourier_terms, *weekday_indicators))


def _zero_fill_hours(series: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """Index the series by epoch hour and zero-fill missing hours on days with admissions.

    A day without admissions is treated as missing data rather than zero demand, so an outlier
    event dated years ago doesn't add years of zeros.
    """
    observed_df = series.select(period_number("ts", HOUR).alias("hour"), "admissions")
    days_df = observed_df.select(
        (floor_div(col("hour"), 24) * 24 - 1).alias("eve")
    ).distinct()
    hours_df = days_df.select(_explode_forecast_hours(col("eve"), 24).alias("hour"))
    return (
        hours_df.filter(col("hour").between(first_hour, last_hour))
        .join(observed_df, "hour", "left")
        .fillna(0)
    )


def _observed_hour_range(series: DataFrame, as_of: datetime) -> tuple[int, int]:
    """Return the first and last epoch hours with admissions up to ``as_of``."""
    epoch_hour = period_number("ts", HOUR)
    first_hour, last_hour = (
        series.filter(col("ts") <= as_of)
        .agg(F.min(epoch_hour), F.max(epoch_hour))
        .first()
    )
    if last_hour is None:
        raise NoAdmissionsError(f"there is no admission up to {as_of}")
    return first_hour, last_hour


def seasonal_forecast(
    series: DataFrame, as_of: datetime, horizon: int = 12
) -> DataFrame:
    """Forecast the hours after ``as_of`` using Poisson regression with daily and weekly seasonality.

    Recent observations are weighted more heavily, and events after ``as_of`` are excluded.
    Returns a point estimate and a 95% prediction interval for each hour. The interval is widened
    to account for any overdispersion in the training data.
    """
    first_hour, last_hour = _observed_hour_range(series, as_of)
    weight = greatest(
        F.pow(0.5, (last_hour - col("hour")) / HALF_LIFE_HOURS), lit(1e-9)
    )
    train_df = materialize(_zero_fill_hours(series, first_hour, last_hour)).withColumns(
        {"features": _calendar_features(), "weight": weight}
    )
    model = GeneralizedLinearRegression(
        family="poisson",
        labelCol="admissions",
        weightCol="weight",
        regParam=1e-3,
        tol=1e-4,
    ).fit(train_df)

    mean = col("prediction")
    pearson_dispersion = F.sum(
        col("weight") * (col("admissions") - mean) ** 2 / mean
    ) / F.sum("weight")
    dispersion = max(1.0, model.transform(train_df).agg(pearson_dispersion).first()[0])
    margin = INTERVAL_WIDTH * sqrt(dispersion * mean)
    as_of_hour = (as_of - EPOCH) // HOUR
    future_df = series.sparkSession.range(
        as_of_hour + 1, as_of_hour + horizon + 1, numPartitions=1
    ).toDF("hour")
    return model.transform(
        future_df.withColumn("features", _calendar_features())
    ).select(
        period_start(col("hour"), HOUR).alias("forecast_hour"),
        F.round(mean, 2).alias(ESTIMATE),
        F.round(greatest(mean - margin, lit(0.0)), 2).alias("lower_bound"),
        F.round(mean + margin, 2).alias("upper_bound"),
        lit(SEASONAL_METHOD).alias("method"),
    )


def backtest(series: DataFrame, as_of: datetime, horizon: int = 12) -> DataFrame:
    """Compute each forecast method's mean absolute error and bias on a ``horizon``-hour holdout.

    The holdout ends at the last hour with an admission up to ``as_of``.
    """
    cutoff_ts = EPOCH + (_observed_hour_range(series, as_of)[1] - horizon) * HOUR
    methods = moving_average_forecast, seasonal_forecast
    forecasts_df = union_all(
        method(series, as_of=cutoff_ts, horizon=horizon) for method in methods
    )
    error = col(ESTIMATE) - coalesce("admissions", lit(0))
    return (
        forecasts_df.join(series, col("forecast_hour") == col("ts"), "left")
        .groupBy("method")
        .agg(
            count("*").alias("hours"),
            avg(F.abs(error)).alias("mean_absolute_error"),
            avg(error).alias("bias"),
        )
    )
