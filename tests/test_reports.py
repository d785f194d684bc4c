"""Tests for approximate reports, forecasts and dashboard panel settings."""

import math
from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest

from tests.building import at, make_df, values
from tests.comparing import run_sql_definition
from wardlake.reports import forecast, queries
from wardlake.reports.common import PanelLimits

SERIES_SCHEMA = "ts timestamp, admissions long"


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_patient_estimates_are_within_five_percent(spark, data_dir):
    exact = run_sql_definition("exact_department_patients", data_dir)
    estimates_df = queries.approx_department_patients(spark, data_dir)
    assert estimates_df.columns == exact.column_names
    expected_rows = sorted(zip(*exact.to_pydict().values()))
    for estimated, expected in zip(values(estimates_df), expected_rows, strict=True):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05)


def test_stay_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    stay_lengths = dict(
        zip(*run_sql_definition("stay_lengths", data_dir).to_pydict().values())
    )
    summary = values(queries.approx_stay_percentiles(spark, data_dir))
    assert [row[0] for row in summary] == sorted(stay_lengths)
    for department, stay_count, mean, *percentiles in summary:
        minutes = stay_lengths[department]
        assert (stay_count, mean) == (len(minutes), pytest.approx(fmean(minutes)))
        for percent, value in zip((50, 90, 99), percentiles, strict=True):
            assert value in minutes
            assert 100 * bisect_left(minutes, value) <= (percent + 1) * stay_count
            assert 100 * bisect_right(minutes, value) >= (percent - 1) * stay_count


def seasonal_admissions(hour):
    return round(100 * math.exp(0.8 * math.sin(2 * math.pi * hour / 24)))


def test_seasonal_model_fits_daily_seasonality_despite_outlier_timestamps(spark):
    rows = [(at(days=-9_000), 1), (at(days=3_650), 1)]
    rows += [(at(hour), seasonal_admissions(hour)) for hour in range(14 * 24)]
    predictions = values(
        forecast.seasonal_forecast(make_df(spark, SERIES_SCHEMA, rows), at(14 * 24 - 1))
    )
    assert len(predictions) == 12
    for hour, (ts, estimate, low, high, _) in enumerate(predictions, start=14 * 24):
        assert ts == at(hour)
        assert estimate == pytest.approx(seasonal_admissions(hour), rel=0.03)
        assert low < seasonal_admissions(hour) < high


def test_seasonal_model_handles_single_observation(spark):
    forecast_df = forecast.seasonal_forecast(
        make_df(spark, SERIES_SCHEMA, [(at(0), 4)]), at(0)
    )
    assert values(forecast_df, forecast.ESTIMATE) == pytest.approx([4] * 12, abs=0.1)


def test_seasonal_model_outperforms_moving_average_on_holdout(spark, larger_sample_dir):
    backtest_df = queries.forecast_backtest(spark, larger_sample_dir)
    (_, best_method), _ = values(backtest_df, "mean_absolute_error", "method")
    assert best_method == forecast.SEASONAL_METHOD


def test_backtest_scores_holdout_after_gap(spark):
    hours = [*range(80), *range(88, 100), 90_000]
    backtest_df = forecast.backtest(
        make_df(spark, SERIES_SCHEMA, [(at(hour), 10) for hour in hours]), at(101)
    )
    metrics_by_method = {method: metrics for method, *metrics in values(backtest_df)}
    assert metrics_by_method[forecast.BASELINE_METHOD.format(hours=6)] == [12, 0, 0]


def test_moving_average_skips_empty_hours(spark):
    series_df = make_df(
        spark, SERIES_SCHEMA, [(at(0), 900), (at(1), 1), (at(5), 2), (at(6), 2)]
    )
    predictions = values(
        forecast.moving_average_forecast(series_df), "forecast_hour", forecast.ESTIMATE
    )
    assert predictions == [(at(hour), 1.67) for hour in range(7, 19)]


def test_forecast_raises_without_admissions(spark, empty_dir):
    with pytest.raises(forecast.NoAdmissionsError):
        queries.baseline_forecast(spark, empty_dir)


@pytest.mark.parametrize(
    "setting",
    [
        *({"days": days} for days in (0, 31, True, "7", 1.5)),
        {"limit": 0},
        {"limit": 501},
    ],
)
def test_panel_limits_reject_invalid_settings(setting):
    with pytest.raises(ValueError, match="whole number"):
        PanelLimits(at(0), **setting)
