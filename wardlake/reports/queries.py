"""Dashboard queries that read from a warehouse or a directory of feed tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.feeds import ADT, FEEDS, TRIAGE, VITALS
from wardlake.functions.time import DAY
from wardlake.layers.access import open_layers
from wardlake.reports import alerts, census, flow, forecast, job_health
from wardlake.reports.common import PanelLimits
from wardlake.sources.dataset import DEFAULT_CLOCK, Dataset


def latest_kpi(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the dashboard KPIs, with a warning if the last refresh is stale."""
    return census.kpi_cards(open_layers(spark, data_dir).command_center(as_of), as_of)


def department_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admitted patients and their active alerts per department."""
    return census.department_census(open_layers(spark, data_dir).monitored_patients())


def busiest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by admitted patient count."""
    return census.busiest_departments(open_layers(spark, data_dir).located_patients())


def ed_patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients currently in the emergency department."""
    return census.emergency_patients(open_layers(spark, data_dir).located_patients())


def triage_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by the acuity of their latest accepted triage."""
    return census.triage_mix(open_layers(spark, data_dir).current_encounters())


def acuity_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acuity distribution of admitted patients per department."""
    return census.acuity_by_department(open_layers(spark, data_dir).located_patients())


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with known, admitted and ICU patient counts and mean acuity."""
    return census.executive_summary(open_layers(spark, data_dir).located_patients())


def alert_activity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_CLOCK,
    **panel_options: int,
) -> DataFrame:
    """Return recent live alerts by hour and source; ``panel_options`` sets ``days`` and ``limit``."""
    return alerts.alert_activity(
        open_layers(spark, data_dir).live_alerts(), PanelLimits(as_of, **panel_options)
    )


def alert_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_CLOCK,
    **panel_options: int,
) -> DataFrame:
    """Roll up ``alert_activity`` to hourly totals for its trend line."""
    return alerts.hourly_totals(alert_activity(spark, data_dir, as_of, **panel_options))


def alert_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live alerts per source system."""
    return alerts.alert_sources(open_layers(spark, data_dir).live_alerts())


def latest_alerts(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the latest ``n`` live alerts with their readings."""
    return alerts.latest_alerts(open_layers(spark, data_dir).live_alerts(), n)


def alerts_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and alerts by day and the department where they were recorded."""
    layers = open_layers(spark, data_dir)
    return alerts.alerts_by_location(layers.silver(VITALS), layers.silver(ADT))


def flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions, transfers and discharges per hour over the full history."""
    return flow.flow_by_hour(open_layers(spark, data_dir).department_hourly())


def flow_pivot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_CLOCK,
    **panel_options: int,
) -> DataFrame:
    """Pivot recent patient flow by event type; ``panel_options`` sets ``days`` and ``limit``."""
    return flow.flow_pivot(
        flow.recent_flow(
            flow_by_hour(spark, data_dir), PanelLimits(as_of, **panel_options)
        )
    )


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triaged arrivals and distinct patients per day."""
    return flow.daily_arrivals(open_layers(spark, data_dir).silver(TRIAGE))


def hourly_census(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Count active encounters per department at each hour boundary."""
    return flow.hourly_census(open_layers(spark, data_dir).history(), as_of)


def approx_department_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per department for each day and its trailing week."""
    return flow.department_patients(open_layers(spark, data_dir).silver(ADT))


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and approximate percentiles of length of stay per department."""
    return flow.stay_percentiles(open_layers(spark, data_dir).history())


def _load_admission_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.admission_series(open_layers(spark, data_dir).department_hourly())


def hourly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly admissions, flagging the last 24 observed hours; raise if there are none."""
    return forecast.mark_recent(_load_admission_series(spark, data_dir))


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 12 hours of admissions using a 6-hour moving average."""
    return forecast.moving_average_forecast(_load_admission_series(spark, data_dir))


def forecast_admissions_seasonal(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Forecast the next 12 hours of admissions using a seasonal model, with prediction intervals."""
    return forecast.seasonal_forecast(_load_admission_series(spark, data_dir), as_of)


def forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Backtest each forecast method on the last 12 hours and return its error metrics."""
    return forecast.backtest(_load_admission_series(spark, data_dir), as_of)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the age and freshness status of each feed's latest accepted event."""
    layers = open_layers(spark, data_dir)
    return job_health.source_freshness(
        {feed.name: layers.silver(feed) for feed in FEEDS}, as_of
    )


def run_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK, days: int = 14
) -> DataFrame:
    """Count job runs per site and day over the last ``days`` days, including days with no runs."""
    as_of_date = as_of.astimezone(UTC).date()
    job_runs_df = Dataset(spark, data_dir).table("job_runs")
    return job_health.run_coverage(
        job_runs_df, as_of_date - (days - 1) * DAY, as_of_date
    )


def recent_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each site's latest 10 job runs and the hours since its last success."""
    return job_health.recent_runs(Dataset(spark, data_dir).table("job_runs"), as_of)
