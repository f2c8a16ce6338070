"""Host metric baselines, anomaly scoring and disk usage forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.times import DAY, HOUR, micros_between, period_start
from telemill.operators.metrics.hosts import SERIES_KEY, select_valid_readings
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.plans.percentiles import median, compute_value_ranks
from telemill.session import materialize, resolve_output_dir
from telemill.sources.inputs import read_input
from telemill.sources.tables import Table

MIN_READINGS = 30


def forecast_disk_usage(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line to each host's disk usage and evaluate it at the latest reading and 7 days later."""
    disk_readings = select_valid_readings(readings).where(
        "metric_name = 'disk' AND reading BETWEEN 0 AND 1"
    )
    trends = aggregate(
        disk_readings.selectExpr("*", f"unix_micros(recorded_at) / {DAY} AS days"),
        ["project_id", "host"],
        "count(*) AS reading_count",
        "min(recorded_at) AS first_at",
        "max(recorded_at) AS last_at",
        "regr_slope(reading, days) AS per_day",
        "avg(reading) + regr_slope(reading, days) * (max(days) - avg(days)) AS fitted_now",
    )
    return trends.where(
        f"{micros_between.sql('first_at', 'last_at')} >= {DAY}"
    ).selectExpr(
        "project_id",
        "host",
        "reading_count",
        "last_at",
        "fitted_now",
        "fitted_now + 7 * per_day AS forecast_7d",
    )


def fit_baselines(readings: DataFrame) -> DataFrame:
    """Compute each series' `level` (median) and `spread` (median absolute deviation), both robust to outliers."""
    valid = select_valid_readings(readings)
    series_key = SERIES_KEY
    medians = materialize(
        aggregate(
            compute_value_ranks(valid, series_key, "reading"),
            series_key,
            f"{median('reading')} AS level",
        )
    )
    deviations = lookup_join(valid, medians, series_key).selectExpr(
        *series_key, "level", "abs(reading - level) AS distance"
    )
    return aggregate(
        compute_value_ranks(deviations, [*series_key, "level"], "distance"),
        [*series_key, "level"],
        f"{median('distance')} AS spread",
        "sum(copies) AS readings",
    )


def score_hourly_anomalies(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each hour by its largest deviation from `level`, in units of `spread`, for series with a usable baseline."""
    hourly_stats = aggregate(
        select_valid_readings(readings),
        [*SERIES_KEY, period_start("recorded_at", length=HOUR).alias("hour")],
        "count(*) AS reading_count",
        "min(reading) AS lowest",
        "max(reading) AS highest",
    )
    usable_baselines = baselines.where(f"readings >= {MIN_READINGS} AND spread > 0")
    return lookup_join(hourly_stats, usable_baselines, SERIES_KEY, "inner").selectExpr(
        *SERIES_KEY,
        "hour",
        "reading_count",
        "level",
        "spread",
        "greatest(highest - level, level - lowest) / spread AS score",
    )


def host_disk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's fitted disk usage and 7-day forecast."""
    return forecast_disk_usage(read_input(spark, data_dir, "host_readings"))


def host_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hourly anomaly scores for each host, and persist the baselines for scoring later readings."""
    readings = read_input(spark, data_dir, "host_readings")
    baselines = Table(
        spark, f"{resolve_output_dir(spark, out_dir)}/models/host_baselines"
    ).write(fit_baselines(readings))
    return score_hourly_anomalies(readings, baselines.read())
