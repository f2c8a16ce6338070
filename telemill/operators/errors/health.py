"""Release health metrics and error spike detection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.times import HOUR, period_number
from telemill.operators.reports.files import IS_SIGNAL_REPORT
from telemill.plans.columns import aggregate
from telemill.sources.inputs import read_input

BASELINE_HOURS = 24


def compare_releases(
    timings: DataFrame, metrics: DataFrame, captures: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Compute the share of active installs with no errors or crashes, per release and environment."""
    release_key = ["project_id", "environment", "release_version"]

    def select_activity(
        df: DataFrame,
        capture_id_expr: str = "bigint(NULL)",
        crashed_expr: str = "false",
    ) -> DataFrame:
        return df.selectExpr(
            *release_key,
            "install_id",
            f"{capture_id_expr} AS capture_id",
            f"{crashed_expr} AS crashed",
        )

    activity_dfs = [
        select_activity(timings),
        select_activity(metrics),
        select_activity(captures, capture_id_expr="capture_id").distinct(),
        select_activity(report_files, crashed_expr=IS_SIGNAL_REPORT),
    ]
    installs = aggregate(
        reduce(DataFrame.union, activity_dfs),
        [*release_key, "install_id"],
        "count(capture_id) AS errors",
        "bool_or(crashed) AS crashed",
    )
    return aggregate(
        installs,
        release_key,
        "count(*) AS active_installs",
        "sum(errors) AS error_events",
        "count_if(errors > 0) AS error_installs",
        "count_if(crashed) AS crash_installs",
        "count_if(errors = 0 AND NOT crashed) / count(*) AS healthy_share",
    )


def flag_spikes(
    captures: DataFrame, min_events: int = 10, factor: int = 3
) -> DataFrame:
    """Count errors per class and hour, flagging counts above `factor` times the mean of the preceding 24 hours."""
    series_key = ["project_id", "environment", "exception_class"]
    hour_number = period_number("occurred_at", length=HOUR).alias("hour_number")
    hourly_counts = aggregate(
        captures.select(
            "capture_id", "install_id", *series_key, hour_number
        ).distinct(),
        [*series_key, "hour_number"],
        "count(*) AS event_count",
        "count(DISTINCT install_id) AS install_count",
    )
    trailing_sum_expr = f"""coalesce(sum(event_count) OVER (PARTITION BY {", ".join(series_key)} ORDER BY hour_number
        RANGE BETWEEN {BASELINE_HOURS} PRECEDING AND 1 PRECEDING), 0) AS before"""
    return hourly_counts.selectExpr("*", trailing_sum_expr).selectExpr(
        *series_key,
        f"timestamp_micros(hour_number * {HOUR}) AS hour",
        "event_count",
        f"before / {BASELINE_HOURS} AS baseline",
        f"event_count >= {min_events} AND event_count * {BASELINE_HOURS} > before * {factor} AS is_spike",
        "install_count",
    )


def release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare releases by the share of installs with no errors or crashes."""
    table_names = ("timings", "metric_captures", "error_captures", "report_files")
    return compare_releases(
        *(read_input(spark, data_dir, name) for name in table_names)
    )


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which an error class spikes above its trailing 24-hour baseline."""
    return flag_spikes(read_input(spark, data_dir, "error_captures"))
