"""Telemetry arrival lateness, used to decide how long streaming jobs should wait for late data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.times import DAY, HOUR, MINUTE, SECOND, micros_between, utc_day
from telemill.plans.columns import aggregate
from telemill.sources.inputs import read_input
from telemill.sources.schemas import EVENT_TIME_COLUMNS

LATENESS_THRESHOLDS = {
    "over_1m": MINUTE,
    "over_10m": 10 * MINUTE,
    "over_1h": HOUR,
    "over_1d": DAY,
}


def measure_lateness(dfs_by_family: dict[str, DataFrame]) -> DataFrame:
    """Count early rows and rows exceeding each lateness threshold, per telemetry family and day."""
    delay_dfs = [
        df.selectExpr(
            f"'{family}' AS family",
            f"{utc_day.sql(EVENT_TIME_COLUMNS[family])} AS day",
            f"{micros_between.sql(EVENT_TIME_COLUMNS[family], 'received_at')} AS delay",
        )
        for family, df in dfs_by_family.items()
    ]
    return aggregate(
        reduce(DataFrame.union, delay_dfs),
        ["family", "day"],
        "count(*) AS row_count",
        "count_if(delay < 0) AS early",
        *(
            f"count_if(delay > {threshold}) AS {name}"
            for name, threshold in LATENESS_THRESHOLDS.items()
        ),
        f"max(delay) / {SECOND} AS max_delay_seconds",
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lateness per telemetry family.

    Spans are excluded because their event time is a start time, not a send time.
    """
    return measure_lateness(
        {
            name: read_input(spark, data_dir, name)
            for name in EVENT_TIME_COLUMNS
            if name != "spans"
        }
    )
