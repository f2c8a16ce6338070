"""Infrastructure readings: ingestion, hourly rollups, gap detection and error enrichment."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from telemill.functions.numbers import is_finite
from telemill.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    format_seconds,
    micros_between,
    period_number,
    period_start,
)
from telemill.operators.settings import FLUSH_SECONDS, enabled
from telemill.plans.columns import aggregate
from telemill.plans.ordered import as_of_join, running
from telemill.session import resolve_output_dir
from telemill.sources.batches import pack_batches
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.journal import with_row_identity, ingest_entries
from telemill.sources.loads import DEFAULT_SOURCE, LoadOptions, unseen_input
from telemill.sources.tables import read_table

SERIES_KEY = ("project_id", "host", "metric_name")
LOAD_METRICS = ("cpu", "memory", "disk")
# Readings older than this are considered stale.
MAX_READING_AGE = 5 * MINUTE
LATEST_READING_AGGREGATES = (
    "max(recorded_at) AS latest_at",
    "max(struct(recorded_at, reading)).reading AS latest_reading",
)

_HOST_EXPR = "coalesce(hostname, server_name)"
_HAS_HOST = f"coalesce({_HOST_EXPR} != '', false)"
_HAS_READING = f"reading IS NOT NULL AND {is_finite.sql('reading')}"


def select_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep finite readings that have a `host`, taken from `hostname` or else the configured `server_name`."""
    return readings.where(f"{_HAS_HOST} AND {_HAS_READING}").selectExpr(
        "*", f"{_HOST_EXPR} AS host"
    )


def flush_readings(
    readings: DataFrame,
    projects: DataFrame,
    out_dir: str,
    load: LoadOptions = LoadOptions(),
    flush_seconds: int = FLUSH_SECONDS,
) -> DataFrame:
    """Write valid readings as a table and as JSON batches and quarantine the rest; return the table."""
    flush_minute_expr = f"{period_start.sql('recorded_at', length=flush_seconds * SECOND)} AS flush_minute"
    item_expr = f"""to_json(struct(metric_name, reading AS value, host AS hostname,
        {format_seconds.sql("recorded_at")} AS recorded_at)) AS item"""

    def build_outputs(df: DataFrame) -> dict[str, DataFrame]:
        invalid = df.where(f"NOT ({_HAS_HOST} AND {_HAS_READING})").selectExpr(
            "*", f"IF({_HAS_HOST}, 'not_a_finite_number', 'no_host') AS reason"
        )
        truncated_time = period_start("recorded_at", length=SECOND).alias("recorded_at")
        valid = select_valid_readings(df).select(
            *SERIES_KEY, truncated_time, "reading", "install_id", "input_file", "day"
        )
        flush_key = ["project_id", "install_id", "flush_minute"]
        batches = pack_batches(
            valid.selectExpr("*", flush_minute_expr, item_expr), flush_key, "metrics"
        )
        return {
            f"{out_dir}/quarantine/host_readings": invalid.drop("row_digest"),
            f"{out_dir}/batches/infrastructure_metrics": batches,
            f"{out_dir}/infrastructure_metrics": valid,
        }

    ingest_entries(
        enabled(with_row_identity(readings, load), projects),
        f"{out_dir}/journals/host_readings",
        load,
        build_outputs,
    )
    return read_table(readings.sparkSession, f"{out_dir}/infrastructure_metrics")


def roll_up_hourly(readings: DataFrame) -> DataFrame:
    """Compute summary statistics and the latest reading per host, metric and hour."""
    return aggregate(
        select_valid_readings(readings),
        [*SERIES_KEY, period_start("recorded_at", length=HOUR).alias("hour")],
        "count(*) AS reading_count",
        "avg(reading) AS reading_mean",
        "min(reading) AS reading_min",
        "max(reading) AS reading_max",
        *LATEST_READING_AGGREGATES,
    )


def find_gaps(readings: DataFrame, tolerance: int = MAX_READING_AGE) -> DataFrame:
    """Find each host's reporting gaps longer than `tolerance`. An ongoing gap has a null `silent_until`."""
    valid = select_valid_readings(readings)
    # A gap cannot fit inside a slot of length `tolerance`, so only each slot's first and last timestamps matter.
    # This limits the window input to one row per host and time slot, regardless of reading volume.
    slots = aggregate(
        valid,
        [
            "project_id",
            "host",
            period_number("recorded_at", length=tolerance).alias("slot"),
        ],
        "min(recorded_at) AS first_at",
        "max(recorded_at) AS silent_from",
    ).selectExpr(
        "*",
        "lead(first_at) OVER (PARTITION BY project_id, host ORDER BY slot) AS silent_until",
    )
    gap_micros = micros_between.sql("silent_from", "coalesce(silent_until, now)")
    return (
        slots.withColumn("now", valid.agg(F.max("recorded_at")).scalar())
        .where(f"{gap_micros} > {tolerance}")
        .selectExpr(
            "project_id",
            "host",
            "silent_from",
            "silent_until",
            f"{gap_micros} / {SECOND} AS gap_seconds",
        )
    )


def attach_host_load(
    captures: DataFrame, readings: DataFrame, max_age: int = MAX_READING_AGE
) -> DataFrame:
    """As-of join each server error to its host's latest cpu, memory and disk readings within `max_age`."""
    errors = captures.where("server_name IS NOT NULL").select(
        "capture_id", "project_id", "server_name", "occurred_at"
    )
    load_readings = select_valid_readings(readings).where(
        col("metric_name").isin(*LOAD_METRICS)
    )
    latest_by_metric = {
        metric: running(
            "max", f"IF(metric_name = '{metric}', struct(recorded_at, reading), NULL)"
        )
        for metric in LOAD_METRICS
    }
    matched = as_of_join(
        errors.distinct(),
        load_readings.selectExpr(
            "project_id", "host AS server_name", "metric_name", "recorded_at", "reading"
        ).distinct(),
        ["project_id", "server_name"],
        probe_at="occurred_at",
        event_at="recorded_at",
        **latest_by_metric,
    )

    def null_if_stale(metric: str) -> str:
        age = micros_between.sql(f"{metric}.recorded_at", "occurred_at")
        return f"IF({age} <= {max_age}, {metric}.reading, NULL) AS {metric}"

    return matched.selectExpr(
        "capture_id", "server_name", *map(null_if_stale, LOAD_METRICS)
    )


def infrastructure_metric_flush(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Collection[date] = (),
    flush_seconds: int = FLUSH_SECONDS,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Validate host readings, resolve their host names and store them unaggregated."""
    output_dir = resolve_output_dir(spark, out_dir)
    load = LoadOptions(source, days)
    seen_files_path = f"{output_dir}/seen_files/infrastructure_metrics"
    with unseen_input(
        spark, data_dir, "host_readings", seen_files_path, load, settings=flush_seconds
    ) as readings:
        stored = flush_readings(
            readings, read_projects(spark, data_dir), output_dir, load, flush_seconds
        )
    return stored.select(*SERIES_KEY, "recorded_at", "reading")


def host_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings per host, metric and hour."""
    return roll_up_hourly(read_input(spark, data_dir, "host_readings"))


def host_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a host stopped reporting, including ongoing gaps."""
    return find_gaps(read_input(spark, data_dir, "host_readings"))


def error_host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load on each error's host just before the error occurred."""
    return attach_host_load(
        read_input(spark, data_dir, "error_captures"),
        read_input(spark, data_dir, "host_readings"),
    )
