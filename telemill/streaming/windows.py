"""Windowed streaming aggregations. Each window is readable from its first micro-batch and updated incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.numbers import is_finite
from telemill.functions.times import MINUTE, utc_day
from telemill.operators.latency.samples import SAMPLE_AGGREGATES, tracked_calls
from telemill.operators.settings import FLUSH_SECONDS
from telemill.plans.columns import aggregate
from telemill.plans.ranking import first_per_group
from telemill.session import resolve_output_dir
from telemill.sources.inputs import stream_input
from telemill.sources.tables import (
    AppendTable,
    KeyedTable,
    Table,
    read_table,
    write_all,
)
from telemill.streaming.carry import union_with_carryover
from telemill.streaming.runner import (
    MAX_DELAY,
    deduplicate_stream,
    is_late,
    drop_late_rows,
    multiplex_streams,
    start_stream,
    demultiplex_batch,
    await_queries,
)

_ENVIRONMENT_KEY = ["project_id", "environment"]
_ALERT_KEY = [*_ENVIRONMENT_KEY, "window_start"]


def _flatten_window(windows: DataFrame) -> DataFrame:
    columns = [
        "window.start AS window_start" if name == "window" else name
        for name in windows.columns
    ]
    return windows.selectExpr(*columns).withColumn("day", utc_day("window_start"))


def start_performance_windows(
    timings: DataFrame,
    out_dir: str,
    every: str | None = None,
    flush_seconds: int = FLUSH_SECONDS,
    projects: DataFrame | None = None,
) -> StreamingQuery:
    """Keep latency samples current in `live/samples`; late timings go to `live/late_timings`.

    With `projects`, only the timings that they track are taken, under strict privacy where it is on.
    """
    spark = timings.sparkSession
    transaction_key = ["project_id", "transaction_name"]
    calls = (timings if projects is None else tracked_calls(timings, projects)).where(
        is_finite("duration_ms")
    )
    window_stats = aggregate(
        drop_late_rows(calls, "recorded_at", *transaction_key, "duration_ms"),
        [*transaction_key, window("recorded_at", f"{flush_seconds} seconds")],
        *SAMPLE_AGGREGATES,
    )
    samples_table = KeyedTable(
        spark,
        f"{out_dir}/live/samples",
        [*transaction_key, "window_start"],
        split_by="day",
    )
    late_timings_table = AppendTable(spark, f"{out_dir}/live/late_timings")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_all(
            dict(zip((late_timings_table, samples_table), demultiplex_batch(batch))),
            batch_id,
        )

    multiplexed = multiplex_streams(
        calls.where(is_late("recorded_at")), _flatten_window(window_stats)
    )
    return start_stream(
        multiplexed,
        out_dir,
        "samples",
        write_batch,
        every=every,
        mode="update",
        lasting_state=False,
    )


def start_error_bursts(
    captures: DataFrame, out_dir: str, every: str | None = None, min_events: int = 10
) -> StreamingQuery:
    """Raise an alert for each five-minute sliding window with at least `min_events` errors.

    An alert is stored in `carry/open_bursts` from the batch that raises it, and is appended to
    `live/error_bursts` exactly once, when its window can accept no more errors. `read_error_bursts`
    returns both open and closed alerts.
    """
    spark = captures.sparkSession
    on_time_errors = drop_late_rows(
        captures, "occurred_at", "capture_id", "received_at", *_ENVIRONMENT_KEY
    )
    windows = aggregate(
        deduplicate_stream(on_time_errors, ["capture_id", "occurred_at"]),
        [*_ENVIRONMENT_KEY, window("occurred_at", "5 minutes", "1 minute")],
        "count(*) AS event_count",
        "min(occurred_at) AS first_at",
        "max(occurred_at) AS last_at",
        "max(unix_micros(received_at)) AS arrived",
    )
    closed_alerts_table = AppendTable(
        spark, f"{out_dir}/live/error_bursts", split_by="day"
    )
    open_alerts_table = Table(spark, f"{out_dir}/carry/open_bursts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latest_arrival = batch.agg(F.max("arrived")).first()[0]
        is_closed = (
            "false"
            if latest_arrival is None
            else f"unix_micros(window_start) + {5 * MINUTE + MAX_DELAY} <= {latest_arrival}"
        )
        alert_versions = union_with_carryover(
            batch.where(f"event_count >= {min_events}").drop("arrived"),
            open_alerts_table,
        )
        alerts = first_per_group(alert_versions, _ALERT_KEY, ["event_count DESC"])
        write_all(
            {
                closed_alerts_table: alerts.where(is_closed),
                open_alerts_table: alerts.where(f"NOT ({is_closed})"),
            },
            batch_id,
        )

    window_counts = _flatten_window(windows)
    return start_stream(
        window_counts,
        out_dir,
        "error_bursts",
        process_batch,
        every=every,
        mode="update",
        lasting_state=False,
    )


def read_error_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return all alerts so far. Alerts whose window is still open reflect the errors received to date."""
    open_alerts = read_table(spark, f"{out_dir}/carry/open_bursts")
    closed_alerts = read_table(spark, f"{out_dir}/live/error_bursts")
    return closed_alerts.unionByName(
        open_alerts.join(closed_alerts, _ALERT_KEY, "left_anti")
    ).drop("day")


def stream_performance_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    flush_seconds: int = FLUSH_SECONDS,
) -> DataFrame:
    """Aggregate streamed timings into latency samples (one minute by default), storing late rows separately."""
    output_dir = resolve_output_dir(spark, out_dir)
    await_queries(
        start_performance_windows(
            stream_input(spark, data_dir, "timings"),
            output_dir,
            flush_seconds=flush_seconds,
        )
    )
    return read_table(spark, f"{output_dir}/live/samples").drop("day")


def stream_error_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise an alert whenever a project's error count reaches the threshold within five minutes."""
    output_dir = resolve_output_dir(spark, out_dir)
    await_queries(
        start_error_bursts(stream_input(spark, data_dir, "error_captures"), output_dir)
    )
    return read_error_bursts(spark, output_dir)
