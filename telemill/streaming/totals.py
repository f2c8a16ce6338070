"""Streaming running totals. Late data is never dropped, and batches can arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.fingerprints import hash_shape, message_shape
from telemill.operators.errors.issues import ISSUE_KEY
from telemill.operators.metrics.hosts import (
    LATEST_READING_AGGREGATES,
    SERIES_KEY,
    select_valid_readings,
)
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.session import resolve_output_dir
from telemill.sources.inputs import stream_input
from telemill.sources.tables import KeyedTable, read_table
from telemill.streaming.runner import deduplicate_stream, start_stream, await_queries

MAX_TITLE_LENGTH = 200


def start_host_latest(
    readings: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each host's latest and peak reading per metric into `live/hosts`."""
    host_stats = aggregate(
        select_valid_readings(readings),
        SERIES_KEY,
        *LATEST_READING_AGGREGATES,
        "count(*) AS reading_count",
        "max(reading) AS peak_reading",
    )
    hosts_table = KeyedTable(readings.sparkSession, f"{out_dir}/live/hosts", SERIES_KEY)
    return start_stream(
        host_stats, out_dir, "hosts", hosts_table.write, every=every, mode="update"
    )


def start_issue_counts(
    captures: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each issue's event count, affected installs and first and last seen times into `live/issues`.

    Streaming aggregations do not support exact distinct counts. Each capture is therefore unpivoted into
    two rows, one for its capture id and one for its install id, which are deduplicated per issue and counted.
    """
    fingerprinted = with_columns_no_pushdown(
        captures, shape=message_shape("message")
    ).selectExpr(
        "*",
        f"{hash_shape.sql('shape')} AS fingerprint",
        f"substr(shape, 1, {MAX_TITLE_LENGTH}) AS title",
    )
    unpivoted = fingerprinted.selectExpr(
        *ISSUE_KEY,
        "title",
        "occurred_at",
        "stack(2, true, capture_id, false, install_id) AS (is_capture, id)",
    )
    issue_counts = aggregate(
        deduplicate_stream(unpivoted, [*ISSUE_KEY, "is_capture", "id"]),
        [*ISSUE_KEY, "title"],
        "count_if(is_capture) AS event_count",
        "count_if(NOT is_capture) AS affected_installs",
        "min(occurred_at) AS first_seen",
        "max(occurred_at) AS last_seen",
    )
    issues_table = KeyedTable(
        captures.sparkSession, f"{out_dir}/live/issues", ISSUE_KEY
    )
    return start_stream(
        issue_counts, out_dir, "issues", issues_table.write, every=every, mode="update"
    )


def stream_host_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each host's latest readings. Out-of-order readings never overwrite newer ones."""
    output_dir = resolve_output_dir(spark, out_dir)
    await_queries(
        start_host_latest(stream_input(spark, data_dir, "host_readings"), output_dir)
    )
    return read_table(spark, f"{output_dir}/live/hosts")


def stream_issue_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update issue counts from a stream of errors."""
    output_dir = resolve_output_dir(spark, out_dir)
    await_queries(
        start_issue_counts(stream_input(spark, data_dir, "error_captures"), output_dir)
    )
    return read_table(spark, f"{output_dir}/live/issues")
