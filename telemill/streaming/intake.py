"""Streaming ingestion that deduplicates requests, files and changes, however late the duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.numbers import is_finite
from telemill.operators.changes.log import CHANGE_DEDUP_KEY, clean_changes
from telemill.operators.delivery.bodies import (
    ENDPOINTS,
    parse_bodies,
    rejected_body_rows,
    skipped_item_rows,
    explode_items,
)
from telemill.operators.reports.files import IS_REPORT, parse_reports
from telemill.plans.columns import aggregate
from telemill.session import cached, resolve_output_dir
from telemill.sources.inputs import stream_input
from telemill.sources.tables import AppendTable, KeyedTable, read_table, write_all
from telemill.streaming.runner import (
    deduplicate_stream,
    multiplex_streams,
    start_stream,
    demultiplex_batch,
    await_queries,
)

METRIC_ENDPOINTS = ("custom_metrics", "infrastructure_metrics")

_FILE_KEY = ["install_id", "file_path"]


def start_metric_ingest(
    requests: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append the valid entries of posted metric batches to `live/metrics`, and quarantine the rest."""
    spark = requests.sparkSession
    metrics_table = AppendTable(spark, f"{out_dir}/live/metrics", split_by="day")
    quarantine_table = AppendTable(spark, f"{out_dir}/quarantine/live_metrics")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_bodies(batch)) as bodies:
            custom, infrastructure = (
                explode_items(bodies, ENDPOINTS[name]) for name in METRIC_ENDPOINTS
            )
            items = custom.union(infrastructure).withColumn(
                "storable", col("storable") & is_finite("metric_value")
            )
            valid_items = items.where("storable").drop("item", "storable")
            write_all(
                {
                    quarantine_table: rejected_body_rows(bodies).union(
                        skipped_item_rows(items)
                    ),
                    metrics_table: valid_items,
                },
                batch_id,
            )

    metric_requests = deduplicate_stream(
        requests.where(col("endpoint").isin(*METRIC_ENDPOINTS)), ["request_id"]
    )
    return start_stream(metric_requests, out_dir, "metrics", process_batch, every=every)


def start_report_files(
    files: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Keep one event per install and file in `live/reports`, and count its sightings beside it.

    The state holds only each file's count and lowest id. The rows themselves bypass it, and one is
    parsed only if it has that id.
    """
    spark = files.sparkSession
    reports = files.where(IS_REPORT)
    events_table = KeyedTable(spark, f"{out_dir}/live/reports", _FILE_KEY)
    sightings_table = KeyedTable(spark, f"{out_dir}/live/report_sightings", _FILE_KEY)
    quarantine_table = AppendTable(spark, f"{out_dir}/quarantine/live_reports")
    file_counts = aggregate(
        reports, _FILE_KEY, "min(file_id) AS file_id", "count(*) AS sightings"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts, raw_reports = demultiplex_batch(batch)
        parsed = parse_reports(raw_reports.join(counts, "file_id", "left_semi"))
        corrupt = parsed.where("report_kind = 'corrupt'").drop("event")
        events = parsed.select(*_FILE_KEY, "project_id", "report_kind", "event")
        write_all(
            {quarantine_table: corrupt, events_table: events, sightings_table: counts},
            batch_id,
        )

    return start_stream(
        multiplex_streams(file_counts, reports),
        out_dir,
        "reports",
        process_batch,
        every=every,
        mode="update",
    )


def start_change_dedupe(
    records: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Keep the first received copy of each change in `live/changes`.

    `dropDuplicates` would keep any copy within a batch, so the state holds each key's first one.
    Changes without a key have no copies and bypass it.
    """
    changes = clean_changes(records)
    earliest_changes = aggregate(
        changes.where("idempotency_key IS NOT NULL"),
        ["project_id", "idempotency_key"],
        "min_by(struct(*), struct(received_at, change_id)) AS first",
    ).select("first.*")
    changes_table = KeyedTable(
        records.sparkSession, f"{out_dir}/live/changes", CHANGE_DEDUP_KEY
    )
    deduplicated = earliest_changes.union(changes.where("idempotency_key IS NULL"))
    return start_stream(
        deduplicated,
        out_dir,
        "changes",
        changes_table.write,
        every=every,
        mode="update",
    )


def stream_metric_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse a stream of posted metric batches, storing every valid entry exactly once."""
    output_dir = resolve_output_dir(spark, out_dir)
    await_queries(
        start_metric_ingest(stream_input(spark, data_dir, "request_bodies"), output_dir)
    )
    return read_table(spark, f"{output_dir}/live/metrics").drop(
        "environment", "release_version", "day"
    )


def stream_report_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest both kinds of report file into one deduplicated event table as they arrive."""
    output_dir = resolve_output_dir(spark, out_dir)
    await_queries(
        start_report_files(stream_input(spark, data_dir, "report_files"), output_dir)
    )
    sightings = read_table(spark, f"{output_dir}/live/report_sightings")
    events = read_table(spark, f"{output_dir}/live/reports")
    return sightings.join(events, _FILE_KEY).selectExpr(
        *_FILE_KEY,
        "file_id",
        "sightings",
        "report_kind",
        "event.exception_class",
        "IF(report_kind = 'corrupt', NULL, coalesce(array_size(event.backtrace), 0)) AS frame_count",
    )


def stream_change_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream in which multiple senders report the same change."""
    output_dir = resolve_output_dir(spark, out_dir)
    await_queries(
        start_change_dedupe(stream_input(spark, data_dir, "change_records"), output_dir)
    )
    changes = read_table(spark, f"{output_dir}/live/changes")
    return changes.select(
        "change_id", "project_id", "idempotency_key", "title", "occurred_at"
    )
