"""Stream-stream join of errors to the root span of their trace, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.times import MINUTE, period_number
from telemill.session import resolve_output_dir
from telemill.sources.inputs import stream_input
from telemill.sources.tables import AppendTable, read_table, write_all
from telemill.streaming.runner import (
    deduplicate_stream,
    multiplex_streams,
    start_stream,
    demultiplex_batch,
    await_queries,
)

JOIN_WINDOW_MINUTES = 10
SALT_BUCKETS = 8


def _join_to_roots(errors: DataFrame, spans: DataFrame, salt_buckets: int) -> DataFrame:
    """Left join errors to root spans within the join window, using a salted, time-bucketed key.

    Each error gets one time bucket (`slot`) and one salt (`lane`). Each root is replicated to every salt
    of the time buckets that its window overlaps. With both in the join key, a hot trace id shared by
    many senders is spread across tasks and the state store.
    """
    join_interval = f"INTERVAL {JOIN_WINDOW_MINUTES} MINUTES"
    bucket_length = 2 * JOIN_WINDOW_MINUTES * MINUTE
    first_bucket = period_number.sql(
        f"received_at - {join_interval}", length=bucket_length
    )
    roots = spans.withWatermark("received_at", "1 minute").selectExpr(
        "trace_id AS root_trace_id",
        "project_id AS root_project_id",
        "received_at AS root_received_at",
        "record_id",
        "span_name AS root_name",
        "duration_ms AS root_duration_ms",
        f"explode(IF(is_root, array({first_bucket}, {first_bucket} + 1), array())) AS root_slot",
    )
    roots = roots.selectExpr(
        "*", f"explode(sequence(0L, {salt_buckets - 1})) AS root_lane"
    )
    join_condition = f"""trace_id = root_trace_id AND project_id = root_project_id AND slot = root_slot AND lane = root_lane
        AND root_received_at >= received_at - {join_interval} AND root_received_at <= received_at + {join_interval}"""
    salted_errors = errors.withColumns(
        {
            "slot": period_number("received_at", length=bucket_length),
            "lane": pmod(xxhash64("capture_id"), salt_buckets),
        }
    )
    return salted_errors.join(roots, expr(join_condition), "left").select(
        "capture_id", "record_id", "trace_id", "root_name", "root_duration_ms"
    )


def start_error_trace_link(
    captures: DataFrame,
    spans: DataFrame,
    out_dir: str,
    every: str | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> StreamingQuery:
    """Append to `live/error_links` each match at once, and each error without one when time is up.

    Every error is also noted in `live/traced_errors`, so that `read_error_links` can show those
    that are still waiting. The errors of one trace go to up to `lanes` tasks, and each root is held that
    many times; a stream must keep the number that it started with.
    """
    spark = captures.sparkSession
    links_table = AppendTable(spark, f"{out_dir}/live/error_links")
    traced_errors_table = AppendTable(spark, f"{out_dir}/live/traced_errors")
    traced_errors = captures.where("trace_id IS NOT NULL").select(
        "capture_id", "trace_id", "project_id", "received_at"
    )
    errors = deduplicate_stream(
        traced_errors.withWatermark("received_at", "1 minute"),
        ["capture_id", "received_at"],
    )
    multiplexed = multiplex_streams(
        _join_to_roots(errors, spans, salt_buckets),
        traced_errors.select("capture_id", "trace_id"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        links, new_errors = demultiplex_batch(batch)
        write_all({links_table: links, traced_errors_table: new_errors}, batch_id)

    return start_stream(
        multiplexed,
        out_dir,
        "error_links",
        write_batch,
        every=every,
        lasting_state=False,
    )


def read_error_links(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return all links so far. Errors still waiting for their root span appear as unmatched."""
    links = read_table(spark, f"{out_dir}/live/error_links")
    errors = read_table(spark, f"{out_dir}/live/traced_errors").distinct()
    pending_errors = errors.join(
        links.select("capture_id").distinct(), "capture_id", "left_anti"
    )
    return links.unionByName(pending_errors, allowMissingColumns=True)


def stream_error_trace_link(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link streamed errors to the root span of their trace."""
    output_dir = resolve_output_dir(spark, out_dir)
    captures = stream_input(spark, data_dir, "error_captures")
    spans = stream_input(spark, data_dir, "spans")
    await_queries(start_error_trace_link(captures, spans, output_dir))
    return read_error_links(spark, output_dir)
