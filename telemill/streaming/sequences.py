"""Streaming jobs that depend on row order within a key: traces, breadcrumb trails and failure streaks.

A stateful function would receive all of a key's rows in a micro-batch, unsorted, in one task, and one
install or trace can be a third of a backlog. These jobs use the batch operators instead, which split
skewed keys, and carry pending rows over to the next batch in state tables under `carry/`. Each batch
loads only the carryover rows for its own keys, and writes only its inserts and deletes.

A batch's tables are committed in an order in which none is derived from a table committed before it.
If the batch is replayed after a restart, the remaining writes therefore still see its initial state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from telemill.operators.delivery.attempts import (
    MAX_FAILURES,
    RETRIED_ENDPOINTS,
    SENDER_KEY,
    classify_attempts,
)
from telemill.operators.traces.spans import (
    FLOW_KEY,
    HAS_DURATION,
    MAX_FLOW_SPANS,
    SLOW_TRACE_MS,
)
from telemill.operators.trails.attach import attach_trails
from telemill.operators.trails.entries import TRAIL_LENGTH
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.plans.ranking import first_per_group, top_per_group
from telemill.session import cached, resolve_output_dir
from telemill.sources.inputs import stream_input
from telemill.sources.tables import AppendTable, Table, read_table, write_all
from telemill.streaming.carry import CarryoverState, union_with_carryover
from telemill.streaming.expiry import (
    FIRST_ROOT,
    FLOW_SESSION_KEY,
    OpenFlowState,
    prepare_stream_spans,
)
from telemill.streaming.runner import (
    deduplicate_stream,
    multiplex_streams,
    start_stream,
    demultiplex_batch,
    await_queries,
)


def _assemble_slow_flows(
    roots: DataFrame, flow_spans: DataFrame, group_key: Sequence[str] = FLOW_KEY
) -> DataFrame:
    """Return one row per root in `roots`, listing the spans in `flow_spans` that arrived before it."""
    preceding_spans = flow_spans.where(
        "arrival < root.arrival AND span_id != root.span_id"
    )
    unique_spans = aggregate(
        preceding_spans, [*group_key, "span_id"], "min(arrival) AS arrival"
    )
    span_lists = aggregate(
        top_per_group(unique_spans, group_key, ["arrival"], MAX_FLOW_SPANS - 1),
        group_key,
        "sort_array(collect_list(struct(rank, span_id))).span_id AS span_ids",
    )
    return (
        roots.join(span_lists, list(group_key), "left")
        .join(unique_spans.groupBy(*group_key).count(), list(group_key), "left")
        .selectExpr(
            *FLOW_KEY,
            "root.span_id AS root_span_id",
            "root.duration_ms AS root_duration_ms",
            "coalesce(span_ids, array()) AS span_ids",
            "coalesce(count - size(span_ids), 0) AS over_cap",
        )
    )


def start_trace_assembly(
    spans: DataFrame,
    out_dir: str,
    every: str | None = None,
    threshold_ms: float = SLOW_TRACE_MS,
    timeout_seconds: float | None = None,
) -> StreamingQuery:
    """Buffer each flow's spans until its root arrives, and append the slow flows to `live/slow_traces`.

    Without a timeout, spans are buffered indefinitely, and the state store retains every flow's first
    root so that a late span never reopens the flow. With a timeout, a flow is evicted after that much
    inactivity, and reported in `live/rootless_traces` if it had no root, which keeps the carryover state
    bounded. Do not switch between the two modes for the same output directory.
    """
    spark = spans.sparkSession
    traces_table = AppendTable(spark, f"{out_dir}/live/slow_traces")
    is_slow = f"root.duration_ms >= {threshold_ms}"
    timed_spans = prepare_stream_spans(spans.where(HAS_DURATION))
    if timeout_seconds is not None:
        flow_state = OpenFlowState(spark, out_dir, "rootless_traces", timeout_seconds)

        def process_batch_with_timeout(batch: DataFrame, batch_id: int) -> None:
            state_update = flow_state.step(batch)
            flow_spans = state_update.finished.where(is_slow)
            slow_flows = _assemble_slow_flows(
                flow_spans.select(*FLOW_SESSION_KEY, "root").distinct(),
                flow_spans,
                FLOW_SESSION_KEY,
            )
            write_all({traces_table: slow_flows, **state_update.writes}, batch_id)

        return start_stream(
            timed_spans,
            out_dir,
            "slow_traces",
            process_batch_with_timeout,
            every=every,
            lasting_state=False,
        )

    span_state = CarryoverState(
        spark, f"{out_dir}/carry/unfinished_spans", FLOW_KEY, [*FLOW_KEY, "span_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        roots, new_spans = demultiplex_batch(batch)
        child_spans = new_spans.where("NOT is_root").select(
            *FLOW_KEY, "span_id", "arrival"
        )
        carryover = span_state.rows_of(new_spans, child_spans)
        flow_spans = lookup_join(child_spans.union(carryover), roots, FLOW_KEY)
        pending_spans = first_per_group(
            flow_spans.where("root IS NULL").drop("root"),
            [*FLOW_KEY, "span_id"],
            ["arrival"],
        )
        new_roots = new_spans.where("is_root").select("arrival.record_id")
        new_slow_roots = roots.where(is_slow).join(
            new_roots, expr("root.arrival.record_id = record_id"), "semi"
        )
        slow_flows = _assemble_slow_flows(new_slow_roots, flow_spans.where(is_slow))
        write_all(
            {
                traces_table: slow_flows,
                span_state: span_state.changes(carryover, pending_spans),
            },
            batch_id,
        )

    multiplexed = multiplex_streams(
        aggregate(timed_spans, FLOW_KEY, FIRST_ROOT).where("root IS NOT NULL"),
        timed_spans.drop("span_name"),
    )
    return start_stream(
        multiplexed, out_dir, "slow_traces", process_batch, every=every, mode="update"
    )


def _arrived_before(*cutoff_micros: int | None) -> str:
    """Return a SQL predicate for rows that arrived before the latest non-null cutoff, or `false` if there is none."""
    cutoffs = [cutoff for cutoff in cutoff_micros if cutoff is not None]
    return f"(unix_micros(received_at) < {max(cutoffs)})" if cutoffs else "false"


def start_breadcrumb_trails(
    breadcrumbs: DataFrame,
    captures: DataFrame,
    out_dir: str,
    every: str | None = None,
    trail_length: int = TRAIL_LENGTH,
    max_error_lag: timedelta | None = None,
) -> StreamingQuery:
    """Append each error to `live/error_trails` with the trail that its install had when it arrived.

    The two streams need not keep pace. An error waits until the breadcrumbs have passed its time,
    and breadcrumbs are trimmed to a trail only once the errors have passed theirs. A quiet stream
    of errors looks like a slow one; with `max_error_lag` it is taken to be at most that far behind.
    """
    spark = captures.sparkSession
    trails_table = AppendTable(spark, f"{out_dir}/live/error_trails")
    pending_table = Table(spark, f"{out_dir}/carry/waiting_errors")
    crumb_state = CarryoverState(
        spark, f"{out_dir}/carry/recent_breadcrumbs", ["install_id"], ["crumb_id"]
    )
    progress_table = Table(spark, f"{out_dir}/carry/newest_arrivals")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        arrival_times = batch.selectExpr(
            "unix_micros(first.received_at) AS crumb",
            "unix_micros(second.received_at) AS error",
        )
        latest_arrivals = aggregate(
            union_with_carryover(arrival_times, progress_table),
            [],
            "max(crumb) AS crumb",
            "max(error) AS error",
        )
        crumb_time, error_time = latest_arrivals.first()
        assumed_error_time = (
            crumb_time
            and max_error_lag
            and crumb_time - max_error_lag // timedelta(microseconds=1)
        )
        is_final = _arrived_before(crumb_time)
        is_trimmable = _arrived_before(error_time, assumed_error_time or None)

        new_crumbs, new_errors = demultiplex_batch(batch)
        errors = union_with_carryover(new_errors, pending_table)
        carryover = crumb_state.rows_of(
            new_crumbs.select("install_id").union(errors.select("install_id")),
            new_crumbs,
        )
        crumbs = new_crumbs.union(carryover).distinct()
        newest_first = ["received_at DESC", "crumb_id DESC"]
        trimmed_crumbs = top_per_group(
            crumbs.where(is_trimmable), ["install_id"], newest_first, trail_length
        )
        state_changes = crumb_state.changes(
            carryover,
            trimmed_crumbs.drop("rank").union(crumbs.where(f"NOT {is_trimmable}")),
        )
        trails = attach_trails(
            errors, crumbs, "received_at", "received_at", trail_length
        ).selectExpr(
            *errors.columns,
            "trail.crumb_id AS crumb_ids",
            "try_element_at(trail, -1).message AS last_message",
        )
        with cached(trails):
            finalized = trails.where(is_final)
            pending = trails.where(f"NOT {is_final}")
            write_all(
                {
                    trails_table: finalized,
                    pending_table: pending,
                    crumb_state: state_changes,
                    progress_table: latest_arrivals,
                },
                batch_id,
            )

    multiplexed = multiplex_streams(
        breadcrumbs.select(
            "install_id", "received_at", "crumb_id", "is_clear", "message"
        ),
        deduplicate_stream(
            captures.select("install_id", "received_at", "capture_id"), ["capture_id"]
        ),
    )
    return start_stream(
        multiplexed, out_dir, "error_trails", process_batch, every=every
    )


def read_error_trails(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return all errors so far with their trails. Pending errors show the breadcrumbs received to date."""
    pending = read_table(spark, f"{out_dir}/carry/waiting_errors")
    finalized = read_table(spark, f"{out_dir}/live/error_trails")
    trails = finalized.unionByName(pending.join(finalized, "capture_id", "left_anti"))
    return trails.select("capture_id", "install_id", "crumb_ids", "last_message")


def start_delivery_give_ups(
    attempts: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append to `live/give_ups` each attempt at which a sender drops a batch after five consecutive failures."""
    spark = attempts.sparkSession
    give_ups_table = AppendTable(spark, f"{out_dir}/live/give_ups")
    failure_state = CarryoverState(
        spark, f"{out_dir}/carry/recent_failures", SENDER_KEY, ["attempt_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        carryover = failure_state.rows_of(batch, batch)
        # A series groups up to five failed attempts to send one batch; any other attempt is its own series.
        classified = classify_attempts(batch.union(carryover)).selectExpr(
            "*",
            f"attempt_no - greatest(failure_streak - 1, 0) % {MAX_FAILURES} AS series",
        )
        tries_expr = "sort_array(collect_list(struct(attempted_at, attempt_id, http_status))) AS tries"
        with cached(
            aggregate(classified, [*SENDER_KEY, "series", "outcome"], tries_expr)
        ) as series:
            give_ups = series.where(f"size(tries) = {MAX_FAILURES}").selectExpr(
                "element_at(tries, -1).attempt_id AS attempt_id",
                *SENDER_KEY,
                "element_at(tries, -1).attempted_at AS attempted_at",
                "tries[0].attempted_at AS first_failed_at",
                "tries.http_status AS statuses",
            )
            latest_series = first_per_group(series, SENDER_KEY, ["series DESC"])
            open_series = latest_series.where(
                f"outcome = 'failed' AND size(tries) < {MAX_FAILURES}"
            )
            state_changes = failure_state.changes(
                carryover, open_series.selectExpr(*SENDER_KEY, "inline(tries)")
            )
            write_all(
                {give_ups_table: give_ups, failure_state: state_changes}, batch_id
            )

    retryable_attempts = attempts.where(col("endpoint").isin(*RETRIED_ENDPOINTS))
    flush_attempts = retryable_attempts.select(
        *SENDER_KEY, "attempted_at", "attempt_id", "http_status"
    )
    return start_stream(flush_attempts, out_dir, "give_ups", process_batch, every=every)


def stream_trace_assembly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold_ms: float = SLOW_TRACE_MS,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Buffer streamed spans until their root span finishes, keeping only the slow traces."""
    output_dir = resolve_output_dir(spark, out_dir)
    spans = stream_input(spark, data_dir, "spans")
    await_queries(
        start_trace_assembly(
            spans,
            output_dir,
            threshold_ms=threshold_ms,
            timeout_seconds=timeout_seconds,
        )
    )
    return read_table(spark, f"{output_dir}/live/slow_traces")


def stream_breadcrumb_trails(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trail_length: int = TRAIL_LENGTH,
) -> DataFrame:
    """Attach the current breadcrumb trail to each error as both arrive."""
    output_dir = resolve_output_dir(spark, out_dir)
    breadcrumbs = stream_input(spark, data_dir, "breadcrumbs")
    captures = stream_input(spark, data_dir, "error_captures")
    await_queries(
        start_breadcrumb_trails(
            breadcrumbs, captures, output_dir, trail_length=trail_length
        )
    )
    return read_error_trails(spark, output_dir)


def stream_delivery_give_ups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each batch that a sender drops after five consecutive failed flushes."""
    output_dir = resolve_output_dir(spark, out_dir)
    await_queries(
        start_delivery_give_ups(
            stream_input(spark, data_dir, "delivery_attempts"), output_dir
        )
    )
    return read_table(spark, f"{output_dir}/live/give_ups")
