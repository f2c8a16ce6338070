"""Expire inactive flows so that incomplete ones are reported and state stays bounded.

A flow's rows belong to one session (`stretch` in column names and paths) until a gap exceeds the
timeout. Timeouts are measured against the latest arrival time in the whole stream, so a session
expires even if its flow sends no more data. The state holds one row per open session, plus the spans
of sessions that have no root span yet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.times import SECOND, micros_between, period_number
from telemill.operators.traces.spans import FLOW_KEY
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.session import materialize_as_table, resolve_output_dir
from telemill.sources.inputs import stream_input
from telemill.sources.tables import AppendTable, Table, write_all
from telemill.streaming.carry import CarryoverState
from telemill.streaming.runner import start_stream, await_queries

FLOW_TIMEOUT_SECONDS = 600
FLOW_SESSION_KEY = (*FLOW_KEY, "first_received_at")
FIRST_ROOT = "min(struct(arrival, span_id, duration_ms)) FILTER (WHERE is_root) AS root"

_SESSION_AGGREGATES = {
    "first_received_at": "min",
    "last_received_at": "max",
    "root": "min",
    "last_span": "max",
}


def prepare_stream_spans(spans_df: DataFrame) -> DataFrame:
    """Select the span columns used by streaming jobs and add `arrival` as the ordering key."""
    arrival_expr = "struct(received_at, record_id) AS arrival"
    return spans_df.selectExpr(
        *FLOW_KEY, "span_id", "span_name", "is_root", "duration_ms", arrival_expr
    )


@dataclass(frozen=True)
class FlowUpdate:
    """Result of a micro-batch: the rows of the sessions it `finished`, each with its `root`, and the pending `writes`."""

    finished: DataFrame
    writes: dict[Table, DataFrame]


class OpenFlowState:
    """Tracks the open sessions of one stream. Sessions that time out without a root span are appended to `live/<name>`."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        name: str,
        timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
    ):
        self._timeout = round(timeout_seconds * SECOND)
        if self._timeout <= 0:
            raise ValueError("The timeout must be positive.")
        self._expired = AppendTable(spark, f"{out_dir}/live/{name}")
        self._spans = CarryoverState(
            spark, f"{out_dir}/carry/{name}/spans", FLOW_KEY, [*FLOW_KEY, "arrival"]
        )
        self._open = Table(spark, f"{out_dir}/carry/{name}/stretches")

    def step(self, batch_df: DataFrame) -> FlowUpdate:
        """Process a micro-batch from `prepare_stream_spans`. Buffered spans are read only when their session ends."""
        batch_df = batch_df.withColumn(
            "slot", period_number("arrival.received_at", length=self._timeout)
        )
        slots_df = self._slots(batch_df)
        max_received_micros = slots_df.agg(
            F.max(unix_micros("last_received_at"))
        ).first()[0]
        slots_df = slots_df.withColumn(
            "timed_out",
            lit(max_received_micros) - unix_micros("last_received_at") > self._timeout,
        )

        pending_df = slots_df.where("NOT was_finished")
        end_condition = "(timed_out OR root IS NOT NULL)"
        spans_df = batch_df.select(*FLOW_KEY, "span_id", "arrival", "slot")
        buffered_df = self._spans.rows_of(
            pending_df.where(f"slot IS NULL AND {end_condition}"), spans_df.drop("slot")
        )
        session_spans_df = lookup_join(
            spans_df.unionByName(buffered_df, allowMissingColumns=True),
            pending_df,
            [*FLOW_KEY, "slot"],
            "inner",
        )
        writes = {
            self._expired: _summarize_sessions(
                session_spans_df.where("timed_out AND root IS NULL")
            ),
            self._spans: self._spans.changes(
                buffered_df,
                session_spans_df.where(f"NOT {end_condition}").select(
                    *buffered_df.columns
                ),
            ),
            self._open: slots_df.where("NOT timed_out")
            .select(*FLOW_KEY, *_SESSION_AGGREGATES)
            .distinct(),
        }
        return FlowUpdate(session_spans_df.where("root IS NOT NULL"), writes)

    def read(self) -> DataFrame:
        """Return all sessions that have no root span so far, with `status` set to 'expired' or 'open'."""
        expired_df = self._expired.read()
        rootless_df = self._open.read().where("root IS NULL")
        open_df = _summarize_sessions(
            lookup_join(self._spans.read(), rootless_df, FLOW_KEY, "inner")
        ).join(expired_df, list(FLOW_SESSION_KEY), "anti")
        return expired_df.selectExpr("*", "'expired' AS status").unionByName(
            open_df.selectExpr("*", "'open' AS status")
        )

    def _slots(self, batch_df: DataFrame) -> DataFrame:
        """Return each flow's time slots with their session aggregates. A carried-over session has a null `slot`.

        A gap long enough to split a session cannot fit within one slot, so slots are pre-aggregated before
        the shuffle and the window processes one row per slot regardless of the flow's volume.
        """
        slots_df = aggregate(
            batch_df,
            [*FLOW_KEY, "slot"],
            "min(arrival.received_at) AS first_received_at",
            "max(arrival.received_at) AS last_received_at",
            FIRST_ROOT,
            "max(struct(arrival.record_id, span_id, span_name)) AS last_span",
        )
        if self._open.exists():
            slots_df = slots_df.unionByName(self._open.read(), allowMissingColumns=True)
        running_window = f"PARTITION BY {', '.join(FLOW_KEY)} ORDER BY first_received_at, slot ROWS BETWEEN UNBOUNDED PRECEDING AND"
        session_window = f"OVER (PARTITION BY {', '.join(FLOW_KEY)}, stretch)"
        gap_expr = micros_between.sql(
            f"max(last_received_at) OVER ({running_window} 1 PRECEDING)",
            "first_received_at",
        )
        sessionized_df = slots_df.selectExpr("*", f"{gap_expr} AS pause").selectExpr(
            "*",
            f"count_if(pause > {self._timeout}) OVER ({running_window} CURRENT ROW) AS stretch",
        )
        agg_exprs = (
            f"{agg_func}({name}) {session_window} AS {name}"
            for name, agg_func in _SESSION_AGGREGATES.items()
        )
        was_finished_expr = f"bool_or(slot IS NULL AND root IS NOT NULL) {session_window} AS was_finished"
        return materialize_as_table(
            sessionized_df.selectExpr(*FLOW_KEY, "slot", was_finished_expr, *agg_exprs)
        )


def _summarize_sessions(session_spans_df: DataFrame) -> DataFrame:
    session_cols = [*FLOW_SESSION_KEY, "last_received_at"]
    return aggregate(
        session_spans_df,
        [*session_cols, "last_span"],
        "count(DISTINCT span_id) AS span_count",
    ).selectExpr(
        *session_cols,
        "span_count",
        "last_span.span_id AS last_span_id",
        "last_span.span_name AS last_span_name",
    )


def start_flow_expiry(
    spans_df: DataFrame,
    out_dir: str,
    every: str | None = None,
    timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Append each stretch to `live/expired_flows` in the batch in which it times out without a root.

    Spans must come in order of `received_at`. One that comes after its stretch timed out starts another.
    """
    state = OpenFlowState(
        spans_df.sparkSession, out_dir, "expired_flows", timeout_seconds
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_all(state.step(batch_df).writes, batch_id)

    return start_stream(
        prepare_stream_spans(spans_df),
        out_dir,
        "expired_flows",
        process_batch,
        every=every,
        lasting_state=False,
    )


def stream_flow_expiry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
) -> DataFrame:
    """Expire flows whose root span does not arrive in time, and return all sessions without a root span."""
    output_dir = resolve_output_dir(spark, out_dir)
    await_queries(
        start_flow_expiry(
            stream_input(spark, data_dir, "spans"),
            output_dir,
            timeout_seconds=timeout_seconds,
        )
    )
    return OpenFlowState(spark, output_dir, "expired_flows").read()
