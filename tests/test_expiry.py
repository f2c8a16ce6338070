"""Tests for flow timeouts and the state carried over between micro-batches."""

from pathlib import Path

import pytest

from telemill.streaming.carry import CarryoverState
from telemill.streaming.expiry import stream_flow_expiry
from telemill.streaming.sequences import stream_trace_assembly
from tests.support.compare import assert_same_rows
from tests.support.data import at
from tests.support.outputs import stopped_before_commit, read_output_rows


def span(record_id: int, trace_id: str, seconds: float, **fields) -> dict:
    return dict(
        record_id=record_id,
        trace_id=trace_id,
        span_id=str(record_id),
        received_at=at(seconds=seconds),
        **fields,
    )


def test_session_expires_just_after_timeout_even_if_its_flow_is_idle(
    spark, landing, arrive, out
):
    def run_batch(*spans: dict) -> list[tuple]:
        arrive("spans", list(spans))
        sessions_df = stream_flow_expiry(
            spark, str(landing), out, timeout_seconds=60
        ).orderBy("first_received_at")
        return [(row.span_count, row.status) for row in sessions_df.collect()]

    assert run_batch(
        span(1, "a", 0), span(2, "a", 60), span(3, "clock", 120, is_root=True)
    ) == [(2, "open")]
    assert read_output_rows(spark, out, "live/expired_flows") == []
    assert run_batch(span(4, "clock", 120.000001)) == [(2, "expired")]
    assert [
        row["last_span_id"]
        for row in read_output_rows(spark, out, "live/expired_flows")
    ] == ["2"]
    assert read_output_rows(spark, out, "carry/expired_flows/spans") == []
    assert run_batch(span(5, "clock", 200)) == [(2, "expired"), (1, "open")]
    assert len(read_output_rows(spark, out, "carry/expired_flows/stretches")) == 1


def test_trace_assembly_with_timeout_keeps_state_bounded(spark, landing, arrive, out):
    def run_batch():
        return stream_trace_assembly(spark, str(landing), out, timeout_seconds=90)

    state_sizes = []
    for minute in range(4):
        now, first_id = 60 * minute, 100 * minute
        child_spans = [span(first_id + n, f"{minute}-{n}", now) for n in range(10)]
        arrive(
            "spans",
            [
                *child_spans,
                span(
                    first_id + 10,
                    f"{minute - 1}-0",
                    now,
                    is_root=True,
                    duration_ms=2000.0,
                ),
            ],
        )
        if minute == 2:
            with stopped_before_commit("carry/rootless_traces/spans"):
                run_batch()
        slow_traces_df = run_batch()
        state_sizes.append(
            [
                len(read_output_rows(spark, out, f"carry/rootless_traces/{name}"))
                for name in ("spans", "stretches")
            ]
        )
    assert state_sizes[2] == state_sizes[3] == [19, 21]
    assert sorted(row.span_ids for row in slow_traces_df.collect()) == [
        [],
        ["0"],
        ["100"],
        ["200"],
    ]
    assert len(read_output_rows(spark, out, "live/rootless_traces")) == 18
    assert not Path(out, "checkpoints/slow_traces/state").exists()


def test_read_buckets_lists_only_requested_bucket_directories(spark, out):
    df = spark.range(200).selectExpr("id % 50 AS install_id", "id")
    state = CarryoverState(spark, out, ["install_id"], ["id"])
    state.write(state.changes(df.limit(0), df))
    assert {
        Path(file).parent.name for file in state.read_buckets([3]).inputFiles()
    } == {"bucket_of_8=3"}
    assert state.read_buckets([]).collect() == []


def test_single_key_lookup_reads_one_bucket_after_shuffle_partitions_change(
    spark, settings, out
):
    df = spark.range(200).selectExpr("id % 50 AS install_id", "id")
    state = CarryoverState(spark, out, ["install_id"], ["id"])
    state.write(state.changes(df.limit(0), df))
    settings({"spark.sql.shuffle.partitions": 3})
    state = CarryoverState(spark, out, ["install_id"], ["id"])
    key_df = df.where("id = 7")
    state.write(state.changes(state.rows_of(key_df, df), df.where("id IN (7, 57)")))

    target_bucket = Path(state.last_commit().folders[-1]).name
    other_bucket_files = [
        file
        for file in Path(out).rglob("*.parquet")
        if file.parent.name != target_bucket
    ]
    # Deliberately corrupt the other buckets so that reading them would fail.
    for file in other_bucket_files:
        file.write_bytes(b"not Parquet")
    assert len(other_bucket_files) == 7
    assert_same_rows(state.rows_of(key_df, df), [(7, 7), (7, 57)])
