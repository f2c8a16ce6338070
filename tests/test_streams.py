"""Tests that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import itertools
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from telemill.sources.inputs import read_projects, stream_folder, stream_input
from telemill.sources.tables import KeyedTable, read_table
from telemill.streaming.runner import start_stream, await_queries
from telemill.streaming.sequences import start_breadcrumb_trails
from telemill.streaming.totals import start_host_latest
from telemill.streaming.windows import start_performance_windows
from tests.support.compare import assert_same_rows
from tests.support.data import DEFAULTS, at
from tests.support.expected import JOBS
from tests.support.outputs import read_last_write, read_output_rows

# Job name -> (input tables, arrival-order column or None for any order, table at which to inject a failure).
STREAM_SPECS = {
    "stream_performance_windows": (["timings"], "received_at", "live/samples"),
    "stream_error_bursts": (["error_captures"], "received_at", "live/error_bursts"),
    "stream_host_latest": (["host_readings"], None, "live/hosts"),
    "stream_issue_counts": (["error_captures"], None, "live/issues"),
    "stream_metric_ingest": (["request_bodies"], None, "live/metrics"),
    "stream_report_files": (["report_files"], "written_at", "live/reports"),
    "stream_change_dedupe": (["change_records"], "received_at", "live/changes"),
    "stream_error_trace_link": (
        ["error_captures", "spans"],
        "received_at",
        "live/traced_errors",
    ),
    "stream_trace_assembly": (["spans"], "received_at", "carry/unfinished_spans"),
    "stream_flow_expiry": (["spans"], "received_at", "carry/expired_flows/stretches"),
    "stream_breadcrumb_trails": (
        ["breadcrumbs", "error_captures"],
        "received_at",
        "carry/recent_breadcrumbs",
    ),
    "stream_delivery_give_ups": (
        ["delivery_attempts"],
        "attempted_at",
        "carry/recent_failures",
    ),
    "stream_privacy_gate": (
        ["timings", "spans", "breadcrumbs", "error_captures"],
        None,
        "live/clean/samples",
    ),
}


def test_stream_specs_cover_all_streaming_jobs():
    assert set(STREAM_SPECS) == {name for name in JOBS if name.startswith("stream_")}


def test_future_event_time_does_not_mark_other_records_late(
    spark, landing, arrive, out
):
    arrive("timings", [{}, {"recorded_at": at(days=30)}])
    JOBS["stream_performance_windows"](spark, str(landing), out)
    arrive(
        "timings",
        [
            {"received_at": at(minutes=10)},
            {"received_at": at(minutes=10, microseconds=1)},
        ],
    )
    samples_df = JOBS["stream_performance_windows"](spark, str(landing), out)
    assert_same_rows(
        samples_df.select("window_start", "request_count"),
        [(at(), 2), (at(days=30), 1)],
    )
    assert [
        row["received_at"] for row in read_output_rows(spark, out, "live/late_timings")
    ] == [at(minutes=10, microseconds=1)]


def test_breadcrumb_state_retains_only_recent_rows(spark, landing, arrive, out):
    arrive(
        "breadcrumbs",
        [{"crumb_id": n, "received_at": at(seconds=n)} for n in range(500)],
    )
    arrive("error_captures", [{"capture_id": 1, "received_at": at(seconds=498.5)}])
    JOBS["stream_breadcrumb_trails"](spark, str(landing), out)
    assert [
        row["crumb_ids"] for row in read_output_rows(spark, out, "live/error_trails")
    ] == [list(range(469, 499))]
    assert len(read_output_rows(spark, out, "carry/recent_breadcrumbs")) == 31


def test_invalid_input_is_quarantined_without_failing_stream(
    spark, landing, arrive, out
):
    # The truncated JSON is synthetic test data.
    bodies = [
        '{"metrics":[{"metric_name":"a","value":"1"},{"metric_name":"a","value":1}]}',
        '{"metrics":',
    ]
    arrive(
        "request_bodies",
        [
            {"request_id": n, "endpoint": "custom_metrics", "body_text": body}
            for n, body in enumerate(bodies)
        ],
    )
    arrive(
        "report_files",
        [{"file_id": 1, "file_path": "pending/a.json", "file_text": "{"}],
    )
    assert JOBS["stream_metric_ingest"](spark, str(landing), out).count() == 1
    assert sorted(
        row["reason"] for row in read_output_rows(spark, out, "quarantine/live_metrics")
    ) == [
        "malformed",
        "missing_or_mistyped_field",
    ]
    JOBS["stream_report_files"](spark, str(landing), out)
    assert [
        row["file_text"]
        for row in read_output_rows(spark, out, "quarantine/live_reports")
    ] == ["{"]


def test_stream_ingests_json_lines_with_processing_time_trigger(spark, landing, out):
    landing.mkdir()
    for index, reading in enumerate([0.9, 0.4]):
        row = DEFAULTS | {
            "hostname": "web",
            "reading": reading,
            "recorded_at": at(minutes=index),
        }
        (landing / f"{index}.json").write_text(
            json.dumps(row, default=datetime.isoformat)
        )
    readings_df = stream_folder(
        spark, str(landing), "host_readings", file_format="json", files_per_batch=1
    )
    query = start_host_latest(readings_df, out, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    await_queries(query)
    assert_same_rows(
        read_table(spark, f"{out}/live/hosts"),
        [(1, "web", "cpu", at(minutes=1), 0.4, 2, 0.9)],
    )


def test_stateful_stream_batch_handlers_use_aqe_for_skew_handling(
    spark, landing, arrive, out, capsys
):
    def explain_batch(batch_df, _):
        batch_df.count()
        batch_df.distinct().explain()

    arrive("timings", [{}])
    counts_df = (
        stream_input(spark, str(landing), "timings")
        .groupBy("install_id")
        .count()
        .select("count")
    )
    await_queries(
        start_stream(counts_df, out, "counts", explain_batch, every=None, mode="update")
    )
    assert "AdaptiveSparkPlan" in capsys.readouterr().out


def test_state_recovers_from_failure_between_write_and_batch_commit(
    spark, landing, arrive, out
):
    reading = {"hostname": "web", "reading": 0.5}
    arrive("host_readings", [reading])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(KeyedTable, "_after_write", lambda _: 1 / 0)
        JOBS["stream_host_latest"](spark, str(landing), out)
    JOBS["stream_host_latest"](spark, str(landing), out)
    arrive("host_readings", [reading])
    assert (
        JOBS["stream_host_latest"](spark, str(landing), out).first().reading_count == 2
    )


def test_trace_assembly_writes_state_only_for_affected_traces_and_uses_rocksdb(
    spark, landing, arrive, out
):
    arrive(
        "spans",
        [{"record_id": n, "trace_id": str(n), "span_id": "child"} for n in range(50)],
    )
    JOBS["stream_trace_assembly"](spark, str(landing), out)
    arrive(
        "spans",
        [
            {
                "record_id": 50,
                "trace_id": "7",
                "span_id": "root",
                "is_root": True,
                "duration_ms": 2000.0,
            }
        ],
    )
    assert JOBS["stream_trace_assembly"](spark, str(landing), out).first().span_ids == [
        "child"
    ]
    assert [
        row.trace_id for row in read_last_write(spark, out, "carry/unfinished_spans")
    ] == ["7"]
    assert len(read_output_rows(spark, out, "carry/unfinished_spans")) == 49
    assert (
        "RocksDBStateStoreProvider"
        in Path(out, "checkpoints/slow_traces/offsets/1").read_text()
    )


def test_breadcrumb_state_is_pruned_in_batches_without_error_captures(
    spark, landing, arrive, out
):
    def run_batch(install_id, offsets_seconds, **options):
        breadcrumbs = [
            {"crumb_id": n, "install_id": install_id, "received_at": at(seconds=n)}
            for n in offsets_seconds
        ]
        arrive("breadcrumbs", breadcrumbs)
        streams = (
            stream_input(spark, str(landing), name)
            for name in ("breadcrumbs", "error_captures")
        )
        await_queries(start_breadcrumb_trails(*streams, out, **options))
        return [
            row.install_id
            for row in read_last_write(spark, out, "carry/recent_breadcrumbs")
        ]

    arrive("error_captures", [{"capture_id": 1, "received_at": at(seconds=1000)}])
    assert run_batch(1, range(5)) == [1] * 5
    assert run_batch(2, range(5, 500)) == [2] * 30
    assert (
        run_batch(3, range(1000, 1500), max_error_lag=timedelta(seconds=9)) == [3] * 40
    )


def test_alert_updated_across_batches_is_written_once(spark, landing, arrive, out):
    for first_id, minutes, expected_stored in [
        (0, 0, 0),
        (10, 0, 0),
        (20, 30, 5),
        (30, 30, 5),
    ]:
        timestamps = {
            "occurred_at": at(minutes=minutes),
            "received_at": at(minutes=minutes),
        }
        arrive(
            "error_captures",
            [{"capture_id": first_id + n} | timestamps for n in range(10)],
        )
        alerts_df = JOBS["stream_error_bursts"](spark, str(landing), out)
        files = Path(out, "live/error_bursts").rglob("*.parquet")
        assert (
            sum(pq.read_metadata(file).num_rows for file in files),
            alerts_df.count(),
        ) == (expected_stored, expected_stored + 5)
    assert {alert.event_count for alert in alerts_df.collect()} == {20}


def test_error_trace_join_spreads_skewed_trace_across_tasks(
    spark, landing, arrive, out
):
    arrive("error_captures", [{"capture_id": n, "trace_id": "t"} for n in range(400)])
    arrive(
        "spans", [{"record_id": 1, "trace_id": "t", "span_id": "s", "is_root": True}]
    )
    assert (
        JOBS["stream_error_trace_link"](spark, str(landing), out)
        .where("record_id = 1")
        .count()
        == 400
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(out, "live/error_links").rglob("*.parquet")
        )
        < 250
    )


def test_performance_windows_apply_project_settings(spark, build, out):
    data = build(
        projects=[
            {"strict_privacy": True},
            {"project_id": 2, "track_performance": False},
        ],
        timings=[
            {"project_id": project_id, "transaction_name": "/carts/7"}
            for project_id in (1, 2)
        ],
    )
    timings_df = stream_input(spark, data.folder, "timings")
    await_queries(
        start_performance_windows(
            timings_df, out, projects=read_projects(spark, data.folder)
        )
    )
    assert [
        row["transaction_name"] for row in read_output_rows(spark, out, "live/samples")
    ] == ["/carts/:path"]
