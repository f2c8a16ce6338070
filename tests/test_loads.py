"""Tests for incremental loads: late-arriving rows, reruns, growing input and files that stay pending.

The malformed JSON and the addresses are synthetic.
"""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from telemill.operators.daily_run import telemetry_daily_run
from telemill.operators.errors.issue_loads import issue_table_upsert
from telemill.operators.metrics.business import custom_metric_flush
from telemill.operators.reports.crashes import store_crashes
from telemill.operators.reports.uploads import pending_report_upload, upload_reports
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.report_folders import read_report_folder
from tests.support.data import InputDataset, at, input_table
from tests.support.outputs import documents, read_output_rows

MONDAY = date(2026, 3, 2)


def stored_values(spark, out):
    return sorted(
        row["value"] for row in read_output_rows(spark, out, "custom_metrics")
    )


def test_late_rows_are_added_to_loaded_day_and_rerun_is_idempotent(spark, build, out):
    custom_metric_flush(spark, build(metric_captures=[{}] * 100).folder, out)
    tuesday_rows = [
        {"recorded_at": at(days=1), "value_text": "3"},
        {"value_text": "NaN"},
        {"value_text": "2"},
    ]
    second_load = build(metric_captures=tuesday_rows)
    for _ in range(2):
        custom_metric_flush(spark, second_load.folder, out)
        assert stored_values(spark, out) == [1] * 100 + [2, 3]
    assert sorted(
        len(batch["metrics"])
        for batch in documents(spark, out, "batches/custom_metrics")
    ) == [1, 101]

    custom_metric_flush(
        spark, build(metric_captures=[{"value_text": "9"}]).folder, out, days=[MONDAY]
    )
    assert (
        stored_values(spark, out) == [3, 9]
        and read_output_rows(spark, out, "quarantine/metric_captures") == []
    )


def test_new_files_are_ingested_once_and_rewritten_files_require_explicit_days(
    spark, tmp_path, out
):
    folder = tmp_path / "metric_captures.parquet"
    folder.mkdir()
    pq.write_table(input_table("projects", [{}]), tmp_path / "projects.parquet")
    for number in (1, 2):
        pq.write_table(
            input_table("metric_captures", [{"value_text": str(number)}]),
            folder / f"{number}.parquet",
        )
        custom_metric_flush(spark, str(tmp_path), out)
    assert stored_values(spark, out) == [1, 2]

    pq.write_table(
        input_table("metric_captures", [{"value_text": "55"}]), folder / "2.parquet"
    )
    with pytest.raises(ValueError, match="rewritten"):
        custom_metric_flush(spark, str(tmp_path), out)
    assert stored_values(spark, out) == [1, 2]
    custom_metric_flush(spark, str(tmp_path), out, days=[MONDAY])
    assert stored_values(spark, out) == [1, 55]


def test_large_batch_is_one_document_whose_parts_share_the_batch_key(spark, build, out):
    custom_metric_flush(
        spark, build(metric_captures=[{"install_id": 7}] * 100_001).folder, out
    )
    [batch] = documents(spark, out, "batches/custom_metrics")
    parts = read_output_rows(spark, out, "batches/custom_metrics")
    assert len(batch["metrics"]) == 100_001 and len(parts) == 11
    assert {
        (part["project_id"], part["install_id"], part["flush_minute"]) for part in parts
    } == {(1, 7, at())}


def test_issue_upsert_defers_days_after_cutoff_and_merges_late_captures(
    spark, build, out
):
    def upsert_and_count_events(monday_ids, tuesday_ids, **options):
        rows = [
            {"capture_id": n, "received_at": at(days=n // 10)}
            for n in (*monday_ids, *tuesday_ids)
        ]
        load_log_df = issue_table_upsert(
            spark, build(error_captures=rows).folder, out, **options
        )
        return max(row.events_total for row in load_log_df.collect())

    assert upsert_and_count_events([1], [10], through=MONDAY) == 1
    assert upsert_and_count_events([1], [10, 11]) == 3
    assert upsert_and_count_events([1], [10, 11, 12]) == 4
    assert upsert_and_count_events([2], [12, 13]) == 6


def test_daily_run_ingests_new_input_and_forwards_options(spark, build, out):
    root_span = {
        "record_id": 1,
        "trace_id": "t",
        "span_id": "s",
        "is_root": True,
        "duration_ms": 20.0,
    }
    data = build(
        timings=[{}, {"recorded_at": at(seconds=10)}],
        spans=[root_span],
        breadcrumbs=[{"crumb_id": n} for n in range(5)],
        error_captures=[{"capture_id": 1}],
    )
    options = {"flush_seconds": 10, "threshold_ms": 20, "trail_length": 2}
    telemetry_daily_run(spark, data.folder, out, **options)
    assert len(read_output_rows(spark, out, "performance_samples")) == 2
    assert [
        row["project_id"] for row in read_output_rows(spark, out, "batches/spans")
    ] == [1]
    assert (
        len(read_output_rows(spark, out, "trails")[0]["crumbs"])
        == len(read_output_rows(spark, out, "events")[0]["breadcrumbs"])
        == 2
    )

    pq.write_table(
        input_table("metric_captures", [{}] * 6),
        f"{data.folder}/metric_captures.parquet",
    )
    report_df = telemetry_daily_run(spark, data.folder, out, **options)
    assert (
        report_df.where("family = 'metric_captures'").first().accepted
        == len(stored_values(spark, out))
        == 6
    )


def test_latest_upload_replaces_pending_reports_only_for_its_own_install(
    spark, build, out
):
    def upload_and_get_pending_ids(delivered_file_id, *files):
        rows = [
            {
                "file_id": n,
                "install_id": install_id,
                "launched_at": at(hours=n),
                "file_path": f"pending/{name}.json",
            }
            for n, install_id, name in files
        ]
        attempt = {
            "attempt_id": 1,
            "endpoint": "events",
            "http_status": 200,
            "file_id": delivered_file_id,
        }
        data = build(
            report_files=[row | {"file_text": '{"own": 1.50}'} for row in rows],
            delivery_attempts=[attempt],
        )
        pending_report_upload(spark, data.folder, out)
        return sorted(
            row["file_id"] for row in read_output_rows(spark, out, "pending_reports")
        )

    assert upload_and_get_pending_ids(
        2, (1, 1, "a"), (2, 1, "a"), (3, 1, "b"), (4, 1, "b"), (5, 2, "b")
    ) == [4, 5]
    assert upload_and_get_pending_ids(6, (6, 2, "b"), (7, 2, "c")) == [4, 7]
    assert {
        row["document"] for row in read_output_rows(spark, out, "outgoing_events")
    } == {'{"own": 1.50}'}


def test_empty_report_files_are_not_skipped(spark, tmp_path, out):
    pending_dir = Path(tmp_path, "my devices/1/1/pending")
    pending_dir.mkdir(parents=True)
    for name in ("a.json", "signal-6-1.txt"):
        (pending_dir / name).touch()
    files_df = read_report_folder(
        spark, str(tmp_path / "my devices"), launched_at=at(), environment="production"
    )
    folder = InputDataset.build(tmp_path / "input", projects=[{}]).folder
    upload_reports(
        files_df,
        read_projects(spark, folder),
        read_input(spark, folder, "delivery_attempts"),
        out,
    )
    assert [
        file["file_path"] for file in read_output_rows(spark, out, "quarantine/reports")
    ] == ["pending/a.json"]
    assert (
        json.loads(read_output_rows(spark, out, "outgoing_events")[0]["document"])[
            "exception_class"
        ]
        == "Signal: "
    )
    assert (
        store_crashes(files_df, read_input(spark, folder, "user_switches"), out)
        .first()
        .exception_class
        == "Signal: "
    )
