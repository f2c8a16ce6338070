"""Tests that renaming, compacting, expiring or backdating input files neither duplicates nor drops rows."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from telemill.sources.journal import (
    diff_row_counts,
    with_row_identity,
    expand_missing_rows,
)
from telemill.sources.loads import LoadOptions, unseen_input
from tests.support.compare import assert_same_rows
from tests.support.data import at, input_table
from tests.support.expected import JOBS
from tests.support.outputs import documents, stopped_before_commit, read_output_rows

INPUT_TABLE_BY_JOB = {
    "performance_sample_flush": "timings",
    "custom_metric_flush": "metric_captures",
    "infrastructure_metric_flush": "host_readings",
    "slow_trace_export": "spans",
    "event_store_round_trip": "error_captures",
    "approx_affected_users": "error_captures",
    "telemetry_incremental_load": "metric_captures",
}


def add_file(
    input_dir: Path,
    table_name: str,
    file_stem: str,
    rows: pa.Table | list[dict],
    days_old: int = 0,
) -> Path:
    path = input_dir / f"{table_name}.parquet" / f"{file_stem}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        input_table(table_name, rows) if isinstance(rows, list) else rows, path
    )
    os.utime(path, (0, path.stat().st_mtime - days_old * 86_400))
    return path


def list_commits(output_dir: Path) -> set[Path]:
    """Return all commit files except those of the event store's quarantine, which is rewritten on every store read."""
    return set(output_dir.rglob("_commits/*.json")) - set(
        output_dir.glob("quarantine/event_documents/_commits/*.json")
    )


def test_identical_row_from_a_new_file_or_another_source_is_counted(
    spark, tmp_path, out
):
    def flush(**options) -> list[int]:
        samples_df = JOBS["performance_sample_flush"](
            spark, str(tmp_path), out, **options
        )
        return [sample.request_count for sample in samples_df.collect()]

    add_file(tmp_path, "projects", "all", [{}])
    first_file = add_file(tmp_path, "timings", "a", [{}])
    assert flush() == [1]
    first_file.rename(first_file.with_stem("renamed"))
    assert flush() == [1]
    add_file(tmp_path, "timings", "b", [{}])
    for stop_at in (
        "performance_samples",
        "journals/timings",
        "seen_files/performance_samples",
    ):
        with stopped_before_commit(f"out/{stop_at}"):
            flush()
    assert flush() == [2]
    assert flush(source="other region") == flush(source="other region") == [4]
    assert [
        len(batch["samples"])
        for batch in documents(spark, out, "batches/performance_samples")
    ] == [1]
    assert (
        Path(
            min(
                row["input_file"]["path"]
                for row in read_output_rows(spark, out, "journals/timings")
            )
        ).name
        == "a.parquet"
    )


def test_threshold_change_applies_to_processed_files_and_is_reversible(
    spark, build, out
):
    root_span = {"span_id": "s", "is_root": True}
    dataset = build(
        spans=[
            root_span | {"record_id": n, "trace_id": str(n), "duration_ms": 600.0 * n}
            for n in (1, 2)
        ]
    )
    for threshold, expected_count in [(1000, 1), (500, 2), (1000, 1)]:
        assert (
            JOBS["slow_trace_export"](
                spark, dataset.folder, out, threshold_ms=threshold
            ).count()
            == expected_count
        )


def test_processed_files_are_not_reopened(spark, tmp_path, out):
    def read_new_durations() -> list[float]:
        with unseen_input(spark, str(tmp_path), "timings", out, LoadOptions()) as df:
            return sorted(row.duration_ms for row in df.collect())

    processed_file = add_file(tmp_path, "timings", "a", [{}])
    assert read_new_durations() == [1]
    add_file(
        tmp_path, "timings", "b", [{"received_at": at(days=1), "duration_ms": 2.0}]
    )
    assert read_new_durations() == [2]
    # Deliberately corrupt the file while preserving its size and timestamps.
    file_stat = processed_file.stat()
    processed_file.write_bytes(bytes(file_stat.st_size))
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert read_new_durations() == []


def test_all_duplicates_beyond_the_stored_count_are_added(spark):
    def make_readings_df(count: int, *host_exprs: str):
        timestamp_exprs = (
            f"TIMESTAMP'2026-03-02 00:00:00Z' AS {name}"
            for name in ("recorded_at", "received_at")
        )
        return with_row_identity(
            spark.range(count).selectExpr(*timestamp_exprs, *host_exprs), LoadOptions()
        )

    hostname_only = ("'web' AS hostname", "string(NULL) AS name")
    name_only = ("string(NULL) AS hostname", "'web' AS name")
    added_df = expand_missing_rows(
        diff_row_counts(
            make_readings_df(25_003, *hostname_only).union(
                make_readings_df(1, *name_only)
            ),
            make_readings_df(2, *hostname_only),
        )
    )
    assert_same_rows(added_df.groupBy("hostname").count(), [("web", 25_001), (None, 1)])
