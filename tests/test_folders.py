"""Tests for ingestion from watched folders. The truncated and malformed lines and reports are synthetic."""

import json
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from telemill.__main__ import main
from telemill.sources import report_folders
from telemill.sources.inputs import stream_folder
from telemill.streaming import folders
from telemill.streaming.folders import (
    read_ingest_summary,
    start_file_ingest,
    start_report_folders,
    stream_json_lines,
    take_in_files,
)
from telemill.streaming.runner import await_queries
from telemill.streaming.totals import start_host_latest
from tests.support.compare import assert_same_rows
from tests.support.data import at
from tests.support.outputs import stopped_before_commit, read_output_rows

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


def line(reading, day: date = MONDAY) -> str:
    timestamps = dict.fromkeys(("received_at", "recorded_at"), f"{day}T23:30:00.000001")
    return json.dumps(
        {
            **timestamps,
            "project_id": 1,
            "hostname": "web",
            "metric_name": "cpu",
            "reading": reading,
        }
    )


@pytest.fixture
def drop(landing):
    def write_file(
        name: str, *lines: str | bytes, modified: float | None = None
    ) -> Path:
        file = landing / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(
            b"\n".join(
                text if isinstance(text, bytes) else text.encode() for text in lines
            )
        )
        if modified is not None:
            os.utime(file, (0, modified))
        return file

    return write_file


def test_every_line_is_stored_or_quarantined_with_source_metadata(
    spark, landing, drop, settings, out
):
    settings(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 0}
    )
    malformed = {
        3: line(9)[:-1],
        4: "",
        5: line(9) + " x",
        6: "[]",
        7: '{"reading":NaN}',
    }
    drop(
        "host_readings/2026-03-02/a b+c.jsonl",
        line(1),
        line(1) + "\r",
        *malformed.values(),
        b'"\xff"',
        line("high"),
    )
    drop("other.txt", line(5))
    expected = [
        ("host_readings", MONDAY, 3, 6, 0, 2.0),
        ("unknown", MONDAY, 0, 1, 0, 0.0),
    ]
    assert_same_rows(take_in_files(spark, str(landing), out), expected)

    stored = {
        row["line_number"]: row
        for row in read_output_rows(spark, out, "intake/host_readings")
    }
    assert stored[2]["received_at"] == at(hours=23.5, microseconds=1)
    assert (
        stored[2]["file_name"].endswith("/a b+c.jsonl")
        and stored[2]["mistyped_line"] is None
    )
    assert (
        stored[9]["reading"],
        stored[9]["hostname"],
        stored[9]["mistyped_line"],
    ) == (None, "web", line("high"))
    quarantined = read_output_rows(spark, out, "quarantine/intake/host_readings")
    assert {
        row["line_number"]: row["raw_bytes"] or row["line"] for row in quarantined
    } == malformed | {8: b'"\xff"'}

    (landing / "other.txt").rename(landing / "host_readings/other.txt")
    assert (
        take_in_files(spark, str(landing), out)
        .where("family = 'host_readings'")
        .first()
        .value_sum
        == 7
    )


@pytest.mark.parametrize("count", [20_000, 80_000])
def test_partition_size_stays_bounded_as_compressible_batch_grows(
    spark, landing, drop, out, monkeypatch, count
):
    partition_sizes = []
    original_cached = folders.cached
    task_bytes = 300_000

    def record_partition_sizes(df):
        sizes_df = df.groupBy(spark_partition_id()).agg(F.sum(octet_length("line")))
        partition_sizes.extend(size for _, size in sizes_df.collect())
        return original_cached(df)

    monkeypatch.setattr(folders, "cached", record_partition_sizes)
    monkeypatch.setattr(folders, "TASK_BYTES", task_bytes)
    drop("host_readings/a", *[line(1)] * count)
    assert_same_rows(
        take_in_files(spark, str(landing), out),
        [("host_readings", MONDAY, count, 0, 0, float(count))],
    )
    assert sorted(
        row["line_number"]
        for row in read_output_rows(spark, out, "intake/host_readings")
    ) == list(range(1, count + 1))
    # Chunks of consecutive lines are hash-partitioned, so some partitions are several times the mean size.
    assert max(partition_sizes) < 7 * task_bytes


def test_batch_is_copied_without_caching_and_paths_are_not_parsed_per_line(
    spark, landing, drop, out, monkeypatch
):
    plans = {}
    with_serials = folders.with_serials
    judge_files = folders._judge_files

    def capture_plan(name, df):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return df

    monkeypatch.setattr(
        folders, "with_serials", lambda df: with_serials(capture_plan("batch", df))
    )
    monkeypatch.setattr(
        folders,
        "_judge_files",
        lambda df, previous: judge_files(capture_plan("lines", df), previous),
    )
    drop("host_readings/a", line(1), line(1))
    assert_same_rows(
        take_in_files(spark, str(landing), out),
        [("host_readings", MONDAY, 2, 0, 0, 2.0)],
    )
    assert (
        "InMemoryRelation" not in plans["batch"]
        and "regexp_extract" not in plans["lines"]
    )


def test_missing_received_at_falls_back_to_path_date_or_file_mtime(
    spark, landing, drop, out
):
    # Synthetic lines: a null received_at, an empty object, a blank line and a truncated line.
    lines = '{"received_at":null,"reading":null}', "{}", "", '{"received_at":"never"'
    drop("timings/host_readings/2026-03-03/a", *lines, line(1))
    drop("host_readings/timings/b", *lines, modified=at().timestamp())
    drop("host_readings/empty")
    expected = [
        ("host_readings", MONDAY, 1, 0, 0, 1.0),
        ("host_readings", TUESDAY, 2, 2, 0, 0.0),
    ]
    assert_same_rows(
        take_in_files(spark, str(landing), out),
        [*expected, ("timings", MONDAY, 2, 2, 0, 0.0)],
    )
    files = [
        (row["family"], row["day"], row["stored_count"])
        for row in read_output_rows(spark, out, "intake/files")
    ]
    assert sorted(files) == [
        ("host_readings", MONDAY, 1),
        ("host_readings", TUESDAY, 2),
        ("timings", MONDAY, 2),
    ]


def test_files_are_deduplicated_by_content_regardless_of_name_mtime_or_splits(
    spark, landing, drop, settings, out
):
    lines = [line(1), line(2), line(3)[:-1]]
    original_file = drop("host_readings/a", *lines)
    drop("host_readings/twin", *lines)
    take_in_files(spark, str(landing), out)
    settings(
        {"spark.sql.files.maxPartitionBytes": 100, "spark.sql.files.openCostInBytes": 0}
    )
    original_file.unlink()
    drop("renamed", *lines, modified=1)
    drop("host_readings/reordered", *lines[::-1], modified=1)
    assert_same_rows(
        take_in_files(spark, str(landing), out),
        [("host_readings", MONDAY, 4, 2, 6, 6.0)],
    )
    files = {
        Path(row["file_name"]).name: row
        for row in read_output_rows(spark, out, "intake/files")
    }
    assert {name for name, row in files.items() if row["status"] == "repeat"} == {
        "twin",
        "renamed",
    }
    assert (
        files["renamed"]["repeat_of"] == files["a"]["file_name"]
        and files["reordered"]["stored_count"] == 2
    )


@pytest.mark.parametrize("stop_at", ["out/intake/host_readings", "intake/files"])
def test_file_renamed_after_interrupted_run_is_stored_once(
    spark, landing, drop, out, stop_at
):
    file = drop("host_readings/a", line(1), line(2)[:-1])
    with stopped_before_commit(stop_at):
        take_in_files(spark, str(landing), out)
    file.rename(file.with_name("b"))
    assert_same_rows(
        take_in_files(spark, str(landing), out),
        [("host_readings", MONDAY, 1, 1, 2, 1.0)],
    )


def test_compacted_files_overwrite_only_their_own_day(spark, landing, drop, out):
    drop("watched/host_readings/a", line(1), line(2)[:-1])
    drop("watched/host_readings/b", line(4, TUESDAY))
    take_in_files(spark, f"{landing}/watched", out)
    compacted_file = drop("compacted/host_readings/all", line(1), line(2))
    with pytest.raises(ValueError, match="cannot replace"):
        take_in_files(spark, f"{landing}/compacted", out, days=[TUESDAY])
    main(
        [
            "take_in_files",
            "--data",
            f"{landing}/compacted",
            "--out",
            out,
            "--days",
            str(MONDAY),
        ]
    )
    tuesday_row = ("host_readings", TUESDAY, 1, 0, 0, 4.0)
    assert_same_rows(
        read_ingest_summary(spark, out),
        [("host_readings", MONDAY, 2, 0, 0, 3.0), tuesday_row],
    )
    compacted_file.rename(landing / "watched/host_readings/all")
    rerun_df = take_in_files(spark, f"{landing}/watched", out)
    assert_same_rows(rerun_df, [("host_readings", MONDAY, 2, 0, 2, 3.0), tuesday_row])


def test_empty_folder_returns_no_rows_and_output_inside_watched_folder_is_rejected(
    spark, landing, out
):
    landing.mkdir()
    assert take_in_files(spark, str(landing), out).collect() == []
    with pytest.raises(ValueError, match="inside the watched folder"):
        take_in_files(spark, str(landing), f"{landing}/out")


def test_streaming_job_quarantines_or_fails_on_truncated_line(
    spark, landing, drop, out
):
    drop("a.json", line(0.5), line(0.7)[:-1])
    with pytest.raises(Exception, match="a.json is not a JSON object"):
        await_queries(
            start_host_latest(
                stream_folder(spark, str(landing), "host_readings", file_format="json"),
                f"{out}/1",
            )
        )
    readings_df, quarantine_query = stream_json_lines(
        spark, str(landing), "host_readings", out
    )
    await_queries(start_host_latest(readings_df, out), quarantine_query)
    assert [
        row["latest_reading"] for row in read_output_rows(spark, out, "live/hosts")
    ] == [0.5]
    [quarantined] = read_output_rows(spark, out, "quarantine/lines/host_readings")
    assert (Path(quarantined["file_name"]).name, quarantined["line"]) == (
        "a.json",
        line(0.7)[:-1],
    )


def test_report_files_are_ingested_once_across_restarts_regardless_of_mtime_or_size(
    spark, landing, drop, out
):
    def ingest_reports(**options) -> dict:
        await_queries(start_report_folders(spark, str(landing), out, **options))
        events = {
            (r["install_id"], Path(r["file_path"]).name): r["event"]
            for r in read_output_rows(spark, out, "intake/reports")
        }
        return {
            key: event and event["exception_class"] for key, event in events.items()
        }

    ingested_file = drop("3/44/pending/a.json", '{"exception_class":"First"}')
    for name in (
        "3/44/pending/empty.json",
        "3/44/pending/signal-6-1.txt",
        "3/44/pending/a.JSON",
        "3/x/pending/a.txt",
    ):
        drop(name)
    expected = {
        (44, "a.json"): "First",
        (44, "empty.json"): None,
        (44, "signal-6-1.txt"): "Signal: ",
    }
    assert ingest_reports() == expected

    ingested_file.write_text('{"exception_class":"Second"}')
    drop("3/45/pending/a.json", "{", modified=1)
    with stopped_before_commit("out/intake/reports"):
        ingest_reports()
    drop("4/46/pending/b.txt", "SIGBUS", modified=1)
    drop("4/46/pending/still-written.txt", "SIG")
    assert ingest_reports(settle_seconds=600) == expected | {
        (45, "a.json"): None,
        (46, "b.txt"): "Signal: SIGBUS",
    }
    assert sorted(
        row["file_text"]
        for row in read_output_rows(spark, out, "quarantine/intake/reports")
    ) == ["", "{"]


def test_running_streams_ingest_json_lines_and_report_folders(
    spark, landing, drop, out
):
    for name, reading in [("a", 1), ("b", 2), ("c", 1)]:
        drop(f"lines/host_readings/{name}", line(reading))
    drop("devices/1/1/pending/signal-6-1.txt")
    queries = [
        start_file_ingest(
            spark, f"{landing}/lines", out, every="1 second", files_per_batch=2
        ),
        start_report_folders(spark, f"{landing}/devices", out, every="1 hour"),
    ]
    try:
        queries[0].processAllAvailable()
        while queries[1].lastProgress is None:
            queries[1].awaitTermination(0.2)
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(
        read_ingest_summary(spark, out), [("host_readings", MONDAY, 2, 0, 1, 3.0)]
    )
    assert [
        row["report_kind"] for row in read_output_rows(spark, out, "intake/reports")
    ] == ["signal"]
    assert len(list(Path(out, "carry/intake_batch").glob("write=*"))) == 1


def test_project_folder_is_listed_once_regardless_of_partition_count(
    tmp_path, monkeypatch
):
    installs = [f"{project}/{install}" for project in range(3) for install in range(5)]
    for install in installs:
        (tmp_path / install / "pending").mkdir(parents=True)
    listed_paths = []
    original_ids_in = report_folders._ids_in
    monkeypatch.setattr(
        report_folders,
        "_ids_in",
        lambda fs, path: listed_paths.append(path) or original_ids_in(fs, path),
    )
    reader = report_folders.ReportFolders(
        {"uri": tmp_path.as_uri(), "lanes": "50"}
    ).reader(None)
    actual = [
        row["install"]
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    assert sorted(actual) == installs
    assert [listed_paths.count(f"{tmp_path}/{project}") for project in range(3)] == [
        1,
        1,
        1,
    ]
