"""Tests for input readers, output tables, the shared directory, session configuration and the CLI."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from telemill.__main__ import main
from telemill.operators.latency.percentiles import approx_latency_percentiles
from telemill.session import configure, resolve_output_dir, get_shared_dir
from telemill.sources import inputs
from telemill.sources.files import StoragePath
from telemill.sources.report_folders import read_report_folder
from telemill.sources.tables import (
    TOMBSTONE_COLUMN,
    AppendTable,
    DailyTable,
    KeyedTable,
    Table,
    read_table,
    write_all,
)
from tests.support.compare import assert_same_rows
from tests.support.data import at, frame
from tests.support.outputs import read_last_write, stopped_before_commit

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, "day DATE, id INT, note STRING", values)


def test_rerun_overwrites_only_selected_day_partitions(spark, out, rows):
    good_table, bad_table = (
        DailyTable(spark, f"{out}/{name}") for name in ("good", "bad")
    )
    initial_df = rows((MONDAY, 1, "old"), (TUESDAY, 2, "old"))
    write_all({good_table: initial_df, bad_table: initial_df})
    good_table, bad_table = (
        DailyTable(spark, f"{out}/{name}", [str(TUESDAY)]) for name in ("good", "bad")
    )
    write_all({good_table: rows((TUESDAY, 3, "new")), bad_table: rows()})
    assert_same_rows(good_table.read(), [(MONDAY, 1, "old"), (TUESDAY, 3, "new")])
    assert_same_rows(bad_table.read(), [(MONDAY, 1, "old")])
    assert [Path(folder).name for folder in good_table.unused_folders()] == [
        "day=2026-03-03"
    ]


@pytest.mark.parametrize("split_by", [None, "day"])
def test_upserts_keep_latest_row_and_are_compacted_periodically(
    spark, out, rows, split_by
):
    table = KeyedTable(spark, out, ["id"], split_by=split_by).write(
        rows((MONDAY, 1, "kept"))
    )
    table.merge_every = 2
    for load_id in range(6):
        table.write(rows((TUESDAY, 2, f"v{load_id}")), load_id)
        assert_same_rows(
            read_table(spark, out), [(MONDAY, 1, "kept"), (TUESDAY, 2, f"v{load_id}")]
        )
    assert len(table.last_commit().folders) <= 3 and table.last_commit().last_load == 5


def test_deleted_key_stays_deleted_after_compaction(spark, out, rows):
    table = KeyedTable(spark, out, ["id"])
    table.merge_every = 2
    for key, is_deleted, expected_ids in [
        (1, False, {1}),
        (2, False, {1, 2}),
        (1, True, {2}),
        (3, False, {2, 3}),
    ]:
        table.write(
            rows((MONDAY, key, "")).selectExpr(
                "*", f"{is_deleted} AS {TOMBSTONE_COLUMN}"
            )
        )
        assert {row.id for row in table.read().collect()} == expected_ids
    assert len(read_last_write(spark, out, ".")) == 2
    assert_same_rows(table.read(rows((MONDAY, 3, "")).select("id")), [(MONDAY, 3, "")])


def test_append_is_idempotent_per_load_id(spark, out, rows):
    table = AppendTable(spark, out)
    for load_id in (0, 0, 1, 0):
        table.write(rows((MONDAY, load_id, "")), load_id)
    assert_same_rows(table.read().select("id"), [(0,), (1,)])


def test_uncommitted_writes_are_not_visible_to_readers(spark, out, rows):
    table = Table(spark, f"{out}/notes")
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot_df = table.write(rows((MONDAY, 1, "first"))).read()
    with stopped_before_commit("notes"):
        table.write(rows((MONDAY, 2, "lost")))
    assert_same_rows(table.read().select("note"), [("first",)])
    assert table.unused_folders() == []
    assert_same_rows(
        table.write(rows((MONDAY, 3, "third"))).read().select("note"), [("third",)]
    )
    assert_same_rows(first_snapshot_df.select("note"), [("first",)])
    assert len(table.unused_folders()) == 2


def test_second_writer_cannot_overwrite_commit_file(spark, out):
    path = StoragePath(spark, f"{out}/commit.json")
    path.create_text("first ü")
    with pytest.raises(FileExistsError):
        path.create_text("second")
    assert path.read_text() == "first ü"


def test_schema_validation_reports_type_mismatches_and_missing_columns(spark, build):
    data = build(timings=[{}])
    inputs.validate_input_schemas(spark, data.folder, ["timings", "error_captures"])
    invalid_table = (
        data.arrow("timings")
        .drop_columns("environment")
        .rename_columns({"duration_ms": "environment"})
    )
    pq.write_table(invalid_table, f"{data.folder}/timings.parquet")
    with pytest.raises(
        ValueError,
        match="timings.environment is double, expected string; timings.duration_ms is missing",
    ):
        inputs.validate_input_schemas(spark, data.folder, ["timings"])


def test_project_settings_are_broadcast_only_within_size_limit(
    spark, sample, settings, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    for max_bytes, expect_broadcast in [(1 << 20, True), (10, False)]:
        monkeypatch.setattr(inputs, "MAX_BROADCAST_SETTINGS_BYTES", max_bytes)
        spans_df = inputs.read_input(spark, sample.folder, "spans")
        spans_df.join(
            inputs.read_projects(spark, sample.folder), "project_id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    approx_latency_percentiles(spark, sample.folder).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThan(duration_ms,Infinity)" in plan and "release_version" not in plan


def test_read_report_folder_returns_report_files_rows(spark, tmp_path):
    (tmp_path / "3/44/pending").mkdir(parents=True)
    # The invalid UTF-8 bytes are synthetic test data.
    contents = {
        "pending/a b.json": b"{}",
        "pending/c.txt": b"\xff\xfe",
        "pending.breadcrumbs.json": b"[]",
        "x": b"1",
    }
    for name, content in contents.items():
        (tmp_path / "3/44" / name).write_bytes(content)
        os.utime(tmp_path / "3/44" / name, (0, at().timestamp()))
    files_df = read_report_folder(
        spark, str(tmp_path), launched_at=at(days=1), environment="production"
    )
    assert files_df.select("file_id").distinct().count() == 3
    assert_same_rows(
        files_df.drop("file_id"),
        [
            (3, 44, at(days=1), "production", None, None, path, at(), text)
            for path, text in [
                ("pending/a b.json", "{}"),
                ("pending/c.txt", None),
                ("pending.breadcrumbs.json", "[]"),
            ]
        ],
    )


def test_default_output_dir_is_unique_and_under_shared_dir(spark):
    assert resolve_output_dir(spark, None).startswith(get_shared_dir(spark))
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_cli_lists_and_runs_jobs(spark, build, out, capsys):
    main([])
    assert "issue_groups" in capsys.readouterr().out
    main(
        [
            "issue_groups",
            "--data",
            build(error_captures=[{"capture_id": 1}]).folder,
            "--out",
            out,
        ]
    )
    assert_same_rows(
        read_table(spark, f"{out}/results/issue_groups"),
        read_table(spark, f"{out}/issues"),
    )


def test_cli_forwards_job_options_and_rejects_unsupported_options(spark, build, out):
    data = build(
        spans=[
            {
                "record_id": 1,
                "trace_id": "t",
                "span_id": "s",
                "is_root": True,
                "duration_ms": 20.0,
            }
        ]
    )
    main(
        [
            "slow_trace_export",
            "--data",
            data.folder,
            "--out",
            out,
            "--threshold-ms",
            "20",
            "--days",
            "2026-03-02",
        ]
    )
    assert read_table(spark, f"{out}/slow_spans").count() == 1
    with pytest.raises(SystemExit):
        main(["issue_groups", "--data", data.folder, "--threshold-ms", "20"])


def test_unicode_case_mapping_works_with_icu_disabled(spark):
    session = configure(spark.newSession())
    text = "Straße İI ΟΔΟΣ É"
    assert session.conf.get("spark.sql.icu.caseMappings.enabled") == "false"
    assert session.sql("SELECT lower(:text), upper(:text)", {"text": text}).first() == (
        text.lower(),
        text.upper(),
    )


def test_session_is_configured_only_once(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert configure(session).conf.get("spark.sql.adaptive.enabled") == "false"
