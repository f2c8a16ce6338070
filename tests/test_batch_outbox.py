"""Tests for the request body outbox. All SQL statements and keys are synthetic test data."""

import json
import random
from datetime import date
from pathlib import Path

import pytest

from telemill.operators.delivery.outbox import (
    batch_outbox_export,
    export_bodies,
    read_outbox,
)
from telemill.operators.latency.samples import performance_sample_flush
from telemill.sources.document_files import read_parts, write_documents
from tests.support.compare import assert_same_rows
from tests.support.data import at

EDGE_CASE_NUMBERS_JSON = '{"huge":1e999,"long":123456789012345678901234567890123456789012,"nested":[{"tenth":0.10}],"text":"1\\"2"}'


def read_outbox_bodies(spark, output_dir: str) -> list[tuple]:
    """Return each outbox row with its parsed JSON body, keeping numbers as strings."""

    def parse_body(row):
        content = Path(row.path).read_bytes()[row.offset : row.offset + row.length]
        return json.loads(
            content, parse_float=str, parse_int=str, parse_constant=pytest.fail
        )

    return [
        (row, parse_body(row))
        for row in read_outbox(spark, output_dir)
        .orderBy("endpoint", "project_id", "minute")
        .collect()
    ]


def files(output_dir: str) -> set[Path]:
    return {
        path
        for path in Path(output_dir, "batch_outbox/bodies").rglob("*")
        if path.is_file()
    }


def test_export_preserves_numbers_masks_sql_literals_and_is_idempotent(
    spark, build, out
):
    root_span = {
        "trace_id": "t",
        "span_id": "s",
        "is_root": True,
        "duration_ms": 1000.0,
        "data_json": EDGE_CASE_NUMBERS_JSON,
    }
    query_span = root_span | {"kind": "database", "db_statement": "SELECT 'secret'"}
    change = {
        "change_id": 1,
        "title": "flag on",
        "kind": "config",
        "details_json": EDGE_CASE_NUMBERS_JSON,
        "idempotency_key": "k",
    }
    tables = {
        "projects": [{}, {"project_id": 2, "strict_privacy": True}],
        "spans": [query_span | {"record_id": n, "project_id": n} for n in (1, 2)],
        "change_records": [change | {"occurred_at": at(microseconds=120_999)}],
    }
    batch_outbox_export(spark, build(**tables).folder, out)
    written_files = files(out)
    assert (
        batch_outbox_export(spark, build(**tables).folder, out).count() == 3
        and files(out) == written_files
    )

    (row, change_body), (_, default_body), (_, strict_body) = read_outbox_bodies(
        spark, out
    )
    numbers = json.loads(EDGE_CASE_NUMBERS_JSON, parse_float=str, parse_int=str)
    assert "/endpoint=changes/" in row.path and "/project_id=1/" in row.path
    assert change_body == {
        "kind": "config",
        "title": "flag on",
        "environment": "production",
        "occurred_at": "2026-03-02T00:00:00.120Z",
        "details": numbers,
        "id": "k",
    }
    assert default_body["spans"][0]["data"] == numbers | {"db.statement": "SELECT ?"}
    assert strict_body["spans"][0]["data"] == {"db.statement": "SELECT ?"}


def test_samples_reaggregated_in_a_different_order_are_not_resent(spark, build, out):
    rng = random.Random(1)
    initial_timings = [
        {"recorded_at": at(minutes=n % 20), "duration_ms": rng.lognormvariate(4, 2)}
        for n in range(2000)
    ]
    late_timing = {"recorded_at": at(minutes=19), "received_at": at(days=2)}
    for timings, days in (
        (initial_timings, []),
        ([late_timing, *initial_timings[::-1]], [date(2026, 3, 2)]),
    ):
        performance_sample_flush(spark, build(timings=timings).folder, out, days=days)
        export_bodies(spark, out, "performance_samples")
    assert [row.revision for row, _ in read_outbox_bodies(spark, out)] == [1] * 19 + [2]


def test_document_files_are_written_atomically(spark, tmp_path):
    parts_df = spark.range(6).selectExpr(
        "1 AS id", "'f' AS folder", "id AS part", "6 AS parts", "string(id) AS value"
    )
    with pytest.raises(Exception, match="_write_files"):
        write_documents(parts_df.replace("5", None), ["id"], str(tmp_path)).collect()
    assert list((tmp_path / "f").iterdir()) == []
    locations_df = write_documents(parts_df, ["id"], str(tmp_path))
    assert locations_df.count() == 6
    assert_same_rows(
        read_parts(locations_df, str(tmp_path)).select("part", "value"),
        parts_df.select("part", "value"),
    )
    assert [file.read_text() for file in (tmp_path / "f").iterdir()] == ["012345"]
