"""Tests for batch job outputs, including after reruns and interrupted runs.

All addresses, passwords and keys are synthetic, and the malformed JSON is intentional.
"""

import json
import math

import pyarrow.parquet as pq
import pytest

from telemill.functions.events import EVENT_FIELDS, stored_event
from telemill.functions.json_values import parse_object
from telemill.operators.daily_run import telemetry_daily_run
from telemill.operators.delivery.bodies import request_body_ingest
from telemill.operators.errors.documents import (
    event_store_round_trip,
    read_event_store,
    serialize_events,
)
from telemill.operators.errors.events import error_event_build
from telemill.operators.latency.samples import performance_sample_flush
from telemill.operators.metrics.business import custom_metric_flush
from telemill.operators.metrics.hosts import infrastructure_metric_flush
from telemill.operators.privacy.scrubbing import pii_findings_report
from telemill.operators.privacy.strict import (
    apply_strict_privacy_to_events,
    strict_span_publish,
)
from telemill.operators.reports.crashes import store_crashes
from telemill.operators.reports.uploads import pending_report_upload, upload_reports
from telemill.operators.traces.audit import trace_integrity_audit
from telemill.operators.traces.export import slow_trace_export
from telemill.operators.trails.persist import breadcrumb_trail_persist
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.report_folders import read_report_folder
from telemill.sources.tables import AppendTable, Table, read_table
from tests.plain import rules
from tests.support.compare import assert_same_rows, rows_of
from tests.support.data import at, frame
from tests.support.outputs import documents, stopped_before_commit, read_output_rows

MAIL = "ada@mail.example"
HIDDEN_MAIL = "[EMAIL FILTERED]"
STRICT_PRIVACY_SETTINGS = {
    "strict_privacy": True,
    "privacy_user_key": "made-up",
    "privacy_allowed_fields": ["tier", "nested", "pwd"],
}


def test_events_are_scrubbed_before_strict_privacy_is_applied(spark, build, out):
    context = {"tier": MAIL, "pwd": "made-up", "nested": {"to": MAIL}, "other": 1}
    capture = {
        "message": f"no mail for {MAIL}",
        "call_stack": [f"0 Shop 0x1 send({MAIL}) + 4"],
        "context_json": json.dumps(context),
        "explicit_user": {"id": "u1", "email": MAIL},
    }
    data = build(
        projects=[
            {"executable_name": "Shop"},
            {"project_id": 2, **STRICT_PRIVACY_SETTINGS},
            {"project_id": 3, "scrub_pii": False},
        ],
        error_captures=[
            capture | {"capture_id": n, "project_id": n} for n in (1, 2, 3)
        ],
        breadcrumbs=[{"crumb_id": 1, "message": MAIL, "data_json": '{"token":[1]}'}],
    )
    for _ in range(2):
        error_event_build(spark, data.folder, out)
    scrubbed, strict, raw = sorted(
        read_output_rows(spark, out, "events"), key=lambda event: event["source_id"]
    )

    assert json.loads(scrubbed["context"]) == rules.scrub_value(context)
    assert [(f["method"], f["in_app"]) for f in scrubbed["backtrace"]] == [
        (f"send({HIDDEN_MAIL})", True)
    ]
    assert scrubbed["breadcrumbs"] == [
        {
            "category": "custom",
            "message": HIDDEN_MAIL,
            "level": "info",
            "timestamp": at(),
            "data": '{"token":"[FILTERED]"}',
        }
    ]
    assert scrubbed["user"]["email"] == MAIL
    assert json.loads(strict["context"]) == {"tier": HIDDEN_MAIL, "pwd": "[FILTERED]"}
    assert (
        MAIL not in str(strict)
        and strict["breadcrumbs"] is None
        and strict["tags"] is None
    )
    assert (
        json.loads(raw["context"]) == context
        and raw["breadcrumbs"][0]["message"] == MAIL
    )
    events_df = read_table(spark, f"{out}/events")
    assert_same_rows(
        apply_strict_privacy_to_events(events_df, read_projects(spark, data.folder)),
        events_df,
    )
    round_trip_df = serialize_events(events_df, "source_id").select(
        stored_event(parse_object.sql("value")).alias("event")
    )
    stable_key_order_columns = [name for name in EVENT_FIELDS if name != "context"]
    assert_same_rows(
        round_trip_df.select("event.*").select(stable_key_order_columns),
        events_df.select(stable_key_order_columns),
    )


def test_reports_are_uploaded_once_and_undelivered_reports_stay_pending(
    spark, build, out
):
    event_json = json.dumps(
        {
            "message": MAIL,
            "user": {"id": 7},
            "backtrace": [{"method": "f", "context_line": "secret"}],
        }
    )
    file_texts = {
        "a.json": event_json,
        "b.txt": "SIGBUS\nframe",
        "c.json": event_json[:-1],
    }
    data = build(
        projects=[STRICT_PRIVACY_SETTINGS],
        report_files=[
            {
                "file_id": n,
                "file_path": f"pending/{name}",
                "file_text": file_texts[name],
            }
            for n, name in enumerate(file_texts)
        ],
        delivery_attempts=[
            {"attempt_id": 1, "endpoint": "events", "http_status": 202, "file_id": 0}
        ],
    )
    with stopped_before_commit("pending_reports"):
        pending_report_upload(spark, data.folder, out)
    pending_report_upload(spark, data.folder, out)
    stored, crash = sorted(
        read_output_rows(spark, out, "outgoing_events"),
        key=lambda event: event["upload_order"],
    )
    assert stored["user"]["id"] == rules.pseudonym("7", "made-up")
    assert "secret" not in str(stored) and MAIL not in str(stored)
    assert (crash["exception_class"], crash["message"]) == ("Signal: SIGBUS", None)
    assert read_output_rows(spark, out, "pending_reports") == [
        vars(data.report_files[1])
    ]
    assert [
        file["file_id"] for file in read_output_rows(spark, out, "quarantine/reports")
    ] == [2]


def test_report_jobs_accept_a_folder_of_files(spark, build, out, tmp_path):
    pending_dir = tmp_path / "devices/1/1/pending"
    pending_dir.mkdir(parents=True)
    (pending_dir.parent / "pending.breadcrumbs.json").write_text(
        '[{"message":"tapped"}]'
    )
    (pending_dir / "signal-11-1772409600.txt").write_text("SIGSEGV\n0 raw frame\n")
    (pending_dir / "signal-6-1.txt").write_bytes(b"\xff")
    files_df = read_report_folder(
        spark,
        str(tmp_path / "devices"),
        launched_at=at(),
        environment="production",
        server_name="web",
    )
    data = build()
    store_crashes(files_df, read_input(spark, data.folder, "user_switches"), out)
    [event] = read_output_rows(spark, out, "events")
    assert [
        event[key] for key in ("environment", "server_name", "context", "tags")
    ] == [
        "production",
        "web",
        "{}",
        "{}",
    ]
    assert [list(stack_frame.values())[:4] for stack_frame in event["backtrace"]] == [
        [None, None, "0 raw frame", False]
    ]
    assert (
        event["crashed_at"] == at() and event["breadcrumbs"][0]["message"] == "tapped"
    )
    assert [
        file["file_path"]
        for file in read_output_rows(spark, out, "quarantine/signal_reports")
    ] == ["pending/signal-6-1.txt"]
    outcomes_df = upload_reports(
        files_df,
        read_projects(spark, data.folder),
        read_input(spark, data.folder, "delivery_attempts"),
        out,
    )
    assert_same_rows(outcomes_df.select("fate"), [("pending",), ("corrupt",)])


def test_new_run_overwrites_trails_only_for_its_own_installs(spark, build, out):
    first_batch = [
        {"crumb_id": n, "install_id": n, "message": "old"} for n in (1, 2, 3)
    ]
    second_batch = [
        {
            "crumb_id": 5,
            "message": "later",
            "data_json": f'{{"to":\n"{MAIL}","pwd":1}}',
        },
        {"crumb_id": 4, "data_json": '{"pwd":'},
        {"crumb_id": 6, "install_id": 2, "is_clear": True},
    ]
    for crumbs in (first_batch, second_batch):
        breadcrumb_trail_persist(spark, build(breadcrumbs=crumbs).folder, out)
    entry = {
        "category": "custom",
        "level": "info",
        "timestamp": "2026-03-02T00:00:00Z",
        "message": None,
        "data": {},
    }
    assert {
        row["install_id"]: json.loads(row["trail_json"])
        for row in read_output_rows(spark, out, "trails")
    } == {
        1: [
            entry,
            entry
            | {"message": "later", "data": {"to": HIDDEN_MAIL, "pwd": "[FILTERED]"}},
        ],
        2: [],
        3: [entry | {"message": "old"}],
    }


def test_sample_batches_exclude_non_finite_sums(spark, build, out):
    data = build(
        timings=[
            {"duration_ms": 50.0},
            {"duration_ms": 70.0},
            {"transaction_name": "odd", "duration_ms": math.inf},
        ]
    )
    for _ in range(2):
        assert performance_sample_flush(spark, data.folder, out).count() == 2
    expected_sample = {
        "transaction_name": "load",
        "environment": "production",
        "release": None,
        "period_started_at": "2026-03-02T00:00:00Z",
        "period_ended_at": "2026-03-02T00:01:00Z",
        "request_count": 2,
        "duration_sum_ms": 120,
        "max_duration_ms": 70,
        "histogram": {"50": 1, "100": 1},
    }
    assert documents(spark, out, "batches/performance_samples") == [
        {"samples": [expected_sample]}
    ]


def test_metrics_are_stored_unaggregated_and_rerun_is_idempotent(spark, build, out):
    data = build(
        metric_captures=[
            {},
            {},
            {"value_text": '"3"'},
            {"install_id": 2, "value_text": "-2"},
        ]
    )
    for _ in range(2):
        custom_metric_flush(spark, data.folder, out)
    entry = {
        "metric_name": "cpu",
        "value": 1,
        "environment": "production",
        "release": None,
        "recorded_at": "2026-03-02T00:00:00Z",
    }
    batches = sorted(
        (batch["metrics"] for batch in documents(spark, out, "batches/custom_metrics")),
        key=len,
    )
    assert batches == [[entry | {"value": -2}], [entry, entry]]
    assert sorted(
        row["value"] for row in read_output_rows(spark, out, "custom_metrics")
    ) == [-2, 1, 1]
    assert [
        row["value_text"]
        for row in read_output_rows(spark, out, "quarantine/metric_captures")
    ] == ['"3"']


def test_invalid_readings_are_quarantined_with_a_reason(spark, build, out):
    valid_row = {"server_name": "web", "reading": 0.5}
    data = build(
        host_readings=[
            valid_row,
            valid_row | {"hostname": ""},
            valid_row | {"reading": math.nan},
            valid_row | {"reading": None},
        ]
    )
    for _ in range(2):
        assert infrastructure_metric_flush(spark, data.folder, out).count() == 1
    reasons = sorted(
        row["reason"]
        for row in read_output_rows(spark, out, "quarantine/host_readings")
    )
    assert reasons == ["no_host", "not_a_finite_number", "not_a_finite_number"]
    entry = {
        "metric_name": "cpu",
        "value": 0.5,
        "hostname": "web",
        "recorded_at": "2026-03-02T00:00:00Z",
    }
    assert documents(spark, out, "batches/infrastructure_metrics") == [
        {"metrics": [entry]}
    ]


def test_exported_traces_start_with_root_span_and_mask_sql_literals(spark, build, out):
    db_span = {
        "span_id": "q",
        "kind": "database",
        "db_statement": "SELECT 'secret'",
        "data_json": '{"rows":3}',
    }
    root_span = {
        "span_id": "r",
        "is_root": True,
        "duration_ms": 1000.0,
        "started_at": at(microseconds=1999),
        "span_name": "/a/1",
    }
    rows = [
        span | {"trace_id": f"t{project}", "project_id": project}
        for project in (1, 2)
        for span in (db_span, root_span)
    ]
    data = build(
        projects=[{}, {"project_id": 2, **STRICT_PRIVACY_SETTINGS}],
        spans=[row | {"record_id": n} for n, row in enumerate(rows)],
    )
    for _ in range(2):
        assert slow_trace_export(spark, data.folder, out).count() == 4
    default_spans, strict_spans = (
        trace["spans"]
        for trace in sorted(
            documents(spark, out, "batches/spans"), key=lambda doc: doc["trace_id"]
        )
    )
    assert default_spans[0] == {
        "span_id": "r",
        "parent_span_id": None,
        "name": "/a/1",
        "kind": "controller",
        "started_at": "2026-03-02T00:00:00.001Z",
        "duration_ms": 1000,
        "environment": "production",
        "release": None,
        "data": {},
    }
    assert default_spans[1]["data"] == {"rows": 3, "db.statement": "SELECT ?"}
    assert (strict_spans[0]["name"], strict_spans[1]["data"]) == (
        "/a/:path",
        {"db.statement": "SELECT ?"},
    )


def test_sample_batches_round_trip_unchanged(spark, sample, build, out):
    written_df = performance_sample_flush(spark, sample.folder, out).where(
        "abs(duration_sum_ms) < double('inf')"
    )
    bodies = [
        row["value"]
        for row in read_output_rows(spark, out, "batches/performance_samples")
    ]
    requests = [
        {"request_id": n, "endpoint": "performance_samples", "body_text": body}
        for n, body in enumerate(bodies)
    ]
    request_body_ingest(spark, build(request_bodies=requests).folder, out)
    columns = written_df.columns[1:]
    assert_same_rows(
        read_table(spark, f"{out}/received/performance_samples").select(columns),
        written_df.select(columns),
    )


def test_event_store_preserves_context_and_quarantines_corrupt_documents(
    spark, build, out
):
    context = '{\r\n"n": 0.1234567890123456789012345678901234567890123, "none": null}'
    event_store_round_trip(
        spark,
        build(error_captures=[{"capture_id": 1, "context_json": context}]).folder,
        out,
    )
    [row] = read_output_rows(spark, out, "event_documents")
    document = json.loads(row["value"], parse_float=str)
    assert document["context"] == json.loads(context, parse_float=str)
    assert (
        document["release"] is None
        and document["tags"] == {}
        and "user" not in document
    )
    corrupt_df = frame(
        spark, "value STRING, day DATE", [(row["value"][:-5], row["day"])]
    )
    AppendTable(spark, f"{out}/event_documents", split_by="day", text=True).write(
        corrupt_df
    )
    assert read_event_store(spark, out).count() == 1
    assert len(read_output_rows(spark, out, "quarantine/event_documents")) == 1


def test_published_spans_mask_db_statements_regardless_of_kind(spark, build, out):
    span = {
        "trace_id": "t",
        "span_id": "s",
        "url": "https://secret.example",
        "data_json": '{"db.statement":"\'secret\'"}',
    }
    strict_span_publish(
        spark,
        build(
            spans=[span | {"record_id": 1}, span | {"record_id": 2, "kind": "database"}]
        ).folder,
        out,
    )
    published = read_output_rows(spark, out, "shareable/spans")
    assert [row["db_statement"] for row in published] == [
        "?",
        "?",
    ] and "secret" not in str(published)


def _iter_json_scalars(value, key=""):
    """Return a (key, scalar) pair for every scalar in a JSON value. Array elements get an empty key."""
    if isinstance(value, dict):
        return [
            leaf
            for name, child in value.items()
            for leaf in _iter_json_scalars(child, name)
        ]
    return (
        [leaf for child in value for leaf in _iter_json_scalars(child)]
        if isinstance(value, list)
        else [(key, value)]
    )


def test_pii_findings_report_writes_scrubbed_copies(spark, build, out):
    data = build(
        error_captures=[{"capture_id": 1, "message": MAIL, "sql_text": MAIL}],
        breadcrumbs=[{"crumb_id": 1, "message": MAIL}],
    )
    pii_findings_report(spark, data.folder, out)
    scrubbed_text = str(
        read_output_rows(spark, out, "scrubbed_error_captures")
        + read_output_rows(spark, out, "scrubbed_breadcrumbs")
    )
    assert MAIL not in scrubbed_text and scrubbed_text.count(HIDDEN_MAIL) == 3


def test_spans_with_invalid_ids_are_quarantined(spark, build, out):
    ids = [("1" * 32, "1" * 16), ("0" * 32, "1" * 16), ("1" * 32, "1" * 16 + "\n")]
    spans = [
        {"record_id": n, "trace_id": trace_id, "span_id": span_id}
        for n, (trace_id, span_id) in enumerate(ids)
    ]
    trace_integrity_audit(spark, build(spans=spans).folder, out)
    quarantined_df = read_table(spark, f"{out}/quarantine/spans").select(
        "record_id", "reason"
    )
    assert_same_rows(quarantined_df, [(1, "invalid_trace_id"), (2, "invalid_span_id")])


def test_daily_run_writes_nothing_on_input_schema_mismatch(spark, build, tmp_path):
    data = build()
    pq.write_table(
        data.arrow("spans").drop_columns("kind"), f"{data.folder}/spans.parquet"
    )
    with pytest.raises(ValueError, match="spans.kind is missing"):
        telemetry_daily_run(spark, data.folder, str(tmp_path))
    assert list(tmp_path.iterdir()) == []
