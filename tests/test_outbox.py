"""Tests that the outbox stores each outgoing event exactly once, as a complete document ready to post."""

import json

import pytest

from telemill.operators.errors.outbox import event_outbox_export
from tests.support.data import at
from tests.support.outputs import read_last_write, read_output_rows


def make_report_row(file_id: int, text: str, **overrides) -> dict:
    return {
        "file_id": file_id,
        "file_path": "pending/a.json",
        "file_text": text,
        "written_at": at(),
        **overrides,
    }


@pytest.mark.parametrize("strict", [False, True])
def test_unknown_fields_and_numeric_literals_are_preserved(spark, build, strict):
    extra = '{"huge": 1e999, "long": 123456789012345678901234567890123456789012, "exact": 0.10}'
    data = build(
        projects=[{"strict_privacy": strict}],
        report_files=[make_report_row(1, f'{{"extra": {extra}}}')],
    )
    (row,) = event_outbox_export(spark, data.folder).collect()
    assert json.loads(row.document, parse_float=str)["extra"] == json.loads(
        extra, parse_float=str
    )


def test_capture_is_scrubbed_except_for_user_and_respects_trail_length(spark, build):
    email = "ann@example.com"  # Synthetic address.
    pii_fields = {
        "message": email,
        "server_name": email,
        "context_json": json.dumps({"to": email}),
    }
    data = build(
        error_captures=[
            {"capture_id": 1, "explicit_user": {"email": email}, **pii_fields}
        ],
        breadcrumbs=[
            {"crumb_id": crumb_id, "message": f"{crumb_id} {email}"}
            for crumb_id in range(5)
        ],
    )
    (row,) = event_outbox_export(spark, data.folder, trail_length=2).collect()
    document = json.loads(row.document)
    assert document.pop("user") == {"email": email}
    assert email not in json.dumps(document)
    assert [crumb["message"][0] for crumb in document["breadcrumbs"]] == ["3", "4"]


def test_reruns_preserve_other_installs_and_write_no_duplicates(spark, build, out):
    # The truncated file is synthetic.
    first_load = build(
        report_files=[
            make_report_row(1, "{}"),
            make_report_row(2, "{}", install_id=2),
            make_report_row(3, '{"cut', install_id=3),
        ]
    )
    second_load = build(
        report_files=[make_report_row(4, "{}", launched_at=at(hours=1))]
    )
    for data in (first_load, second_load, first_load):
        event_outbox_export(spark, data.folder, out)
    assert sorted(
        (row["install_id"], row["source_id"])
        for row in read_output_rows(spark, out, "outbox")
    ) == [(1, 4), (2, 2)]
    assert read_last_write(spark, out, "outbox") == []
    assert [
        row["file_id"]
        for row in read_output_rows(spark, out, "quarantine/outbox_reports")
    ] == [3]


def test_documents_are_enriched_from_earlier_loads_and_updated_by_late_rows(
    spark, build, out
):
    # The users and crash text are synthetic.
    def make_user_switch(switch_id: int, hours: int, user_id: str) -> dict:
        return {
            "switch_id": switch_id,
            "switched_at": at(hours=hours),
            "new_user": {"id": user_id},
        }

    def make_capture(capture_id: int, hours: int) -> dict:
        return {
            "capture_id": capture_id,
            "occurred_at": at(hours=hours),
            "received_at": at(hours=hours),
        }

    crash_fields = {
        "file_path": "pending/signal-11-1772500000.txt",
        "written_at": at(hours=30),
        "launched_at": at(hours=31),
    }
    monday_load = build(
        user_switches=[make_user_switch(1, 0, "ada"), make_user_switch(2, 10, "grace")],
        breadcrumbs=[{"crumb_id": 1, "message": "opened"}],
        error_captures=[make_capture(1, 1), make_capture(2, 3)],
    )
    tuesday_load = build(
        user_switches=[make_user_switch(3, 2, "alan")],
        error_captures=[make_capture(3, 30)],
        report_files=[make_report_row(4, "SIGSEGV", **crash_fields)],
    )
    for data in (monday_load, tuesday_load):
        event_outbox_export(spark, data.folder, out)
    docs_by_id = {
        row["source_id"]: json.loads(row["document"])
        for row in read_output_rows(spark, out, "outbox")
    }
    assert [
        docs_by_id[source_id]["user"]["id"] for source_id in sorted(docs_by_id)
    ] == ["ada", "alan", "grace", "grace"]
    assert [crumb["message"] for crumb in docs_by_id[3]["breadcrumbs"]] == ["opened"]
    assert sorted(row.source_id for row in read_last_write(spark, out, "outbox")) == [
        2,
        3,
        4,
    ]
