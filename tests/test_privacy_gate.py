"""Tests for PII removal, deduplication and sample aggregation in the streaming privacy filter."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from telemill.sources.inputs import read_projects, stream_input
from telemill.sources.tables import read_table
from telemill.streaming.privacy import (
    PRIVACY_RULES,
    start_privacy_filter,
    stream_privacy_gate,
)
from telemill.streaming.runner import await_queries
from tests.support.data import at
from tests.support.outputs import read_output_rows

# All personal data in this file is synthetic.
EMAIL = "ann@example.com"
PII_DATA_JSON = json.dumps({"note": EMAIL})
PII_SQL_STATEMENT = f"SELECT * FROM users WHERE email = '{EMAIL}'"
BASE_SPAN_ROW = {"record_id": 1, "trace_id": "a" * 32, "span_id": "b" * 16}
DB_SPAN_ROW = BASE_SPAN_ROW | {
    "kind": "database",
    "db_statement": PII_SQL_STATEMENT,
    "data_json": json.dumps({"db.statement": PII_SQL_STATEMENT}),
}
CAPTURE_ROW = {
    "capture_id": 1,
    "message": f"no mail to {EMAIL}",
    "sql_text": PII_SQL_STATEMENT,
    "context_json": PII_DATA_JSON,
}
BREADCRUMB_ROW = {"crumb_id": 1, "message": EMAIL, "data_json": PII_DATA_JSON}
INPUTS_BY_SCENARIO = {
    "strict": {
        "projects": [{"strict_privacy": True, "scrub_pii": False}],
        "timings": [{"transaction_name": f"GET /users/{EMAIL}"}],
        "spans": [
            DB_SPAN_ROW,
            BASE_SPAN_ROW
            | {
                "record_id": 2,
                "url": f"https://shop.test/users/{EMAIL}",
                "data_json": PII_DATA_JSON,
            },
        ],
        "breadcrumbs": [BREADCRUMB_ROW],
        "error_captures": [
            CAPTURE_ROW | {"explicit_user": {"id": EMAIL, "email": EMAIL}}
        ],
    },
    "scrubbed": {
        "spans": [DB_SPAN_ROW],
        "breadcrumbs": [BREADCRUMB_ROW],
        "error_captures": [
            CAPTURE_ROW | {"call_stack": [f"0 Shop 0x01 mail({EMAIL}) + 4"]}
        ],
    },
}


@pytest.mark.parametrize("project", INPUTS_BY_SCENARIO)
def test_output_files_contain_no_pii(spark, build, out, project):
    summary_rows = stream_privacy_gate(
        spark, build(**INPUTS_BY_SCENARIO[project]).folder, out
    ).collect()
    assert len({row.family for row in summary_rows}) == 3
    for file in filter(Path.is_file, Path(out).rglob("*")):
        content = (
            pq.ParquetFile(file).read().to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )
        assert EMAIL not in repr(content), file


def test_samples_use_configured_flush_interval(spark, build, out):
    data = build(timings=[{"recorded_at": at(minutes=minute)} for minute in (0, 4, 5)])
    stream_privacy_gate(spark, data.folder, out, flush_seconds=300)
    assert sorted(
        row["request_count"]
        for row in read_output_rows(spark, out, "live/clean/samples")
    ) == [1, 2]


def test_raw_rows_are_not_cached_before_sanitization(spark, build, out, monkeypatch):
    plans = []
    for name, rule in PRIVACY_RULES.items():

        def record_plan_and_clean(batch_df, projects_df, rule=rule):
            plans.append(batch_df._jdf.queryExecution().optimizedPlan().toString())
            return rule.clean(batch_df, projects_df)

        monkeypatch.setitem(
            PRIVACY_RULES, name, replace(rule, clean=record_plan_and_clean)
        )
    breadcrumbs = [
        BREADCRUMB_ROW,
        BREADCRUMB_ROW,
        {"crumb_id": 2},
        {"crumb_id": None},
        {"crumb_id": 3, "project_id": None},
    ]
    summary_rows = stream_privacy_gate(
        spark, build(breadcrumbs=breadcrumbs, timings=[{}, {}]).folder, out
    ).collect()
    counts = {
        (row.family, row.stored_text is None): row.row_count for row in summary_rows
    }
    assert counts == {
        ("breadcrumbs", False): 1,
        ("breadcrumbs", True): 2,
        ("timings", False): 2,
    }
    assert len(plans) == len(PRIVACY_RULES) and not any(
        "InMemoryRelation" in plan for plan in plans
    )


@pytest.mark.parametrize("first_batch", ["repeated", "turned away"])
def test_deduplication_state_is_updated_when_batch_writes_no_rows(
    spark, build, landing, arrive, out, first_batch
):
    def run_filter(**project_settings):
        streams = {"breadcrumbs": stream_input(spark, str(landing), "breadcrumbs")}
        await_queries(
            *start_privacy_filter(
                streams,
                read_projects(spark, build(projects=[project_settings]).folder),
                out,
            )
        )

    arrive("breadcrumbs", [{"crumb_id": 1}])
    run_filter(track_breadcrumbs=first_batch == "repeated")
    if first_batch == "repeated":
        # Simulate a crash between the write and the batch commit that loses the batch's state.
        checkpoint_dir = Path(out, "checkpoints/clean_breadcrumbs")
        for file in [
            *checkpoint_dir.glob("commits/*"),
            *checkpoint_dir.glob("state/*/*/*.zip*"),
        ]:
            file.unlink()
    arrive("breadcrumbs", [{"crumb_id": 1}, {"crumb_id": 2}])
    run_filter()
    stored_ids = sorted(
        row["crumb_id"]
        for row in read_output_rows(spark, out, "live/clean/breadcrumbs")
    )
    assert stored_ids == ([1, 2] if first_batch == "repeated" else [2])
