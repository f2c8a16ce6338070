"""Stress tests for extreme inputs, and checks that query plans avoid redundant work.

All addresses, tokens and malformed JSON are synthetic test data.
"""

import json
import random
import re
import time
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, spark_partition_id

from telemill.functions.deep_json import decode_deep
from telemill.functions.frames import parse_frames
from telemill.functions.pii import scrub_text
from telemill.operators.changes.log import split_into_weekly_loads
from telemill.operators.delivery.attempts import classify_attempts
from telemill.operators.errors import events
from telemill.operators.errors.documents import read_event_store
from telemill.plans import forest
from telemill.plans.ordered import BLOCK_ROWS_SETTING
from telemill.plans.similarity import SimilarSets
from telemill.session import get_shared_dir
from telemill.sources.inputs import read_input, read_projects
from tests.plain import rules
from tests.support.compare import assert_same_rows
from tests.support.data import at, frame
from tests.support.expected import JOBS
from tests.support.outputs import read_output_rows
from tests.support.values import JSON_FRAGMENTS, apply, random_texts

DEEPLY_NESTED_JSON = '{"deep":' + "[" * 20_000 + '"é",1.50' + "]" * 20_000 + ',"n":1}'


def count_scans(df, table_name: str) -> int:
    return (
        df._jdf.queryExecution().sparkPlan().toString().count(f"{table_name}.parquet")
    )


@pytest.fixture
def whole_paths(settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})


def test_decode_deep_matches_standard_json_decoder():
    def try_decode(decode, text):
        try:
            return decode(text)
        except ValueError:
            return "refused"

    standard_decode = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=int
    ).decode
    for text in random_texts([*JSON_FRAGMENTS, '"', '"]\\""', "[]"], 50_000):
        assert try_decode(decode_deep, text) == try_decode(standard_decode, text)


def test_deeply_nested_contexts_are_stored_inventoried_and_scrubbed(spark, build, out):
    valid_contexts = [
        '{"deep":' + "[" * depth + '{"token":1}' + "]" * depth + ',"n":1}'
        for depth in (997, 999, 20_000)
    ]
    contexts = [*valid_contexts, valid_contexts[2].replace("1}]", "1]]")]
    dataset = build(
        error_captures=[
            {"capture_id": n, "context_json": text} for n, text in enumerate(contexts)
        ]
    )

    assert JOBS["event_store_round_trip"](spark, dataset.folder, out).count() == 4
    assert_same_rows(
        read_event_store(spark, out).select("capture_id", "context"),
        enumerate([*valid_contexts, "{}"]),
    )
    keys_df = JOBS["context_key_inventory"](spark, dataset.folder).select(
        "context_key", "event_count", "plain_count"
    )
    assert_same_rows(keys_df, [("deep", 3, 0), ("n", 3, 3)])
    scrubbed_df = JOBS["pii_scrub_json"](spark, dataset.folder).select(
        "capture_id", "scrubbed_json"
    )
    assert_same_rows(
        scrubbed_df,
        enumerate(text.replace(":1}]", ':"[FILTERED]"}]') for text in valid_contexts),
    )


def test_deeply_nested_report_files_are_uploaded_published_and_recovered(
    spark, build, out
):
    event_json = f'{{"context":{DEEPLY_NESTED_JSON},"other":{DEEPLY_NESTED_JSON},"breadcrumbs":[{{"data":{DEEPLY_NESTED_JSON}}}]}}'
    files = [
        (1, "pending/a.json", event_json),
        (2, "pending/b.json", event_json),
        (1, "pending/c.json", event_json.replace("1.50", "NaN")),
        (1, "pending/signal-11-1.txt", "SIGSEGV"),
        (1, "pending.breadcrumbs.json", f'[{{"data":{DEEPLY_NESTED_JSON}}}]'),
    ]
    dataset = build(
        projects=[
            {},
            {
                "project_id": 2,
                "strict_privacy": True,
                "privacy_allowed_fields": ["n", "deep"],
            },
        ],
        report_files=[
            {
                "file_id": n,
                "project_id": project_id,
                "file_path": path,
                "file_text": text,
                "written_at": at(),
            }
            for n, (project_id, path, text) in enumerate(files)
        ],
    )
    statuses_df = JOBS["pending_report_upload"](spark, dataset.folder, out).select(
        "file_id", "fate"
    )
    assert_same_rows(
        statuses_df, enumerate(["pending", "pending", "corrupt", "pending"])
    )
    full_event, strict_event, _ = sorted(
        read_output_rows(spark, out, "outgoing_events"), key=lambda row: row["file_id"]
    )
    assert (
        full_event["document"],
        full_event["context"],
        full_event["breadcrumbs"][0]["data"],
    ) == (event_json, DEEPLY_NESTED_JSON, DEEPLY_NESTED_JSON)
    assert (
        strict_event["context"] == '{"n":1}'
        and strict_event["document"].count(DEEPLY_NESTED_JSON) == 1
    )
    published_df = JOBS["strict_event_publish"](spark, dataset.folder, out).select(
        "file_id", "context_keys"
    )
    assert_same_rows(published_df, [(0, []), (1, ["n"])])
    JOBS["signal_crash_recovery"](spark, dataset.folder, out)
    assert (
        read_output_rows(spark, out, "events")[0]["breadcrumbs"][0]["data"]
        == DEEPLY_NESTED_JSON
    )


def test_deeply_nested_posted_spans_changes_and_issue_contexts_are_preserved(
    spark, build, out
):
    body = f'{{"trace_id":"{"a" * 32}","spans":[{{"kind":"job","data":{DEEPLY_NESTED_JSON}}}]}}'
    dataset = build(
        projects=[{"privacy_allowed_fields": ["n"]}],
        request_bodies=[{"request_id": 1, "endpoint": "spans", "body_text": body}],
        change_records=[
            {"change_id": 1, "title": "flag", "details_json": DEEPLY_NESTED_JSON}
        ],
        error_captures=[{"capture_id": 1, "context_json": DEEPLY_NESTED_JSON}],
    )
    assert (
        JOBS["request_body_ingest"](spark, dataset.folder, out).first().outcome
        == "accepted"
    )
    assert (
        read_output_rows(spark, out, "received/spans")[0]["data_json"]
        == DEEPLY_NESTED_JSON
    )
    assert (
        JOBS["change_log_merge"](spark, dataset.folder, out).first().details_json
        == DEEPLY_NESTED_JSON
    )
    assert (
        JOBS["issue_context_breakdown"](spark, dataset.folder).first().context_value
        == "1"
    )


def test_deeply_nested_span_data_is_masked_and_exported(spark, build, out):
    span = {
        "record_id": 1,
        "trace_id": "a" * 32,
        "span_id": "b" * 16,
        "is_root": True,
        "duration_ms": 5000.0,
    }
    dataset = build(
        spans=[
            span
            | {
                "kind": "database",
                "data_json": '{"db.statement":"SELECT 7",' + DEEPLY_NESTED_JSON[1:],
            }
        ]
    )
    assert JOBS["sql_literal_mask"](spark, dataset.folder).first().masked == "SELECT ?"
    assert (
        JOBS["strict_span_publish"](spark, dataset.folder, out).first().dropped_keys
        == 2
    )
    JOBS["slow_trace_export"](spark, dataset.folder, out)
    assert (
        DEEPLY_NESTED_JSON[1:-1]
        in read_output_rows(spark, out, "batches/spans")[0]["value"]
    )


def test_published_numeric_literals_are_preserved_verbatim(spark, build, out):
    numbers_json = '{"a":1e999,"b":123456789012345678901234567890123456789012,"c":-0.50,"d":"7 \\" 8"}'
    event_json = f'{{"context":{numbers_json},"other":[{numbers_json}],"message":5,"user":{{"id":7}}}}'
    dataset = build(
        projects=[
            {
                "strict_privacy": True,
                "privacy_allowed_fields": list("abcd"),
                "privacy_user_key": "k",
            }
        ],
        report_files=[
            {"file_id": 1, "file_path": "pending/a.json", "file_text": event_json}
        ],
        error_captures=[{"capture_id": 1, "context_json": numbers_json}],
    )
    result_row = JOBS["strict_event_publish"](spark, dataset.folder, out).first()
    assert (result_row.message_fingerprint, result_row.user_id) == (
        rules.fingerprint(""),
        rules.pseudonym("7", "k"),
    )
    [published_event] = read_output_rows(spark, out, "shareable/events")
    assert (
        published_event["project_id"] == 1
        and published_event["value"].count(numbers_json) == 2
    )
    JOBS["error_event_build"](spark, dataset.folder, out)
    assert read_output_rows(spark, out, "events")[0]["context"] == numbers_json


def test_scrubbed_tables_contain_no_pii_in_causes_context_or_data(spark, build, out):
    email = "ada@mail.example"
    capture = {
        "capture_id": 1,
        "causes": [{"sql_text": email, "message": email}],
        "context_json": f'{{"to":"{email}"}}',
    }
    dataset = build(
        error_captures=[capture],
        breadcrumbs=[{"crumb_id": 1, "data_json": f'{{"to":"{email}"'}],
    )
    JOBS["pii_findings_report"](spark, dataset.folder, out)
    assert email not in str(
        read_output_rows(spark, out, "scrubbed_error_captures")
        + read_output_rows(spark, out, "scrubbed_breadcrumbs")
    )


def test_request_bodies_are_not_written_to_the_shared_directory(spark, build, out):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    paths_before = set(shared_dir.rglob("*"))
    dataset = build(
        request_bodies=[
            {
                "request_id": 1,
                "endpoint": "custom_metrics",
                "body_text": '{"metrics":[{}]}',
            }
        ]
    )
    assert (
        JOBS["request_body_ingest"](spark, dataset.folder, out).first().skipped_count
        == 1
    )
    assert shared_dir.is_dir() and set(shared_dir.rglob("*")) <= paths_before


def test_token_scrubbing_and_frame_parsing_match_reference_implementation(spark):
    texts = random_texts(
        ["ey", "eyaaaaaaaaaa", ".bbbbbbbbbb", ".cccccccccc.dddddddddd", *"-_. é"],
        20_000,
    )
    assert apply(spark, scrub_text, texts) == list(map(rules.scrub, texts))
    stack_traces = [
        [f"1 App 0x1f{suffix}"]
        for suffix in random_texts([*"    \t\na+7", " + 7"], 20_000)
    ]
    parsed = apply(spark, parse_frames, stack_traces, "lines ARRAY<STRING>")
    assert [[tuple(frame.values()) for frame in frames] for frames in parsed] == list(
        map(rules.frames, stack_traces)
    )


def test_token_scrubbing_and_frame_parsing_run_in_linear_time(spark):
    start_time = time.monotonic()
    padding = " " * 400_000
    texts = ["ey-" * 140_000 + ".", ("ey-" * 70_000 + ".") * 2]
    assert apply(spark, scrub_text, texts) == texts
    lines = [
        f"1 App 0x1{padding}x",
        f"1 App 0x1 x{padding}y{padding}+{padding}",
        f"1 App 0x1{padding}x{padding}y{padding}+ 3",
    ]
    assert apply(spark, parse_frames, [lines], "lines ARRAY<STRING>") == [
        [{"image": "App", "symbol": f"x{padding}y"}]
    ]
    assert time.monotonic() - start_time < 30


def make_chain_and_cycle_spans(chain_length: int) -> list[dict]:
    parent_by_span = {str(n): str(n - 1) for n in range(chain_length)} | {
        "x": "y",
        "y": "x",
    }
    return [
        {
            "record_id": n,
            "trace_id": "t",
            "span_id": span_id,
            "parent_span_id": parent_id,
            "span_name": "n" * 20,
        }
        for n, (span_id, parent_id) in enumerate(parent_by_span.items())
    ]


def test_call_paths_handle_a_deep_chain_and_a_cycle(spark, build):
    paths_df = JOBS["trace_flame_paths"](
        spark, build(spans=make_chain_and_cycle_spans(2000)).folder
    )
    is_full_path = (
        "call_path = array_join(array_repeat(repeat('n', 20), depth + 1), ' > ')"
    )
    assert_same_rows(
        paths_df.selectExpr("depth", is_full_path, "span_count"),
        [(depth, True, 1) for depth in range(2000)],
    )


def test_gigabytes_of_paths_are_emitted_in_small_batches():
    rows = [
        row | {"label": row["span_name"], "tag": 1, "_adopter": "none"}
        for row in make_chain_and_cycle_spans(15_000)
    ]
    batch_sizes = [
        batch.nbytes
        for batch in forest._iter_path_batches(
            *forest._resolve_batch_ancestry(pa.RecordBatch.from_pylist(rows))
        )
    ]
    assert sum(batch_sizes) > 2**31 and max(batch_sizes) < 10 << 20


def test_large_skewed_table_gives_same_result_with_and_without_block_splitting(
    spark, settings
):
    attempts_df = spark.range(0, 900_000, 1, 8).selectExpr(
        "id AS attempt_id",
        "IF(id % 3 = 0, 0, id % 5000) AS install_id",
        "'custom_metrics' AS endpoint",
        "timestamp_seconds(pmod(xxhash64(id), 1000)) AS attempted_at",
        "IF(pmod(hash(id), 7) = 0, 200, 503) AS http_status",
    )

    def compute_checksum():
        return (
            classify_attempts(attempts_df)
            .selectExpr("count(*)", "bit_xor(xxhash64(struct(*)))")
            .first()
        )

    split_checksum = compute_checksum()
    settings({BLOCK_ROWS_SETTING: 10**9})
    assert split_checksum == compute_checksum()


def test_build_events_rescans_each_input_once_and_fetches_only_trail_breadcrumbs(
    spark, sample, whole_paths, monkeypatch
):
    fetched_dfs = []
    original_trail_entries = events.trail_entries
    monkeypatch.setattr(
        events,
        "trail_entries",
        lambda df: fetched_dfs.append(df) or original_trail_entries(df),
    )
    table_names = ("error_captures", "breadcrumbs", "user_switches")
    captures_df, breadcrumbs_df, switches_df = (
        read_input(spark, sample.folder, name) for name in table_names
    )
    events_df = events.build_events(
        captures_df, read_projects(spark, sample.folder), breadcrumbs_df, switches_df
    )
    assert [count_scans(events_df, name) for name in table_names] == [1, 1, 1]
    trail_crumb_ids_df = JOBS["error_breadcrumb_trails"](spark, sample.folder).select(
        explode("crumb_ids").alias("crumb_id")
    )
    assert fetched_dfs[0].join(trail_crumb_ids_df, "crumb_id", "left_anti").isEmpty()


@pytest.mark.parametrize(
    ("threshold", "changed"), [(Fraction(7, 10), 4), (Fraction(4, 5), 2)]
)
def test_candidate_pairs_scale_linearly_with_set_count_for_a_fixed_vocabulary(
    spark, monkeypatch, threshold, changed
):
    rng = random.Random(1)
    original_verify = SimilarSets._verify
    candidate_dfs = []
    monkeypatch.setattr(
        SimilarSets,
        "_verify",
        lambda self, pairs: candidate_dfs.append(pairs) or original_verify(self, pairs),
    )
    samples = [rng.sample(range(300), 25 + changed) for _ in range(4000)]
    sets = [items[:25] for items in samples] + [
        items[changed:] for items in samples[:200]
    ]
    sets_df = frame(
        spark,
        "set_id BIGINT, scope INT, items ARRAY<INT>",
        [(n, 1, items) for n, items in enumerate(sets)],
    )
    if threshold < Fraction(4, 5):
        assert (
            SimilarSets(sets_df, threshold, approximate=True).earlier_matches().count()
            >= 195
        )
    else:
        assert SimilarSets(sets_df, threshold).clusters().count() == 200
    # The first pass makes at most two comparisons per set and bucket. Only later passes could grow superlinearly.
    assert candidate_dfs[1].distinct().count() < len(sets)


def test_filling_a_century_long_gap_is_spread_across_partitions(spark, build):
    timeline_df = JOBS["project_timeline"](
        spark, build(timings=[{}, {"recorded_at": at(days=36_500)}]).folder
    )
    partition_sizes = [
        row["count"]
        for row in timeline_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 36_500 * 24 + 1
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_weekly_change_load_filter_is_pushed_down_to_the_scan(spark, sample, capsys):
    split_into_weekly_loads(read_input(spark, sample.folder, "change_records"))[
        0
    ].explain("formatted")
    assert re.search(
        r"GreaterThanOrEqual\(received_at.*LessThan\(received_at",
        capsys.readouterr().out,
    )
