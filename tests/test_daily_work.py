"""Tests that daily jobs run expensive steps once, and only on rows that need them. All secrets are synthetic."""

import itertools

import pytest
from pyspark.sql.functions import udf

from telemill.functions.pii import scrub_texts
from telemill.operators.traces import export
from telemill.operators.trails import context
from telemill.operators.trails.context import ContextStore
from telemill.sources.days import collect_distinct_days
from telemill.sources.inputs import read_input
from telemill.sources.journal import with_row_identity, ingest_entries
from telemill.sources.loads import LoadOptions
from telemill.sources.tables import DailyTable, StagedWrite, write_all
from tests.plain import rules
from tests.support.data import at
from tests.support.outputs import stopped_before_commit, read_output_rows
from tests.support.values import apply, random_texts


def test_breadcrumbs_are_redacted_once_for_both_store_and_snapshot(spark, build, out):
    call_count = spark.sparkContext.accumulator(0)
    redact_udf = udf(lambda _: call_count.add(1) or "hidden", "STRING")
    breadcrumbs = [
        {"crumb_id": day, "recorded_at": at(days=day), "received_at": at(days=day)}
        for day in (0, 1, 1, 2, 40)
    ]
    input_dir = build(breadcrumbs=breadcrumbs).folder
    store = ContextStore(
        spark,
        out,
        protect_crumbs=lambda df: df.withColumn("message", redact_udf("message")),
    )
    input_dfs = (
        read_input(spark, input_dir, name)
        for name in ("error_captures", "breadcrumbs", "user_switches")
    )
    write_all(store.merge(*input_dfs).writes)
    assert call_count.value == 4
    for name, expected_ids in {
        "breadcrumbs": [0, 1, 2, 40],
        "trail_snapshot": [0, 1, 2],
    }.items():
        stored_rows = sorted(
            (row["crumb_id"], row["message"])
            for row in read_output_rows(spark, out, name)
        )
        assert stored_rows == [(crumb_id, "hidden") for crumb_id in expected_ids]


@pytest.mark.parametrize("sieve_is_full", [False, True])
def test_filter_slow_flows_avoids_a_shuffle_join(
    spark, settings, monkeypatch, sieve_is_full
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    if sieve_is_full:
        monkeypatch.setattr(export, "_SLOW_FLOW_WORDS", 1)
    spans_df = spark.range(2000).selectExpr(
        "id AS record_id",
        "string(id) AS span_id",
        "nullif(string(id DIV 4), '0') AS trace_id",
        "id DIV 2 % 2 AS project_id",
        "id % 2 = 1 AS is_root",
        "IF(id % 8 = 1, 1000D, 999D) AS duration_ms",
        "timestamp_seconds(id) AS started_at",
    )
    slow_df = export.filter_slow_flows(spans_df)
    plan = slow_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert sorted(row.record_id for row in slow_df.collect()) == [
        record_id for record_id in range(2000) if record_id % 8 < 2
    ]


def test_array_scrubbing_matches_elementwise_scrubbing(spark):
    secrets = [
        "a@b.example",
        "123-45-6789",
        "4111 1111 1111 1111",
        "GB82WEST12345698765432",
        "bEARER x",
    ]
    secrets += [
        "AKIA" + "A" * 16,
        "rk_test_" + "a" * 10,
        "sk_live_" + "a" * 10,
        "ghs_" + "a" * 20,
    ]
    secrets += ["eyaaaaaaaaaa.bbbbbbbbbb.cccccccccc"]
    text_arrays = [["x1", secret, None, "1x"] for secret in secrets] + [
        [],
        [None],
        ["Bearer", "x"],
    ]
    text_arrays += map(
        list, itertools.batched(random_texts([*secrets, *"-_. é1x\n" * 8], 3000), 3)
    )
    expected = [[text and rules.scrub(text) for text in texts] for texts in text_arrays]
    assert apply(spark, scrub_texts, [*text_arrays, None], "texts ARRAY<STRING>") == [
        *expected,
        None,
    ]


def test_staged_write_is_readable_but_not_committed_until_write_all(spark, out):
    table = DailyTable(spark, out)
    staged_write = table.draft(
        spark.range(3).selectExpr("date_from_unix_date(int(id)) AS day", "id")
    )
    assert staged_write.rows.count() == 3 and not table.exists()
    write_all({table: staged_write})
    assert sorted(table.read().collect()) == sorted(staged_write.rows.collect())
    assert table.read().columns == ["day", "id"] and not table.unused_folders()


def test_initial_load_scans_input_once_for_journal_and_derived_tables(
    spark, build, out
):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda _: rows_read.add(1) or True, "BOOLEAN")
    timings = [
        {},
        {},
        {"recorded_at": at(days=1)},
        {"recorded_at": None, "transaction_name": None},
    ]
    entries_df = with_row_identity(
        read_input(spark, build(timings=timings).folder, "timings"), LoadOptions()
    )
    derived_tables = "first", "second"
    ingest_entries(
        entries_df.where(count_reads_udf("day")),
        f"{out}/journal",
        LoadOptions(),
        lambda df: {f"{out}/{n}": df for n in derived_tables},
    )
    assert rows_read.value == len(timings)
    for name in ("journal", *derived_tables):
        assert sorted(read_output_rows(spark, out, name), key=repr) == sorted(
            entries_df.toArrow().to_pylist(), key=repr
        )


def test_initial_load_retried_after_failed_journal_commit_does_not_duplicate_derived_rows(
    spark, build, out
):
    input_dir = build(timings=[{}, {}, {"recorded_at": at(days=1)}]).folder
    entries_df = with_row_identity(
        read_input(spark, input_dir, "timings"), LoadOptions()
    )
    with stopped_before_commit("journal"):
        ingest_entries(
            entries_df,
            f"{out}/journal",
            LoadOptions(),
            lambda df: {f"{out}/derived": df},
        )
    ingest_entries(
        entries_df, f"{out}/journal", LoadOptions(), lambda df: {f"{out}/derived": df}
    )
    assert (
        len(read_output_rows(spark, out, "derived"))
        == len(read_output_rows(spark, out, "journal"))
        == 3
    )


@pytest.mark.parametrize(
    "days", [[], [None], [0, 0, None, 20_000, -719_162, 3_000_000]]
)
def test_staged_write_days_are_resolved_without_scanning_rows(spark, out, days):
    df = spark.createDataFrame([(day,) for day in days], "n INT").selectExpr(
        "n", "date_from_unix_date(n) AS day"
    )
    staged_write = DailyTable(spark, out).draft(df)
    assert collect_distinct_days(
        StagedWrite(staged_write.rows.limit(0), staged_write.folders)
    ) == collect_distinct_days(df) - {None}


def test_initial_context_load_does_not_materialize_breadcrumbs_and_reads_errors_from_one_table(
    spark, build, out, monkeypatch
):
    materialized_columns = []
    original_materialize = context.materialize_as_table
    monkeypatch.setattr(
        context,
        "materialize_as_table",
        lambda df: materialized_columns.append(df.columns) or original_materialize(df),
    )
    captures = [
        {"capture_id": 1},
        {"capture_id": 1},
        {"capture_id": 2, "install_id": None},
    ]
    input_dir = build(
        breadcrumbs=[{"crumb_id": 7}, {"crumb_id": 7}], error_captures=captures
    ).folder
    input_dfs = (
        read_input(spark, input_dir, name)
        for name in ("error_captures", "breadcrumbs", "user_switches")
    )
    errors_df = ContextStore(spark, out).merge(*input_dfs).errors
    assert {row.capture_id: row.crumb_ids for row in errors_df.collect()} == {
        1: [7],
        2: [],
    } and errors_df.count() == 2
    assert not any(input_dir in file for file in errors_df.inputFiles())
    assert list(context._CRUMB_COLUMNS) not in materialized_columns
