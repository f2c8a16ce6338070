"""Tests that daily incremental loads store each row exactly once, even when split, rerun or interrupted."""

import math

import pyarrow.parquet as pq
import pytest

from telemill.operators.arrivals import telemetry_incremental_load
from telemill.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.data import InputDataset, at
from tests.support.outputs import stopped_before_commit, read_output_rows


@pytest.mark.parametrize(
    "stop_at", ["loaded/timings", "loaded/samples", "load_reports/timings"]
)
def test_additional_identical_rows_load_exactly_once_after_failed_commit(
    spark, tmp_path, out, stop_at
):
    def run_load(copies: int):
        dataset = InputDataset.build(
            tmp_path / "input",
            projects=[{}],
            timings=[{}] * copies,
            metric_captures=[{}] * copies,
        )
        return telemetry_incremental_load(spark, dataset.folder, out)

    run_load(2)
    with stopped_before_commit(stop_at):
        run_load(3)
    for _ in range(2):
        totals_df = run_load(5).select(
            "family", "entries_stored", "rows_stored", "value_sum"
        )
        assert_same_rows(
            totals_df, [("metric_captures", 5, 5, 5.0), ("timings", 5, 1, 5.0)]
        )
    assert [
        (row["request_count"], row["histogram"])
        for row in read_output_rows(spark, out, "loaded/samples")
    ] == [(5, {"50": 5})]


def test_late_arriving_timing_merges_into_sample_for_its_flush_window(
    spark, build, out
):
    late_timing = {
        "recorded_at": at(minutes=4),
        "received_at": at(days=30),
        "duration_ms": math.nan,
    }
    dataset = build(
        timings=[
            {"duration_ms": 1e300},
            late_timing,
            {"recorded_at": at(minutes=5), "duration_ms": 2.0},
        ]
    )
    report_df = telemetry_incremental_load(
        spark, dataset.folder, out, flush_seconds=300
    )
    assert_same_rows(
        report_df.select("entries_stored", "rows_stored", "value_sum"),
        [(2, 2, 1e300), (3, 2, 2.0)],
    )
