"""Tests for attributing latency differences between slow and fast traces at a given threshold."""

import pytest

from telemill.operators.traces.attribution import slow_trace_attribution


def test_extreme_durations_do_not_fail_the_report(spark, build):
    root_spans = [
        {
            "record_id": record_id,
            "trace_id": str(record_id),
            "span_id": "a",
            "is_root": True,
            "duration_ms": duration,
        }
        for record_id, duration in enumerate([5e15, 5e15, 1.0])
    ]
    (row,) = slow_trace_attribution(spark, build(spans=root_spans).folder).collect()
    assert (row.slow_self_us, row.fast_self_us, row.extra_ms) == (
        None,
        1000,
        pytest.approx(5e15),
    )
