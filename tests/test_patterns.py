"""Tests that project-supplied regex patterns cannot stall or fail a job."""

import time

import pyarrow as pa
import pytest

from telemill.functions.patterns import search_texts
from telemill.operators.traces.outbound import trace_header_propagation


@pytest.mark.parametrize(
    "pattern, text, expected",
    [
        ("(.*a){12}$", "a" * 5000 + "!", False),
        ("(.*a){12}$", "a" * 5000, True),
        (r"^(?!www\.).*\.test$", "api.test", True),
        (r"^(?!www\.).*\.test$", "www.test", False),
        (r"(\w++)\.\1", "a.a", True),
        ("^[a-z&&[^b]]$", "b", False),
        ("^[a-z&&[^b]]$", "c", True),
        ("(?=a)(a|aa)+$", "a" * 200 + "!", None),
        ("(?=a)((a{999}){999}){999}", "a", None),
        ("(?=a)" + "(" * 5000, "a", None),
        ("(open", "(open", None),
        ("API", "api", False),
        ("", "", True),
        ("(?=a)", None, None),
    ],
    ids=lambda value: str(value)[:24],
)
def test_regex_search_returns_expected_result_within_time_limit(
    pattern, text, expected
):
    start_time = time.monotonic()
    assert search_texts(pa.array([text], pa.string()), pattern).to_pylist() == [
        expected
    ]
    assert time.monotonic() - start_time < 5


def test_catastrophic_backtracking_does_not_stall_job_or_affect_other_patterns(
    spark, build
):
    targets = [
        {"kind": "pattern", "target": target}
        for target in ("(.*a){12}$", "(?=a)(a|aa)+$", r"\.test$")
    ]
    http_span = {"kind": "http", "trace_id": "t", "span_id": "s"}
    hosts = ["a" * 200 + suffix for suffix in ("!", "", ".TEST")]
    data = build(
        projects=[{"propagation_targets": targets}],
        spans=[
            http_span | {"record_id": n, "url": f"https://{host}/"}
            for n, host in enumerate(hosts)
        ],
    )
    headers = (
        trace_header_propagation(spark, data.folder).orderBy("record_id").collect()
    )
    assert [row.traceparent for row in headers] == [None, "00-t-s-01", "00-t-s-01"]
