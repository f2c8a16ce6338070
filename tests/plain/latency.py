"""Reference logic for latency samples and summaries."""

from __future__ import annotations

import math
from datetime import timedelta

from tests.plain import rules
from tests.plain.rules import BUCKET_LABELS, by, groups, route

RELEASE_KEY = by("project_id environment release_version")


def _is_consistent(sample: dict) -> bool:
    histogram = sample.get("histogram")
    request_count = sample.get("request_count")
    return (
        isinstance(sample.get("transaction_name"), str)
        and rules.is_number(sample.get("max_duration_ms"))
        and isinstance(histogram, dict)
        and all(
            label in BUCKET_LABELS and type(count) is int and count >= 0
            for label, count in histogram.items()
        )
        and type(request_count) is int
        and 0 < request_count == sum(histogram.values())
    )
