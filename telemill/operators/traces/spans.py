"""Shared definitions for trace jobs. A flow is one project's part of a trace, completed by its root span."""

from __future__ import annotations

from pyspark.sql import DataFrame

from telemill.functions.numbers import is_finite
from telemill.plans.ranking import first_per_group

SPAN_KEY = ("trace_id", "span_id")
FLOW_KEY = ("trace_id", "project_id")
SLOW_TRACE_MS = 1000.0
MAX_FLOW_SPANS = 500

HAS_DURATION = is_finite.sql("duration_ms")
DURATION_US = f"IF({HAS_DURATION} AND duration_ms > 0, floor(duration_ms * 1000D), 0)"


def deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Keep the first record of each span, so that finishing a span again has no effect."""
    # Sorting is fastest with the highest-cardinality key first.
    return first_per_group(spans, ["span_id", "trace_id"], ["record_id"])


def select_flow_roots(spans: DataFrame) -> DataFrame:
    """Return the first recorded root span of each flow."""
    return first_per_group(spans.where("is_root"), FLOW_KEY, ["record_id"])
