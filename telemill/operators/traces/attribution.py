"""Attribute route latency to steps by comparing their self time in slow and fast flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from telemill.functions.routes import request_name, route_name
from telemill.operators.traces.spans import (
    FLOW_KEY,
    HAS_DURATION,
    SLOW_TRACE_MS,
    select_flow_roots,
)
from telemill.operators.traces.trees import compute_self_times
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.session import materialize_as_table
from telemill.sources.inputs import read_input

_ROUTE_KEY = ["project_id", "route"]


def attribute_slowness(
    spans: DataFrame, threshold_ms: float = SLOW_TRACE_MS
) -> DataFrame:
    """Compute `extra_ms`, each step's mean added time per slow flow, for routes with both slow and fast flows.

    Only self time is counted, so a slow child's latency is not attributed to its parent. Microsecond
    totals that overflow BIGINT are null; `extra_ms` is still computed.
    """
    named_spans = spans.withColumn(
        "name", coalesce("span_name", request_name("http_method", "url"))
    )
    root_columns = ["is_root", "record_id", "duration_ms"]
    self_times = compute_self_times(named_spans, "project_id", "name", *root_columns)
    steps = materialize_as_table(
        self_times.select(
            *FLOW_KEY, *root_columns, "self_us", route_name("name").alias("step")
        )
    )
    roots = select_flow_roots(steps).where(HAS_DURATION)
    flows = roots.select(
        *FLOW_KEY,
        roots.step.alias("route"),
        (roots.duration_ms >= threshold_ms).alias("is_slow"),
    )
    route_counts = aggregate(
        flows,
        _ROUTE_KEY,
        "count_if(is_slow) AS slow_flows",
        "count_if(NOT is_slow) AS fast_flows",
    )
    step_totals = aggregate(
        lookup_join(
            steps.select(*FLOW_KEY, "step", "self_us"), flows, FLOW_KEY, "inner"
        ),
        [*_ROUTE_KEY, "step"],
        "sum(CAST(IF(is_slow, self_us, 0) AS DECIMAL(28, 0))) AS slow_us",
        "sum(CAST(IF(is_slow, 0, self_us) AS DECIMAL(28, 0))) AS fast_us",
    )
    return lookup_join(
        step_totals,
        route_counts.where("slow_flows > 0 AND fast_flows > 0"),
        _ROUTE_KEY,
        "inner",
    ).selectExpr(
        *_ROUTE_KEY,
        "step",
        "slow_flows",
        "fast_flows",
        "try_cast(slow_us AS BIGINT) AS slow_self_us",
        "try_cast(fast_us AS BIGINT) AS fast_self_us",
        "(double(slow_us) / slow_flows - double(fast_us) / fast_flows) / 1000 AS extra_ms",
    )


def slow_trace_attribution(
    spark: SparkSession, data_dir: str, threshold_ms: float = SLOW_TRACE_MS
) -> DataFrame:
    """Break down the latency difference between each route's slow and fast flows by step."""
    return attribute_slowness(read_input(spark, data_dir, "spans"), threshold_ms)
