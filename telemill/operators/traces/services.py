"""Cross-service calls and service dependencies derived from traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.numbers import finite_or_null
from telemill.functions.times import micros_between
from telemill.operators.settings import with_settings
from telemill.operators.traces.spans import FLOW_KEY, deduplicate_spans
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.plans.percentiles import nearest_rank_percentile, compute_value_ranks
from telemill.session import materialize
from telemill.sources.inputs import read_input, read_projects


def _join_cross_service_calls(
    callees: DataFrame, callers: DataFrame, *caller_columns: str
) -> DataFrame:
    """Join root spans in `callees` to their parents in `callers` from other projects, adding a `caller` struct."""
    roots = callees.where("is_root AND parent_span_id IS NOT NULL")
    fields = ", ".join(["project_id", *caller_columns])
    parents = callers.selectExpr(
        "trace_id", "span_id AS parent_span_id", f"struct({fields}) AS caller"
    )
    return lookup_join(roots, parents, ["trace_id", "parent_span_id"], "inner").where(
        "caller.project_id != project_id"
    )


def stitch_services(spans: DataFrame, projects: DataFrame) -> DataFrame:
    """Join each backend root span to the outbound request that triggered it and compute the call overhead."""
    linked_spans = with_settings(
        deduplicate_spans(spans), projects, "link_group", how="inner"
    ).withColumn("finite_ms", finite_or_null("duration_ms"))
    calls = _join_cross_service_calls(
        linked_spans,
        linked_spans.where("kind = 'http'"),
        "link_group",
        "started_at",
        "finite_ms",
    )
    return calls.where("caller.link_group = link_group").selectExpr(
        "trace_id",
        "span_id AS callee_span_id",
        "parent_span_id AS caller_span_id",
        "caller.project_id AS caller_project_id",
        "project_id AS callee_project_id",
        "caller.finite_ms - finite_ms AS overhead_ms",
        f"{micros_between.sql('caller.started_at', 'started_at')} / 1000 AS start_offset_ms",
    )


def aggregate_service_dependencies(spans: DataFrame, captures: DataFrame) -> DataFrame:
    """Aggregate call count, failed calls, and mean and p95 latency per caller and callee project."""
    unique_spans = deduplicate_spans(spans)
    failed_flows = (
        captures.where("trace_id IS NOT NULL")
        .selectExpr(*FLOW_KEY, "true AS failed")
        .distinct()
    )
    calls = materialize(
        lookup_join(
            _join_cross_service_calls(unique_spans, unique_spans),
            failed_flows,
            FLOW_KEY,
        ).selectExpr(
            "caller.project_id AS caller_project_id",
            "project_id AS callee_project_id",
            "failed",
            f"{finite_or_null.sql('duration_ms')} AS finite_ms",
        )
    )
    edge_key = ["caller_project_id", "callee_project_id"]
    totals = aggregate(
        calls,
        edge_key,
        "count(*) AS call_count",
        "count(failed) AS error_calls",
        "avg(finite_ms) AS mean_ms",
    )
    ranks = compute_value_ranks(
        calls.where("finite_ms IS NOT NULL"), edge_key, "finite_ms"
    )
    return totals.join(
        aggregate(
            ranks, edge_key, f"{nearest_rank_percentile('finite_ms', 95)} AS p95_ms"
        ),
        edge_key,
        "left",
    )


def cross_service_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join backend root spans to the requests that triggered them, for linked projects."""
    return stitch_services(
        read_input(spark, data_dir, "spans"), read_projects(spark, data_dir)
    )


def service_dependency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the project dependency graph with call count, latency and error count per edge."""
    return aggregate_service_dependencies(
        read_input(spark, data_dir, "spans"),
        read_input(spark, data_dir, "error_captures"),
    )
