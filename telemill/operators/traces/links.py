"""Link errors to their traces and correlate errors that share a trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.numbers import is_finite
from telemill.functions.times import SECOND, micros_between
from telemill.functions.tracing import is_trace_id
from telemill.operators.settings import with_settings
from telemill.operators.traces.spans import FLOW_KEY, SLOW_TRACE_MS, select_flow_roots
from telemill.operators.traces.trees import TREE_COLUMNS, build_span_trees
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join, tiled_join
from telemill.session import materialize
from telemill.sources.inputs import read_input, read_projects


def link_errors_to_traces(
    captures: DataFrame, spans: DataFrame, threshold_ms: float = SLOW_TRACE_MS
) -> DataFrame:
    """Return each error's `link` status ('slow', 'fast', 'unmatched' or 'no_trace'), root span and trace size."""
    errors = captures.select("capture_id", *FLOW_KEY).distinct()
    roots = select_flow_roots(spans).selectExpr(
        *FLOW_KEY,
        "span_id AS root_span_id",
        "span_name AS root_name",
        "duration_ms AS root_duration_ms",
    )
    trace_sizes = aggregate(
        spans,
        ["trace_id"],
        "count(DISTINCT span_id) AS spans",
        "count(DISTINCT project_id) AS projects",
    )
    traced_errors = lookup_join(
        lookup_join(errors.where("trace_id IS NOT NULL"), roots, FLOW_KEY),
        trace_sizes,
        ["trace_id"],
    )
    return traced_errors.unionByName(
        errors.where("trace_id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "capture_id",
        f"""CASE WHEN trace_id IS NULL THEN 'no_trace' WHEN root_span_id IS NULL THEN 'unmatched'
            WHEN {is_finite.sql("root_duration_ms")} AND root_duration_ms >= {threshold_ms} THEN 'slow'
            ELSE 'fast' END AS link""",
        "root_span_id",
        "root_name",
        "root_duration_ms",
        "coalesce(spans, 0) AS span_count",
        "coalesce(projects, 0) AS project_count",
    )


def join_app_and_backend_errors(captures: DataFrame, projects: DataFrame) -> DataFrame:
    """Join each app error to every backend error with the same trace id and project link group."""
    traced_errors = captures.where(is_trace_id("trace_id")).select(
        "capture_id", *FLOW_KEY, "exception_class", "occurred_at"
    )
    linked_projects = projects.where("link_group IS NOT NULL")
    errors = materialize(
        with_settings(
            traced_errors, linked_projects, "platform", "link_group", how="inner"
        ).distinct()
    )

    def select_errors(platform: str) -> DataFrame:
        return errors.where(f"platform = '{platform}'").selectExpr(
            "trace_id",
            "link_group",
            f"capture_id AS {platform}_capture_id",
            f"project_id AS {platform}_project_id",
            f"exception_class AS {platform}_class",
            f"occurred_at AS {platform}_at",
        )

    return tiled_join(
        select_errors("app"), select_errors("backend"), ["trace_id", "link_group"]
    ).selectExpr(
        "app_capture_id",
        "backend_capture_id",
        "trace_id",
        "app_project_id",
        "backend_project_id",
        "app_class",
        "backend_class",
        f"{micros_between.sql('backend_at', 'app_at')} / {SECOND} AS gap_seconds",
    )


def find_error_origins(spans: DataFrame, captures: DataFrame) -> DataFrame:
    """For each trace with errors in multiple projects, return the earliest error of the deepest failing project."""
    first_errors = aggregate(
        captures.where("trace_id IS NOT NULL"),
        FLOW_KEY,
        "min(struct(occurred_at, capture_id, exception_class)) AS error",
    )
    # Build span trees only for the few traces that have errors in more than one project.
    multi_project_traces = first_errors.groupBy("trace_id").count().where("count > 1")
    trees = build_span_trees(
        materialize(
            lookup_join(
                spans.select(*TREE_COLUMNS),
                multi_project_traces,
                ["trace_id"],
                "left_semi",
            )
        )
    )
    depths = aggregate(
        trees.where("is_root AND depth IS NOT NULL"), FLOW_KEY, "max(depth) AS depth"
    )
    traces = aggregate(
        first_errors.join(depths, list(FLOW_KEY)),
        ["trace_id"],
        "count(*) AS failing_projects",
        "min(struct(-depth AS height, error, project_id, depth)) AS origin",
    )
    return traces.where("failing_projects > 1").selectExpr(
        "trace_id",
        "failing_projects",
        "origin.error.capture_id AS origin_capture_id",
        "origin.project_id AS origin_project_id",
        "origin.error.exception_class AS origin_class",
        "origin.depth AS origin_depth",
    )


def error_trace_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each error to its trace, or report why no trace was matched."""
    return link_errors_to_traces(
        read_input(spark, data_dir, "error_captures"),
        read_input(spark, data_dir, "spans"),
    )


def linked_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each app error with the backend errors from the same request."""
    return join_app_and_backend_errors(
        read_input(spark, data_dir, "error_captures"), read_projects(spark, data_dir)
    )


def error_origin_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the deepest failing service as the likely origin of each request that failed in multiple services."""
    return find_error_origins(
        read_input(spark, data_dir, "spans"),
        read_input(spark, data_dir, "error_captures"),
    )
