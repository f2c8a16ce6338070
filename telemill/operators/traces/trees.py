"""Span trees across services: depth, self time, critical paths and merged call profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.numbers import finite_or_null
from telemill.functions.routes import route_name
from telemill.operators.traces.spans import (
    HAS_DURATION,
    DURATION_US,
    SLOW_TRACE_MS,
    SPAN_KEY,
    deduplicate_spans,
)
from telemill.plans.columns import aggregate
from telemill.plans.forest import resolve_ancestry
from telemill.plans.ordered import group_and_sort, overall, preceding
from telemill.plans.ranking import first_per_group
from telemill.sources.inputs import read_input

TREE_COLUMNS = (*SPAN_KEY, "parent_span_id", "project_id", "is_root", "record_id")

_MAX_DURATION_MICROS = 2**63 - 1


def build_span_trees(
    spans: DataFrame, *columns: str, tag: str = "span_id", label: str | None = None
) -> DataFrame:
    """Return each span with `columns` and its position in the trace tree (see `resolve_ancestry`)."""
    label_exprs = [f"{label} AS label"] if label else []

    def select_nodes(trace_spans: DataFrame) -> DataFrame:
        return deduplicate_spans(trace_spans).selectExpr(
            *TREE_COLUMNS, f"{tag} AS tag", *label_exprs, *columns
        )

    return resolve_ancestry(
        spans, select_nodes, adopt_orphans=True, with_paths=bool(label)
    )


def merge_call_paths(spans: DataFrame) -> DataFrame:
    """Build a call profile per project, with counts and durations for each path of span names from a tree root."""
    label = f"coalesce({route_name.sql('span_name')}, kind)"
    trees = build_span_trees(
        spans,
        f"{finite_or_null.sql('duration_ms')} AS finite_ms",
        tag="project_id",
        label=label,
    )
    return aggregate(
        trees,
        [trees.top_tag.alias("project_id"), "depth", "path_id"],
        "max(path) AS call_path",
        "count(*) AS span_count",
        "count(DISTINCT trace_id) AS trace_count",
        "sum(finite_ms) AS total_ms",
        "max(finite_ms) AS max_ms",
    ).drop("path_id")


def find_critical_paths(
    spans: DataFrame, threshold_ms: float = SLOW_TRACE_MS
) -> DataFrame:
    """Return each slow trace's critical path: the chain of last-finishing children from its root.

    Keeping only each span's last-finishing child reduces the tree to chains, so a span's depth is its step number.
    """
    passthrough_columns = ["span_id", "project_id", "span_name", "duration_ms"]
    end_time_us = (
        "CAST(unix_micros(started_at) AS DECIMAL(20, 0)) + floor(duration_ms * 1000D)"
    )

    def select_last_children(trace_spans: DataFrame) -> DataFrame:
        timed_spans = deduplicate_spans(trace_spans).where(HAS_DURATION)
        # Only path roots are tagged, which also prevents them from being ranked against each other as siblings.
        candidates = timed_spans.where(
            f"parent_span_id IS NOT NULL OR is_root AND duration_ms >= {threshold_ms}"
        ).selectExpr("*", "IF(parent_span_id IS NULL, span_id, NULL) AS tag")
        last_children = first_per_group(
            candidates,
            ["parent_span_id", "trace_id", "tag"],
            [f"{end_time_us} DESC", "record_id"],
        )
        return last_children.select(
            "trace_id", "parent_span_id", "tag", *passthrough_columns
        )

    critical_spans = resolve_ancestry(
        spans, select_last_children, adopt_orphans=False
    ).where("top_tag IS NOT NULL")
    return critical_spans.selectExpr(
        "trace_id", "top_tag AS root_span_id", "depth AS step", *passthrough_columns
    )


def _parent_child_intervals(spans: DataFrame, *columns: str) -> DataFrame:
    """Emit each span's interval twice: as a parent under its own ID (with `columns`) and as a child under its parent's."""
    timed_spans = spans.selectExpr(
        "*",
        "unix_micros(started_at) AS starts",
        f"{DURATION_US} AS total_us",
    )
    stack_expr = "stack(2, span_id, true, nullif(parent_span_id, span_id), false) AS (head_id, is_head)"
    return (
        timed_spans.selectExpr("*", stack_expr)
        .selectExpr(
            "trace_id",
            "record_id",
            "starts",
            f"coalesce(try_add(starts, total_us), {_MAX_DURATION_MICROS}) AS ends",
            "total_us",
            "head_id AS span_id",
            "is_head",
            *(f"IF(is_head, {name}, NULL) AS own_{name}" for name in columns),
        )
        .where("span_id IS NOT NULL")
    )


def compute_self_times(spans: DataFrame, *columns: str) -> DataFrame:
    """Return each span with `columns` and its self time: the microseconds not covered by any of its children.

    Children are scanned in start order. To avoid double-counting overlaps, each contributes only the
    part of its interval after the latest preceding end time, clipped to the parent's interval.
    """
    intervals = _parent_child_intervals(deduplicate_spans(spans), *columns)
    interval_groups = group_and_sort(
        intervals,
        SPAN_KEY,
        ["starts", "record_id"],
        sample_from=_parent_child_intervals(spans),
    ).scan(
        covered_until=preceding("max", "IF(is_head, NULL, ends)"),
        head_starts=overall("max", "IF(is_head, starts, NULL)"),
        head_ends=overall("max", "IF(is_head, ends, NULL)"),
    )
    clipped = interval_groups.rows.where("head_starts IS NOT NULL").selectExpr(
        "*",
        "greatest(starts, covered_until, head_starts) AS new_from",
        "least(ends, head_ends) AS new_until",
    )
    return aggregate(
        clipped,
        SPAN_KEY,
        "count_if(NOT is_head) AS child_count",
        "max(IF(is_head, total_us, 0)) AS total_us",
        "sum(IF(is_head OR new_until <= new_from, 0, new_until - new_from)) AS covered_us",
        *(f"max(own_{name}) AS {name}" for name in columns),
    ).selectExpr(
        *SPAN_KEY,
        "child_count",
        "total_us",
        "total_us - covered_us AS self_us",
        *columns,
    )


def span_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's parent, depth, tree root and subtree size, tolerating orphans and cycles."""
    trees = build_span_trees(read_input(spark, data_dir, "spans"))
    return trees.selectExpr(
        *SPAN_KEY, "tree_parent_id", "depth", "top_tag AS top_span_id", "subtree_size"
    )


def trace_flame_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all traces of each project into a single call profile."""
    return merge_call_paths(read_input(spark, data_dir, "spans"))


def trace_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each slow trace's critical path: the chain of spans that finished last."""
    return find_critical_paths(read_input(spark, data_dir, "spans"))


def span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's self time: its duration excluding time covered by its children."""
    return compute_self_times(read_input(spark, data_dir, "spans"))
