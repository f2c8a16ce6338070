"""Trace waterfall layout: a cross-service span tree in depth-first order on a common time axis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.operators.traces.spans import DURATION_US, SPAN_KEY
from telemill.operators.traces.trees import build_span_trees
from telemill.plans.forest import resolve_ancestry
from telemill.plans.joins import lookup_join
from telemill.plans.ordered import group_and_sort, preceding
from telemill.session import materialize_as_table, resolve_output_dir
from telemill.sources.inputs import read_input
from telemill.sources.tables import Table

_DISPLAY_COLUMNS = ("project_id", "span_name", "length_us")
_SIBLING_KEY = ["trace_id", "tree_parent_id"]
# A cross-service span that starts outside its caller's interval indicates clock skew, so centre it in the caller.
_CLOCK_SKEW_CORRECTION = """IF(parent.project_id != project_id AND starts - parent.starts NOT BETWEEN 0 AND parent.length_us,
    parent.starts - starts + greatest(0, (parent.length_us - length_us) DIV 2), 0)"""


def build_waterfall_layout(spans: DataFrame) -> DataFrame:
    """Compute `position`, `shift_us` and `offset_us` (from the tree root) for each span reachable from a root.

    Position and shift are sums along the path from the root, so no depth-first traversal is needed. A span's
    shift is its own clock skew correction plus those of its ancestors. It is placed one row below its parent,
    after the subtrees of all siblings that start earlier. Times that overflow BIGINT are null.
    """
    timed_spans = spans.selectExpr(
        "*", "unix_micros(started_at) AS starts", f"{DURATION_US} AS length_us"
    )
    trees = build_span_trees(timed_spans, "starts", *_DISPLAY_COLUMNS[1:]).where(
        "depth IS NOT NULL"
    )
    trees = materialize_as_table(
        trees.select(
            *SPAN_KEY,
            "tree_parent_id",
            "record_id",
            "subtree_size",
            "starts",
            *_DISPLAY_COLUMNS,
        )
    )
    parents = trees.selectExpr(*SPAN_KEY, "struct(project_id, starts, length_us)").toDF(
        *_SIBLING_KEY, "parent"
    )
    with_correction = lookup_join(trees, parents, _SIBLING_KEY).selectExpr(
        *trees.columns, f"{_CLOCK_SKEW_CORRECTION} AS correction"
    )
    adjusted_spans = with_correction.selectExpr("*", "starts + correction AS shown_at")
    siblings = group_and_sort(
        adjusted_spans, _SIBLING_KEY, ["shown_at", "record_id"]
    ).scan(earlier_rows=preceding("sum", "subtree_size"))
    # Sum the high and low 32 bits of each correction separately to avoid intermediate overflow.
    relative_layout = siblings.rows.selectExpr(
        *SPAN_KEY,
        *_DISPLAY_COLUMNS,
        "starts",
        "tree_parent_id AS parent_span_id",
        "struct(span_id, starts) AS tag",
        "IF(tree_parent_id IS NULL, 0, 1 + coalesce(earlier_rows, 0)) AS position",
        "shiftright(correction, 32) AS high",
        f"correction & {2**32 - 1} AS low",
    )
    sum_columns = ["position", "high", "low"]
    absolute_layout = resolve_ancestry(
        materialize_as_table(relative_layout),
        lambda nodes: nodes,
        adopt_orphans=False,
        sums=sum_columns,
    )
    shift_expr = f"CAST(high AS DECIMAL(20, 0)) * {2**32} + low"
    return absolute_layout.selectExpr(
        *SPAN_KEY,
        "top_tag.span_id AS top_span_id",
        "depth",
        "position",
        f"try_cast({shift_expr} AS BIGINT) AS shift_us",
        f"try_cast({shift_expr} + starts - top_tag.starts AS BIGINT) AS offset_us",
        *_DISPLAY_COLUMNS,
    )


def trace_waterfall(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Lay out each trace as a span tree in depth-first order, correcting clock skew between services."""
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/waterfalls")
    return (
        table.write(build_waterfall_layout(read_input(spark, data_dir, "spans")))
        .read()
        .drop(*_DISPLAY_COLUMNS)
    )
