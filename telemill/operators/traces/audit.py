"""Data quality checks for spans: invalid ids, duplicates, orphaned spans and unfinished flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.tracing import is_span_id, is_span_kind, is_trace_id
from telemill.operators.traces.spans import FLOW_KEY, SPAN_KEY
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.session import resolve_output_dir
from telemill.sources.inputs import read_input
from telemill.sources.tables import Table

_IS_INVALID_TRACE_ID = f"NOT {is_trace_id.sql('trace_id')}"
_IS_INVALID_SPAN_ID = f"NOT {is_span_id.sql('span_id')}"


def _count_duplicates_and_orphans(spans: DataFrame) -> DataFrame:
    """Count duplicates and orphans from one grouping, by emitting each row under its span id and its parent id."""
    span_refs = spans.selectExpr(
        "trace_id",
        "project_id",
        "is_root",
        "stack(2, span_id, record_id, parent_span_id, NULL) AS (span_id, record_id)",
    ).where("record_id IS NOT NULL OR NOT is_root")
    # Aggregating leaves at most one row per id and project, so window partitions stay small even for hot keys.
    span_id_counts = aggregate(
        span_refs,
        [*SPAN_KEY, "project_id"],
        "count(record_id) AS records",
        "min(record_id) AS own_first",
        "count_if(record_id IS NULL) AS children",
    ).selectExpr("*", "min(own_first) OVER (PARTITION BY trace_id, span_id) AS first")
    return aggregate(
        span_id_counts,
        ["project_id"],
        "sum(records) - count_if(own_first = first) AS repeats",
        "sum(IF(first IS NULL, children, 0)) AS orphans",
    )


def audit_spans(spans: DataFrame) -> DataFrame:
    """Count the span rows that fail each check, per project. A row can fail multiple checks."""
    first_roots = aggregate(
        spans.where("is_root"), FLOW_KEY, "min(record_id) AS finished_by"
    )
    counts = aggregate(
        lookup_join(spans, first_roots, FLOW_KEY),
        ["project_id"],
        "count(*) AS span_rows",
        f"count_if({_IS_INVALID_TRACE_ID}) AS bad_trace_ids",
        f"count_if({_IS_INVALID_SPAN_ID}) AS bad_span_ids",
        f"count_if(NOT {is_span_kind.sql('kind')}) AS unknown_kinds",
        "count_if(finished_by IS NULL) AS unfinished",
        "count_if(finished_by < record_id) AS after_finish",
    )
    joined = counts.join(_count_duplicates_and_orphans(spans), "project_id")
    return joined.select(*counts.columns[:4], "repeats", "orphans", *counts.columns[4:])


def trace_integrity_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each project's span rows that fail data quality checks, and quarantine those with an invalid id."""
    spans = read_input(spark, data_dir, "spans")
    invalid_spans = spans.where(
        f"{_IS_INVALID_TRACE_ID} OR {_IS_INVALID_SPAN_ID}"
    ).selectExpr(
        "*",
        f"IF({_IS_INVALID_TRACE_ID}, 'invalid_trace_id', 'invalid_span_id') AS reason",
    )
    Table(spark, f"{resolve_output_dir(spark, out_dir)}/quarantine/spans").write(
        invalid_spans
    )
    return audit_spans(spans)
