"""Database time and errors by masked statement and by object, and N+1 query detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.numbers import finite_or_null
from telemill.functions.statements import database_call, mask_sql, sql_objects
from telemill.operators.database.statements import find_error_statements
from telemill.operators.traces.spans import deduplicate_spans
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.joins import lookup_join
from telemill.sources.inputs import read_input


def _masked_statement_spans(spans: DataFrame) -> DataFrame:
    """Return deduplicated spans with a `masked_statement`. Masking runs first so no raw literal is shuffled."""
    call_expr = database_call.sql("db_system", "db_statement", "data_json")
    masked = spans.withColumn("data_json", limit_json_depth("data_json")).selectExpr(
        "*",
        f"IF(kind = 'database', {call_expr}.masked, NULL) AS masked_statement",
        f"{finite_or_null.sql('duration_ms')} AS finite_ms",
    )
    return deduplicate_spans(masked).where("masked_statement IS NOT NULL")


def aggregate_statement_workload(spans: DataFrame, captures: DataFrame) -> DataFrame:
    """Aggregate span, error and trace counts and durations per project and masked statement."""
    errors = find_error_statements(captures, "project_id").select(
        "project_id", mask_sql("statement").alias("masked_statement"), "capture_id"
    )
    calls = _masked_statement_spans(spans).select(
        "project_id", "masked_statement", "trace_id", "finite_ms"
    )
    return aggregate(
        calls.unionByName(errors, allowMissingColumns=True),
        ["project_id", "masked_statement"],
        "count(trace_id) AS span_count",
        "count(capture_id) AS error_count",
        "count(DISTINCT trace_id) AS trace_count",
        "sum(finite_ms) AS total_ms",
        "max(finite_ms) AS max_ms",
    )


def aggregate_object_hotspots(workload: DataFrame) -> DataFrame:
    """Roll up `aggregate_statement_workload` by procedure and relation. A statement counts in full for each."""
    parsed = with_columns_no_pushdown(workload, objects=sql_objects("masked_statement"))
    object_refs = parsed.selectExpr(
        "*",
        "stack(2, 'procedure', objects.procedures, 'relation', objects.relations) AS (object_type, names)",
    ).selectExpr("*", "explode(names) AS object_name")
    return aggregate(
        object_refs,
        ["project_id", "object_type", "object_name"],
        "count(*) AS statement_count",
        "sum(span_count) AS span_count",
        "sum(error_count) AS error_count",
        "sum(total_ms) AS total_ms",
        "sort_array(collect_set(objects.operation)) AS operations",
    )


def find_repeated_queries(spans: DataFrame, min_repeats: int = 5) -> DataFrame:
    """Find masked statements that ran at least `min_repeats` times under the same parent span."""
    parent_key = ["trace_id", "parent_span_id"]
    repeated_queries = aggregate(
        _masked_statement_spans(spans).where("parent_span_id IS NOT NULL"),
        [*parent_key, "masked_statement"],
        "count(*) AS query_count",
        "min(started_at) AS first_started_at",
        "sum(finite_ms) AS total_ms",
    ).where(f"query_count >= {min_repeats}")
    parent_names = deduplicate_spans(spans).selectExpr(
        "trace_id", "span_id AS parent_span_id", "span_name AS parent_name"
    )
    return lookup_join(repeated_queries, parent_names, parent_key)


def sql_workload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SQL execution time and error counts, grouped by masked statement."""
    spans = read_input(spark, data_dir, "spans", spread=True)
    return aggregate_statement_workload(
        spans, read_input(spark, data_dir, "error_captures")
    )


def sql_object_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SQL execution time and error counts per table, view and procedure."""
    return aggregate_object_hotspots(sql_workload_report(spark, data_dir))


def repeated_query_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans that run the same masked statement repeatedly, the usual sign of an N+1 query."""
    return find_repeated_queries(read_input(spark, data_dir, "spans", spread=True))
