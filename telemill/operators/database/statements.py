"""Row-level SQL processing: extract statements from errors, mask span literals and parse object names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.statements import database_call, failing_statement, sql_objects
from telemill.plans.columns import with_columns_no_pushdown
from telemill.plans.joins import lookup_join
from telemill.session import materialize
from telemill.sources.inputs import read_input


def find_error_statements(captures: DataFrame, *columns: str) -> DataFrame:
    """Return one row per capture containing SQL, with `columns`, the unmasked statement and where it was found."""
    candidates = captures.where(
        "sql_text IS NOT NULL OR contains(message, 'while ') OR size(causes) > 0"
    )
    extracted = with_columns_no_pushdown(
        candidates, found=failing_statement("sql_text", "message", "causes")
    )
    return (
        extracted.where("found IS NOT NULL")
        .select("capture_id", *columns, "found.*")
        .distinct()
    )


def mask_span_statements(spans: DataFrame) -> DataFrame:
    """Return the `db_system` and `masked` statement of each database span."""
    db_spans = spans.where("kind = 'database'").withColumn(
        "data_json", limit_json_depth("data_json")
    )
    calls = with_columns_no_pushdown(
        db_spans, call=database_call("db_system", "db_statement", "data_json")
    )
    return calls.selectExpr("record_id", "call.system AS db_system", "call.masked")


def extract_span_objects(spans: DataFrame) -> DataFrame:
    """Extract each database span's operation, procedures and relations, parsing each masked statement only once."""
    masked = materialize(
        mask_span_statements(spans).where("masked IS NOT NULL").drop("db_system")
    )
    parsed_statements = with_columns_no_pushdown(
        masked.select("masked").distinct(), objects=sql_objects("masked")
    )
    return lookup_join(masked, parsed_statements, ["masked"]).select(
        "record_id", "objects.*"
    )


def error_sql_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL statement of each database error from its `sql_text`, message or causes."""
    return find_error_statements(read_input(spark, data_dir, "error_captures"))


def sql_literal_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL of database spans with every string and numeric literal replaced by `?`."""
    return mask_span_statements(read_input(spark, data_dir, "spans", spread=True))


def sql_object_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the operation, procedures, tables and views from each database span's statement."""
    return extract_span_objects(read_input(spark, data_dir, "spans", spread=True))
