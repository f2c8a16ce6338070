"""Scrub PII from free text and JSON context, and report findings per project."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.json_values import is_plain, members, parse_object
from telemill.functions.pii import LABELS, is_sensitive_key, marker, scrub_text
from telemill.functions.pii_json import scrub_json
from telemill.functions.rule import quote_all
from telemill.operators.settings import with_settings
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.ranking import deduplicate_by_id
from telemill.session import cached, resolve_output_dir
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.tables import Table, write_all


def _findings_sql(raw_col: str, scrubbed_col: str) -> str:
    """Build SQL that maps each label to the number of redaction markers added by scrubbing; null for null text."""
    markers = f"map_from_arrays(array({quote_all(LABELS)}), array({quote_all(map(marker, LABELS))}))"
    count_sql = "(octet_length({0}) - octet_length(replace({0}, _marker, ''))) DIV length(_marker)"
    added = f"transform_values({markers}, (_label, _marker) -> {count_sql.format(scrubbed_col)} - {count_sql.format(raw_col)})"
    return f"""CASE WHEN {raw_col} = {scrubbed_col} THEN map()
        WHEN {raw_col} IS NOT NULL THEN map_filter({added}, (_label, _added) -> _added > 0) END"""


def scrub_columns(df: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Scrub the text columns in `sources`, which maps each column to its source name in reports.

    Other columns are unchanged. The added `findings` column counts the redacted values per source
    and label, and never contains the values themselves.
    """
    scrubbed = with_columns_no_pushdown(
        df, **{f"_{column}": scrub_text(column) for column in sources}
    )
    findings = ", ".join(
        f"'{source}', {_findings_sql(column, f'_{column}')}"
        for column, source in sources.items()
    )
    select_exprs = [
        f"_{column} AS {column}" if column in sources else column
        for column in df.columns
    ]
    return scrubbed.selectExpr(*select_exprs, f"map({findings}) AS findings")


def summarize_findings(scrubbed: DataFrame) -> DataFrame:
    """Aggregate the `findings` from `scrub_columns` per project, source and label."""
    findings = scrubbed.selectExpr(
        "project_id", "explode(findings) AS (source, found)"
    ).where("found IS NOT NULL")
    label_structs = ", ".join(
        f"struct('{label}' AS label, sum(found['{label}']) AS findings, count(found['{label}']) AS texts_hit)"
        for label in LABELS
    )
    totals = aggregate(
        findings,
        ["project_id", "source"],
        f"array({label_structs}) AS labels",
        "count(*) AS texts_scanned",
    )
    return totals.selectExpr(
        "project_id", "source", "inline(labels)", "texts_scanned"
    ).where("texts_hit > 0")


def profile_context_keys(captures: DataFrame, projects: DataFrame) -> DataFrame:
    """Report each project's top-level context keys, their usage, and whether they are sensitive or allow-listed."""
    contexts = (
        captures.select("capture_id", "project_id", "occurred_at", "context_json")
        .dropna()
        .distinct()
    )
    fields = members(parse_object(limit_json_depth("context_json")))
    keys = contexts.select(
        "project_id", "occurred_at", explode(fields).alias("context_key", "value")
    )
    usage = aggregate(
        keys,
        ["project_id", "context_key"],
        "count(*) AS event_count",
        f"count_if({is_plain.sql('value')}) AS plain_count",
        "min(occurred_at) AS first_seen",
    )
    return with_settings(usage, projects, "privacy_allowed_fields").select(
        *usage.columns,
        is_sensitive_key("context_key").alias("sensitive"),
        expr(
            "coalesce(array_contains(privacy_allowed_fields, context_key), false) AS allowed"
        ),
    )


def pii_scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact personal data and secrets from every error message."""
    captures = read_input(spark, data_dir, "error_captures", spread=True)
    return captures.select(
        "capture_id", scrub_text("message").alias("scrubbed")
    ).distinct()


def pii_scrub_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scrub each error's JSON context at every nesting level. Malformed JSON is quarantined and left out of the result."""
    output_dir = resolve_output_dir(spark, out_dir)
    contexts = (
        read_input(spark, data_dir, "error_captures")
        .select("capture_id", "context_json")
        .dropna()
        .distinct()
    )
    table = Table(spark, f"{output_dir}/scrubbed_contexts")
    with cached(contexts.withColumn("scrubbed", scrub_json("context_json"))) as df:
        valid = df.where("scrubbed IS NOT NULL").selectExpr(
            "capture_id",
            "scrubbed.json AS scrubbed_json",
            "scrubbed.redacted_keys",
            "sort_array(scrubbed.strings) AS string_values",
        )
        # Unparseable text cannot be scrubbed by key, so quarantine only a reference to it, not its content.
        malformed = df.where("scrubbed IS NULL").selectExpr(
            "capture_id",
            "length(context_json) AS context_length",
            "'not_a_json_object_or_array' AS reason",
        )
        write_all(
            {Table(spark, f"{output_dir}/quarantine/contexts"): malformed, table: valid}
        )
    return table.read()


def pii_findings_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report PII findings per project, source and label, and write scrubbed copies of the tables."""
    output_dir = resolve_output_dir(spark, out_dir)
    captures = deduplicate_by_id(
        read_input(spark, data_dir, "error_captures"), "capture_id"
    )
    breadcrumbs = deduplicate_by_id(
        read_input(spark, data_dir, "breadcrumbs"), "crumb_id"
    )
    # These columns are not counted in the report, but the scrubbed copies must not contain their raw values.
    cause_fields = ", ".join(
        f"{scrub_text.sql(f'cause.{name}')} AS {name}"
        for name in ("sql_text", "message")
    )
    captures = captures.withColumn(
        "causes", expr(f"transform(causes, cause -> struct({cause_fields}))")
    )
    captures = captures.withColumn("context_json", scrub_json("context_json").json)
    breadcrumbs = breadcrumbs.withColumn("data_json", scrub_json("data_json").json)
    captures_table = Table(spark, f"{output_dir}/scrubbed_error_captures")
    breadcrumbs_table = Table(spark, f"{output_dir}/scrubbed_breadcrumbs")
    write_all(
        {
            captures_table: scrub_columns(
                captures, {"message": "error_message", "sql_text": "error_sql"}
            ),
            breadcrumbs_table: scrub_columns(
                breadcrumbs, {"message": "breadcrumb_message"}
            ),
        }
    )
    columns = ["project_id", "findings"]
    return summarize_findings(
        captures_table.read()
        .select(columns)
        .union(breadcrumbs_table.read().select(columns))
    )


def context_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the context keys that each project sends, for reviewing its allow-list."""
    return profile_context_keys(
        read_input(spark, data_dir, "error_captures"), read_projects(spark, data_dir)
    )
