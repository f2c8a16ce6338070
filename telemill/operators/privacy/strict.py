"""Strict privacy mode: publish only structured fields, drop free text and pseudonymize ids with one-way hashes.

All redactions in this module are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from telemill.functions.deep_json import parsable_top_level, limit_json_depth
from telemill.functions.events import SOURCE_LINE_FIELDS, frame, user_id_text
from telemill.functions.fingerprints import keep_or_make_fingerprint
from telemill.functions.json_values import (
    as_string,
    elements,
    is_plain,
    json_line,
    member,
    members,
    parse_object,
    restore_numbers,
    shield_numbers,
)
from telemill.functions.pseudonyms import pseudonym_from_pads
from telemill.functions.routes import route_name
from telemill.functions.rule import sql_lambda, let, quote_all, rule
from telemill.functions.statements import (
    STATEMENT_KEY,
    SYSTEM_KEY,
    database_call,
    mask_sql,
)
from telemill.functions.text import trim_space
from telemill.operators.reports.files import IS_STORED_EVENT
from telemill.operators.settings import STRICT_SETTINGS, with_settings
from telemill.plans.columns import with_columns_no_pushdown
from telemill.session import cached, resolve_output_dir
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.tables import Table, write_all

# Event fields that are never published, and those that are published only after redaction.
REMOVED_FIELDS = ("message", "breadcrumbs", "sql_statement", "endpoint")
REDUCED_FIELDS = ("message_fingerprint", "context", "tags", "user", "backtrace")


@rule
def allowed_fields(fields: str, allow_list: str) -> str:
    """Filter a JSON object to its allowlisted top-level fields with scalar values; null if none remain."""
    filtered = f"""map_filter({members.sql(fields)},
        (_name, _value) -> array_contains({allow_list}, _name) AND {is_plain.sql("_value")})"""
    return let(
        filtered,
        lambda entries: f"IF(size({entries}) > 0, to_variant_object({entries}), NULL)",
    )


def _allowlisted_json_sql(column: str) -> str:
    escaped_json = let(parsable_top_level.sql(column), shield_numbers.sql)
    allowed = allowed_fields.sql(
        f"try_parse_json({escaped_json})", "privacy_allowed_fields"
    )
    return restore_numbers.sql(f"to_json({allowed})")


@rule
def hashed_user(user: str, key_pads: str) -> str:
    """Return a user struct containing only the pseudonymized id; null if no pseudonym can be computed."""
    return let(
        pseudonym_from_pads.sql(f"{user}.id", key_pads),
        lambda hashed_id: f"IF({hashed_id} IS NULL, NULL, struct({hashed_id} AS id, NULL AS email, NULL AS username))",
    )


def apply_strict_privacy_to_events(events: DataFrame, projects: DataFrame) -> DataFrame:
    """Redact the events of projects with strict privacy enabled. Other events are unchanged."""
    redactions = {
        **dict.fromkeys(REMOVED_FIELDS, "NULL"),
        "message_fingerprint": keep_or_make_fingerprint.sql(
            "message_fingerprint", "message"
        ),
        "context": _allowlisted_json_sql("context"),
        "tags": _allowlisted_json_sql("tags"),
        "user": hashed_user.sql("user", "user_key_pads"),
        "backtrace": f"transform(backtrace, f -> {frame.sql('f.file', 'f.method', 'f.in_app', 'f.line')})",
    }
    return (
        with_settings(events, projects, *STRICT_SETTINGS)
        .withColumns(
            {
                name: expr(f"IF(strict_privacy, {value}, {name})")
                for name, value in redactions.items()
            }
        )
        .select(*events.columns)
    )


@rule
def _strip_source_lines_sql(backtrace: str) -> str:
    def strip_frame(frame: str) -> str:
        filtered = f"map_filter({members.sql(frame)}, (_name, _value) -> _name NOT IN ({quote_all(SOURCE_LINE_FIELDS)}))"
        return f"coalesce(to_variant_object({filtered}), {frame})"

    return f"coalesce(to_variant_object(transform({elements.sql(backtrace)}, {sql_lambda(strip_frame)})), {backtrace})"


@rule
def reduce_document(text: str, allow_list: str, user_key_pads: str) -> str:
    """Redact a stored JSON event and return it as a map for `document_text`. Unknown fields are preserved."""

    def redact(typed_fields: str, fields: str) -> str:
        fingerprint = keep_or_make_fingerprint.sql(
            as_string.sql(f"{typed_fields}['message_fingerprint']"),
            as_string.sql(f"{typed_fields}['message']"),
        )
        user_id = user_id_text.sql(member.sql(f"{typed_fields}['user']", key="id"))
        user = let(
            let(user_id, lambda raw_id: pseudonym_from_pads.sql(raw_id, user_key_pads)),
            lambda hashed_id: f"IF({hashed_id} IS NULL, NULL, to_variant_object(map('id', {hashed_id})))",
        )
        redacted_fields = f"""map(
            'message_fingerprint', CAST({fingerprint} AS VARIANT),
            'context', {allowed_fields.sql(f"{fields}['context']", allow_list)},
            'tags', {allowed_fields.sql(f"{fields}['tags']", allow_list)},
            'user', {user},
            'backtrace', {_strip_source_lines_sql.sql(f"{fields}['backtrace']")})"""
        return f"""map_concat(
            map_filter({fields}, (_name, _value) -> _name NOT IN ({quote_all(REMOVED_FIELDS + REDUCED_FIELDS)})),
            map_filter({redacted_fields}, (_name, _value) -> _value IS NOT NULL))"""

    escaped_fields = members.sql(f"try_parse_json({shield_numbers.sql(text)})")
    return let(
        members.sql(parse_object.sql(text)),
        lambda typed_fields: f"IF({typed_fields} IS NULL, NULL, {let(escaped_fields, lambda fields: redact(typed_fields, fields))})",
    )


@rule
def document_text(reduced: str) -> str:
    """Serialize the result of `reduce_document` to JSON, preserving the original formatting of numbers."""
    return restore_numbers.sql(json_line.sql(reduced))


def apply_strict_privacy_to_spans(spans: DataFrame) -> DataFrame:
    """Normalize span names to routes and drop all span data except the database statement and system."""
    parsed = with_columns_no_pushdown(
        spans.withColumn("data_json", limit_json_depth("data_json")),
        data=members(parse_object.sql("data_json")),
        call=when(
            expr("kind = 'database'"),
            database_call("db_system", "db_statement", "data_json"),
        ),
    )
    system, statement = (
        as_string.sql(f"data['{key}']") for key in (SYSTEM_KEY, STATEMENT_KEY)
    )
    other_keys = (
        f"array_except(map_keys(data), array('{SYSTEM_KEY}', '{STATEMENT_KEY}'))"
    )
    return parsed.selectExpr(
        "record_id",
        "trace_id",
        "span_id",
        "kind",
        f"{route_name.sql('span_name')} AS span_name",
        f"IF(kind = 'database', call.system, {system}) AS db_system",
        f"IF(kind = 'database', call.masked, {statement}) AS db_statement",
        f"coalesce(array_size({other_keys}), 0) AS dropped_keys",
    )


def strict_event_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish stored events under strict privacy and return an index of each published document's contents."""
    output_dir = resolve_output_dir(spark, out_dir)
    files = read_input(spark, data_dir, "report_files", spread=True).where(
        IS_STORED_EVENT
    )
    files_with_settings = with_settings(
        files, read_projects(spark, data_dir), *STRICT_SETTINGS, how="inner"
    )
    document = reduce_document(
        limit_json_depth("file_text"), "privacy_allowed_fields", "user_key_pads"
    )
    context, tags = (members.sql(f"document['{name}']") for name in ("context", "tags"))
    index_table = Table(spark, f"{output_dir}/published_event_index")
    with cached(
        files_with_settings.select(
            "project_id", "file_id", "file_path", document.alias("document")
        )
    ) as documents:
        published = documents.where("document IS NOT NULL")
        malformed = documents.where("document IS NULL").selectExpr(
            "file_id", "file_path", "'not_a_json_object' AS reason"
        )
        shareable = published.select(
            "project_id", document_text("document").alias("value")
        )
        index_rows = published.selectExpr(
            "file_id",
            "string(document['message_fingerprint']) AS message_fingerprint",
            f"coalesce(sort_array(map_keys({context})), array()) AS context_keys",
            f"coalesce(sort_array(map_keys({tags})), array()) AS tag_keys",
            "variant_get(document['user'], '$.id', 'string') AS user_id",
            "sort_array(map_keys(document)) AS document_keys",
        )
        write_all(
            {
                Table(spark, f"{output_dir}/quarantine/unpublished_events"): malformed,
                Table(spark, f"{output_dir}/shareable/events"): shareable,
                index_table: index_rows,
            }
        )
    return index_table.read()


def strict_span_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish spans under strict privacy and return the redacted spans.

    A statement in the data of a non-database span is left unmasked in the returned DataFrame.
    The shareable table masks statements for all span kinds.
    """
    redacted = apply_strict_privacy_to_spans(
        read_input(spark, data_dir, "spans", spread=True)
    )
    masked_non_db_statement = mask_sql.sql("db_statement", trim_space.sql("db_system"))
    masked_statement = expr(
        f"IF(kind = 'database', db_statement, {masked_non_db_statement})"
    )
    shareable = redacted.withColumn("db_statement", masked_statement).drop("kind")
    Table(spark, f"{resolve_output_dir(spark, out_dir)}/shareable/spans").write(
        shareable
    )
    return redacted.drop("kind")
