"""Canonical error event schema, shared by captured events, stored JSON events and crash reports."""

from __future__ import annotations

from telemill.functions.json_values import (
    as_integer,
    as_object_text,
    as_string,
    or_json_null,
    record,
    restore_depth,
    with_member,
)
from telemill.functions.rule import sql_lambda, let, rule
from telemill.functions.times import format_seconds, parse_utc

# Frame fields that contain source code.
SOURCE_LINE_FIELDS = ("context_line", "pre_context", "post_context")
# Defaults for breadcrumbs with no category or severity.
DEFAULT_CATEGORY = "custom"
DEFAULT_SEVERITY = "info"

# Schemaless JSON (context, tags and breadcrumb data) is stored as strings.
EVENT_FIELDS = {
    "exception_class": "STRING",
    "message": "STRING",
    "message_fingerprint": "STRING",
    "backtrace": """ARRAY<STRUCT<file: STRING, line: INT, method: STRING, in_app: BOOLEAN,
        context_line: STRING, pre_context: ARRAY<STRING>, post_context: ARRAY<STRING>>>""",
    "occurred_at": "TIMESTAMP",
    "environment": "STRING",
    "release": "STRING",
    "server_name": "STRING",
    "context": "STRING",
    "tags": "STRING",
    "sdk_name": "STRING",
    "breadcrumbs": """ARRAY<STRUCT<category: STRING, message: STRING, level: STRING,
        timestamp: TIMESTAMP, data: STRING>>""",
    "sql_objects": "STRUCT<operation: STRING, procedures: ARRAY<STRING>, relations: ARRAY<STRING>>",
    "sql_statement": "STRING",
    "user": "STRUCT<id: STRING, email: STRING, username: STRING>",
    "trace_id": "STRING",
    "endpoint": "STRING",
}


def build_event_columns(**values: str) -> list[str]:
    """Build a SQL expression for each event field in schema order. Fields not in `values` default to null."""
    return [
        f"CAST({values.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in EVENT_FIELDS.items()
    ]


@rule
def frame(file: str, method: str, in_app: str, line: str = "NULL") -> str:
    """Build a backtrace frame without source context. `line` is optional because native stacks have no line numbers."""
    null_source_fields = ", ".join(f"NULL AS {name}" for name in SOURCE_LINE_FIELDS)
    return f"struct({file} AS file, {line} AS line, {method} AS method, {in_app} AS in_app, {null_source_fields})"


@rule
def user_id_text(value: str) -> str:
    """Convert a JSON string or integer user id to a string. Any other type gives null."""
    return let(
        value,
        lambda item: f"coalesce({as_string.sql(item)}, string({as_integer.sql(item)}))",
    )


@rule
def user_or_null(user: str) -> str:
    """Return the user struct, or null if its id, email and username are all null."""
    return (
        f"IF(coalesce({user}.id, {user}.email, {user}.username) IS NULL, NULL, {user})"
    )


def _serialize_user(value: str) -> str:
    return let(
        record.sql(value, fields=("id", "email", "username")),
        lambda user: f"""IF({user} IS NULL, NULL, struct({user_id_text.sql(f"{user}.id")},
            {as_string.sql(f"{user}.email")}, {as_string.sql(f"{user}.username")}))""",
    )


def _serialize_breadcrumb(crumb: str) -> str:
    fields = ", ".join(
        f"{crumb}.{name}" for name in ("category", "message", "level", "timestamp")
    )
    return f"IF({crumb} IS NULL, NULL, struct({fields}, {restore_depth.sql(f'{crumb}.data')}))"


@rule
def stored_event(document: str) -> str:
    """Convert a JSON event to an event struct. A field of the wrong type becomes null without affecting the others."""

    def to_event_struct(fields: str) -> str:
        values = {
            name: (
                as_string.sql(f"{fields}.{name}")
                if data_type == "STRING"
                else f"try_cast({fields}.{name} AS {data_type})"
            )
            for name, data_type in EVENT_FIELDS.items()
        }
        values.update(
            occurred_at=parse_utc.sql(
                as_string.sql(f"{fields}.occurred_at"), fraction=True
            ),
            context=as_object_text.sql(f"{fields}.context"),
            tags=as_object_text.sql(f"{fields}.tags"),
            breadcrumbs=f"transform({values['breadcrumbs']}, {sql_lambda(_serialize_breadcrumb)})",
            user=_serialize_user(f"{fields}.user"),
        )
        return f"IF({fields} IS NULL, NULL, struct({', '.join(build_event_columns(**values))}))"

    return let(record.sql(document, fields=EVENT_FIELDS), to_event_struct)


@rule
def trail_document(entries: str) -> str:
    """Serialise breadcrumb entries as a JSON array."""

    def serialize_entry(entry: str) -> str:
        entry_json = f"""to_json(struct({entry}.category, {or_json_null.sql(f"{entry}.message")} AS message,
            {entry}.level, {format_seconds.sql(f"{entry}.timestamp")} AS timestamp))"""
        return with_member.sql(entry_json, f"{entry}.data", key="data")

    return f"concat('[', array_join(transform({entries}, {sql_lambda(serialize_entry)}), ','), ']')"


def serialize_event(*leading_columns: str) -> str:
    """Build SQL that serialises `leading_columns` followed by the event columns as single-line JSON in wire format.

    A missing release, server name, file or line is written as JSON null. Other null fields are omitted.
    """
    frames = f"""transform(backtrace, f -> struct({or_json_null.sql("f.file")} AS file,
        {or_json_null.sql("f.line")} AS line, f.method, f.in_app, f.context_line, f.pre_context, f.post_context))"""
    raw_json_fields = {
        "context": "context",
        "tags": "tags",
        "breadcrumbs": trail_document.sql("breadcrumbs"),
    }
    overrides = {
        "backtrace": frames,
        "occurred_at": format_seconds.sql("occurred_at"),
        "release": or_json_null.sql("release"),
        "server_name": or_json_null.sql("server_name"),
    }
    fields = [
        f"{overrides.get(name, name)} AS {name}"
        for name in [*leading_columns, *EVENT_FIELDS]
        if name not in raw_json_fields
    ]
    document = f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'true'))"
    for key, json_text in raw_json_fields.items():
        document = with_member.sql(document, json_text, key=key)
    return document
