"""Store error events as JSON documents in wire format, which distinguishes null values from missing keys."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.events import build_event_columns, serialize_event, user_or_null
from telemill.functions.json_values import members, parse_object, restore_depth
from telemill.functions.times import utc_day
from telemill.plans.columns import with_columns_no_pushdown
from telemill.plans.ranking import deduplicate_by_id
from telemill.session import resolve_output_dir
from telemill.sources.days import collect_distinct_days, filter_by_days
from telemill.sources.loads import LoadOptions, unseen_input
from telemill.sources.schemas import USER_TYPE
from telemill.sources.tables import DailyTable, Table

DOCUMENT_SCHEMA = f"""STRUCT<capture_id: BIGINT, exception_class: STRING, message: STRING, occurred_at: STRING,
    environment: STRING, release: STRING, server_name: STRING, context: STRING, tags: STRING,
    user: {USER_TYPE}, trace_id: STRING>"""


def serialize_events(events: DataFrame, id_column: str = "capture_id") -> DataFrame:
    """Serialize each event to a JSON line in `value`, with its `day` partition column."""
    return events.selectExpr(
        f"{serialize_event(id_column)} AS value", f"{utc_day.sql('occurred_at')} AS day"
    )


def build_raw_events(captures: DataFrame) -> DataFrame:
    """Build one event per capture from its own fields only, without PII scrubbing or stack frames."""
    has_context = parse_object(limit_json_depth("context_json")).isNotNull()
    return with_columns_no_pushdown(
        deduplicate_by_id(captures, "capture_id"), has_context=has_context
    ).selectExpr(
        "capture_id",
        *build_event_columns(
            **{
                name: name
                for name in (
                    "exception_class",
                    "occurred_at",
                    "environment",
                    "server_name",
                    "trace_id",
                )
            },
            message="coalesce(message, '')",
            release="release_version",
            context="IF(has_context, context_json, '{}')",
            tags="'{}'",
            user=user_or_null.sql("explicit_user"),
        ),
    )


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse each JSON line into `document` and sorted `document_keys`. Both are null for malformed lines."""
    return with_columns_no_pushdown(
        lines, parsed=parse_object(limit_json_depth("value"))
    ).selectExpr(
        *lines.columns,
        f"try_cast(parsed AS {DOCUMENT_SCHEMA}) AS document",
        f"sort_array(map_keys({members.sql('parsed')})) AS document_keys",
    )


def store_documents(
    captures: DataFrame, out_dir: str, load_options: LoadOptions = LoadOptions()
) -> None:
    """Append the captures that are not already in the store.

    A duplicate has the same day as its original, so only the incoming days' partitions are read.
    """
    store = DailyTable(
        captures.sparkSession,
        f"{out_dir}/event_documents",
        load_options.replaced_days,
        text=True,
    )
    if store.exists():
        days = collect_distinct_days(
            captures.select(utc_day("occurred_at").alias("day"))
        )
        if not days and not load_options.days:
            return
        existing_documents = parse_documents(
            filter_by_days(store.read(), days - load_options.replaced_days)
        )
        captures = captures.join(
            existing_documents.select("document.capture_id"), "capture_id", "left_anti"
        )
    store.write(serialize_events(build_raw_events(captures)))


def read_event_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the store's valid documents and write malformed lines to its quarantine table."""
    lines = parse_documents(Table(spark, f"{out_dir}/event_documents").read())
    malformed_lines = lines.where("document IS NULL").selectExpr(
        "day", "value", "'not_a_json_object' AS reason"
    )
    Table(spark, f"{out_dir}/quarantine/event_documents").write(malformed_lines)
    documents = lines.where("document IS NOT NULL").select(
        "document.*", "document_keys"
    )
    return documents.withColumns(
        {name: restore_depth(name) for name in ("context", "tags")}
    )


def event_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Collection[date] = (),
) -> DataFrame:
    """Write captures to the JSON event store, then read them back."""
    resolved_dir = resolve_output_dir(spark, out_dir)
    load_options = LoadOptions(days=days)
    with unseen_input(
        spark,
        data_dir,
        "error_captures",
        f"{resolved_dir}/seen_files/event_documents",
        load_options,
    ) as captures:
        store_documents(captures, resolved_dir, load_options)
    return read_event_store(spark, resolved_dir).selectExpr(
        "capture_id",
        "document_keys",
        "occurred_at",
        "message",
        "release AS release_version",
        "user.id AS user_id",
        "trace_id",
    )
