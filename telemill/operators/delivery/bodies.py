"""Parse posted JSON batches into typed rows, applying the same validation as a collector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.json_values import (
    as_integer,
    as_number,
    as_object_text,
    as_string,
    json_line,
    member,
    members,
    object_elements,
    parse_object,
)
from telemill.functions.rule import quote_all
from telemill.functions.times import parse_utc, utc_day
from telemill.functions.tracing import is_span_kind, is_trace_id
from telemill.plans.columns import with_columns_no_pushdown
from telemill.plans.ranking import deduplicate_by_id
from telemill.session import cached, resolve_output_dir
from telemill.sources.inputs import read_input
from telemill.sources.tables import KeyedTable, Table, write_all


def _field_sql(key: str) -> str:
    return member.sql("item", key=key)


def _text(key: str) -> str:
    return as_string.sql(_field_sql(key))


def _number(key: str) -> str:
    return as_number.sql(_field_sql(key))


def _integer_sql(value_expr: str) -> str:
    return f"try_cast({as_integer.sql(value_expr)} AS BIGINT)"


@dataclass(frozen=True)
class EndpointSchema:
    """An endpoint's request body schema: the key of the items array, and SQL to parse and validate each `item`."""

    name: str
    items_key: str
    columns: Mapping[str, str]
    storable: str


_METRIC_FIELDS = {
    "metric_name": _text("metric_name"),
    "metric_value": _number("value"),
    "hostname": _text("hostname"),
    "environment": _text("environment"),
    "release_version": _text("release"),
    "recorded_at": parse_utc.sql(_text("recorded_at")),
}
_IS_VALID_METRIC = f"{_METRIC_FIELDS['metric_name']} IS NOT NULL AND {_METRIC_FIELDS['metric_value']} IS NOT NULL"
_SAMPLE_FIELDS = {
    "transaction_name": _text("transaction_name"),
    "environment": _text("environment"),
    "release_version": _text("release"),
    "period_started_at": parse_utc.sql(_text("period_started_at")),
    "period_ended_at": parse_utc.sql(_text("period_ended_at")),
    "request_count": _integer_sql(_field_sql("request_count")),
    "duration_sum_ms": _number("duration_sum_ms"),
    "max_duration_ms": _number("max_duration_ms"),
    "histogram": f"transform_values({members.sql(_field_sql('histogram'))}, (label, calls) -> {_integer_sql('calls')})",
}
_IS_VALID_SAMPLE = f"{_SAMPLE_FIELDS['transaction_name']} IS NOT NULL AND {_number('request_count')} IS NOT NULL"
_SPAN_FIELDS = {
    "trace_id": "trace_id",
    "span_id": _text("span_id"),
    "parent_span_id": _text("parent_span_id"),
    "span_name": _text("name"),
    "kind": _text("kind"),
    "started_at": parse_utc.sql(_text("started_at"), fraction=True),
    "duration_ms": _number("duration_ms"),
    "environment": _text("environment"),
    "release_version": _text("release"),
    "data_json": as_object_text.sql(_field_sql("data")),
}
ENDPOINTS = {
    endpoint.name: endpoint
    for endpoint in (
        EndpointSchema(
            "performance_samples", "samples", _SAMPLE_FIELDS, _IS_VALID_SAMPLE
        ),
        EndpointSchema("custom_metrics", "metrics", _METRIC_FIELDS, _IS_VALID_METRIC),
        EndpointSchema(
            "infrastructure_metrics",
            "metrics",
            _METRIC_FIELDS,
            f"{_IS_VALID_METRIC} AND {_METRIC_FIELDS['hostname']} != ''",
        ),
        EndpointSchema("spans", "spans", _SPAN_FIELDS, "true"),
    )
}


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse each request body, adding `items`, a nullable `trace_id`, the arrival `day` and an `outcome`.

    The outcome is 'unknown_endpoint', 'malformed', 'rejected' (a trace with an invalid id or an
    unknown span kind) or 'accepted'.
    """
    items_cases = " ".join(
        f"WHEN '{name}' THEN {member.sql('body', key=endpoint.items_key)}"
        for name, endpoint in ENDPOINTS.items()
    )
    parsed = with_columns_no_pushdown(
        with_columns_no_pushdown(
            requests, body=parse_object(limit_json_depth("body_text"))
        ),
        items=object_elements(f"CASE endpoint {items_cases} END"),
        trace_id=as_string(member.sql("body", key="trace_id")),
    )
    is_valid_trace = f"{is_trace_id.sql('trace_id')} AND forall(items, item -> {is_span_kind.sql(_SPAN_FIELDS['kind'])})"
    return parsed.selectExpr(
        *requests.columns,
        "items",
        "trace_id",
        f"{utc_day.sql('received_at')} AS day",
        f"""CASE WHEN endpoint NOT IN ({quote_all(ENDPOINTS)}) THEN 'unknown_endpoint'
            WHEN items IS NULL THEN 'malformed'
            WHEN endpoint = 'spans' AND NOT ({is_valid_trace}) THEN 'rejected'
            ELSE 'accepted' END AS outcome""",
    )


def explode_items(bodies: DataFrame, endpoint: EndpointSchema) -> DataFrame:
    """Explode the endpoint's accepted bodies into one typed row per `item`, with a `storable` validity flag."""
    items = bodies.where(
        f"endpoint = '{endpoint.name}' AND outcome = 'accepted'"
    ).selectExpr("*", "posexplode(items) AS (index, item)")
    column_exprs = [f"{expr} AS {name}" for name, expr in endpoint.columns.items()]
    return with_columns_no_pushdown(
        items, storable=F.expr(f"coalesce({endpoint.storable}, false)")
    ).selectExpr(
        "request_id",
        "index + 1 AS position",
        "project_id",
        "endpoint",
        *column_exprs,
        "day",
        "item",
        "storable",
    )


def rejected_body_rows(bodies: DataFrame) -> DataFrame:
    """Return the bodies that were not accepted as quarantine rows. `position` 0 denotes the whole body."""
    return bodies.where("outcome != 'accepted'").selectExpr(
        "request_id",
        "0 AS position",
        "project_id",
        "endpoint",
        "outcome AS reason",
        "body_text AS text",
    )


def skipped_item_rows(items: DataFrame) -> DataFrame:
    """Return the items that failed validation as quarantine rows."""
    return items.where("NOT storable").selectExpr(
        "request_id",
        "position",
        "project_id",
        "endpoint",
        "'missing_or_mistyped_field' AS reason",
        f"{json_line.sql('item')} AS text",
    )


def _build_receipts(bodies: DataFrame) -> DataFrame:
    """Return each request's outcome with its stored and skipped item counts."""
    storable_cases = " ".join(
        f"WHEN '{name}' THEN {endpoint.storable}"
        for name, endpoint in ENDPOINTS.items()
    )
    with_accepted_items = bodies.selectExpr(
        "request_id",
        "endpoint",
        "outcome",
        "IF(outcome = 'accepted', items, array()) AS items",
    )
    with_counts = with_columns_no_pushdown(
        with_accepted_items,
        stored_count=F.expr(
            f"size(filter(items, item -> CASE endpoint {storable_cases} END))"
        ),
    )
    return with_counts.withColumn(
        "skipped_count", F.expr("size(items) - stored_count")
    ).drop("items")


def ingest_bodies(requests: DataFrame, out_dir: str) -> DataFrame:
    """Upsert valid items into one table per endpoint, quarantine the rest, and return a receipt per request.

    Raw bodies are written only to the quarantine table, never to the shared working directory.
    """
    spark = requests.sparkSession
    item_key = ["request_id", "position"]
    quarantine = KeyedTable(spark, f"{out_dir}/quarantine/request_bodies", item_key)
    receipts = Table(spark, f"{out_dir}/request_receipts")
    with cached(parse_bodies(deduplicate_by_id(requests, "request_id"))) as bodies:
        writes, quarantined = {}, rejected_body_rows(bodies)
        for name, endpoint in ENDPOINTS.items():
            items = explode_items(bodies, endpoint)
            table = KeyedTable(
                spark, f"{out_dir}/received/{name}", item_key, split_by="day"
            )
            writes[table] = items.where("storable").drop("endpoint", "item", "storable")
            quarantined = quarantined.union(skipped_item_rows(items))
        write_all(
            {quarantine: quarantined, **writes, receipts: _build_receipts(bodies)}
        )
    return receipts.read()


def request_body_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest posted batches of samples, metrics and spans into typed tables."""
    return ingest_bodies(
        read_input(spark, data_dir, "request_bodies"),
        resolve_output_dir(spark, out_dir),
    )
