"""A shared outbox that stores outgoing samples, metrics, readings, traces and changes as complete request bodies.

    batch_outbox/bodies/endpoint=spans/write=1f3a9c0e/project_id=7/part-00000.jsonl
    batch_outbox/index/spans

A body becomes visible once it is committed to its endpoint's index. `read_outbox` returns the file,
offset and length that a sender needs to post it. When late-arriving rows change a body, it is rewritten
in full under the next `revision` and replaces the previous version.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, from_json, lit

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.json_values import with_member
from telemill.functions.times import format_millis, utc_day
from telemill.operators.changes.log import merge_input_changes
from telemill.operators.latency.samples import performance_sample_flush
from telemill.operators.metrics.business import custom_metric_flush
from telemill.operators.metrics.hosts import infrastructure_metric_flush
from telemill.operators.settings import FLUSH_SECONDS
from telemill.operators.traces.export import slow_trace_export
from telemill.operators.traces.spans import SLOW_TRACE_MS
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.joins import lookup_join
from telemill.session import run_concurrently, resolve_output_dir
from telemill.sources.days import filter_by_days
from telemill.sources.document_files import read_parts, write_documents
from telemill.sources.files import StoragePath
from telemill.sources.loads import DEFAULT_SOURCE
from telemill.sources.tables import DailyTable, Table

BODY_KEY = {
    "install_id": "BIGINT",
    "minute": "TIMESTAMP",
    "trace_id": "STRING",
    "change_id": "BIGINT",
}


@dataclass(frozen=True)
class OutboxRoute:
    """An endpoint's mapping from `BODY_KEY` to batch columns, and its JSON field names for items, time and value."""

    key: Mapping[str, str]
    items: str | None
    time: str
    value: str | None


_PER_INSTALL_KEY = {"install_id": "install_id", "minute": "flush_minute"}
ROUTES = {
    "performance_samples": OutboxRoute(
        {"minute": "period_started_at"},
        "samples",
        "period_started_at",
        "duration_sum_ms",
    ),
    "custom_metrics": OutboxRoute(_PER_INSTALL_KEY, "metrics", "recorded_at", "value"),
    "infrastructure_metrics": OutboxRoute(
        _PER_INSTALL_KEY, "metrics", "recorded_at", "value"
    ),
    "spans": OutboxRoute(
        {"trace_id": "trace_id"}, "spans", "started_at", "duration_ms"
    ),
    "changes": OutboxRoute({"change_id": "change_id"}, None, "occurred_at", None),
}

_OUTBOX_KEY = ["endpoint", "project_id", *BODY_KEY]


def build_change_documents(change_log: DataFrame) -> DataFrame:
    """Add each change's JSON request body as `value`. The details JSON is passed through unchanged."""
    json_expr = f"""to_json(struct(kind, title, environment, {format_millis.sql("occurred_at")} AS occurred_at,
        service, actor, url, idempotency_key AS id), map('ignoreNullFields', 'true'))"""
    return change_log.withColumns(
        {
            "value": with_member(json_expr, "details_json", key="details"),
            "day": utc_day("occurred_at"),
        }
    )


def _select_body_parts(batches: DataFrame, endpoint: str) -> DataFrame:
    key_exprs = (
        f"CAST({ROUTES[endpoint].key.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in BODY_KEY.items()
    )
    part_expr = "part" if "part" in batches.columns else "0L AS part"
    return batches.selectExpr(
        f"'{endpoint}' AS endpoint", "project_id", *key_exprs, "day", part_expr, "value"
    )


def export_bodies(spark: SparkSession, out_dir: str, endpoint: str) -> None:
    """Incrementally export an endpoint's table in `batches/`, or the change log, to the outbox.

    Reads only the days written since the last export and writes only new or changed bodies.
    If the export fails, its uncommitted files are removed.
    """
    outbox_dir = f"{out_dir}/batch_outbox"
    is_change_log = endpoint == "changes"
    source_table = Table(
        spark,
        f"{out_dir}/change_log" if is_change_log else f"{out_dir}/batches/{endpoint}",
    )
    index = Table(spark, f"{outbox_dir}/index/{endpoint}")
    previous_commit = index.last_commit()
    revision = source_table.last_commit().number
    if previous_commit.includes(revision):
        return
    if is_change_log:
        parts = _select_body_parts(
            build_change_documents(source_table.read()), endpoint
        )
        existing_entries = index.read() if previous_commit.number else None
    else:
        changed_days = DailyTable(spark, source_table.path).days_changed_since(
            previous_commit.last_load or 0
        )
        parts = _select_body_parts(
            filter_by_days(source_table.read(), changed_days), endpoint
        )
        index = DailyTable(spark, index.path, changed_days)
        existing_entries = (
            filter_by_days(index.read(), changed_days)
            if previous_commit.number
            else None
        )

    bodies = aggregate(
        parts,
        _OUTBOX_KEY,
        "count(*) AS parts",
        "bit_xor(xxhash64(part, value)) AS checksum",
    )
    version_key = [*_OUTBOX_KEY, "checksum"]
    changed_bodies = (
        bodies
        if existing_entries is None
        else lookup_join(
            bodies, existing_entries.where("part = 0"), version_key, "left_anti"
        )
    )
    write_dir = f"bodies/endpoint={endpoint}/write={uuid.uuid4().hex}"
    parts_to_write = lookup_join(
        parts, changed_bodies, _OUTBOX_KEY, "inner"
    ).selectExpr(
        "*",
        f"{revision}L AS revision",
        f"concat('{write_dir}/project_id=', project_id) AS folder",
    )
    index_entries = write_documents(parts_to_write, _OUTBOX_KEY, outbox_dir)
    if existing_entries is not None:
        index_entries = index_entries.unionByName(
            lookup_join(existing_entries, bodies, version_key, "left_semi")
        )
    try:
        index.write(index_entries, revision)
    finally:
        if index.last_commit().number == previous_commit.number:
            StoragePath(spark, f"{outbox_dir}/{write_dir}").remove()


def _read_outbox_index(spark: SparkSession, out_dir: str) -> DataFrame:
    tables = [
        Table(spark, f"{out_dir}/batch_outbox/index/{endpoint}") for endpoint in ROUTES
    ]
    existing_tables = [table for table in tables if table.exists()]
    return reduce(
        DataFrame.unionByName, (table.read() for table in existing_tables or tables)
    )


def read_outbox(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row per body with its endpoint, project, key, file `path`, and byte `offset` and `length`.

    Senders can use `revision` as a per-endpoint high-water mark and resume with higher revisions.
    """
    bodies = aggregate(
        _read_outbox_index(spark, out_dir),
        [*_OUTBOX_KEY, "day", "revision", "file"],
        "min(offset)",
        "sum(length)",
    )
    path = concat(lit(f"{out_dir}/batch_outbox/"), "file")
    return bodies.withColumn("file", path).toDF(
        *_OUTBOX_KEY, "day", "revision", "path", "offset", "length"
    )


def summarize_bodies(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read each body back from its file and summarize its items. Large bodies are parsed one part at a time."""

    def build_field_name_expr(attribute: str) -> str:
        field_names = {
            endpoint: getattr(route, attribute) for endpoint, route in ROUTES.items()
        }
        return f"CASE endpoint {' '.join(f"WHEN '{e}' THEN '{name}'" for e, name in field_names.items() if name)} END"

    # Make each part valid JSON: parts after the first start with a comma, and only the last has the closing brackets.
    part_json_expr = """CASE WHEN endpoint = 'changes' THEN concat('{"items":[', value, ']}')
        ELSE concat(IF(part = 0, value, concat('{"items":[', substr(value, 2))), IF(part + 1 < parts, ']}', '')) END"""
    array_fields = [
        "items",
        *sorted({route.items for route in ROUTES.values() if route.items}),
    ]
    schema = ", ".join(f"{name} ARRAY<MAP<STRING, STRING>>" for name in array_fields)
    parts = read_parts(
        _read_outbox_index(spark, out_dir), f"{out_dir}/batch_outbox"
    ).selectExpr(*_OUTBOX_KEY, f"{part_json_expr} AS text")
    items = with_columns_no_pushdown(
        parts, body=from_json(limit_json_depth("text"), schema)
    ).selectExpr(
        *_OUTBOX_KEY,
        f"explode(coalesce({', '.join(f'body.{name}' for name in array_fields)})) AS item",
    )
    return aggregate(
        items,
        _OUTBOX_KEY,
        "count(*) AS item_count",
        "sort_array(array_distinct(flatten(collect_set(map_keys(item))))) AS item_keys",
        f"min(item[{build_field_name_expr('time')}]) AS first_time",
        f"sum(double(item[{build_field_name_expr('value')}])) AS value_sum",
    )


def batch_outbox_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Collection[date] = (),
    flush_seconds: int = FLUSH_SECONDS,
    threshold_ms: float = SLOW_TRACE_MS,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Write all outgoing batches, traces and changes to the outbox as request bodies, and return a summary of each."""
    resolved_dir = resolve_output_dir(spark, out_dir)
    flush_kwargs = {"days": days, "flush_seconds": flush_seconds, "source": source}
    jobs = {
        "performance_samples": partial(performance_sample_flush, **flush_kwargs),
        "custom_metrics": partial(custom_metric_flush, **flush_kwargs),
        "infrastructure_metrics": partial(infrastructure_metric_flush, **flush_kwargs),
        "spans": partial(
            slow_trace_export, days=days, threshold_ms=threshold_ms, source=source
        ),
        "changes": merge_input_changes,
    }

    def export_endpoint(endpoint: str) -> None:
        jobs[endpoint](spark, data_dir, resolved_dir)
        export_bodies(spark, resolved_dir, endpoint)

    run_concurrently(spark, [partial(export_endpoint, endpoint) for endpoint in ROUTES])
    return summarize_bodies(spark, resolved_dir)
