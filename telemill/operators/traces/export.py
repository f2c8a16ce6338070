"""Assemble recorded spans into finished flows and export the slow ones."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.histogram import BOUNDS_MS
from telemill.functions.json_values import (
    json_line,
    members,
    or_json_null,
    parse_object,
    restore_numbers,
    shield_numbers,
    with_member,
)
from telemill.functions.numbers import to_hundredths
from telemill.functions.routes import request_name, route_name
from telemill.functions.rule import let
from telemill.functions.statements import STATEMENT_KEY, SYSTEM_KEY, database_call
from telemill.functions.times import format_millis, utc_day
from telemill.functions.tracing import span_kind
from telemill.operators.settings import enabled
from telemill.operators.traces.spans import (
    FLOW_KEY,
    HAS_DURATION,
    MAX_FLOW_SPANS,
    SLOW_TRACE_MS,
)
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.joins import lookup_join, bloom_prefilter
from telemill.plans.ranking import first_per_group, top_per_group
from telemill.session import materialize, resolve_output_dir
from telemill.sources.days import collect_distinct_days, filter_by_days
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.loads import DEFAULT_SOURCE, LoadOptions, unseen_input
from telemill.sources.tables import DailyTable, Table, write_all

# Bloom filter size in words: enough to reject nearly all fast flows with four million slow flows in the filter.
_SLOW_FLOW_WORDS = 1 << 19


def select_tracked_spans(spans: DataFrame, projects: DataFrame) -> DataFrame:
    """Select spans with a duration whose project and environment have tracing enabled, and add `strict_privacy`."""
    return enabled(
        spans.where(HAS_DURATION), projects.where("track_tracing"), "strict_privacy"
    )


def select_finished_flows(spans: DataFrame) -> DataFrame:
    """Select each flow's root (`position` 0) and first 499 earlier spans, adding `root_ms` and the root's `day`."""
    deduplicated = first_per_group(spans, ["span_id", *FLOW_KEY], ["record_id"])
    # Cap root and non-root spans separately, before any window has to process an entire flow.
    capped = top_per_group(
        deduplicated, [*FLOW_KEY, "is_root"], ["record_id"], MAX_FLOW_SPANS - 1
    )
    root = f"min(IF(is_root, struct(record_id, duration_ms, started_at), NULL)) OVER (PARTITION BY {', '.join(FLOW_KEY)})"
    on_time_spans = capped.selectExpr("*", f"{root} AS root").where(
        "record_id <= root.record_id"
    )
    return on_time_spans.selectExpr(
        *spans.columns,
        "IF(is_root, 0, rank) AS position",
        "root.duration_ms AS root_ms",
        f"{utc_day.sql('root.started_at')} AS day",
    )


def filter_slow_flows(
    spans: DataFrame, threshold_ms: float = SLOW_TRACE_MS
) -> DataFrame:
    """Return the rows of `select_finished_flows` whose root took at least `threshold_ms`.

    A Bloom filter drops most other flows during the scan.
    """
    slow_roots = spans.where(f"is_root AND duration_ms >= {threshold_ms}")
    # The Bloom filter keeps or drops whole flows, so false positives can still be removed by root duration.
    candidate_spans = bloom_prefilter(
        spans, slow_roots, ", ".join(FLOW_KEY), _SLOW_FLOW_WORDS
    )
    return select_finished_flows(candidate_spans).where(f"root_ms >= {threshold_ms}")


def redact_spans(spans: DataFrame) -> DataFrame:
    """Fill in default span names and build `data` without raw database statements.

    Under `strict_privacy`, names are normalized to routes and non-database fields are dropped from `data`.
    Numbers in `data` keep their original formatting.
    """
    system, statement = (
        f"IF(kind = 'database', {column}, NULL)"
        for column in ("db_system", "db_statement")
    )
    name = let(
        f"coalesce(span_name, {request_name.sql('http_method', 'url')})",
        lambda raw_name: f"IF(strict_privacy, {route_name.sql(raw_name)}, {raw_name})",
    )
    retained_json = f"IF(strict_privacy OR {parse_object.sql('data_json')} IS NULL, NULL, {shield_numbers.sql('data_json')})"
    other_data = f"""map_filter(coalesce({members.sql(f"try_parse_json({retained_json})")}, map()),
        (key, value) -> key NOT IN ('{SYSTEM_KEY}', '{STATEMENT_KEY}'))"""
    database_data = f"""map_filter(
        map('{SYSTEM_KEY}', CAST(call.system AS VARIANT), '{STATEMENT_KEY}', CAST(call.masked AS VARIANT)),
        (key, value) -> value IS NOT NULL)"""
    merged_json = restore_numbers.sql(
        json_line.sql(f"map_concat({other_data}, {database_data})")
    )
    # Fast path: most spans have no `data_json`, so they skip JSON parsing and number restoration.
    data = f"""CASE WHEN data_json IS NOT NULL THEN {merged_json} WHEN coalesce(call.system, call.masked) IS NULL THEN '{{}}'
        ELSE to_json(named_struct('{SYSTEM_KEY}', call.system, '{STATEMENT_KEY}', call.masked),
            map('ignoreNullFields', 'true')) END"""
    depth_limited = spans.withColumn("data_json", limit_json_depth("data_json"))
    return with_columns_no_pushdown(
        depth_limited, call=database_call(system, statement, "data_json")
    ).selectExpr(
        *spans.drop("span_name", "db_system", "db_statement", "data_json").columns,
        f"{name} AS span_name",
        f"{data} AS data",
    )


def _prepare_for_export(slow_spans: DataFrame) -> DataFrame:
    """Redact spans, normalize their kinds and round their durations."""
    return redact_spans(slow_spans).selectExpr(
        *FLOW_KEY,
        "position",
        "span_id",
        "parent_span_id",
        "span_name",
        f"IF(position = 0, 'controller', {span_kind.sql('kind')}) AS kind",
        "started_at",
        f"{to_hundredths.sql('duration_ms')} AS duration_ms",
        "environment",
        "release_version",
        "data",
        "record_id",
        "day",
    )


def build_flow_documents(exported_spans: DataFrame) -> DataFrame:
    """Build one {"trace_id","spans":[...]} JSON document per exported flow as `value`, with the root span first."""
    span_json = f"""to_json(struct(span_id, {or_json_null.sql("parent_span_id")} AS parent_span_id,
        span_name AS name, kind, {format_millis.sql("started_at")} AS started_at, duration_ms, environment,
        {or_json_null.sql("release_version")} AS release))"""
    span = f"struct(position, {with_member.sql(span_json, 'data', key='data')} AS text)"
    flows = aggregate(
        exported_spans,
        ["day", *FLOW_KEY],
        f"array_join(sort_array(collect_list({span})).text, ',') AS spans",
    )
    document = with_member(
        "to_json(struct(trace_id))", "concat('[', spans, ']')", key="spans"
    )
    return flows.select("day", *FLOW_KEY, document.alias("value"))


def _merge_flows(
    stored_spans: DataFrame, exported_spans: DataFrame, input_spans: DataFrame
) -> DataFrame:
    """Merge stored and newly exported flows, deduplicating spans and recomputing their positions.

    A stored flow is dropped if its root is in `input_spans` but not in `exported_spans`, for example
    when an earlier root for the same flow arrives late.
    """
    join_keys = [*FLOW_KEY, "span_id", "record_id"]
    stored_only = lookup_join(stored_spans, exported_spans, join_keys, "left_anti")
    stale_roots = lookup_join(
        stored_only.where("position = 0"),
        input_spans.where("is_root").select(*join_keys),
        join_keys,
        "left_semi",
    )
    merged = exported_spans.unionByName(
        lookup_join(stored_only, stale_roots.select(*FLOW_KEY), FLOW_KEY, "left_anti")
    )
    unranked = merged.selectExpr("*", "position = 0 AS is_root").drop("position", "day")
    return select_finished_flows(unranked).select(*exported_spans.columns)


def export_slow_traces(
    spans: DataFrame,
    projects: DataFrame,
    out_dir: str,
    load: LoadOptions = LoadOptions(),
    threshold_ms: float = SLOW_TRACE_MS,
) -> DataFrame:
    """Write slow flows as a span table and as JSON documents, and return the span table.

    New spans are merged into existing flows without creating duplicates, provided the flow's root
    is in the same load. For late-arriving spans, see `start_trace_assembly`.
    """
    spark = spans.sparkSession
    exported_spans = _prepare_for_export(
        filter_slow_flows(select_tracked_spans(spans, projects), threshold_ms)
    )
    table = Table(spark, f"{out_dir}/slow_spans")
    days = load.replaced_days
    if table.exists():
        exported_spans = materialize(exported_spans)
        days |= collect_distinct_days(exported_spans) | collect_distinct_days(
            table.read(among=spans.where("is_root").select(*FLOW_KEY))
        )
        if not days:
            return table.read()
        exported_spans = _merge_flows(
            filter_by_days(table.read(), days - load.replaced_days),
            exported_spans,
            spans,
        )
    daily_table = DailyTable(spark, table.path, days)
    staged = daily_table.draft(exported_spans)
    documents_table = DailyTable(
        spark, f"{out_dir}/batches/spans", days | collect_distinct_days(staged)
    )
    write_all({documents_table: build_flow_documents(staged.rows), daily_table: staged})
    return table.read()


def evaluate_thresholds(
    spans: DataFrame, captures: DataFrame, thresholds_ms: Sequence[int] = BOUNDS_MS
) -> DataFrame:
    """Compute the finished flows, spans and errors the export would retain, per project and candidate threshold."""
    export_stats = aggregate(
        select_finished_flows(spans),
        FLOW_KEY,
        "count(*) AS exported_rows",
        "max(root_ms) AS root_ms",
    )
    flows = export_stats.join(
        aggregate(spans, FLOW_KEY, "count(*) AS span_rows"), list(FLOW_KEY)
    )
    error_counts = aggregate(
        captures.where("trace_id IS NOT NULL"),
        FLOW_KEY,
        "count(DISTINCT capture_id) AS errors",
    )
    threshold_expr = (
        f"explode(array({', '.join(map(str, thresholds_ms))})) AS threshold_ms"
    )
    flows_by_threshold = flows.join(error_counts, list(FLOW_KEY), "left").selectExpr(
        "*", threshold_expr
    )
    return aggregate(
        flows_by_threshold.selectExpr("*", "int(root_ms >= threshold_ms) AS kept"),
        ["project_id", "threshold_ms"],
        "count(*) AS flow_count",
        "sum(kept) AS flows_kept",
        "sum(kept * exported_rows) AS spans_kept",
        "sum(kept * exported_rows) / sum(span_rows) AS span_share",
        "sum(kept * errors) / sum(errors) AS error_share",
    )


def trace_threshold_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exported span volume and the share of errors that retain a trace for each slow-trace threshold."""
    spans = select_tracked_spans(
        read_input(spark, data_dir, "spans"), read_projects(spark, data_dir)
    )
    return evaluate_thresholds(spans, read_input(spark, data_dir, "error_captures"))


def slow_trace_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Collection[date] = (),
    threshold_ms: float = SLOW_TRACE_MS,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Assemble spans into finished traces and export the slow ones, capped in size and redacted."""
    output_dir = resolve_output_dir(spark, out_dir)
    load = LoadOptions(source, days)
    seen_files_path = f"{output_dir}/seen_files/slow_spans"
    with unseen_input(
        spark,
        data_dir,
        "spans",
        seen_files_path,
        load,
        settings=float(threshold_ms),
        together=FLOW_KEY,
    ) as spans:
        exported_spans = export_slow_traces(
            spans, read_projects(spark, data_dir), output_dir, load, threshold_ms
        )
    return exported_spans.drop(
        "environment", "release_version", "data", "record_id", "day"
    )
