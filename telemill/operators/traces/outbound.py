"""Outbound HTTP requests: trace header propagation and per-host health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.json_values import as_integer, member, parse_object
from telemill.functions.numbers import finite_or_null
from telemill.functions.patterns import matches_pattern
from telemill.functions.routes import request_name, url_host
from telemill.functions.times import utc_day
from telemill.functions.tracing import traceparent
from telemill.operators.settings import with_settings
from telemill.operators.traces.spans import deduplicate_spans
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.joins import lookup_join
from telemill.sources.inputs import read_input, read_projects


def _propagation_targets_sql(kind: str) -> str:
    return f"filter(propagation_targets, rule -> rule.kind = '{kind}' AND rule.target IS NOT NULL).target"


def propagate_headers(spans: DataFrame, projects: DataFrame) -> DataFrame:
    """Return each outbound request's host, name and `traceparent` (null if propagation is not allowed).

    A project with no targets configured propagates to all hosts. A 'host' target matches that host and
    its subdomains, and a 'pattern' target matches any host containing the pattern. Matching fails closed:
    a pattern that is invalid or too expensive for a host (see `matches_pattern`) does not match.
    """
    requests = with_columns_no_pushdown(
        spans.where("kind = 'http'"), host=url_host("url")
    )
    # Evaluate the rules only once per distinct project and host.
    hosts = with_settings(
        requests.select("project_id", "host").distinct(),
        projects.where("propagate_traces"),
        "propagation_targets IS NULL AS everywhere",
        f"array_remove(transform({_propagation_targets_sql('host')}, name -> regexp_replace(lower(name), '^[.]', '')), '') AS domains",
        f"array_distinct({_propagation_targets_sql('pattern')}) AS patterns",
    )
    is_allowlisted = "everywhere OR exists(domains, domain -> endswith(concat('.', lower(host)), concat('.', domain)))"
    host_patterns = hosts.selectExpr("*", f"{is_allowlisted} AS listed").selectExpr(
        "project_id",
        "host",
        "listed",
        "explode_outer(IF(listed, NULL, patterns)) AS pattern",
    )
    match_results = host_patterns.withColumn(
        "found", matches_pattern(lower("host"), "pattern")
    )
    host_permissions = aggregate(
        match_results, ["project_id", "host"], "bool_or(listed OR found) AS allowed"
    )
    return lookup_join(requests, host_permissions, ["project_id", "host"]).selectExpr(
        "record_id",
        "host",
        f"coalesce(span_name, {request_name.sql('http_method', 'url')}) AS span_name",
        f"IF(allowed, {traceparent.sql('trace_id', 'span_id')}, NULL) AS traceparent",
    )


def aggregate_host_health(spans: DataFrame) -> DataFrame:
    """Aggregate request counts, failures by type and latency per project, destination host and day."""
    requests = with_columns_no_pushdown(
        deduplicate_spans(spans)
        .where("kind = 'http'")
        .withColumn("data_json", limit_json_depth("data_json")),
        status=as_integer(member.sql(parse_object.sql("data_json"), key="status")),
    ).selectExpr(
        "project_id",
        f"lower({url_host.sql('url')}) AS host",
        f"{utc_day.sql('started_at')} AS day",
        "status",
        f"{finite_or_null.sql('duration_ms')} AS finite_ms",
    )
    return aggregate(
        requests,
        ["project_id", "host", "day"],
        "count(*) AS call_count",
        "count_if(status BETWEEN 400 AND 499) AS client_errors",
        "count_if(status BETWEEN 500 AND 599) AS server_errors",
        "count_if(status IS NULL) AS no_response",
        "avg(finite_ms) AS mean_ms",
        "max(finite_ms) AS max_ms",
    )


def trace_header_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trace header for each outbound request whose host is allowed to receive it."""
    return propagate_headers(
        read_input(spark, data_dir, "spans"), read_projects(spark, data_dir)
    )


def outbound_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failure counts and latency for each host that a project calls."""
    return aggregate_host_health(read_input(spark, data_dir, "spans"))
