"""Daily entry point that filters each telemetry family, runs its job and reconciles row counts."""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.times import utc_day
from telemill.operators.changes.log import merge_input_changes
from telemill.operators.errors.events import error_event_build
from telemill.operators.latency.samples import performance_sample_flush
from telemill.operators.metrics.business import custom_metric_flush
from telemill.operators.metrics.hosts import infrastructure_metric_flush
from telemill.operators.settings import (
    ENVIRONMENT_ENABLED,
    FLUSH_SECONDS,
    BREADCRUMBS_ENABLED,
    with_settings,
)
from telemill.operators.traces.export import slow_trace_export
from telemill.operators.traces.spans import SLOW_TRACE_MS
from telemill.operators.trails.entries import TRAIL_LENGTH
from telemill.operators.trails.persist import breadcrumb_trail_persist
from telemill.plans.columns import aggregate
from telemill.session import run_concurrently, resolve_output_dir
from telemill.sources.inputs import validate_input_schemas, read_input, read_projects
from telemill.sources.loads import DEFAULT_SOURCE, compute_input_version
from telemill.sources.schemas import EVENT_TIME_COLUMNS
from telemill.sources.tables import Table

VERDICTS = ("unknown_project", "disabled", "switched_off", "accepted")


@dataclass(frozen=True)
class TelemetryFamily:
    """An input table, its filter conditions, and its job, which applies those filters itself.

    The job is called with the session, the input and output directories, and any run settings that
    match its parameter names.
    """

    name: str
    job: Callable[..., object]
    also_reads: tuple[str, ...] = ()
    copy_id: str | None = None
    environment_test: str = ENVIRONMENT_ENABLED
    switch: str = "true"


FAMILIES = (
    TelemetryFamily(
        "error_captures",
        error_event_build,
        also_reads=("breadcrumbs", "user_switches"),
        copy_id="capture_id",
    ),
    TelemetryFamily(
        "breadcrumbs",
        breadcrumb_trail_persist,
        copy_id="crumb_id",
        environment_test="true",
        switch=BREADCRUMBS_ENABLED,
    ),
    TelemetryFamily("timings", performance_sample_flush, switch="track_performance"),
    TelemetryFamily("metric_captures", custom_metric_flush),
    TelemetryFamily("host_readings", infrastructure_metric_flush),
    TelemetryFamily("spans", slow_trace_export, switch="track_tracing"),
    TelemetryFamily("change_records", merge_input_changes),
)


def count_rows_by_verdict(
    family: TelemetryFamily, df: DataFrame, projects: DataFrame
) -> DataFrame:
    """Count the family's rows per project and day, broken down into duplicates and the four `VERDICTS`."""
    classified = with_settings(
        df, projects, "enabled_environments", f"{family.switch} AS switched_on"
    ).selectExpr(
        "*",
        f"'{family.name}' AS family",
        f"{utc_day.sql(EVENT_TIME_COLUMNS[family.name])} AS day",
        f"""CASE WHEN switched_on IS NULL THEN 'unknown_project' WHEN NOT {family.environment_test} THEN 'disabled'
            WHEN NOT switched_on THEN 'switched_off' ELSE 'accepted' END AS verdict""",
    )
    group_key = ["family", "project_id", "day"]
    dedup_count_expr = (
        f"count(DISTINCT {family.copy_id})" if family.copy_id else "count(*)"
    )
    return aggregate(
        aggregate(
            classified,
            [*group_key, "verdict"],
            "count(*) AS all_rows",
            f"{dedup_count_expr} AS originals",
        ),
        group_key,
        "sum(all_rows) AS rows_in",
        "sum(all_rows - originals) AS repeated",
        *(
            f"sum(IF(verdict = '{verdict}', originals, 0)) AS {verdict}"
            for verdict in VERDICTS
        ),
    )


def _run_family(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run_dir: str,
    settings: dict,
    family: TelemetryFamily,
) -> DataFrame:
    """Run the family's job unless its counts exist. They are written last and act as a completion marker.

    The marker path includes a hash of the input version and settings, so changing either invalidates it.
    """
    run_signature = repr(
        [
            compute_input_version(
                spark, data_dir, [family.name, "projects", *family.also_reads]
            ),
            settings,
        ]
    )
    counts_table = Table(
        spark,
        f"{run_dir}/finished/{family.name}/{hashlib.sha256(run_signature.encode()).hexdigest()[:16]}",
    )
    if not counts_table.exists():
        parameters = inspect.signature(family.job).parameters
        family.job(
            spark,
            data_dir,
            out_dir,
            **{name: settings[name] for name in settings.keys() & parameters},
        )
        counts_table.write(
            count_rows_by_verdict(
                family,
                read_input(spark, data_dir, family.name),
                read_projects(spark, data_dir),
            )
        )
    return counts_table.read()


def telemetry_daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_name: str = "daily",
    days: Collection[date] = (),
    flush_seconds: int = FLUSH_SECONDS,
    threshold_ms: float = SLOW_TRACE_MS,
    trail_length: int = TRAIL_LENGTH,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Run every telemetry family's job and return a report that accounts for every input row.

    Nothing is written unless all inputs pass schema validation. Families run concurrently. Rerunning
    with the same `run_name` reprocesses only the families that are unfinished or whose input has
    changed. Samples, metrics, readings and slow traces are overwritten for `days`. For other days,
    only data not previously received from `source` is added.
    """
    input_tables = {
        "projects",
        *(name for family in FAMILIES for name in (family.name, *family.also_reads)),
    }
    validate_input_schemas(spark, data_dir, sorted(input_tables))
    output_dir = resolve_output_dir(spark, out_dir)
    run_dir = f"{output_dir}/runs/{run_name}"
    settings = {
        "flush_seconds": flush_seconds,
        "threshold_ms": threshold_ms,
        "trail_length": trail_length,
    }
    run_family = partial(
        _run_family,
        spark,
        data_dir,
        output_dir,
        run_dir,
        settings | {"days": sorted(days), "source": source},
    )
    counts = run_concurrently(
        spark, [partial(run_family, family) for family in FAMILIES]
    )
    return (
        Table(spark, f"{run_dir}/report").write(reduce(DataFrame.union, counts)).read()
    )
