"""Incremental daily load of metrics, host readings and latency samples, including late-arriving data.

Entries have no ids, and identical rows all count. Each is therefore stored with its `source` and a
row hash, and a run appends only the entries not already stored from that source. Each append is one
commit, numbered by the `addition` column. Samples and the report are derived from the stored entries
and checkpoint the last `addition` they processed, so a run can be safely interrupted at any point.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from telemill.functions.numbers import finite_or_null, metric_value
from telemill.functions.times import SECOND, period_start, utc_day
from telemill.operators.latency.samples import (
    SAMPLE_KEY,
    merge_calls,
    sample_table,
    tracked_calls,
    with_period,
)
from telemill.operators.metrics.hosts import select_valid_readings
from telemill.operators.settings import FLUSH_SECONDS, enabled
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.session import run_concurrently, materialize_as_table, resolve_output_dir
from telemill.sources.days import (
    collect_arrival_days,
    arrival_day_predicate,
    split_into_commits,
    filter_by_days_of,
)
from telemill.sources.inputs import read_projects
from telemill.sources.journal import (
    diff_row_counts,
    with_row_identity,
    expand_missing_rows,
)
from telemill.sources.loads import DEFAULT_SOURCE, LoadOptions, unseen_input
from telemill.sources.tables import AppendTable, KeyedTable, Table

DAYS_PER_COMMIT = 7

_PARTITION_KEY = ["project_id", "day"]
_LOAD_KEY = [*_PARTITION_KEY, "load_day"]


def _select_valid_metrics(captures: DataFrame, projects: DataFrame) -> DataFrame:
    parsed = with_columns_no_pushdown(
        enabled(captures, projects), value=metric_value("value_text")
    )
    return parsed.where("value IS NOT NULL").drop("value_text")


def _select_valid_readings(readings: DataFrame, projects: DataFrame) -> DataFrame:
    valid = select_valid_readings(enabled(readings, projects)).drop(
        "hostname", "server_name"
    )
    return valid.withColumn("recorded_at", period_start("recorded_at", length=SECOND))


@dataclass(frozen=True)
class StoreSpec:
    """Load config for an input table: its valid-entry selector, value column, and whether it feeds samples."""

    entries: Callable[[DataFrame, DataFrame], DataFrame]
    value: str
    sampled: bool = False


STORE_SPECS = {
    "metric_captures": StoreSpec(_select_valid_metrics, "value"),
    "host_readings": StoreSpec(_select_valid_readings, "reading"),
    "timings": StoreSpec(tracked_calls, "duration_ms", sampled=True),
}


def _add(
    table: AppendTable, entries: DataFrame, source: str, arrival_predicate: str
) -> None:
    """Append the entries matching `arrival_predicate`, excluding those already stored from this source."""
    commit = table.last_commit()
    new_entries = entries.where(arrival_predicate)
    if commit.number:
        existing = (
            filter_by_days_of(table.read(), new_entries)
            .where(arrival_predicate)
            .where(col("source") == source)
        )
        new_entries = (
            new_entries
            if existing.isEmpty()
            else materialize_as_table(
                expand_missing_rows(diff_row_counts(new_entries, existing))
            )
        )
        if new_entries.isEmpty():
            return
    load_number = (commit.last_load or 0) + 1
    table.write(new_entries.withColumn("addition", lit(load_number)), load_number)


def _update_derived_table(
    target: Table, entries_table: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply `transform` to the entries appended since `target`'s checkpoint and write the result to `target`."""
    checkpoint = target.last_commit().last_load or 0
    latest_load = entries_table.last_commit().last_load
    if checkpoint < latest_load:
        target.write(
            transform(entries_table.read().where(f"addition > {checkpoint}")),
            latest_load,
        )


def _build_sample_history(calls: DataFrame, flush_seconds: int) -> DataFrame:
    """Return one version per sample and load, with the cumulative `value` valid from `load_day` until `changed_on`."""
    partial_sums = aggregate(
        with_period(calls, flush_seconds),
        [*SAMPLE_KEY, "day", "load_day"],
        "count(*) AS entries",
        "sum(duration_ms) AS part_ms",
    )
    load_window = f"OVER (PARTITION BY {', '.join(SAMPLE_KEY)}, day ORDER BY load_day)"
    return partial_sums.selectExpr(
        *_LOAD_KEY,
        "entries",
        f"sum(part_ms) {load_window} AS value",
        f"lead(load_day) {load_window} AS changed_on",
    )


def _build_load_report(
    spec: StoreSpec, entries: DataFrame, flush_seconds: int
) -> DataFrame:
    """Return the stored totals for each project and day as of each of its loads.

    Sums are computed over the row versions current at each load. A running sum would be wrong,
    because a single NaN removes a previously counted sample from the total.
    """
    if spec.sampled:
        versions = _build_sample_history(entries, flush_seconds)
    else:
        versions = entries.selectExpr(
            *_LOAD_KEY,
            "1 AS entries",
            f"{spec.value} AS value",
            "date(NULL) AS changed_on",
        )
    version_totals = aggregate(
        versions,
        [*_LOAD_KEY, "changed_on"],
        "sum(entries) AS entries",
        "count(*) AS row_count",
        f"sum({finite_or_null.sql('value')}) AS value",
    ).withColumnRenamed("load_day", "added_on")
    load_days_expr = f"collect_set(added_on) OVER (PARTITION BY {', '.join(_PARTITION_KEY)}) AS loads"
    totals_by_load = version_totals.selectExpr("*", load_days_expr).selectExpr(
        "*", "explode(loads) AS load_day"
    )
    current_filter = "FILTER (WHERE changed_on IS NULL OR load_day < changed_on)"
    return aggregate(
        totals_by_load.where("added_on <= load_day"),
        _LOAD_KEY,
        "sum(entries) FILTER (WHERE added_on = load_day) AS entries_added",
        "sum(entries) AS entries_stored",
        f"sum(row_count) {current_filter} AS rows_stored",
        f"coalesce(sum(value) {current_filter}, 0D) AS value_sum",
    )


def load_arrivals(
    family: str,
    df: DataFrame,
    projects: DataFrame,
    out_dir: str,
    source: str = DEFAULT_SOURCE,
    flush_seconds: int = FLUSH_SECONDS,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Append `df` to `loaded/<family>` for a family in `STORE_SPECS`, and return the report of all its loads.

    Loads are idempotent per `source`: rows replayed under the same source are skipped, but are appended
    under a different one. A backlog is committed in batches of `days_per_commit` loads, which does not
    affect the stored data or the report. Keep `flush_seconds` constant for a given output directory.
    """
    spark, spec = df.sparkSession, STORE_SPECS[family]
    table = AppendTable(spark, f"{out_dir}/loaded/{family}", split_by="day")
    samples = sample_table(spark, f"{out_dir}/loaded/samples")
    report = KeyedTable(spark, f"{out_dir}/load_reports/{family}", _LOAD_KEY)
    entries = spec.entries(
        with_row_identity(df, LoadOptions(source)), projects
    ).withColumn("load_day", utc_day("received_at"))
    for days in split_into_commits(collect_arrival_days(df), days_per_commit):
        _add(table, entries, source, arrival_day_predicate(days))
        if spec.sampled:
            _update_derived_table(
                samples,
                table,
                lambda new_entries: merge_calls(samples, new_entries, flush_seconds),
            )
    _update_derived_table(
        report,
        table,
        lambda new_entries: _build_load_report(
            spec, filter_by_days_of(table.read(), new_entries), flush_seconds
        ),
    )
    return report.read().select(lit(family).alias("family"), "*")


def telemetry_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    flush_seconds: int = FLUSH_SECONDS,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Incrementally load metrics, readings and samples by arrival day, and return a report of every load."""
    output_dir = resolve_output_dir(spark, out_dir)
    projects = read_projects(spark, data_dir)

    def load_family(family: str) -> DataFrame:
        with unseen_input(
            spark,
            data_dir,
            family,
            f"{output_dir}/seen_files/loaded/{family}",
            LoadOptions(source),
        ) as df:
            return load_arrivals(
                family, df, projects, output_dir, source, flush_seconds
            )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(load_family, family) for family in STORE_SPECS]
        ),
    )
