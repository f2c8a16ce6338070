"""Correlate changes with the errors and latency before and after them.

Counts over a time window are computed as the difference of running totals at its boundaries. This
avoids a range join of errors to changes, which would approach a cross join for a busy project.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.numbers import is_finite
from telemill.functions.times import HOUR, period_number
from telemill.operators.changes.log import select_valid_changes
from telemill.operators.errors.issues import build_issue_events
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.plans.ordered import WindowAggregate, as_of_join, running
from telemill.session import materialize
from telemill.sources.inputs import read_input, read_projects

_ENVIRONMENT_KEY = ["project_id", "environment"]
_HOURS_PER_CHUNK = 1000
_CHANGE_COLUMNS = ["change_id", *_ENVIRONMENT_KEY, "occurred_at"]
# Start of the before and after windows, as an offset from the change in window lengths.
_WINDOW_START_EDGES = {"before": -1, "after": 0}


def _scan_from_edges(
    changes: DataFrame,
    events: DataFrame,
    time_col: str,
    window: int,
    **running_aggs: WindowAggregate,
) -> DataFrame:
    """Return one row per change and window `edge` (-1, 0, 1), aggregating all events at or after that edge."""
    edges = changes.selectExpr(*_CHANGE_COLUMNS, "explode(array(-1, 0, 1)) AS edge")
    edge_at = f"unix_micros(occurred_at) + edge * {window}L"
    return as_of_join(
        edges,
        events,
        _ENVIRONMENT_KEY,
        probe_at=f"-({edge_at})",
        event_at=f"-unix_micros({time_col})",
        **running_aggs,
    )


def _between_edges_sql(total_col: str, edge: int) -> str:
    """Build a SQL aggregate over a change's rows for the difference in `total_col` between `edge` and the next."""
    return f"sum(coalesce(CASE edge WHEN {edge} THEN {total_col} WHEN {edge + 1} THEN -{total_col} END, 0))"


def count_errors_around(
    changes: DataFrame, captures: DataFrame, window: int = HOUR
) -> DataFrame:
    """Count the errors in the `window` before each change and in the `window` starting at it."""
    errors = captures.select("capture_id", *_ENVIRONMENT_KEY, "occurred_at").distinct()
    running_aggs = {
        "errors": running("sum", "1"),
        "next_error": running("min", "struct(occurred_at, capture_id)"),
    }
    totals = aggregate(
        _scan_from_edges(changes, errors, "occurred_at", window, **running_aggs),
        _CHANGE_COLUMNS,
        *(
            f"{_between_edges_sql('errors', edge)} AS errors_{side}"
            for side, edge in _WINDOW_START_EDGES.items()
        ),
        "min(next_error.occurred_at) FILTER (WHERE edge = 0) AS next_error_at",
    )
    first_error_at = "IF(errors_after > 0, next_error_at, NULL) AS first_error_at"
    return totals.selectExpr(
        *_CHANGE_COLUMNS, "errors_before", "errors_after", first_error_at
    )


def compare_latency_around(
    changes: DataFrame, timings: DataFrame, window: int = HOUR
) -> DataFrame:
    """Count the calls in the `window` before and after each change, and compute the slowdown ratio.

    Each call is normalized by the geometric mean of its transaction, so a shift in the transaction
    mix is not mistaken for a slowdown. A `slowdown` of 2 means twice as slow.
    """
    transaction_key = [*_ENVIRONMENT_KEY, "transaction_name"]
    calls = timings.where(f"{is_finite.sql('duration_ms')} AND duration_ms > 0")
    baselines = aggregate(calls, transaction_key, "avg(ln(duration_ms)) AS usual")
    totals_by_timestamp = aggregate(
        lookup_join(calls, baselines, transaction_key),
        [*_ENVIRONMENT_KEY, "recorded_at"],
        "count(*) AS calls",
        # Use decimals: subtracting two large floating-point totals would lose most of the precision.
        "sum(CAST(ln(duration_ms) - usual AS DECIMAL(18, 12))) AS excess",
    )
    running_aggs = {name: running("sum", name) for name in ("calls", "excess")}
    totals = aggregate(
        _scan_from_edges(
            changes,
            materialize(totals_by_timestamp),
            "recorded_at",
            window,
            **running_aggs,
        ),
        _CHANGE_COLUMNS,
        *(
            f"{_between_edges_sql(name, edge)} AS {name}_{side}"
            for name in running_aggs
            for side, edge in _WINDOW_START_EDGES.items()
        ),
    )
    mean_before, mean_after = (
        f"try_divide(double(excess_{side}), calls_{side})"
        for side in _WINDOW_START_EDGES
    )
    return totals.selectExpr(
        *_CHANGE_COLUMNS,
        "calls_before",
        "calls_after",
        f"exp({mean_after} - {mean_before}) AS slowdown",
    )


def find_suspect_changes(
    captures: DataFrame, changes: DataFrame, window: int = HOUR
) -> DataFrame:
    """Per issue and environment, count the changes in the `window` up to its first error and pick the latest."""
    issue_key = [*_ENVIRONMENT_KEY, "exception_class", "fingerprint"]
    issues = materialize(
        aggregate(
            build_issue_events(captures, "environment"),
            issue_key,
            "count(*) AS event_count",
            "min(occurred_at) AS first_seen",
        )
    )
    boundary_totals = as_of_join(
        issues.selectExpr("*", "explode(array(true, false)) AS at_end"),
        changes,
        _ENVIRONMENT_KEY,
        probe_at=f"unix_micros(first_seen) - IF(at_end, 0, {window + 1}L)",
        event_at="unix_micros(occurred_at)",
        changes=running("sum", "1"),
        latest=running("max", "struct(occurred_at, change_id, title)"),
    )
    return aggregate(
        boundary_totals,
        issues.columns,
        "sum(coalesce(changes, 0) * IF(at_end, 1, -1)) AS candidate_count",
        "max(latest) AS latest",
    ).selectExpr(
        *issues.columns,
        "candidate_count",
        "IF(candidate_count > 0, latest.change_id, NULL) AS change_id",
        "IF(candidate_count > 0, latest.title, NULL) AS change_title",
    )


def build_hourly_timeline(
    captures: DataFrame, changes: DataFrame, timings: DataFrame
) -> DataFrame:
    """Aggregate errors, changes and calls per project, environment and hour, filling gaps with empty hours."""

    def bucket_by_hour(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
        return df.select(
            *_ENVIRONMENT_KEY,
            period_number(time_col, length=HOUR).alias("hour_number"),
            value_col,
        )

    inputs = [
        bucket_by_hour(captures, "occurred_at", "capture_id").distinct(),
        bucket_by_hour(changes, "occurred_at", "kind"),
        bucket_by_hour(
            timings.where(is_finite("duration_ms")), "recorded_at", "duration_ms"
        ),
    ]
    totals_by_kind = aggregate(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            inputs,
        ),
        [*_ENVIRONMENT_KEY, "hour_number", "kind"],
        "count(capture_id) AS errors",
        "count(kind) AS changes",
        "count(duration_ms) AS calls",
        "sum(duration_ms) AS total_ms",
    )
    active_hours = aggregate(
        totals_by_kind,
        [*_ENVIRONMENT_KEY, "hour_number"],
        """struct(sum(errors) AS error_count, sum(changes) AS change_count, sum(calls) AS call_count,
            try_divide(sum(total_ms), sum(calls)) AS mean_ms,
            sort_array(collect_list(kind)) AS change_kinds) AS activity""",
    )
    # Fill gaps: each active hour also generates the empty hours up to the next active one.
    next_hour = "lead(hour_number) OVER (PARTITION BY project_id, environment ORDER BY hour_number)"
    chunks = active_hours.selectExpr(
        "*", f"coalesce({next_hour} - 1, hour_number) AS quiet_through"
    ).selectExpr(
        "*",
        f"explode(sequence(hour_number, quiet_through, {_HOURS_PER_CHUNK}L)) AS stretch",
    )
    # Repartition before exploding: a bad clock can create a gap of centuries, whose few chunks expand to many rows.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = chunks.repartition(
        num_partitions, *_ENVIRONMENT_KEY, "stretch"
    ).selectExpr(
        "*",
        f"explode(sequence(stretch, least(stretch + {_HOURS_PER_CHUNK - 1}, quiet_through))) AS filled_number",
    )
    empty_activity = "struct(0L AS error_count, 0L AS change_count, 0L AS call_count, NULL AS mean_ms, array() AS change_kinds)"
    return filled.selectExpr(
        *_ENVIRONMENT_KEY,
        f"timestamp_micros(filled_number * {HOUR}) AS hour",
        f"IF(filled_number = hour_number, activity, {empty_activity}) AS activity",
    ).select(*_ENVIRONMENT_KEY, "hour", "activity.*")


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_valid_changes(
        read_input(spark, data_dir, "change_records"), read_projects(spark, data_dir)
    )


def change_error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the errors in the hour before and after each change."""
    return count_errors_around(
        _read_changes(spark, data_dir), read_input(spark, data_dir, "error_captures")
    )


def change_latency_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare call latency in the hour after each change with the hour before."""
    return compare_latency_around(
        _read_changes(spark, data_dir), read_input(spark, data_dir, "timings")
    )


def issue_suspect_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the change that immediately preceded each issue's first error."""
    return find_suspect_changes(
        read_input(spark, data_dir, "error_captures", spread=True),
        _read_changes(spark, data_dir),
    )


def project_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly timeline of changes, errors and latency."""
    captures = read_input(spark, data_dir, "error_captures")
    timings = read_input(spark, data_dir, "timings")
    return build_hourly_timeline(captures, _read_changes(spark, data_dir), timings)
