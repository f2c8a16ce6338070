"""Attach breadcrumb trails to errors and find common error precursors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.events import DEFAULT_CATEGORY
from telemill.operators.trails.entries import TRAIL_LENGTH, after_last_clear
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.plans.ordered import OrderedGroups, group_and_sort, running
from telemill.plans.ranking import top_per_group
from telemill.session import materialize
from telemill.sources.inputs import read_input

PROBLEM_SEVERITIES = "('warning', 'error')"


def _build_timeline(
    errors: DataFrame,
    crumbs: DataFrame,
    error_time_col: str,
    crumb_time_col: str,
    switches: DataFrame | None = None,
    by: Sequence[str] = ("install_id",),
) -> OrderedGroups:
    """Order each group's errors, breadcrumbs (`_crumb`) and user switches (`_switch`) by time, errors last on ties."""
    fields = ", ".join(
        name for name in crumbs.columns if name not in (*by, crumb_time_col)
    )
    crumb_rows = crumbs.selectExpr(
        *by,
        f"{crumb_time_col} AS _at",
        "false AS _is_error",
        "crumb_id AS _id",
        f"struct({fields}) AS _crumb",
    )
    error_rows = errors.selectExpr(
        "*", f"{error_time_col} AS _at", "true AS _is_error", "capture_id AS _id"
    )
    events = crumb_rows.unionByName(error_rows, allowMissingColumns=True)
    if switches is not None:
        switch_expr = "struct(switched_at, switch_id) AS _switch"
        switch_rows = switches.selectExpr(
            *by,
            "switched_at AS _at",
            "false AS _is_error",
            "switch_id AS _id",
            switch_expr,
        )
        events = events.unionByName(switch_rows, allowMissingColumns=True)
    return group_and_sort(events, by, ["_at", "_is_error", "_id"])


def attach_recent_breadcrumbs(
    errors: DataFrame,
    crumbs: DataFrame,
    error_time_col: str = "occurred_at",
    crumb_time_col: str = "recorded_at",
    length: int = TRAIL_LENGTH,
    switches: DataFrame | None = None,
    by: Sequence[str] = ("install_id",),
) -> DataFrame:
    """Add `recent` to each error: the preceding `length` breadcrumbs in its group, including clears, oldest first.

    Inputs must be deduplicated. The structs hold the remaining columns of `crumbs`. Breadcrumbs are
    numbered and bucketed into overlapping pages of size `2 * length`. Every trail fits in one page,
    so each error joins to a single row of bounded size, even for high-volume installs. If `switches`
    is given, the same pass also adds `switch`, the timestamp and ID of the active user switch.
    """
    scans = {"_number": running("sum", "int(_crumb IS NOT NULL)")}
    extra_columns = []
    if switches is not None:
        scans["switch"], extra_columns = running("max", "_switch"), ["switch"]
    numbered_events = (
        _build_timeline(errors, crumbs, error_time_col, crumb_time_col, switches, by)
        .scan(**scans)
        .rows
    )
    page_expr = f"_number DIV {length}"
    pages = aggregate(
        numbered_events.where("_crumb IS NOT NULL").selectExpr(
            "*", f"explode(array({page_expr}, {page_expr} + 1)) AS _page"
        ),
        [*by, "_page"],
        "sort_array(collect_list(struct(_number, _crumb)))._crumb AS _crumbs",
        "min(_number) AS _first",
    )
    count_expr = f"int(least(_number, {length}))"
    recent_expr = (
        f"slice(_crumbs, int(_number - _first) + 2 - {count_expr}, {count_expr})"
    )
    errors_with_pages = lookup_join(
        numbered_events.where("_is_error").selectExpr("*", f"{page_expr} AS _page"),
        pages,
        [*by, "_page"],
    )
    return errors_with_pages.selectExpr(
        *errors.columns, f"coalesce({recent_expr}, array()) AS recent", *extra_columns
    )


def attach_trails(
    errors: DataFrame,
    crumbs: DataFrame,
    error_time_col: str = "occurred_at",
    crumb_time_col: str = "recorded_at",
    length: int = TRAIL_LENGTH,
    switches: DataFrame | None = None,
) -> DataFrame:
    """Add `trail` to each error: its recent breadcrumbs after the last clear (see `attach_recent_breadcrumbs`)."""
    errors_with_recent = attach_recent_breadcrumbs(
        errors, crumbs, error_time_col, crumb_time_col, length, switches
    )
    return errors_with_recent.withColumn(
        "recent", after_last_clear("recent")
    ).withColumnRenamed("recent", "trail")


def split_work_units(breadcrumbs: DataFrame, captures: DataFrame) -> DataFrame:
    """Split each install's timeline into work units at every clear, and count the problems and errors in each."""
    crumbs = breadcrumbs.select(
        "install_id", "recorded_at", "crumb_id", "is_clear", "severity"
    ).distinct()
    errors = captures.select("install_id", "occurred_at", "capture_id").distinct()
    timeline = _build_timeline(errors, crumbs, "occurred_at", "recorded_at").scan(
        unit_no=running("sum", "IF(_crumb.is_clear, 1, 0)"),
        started=running("max", "NOT _is_error"),
    )
    return aggregate(
        timeline.rows.where("started"),
        ["install_id", "unit_no"],
        "min(_at) FILTER (WHERE NOT _is_error) AS started_at",
        "max(_at) FILTER (WHERE NOT _is_error) AS ended_at",
        "count_if(NOT _crumb.is_clear) AS crumb_count",
        f"count_if(NOT _crumb.is_clear AND _crumb.severity IN {PROBLEM_SEVERITIES}) AS problem_count",
        "count_if(_is_error) AS error_count",
    )


def find_precursors(
    captures: DataFrame, breadcrumbs: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the most frequent trail steps per error class, with their `lift` over the project baseline."""
    errors = captures.select(
        "capture_id", "install_id", "occurred_at", "project_id", "exception_class"
    ).distinct()
    crumbs = breadcrumbs.selectExpr(
        "install_id",
        "recorded_at",
        "crumb_id",
        "is_clear",
        "regexp_replace(message, '[0-9]+', '#') AS step",
    )
    # Add a null step to every error so that the same aggregation also produces the totals.
    steps = attach_trails(errors, crumbs.distinct()).selectExpr(
        "project_id",
        "exception_class",
        "explode(array_distinct(concat(trail.step, array(NULL)))) AS step",
    )
    class_key = ["project_id", "exception_class"]
    class_counts = materialize(
        aggregate(steps, [*class_key, "step"], "count(*) AS event_count")
    )
    project_counts = aggregate(
        class_counts, ["project_id", "step"], "sum(event_count) AS project_hits"
    )
    top_steps = top_per_group(
        class_counts.where("step IS NOT NULL"),
        class_key,
        ["event_count DESC", "step"],
        top_n,
    )
    for totals, join_key in (
        (
            class_counts.where("step IS NULL").selectExpr(
                *class_key, "event_count AS class_events"
            ),
            class_key,
        ),
        (project_counts, ["project_id", "step"]),
        (
            project_counts.where("step IS NULL").selectExpr(
                "project_id", "project_hits AS project_events"
            ),
            ["project_id"],
        ),
    ):
        top_steps = lookup_join(top_steps, totals, join_key)
    return top_steps.selectExpr(
        *class_key,
        "rank",
        "step",
        "event_count",
        "event_count / class_events AS share",
        "(event_count / class_events) / (project_hits / project_events) AS lift",
    )


def error_breadcrumb_trails(
    spark: SparkSession, data_dir: str, trail_length: int = TRAIL_LENGTH
) -> DataFrame:
    """Return each error with up to `trail_length` preceding breadcrumbs (30 by default)."""
    errors = read_input(spark, data_dir, "error_captures").select(
        "capture_id", "install_id", "occurred_at"
    )
    crumbs = read_input(spark, data_dir, "breadcrumbs").selectExpr(
        "install_id",
        "recorded_at",
        "crumb_id",
        "is_clear",
        f"coalesce(category, '{DEFAULT_CATEGORY}') AS category",
        "message",
    )
    return attach_trails(
        errors.distinct(), crumbs.distinct(), length=trail_length
    ).selectExpr(
        "capture_id",
        "trail.crumb_id AS crumb_ids",
        "trail.category AS categories",
        "try_element_at(trail, -1).message AS last_message",
    )


def breadcrumb_work_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split breadcrumbs into work units at every clear and count the errors in each."""
    return split_work_units(
        read_input(spark, data_dir, "breadcrumbs"),
        read_input(spark, data_dir, "error_captures"),
    )


def error_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five steps that most often precede each error class, with their lift."""
    return find_precursors(
        read_input(spark, data_dir, "error_captures"),
        read_input(spark, data_dir, "breadcrumbs"),
    )
