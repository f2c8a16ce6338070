"""Sessionization of each install's activity, used to measure crash-free sessions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.times import MINUTE, micros_between, period_number
from telemill.operators.reports.files import IS_SIGNAL_REPORT
from telemill.plans.columns import aggregate
from telemill.session import resolve_output_dir
from telemill.sources.inputs import read_input
from telemill.sources.schemas import EVENT_TIME_COLUMNS
from telemill.sources.tables import Table

SESSION_TIMEOUT = 30 * MINUTE
# Tables in which every row counts as activity, mapped to their deduplication key, if any.
ACTIVITY_TABLES = {
    "breadcrumbs": "crumb_id",
    "timings": None,
    "metric_captures": None,
    "spans": None,
    "error_captures": "capture_id",
}

_INSTALL_KEY = ["project_id", "install_id"]


def union_activity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per activity record in `ACTIVITY_TABLES` and per crash in `report_files`."""

    def select_activity(name: str, dedup_key: str | None) -> DataFrame:
        release_expr = (
            "release_version"
            if "release_version" in tables[name].columns
            else "string(NULL) AS release_version"
        )
        columns = [
            *_INSTALL_KEY,
            f"{EVENT_TIME_COLUMNS[name]} AS active_at",
            release_expr,
            f"'{name}' AS origin",
        ]
        if dedup_key:
            return (
                tables[name].selectExpr(*columns, dedup_key).distinct().drop(dedup_key)
            )
        return tables[name].selectExpr(*columns)

    crashes = aggregate(
        tables["report_files"].where(f"{IS_SIGNAL_REPORT} AND written_at IS NOT NULL"),
        [*_INSTALL_KEY, "file_path"],
        "min(written_at) AS active_at",
    ).selectExpr(
        *_INSTALL_KEY,
        "active_at",
        "string(NULL) AS release_version",
        "'crashes' AS origin",
    )
    return reduce(
        DataFrame.unionByName,
        [select_activity(*table) for table in ACTIVITY_TABLES.items()],
        crashes,
    )


def build_sessions(activity: DataFrame, max_gap: int = SESSION_TIMEOUT) -> DataFrame:
    """Split each install's `activity` into sessions at gaps longer than `max_gap` microseconds.

    No such gap fits inside a time slot of that length, so slots are pre-aggregated before the shuffle.
    The window then sees one row per slot, at most 48 a day by default, however busy the install is.
    """
    slots = aggregate(
        activity.withColumn("slot", period_number("active_at", length=max_gap)),
        [*_INSTALL_KEY, "slot"],
        "min(active_at) AS started_at",
        "max(active_at) AS ended_at",
        "max(struct(active_at, release_version)) FILTER (WHERE release_version IS NOT NULL) AS latest",
        "count(*) AS activity_count",
        "count_if(origin = 'error_captures') AS error_count",
        "count_if(origin = 'crashes') AS crash_count",
    )
    install_window = f"OVER (PARTITION BY {', '.join(_INSTALL_KEY)} ORDER BY slot)"
    with_gaps = slots.selectExpr(
        "*",
        f"{micros_between.sql(f'lag(ended_at) {install_window}', 'started_at')} AS pause",
    )
    return aggregate(
        with_gaps.selectExpr(
            "*", f"count_if(pause > {max_gap}) {install_window} AS session"
        ),
        [*_INSTALL_KEY, "session"],
        "min(started_at) AS started_at",
        "max(ended_at) AS ended_at",
        "max(latest).release_version AS release_version",
        *(
            f"sum({column}) AS {column}"
            for column in ("activity_count", "error_count", "crash_count")
        ),
    ).drop("session")


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions from the activity tables and report files in an input directory."""
    tables = {
        name: read_input(spark, data_dir, name)
        for name in (*ACTIVITY_TABLES, "report_files")
    }
    return build_sessions(union_activity(tables))


def install_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each install's sessions, with their release and their counts of errors and fatal crashes."""
    return (
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/sessions")
        .write(read_sessions(spark, data_dir))
        .read()
    )
