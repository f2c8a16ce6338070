"""Recover fatal-signal crashes as events at the next app launch and group them by stack signature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.frames import app_frames, parse_frames
from telemill.functions.json_values import (
    as_object_text,
    as_string,
    member,
    object_elements,
    parse_array,
)
from telemill.functions.rule import quote
from telemill.functions.times import SECOND, parse_utc
from telemill.operators.errors.events import to_event_rows, event_table
from telemill.operators.errors.users import with_signed_in_user
from telemill.operators.reports.files import (
    IS_SIGNAL_REPORT,
    IS_TRAIL,
    SIGNAL_LINES,
    SIGNAL_NAME,
    signal_event_columns,
)
from telemill.operators.settings import with_settings
from telemill.plans.columns import aggregate
from telemill.plans.ordered import as_of_join, running
from telemill.plans.ranking import first_per_group
from telemill.session import resolve_output_dir
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.tables import KeyedTable, write_all

SIGNATURE_FRAMES = 3

_SIGNAL_PATH_PATTERN = quote(r"\Apending/signal-([0-9]{1,3})-([0-9]{1,11})\.txt\z")


def read_trails(files: DataFrame) -> DataFrame:
    """Parse breadcrumb files into a `trail` column, keeping those with a non-empty JSON array of objects."""
    category, message, level, timestamp = (
        as_string.sql(member.sql("entry", key=key))
        for key in ("category", "message", "level", "timestamp")
    )
    breadcrumb = f"""struct({category} AS category, {message} AS message, {level} AS level,
        {parse_utc.sql(timestamp, fraction=True)} AS timestamp,
        {as_object_text.sql(member.sql("entry", key="data"))} AS data)"""
    trail = f"transform({object_elements.sql(parse_array.sql('parsable'))}, entry -> {breadcrumb})"
    trail_files = files.where(IS_TRAIL).withColumn(
        "parsable", limit_json_depth("file_text")
    )
    return trail_files.selectExpr(
        *files.columns, f"explode(array({trail})) AS trail"
    ).where("size(trail) > 0")


def recover_crashes(files: DataFrame, user_switches: DataFrame) -> DataFrame:
    """Convert readable signal reports to events, adding the user at launch and the crashed run's breadcrumbs.

    Breadcrumbs written after the crash belong to a later run. A one-second tolerance allows for coarse file timestamps.
    """
    crashes = files.where(f"{IS_SIGNAL_REPORT} AND file_text IS NOT NULL")
    launches = crashes.select("file_id", "install_id", "launched_at", "written_at")
    users = with_signed_in_user(
        launches, user_switches, "launched_at", "file_id"
    ).select("file_id", "signed_in_user")
    trails = as_of_join(
        launches.where("written_at IS NOT NULL"),
        read_trails(files.where("written_at IS NOT NULL")),
        ["install_id", "launched_at"],
        probe_at=f"unix_micros(written_at) + {SECOND}",
        event_at="unix_micros(written_at)",
        newest=running("max", "struct(file_id, trail)"),
    ).select("file_id", "newest.trail")
    return (
        crashes.join(users, "file_id")
        .join(trails, "file_id", "left")
        .selectExpr(
            "file_id",
            "project_id",
            "install_id",
            *signal_event_columns(user="signed_in_user", breadcrumbs="trail"),
            f"try_cast(regexp_extract(file_path, {_SIGNAL_PATH_PATTERN}, 1) AS INT) AS signal_number",
            f"timestamp_seconds(try_cast(regexp_extract(file_path, {_SIGNAL_PATH_PATTERN}, 2) AS BIGINT)) AS crashed_at",
        )
    )


def store_crashes(
    files: DataFrame, user_switches: DataFrame, out_dir: str
) -> DataFrame:
    """Write recovered crashes to the event table, quarantine unreadable files and return all stored crashes.

    `files` is the `report_files` table or the result of `read_report_folder`.
    """
    spark = files.sparkSession
    events = event_table(spark, out_dir)
    unreadable = files.where(f"{IS_SIGNAL_REPORT} AND file_text IS NULL").withColumn(
        "reason", lit("unreadable")
    )
    write_all(
        {
            KeyedTable(
                spark, f"{out_dir}/quarantine/signal_reports", ["file_id"]
            ): unreadable,
            events: to_event_rows(
                recover_crashes(files, user_switches), "signal", "file_id"
            ),
        }
    )
    return events.read().where("source = 'signal'")


def group_crashes(files: DataFrame, projects: DataFrame) -> DataFrame:
    """Group crashes by signal and `signature` (the top app frames), deduplicating files by install and path."""
    crashes = with_settings(
        files.where(f"{IS_SIGNAL_REPORT} AND file_text IS NOT NULL"),
        projects,
        "executable_name",
    )
    symbols = (
        f"{app_frames.sql(parse_frames.sql(SIGNAL_LINES), 'executable_name')}.symbol"
    )
    crashes_with_signature = crashes.selectExpr(
        "*",
        f"{SIGNAL_NAME} AS signal_name",
        f"array_join(slice({symbols}, 1, {SIGNATURE_FRAMES}), ' < ') AS signature",
    )
    return aggregate(
        first_per_group(
            crashes_with_signature, ["install_id", "file_path"], ["file_id"]
        ),
        ["project_id", "signal_name", "signature"],
        "count(*) AS crash_count",
        "count(DISTINCT install_id) AS install_count",
        "min(written_at) AS first_written_at",
        "max(written_at) AS last_written_at",
    )


def signal_crash_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert raw fatal-signal files to complete events and write them to the event table."""
    files = read_input(spark, data_dir, "report_files")
    user_switches = read_input(spark, data_dir, "user_switches")
    return store_crashes(
        files, user_switches, resolve_output_dir(spark, out_dir)
    ).selectExpr(
        "source_id AS file_id",
        "exception_class",
        "message",
        "backtrace.method AS frames",
        "signal_number",
        "crashed_at",
        "occurred_at",
        "user.id AS user_id",
        "coalesce(breadcrumbs.message, array()) AS trail",
    )


def signal_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group crashes by signal and top app frames, since their messages are too generic to group on."""
    return group_crashes(
        read_input(spark, data_dir, "report_files"), read_projects(spark, data_dir)
    )
