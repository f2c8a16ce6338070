"""Classify the files an app finds at launch, and parse stored events and signal reports into events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.events import build_event_columns, frame, stored_event
from telemill.functions.json_values import parse_object
from telemill.plans.columns import with_columns_no_pushdown

IS_STORED_EVENT = "startswith(file_path, 'pending/') AND endswith(file_path, '.json')"
IS_SIGNAL_REPORT = "startswith(file_path, 'pending/') AND endswith(file_path, '.txt')"
IS_REPORT = f"({IS_STORED_EVENT} OR {IS_SIGNAL_REPORT})"
IS_TRAIL = "file_path = 'pending.breadcrumbs.json'"

# Signal report format: the signal name on the first line, then one raw stack frame per line.
SIGNAL_NAME = r"substring_index(file_text, '\n', 1)"
SIGNAL_LINES = (
    rf"array_remove(split(substr(file_text, length({SIGNAL_NAME}) + 2), '\n'), '')"
)


def signal_event_columns(**extra_columns: str) -> list[str]:
    """Build the SQL expressions for a signal report's event columns.

    A crashing process records very little, so the remaining fields come from the next launch.
    """
    return build_event_columns(
        exception_class=f"concat('Signal: ', {SIGNAL_NAME})",
        message=f"concat('Uncaught fatal signal: ', {SIGNAL_NAME})",
        backtrace=f"transform({SIGNAL_LINES}, raw -> {frame.sql('NULL', 'raw', 'false')})",
        occurred_at="launched_at",
        environment="environment",
        release="release_version",
        server_name="server_name",
        context="'{}'",
        tags="'{}'",
        **extra_columns,
    )


def _parse_stored_document() -> Column:
    return parse_object(limit_json_depth(f"IF({IS_STORED_EVENT}, file_text, NULL)"))


def is_corrupt() -> Column:
    """Check whether a report is unreadable or is a stored event that does not parse as a single JSON object."""
    return (
        isnull("file_text") | expr(IS_STORED_EVENT) & _parse_stored_document().isNull()
    )


def parse_reports(reports: DataFrame) -> DataFrame:
    """Add each report's parsed `event` and its `report_kind`: 'event', 'signal', or 'corrupt' if parsing fails."""
    signal_event = expr(
        f"IF(file_text IS NULL, NULL, struct({', '.join(signal_event_columns())}))"
    )
    event = when(
        expr(IS_STORED_EVENT), stored_event(_parse_stored_document())
    ).otherwise(signal_event)
    report_kind = f"CASE WHEN event IS NULL THEN 'corrupt' WHEN {IS_STORED_EVENT} THEN 'event' ELSE 'signal' END"
    return with_columns_no_pushdown(reports, event=event).withColumn(
        "report_kind", expr(report_kind)
    )
