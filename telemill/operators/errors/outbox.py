"""A single outbox for all outgoing error events, each stored as the complete JSON document to post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.events import EVENT_FIELDS, serialize_event
from telemill.functions.json_values import as_string, elements, members, parse_object
from telemill.operators.errors.events import (
    build_events,
    read_captured_events,
    event_table,
    load_events,
)
from telemill.operators.privacy.strict import apply_strict_privacy_to_events
from telemill.operators.reports.crashes import recover_crashes
from telemill.operators.reports.files import IS_STORED_EVENT, IS_TRAIL
from telemill.operators.reports.uploads import assign_upload_order, with_stored_document
from telemill.operators.trails.context import ContextStore
from telemill.operators.trails.entries import TRAIL_LENGTH
from telemill.plans.columns import with_columns_no_pushdown
from telemill.plans.ranking import first_per_group
from telemill.session import materialize_as_table, resolve_output_dir
from telemill.sources.days import filter_by_days
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.tables import DailyTable, KeyedTable, write_all

# Captures are keyed by id. Reports are keyed by path, because every launch gives them a new id.
_OUTBOX_KEY = ["source", "install_id", "name"]
_ENVELOPE_COLUMNS = [*_OUTBOX_KEY, "source_id", "project_id"]


def _build_capture_documents(events: DataFrame) -> DataFrame:
    keyed_events = events.selectExpr(
        "*",
        "'capture' AS source",
        "string(capture_id) AS name",
        "capture_id AS source_id",
    )
    return keyed_events.selectExpr(
        *_ENVELOPE_COLUMNS, f"{serialize_event()} AS document"
    )


def _build_report_documents(
    sendable_files: DataFrame,
    trails: DataFrame,
    projects: DataFrame,
    switches: DataFrame,
) -> DataFrame:
    """Build documents from stored events (keeping all fields) and signal reports (enriched with user and trail)."""
    reports = sendable_files.selectExpr(
        "*", "'report' AS source", "file_path AS name", "file_id AS source_id"
    )
    stored_documents = with_stored_document(
        reports.where(IS_STORED_EVENT), projects
    ).select(*_ENVELOPE_COLUMNS, "document")
    crashes = recover_crashes(sendable_files.unionByName(trails), switches).select(
        "file_id", *EVENT_FIELDS
    )
    crash_events = apply_strict_privacy_to_events(
        reports.select("file_id", *_ENVELOPE_COLUMNS).join(crashes, "file_id"), projects
    )
    return stored_documents.union(
        crash_events.selectExpr(*_ENVELOPE_COLUMNS, f"{serialize_event()} AS document")
    )


def _select_new_or_changed(outbox: KeyedTable, documents: DataFrame) -> DataFrame:
    """Return the documents that are new, have changed, or come from a later record of the same file."""
    if not outbox.exists():
        return documents
    existing = outbox.read().selectExpr(
        *_OUTBOX_KEY, "source_id AS known_id", "checksum AS known_checksum"
    )
    is_new_or_changed = "known_id IS NULL OR source_id > known_id OR source_id = known_id AND checksum != known_checksum"
    return (
        documents.join(existing, _OUTBOX_KEY, "left")
        .where(is_new_or_changed)
        .select(*documents.columns)
    )


def _outbox_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/outbox", _OUTBOX_KEY)


def _upsert_outbox(
    events: DataFrame,
    files: DataFrame,
    projects: DataFrame,
    switches: DataFrame,
    out_dir: str,
    load: int | None = None,
) -> DataFrame:
    spark = events.sparkSession
    upload_candidates = assign_upload_order(files, projects).select(
        "file_id", "install_id", "file_path", "corrupt"
    )
    upload_candidates = materialize_as_table(
        upload_candidates.where("corrupt IS NOT NULL")
    )
    latest_valid = first_per_group(
        upload_candidates.where("NOT corrupt"),
        ["install_id", "file_path"],
        ["file_id DESC"],
    )
    sendable_files, corrupt_files = (
        files.join(ids, "file_id", "left_semi")
        for ids in (latest_valid, upload_candidates.where("corrupt"))
    )
    documents = (
        _build_capture_documents(events)
        .union(
            _build_report_documents(
                sendable_files, files.where(IS_TRAIL), projects, switches
            )
        )
        .selectExpr("*", "xxhash64(document) AS checksum")
    )
    outbox = _outbox_table(spark, out_dir)
    quarantine = KeyedTable(spark, f"{out_dir}/quarantine/outbox_reports", ["file_id"])
    write_all(
        {quarantine: corrupt_files, outbox: _select_new_or_changed(outbox, documents)},
        load,
    )
    return outbox.read()


def export_events(
    captures: DataFrame,
    files: DataFrame,
    projects: DataFrame,
    breadcrumbs: DataFrame,
    switches: DataFrame,
    out_dir: str,
    trail_length: int = TRAIL_LENGTH,
) -> DataFrame:
    """Upsert documents for captures and sendable reports into the outbox, and return the full outbox.

    `files` is the `report_files` table or the result of `read_report_folder`. Corrupt files are quarantined.
    Captures pass through the event table of `load_events`, so they are enriched with users and trails from
    earlier loads; crashes also get users from earlier loads. Each export reprocesses the days of that table
    that any job has changed since the last export, and replaces documents corrected by late-arriving rows.
    """
    spark = captures.sparkSession
    load_events(captures, projects, breadcrumbs, switches, out_dir, trail_length)
    table = event_table(spark, out_dir)
    last_exported_load = _outbox_table(spark, out_dir).last_commit().last_load or 0
    changed_events = filter_by_days(
        read_captured_events(table),
        DailyTable(spark, table.path).days_changed_since(last_exported_load),
    )
    prior_switches = (
        ContextStore(spark, f"{out_dir}/event_context")
        .switches()
        .join(switches, "switch_id", "left_anti")
    )
    all_switches = switches.union(prior_switches.select(*switches.columns))
    return _upsert_outbox(
        changed_events,
        files,
        projects,
        all_switches,
        out_dir,
        load=table.last_commit().number,
    )


def event_outbox_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trail_length: int = TRAIL_LENGTH,
) -> DataFrame:
    """Write every outgoing event to the outbox as the JSON to post, and return a summary of each document.

    Runs that share an `out_dir` carry over users and trails. Without one, no state is kept for later runs.
    """
    captures = read_input(spark, data_dir, "error_captures", spread=True)
    projects = read_projects(spark, data_dir)
    table_names = "report_files", "breadcrumbs", "user_switches"
    files, breadcrumbs, switches = (
        read_input(spark, data_dir, name) for name in table_names
    )
    if out_dir:
        outbox = export_events(
            captures, files, projects, breadcrumbs, switches, out_dir, trail_length
        )
    else:
        events = build_events(captures, projects, breadcrumbs, switches, trail_length)
        outbox = _upsert_outbox(
            events, files, projects, switches, resolve_output_dir(spark, None)
        )
    string_fields = ("message", "message_fingerprint", "occurred_at", "sdk_name")
    array_size_fields = {
        "frame_count": "fields.backtrace",
        "crumb_count": "fields.breadcrumbs",
    }
    return with_columns_no_pushdown(
        outbox, fields=members(parse_object(limit_json_depth("document")))
    ).selectExpr(
        "source",
        "source_id",
        "project_id",
        "document",
        "sort_array(map_keys(fields)) AS document_keys",
        *(f"{as_string.sql(f'fields.{name}')} AS {name}" for name in string_fields),
        *(
            f"coalesce(array_size({elements.sql(field)}), 0) AS {name}"
            for name, field in array_size_fields.items()
        ),
    )
