"""Process an install's pending reports at launch: decide which to prune, upload or keep for retry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.events import serialize_event
from telemill.functions.outcomes import delivery_outcome
from telemill.functions.times import DAY, micros_between, utc_day
from telemill.operators.privacy.strict import (
    document_text,
    reduce_document,
    apply_strict_privacy_to_events,
)
from telemill.operators.reports.files import IS_REPORT, is_corrupt, parse_reports
from telemill.operators.settings import STRICT_SETTINGS, enabled, with_settings
from telemill.plans.columns import aggregate
from telemill.plans.ranking import first_per_group, top_per_group
from telemill.session import materialize, resolve_output_dir
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.tables import KeyedTable, Table, write_all

MAX_REPORTS = 20
MAX_REPORT_AGE = 7 * DAY


def assign_upload_order(files: DataFrame, projects: DataFrame) -> DataFrame:
    """Add each report's `upload_order` within its install and launch; null if the report is not sent.

    Each launch drops `expired` reports, then those over the `MAX_REPORTS` cap, then `corrupt` ones,
    and sends the rest oldest first. `corrupt` is null for expired and over-cap reports.
    """
    reports = enabled(files.where(IS_REPORT), projects).selectExpr(
        "*",
        f"coalesce({micros_between.sql('written_at', 'launched_at')} > {MAX_REPORT_AGE}, false) AS expired",
    )
    latest_reports = top_per_group(
        reports.where("NOT expired").withColumn("corrupt", is_corrupt()),
        ["install_id", "launched_at"],
        ["written_at DESC NULLS LAST", "file_id DESC"],
        MAX_REPORTS,
    ).selectExpr(
        "file_id",
        "corrupt",
        "count_if(NOT corrupt) OVER (PARTITION BY install_id, launched_at ORDER BY rank DESC) AS sent_so_far",
    )
    upload_order = "IF(corrupt, NULL, int(sent_so_far)) AS upload_order"
    return reports.join(latest_reports, "file_id", "left").selectExpr(
        *reports.columns, "corrupt", upload_order
    )


def resolve_report_outcomes(
    files: DataFrame, projects: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return each report's outcome (`fate`) and `upload_order`.

    Reports dropped at launch are 'expired', 'over_cap' or 'corrupt'. The rest are 'delivered' or
    'rejected' according to their first terminal delivery attempt, or 'pending' if there is none.
    """
    attempt_outcomes = attempts.withColumn("outcome", delivery_outcome("http_status"))
    terminal_outcomes = aggregate(
        attempt_outcomes.where("file_id IS NOT NULL AND outcome != 'failed'"),
        ["file_id"],
        "min_by(outcome, struct(attempted_at, attempt_id)) AS verdict",
    )
    return (
        assign_upload_order(files, projects)
        .join(terminal_outcomes, "file_id", "left")
        .selectExpr(
            "file_id",
            "project_id",
            "install_id",
            "launched_at",
            """CASE WHEN expired THEN 'expired' WHEN corrupt IS NULL THEN 'over_cap' WHEN corrupt THEN 'corrupt'
                ELSE coalesce(verdict, 'pending') END AS fate""",
            "upload_order",
        )
    )


def with_stored_document(reports: DataFrame, projects: DataFrame) -> DataFrame:
    """Add the JSON `document` to post for a stored event: its `file_text`, redacted if strict privacy is enabled."""
    redacted_json = document_text.sql(
        reduce_document.sql("parsable", "privacy_allowed_fields", "user_key_pads")
    )
    return (
        with_settings(reports, projects, *STRICT_SETTINGS)
        .withColumn("parsable", limit_json_depth("IF(strict_privacy, file_text, NULL)"))
        .selectExpr(
            *reports.columns,
            f"IF(strict_privacy, {redacted_json}, file_text) AS document",
        )
    )


def _build_outgoing_events(
    sent_reports: DataFrame, projects: DataFrame, *columns: str
) -> DataFrame:
    """Convert reports to typed events and add the JSON `document` to post, which preserves unknown fields."""
    events = parse_reports(sent_reports).select(
        *columns, "event.*", "report_kind", "file_text"
    )
    return with_stored_document(
        apply_strict_privacy_to_events(events, projects), projects
    ).selectExpr(
        *events.columns[:-2],
        f"IF(report_kind = 'signal', {serialize_event()}, document) AS document",
        f"{utc_day.sql('launched_at')} AS day",
    )


def _select_pending_reports(reports: DataFrame, pending_table: Table) -> DataFrame:
    """Merge new and stored reports, and return each install's files whose latest record is still pending."""
    all_reports = reports.withColumn("is_new", lit(True))
    if pending_table.exists():
        stored_reports = pending_table.read().selectExpr(
            "*", "'pending' AS fate", "false AS is_new"
        )
        all_reports = all_reports.unionByName(stored_reports, allowMissingColumns=True)
    latest_first = ["launched_at DESC", "is_new DESC", "file_id DESC"]
    return first_per_group(
        all_reports, ["install_id", "file_path"], latest_first
    ).where("fate = 'pending'")


def upload_reports(
    files: DataFrame, projects: DataFrame, attempts: DataFrame, out_dir: str
) -> DataFrame:
    """Write outgoing events and pending reports, quarantine corrupt files and return each report's outcome.

    `files` is the `report_files` table or the result of `read_report_folder`. Strict privacy is
    reapplied here, since a report may have been stored before its project enabled it.
    """
    spark = files.sparkSession
    outcomes = materialize(resolve_report_outcomes(files, projects, attempts))
    reports = files.join(outcomes.select("file_id", "fate", "upload_order"), "file_id")
    outgoing = _build_outgoing_events(
        reports.where("upload_order IS NOT NULL"), projects, *outcomes.columns
    )
    pending_table = Table(spark, f"{out_dir}/pending_reports")
    write_all(
        {
            KeyedTable(
                spark, f"{out_dir}/quarantine/reports", ["file_id"]
            ): reports.where("fate = 'corrupt'"),
            KeyedTable(
                spark, f"{out_dir}/outgoing_events", ["file_id"], split_by="day"
            ): outgoing,
            pending_table: _select_pending_reports(reports, pending_table).select(
                *files.columns
            ),
        }
    )
    return outcomes.drop("project_id")


def pending_report_upload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prune, parse and order each install's pending reports, and determine which remain pending."""
    return upload_reports(
        read_input(spark, data_dir, "report_files", spread=True),
        read_projects(spark, data_dir),
        read_input(spark, data_dir, "delivery_attempts"),
        resolve_output_dir(spark, out_dir),
    )
