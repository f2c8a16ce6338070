"""Retention policy for the error report store: a maximum count per install and a maximum age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemill.functions.times import micros_between
from telemill.operators.reports.uploads import MAX_REPORT_AGE, MAX_REPORTS
from telemill.plans.columns import aggregate
from telemill.plans.ranking import deduplicate_by_id, top_per_group
from telemill.session import materialize, resolve_output_dir
from telemill.sources.inputs import read_input
from telemill.sources.tables import KeyedTable


def flag_reports_for_deletion(reports: DataFrame, now: Column) -> DataFrame:
    """Return each report's deletion `reason`: 'expired', 'over_cap', or null if it is retained."""
    with_expiry = reports.withColumn("now", now).selectExpr(
        "capture_id",
        "install_id",
        "occurred_at",
        f"{micros_between.sql('occurred_at', 'now')} > {MAX_REPORT_AGE} AS expired",
    )
    retained = top_per_group(
        with_expiry.where("NOT expired"),
        ["install_id"],
        ["occurred_at DESC", "capture_id DESC"],
        MAX_REPORTS,
    )
    return with_expiry.join(
        retained.select("capture_id", "rank"), "capture_id", "left"
    ).selectExpr(
        "capture_id",
        "install_id",
        "occurred_at",
        "CASE WHEN expired THEN 'expired' WHEN rank IS NULL THEN 'over_cap' END AS reason",
    )


def prune_store(
    store: KeyedTable, deletion_log: KeyedTable, now: Column | None = None
) -> DataFrame:
    """Delete reports that exceed the retention limits, and return a summary per install.

    `now` defaults to the time of the store's latest report. Deletions are logged first and then applied
    in a single commit, so an interrupted run loses neither a retained report nor a log entry.
    """
    reports = store.read()
    flagged = materialize(
        flag_reports_for_deletion(
            reports, reports.agg(F.max("occurred_at")).scalar() if now is None else now
        )
    )
    deletion_log.write(flagged.where("reason IS NOT NULL"))
    store.replace(
        reports.join(flagged.where("reason IS NULL"), "capture_id", "left_semi")
    )
    return aggregate(
        flagged,
        ["install_id"],
        "count_if(reason = 'expired') AS expired",
        "count_if(reason = 'over_cap') AS over_cap",
        "sort_array(collect_list(IF(reason IS NULL, struct(occurred_at, capture_id), NULL))).capture_id AS kept_ids",
    )


def report_store_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load captures into the report store, prune it, and return a summary of the deletions."""
    output_dir = resolve_output_dir(spark, out_dir)
    store = KeyedTable(spark, f"{output_dir}/report_store", ["capture_id"])
    store.write(
        deduplicate_by_id(read_input(spark, data_dir, "error_captures"), "capture_id")
    )
    return prune_store(
        store, KeyedTable(spark, f"{output_dir}/report_deletions", ["capture_id"])
    )
