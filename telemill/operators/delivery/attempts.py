"""Delivery attempts: outcomes, dropped telemetry and collector outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.histogram import bucket_label
from telemill.functions.outcomes import delivery_outcome, is_refusal
from telemill.functions.rule import quote_all
from telemill.functions.times import MINUTE, period_number, utc_day
from telemill.operators.reports.uploads import resolve_report_outcomes
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.plans.ordered import as_of_join, group_and_sort, running
from telemill.session import materialize
from telemill.sources.inputs import read_input, read_projects

MAX_FAILURES = 5
# Retried endpoints give up after MAX_FAILURES failures; unretried ones get one attempt. Events stay on disk instead.
RETRIED_ENDPOINTS = ("performance_samples", "custom_metrics", "infrastructure_metrics")
UNRETRIED_ENDPOINTS = ("spans", "changes")
SENDER_KEY = ("install_id", "endpoint")


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Add `outcome`, a per-sender `attempt_no`, `failure_streak` and a nullable `drop_reason`."""
    ordered = group_and_sort(
        attempts.withColumn("outcome", delivery_outcome("http_status")),
        SENDER_KEY,
        ["attempted_at", "attempt_id"],
    )
    numbered = ordered.scan(attempt_no=running("sum", "1"))
    with_last_non_failure = numbered.scan(
        last_settled=running("max", "IF(outcome = 'failed', 0, attempt_no)")
    )
    streaks = with_last_non_failure.rows.selectExpr(
        *attempts.columns,
        "outcome",
        "attempt_no",
        "attempt_no - last_settled AS failure_streak",
    )
    return streaks.selectExpr(
        "*",
        f"""CASE WHEN outcome != 'failed' THEN nullif(outcome, 'delivered')
            WHEN endpoint IN ({quote_all(RETRIED_ENDPOINTS)}) AND failure_streak % {MAX_FAILURES} = 0 THEN 'gave_up'
            WHEN endpoint IN ({quote_all(UNRETRIED_ENDPOINTS)}) THEN 'not_retried' END AS drop_reason""",
    )


def summarize_drops(
    attempts: DataFrame, report_files: DataFrame, projects: DataFrame
) -> DataFrame:
    """Count dropped batches and dropped reports per project, endpoint, day and reason."""
    dropped_batches = classify_attempts(attempts.where("endpoint != 'events'")).where(
        "drop_reason IS NOT NULL"
    )
    dropped_reports = resolve_report_outcomes(report_files, projects, attempts).where(
        "fate NOT IN ('delivered', 'pending')"
    )
    install_key = ["project_id", "install_id"]
    drops = dropped_batches.selectExpr(
        *install_key, "endpoint", "attempted_at AS at", "drop_reason AS reason"
    ).union(dropped_reports.selectExpr(*install_key, "'events'", "launched_at", "fate"))
    return aggregate(
        drops,
        ["project_id", "endpoint", utc_day("at").alias("day"), "reason"],
        "count(*) AS drop_count",
        "count(DISTINCT install_id) AS install_count",
    )


def reconcile_timings(timings: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count recorded calls by delivery result, per transaction and latency bucket.

    Each call takes the result of its install's next flush that was either delivered or dropped.
    """
    flushes = classify_attempts(
        attempts.where("endpoint = 'performance_samples'")
    ).selectExpr(
        "install_id",
        "attempted_at",
        "attempt_id",
        "IF(outcome = 'delivered', outcome, drop_reason) AS result",
    )
    group_key = ["project_id", "transaction_name", "bucket"]
    bucketed = timings.withColumn("bucket", bucket_label("duration_ms"))
    call_counts = bucketed.groupBy("install_id", "recorded_at", *group_key).count()
    with_next_flush = as_of_join(
        call_counts,
        materialize(flushes.where("result IS NOT NULL")),
        ["install_id"],
        probe_at="-unix_micros(recorded_at)",
        event_at="-unix_micros(attempted_at)",
        next_flush=running("min", "struct(attempted_at, attempt_id, result)"),
    )
    results = ("delivered", "rejected", "gave_up", "pending")
    return aggregate(
        with_next_flush.selectExpr(
            "*", "coalesce(next_flush.result, 'pending') AS result"
        ),
        group_key,
        "sum(count) AS recorded",
        *(f"sum(IF(result = '{result}', count, 0)) AS {result}" for result in results),
    )


def find_outages(
    attempts: DataFrame, slot_length: int = 10 * MINUTE, min_attempts: int = 5
) -> DataFrame:
    """Find runs of consecutive time slots in which more than half of the attempts with a response were refused."""
    responses = attempts.where("http_status != 0").select(
        "install_id",
        period_number("attempted_at", length=slot_length).alias("slot"),
        is_refusal("http_status").alias("refused"),
    )
    slot_counts = aggregate(
        responses, ["slot"], "count(*) AS attempts", "count_if(refused) AS refusals"
    )
    failing_slots = materialize(
        slot_counts.where(
            f"attempts >= {min_attempts} AND refusals * 2 > attempts"
        ).selectExpr("*", "true AS bad")
    )
    # Gaps and islands: slot number minus row number is constant within a run of consecutive slots.
    runs = (
        group_and_sort(failing_slots, ["bad"], ["slot"])
        .scan(position=running("sum", "1"))
        .rows.selectExpr("*", "slot - position AS run")
    )
    outages = aggregate(
        runs,
        ["run"],
        f"timestamp_micros(min(slot) * {slot_length}) AS started_at",
        f"timestamp_micros((max(slot) + 1) * {slot_length}) AS ended_at",
        "sum(attempts) AS attempt_count",
        "sum(refusals) AS refused_count",
    )
    refused_attempts = lookup_join(
        responses.where("refused"), runs.select("slot", "run"), ["slot"], "inner"
    )
    return outages.join(
        aggregate(
            refused_attempts, ["run"], "count(DISTINCT install_id) AS installs_hit"
        ),
        "run",
    ).drop("run")


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every delivery attempt and flag those at which a batch was dropped."""
    classified = classify_attempts(read_input(spark, data_dir, "delivery_attempts"))
    return classified.select("attempt_id", "outcome", "failure_streak", "drop_reason")


def delivery_drop_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all telemetry dropped before delivery, by reason."""
    attempts = read_input(spark, data_dir, "delivery_attempts")
    report_files = read_input(spark, data_dir, "report_files")
    return summarize_drops(attempts, report_files, read_projects(spark, data_dir))


def performance_delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded timings that were delivered, were dropped or are still pending."""
    return reconcile_timings(
        read_input(spark, data_dir, "timings"),
        read_input(spark, data_dir, "delivery_attempts"),
    )


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which the collector refused most delivery attempts."""
    return find_outages(read_input(spark, data_dir, "delivery_attempts"))
