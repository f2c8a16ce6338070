"""Group errors into issues by project, exception class and normalized message fingerprint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.fingerprints import (
    ID_AND_NUMBER_REPLACEMENTS,
    hash_shape,
    message_fingerprint,
    message_shape,
    normalize_message,
)
from telemill.functions.json_values import parse_object
from telemill.functions.pii import REDACTED_VALUE, is_sensitive_key, scrub_text
from telemill.operators.errors.users import with_affected_user
from telemill.operators.privacy.strict import allowed_fields
from telemill.operators.settings import with_settings
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.joins import lookup_join
from telemill.session import materialize, resolve_output_dir
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.tables import Table

ISSUE_KEY = ("project_id", "exception_class", "fingerprint")


def build_issue_events(captures: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per capture with its issue key and `extra_columns`. Messages are hashed before the shuffle."""
    fingerprinted = captures.withColumn("fingerprint", message_fingerprint("message"))
    return fingerprinted.select(
        "capture_id", *ISSUE_KEY, "occurred_at", *extra_columns
    ).distinct()


def group_issues(captures: DataFrame, switches: DataFrame) -> DataFrame:
    """Return one row per issue with its event, user and install counts and its first and latest occurrence."""
    fingerprinted = captures.withColumn("fingerprint", message_fingerprint("message"))
    return aggregate(
        with_affected_user(fingerprinted, switches, *ISSUE_KEY, "release_version"),
        ISSUE_KEY,
        "count(*) AS event_count",
        "count(DISTINCT user.id) AS affected_users",
        "count(DISTINCT install_id) AS affected_installs",
        "min(occurred_at) AS first_seen",
        "max(occurred_at) AS last_seen",
        "max_by(capture_id, struct(occurred_at, capture_id)) AS latest_capture_id",
        "max_by(release_version, struct(occurred_at, capture_id)) AS latest_release",
    )


def map_fingerprints(captures: DataFrame) -> DataFrame:
    """Map legacy fingerprints, which did not normalize emails or quoted values, to current fingerprints."""
    scrubbed = with_columns_no_pushdown(captures, scrubbed=scrub_text("message"))
    fingerprinted = scrubbed.select(
        "capture_id",
        "project_id",
        "exception_class",
        hash_shape(
            normalize_message.sql("scrubbed", values=ID_AND_NUMBER_REPLACEMENTS)
        ).alias("old_fingerprint"),
        hash_shape(normalize_message.sql("scrubbed")).alias("new_fingerprint"),
    )
    fingerprint_pairs = materialize(
        aggregate(
            fingerprinted.distinct(),
            fingerprinted.columns[1:],
            "count(*) AS event_count",
        )
    )
    new_issue_key = ["project_id", "exception_class", "new_fingerprint"]
    merge_counts = aggregate(
        fingerprint_pairs, new_issue_key, "count(*) AS merged_from"
    )
    return lookup_join(fingerprint_pairs, merge_counts, new_issue_key).selectExpr(
        "*", "old_fingerprint != new_fingerprint AS changed"
    )


def issue_status_by_release(captures: DataFrame) -> DataFrame:
    """Classify each issue as 'new', 'ongoing' or 'regressed' in each release it occurs in.

    Releases are ordered by the time of their first error, because version names have no reliable sort order.
    """
    versioned_captures = captures.where("release_version IS NOT NULL")
    release_key = ["project_id", "release_version"]
    releases = aggregate(
        versioned_captures, release_key, "min(occurred_at) AS since"
    ).selectExpr(
        *release_key,
        "row_number() OVER (PARTITION BY project_id ORDER BY since, release_version) AS release_no",
    )
    issues_by_release = aggregate(
        build_issue_events(versioned_captures, "release_version"),
        [*ISSUE_KEY, "release_version"],
        "count(*) AS event_count",
        "min(occurred_at) AS first_seen",
    )
    release_gap_expr = f"release_no - lag(release_no) OVER (PARTITION BY {', '.join(ISSUE_KEY)} ORDER BY release_no)"
    return lookup_join(issues_by_release, releases, release_key).selectExpr(
        *ISSUE_KEY,
        "release_version",
        "release_no",
        "event_count",
        "first_seen",
        f"CASE coalesce({release_gap_expr}, 0) WHEN 0 THEN 'new' WHEN 1 THEN 'ongoing' ELSE 'regressed' END AS status",
    )


def break_down_by_context(captures: DataFrame, projects: DataFrame) -> DataFrame:
    """Count events per issue, allowed context key and scrubbed value, with each value's share of the key's total.

    Only scalar values of a project's allowlisted fields are used, so this also works under strict privacy.
    """
    captures_with_settings = with_settings(
        captures.where("context_json IS NOT NULL"),
        projects,
        "privacy_allowed_fields",
        how="inner",
    )
    captures_with_settings = captures_with_settings.withColumn(
        "context_json", limit_json_depth("context_json")
    )
    fields_expr = allowed_fields.sql(
        parse_object.sql("context_json"), "privacy_allowed_fields"
    )
    captures_with_fields = with_columns_no_pushdown(
        captures_with_settings,
        fields=expr(f"map_entries(CAST({fields_expr} AS MAP<STRING, STRING>))"),
    )
    context_values = (
        build_issue_events(captures_with_fields.where("fields IS NOT NULL"), "fields")
        .selectExpr(*ISSUE_KEY, "inline(fields) AS (context_key, value)")
        .withColumn(
            "context_value",
            when(is_sensitive_key("context_key"), REDACTED_VALUE).otherwise(
                scrub_text("value")
            ),
        )
    )
    group_key = [*ISSUE_KEY, "context_key"]
    counts = materialize(
        aggregate(
            context_values, [*group_key, "context_value"], "count(*) AS event_count"
        )
    )
    totals = aggregate(counts, group_key, "sum(event_count) AS key_events")
    return lookup_join(counts, totals, group_key).selectExpr(
        *counts.columns, "event_count / key_events AS share"
    )


def message_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each error message and compute its one-way fingerprint."""
    captures = read_input(spark, data_dir, "error_captures", spread=True)
    normalized_messages = captures.select(
        "capture_id", message_shape("message").alias("normalized")
    ).distinct()
    return normalized_messages.withColumn("fingerprint", hash_shape("normalized"))


def issue_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group errors into issues and write the issue table."""
    captures = read_input(spark, data_dir, "error_captures", spread=True)
    issues = group_issues(captures, read_input(spark, data_dir, "user_switches"))
    return (
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/issues")
        .write(issues)
        .read()
    )


def fingerprint_migration_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mapping used to migrate issue history from legacy to current fingerprints."""
    mapping = map_fingerprints(
        read_input(spark, data_dir, "error_captures", spread=True)
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/fingerprint_map")
        .write(mapping)
        .read()
    )


def release_issue_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which issues are new, ongoing or regressed in each release."""
    return issue_status_by_release(
        read_input(spark, data_dir, "error_captures", spread=True)
    )


def issue_context_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each issue by the values of its allowed context fields, to show who or what is affected."""
    captures = read_input(spark, data_dir, "error_captures", spread=True)
    return break_down_by_context(captures, read_projects(spark, data_dir))
