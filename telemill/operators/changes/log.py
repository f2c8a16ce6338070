"""The change log: validated changes, deduplicated by idempotency key."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.deep_json import limit_json_depth
from telemill.functions.json_values import object_text
from telemill.functions.text import is_blank, known_or_other, trim_space
from telemill.functions.times import utc_day
from telemill.operators.settings import enabled
from telemill.plans.joins import lookup_join
from telemill.plans.ranking import first_per_group
from telemill.session import materialize_as_table, resolve_output_dir
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.tables import KeyedTable, write_all

# Recognized change kinds; anything else is logged as 'other'.
CHANGE_KINDS = ("feature_flag", "config", "migration", "dependency", "infrastructure")
MAX_TITLE_LENGTH = 200
# Duplicates share a project and idempotency key. A change without a key falls back to its own id.
CHANGE_DEDUP_KEY = ("project_id", "idempotency_key", "keyless_id")


def clean_changes(records: DataFrame) -> DataFrame:
    """Drop records without a title, normalize their fields and derive the `CHANGE_DEDUP_KEY` columns."""
    titled = records.where(~is_blank("title")).withColumn(
        "details_json", limit_json_depth("details_json")
    )
    return titled.selectExpr(
        "change_id",
        "project_id",
        "environment",
        "occurred_at",
        f"{known_or_other.sql('kind', known=CHANGE_KINDS)} AS kind",
        f"substr({trim_space.sql('title')}, 1, {MAX_TITLE_LENGTH}) AS title",
        f"{object_text.sql('details_json')} AS details_json",
        "nullif(service, '') AS service",
        "nullif(actor, '') AS actor",
        "IF(url RLIKE '(?i)^https?:', url, NULL) AS url",
        "nullif(idempotency_key, '') AS idempotency_key",
        "IF(idempotency_key != '', NULL, change_id) AS keyless_id",
        "received_at",
    )


def select_valid_changes(records: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the valid changes from enabled environments, deduplicated to the earliest record per key."""
    return first_per_group(
        clean_changes(enabled(records, projects)),
        CHANGE_DEDUP_KEY,
        ["occurred_at", "change_id"],
    )


def upsert_changes(records: DataFrame, projects: DataFrame, out_dir: str) -> KeyedTable:
    """Upsert one load into the change log and quarantine records without a title.

    A change is written only if it is new or earlier than the stored record with the same key. The
    result is therefore the same however the loads are batched, ordered or replayed.
    """
    spark = records.sparkSession
    change_log = KeyedTable(spark, f"{out_dir}/change_log", CHANGE_DEDUP_KEY)
    changes = select_valid_changes(records, projects)
    if change_log.exists():
        changes = materialize_as_table(changes)
        existing = change_log.read(changes.select(*CHANGE_DEDUP_KEY)).selectExpr(
            *CHANGE_DEDUP_KEY, "struct(occurred_at, change_id) AS stored"
        )
        is_new_or_earlier = "stored IS NULL OR struct(occurred_at, change_id) < stored"
        changes = (
            lookup_join(changes, existing, CHANGE_DEDUP_KEY)
            .where(is_new_or_earlier)
            .drop("stored")
        )
    untitled = (
        enabled(records, projects)
        .where(is_blank("title"))
        .selectExpr("*", "'no_title' AS reason")
    )
    write_all(
        {
            KeyedTable(
                spark, f"{out_dir}/quarantine/change_records", ["change_id"]
            ): untitled,
            change_log: changes,
        }
    )
    return change_log


def merge_input_changes(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Upsert all changes in an input folder as a single load."""
    upsert_changes(
        read_input(spark, folder, "change_records"),
        read_projects(spark, folder),
        out_dir,
    )


def split_into_weekly_loads(records: DataFrame) -> list[DataFrame]:
    """Split the records by UTC week of arrival, using range predicates that allow file skipping."""
    week_starts = (
        records.selectExpr(f"trunc({utc_day.sql('received_at')}, 'week')")
        .distinct()
        .collect()
    )
    predicate_template = "received_at >= TIMESTAMP'{} 00:00:00Z' AND received_at < TIMESTAMP'{} 00:00:00Z'"
    return [
        records.where(
            predicate_template.format(week_start, week_start + timedelta(weeks=1))
        )
        for (week_start,) in sorted(week_starts)
    ]


def change_log_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert change records into the change log, one load per arrival week, and return the log."""
    output_dir = resolve_output_dir(spark, out_dir)
    records = read_input(spark, data_dir, "change_records")
    projects = read_projects(spark, data_dir)
    for batch in split_into_weekly_loads(records) or [records]:
        change_log = upsert_changes(batch, projects, output_dir)
    return change_log.read().drop("keyless_id", "received_at")
