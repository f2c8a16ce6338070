"""Persist each install's current breadcrumb trail for use in later crash reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.events import trail_document
from telemill.operators.settings import BREADCRUMBS_ENABLED, with_settings
from telemill.operators.trails.entries import (
    TRAIL_LENGTH,
    after_last_clear,
    trail_entries,
)
from telemill.plans.columns import aggregate
from telemill.plans.ranking import top_per_group
from telemill.session import resolve_output_dir
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.tables import KeyedTable

_INSTALL_KEY = ["project_id", "install_id"]


def build_current_trails(
    breadcrumbs: DataFrame, projects: DataFrame, trail_length: int = TRAIL_LENGTH
) -> DataFrame:
    """Return one row per install with its trail as `crumbs` and as the JSON array `trail_json`.

    An install whose trail was just cleared keeps its row, with an empty trail.
    """
    enabled_crumbs = with_settings(
        breadcrumbs, projects.where(BREADCRUMBS_ENABLED), "scrub_pii", how="inner"
    )
    deduplicated = enabled_crumbs.drop("received_at").distinct()
    latest_crumbs = top_per_group(
        deduplicated, _INSTALL_KEY, ["recorded_at DESC", "crumb_id DESC"], trail_length
    )
    crumb_sql = "struct(rank, crumb_id, is_clear, entry)"
    trail_sql = after_last_clear.sql(f"sort_array(collect_list({crumb_sql}), false)")
    return aggregate(
        trail_entries(latest_crumbs), _INSTALL_KEY, f"{trail_sql} AS crumbs"
    ).selectExpr(
        *_INSTALL_KEY,
        "transform(crumbs, crumb -> struct(crumb.crumb_id, crumb.entry)) AS crumbs",
        f"{trail_document.sql('crumbs.entry')} AS trail_json",
    )


def store_trails(
    breadcrumbs: DataFrame,
    projects: DataFrame,
    out_dir: str,
    trail_length: int = TRAIL_LENGTH,
) -> DataFrame:
    """Upsert the trail of every install in `breadcrumbs` and return all stored trails."""
    table = KeyedTable(breadcrumbs.sparkSession, f"{out_dir}/trails", _INSTALL_KEY)
    return table.write(build_current_trails(breadcrumbs, projects, trail_length)).read()


def breadcrumb_trail_persist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trail_length: int = TRAIL_LENGTH,
) -> DataFrame:
    """Store each install's current trail, truncated and PII-scrubbed, and return the stored breadcrumbs."""
    breadcrumbs = read_input(spark, data_dir, "breadcrumbs")
    trails = store_trails(
        breadcrumbs,
        read_projects(spark, data_dir),
        resolve_output_dir(spark, out_dir),
        trail_length,
    )
    return trails.selectExpr(
        *_INSTALL_KEY, "posexplode(crumbs) AS (index, crumb)"
    ).selectExpr(
        *_INSTALL_KEY,
        "index + 1 AS position",
        "crumb.crumb_id",
        "crumb.entry.timestamp AS recorded_at",
        "crumb.entry.category",
        "crumb.entry.level AS severity",
        "crumb.entry.message",
    )
