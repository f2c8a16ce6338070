"""Apply per-project reporting settings to telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from telemill.functions.pseudonyms import key_pads

FLUSH_SECONDS = 60

ENVIRONMENT_ENABLED = (
    "coalesce(array_contains(enabled_environments, environment), false)"
)
BREADCRUMBS_ENABLED = "track_breadcrumbs AND NOT strict_privacy"
USER_KEY_PADS = f"{key_pads.sql('privacy_user_key')} AS user_key_pads"
STRICT_SETTINGS = ("strict_privacy", "privacy_allowed_fields", USER_KEY_PADS)


def with_settings(
    df: DataFrame, projects: DataFrame, *settings: str, how: str = "left"
) -> DataFrame:
    """Join settings, given as SQL expressions over `projects`. With a left join, unknown projects get nulls."""
    return df.join(projects.selectExpr("project_id", *settings), "project_id", how)


def enabled(df: DataFrame, projects: DataFrame, *settings: str) -> DataFrame:
    """Filter to rows whose environment is enabled for their project, and add the requested settings."""
    joined = with_settings(df, projects, "enabled_environments", *settings, how="inner")
    return joined.where(ENVIRONMENT_ENABLED).drop("enabled_environments")
