"""De-identify values into forms that can still be aggregated: pseudonyms, routes and normalized messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.pseudonyms import pseudonym_from_pads
from telemill.functions.registry import register_sql_functions
from telemill.functions.routes import route_name, strict_url
from telemill.operators.settings import USER_KEY_PADS, with_settings
from telemill.plans.columns import aggregate
from telemill.sources.inputs import read_input, read_projects

_BREADCRUMB_SHAPES_QUERY = """
    WITH crumbs AS (
        SELECT DISTINCT crumb_id, project_id, install_id, coalesce(category, 'custom') AS category,
               normalize_message(scrub_text(message)) AS normalized
        FROM {breadcrumbs}
        WHERE NOT is_clear
    ), shapes AS (
        SELECT project_id, category, normalized,
               count(*) AS crumb_count, count(DISTINCT install_id) AS install_count
        FROM crumbs
        GROUP BY project_id, category, normalized
    )
    SELECT project_id, category, hash_shape(normalized) AS fingerprint, normalized, crumb_count, install_count
    FROM shapes
"""


def pseudonymize_switches(switches: DataFrame, projects: DataFrame) -> DataFrame:
    """Replace each switch's user id with a hash keyed by its project's secret."""
    return with_settings(switches, projects, USER_KEY_PADS).select(
        "switch_id",
        "project_id",
        pseudonym_from_pads("new_user.id", "user_key_pads").alias("pseudonym"),
    )


def user_id_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize signed-in users so that they can be counted without exposing their ids."""
    return pseudonymize_switches(
        read_input(spark, data_dir, "user_switches"), read_projects(spark, data_dir)
    )


def strict_route_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each transaction name to the route or host that replaces it under strict privacy."""
    call_counts = aggregate(
        read_input(spark, data_dir, "timings"),
        ["transaction_name"],
        "count(*) AS calls",
    )
    return call_counts.select(
        "transaction_name", route_name("transaction_name").alias("strict_name"), "calls"
    )


def page_url_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip credentials, ports, ids and query strings from span URLs."""
    spans = read_input(spark, data_dir, "spans").where("url IS NOT NULL")
    return spans.select("record_id", strict_url("url").alias("strict_url"))


def breadcrumb_shapes_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breadcrumbs by normalized message, using the rules registered as SQL functions."""
    register_sql_functions(spark)
    return spark.sql(
        _BREADCRUMB_SHAPES_QUERY,
        breadcrumbs=read_input(spark, data_dir, "breadcrumbs", spread=True),
    )
