"""Business metrics. Entries are stored unaggregated so that downstream counts and sums are exact."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.json_values import or_json_null
from telemill.functions.numbers import metric_value
from telemill.functions.times import SECOND, format_seconds, period_start, utc_day
from telemill.operators.settings import FLUSH_SECONDS, enabled
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.session import resolve_output_dir
from telemill.sources.batches import pack_batches
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.journal import with_row_identity, ingest_entries
from telemill.sources.loads import DEFAULT_SOURCE, LoadOptions, unseen_input

_FLUSH_KEY = ["project_id", "install_id", "flush_minute"]


def flush_metrics(
    captures: DataFrame,
    projects: DataFrame,
    out_dir: str,
    load: LoadOptions = LoadOptions(),
    flush_seconds: int = FLUSH_SECONDS,
) -> DataFrame:
    """Write valid entries as a table and as JSON batches, quarantine the rest, and summarize each stored flush."""
    item_expr = f"""to_json(struct(metric_name, value, environment, {or_json_null.sql("release_version")} AS release,
        {format_seconds.sql("recorded_at")} AS recorded_at)) AS item"""

    def parse_entries(df: DataFrame) -> DataFrame:
        parsed = with_columns_no_pushdown(
            df.drop("row_digest"), value=metric_value("value_text")
        )
        return parsed.withColumn(
            "flush_minute", period_start("recorded_at", length=flush_seconds * SECOND)
        )

    def build_outputs(df: DataFrame) -> dict[str, DataFrame]:
        valid = parse_entries(df).where("value IS NOT NULL").drop("value_text")
        invalid = parse_entries(df).where("value IS NULL").drop("value", "flush_minute")
        return {
            f"{out_dir}/quarantine/metric_captures": invalid.selectExpr(
                "*", "'not_a_finite_number' AS reason"
            ),
            f"{out_dir}/batches/custom_metrics": pack_batches(
                valid.selectExpr("*", item_expr), _FLUSH_KEY, "metrics"
            ),
            f"{out_dir}/custom_metrics": valid,
        }

    enabled_captures = enabled(with_row_identity(captures, load), projects)
    return aggregate(
        parse_entries(
            ingest_entries(
                enabled_captures,
                f"{out_dir}/journals/metric_captures",
                load,
                build_outputs,
            )
        ),
        _FLUSH_KEY,
        "count(value) AS entry_count",
        "count_if(value IS NULL) AS dropped_count",
        "coalesce(sum(value), 0D) AS value_sum",
        "sort_array(collect_set(metric_name) FILTER (WHERE value IS NOT NULL)) AS metric_names",
    )


def compute_daily_totals(captures: DataFrame) -> DataFrame:
    """Compute exact daily statistics and a running sum for each metric."""
    metric_key = ["project_id", "environment", "metric_name"]
    daily_stats = aggregate(
        with_columns_no_pushdown(captures, value=metric_value("value_text")).where(
            "value IS NOT NULL"
        ),
        [*metric_key, utc_day("recorded_at").alias("day")],
        "count(*) AS entry_count",
        "sum(value) AS value_sum",
        "avg(value) AS value_mean",
        "min(value) AS value_min",
        "max(value) AS value_max",
    )
    return daily_stats.selectExpr(
        "*",
        f"sum(value_sum) OVER (PARTITION BY {', '.join(metric_key)} ORDER BY day) AS running_sum",
    )


def custom_metric_flush(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Collection[date] = (),
    flush_seconds: int = FLUSH_SECONDS,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Validate and store business metrics, packed into one batch per install and minute."""
    output_dir = resolve_output_dir(spark, out_dir)
    load = LoadOptions(source, days)
    seen_files_path = f"{output_dir}/seen_files/custom_metrics"
    with unseen_input(
        spark,
        data_dir,
        "metric_captures",
        seen_files_path,
        load,
        settings=flush_seconds,
    ) as captures:
        return flush_metrics(
            captures, read_projects(spark, data_dir), output_dir, load, flush_seconds
        )


def metric_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily counts and sums for every business metric, with a running total."""
    return compute_daily_totals(read_input(spark, data_dir, "metric_captures"))
