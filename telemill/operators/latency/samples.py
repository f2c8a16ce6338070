"""Aggregate call timings into one latency sample per transaction and minute."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from telemill.functions.histogram import (
    count_buckets,
    labelled_counts,
    merge_buckets,
    ordered_counts,
)
from telemill.functions.json_values import or_json_null
from telemill.functions.numbers import is_finite, steady_sum
from telemill.functions.routes import route_name
from telemill.functions.times import SECOND, format_seconds, period_start, utc_day
from telemill.operators.settings import FLUSH_SECONDS, enabled
from telemill.plans.columns import aggregate
from telemill.session import materialize, resolve_output_dir
from telemill.sources.batches import pack_batches
from telemill.sources.days import filter_by_days_of
from telemill.sources.inputs import read_projects
from telemill.sources.journal import with_row_identity, ingest_entries
from telemill.sources.loads import DEFAULT_SOURCE, LoadOptions, unseen_input
from telemill.sources.tables import KeyedTable, read_table

SAMPLE_KEY = (
    "project_id",
    "environment",
    "release_version",
    "transaction_name",
    "period_started_at",
    "period_ended_at",
)
# Aggregate expressions computed over the calls in each sample.
SAMPLE_AGGREGATES = (
    "count(*) AS request_count",
    "sum(duration_ms) AS duration_sum_ms",
    "greatest(0D, max(nanvl(duration_ms, 0D))) AS max_duration_ms",
    f"{count_buckets.sql('duration_ms')} AS bucket_counts",
)


def tracked_calls(timings: DataFrame, projects: DataFrame) -> DataFrame:
    """Filter timings to projects that track performance, normalizing names to routes under strict privacy."""
    name_col = expr(
        f"IF(strict_privacy, {route_name.sql('transaction_name')}, transaction_name)"
    )
    tracked = enabled(timings, projects.where("track_performance"), "strict_privacy")
    return tracked.withColumn("transaction_name", name_col).select(*timings.columns)


def with_period(calls: DataFrame, flush_seconds: int) -> DataFrame:
    """Add the start and end timestamps of each call's aggregation period."""
    period_micros = flush_seconds * SECOND
    with_start = calls.withColumn(
        "period_started_at", period_start("recorded_at", length=period_micros)
    )
    return with_start.selectExpr(
        "*",
        f"timestamp_micros(unix_micros(period_started_at) + {period_micros}) AS period_ended_at",
    )


def _aggregate_samples(calls: DataFrame, flush_seconds: int) -> DataFrame:
    # Use a deterministic sum: recomputing a day must produce identical samples, or their batches would be resent.
    count_expr, _, *other_exprs = SAMPLE_AGGREGATES
    sum_expr = f"{steady_sum.sql('duration_ms')} AS duration_sum_ms"
    samples = aggregate(
        with_period(calls, flush_seconds),
        SAMPLE_KEY,
        count_expr,
        sum_expr,
        *other_exprs,
    )
    return samples.withColumn("histogram", labelled_counts("bucket_counts")).drop(
        "bucket_counts"
    )


def sample_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a keyed table that keeps one row per sample across incremental loads."""
    return KeyedTable(spark, path, SAMPLE_KEY, split_by="day")


def merge_calls(
    table: KeyedTable, calls: DataFrame, flush_seconds: int = FLUSH_SECONDS
) -> DataFrame:
    """Merge `calls` with the samples stored in a `sample_table` and return the new or updated rows."""
    samples = _aggregate_samples(calls, flush_seconds).withColumn(
        "day", utc_day("period_started_at")
    )
    if not table.exists():
        return samples
    existing = filter_by_days_of(table.read(among=samples.select(*SAMPLE_KEY)), samples)
    merged = aggregate(
        samples.unionByName(existing).withColumn(
            "bucket_counts", ordered_counts("histogram")
        ),
        [*SAMPLE_KEY, "day"],
        "sum(request_count) AS request_count",
        "sum(duration_sum_ms) AS duration_sum_ms",
        "max(max_duration_ms) AS max_duration_ms",
        f"{merge_buckets.sql('bucket_counts')} AS bucket_counts",
    )
    return merged.withColumn("histogram", labelled_counts("bucket_counts")).select(
        *samples.columns
    )


def flush_samples(
    timings: DataFrame,
    projects: DataFrame,
    out_dir: str,
    load: LoadOptions = LoadOptions(),
    flush_seconds: int = FLUSH_SECONDS,
) -> DataFrame:
    """Write the samples as a table and as a JSON batch per project and minute; return the table.

    JSON cannot represent NaN or infinity, so samples with a non-finite sum are written only to the table.
    Each affected day is recomputed in full, including calls from earlier loads.
    """
    item_expr = f"""to_json(struct(transaction_name, environment, {or_json_null.sql("release_version")} AS release,
        {format_seconds.sql("period_started_at")} AS period_started_at,
        {format_seconds.sql("period_ended_at")} AS period_ended_at,
        request_count, duration_sum_ms, max_duration_ms, histogram)) AS item"""

    def build_outputs(calls: DataFrame) -> dict[str, DataFrame]:
        samples = materialize(
            _aggregate_samples(calls, flush_seconds).withColumn(
                "day", utc_day("period_started_at")
            )
        )
        items = samples.where(is_finite("duration_sum_ms")).selectExpr("*", item_expr)
        batches = pack_batches(items, ["project_id", "period_started_at"], "samples")
        return {
            f"{out_dir}/batches/performance_samples": batches,
            f"{out_dir}/performance_samples": samples,
        }

    ingest_entries(
        tracked_calls(with_row_identity(timings, load), projects),
        f"{out_dir}/journals/timings",
        load,
        build_outputs,
    )
    return read_table(timings.sparkSession, f"{out_dir}/performance_samples")


def performance_sample_flush(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Collection[date] = (),
    flush_seconds: int = FLUSH_SECONDS,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Aggregate call timings into per-minute samples with count, sum, maximum and histogram."""
    output_dir = resolve_output_dir(spark, out_dir)
    load = LoadOptions(source, days)
    seen_files_path = f"{output_dir}/seen_files/performance_samples"
    with unseen_input(
        spark,
        data_dir,
        "timings",
        seen_files_path,
        load,
        settings=flush_seconds,
        spread=True,
    ) as timings:
        return flush_samples(
            timings, read_projects(spark, data_dir), output_dir, load, flush_seconds
        ).drop("day")
