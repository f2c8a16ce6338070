"""Latency percentiles: exact from raw calls, estimated in bounded memory, or derived from histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from telemill.functions.histogram import (
    LABELS,
    histogram_percentile,
    merge_buckets,
    ordered_counts,
)
from telemill.functions.numbers import is_finite
from telemill.functions.rule import quote_all
from telemill.functions.times import utc_day
from telemill.operators.delivery.bodies import ENDPOINTS, parse_bodies, explode_items
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.joins import lookup_join
from telemill.plans.percentiles import nearest_rank_percentile, compute_value_ranks
from telemill.plans.ranking import deduplicate_by_id, top_per_group
from telemill.session import materialize
from telemill.sources.inputs import read_input

PERCENTS = (50, 95, 99)
# The sketch's rank error is at most 1 / SKETCH_ACCURACY, as a fraction of the group size.
SKETCH_ACCURACY = 2000

_TRANSACTION_KEY = ["project_id", "transaction_name"]


def merge_histograms(samples: DataFrame) -> DataFrame:
    """Merge sample histograms into percentiles per transaction, accurate to the width of a bucket.

    A sample is included only if its histogram has known labels and sums to its request count.
    """
    bucket_counts = "map_values(histogram)"
    is_consistent = expr(
        f"""transaction_name IS NOT NULL AND max_duration_ms IS NOT NULL AND request_count > 0
        AND forall(map_keys(histogram), label -> label IN ({quote_all(LABELS)}))
        AND forall({bucket_counts}, count -> count >= 0)
        AND aggregate({bucket_counts}, 0L, (total, count) -> try_add(total, count)) = request_count"""
    )
    merged = aggregate(
        with_columns_no_pushdown(
            samples, consistent=is_consistent, counts=ordered_counts("histogram")
        ).where("consistent"),
        _TRANSACTION_KEY,
        "count(*) AS sample_count",
        "sum(request_count) AS request_count",
        "max(max_duration_ms) AS max_duration_ms",
        f"{merge_buckets.sql('counts')} AS counts",
    )
    percentiles = {
        f"p{p}_ms": histogram_percentile("counts", "max_duration_ms", percent=p)
        for p in PERCENTS
    }
    return merged.withColumns(percentiles).drop("counts")


def rank_transactions(timings: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each project's `top_n` transactions by total time. Only their calls are sorted for percentiles."""
    calls = timings.where(is_finite("duration_ms"))
    totals = aggregate(
        calls,
        _TRANSACTION_KEY,
        "count(*) AS call_count",
        "sum(duration_ms) AS total_ms",
        "max(duration_ms) AS max_ms",
    )
    top_totals = materialize(
        top_per_group(
            totals,
            ["project_id"],
            ["round(total_ms, 3) DESC", "transaction_name"],
            top_n,
        )
    )
    percentiles = aggregate(
        compute_value_ranks(
            lookup_join(calls, top_totals, _TRANSACTION_KEY, "left_semi"),
            _TRANSACTION_KEY,
            "duration_ms",
        ),
        _TRANSACTION_KEY,
        *(
            f"{nearest_rank_percentile('duration_ms', percent)} AS p{percent}_ms"
            for percent in PERCENTS
        ),
    )
    return top_totals.join(percentiles, _TRANSACTION_KEY).select(
        "project_id",
        "rank",
        *totals.columns[1:],
        *(f"p{percent}_ms" for percent in PERCENTS),
    )


def compare_with_previous_release(timings: DataFrame) -> DataFrame:
    """Compare each transaction's p95 with that of the previous release, ordering releases by first-seen time."""
    calls = timings.where(
        f"{is_finite.sql('duration_ms')} AND duration_ms > 0 AND release_version IS NOT NULL"
    )
    release_key = ["project_id", "environment", "release_version"]
    release_order = aggregate(
        calls, release_key, "min(recorded_at) AS since"
    ).selectExpr(
        *release_key,
        """lag(release_version) OVER (PARTITION BY project_id, environment ORDER BY since, release_version)
            AS previous_release""",
    )
    group_key = [*release_key, "transaction_name"]
    release_stats = materialize(
        aggregate(
            compute_value_ranks(calls, group_key, "duration_ms"),
            group_key,
            "sum(copies) AS call_count",
            f"{nearest_rank_percentile('duration_ms', 95)} AS p95_ms",
        )
    )
    previous_key = ["project_id", "environment", "previous_release", "transaction_name"]
    previous_stats = release_stats.toDF(
        *previous_key, "previous_call_count", "previous_p95_ms"
    )
    return (
        lookup_join(release_stats, release_order, release_key)
        .join(previous_stats, previous_key)
        .selectExpr(
            *group_key,
            "previous_release",
            "call_count",
            "previous_call_count",
            "p95_ms",
            "previous_p95_ms",
            "p95_ms / previous_p95_ms AS p95_ratio",
        )
    )


def estimate_daily_percentiles(timings: DataFrame) -> DataFrame:
    """Estimate percentiles per transaction and day, using sketches that are pre-aggregated before the shuffle."""
    quantiles = ", ".join(f"{percent / 100}D" for percent in PERCENTS)
    percentiles_sql = (
        f"approx_percentile(duration_ms, array({quantiles}), {SKETCH_ACCURACY})"
    )
    return aggregate(
        timings.where(is_finite("duration_ms")),
        [*_TRANSACTION_KEY, utc_day("recorded_at").alias("day")],
        "count(*) AS call_count",
        "max(duration_ms) AS max_ms",
        *(
            f"{percentiles_sql}[{index}] AS p{percent}_ms"
            for index, percent in enumerate(PERCENTS)
        ),
    )


def histogram_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p95 and p99 per transaction from the histograms that clients posted."""
    requests = read_input(spark, data_dir, "request_bodies").where(
        "endpoint = 'performance_samples'"
    )
    bodies = parse_bodies(deduplicate_by_id(requests, "request_id"))
    return merge_histograms(explode_items(bodies, ENDPOINTS["performance_samples"]))


def top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's top 20 transactions by total time, with exact percentiles."""
    return rank_transactions(read_input(spark, data_dir, "timings"))


def release_latency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction's p95 with that of the previous release to find latency regressions."""
    return compare_with_previous_release(read_input(spark, data_dir, "timings"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles per transaction, at finer resolution than the fixed histogram buckets."""
    return estimate_daily_percentiles(read_input(spark, data_dir, "timings"))
