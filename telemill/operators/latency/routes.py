"""Latency rollups and transaction name cardinality by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from telemill.functions.histogram import count_buckets, merge_buckets
from telemill.functions.numbers import is_finite
from telemill.functions.routes import route_name
from telemill.functions.sketches import distinct_sketch
from telemill.plans.columns import aggregate
from telemill.sources.inputs import read_input

ROLLUP_DIMENSIONS = ("project_id", "environment", "release_version", "route")


def roll_up_latency(timings: DataFrame) -> DataFrame:
    """Aggregate latency at each `level` of `ROLLUP_DIMENSIONS`. Dimensions deeper than a row's level are null."""
    # Pre-aggregate by raw transaction name, so that routes and grouping sets are computed on few rows.
    transaction_totals = aggregate(
        timings.where(is_finite("duration_ms")),
        [*ROLLUP_DIMENSIONS[:-1], "transaction_name"],
        "count(*) AS calls",
        "sum(duration_ms) AS total_ms",
        "max(duration_ms) AS max_ms",
        f"{count_buckets.sql('duration_ms')} AS counts",
    ).withColumn("route", route_name("transaction_name"))
    grouping_sets = [
        ROLLUP_DIMENSIONS[: depth + 1] for depth in range(len(ROLLUP_DIMENSIONS))
    ]
    totals = transaction_totals.groupingSets(grouping_sets, *ROLLUP_DIMENSIONS).agg(
        expr(f"{len(ROLLUP_DIMENSIONS)} - bit_count(grouping_id()) AS level"),
        expr("sum(calls) AS call_count"),
        expr("sum(total_ms) / sum(calls) AS mean_ms"),
        expr("max(max_ms) AS max_ms"),
        merge_buckets("counts").alias("bucket_counts"),
    )
    return totals.select(
        "level", *ROLLUP_DIMENSIONS, "call_count", "mean_ms", "max_ms", "bucket_counts"
    )


def estimate_name_cardinality(timings: DataFrame) -> DataFrame:
    """Return each route's call count, an example name, and approximate distinct counts of raw names and installs."""
    return aggregate(
        timings.withColumn("route", route_name("transaction_name")),
        ["project_id", "route"],
        "count(*) AS call_count",
        "min(transaction_name) AS example_name",
        f"hll_sketch_estimate({distinct_sketch.sql('transaction_name')}) AS raw_names",
        f"hll_sketch_estimate({distinct_sketch.sql('install_id')}) AS installs",
    )


def latency_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up latency by project, environment, release and route."""
    return roll_up_latency(read_input(spark, data_dir, "timings"))


def approx_name_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction name cardinality per route, to find routes where embedded ids inflate it."""
    return estimate_name_cardinality(
        read_input(spark, data_dir, "timings", spread=True)
    )
