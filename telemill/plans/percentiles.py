"""Exact percentiles that, unlike Spark's `percentile`, never hold a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from telemill.plans.columns import aggregate
from telemill.plans.ordered import group_and_sort, overall, running


def compute_value_ranks(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value of `value_col`, with its ascending rank.

    `copies` is the value's frequency, `last_rank` its cumulative count and `group_size` the group's
    row count. Group the result by `by` and aggregate it with `nearest_rank_percentile` or `median`.
    """
    value_counts = aggregate(df, [*by, value_col], "count(*) AS copies")
    ranked = group_and_sort(value_counts, by, [value_col]).scan(
        last_rank=running("sum", "copies"), group_size=overall("sum", "copies")
    )
    return ranked.rows


def nearest_rank_percentile(value_col: str, percent: int) -> str:
    """Return SQL for the value at rank ceil(percent * n / 100), without interpolation."""
    return f"min(IF(last_rank * 100 >= group_size * {percent}, {value_col}, NULL))"


def median(value_col: str) -> str:
    """Return SQL for the median: the middle value, or the mean of the two middle values."""
    upper_median_sql = f"min(IF(last_rank * 2 > group_size, {value_col}, NULL))"
    return f"({nearest_rank_percentile(value_col, 50)} / 2 + {upper_median_sql} / 2)"
