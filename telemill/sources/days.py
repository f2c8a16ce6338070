"""Partition pruning helpers for reading only the days that new rows affect.

Days are passed as integers or strings, because a bad clock can produce dates outside Python's range.
"""

from __future__ import annotations

import itertools
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from telemill.functions.times import DAY, period_number, utc_day
from telemill.sources.tables import StagedWrite

# Spark's partition value for rows with a null day.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_days(data: DataFrame | StagedWrite) -> set[str]:
    """Return the distinct `day` values, e.g. 2026-03-02. For a staged write, use its partition names without a scan."""
    if isinstance(data, StagedWrite):
        return {folder.rpartition("=")[2] for folder in data.folders} - {
            _NULL_DAY_PARTITION
        }
    return {day for (day,) in data.selectExpr("string(day)").distinct().collect()}


def filter_by_days(df: DataFrame, days: Collection[str]) -> DataFrame:
    """Return the rows of `df` whose `day` is in `days`. Other partitions are pruned."""
    return df.where(col("day").cast("string").isin(sorted(days)))


def filter_by_days_of(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose `day` occurs in `reference_df`."""
    return filter_by_days(df, collect_distinct_days(reference_df))


def collect_arrival_days(df: DataFrame, time_col: str = "received_at") -> list[int]:
    """Return the sorted UTC days on which rows arrived, as days since the epoch."""
    return sorted(
        epoch_day
        for (epoch_day,) in df.select(unix_date(utc_day(time_col))).distinct().collect()
    )


def arrival_day_predicate(days: Sequence[int], time_col: str = "received_at") -> str:
    """Build a SQL predicate for rows that arrived on one of the sorted `days`, with a range filter for file skipping."""
    if not days:
        return "false"
    return f"""{time_col} >= timestamp_micros({days[0] * DAY}) AND {time_col} < timestamp_micros({(days[-1] + 1) * DAY})
        AND {period_number.sql(time_col, length=DAY)} IN ({", ".join(map(str, days))})"""


def split_into_commits(
    days: Sequence[int], days_per_commit: int
) -> list[Sequence[int]]:
    """Split a backlog of `days` into batches, oldest first. An empty backlog gives one empty batch, to create tables."""
    return list(itertools.batched(days, days_per_commit)) or [()]
