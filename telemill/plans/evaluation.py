"""Model evaluation helpers: a time-based holdout split and exact ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from telemill.functions.times import utc_day
from telemill.plans.columns import aggregate
from telemill.plans.ordered import group_and_sort, running


def hold_out_last_days(df: DataFrame, time_col: str, days: int = 3) -> DataFrame:
    """Add a `held_out` flag that is true for rows in the last `days` UTC days that have data."""
    holdout_days = (
        df.select(utc_day(time_col).alias("day"))
        .distinct()
        .orderBy(desc("day"))
        .take(days)
    )
    return df.withColumn(
        "held_out", utc_day(time_col).isin([row.day for row in holdout_days])
    )


def area_under_roc(
    df: DataFrame, by: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ROC AUC per group: the probability that a positive outscores a negative, with ties counting half."""
    label_counts = aggregate(
        df,
        [*by, score_col],
        f"count_if({label_col}) AS positives",
        f"count_if(NOT {label_col}) AS negatives",
    )
    return aggregate(
        group_and_sort(label_counts, by, [score_col])
        .scan(not_above=running("sum", "negatives"))
        .rows,
        by,
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        "try_divide(sum(positives * (not_above - negatives / 2)), double(sum(positives)) * sum(negatives)) AS auc",
    )
