"""Top-N per group and deduplication.

Spark applies the limit both before and after the shuffle (a partial WindowGroupLimit), so each task
shuffles at most N rows per group, however skewed the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group by the SQL sort keys `order_by`, numbered from 1 in `rank_col`."""
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {', '.join(order_by)}) AS {rank_col}"
    return df.selectExpr("*", row_number_sql).where(f"{rank_col} <= {limit}")


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by the SQL sort keys `order_by`."""
    return top_per_group(df, by, order_by, 1, "_rank").drop("_rank")


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per id, assuming rows that share an id are duplicates. Unused columns can still be pruned."""
    return first_per_group(df, [id_col], [id_col])
