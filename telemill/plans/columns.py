"""Projection and aggregation helpers, including one that avoids re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline_outer, struct


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown through them.

    Use this for expensive columns that are later filtered or joined on. Spark pushes a filter below
    a projection by inlining the projected expression, which would parse or scrub each value again
    for every reference. It cannot push the filter below a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, inline_outer(array(computed_struct)))


def aggregate(
    rows: DataFrame, by: Sequence[str | Column], *agg_exprs: str
) -> DataFrame:
    """Group `rows` and compute `agg_exprs`, each an aliased SQL aggregate expression."""
    return rows.groupBy(*by).agg(*map(expr, agg_exprs))
