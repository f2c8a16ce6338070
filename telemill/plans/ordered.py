"""Running totals and as-of joins over groups of any size.

A window function processes each group in one task, and a single install can account for a third of
a table. This module samples the rows to range-partition large groups into blocks. Boundaries use the
full sort key, so even rows with the same timestamp can be split. Each block is windowed separately
and then combined with the totals of the preceding blocks. Sampling affects only the boundaries;
results are exact. If no group is large, the plan is a single ordinary window.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    from_json,
    lit,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from telemill.functions.rule import bind
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.session import materialize_as_table

BLOCK_ROWS_SETTING = "spark.telemill.blockRows"
DEFAULT_BLOCK_ROWS = 200_000
# Beyond this many boundaries, blocks grow instead. This bounds the sample collected to the driver.
MAX_BLOCK_BOUNDARIES = 16_383
_SAMPLES_PER_BLOCK = 8
_SAMPLE_TASKS = 32
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_FRAME_THROUGH_CURRENT_ROW = "UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "UNBOUNDED PRECEDING AND 1 PRECEDING"
_FRAME_WHOLE_GROUP = "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_COMBINE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


@dataclass(frozen=True)
class WindowAggregate:
    """The sum, max or min of a SQL expression over a window frame; null if the frame has no non-null values."""

    function: str
    value: str
    frame: str

    def combine(self, block_result: str, other_blocks_result: str) -> Column:
        """Combine the result within the row's block with that of `_other_blocks` to get the group-level result."""
        template = (
            "coalesce({1}, {0})"
            if self.frame == _FRAME_WHOLE_GROUP
            else _COMBINE_SQL[self.function]
        )
        return expr(template.format(block_result, other_blocks_result))


def running(function: str, value: str) -> WindowAggregate:
    """Aggregate over the group's rows up to and including the current row."""
    return WindowAggregate(function, value, _FRAME_THROUGH_CURRENT_ROW)


def preceding(function: str, value: str) -> WindowAggregate:
    """Aggregate over the group's rows before the current row."""
    return WindowAggregate(function, value, _FRAME_BEFORE_CURRENT_ROW)


def overall(function: str, value: str) -> WindowAggregate:
    """Aggregate over all rows of the group."""
    return WindowAggregate(function, value, _FRAME_WHOLE_GROUP)


def _block_number(
    sample_from: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> Column | None:
    """Return an expression for a row's block number (null in small groups), or None if all groups are small."""
    block_rows = int(
        sample_from.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    )
    group_hash_sql = f"xxhash64({', '.join(by)})"
    sort_key_sql = f"struct({group_hash_sql} AS _group, {', '.join(order_by)})"
    sort_keys = sample_from.selectExpr(f"{sort_key_sql} AS place")
    sample = (
        sort_keys.where(
            f"pmod(xxhash64(place), {max(1, block_rows // _SAMPLES_PER_BLOCK)}) = 0"
        )
        .distinct()
        .coalesce(_SAMPLE_TASKS)
        .orderBy(F.hash("place"))
        .limit(MAX_BLOCK_BOUNDARIES * _SAMPLES_PER_BLOCK)
        .orderBy("place")
        .select("place._group", to_json("place", _JSON_OPTIONS))
        .collect()
    )
    boundaries = [
        boundary
        for _, group_samples in itertools.groupby(sample, key=lambda row: row[0])
        for boundary in list(group_samples)[
            _SAMPLES_PER_BLOCK - 1 :: _SAMPLES_PER_BLOCK
        ]
    ]
    if not boundaries:
        return None
    boundaries_json = lit("[" + ",".join(key_json for _, key_json in boundaries) + "]")
    boundary_array = sort_array(
        from_json(
            boundaries_json,
            ArrayType(sort_keys.schema["place"].dataType),
            _JSON_OPTIONS,
        )
    )
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )

    def binary_search(boundaries_sql: str) -> str:
        return f"""aggregate(array({strides}), 0,
            (_passed, _stride) -> IF(get({boundaries_sql}, _passed + _stride - 1) <= {sort_key_sql}, _passed + _stride, _passed))"""

    is_large_group = expr(
        f"{group_hash_sql} IN ({', '.join(sorted({f'{group_hash}L' for group_hash, _ in boundaries}))})"
    )
    return when(is_large_group, bind(boundary_array, binary_search))


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a fixed sort order within each group. Created by `group_and_sort`.

    If `is_split` is true, the rows have a `_block` column, which is null for groups that were not split.
    """

    rows_with_block: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    is_split: bool

    @property
    def rows(self) -> DataFrame:
        return self.rows_with_block.drop("_block")

    def scan(self, **window_aggs: WindowAggregate) -> OrderedGroups:
        """Add one column per window aggregate. Chained calls can use these columns without another sort."""
        partition_cols = [*self.by, "_block"] if self.is_split else list(self.by)
        window = (
            f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(self.order)}"
        )
        df = self.rows_with_block.selectExpr(
            "*",
            *(
                f"{agg.function}({agg.value}) OVER ({window} ROWS BETWEEN {agg.frame}) AS {name}"
                for name, agg in window_aggs.items()
            ),
        )
        if self.is_split:
            # There is one row per block of a large group, so at most 2 * MAX_BLOCK_BOUNDARIES rows are broadcast.
            df = lookup_join(
                df, broadcast(self._other_blocks(window_aggs)), partition_cols
            )
            combined_cols = {
                name: agg.combine(name, f"_other.{name}")
                for name, agg in window_aggs.items()
            }
            df = df.withColumns(combined_cols).drop("_other")
        return replace(self, rows_with_block=df)

    def _other_blocks(self, window_aggs: dict[str, WindowAggregate]) -> DataFrame:
        """For each block, compute each aggregate over the preceding blocks, or over all blocks for a whole-group frame."""
        block_totals = aggregate(
            self.rows_with_block.where("_block IS NOT NULL"),
            [*self.by, "_block"],
            *(
                f"{agg.function}({agg.value}) AS {name}"
                for name, agg in window_aggs.items()
            ),
        )
        cross_block_sql = ", ".join(
            f"""{agg.function}({name}) OVER (PARTITION BY {", ".join(self.by)} ORDER BY _block
                ROWS BETWEEN {_FRAME_WHOLE_GROUP if agg.frame == _FRAME_WHOLE_GROUP else _FRAME_BEFORE_CURRENT_ROW}) AS {name}"""
            for name, agg in window_aggs.items()
        )
        return block_totals.selectExpr(
            *self.by, "_block", f"struct({cross_block_sql}) AS _other"
        )


def group_and_sort(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> OrderedGroups:
    """Group `df` and sort each group by the `order_by` columns, ascending. Runs one sampling job.

    Rows that tie on `order_by` stay in one block, so it should end with a nearly unique column.
    If `df` is expensive to compute, pass a cheaper, similar DataFrame as `sample_from`. If any group is
    split, `df` is materialized once for the windows and block totals to read, so keep its schema narrow.
    """
    block_number = _block_number(
        df if sample_from is None else sample_from, by, order_by
    )
    if block_number is None:
        return OrderedGroups(df, by, order_by, is_split=False)
    rows_with_block = materialize_as_table(df.withColumn("_block", block_number))
    return OrderedGroups(rows_with_block, by, order_by, is_split=True)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    probe_at: str,
    event_at: str,
    probe_id: str | None = None,
    **window_aggs: WindowAggregate,
) -> DataFrame:
    """Add running aggregates to each probe row, over events with the same key and `event_at` <= `probe_at`.

    The aggregate expressions refer to `events` columns. To get the latest event, take the running max
    of a struct whose first field is the event time; to look forward, negate both times. Passing
    `probe_id` lets the sampling job skip the other probe columns.
    """
    probe_cols = [name for name in probes.columns if name not in on]
    event_values_sql = ", ".join(agg.value for agg in window_aggs.values())
    probe_id_sql = probe_id or ", ".join(probe_cols)
    timeline = events.selectExpr(
        *on,
        f"{event_at} AS _at",
        "false AS _is_probe",
        f"xxhash64({event_values_sql}) AS _tie",
        *(f"{agg.value} AS _{name}" for name, agg in window_aggs.items()),
    ).unionByName(
        probes.selectExpr(
            *on,
            f"{probe_at} AS _at",
            "true AS _is_probe",
            f"xxhash64({probe_id_sql}) AS _tie",
            *probe_cols,
        ),
        allowMissingColumns=True,
    )
    groups = group_and_sort(timeline, on, ["_at", "_is_probe", "_tie"])
    aggregated = groups.scan(
        **{name: replace(agg, value=f"_{name}") for name, agg in window_aggs.items()}
    )
    return aggregated.rows.where("_is_probe").select(*probes.columns, *window_aggs)
