"""JSON batches in the payload format that a collector accepts, such as {"metrics":[...]}."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from telemill.plans.columns import aggregate
from telemill.plans.ordered import group_and_sort, overall, running

ITEMS_PER_PART = 10_000


def pack_batches(
    items: DataFrame,
    group_cols: Sequence[str],
    field: str,
    items_per_part: int = ITEMS_PER_PART,
) -> DataFrame:
    """Pack the JSON strings in `item` into one document per `day` and group, regardless of group size.

    Returns `day`, the grouping columns, `part` and `value`. A document is the concatenation of its
    values in `part` order. Parts are numbered from 0 and hold at most `items_per_part` items each, so a
    document can be streamed to its receiver and no task has to hold a large one in memory.
    """
    batch_keys = ["day", *group_cols]
    # Duplicate items tie under any ordering, so they are counted and numbered as a group.
    item_counts = aggregate(items, [*batch_keys, "item"], "count(*) AS copies")
    cumulative_counts = group_and_sort(item_counts, batch_keys, ["item"]).scan(
        through=running("sum", "copies"), total=overall("sum", "copies")
    )
    part_expr = f"explode(sequence((through - copies) DIV {items_per_part}, (through - 1) DIV {items_per_part})) AS part"
    copies_in_part_expr = f"int(least(through, (part + 1) * {items_per_part}) - greatest(through - copies, part * {items_per_part}))"
    packed = aggregate(
        cumulative_counts.rows.selectExpr("*", part_expr),
        [*batch_keys, "part", "total"],
        f"array_join(flatten(sort_array(collect_list(array_repeat(item, {copies_in_part_expr})))), ',') AS items",
    )
    prefix_expr = f"""IF(part = 0, '{{"{field}":[', ',')"""
    suffix_expr = f"IF(total <= (part + 1) * {items_per_part}, ']}}', '')"
    return packed.selectExpr(
        *batch_keys, "part", f"concat({prefix_expr}, items, {suffix_expr}) AS value"
    )
