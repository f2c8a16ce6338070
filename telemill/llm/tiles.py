"""Pairwise verification within candidate groups of any size, partitioned into tiles of bounded size.

Each group's comparison grid has its outsiders (`is_outsider`) as rows and all its nodes as columns.
Nodes already known to be in the same cluster are not outsiders, so they add columns but never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from telemill.llm.corpus import get_shuffle_partitions
from telemill.llm.exchange import coalesce_batches, iter_sorted_groups
from telemill.llm.memory import with_memory_release


def assign_tiles(members: DataFrame) -> DataFrame:
    """Explode each member into one record per `tile`, flagged as a tile row (`down`) and/or column (`along`)."""
    with_coords_df = members.selectExpr(
        "*", "pmod(xxhash64(node), height) AS y", "pmod(xxhash64(node), width) AS x"
    )
    column_tiles = "sequence(x, height * width - 1, width)"
    row_tiles = "IF(is_outsider, sequence(y * width, (y + 1) * width - 1), array())"
    axis_flags = (
        "is_outsider AND tile DIV width = y AS down",
        "tile % width = x AS along",
    )
    return with_coords_df.selectExpr(
        "*", f"explode(array_union({column_tiles}, {row_tiles})) AS tile"
    ).selectExpr("*", *axis_flags)


def map_tiles(
    members: DataFrame,
    nodes: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to every tile. Each (outsider, node) pair of a group is covered by exactly one tile.

    `members` must have `group`, `node`, `is_outsider`, and the `height` and `width` of the group's grid in
    tiles. Each tile has the columns of `nodes`, plus flags for the grid's rows (`down`) and columns (`along`).
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            pa.concat_batches(list(tile_batches))
            for _, tile_batches in iter_sorted_groups(batches, "group", "tile")
        )
        return coalesce_batches(result for tile in tiles for result in func(tile))

    return (
        assign_tiles(members)
        .select("group", "tile", "node", "is_outsider", "down", "along")
        .join(nodes, "node")
        .repartition(get_shuffle_partitions(members.sparkSession), "group", "tile")
        .sortWithinPartitions("group", "tile")
        .mapInArrow(with_memory_release(process_partition), schema)
    )
