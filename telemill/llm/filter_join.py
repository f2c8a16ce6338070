"""Similarity join on cap filters. Node IDs are shuffled without their vectors until the candidates are known."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemill.llm.arrays import parent_indices, find_runs
from telemill.llm.cap_filters import (
    FILTERS_PER_CODE,
    CapFilters,
    padded_dimension,
    l2_normalize,
)
from telemill.llm.corpus import get_shuffle_partitions, store
from telemill.llm.exchange import (
    HashBuckets,
    columns,
    coalesce_batches,
    packed_schema,
    iter_sorted_groups,
)
from telemill.llm.memory import with_memory_release
from telemill.llm.tiles import assign_tiles
from telemill.plans.columns import aggregate

# Target amount a task reads at once: (filter, node) entries per bucket, and vector components per shard of tiles.
BUCKET_ENTRIES = 2_000_000
SHARD_VALUES = 1 << 23

_DECODE_BATCH_SIZE = 1024
# Well above the floating-point error in the cosine similarity of two unit vectors.
_ROUNDING_TOLERANCE = 1e-9


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors into a matrix, scaling each row by a power of two so its squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def group_by_dimension(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct vector dimension with the indices of the rows that have it."""
    dimensions = vectors.value_lengths().to_numpy()
    return (
        (dimension, np.flatnonzero(dimensions == dimension))
        for dimension in set(dimensions.tolist())
    )


def find_shared_filters(
    nodes: DataFrame, num_nodes: int, codes: dict[int, CapFilters]
) -> DataFrame:
    """Return a (`group`, `node`) row per member of each filter that multiple nodes pass. `codes` is keyed by padded dimension.

    Within a block, only a filter's first entry is bucketed by filter. The rest are already known to be
    shared and are bucketed by node, so even a very large filter does not cause skew.
    """
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    expected_entries = (
        num_nodes
        * FILTERS_PER_CODE
        * max((filters.codes for filters in codes.values()), default=0)
    )
    buckets = HashBuckets(
        num_partitions
        * max(1, math.ceil(expected_entries / BUCKET_ENTRIES / num_partitions))
    )

    def match_filters(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for dimension, rows in group_by_dimension(batch["embedding"]):
            for chunk in np.array_split(
                rows, math.ceil(len(rows) / _DECODE_BATCH_SIZE)
            ):
                row, filters = codes[padded_dimension(dimension)].decode(
                    l2_normalize(to_scaled_matrix(batch["embedding"].take(chunk)))
                )
                order = np.argsort(row)
                yield pa.record_batch(
                    {
                        "group": filters[order],
                        "node": batch["node"].take(chunk[row[order]]),
                    }
                )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(
            entries for batch in batches for entries in match_filters(batch)
        ):
            group, node = columns(block, "group", "node")
            _, first_indices, inverse, sizes = np.unique_all(group)
            keys = node.copy()
            keys[first_indices] = group[first_indices]
            yield buckets.pack(
                block.append_column("is_shared", pa.array(sizes[inverse] > 1)), keys
            )

    def keep_shared(entries: pa.RecordBatch) -> pa.RecordBatch:
        group, is_shared = columns(entries, "group", "is_shared")
        order = np.argsort(group)
        _, sizes = find_runs(group[order])
        return entries.select(["group", "node"]).take(
            order[is_shared[order] | np.repeat(sizes > 1, sizes)]
        )

    schema = packed_schema(group="BIGINT", node="BIGINT", is_shared="BOOLEAN")
    packed_df = nodes.select("node", "embedding").mapInArrow(
        with_memory_release(pack_entries), schema
    )
    return store(buckets.reduce(packed_df, keep_shared, "group BIGINT, node BIGINT"))


Links = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TileVerifier:
    """Finds pairs within a group whose cosine similarity is at least `threshold`, in tiles of about `tile_vectors` per side.

    Tiles are verified in shards whose size is bounded as long as no vector exceeds `dimension` components. Groups
    with the same minimum ball ID are co-located, and each vector is shuffled once per shard that needs it.
    """

    threshold: float
    tile_vectors: int
    dimension: int

    def map_links(
        self,
        members: DataFrame,
        nodes: DataFrame,
        func: Callable[
            [pa.RecordBatch, Iterator[tuple[Links, int]]], Iterable[pa.RecordBatch]
        ],
        schema: str,
    ) -> DataFrame:
        """Call `func` on each shard with its rows of `nodes` and an iterator of (matching row pairs, tile size).

        `members` has columns `group`, `node` and `ball`. Only pairs from different balls are compared, once per group.
        """

        def process_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = (
                pa.concat_batches(list(shard_batches))
                for _, shard_batches in iter_sorted_groups(batches, "shard")
            )
            return coalesce_batches(
                result
                for shard in shards
                for result in func(shard, self._tile_links(shard))
            )

        assignments_df = self._places(members).join(nodes, "node")
        partitioned_df = assignments_df.repartitionById(
            get_shuffle_partitions(members.sparkSession), "shard"
        )
        return store(
            partitioned_df.sortWithinPartitions("shard").mapInArrow(
                with_memory_release(process_shards), schema
            )
        )

    def _places(self, members: DataFrame) -> DataFrame:
        """Return one row per `node` and `shard`, with the node's tile assignments for that shard in `places`."""
        grids_df = aggregate(
            aggregate(members, ["group", "ball"], "count(*) AS members"),
            ["group"],
            "max_by(ball, members) AS main",
            "min(ball) AS lowest",
            "sum(members) AS members",
            "sum(members) - max(members) AS outsiders",
        )
        shape_exprs = (
            f"ceil(outsiders / {self.tile_vectors}) AS height",
            f"ceil(members / {self.tile_vectors}) AS width",
        )
        grids_df = store(grids_df.where("outsiders > 0").selectExpr("*", *shape_exprs))
        num_assignments = grids_df.selectExpr(
            "coalesce(sum(members * height + outsiders * (width - 1)), 0)"
        ).first()[0]
        num_shards = max(1, math.ceil(num_assignments * self.dimension / SHARD_VALUES))
        tiled_df = assign_tiles(
            members.join(grids_df, "group").selectExpr(
                "*", "ball != main AS is_outsider"
            )
        )
        sharded_df = tiled_df.selectExpr(
            "*", f"int(pmod(xxhash64(lowest, tile), {num_shards})) AS shard"
        ).repartition("node")
        assignments_expr = (
            "collect_list(struct(group, tile, is_outsider, down, along)) AS places"
        )
        return aggregate(sharded_df, ["node", "ball", "shard"], assignments_expr)

    def _tile_links(self, shard: pa.RecordBatch) -> Iterator[tuple[Links, int]]:
        for _, rows in group_by_dimension(shard["embedding"]):
            batch = shard.take(rows)
            (node, ball), matrix = columns(batch, "node", "ball"), to_scaled_matrix(
                batch["embedding"]
            )
            norms = np.linalg.norm(matrix, axis=1)
            assignments = pa.RecordBatch.from_struct_array(batch["places"].flatten())
            group, tile, is_outsider, is_left, is_right = columns(
                assignments, *assignments.schema.names
            )
            row = parent_indices(batch["places"].value_lengths())
            order = np.lexsort((tile, group))
            unit_vectors = matrix / norms[:, None]
            for start, size in zip(*find_runs(group[order], tile[order])):
                tile_entries = order[start : start + size]
                left_entries = tile_entries[is_left[tile_entries]]
                right_entries = tile_entries[is_right[tile_entries]]
                is_match = (
                    unit_vectors[row[left_entries]] @ unit_vectors[row[right_entries]].T
                    >= self.threshold - _ROUNDING_TOLERANCE
                )
                is_match &= ball[row[left_entries], None] != ball[row[right_entries]]
                if is_match.any():
                    # Recheck the few remaining candidates with the exact cosine formula and no tolerance.
                    left_entries = left_entries[is_match.any(axis=1)]
                    right_entries = right_entries[is_match.any(axis=0)]
                    left = row[left_entries]
                    right = row[right_entries]
                    is_match = (
                        matrix[left]
                        @ matrix[right].T
                        / np.outer(norms[left], norms[right])
                        >= self.threshold
                    )
                    is_match &= (ball[left, None] != ball[right]) & (
                        ~is_outsider[right_entries] | (node[left, None] < node[right])
                    )
                    left_matches, right_matches = np.nonzero(is_match)
                    yield (rows[left[left_matches]], rows[right[right_matches]]), size
