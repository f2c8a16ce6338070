"""Connected components of a graph with numeric node ids.

Large-star and small-star passes (Kiveris et al., "Connected Components in MapReduce and Beyond")
reduce each component to a star centred on its minimum node id. Between iterations, each task merges
the edges in its own partition, like a map-side combiner, which eliminates most of the passes.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.session import materialize, materialize_as_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_MERGE = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label each node in the two-column edge list `edges` with the minimum node id in its component.

    Returns `node` and `component` for every node except the minimum node of each component.
    """
    current_edges = edges.toDF("node", "component").selectExpr(
        "bigint(node)", "bigint(component)"
    )
    while True:
        rebalanced = current_edges.hint("rebalance", "node")
        current_edges = materialize(
            rebalanced.mapInArrow(
                lambda batches: _merge(batches, edges_per_merge),
                "node BIGINT, component BIGINT",
            )
        )
        if _is_star_forest(current_edges):
            return current_edges
        # A checkpoint keeps its plan's size estimate, which every join squares until planning stalls.
        current_edges = _small_star(materialize_as_table(_large_star(current_edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true AS points), struct(component AS node, false AS points)))"
    )
    return (
        aggregate(endpoints, ["node"], "bool_or(points) AND count(*) > 1 AS tangled")
        .where("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = aggregate(
        edges, ["node"], "min(component) AS lowest"
    ).withColumnRenamed("node", "component")
    return lookup_join(edges, min_neighbours, ["component"]).selectExpr(
        "node", "coalesce(lowest, component) AS component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = aggregate(edges, ["node"], "min(component) AS lowest")
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "IF(component = lowest, node, component) AS node", "lowest AS component"
    ).distinct()


def _merge(batches, edges_per_merge):
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= edges_per_merge:
            edges = pa.concat_batches(buffer)
            for start in range(0, edge_count, edges_per_merge):
                yield reduce_edges_to_stars(edges.slice(start, edges_per_merge))
            buffer, edge_count = [], 0
    if edge_count:
        yield reduce_edges_to_stars(pa.concat_batches(buffer))


def reduce_edges_to_stars(edges):
    """Reduce an Arrow batch of edges to stars (`node`, `component`) with the same connectivity, within a task."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        endpoints = parents[endpoints]
    is_leaf = nodes != nodes[parents]
    return pa.record_batch(
        {"node": nodes[is_leaf], "component": nodes[parents[is_leaf]]}
    )
