"""Near-duplicate embedding detection: list-decode each vector to its cap filters, join on filter, verify candidates.

A bucket's output grows with its number of vectors, never with its number of pairs:

1. Identical vectors are deduplicated into one weighted node.
2. A node within half the threshold angle of its largest bucket's leader is assigned to that leader's ball.
   By the triangle inequality all members of a ball are linked, so their links are counted without comparison.
3. Buckets that span several balls are split into tiles of bounded size. A sparse tile emits its cross-ball
   links explicitly, and pairs found through several filters are deduplicated.
4. A dense tile emits only a spanning forest. The nodes connected by these forests form a dense
   component, whose links are counted in a second tiled pass that compares each pair once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    size,
)

from telemill.llm.cap_filters import CapFilters, padded_dimension, l2_normalize
from telemill.llm.corpus import (
    configure_session,
    read_corpus,
    store,
    unwrap_row,
    wrap_row,
    with_components,
)
from telemill.llm.exchange import columns
from telemill.llm.filter_join import (
    Links,
    TileVerifier,
    to_scaled_matrix,
    group_by_dimension,
    find_shared_filters,
)
from telemill.plans.columns import aggregate
from telemill.plans.components import connected_components, reduce_edges_to_stars
from telemill.plans.joins import lookup_join

TILE_VECTORS = 1024
# A tile emits its links explicitly if it has at most this many per vector.
LISTED_LINKS = 8

# Prevents rounding errors from assigning a vector to a ball that it lies just outside of.
_BALL_MARGIN = 1e-9
_IS_VALID_EMBEDDING = "forall(embedding, x -> abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"


def mark_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    seed: int = 0,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Link rows whose `embedding`s have a cosine similarity of at least `threshold`, in double precision.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. Pairs below it are never linked. Adds `n_links` (the number of directly linked
    rows), `component_id` (the minimum `vec_id` in the connected component) and `kept` (whether that
    is the row's own id), replacing existing columns with those names.

    Returns one row per input row, and duplicate rows are linked to each other. A vector that is null,
    empty or all zeros, or has a null or non-finite element, is never linked. Vectors may have any
    dimension, but only those of equal dimension are linked. `component_id` is null only if every id
    in the component is null. Empty input yields no rows.
    """
    configure_session(vectors.sparkSession)
    valid_vectors = vectors.where(_IS_VALID_EMBEDDING).selectExpr(
        "bigint(vec_id)", "embedding"
    )
    distinct_vectors = aggregate(
        valid_vectors, ["embedding"], "min(vec_id) AS first_id", "count(*) AS weight"
    )
    # Materialize so that the generated node ids stay stable across task retries.
    nodes = store(distinct_vectors.withColumn("node", monotonically_increasing_id()))
    length_counts = nodes.groupBy(size("embedding")).count().collect()
    dimensions = {padded_dimension(length) for length, _ in length_counts}
    num_nodes = sum(count for _, count in length_counts)
    filters_by_dimension = {
        dimension: CapFilters.tuned(dimension, num_nodes, threshold, recall, seed)
        for dimension in dimensions
    }

    bucket_members = find_shared_filters(nodes, num_nodes, filters_by_dimension)
    balls = _assign_balls(bucket_members, nodes, threshold)
    verifier = TileVerifier(threshold, tile_vectors, max(dimensions, default=1))
    cross_ball_edges, cross_ball_counts = _links_across_balls(
        bucket_members, balls, nodes.drop("first_id"), verifier
    )

    nodes = _with_ball(nodes, balls)
    edges = balls.union(cross_ball_edges)
    node_stats = with_components(nodes.select("node", "first_id"), edges).join(
        nodes, "node"
    )
    node_stats = lookup_join(
        node_stats, aggregate(nodes, ["ball"], "sum(weight) - 1 AS inside"), ["ball"]
    )
    node_stats = node_stats.join(
        aggregate(cross_ball_counts, ["node"], "sum(links) AS outside"), "node", "left"
    )
    marked = vectors.select(wrap_row(), col("vec_id").cast("bigint"), "embedding").join(
        node_stats, "embedding", "left"
    )
    marked = marked.selectExpr(
        "row",
        "vec_id",
        "coalesce(inside, 0) + coalesce(outside, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return unwrap_row(
        marked.withColumn("kept", expr("vec_id <=> component_id")),
        "n_links",
        "component_id",
        "kept",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count at cosine similarity 0.9, its component, and whether it is kept."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return mark_similar_vectors(vectors).drop("embedding")


def _assign_balls(
    bucket_members: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return the nodes within half the threshold angle of their largest bucket's leader, with that leader as `ball`."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _BALL_MARGIN

    @arrow_udf("BOOLEAN")
    def is_in_ball(embeddings: pa.Array, centres: pa.Array) -> pa.Array:
        in_ball = np.zeros(len(embeddings), bool)
        for _, row_indices in group_by_dimension(embeddings):
            unit_vectors, unit_centres = (
                l2_normalize(to_scaled_matrix(array.take(row_indices)))
                for array in (embeddings, centres)
            )
            in_ball[row_indices] = (unit_vectors * unit_centres).sum(
                axis=1
            ) >= half_angle_cosine
        return pa.array(in_ball)

    # A bucket of two is usually a random collision, and a ball would save no work there.
    large_buckets = store(
        aggregate(
            bucket_members, ["group"], "count(*) AS members", "min(node) AS leader"
        ).where("members > 2")
    )
    candidate_balls = aggregate(
        bucket_members.join(large_buckets, "group"),
        ["node"],
        "max(struct(members, leader)).leader AS ball",
    )
    centres = nodes.selectExpr("node AS ball", "embedding AS centre")
    pairs = (
        candidate_balls.where("node != ball").join(nodes, "node").join(centres, "ball")
    )
    pairs = pairs.where("size(embedding) = size(centre)").where(
        is_in_ball("embedding", "centre")
    )
    return store(pairs.select("node", "ball"))


def _with_ball(rows: DataFrame, balls: DataFrame) -> DataFrame:
    return rows.join(balls, "node", "left").withColumn("ball", coalesce("ball", "node"))


def _links_across_balls(
    bucket_members: DataFrame,
    balls: DataFrame,
    nodes: DataFrame,
    verifier: TileVerifier,
) -> tuple[DataFrame, DataFrame]:
    """Return edges (`node`, `partner`) that preserve cross-ball connectivity, and partial `links` counts per node."""
    find_edges = partial(_iter_edges, listed_links=LISTED_LINKS)
    schema = "node BIGINT, partner BIGINT, is_listed BOOLEAN"
    edges = verifier.map_links(
        _with_ball(bucket_members, balls), nodes, find_edges, schema
    )
    sparse_edges = edges.where("is_listed").select("node", "partner").distinct()
    forest_edges = edges.where("NOT is_listed").select("node", "partner")
    if forest_edges.isEmpty():
        return sparse_edges, _weighted_endpoints(sparse_edges, nodes)

    star_edges = connected_components(forest_edges).toDF("node", "group")
    dense_components = store(
        star_edges.union(star_edges.select("group", "group").distinct())
    )
    internal_counts = verifier.map_links(
        _with_ball(dense_components, balls),
        nodes,
        _count_links,
        "node BIGINT, links BIGINT",
    )
    labelled_edges = sparse_edges.join(dense_components, "node", "left").join(
        dense_components.toDF("partner", "other"), "partner", "left"
    )
    external_edges = labelled_edges.where("coalesce(group != other, true)").select(
        "node", "partner"
    )
    return external_edges.union(star_edges), internal_counts.union(
        _weighted_endpoints(external_edges, nodes)
    )


def _weighted_endpoints(links: DataFrame, nodes: DataFrame) -> DataFrame:
    directed_edges = links.selectExpr(
        "stack(2, node, partner, partner, node) AS (node, partner)"
    )
    return directed_edges.join(
        nodes.selectExpr("node AS partner", "weight AS links"), "partner"
    ).select("node", "links")


def _iter_edges(
    shard: pa.RecordBatch, tiles: Iterator[tuple[Links, int]], listed_links: int
) -> Iterator[pa.RecordBatch]:
    node_ids = shard["node"].to_numpy()
    pairs_by_is_listed = {True: [], False: []}
    for (left, right), tile_size in tiles:
        is_listed = len(left) <= listed_links * tile_size
        if not is_listed:
            left, right = columns(
                reduce_edges_to_stars(pa.record_batch({"left": left, "right": right})),
                "node",
                "component",
            )
        pairs_by_is_listed[is_listed].append(
            np.minimum(left, right) * len(shard) + np.maximum(left, right)
        )
    for is_listed, pairs in pairs_by_is_listed.items():
        if pairs:
            low, high = np.sort(
                node_ids[
                    np.stack(np.divmod(np.unique(np.concatenate(pairs)), len(shard)))
                ],
                axis=0,
            )
            yield pa.record_batch(
                {
                    "node": high,
                    "partner": low,
                    "is_listed": np.full(len(low), is_listed),
                }
            )


def _count_links(
    shard: pa.RecordBatch, tiles: Iterator[tuple[Links, int]]
) -> Iterator[pa.RecordBatch]:
    (node_ids, weights), link_counts = columns(shard, "node", "weight"), np.zeros(
        len(shard), np.int64
    )
    for (left, right), _ in tiles:
        np.add.at(link_counts, left, weights[right])
        np.add.at(link_counts, right, weights[left])
    yield pa.record_batch(
        {"node": node_ids[link_counts > 0], "links": link_counts[link_counts > 0]}
    )
