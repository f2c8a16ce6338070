import math
from collections import Counter

import numpy as np
import pytest

from telemill.llm import embedding_dedup, filter_join
from telemill.llm.cap_filters import CapFilters, list_decode, l2_normalize
from telemill.llm.embedding_dedup import mark_similar_vectors, near_duplicate_embeddings
from tests.llm import samples

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_dedup(rows):
    valid_vectors = [
        (row_idx, np.array(vector) / max(map(abs, vector)))
        for row_idx, (_, vector) in enumerate(rows)
        if vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    ]
    edges = []
    for dim in {len(vector) for _, vector in valid_vectors}:
        row_indices, vectors = zip(
            *(
                (row_idx, vector)
                for row_idx, vector in valid_vectors
                if len(vector) == dim
            )
        )
        unit_vectors = l2_normalize(np.array(vectors))
        edges += [
            (row_indices[a], row_indices[b])
            for a, b in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))
        ]
    degrees = Counter(row_idx for edge in edges for row_idx in edge)
    ids = [vec_id for vec_id, _ in rows]
    component_ids = samples.reference_component_ids(ids, edges)
    return Counter(
        (ids[row_idx], degrees[row_idx], component_id, ids[row_idx] == component_id)
        for row_idx, component_id in enumerate(component_ids)
    )


def count_dedup_results(result):
    return Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in result
    )


def test_list_decode_returns_exactly_the_directions_above_cutoff():
    scores = list(np.random.default_rng(0).standard_normal((3, 50, 7)))
    totals = (
        scores[0][:, :, None, None]
        + scores[1][:, None, :, None]
        + scores[2][:, None, None, :]
    )
    assert np.array_equal(
        list_decode(scores, 3.0), np.nonzero(totals.reshape(50, -1) >= 3.0)
    )


@pytest.mark.parametrize("corpus_size", [1_000, 1_000_000])
def test_sparse_pairs_at_threshold_collide_and_unrelated_vectors_rarely_do(corpus_size):
    rng, num_pairs = np.random.default_rng(7), 600
    left = l2_normalize(np.pad(rng.standard_normal((num_pairs, 32)), ((0, 0), (0, 32))))
    right = 0.9 * left + math.sqrt(0.19) * np.eye(64)[rng.integers(32, 64, num_pairs)]
    filters = CapFilters.tuned(64, corpus_size, 0.9, 0.999, seed=0)
    left_assignments, right_assignments = (
        set(zip(*filters.decode(vectors))) for vectors in (left, right)
    )
    assert (
        len({pair_idx for pair_idx, _ in left_assignments & right_assignments})
        >= 0.99 * num_pairs
    )
    _, filter_ids = filters.decode(l2_normalize(rng.standard_normal((1000, 64))))
    assert (
        len(filter_ids) - len(set(filter_ids)) <= 50 * len(filter_ids) / corpus_size + 3
    )


def test_keeps_exactly_the_filters_with_multiple_nodes(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 64))
    vectors[::3] = vectors[0] + 0.2 * rng.standard_normal((100, 64))
    vectors[-1] = vectors[1]
    filters = CapFilters.tuned(64, len(vectors), 0.9, 0.999, seed=0)
    nodes_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "node BIGINT, embedding ARRAY<DOUBLE>"
    )
    node_ids, filter_ids = (
        ids.tolist() for ids in filters.decode(l2_normalize(vectors))
    )
    filter_sizes = Counter(filter_ids)
    shared_filters = filter_join.find_shared_filters(
        nodes_df, len(vectors), {64: filters}
    ).collect()
    assert sorted(map(tuple, shared_filters)) == sorted(
        entry for entry in zip(filter_ids, node_ids) if filter_sizes[entry[0]] > 1
    )


@pytest.mark.parametrize(("listed_links", "shard_values"), [(8, 1 << 23), (2, 1 << 18)])
def test_links_match_brute_force_on_clusters_and_edge_cases(
    spark, monkeypatch, listed_links, shard_values
):
    monkeypatch.setattr(embedding_dedup, "LISTED_LINKS", listed_links)
    monkeypatch.setattr(filter_join, "SHARD_VALUES", shard_values)
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.standard_normal((6, 64)))
    cluster_specs = [
        (0, 0.002, 120),
        (0, 0.05, 40),
        (1, 0.03, 60),
        (2, 0.042, 60),
        (3, 0, 30),
        (4, 0.06, 30),
    ]
    vectors = [
        centroids[i] + stddev * rng.standard_normal(64)
        for i, stddev, count in cluster_specs
        for _ in range(count)
    ]
    vectors += [
        *rng.standard_normal((100, 64)),
        centroids[3] * 1e200,
        centroids[3] * 1e-200,
        -centroids[3],
    ]
    vectors = [vector.tolist() for vector in vectors]
    vectors += [[math.cos(step / 3), math.sin(step / 3)] for step in range(12)] + [
        [1.0, 0.0, 0.0],
        [2.0],
        [3.0],
    ]
    vectors += [None, [], [0.0] * 64, [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [
        *rows[:3],
        (None, vectors[0]),
        (None, centroids[5].tolist()),
        (rows[0][0], vectors[200]),
    ]
    vectors_df = samples.with_clashing_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA)
    )
    result = mark_similar_vectors(
        vectors_df, recall=1 - 1e-7, tile_vectors=16
    ).collect()
    assert count_dedup_results(result) == brute_force_dedup(rows)
    samples.assert_columns_preserved(result, "kept")


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_similar_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []
    )


def test_sample_report_matches_brute_force(spark, sample):
    rows = (
        spark.read.parquet(f"{sample.folder}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    assert count_dedup_results(
        near_duplicate_embeddings(spark, sample.folder).collect()
    ) == brute_force_dedup(rows)
