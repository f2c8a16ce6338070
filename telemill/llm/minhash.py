"""Near-duplicate detection with circulant MinHash (Li and Li, "C-MinHash"), LSH banding and exact verification.

Texts that share an LSH bucket are candidates, but the pairs in a bucket are never enumerated:

1. Exact duplicates are collapsed into one node.
2. Each node is verified against one partner: the most central node that it shares a bucket with.
   This builds a cluster of near duplicates (the `family` column) of any size with one comparison per member.
3. Only buckets that still contain multiple clusters are revisited. A node's shingle overlap with any
   other cluster is bounded by its overlap with all other clusters combined, which prunes texts that
   only share boilerplate.
4. The remaining nodes in the buckets led by each cluster are verified once, in tiles. Each tile
   computes exact shingle set intersections as a matrix product and returns a spanning forest.

As a result, every similar candidate pair ends up in the same connected component, with no false-positive edges.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, struct

from telemill.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    parent_indices,
    concat_ranges,
    find_runs,
)
from telemill.llm.corpus import (
    doc_id,
    configure_session,
    read_corpus,
    store,
    unwrap_row,
    wrap_row,
    with_components,
)
from telemill.llm.exchange import columns
from telemill.llm.hashing import mix64, window_hashes
from telemill.llm.texts import WORD_PATTERN, WordSpans, as_binary, map_texts
from telemill.llm.tiles import map_tiles
from telemill.plans.columns import aggregate
from telemill.plans.components import reduce_edges_to_stars
from telemill.plans.joins import lookup_join
from telemill.plans.ranking import first_per_group

# Target text size in bytes, and approximate maximum number of texts, for each side of a tile.
TILE_BYTES, TILE_TEXTS = 1_500_000, 500

_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash LSH over shingles of `shingle_words` words, with a Jaccard similarity threshold of `percent`.

    With the default bands, the false-negative rate is about 5e-6 for a pair at exactly 75%
    similarity, and about 5e-8 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text."""
        return self._hashed_sets(_lowercase_words(texts))

    def numbered_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and collision-free IDs for each text's distinct shingles."""
        words = _lowercase_words(texts)
        width = self.shingle_words
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        row_idx = parent_indices(shingle_counts)
        word_idx = concat_ranges(words.offsets[:-1], shingle_counts)[
            :, None
        ] + np.arange(width)
        word_ids = words.numbered().indices.to_numpy().take(word_idx, mode="clip")
        word_ids[word_idx >= words.offsets[row_idx + 1, None]] = -1
        shingles = to_binary_array(
            word_ids.tobytes(), np.full(len(row_idx), width * word_ids.itemsize)
        ).dictionary_encode()
        pairs = np.sort(row_idx << 32 | shingles.indices.to_numpy())
        return np.divmod(pairs[find_runs(pairs)[0]], 1 << 32)

    def _hashed_sets(self, words: WordSpans) -> list[np.ndarray]:
        hashes = words.hashes()
        windows = window_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in itertools.pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                sorted_hashes = np.sort(windows[start : end - self.shingle_words + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                sets.append(window_hashes(hashes[start:end], max(1, end - start)))
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row for each non-empty set.

        An initial permutation maps the shingles to 2**32 positions. Signature element `k` is the
        minimum over those positions of a second permutation, circularly shifted by `k`. Both are
        computed from invertible operations (odd multiplications and xor-shifts) instead of lookup tables.
        """
        offset, inner, outer = (
            np.random.default_rng(self.seed).integers(1 << 32, size=3, dtype=np.uint32)
            | 1
        )
        positions = (np.concatenate(sets) >> 32).astype(np.uint32) + offset
        positions = _permute(positions ^ (positions >> 16), outer, inner)
        starts, _ = find_runs(parent_indices([len(shingles) for shingles in sets]))
        shifts = np.arange(self.bands * self.band_rows, dtype=np.uint32)
        return np.stack(
            [
                np.minimum.reduceat(_permute(positions - shift, inner, outer), starts)
                for shift in shifts
            ],
            1,
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's distinct shingle count and its LSH bucket per band. Empty sets get no buckets."""
        words = _lowercase_words(texts)
        sets = self._hashed_sets(words)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        # A repeated hash may be a collision, so only texts with repeated hashes need an exact recount.
        if len(
            recount_idx := np.flatnonzero(
                sizes <= np.diff(words.offsets) - self.shingle_words
            )
        ):
            sizes[recount_idx] = np.bincount(
                self.numbered_shingles(texts.take(recount_idx))[0]
            )
        buckets = mix64(np.arange(self.bands))
        for band_row in np.moveaxis(
            self.signatures(sets).reshape(-1, self.bands, self.band_rows), 2, 0
        ):
            buckets = mix64(buckets + band_row)
        return to_struct_array(
            n_shingles=sizes,
            buckets=to_list_array(
                buckets.ravel().view(np.int64), self.bands * (sizes > 0)
            ),
        )

    def are_similar(self, texts: pa.Array, others: pa.Array) -> Iterator[bool]:
        """Yield whether each pair meets the Jaccard threshold, comparing exact word shingles instead of hashes."""
        pairs = zip(as_binary(texts).to_pylist(), as_binary(others).to_pylist())
        for other, group in itertools.groupby(pairs, lambda pair: pair[1]):
            other_shingles = self._shingles(other)
            for text, _ in group:
                shingles = self._shingles(text)
                overlap = len(shingles & other_shingles)
                yield 100 * overlap >= self.percent * (
                    len(shingles) + len(other_shingles) - overlap
                )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(len(words), self.shingle_words))
                )
            )
        )


def _lowercase_words(texts: pa.Array) -> WordSpans:
    return WordSpans(
        pa.array([text.lower() for text in as_binary(texts).to_pylist()], pa.binary())
    )


def _permute(places: np.ndarray, inner: np.uint32, outer: np.uint32) -> np.ndarray:
    places = places * inner
    places ^= places >> 15
    places *= outer
    return places


def mark_near_duplicates(
    docs: DataFrame, method: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Cluster documents whose shingle sets are similar, directly or transitively.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle. Adds `n_shingles`, `component_id` (the lowest `doc_id` in the component) and
    `kept` (whether `doc_id` equals `component_id`), replacing any existing columns with these names.

    Returns one row per input row, matched on its own text even if IDs are duplicated. Null texts and
    texts with no words never match. `component_id` is null only if all IDs in the component are null.
    Long texts are not truncated, so task memory grows with text length. Empty input returns no rows.
    """
    components = _cluster_distinct_texts(docs, method).select(
        "digest", "n_shingles", "component_id"
    )
    rows = docs.select(wrap_row(), doc_id(), _text_digest()).join(components, "digest")
    rows = rows.withColumn(
        "component_id", expr("IF(n_shingles = 0, doc_id, component_id)")
    )
    return unwrap_row(
        rows.withColumn("kept", expr("doc_id <=> component_id")),
        "n_shingles",
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, method: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Deduplicate to exactly one row per `mark_near_duplicates` component, keeping one with the lowest `doc_id`."""
    min_key_expr = "min_by(struct(first_id AS doc_id, digest), struct(first_id IS NULL, first_id, digest)) AS key"
    representatives = aggregate(
        _cluster_distinct_texts(docs, method), ["component"], min_key_expr
    )
    has_words = coalesce(col("text").rlike(WORD_PATTERN), lit(False)).alias("has_words")
    rows = docs.select(
        wrap_row(), struct(doc_id(), _text_digest()).alias("key"), has_words
    ).join(representatives, "key", "left")
    return unwrap_row(
        first_per_group(
            rows.where("component IS NOT NULL OR NOT has_words"), ["key"], ["key"]
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and `kept` flag, at 75% Jaccard similarity of 5-word shingles."""
    return mark_near_duplicates(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def _text_digest() -> Column:
    return expr("unhex(sha2(coalesce(text, ''), 256)) AS digest")


def _cluster_distinct_texts(docs: DataFrame, method: CirculantMinHash) -> DataFrame:
    """Return one row per distinct text, with `digest`, `first_id`, `n_shingles`, `component` and `component_id`."""
    configure_session(docs.sparkSession)
    sketch = map_texts(
        method.sketch, "STRUCT<n_shingles: BIGINT, buckets: ARRAY<BIGINT>>"
    ).alias("sketch")
    distinct_texts = aggregate(
        docs.select(doc_id(), _text_digest(), sketch),
        ["digest"],
        "min(doc_id) AS first_id",
        "any_value(sketch) AS sketch",
    )
    # Materialize the nondeterministic node IDs so they stay stable across task retries and recomputation.
    nodes = store(
        distinct_texts.selectExpr(
            "monotonically_increasing_id() AS node", "digest", "first_id", "sketch.*"
        )
    )
    members = _find_shared_buckets(nodes)
    texts = _fetch_node_texts(nodes.join(members, "node", "left_semi"), docs)

    leaders = aggregate(members, ["bucket"], "max(struct(centrality, node)) AS leader")
    partners = aggregate(
        lookup_join(members, leaders, ["bucket"]),
        ["node"],
        "max(leader).node AS partner",
    )
    links = _verified(partners.where("node != partner"), texts, method)
    unresolved = _unresolved_members(members, links)
    if not unresolved.isEmpty():
        links = links.union(
            _links_across_clusters(
                unresolved, _filter_candidate_texts(unresolved, texts, method), method
            )
        )
    return with_components(nodes.drop("buckets"), links)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. A node's `centrality` is the total size of its shared buckets."""
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    bucket_sizes = store(
        aggregate(members, ["bucket"], "count(*) AS members").where("members > 1")
    )
    centrality_expr = "sum(members) OVER (PARTITION BY node) AS centrality"
    return store(
        members.join(bucket_sizes, "bucket").selectExpr(
            "bucket", "node", centrality_expr
        )
    )


def _fetch_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    node_keys = nodes.selectExpr("first_id AS doc_id", "digest", "node")
    matched_docs = lookup_join(
        docs.select(doc_id(), _text_digest(), "text"),
        node_keys,
        ["doc_id", "digest"],
        "inner",
    )
    return store(
        first_per_group(matched_docs.select("node", "text"), ["node"], ["node"])
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, method: CirculantMinHash
) -> DataFrame:
    @arrow_udf("BOOLEAN")
    def are_similar(node_texts: pa.Array, partner_texts: pa.Array) -> pa.Array:
        return pa.array(method.are_similar(node_texts, partner_texts), pa.bool_())

    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("partner", "partner_text"), "partner"
    )
    return store(
        text_pairs.where(are_similar("text", "partner_text")).select("node", "partner")
    )


def _unresolved_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple clusters. Buckets led by the same cluster form a `group`."""
    members = members.join(links, "node", "left").withColumn(
        "family", coalesce("partner", "node")
    )
    buckets = aggregate(
        members,
        ["bucket"],
        "max_by(family, struct(centrality, node)) AS group",
        "min(family) != max(family) AS mixed",
    )
    mixed_members = lookup_join(members, buckets.where("mixed"), ["bucket"], "inner")
    return store(mixed_members.select("group", "node", "family").distinct())


def _filter_candidate_texts(
    members: DataFrame, texts: DataFrame, method: CirculantMinHash
) -> DataFrame:
    """Return `text` and its byte `size` for nodes whose shingle overlap with other clusters could meet the threshold."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = method.shingle_sets(texts)
        return to_list_array(
            np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
        )

    nodes = members.select("node", "family").distinct().join(texts, "node")
    shingle_sets = nodes.select(
        "node", "family", map_texts(hash_shingles, "ARRAY<BIGINT>").alias("shingles")
    )
    shingle_sets = store(shingle_sets.selectExpr("*", "bigint(size(shingles)) AS size"))
    shingles = shingle_sets.selectExpr(
        "node", "family", "size", "explode(shingles) AS shingle"
    )
    shared_shingles = aggregate(
        shingles, ["shingle"], "min(family) != max(family) AS spread"
    ).where("spread")
    overlap_bounds = aggregate(
        shingles.join(store(shared_shingles), "shingle"),
        ["node", "family", "size"],
        "count(*) AS overlap",
    )
    candidates = store(
        overlap_bounds.where(f"100 * overlap >= {method.percent} * size").select(
            "node", "family"
        )
    )
    return texts.selectExpr("*", "octet_length(text) AS size").join(candidates, "node")


def _links_across_clusters(
    members: DataFrame, texts: DataFrame, method: CirculantMinHash
) -> DataFrame:
    members = members.join(texts.select("node", "size"), "node").selectExpr(
        "*",
        "family != group AS is_outsider",
        f"least(1, greatest(size / {TILE_BYTES}, 1 / {TILE_TEXTS})) AS share",
    )
    grid_sizes = aggregate(
        members,
        ["group"],
        "ceil(sum(share) FILTER (WHERE is_outsider)) AS height",
        "ceil(sum(share)) AS width",
    )
    members = lookup_join(members, grid_sizes.where("height > 0"), ["group"], "inner")
    return store(
        map_tiles(
            members,
            texts,
            lambda tile: _merge_clusters(tile, method),
            "node BIGINT, component BIGINT",
        )
    )


def _merge_clusters(
    tile: pa.RecordBatch, method: CirculantMinHash
) -> Iterator[pa.RecordBatch]:
    cluster_ids, is_left, is_right = columns(tile, "family", "down", "along")
    row_idx, shingle_ids = method.numbered_shingles(tile["text"])
    set_sizes = np.bincount(row_idx, minlength=len(tile))
    is_shared = (np.bincount(shingle_ids) > 1) & (
        np.bincount(shingle_ids, is_left[row_idx]) > 0
    )
    row_idx = row_idx[is_shared[shingle_ids]]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    overlap = np.zeros((is_left.sum(), is_right.sum()))
    for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(tile), min(_SHINGLES_PER_PRODUCT, is_shared.sum() - start)), np.float32
        )
        in_chunk = (col_idx >= start) & (col_idx < start + _SHINGLES_PER_PRODUCT)
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += incidence[is_left] @ incidence[is_right].T
    left, right = np.nonzero(
        100 * overlap
        >= method.percent * (set_sizes[is_left, None] + set_sizes[is_right] - overlap)
    )
    yield reduce_edges_to_stars(
        pa.record_batch(
            {"left": cluster_ids[is_left][left], "right": cluster_ids[is_right][right]}
        )
    )
