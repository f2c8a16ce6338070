"""Jaccard similarity matching of sets without an all-pairs comparison.

With items sorted by ascending frequency, two similar sets must share two items in their prefixes
(prefix filtering; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"). Each
such item pair defines a bucket. A set is first compared with only two earlier members of each of
its buckets, which resolves a cluster of near-duplicates of any size in linear time. The remaining
comparisons that could still change the result then run as a tiled join.

When no item is rare, as with the symbols of one app, prefix buckets grow with the data. Every set is
therefore also assigned to hash buckets that cover many of its items at once, and probes whichever
bucket type yields fewer candidates. Either type alone is enough to find all its matches.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from telemill.plans.columns import aggregate
from telemill.plans.components import connected_components
from telemill.plans.joins import lookup_join, tiled_join
from telemill.plans.ordered import group_and_sort, preceding
from telemill.session import materialize

# MinHash LSH parameters: the false negative rate is about 1 in 400 at a similarity of 0.7.
BANDS, BAND_ROWS = 48, 6

_MASK_BITS = 5
# Prefix buckets are always used when they yield at most this many candidates.
_SMALL_CANDIDATE_COUNT = 16


class SimilarSets:
    """Similarity index over rows of `set_id`, `scope` and an array of distinct `items`.

    Sets are compared only within a scope and must be unique within it. Pairs below the threshold
    never match. With `approximate`, the hash buckets are MinHash bands, which stay selective at
    low thresholds but allow false negatives; otherwise matching is exact.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction, approximate: bool = False):
        if not Fraction(1, 2) < threshold <= 1:
            raise ValueError(
                "The threshold must lie above one half, so that similar sets share two items."
            )
        self._sets = sets
        self._shared = threshold.numerator
        self._either = threshold.denominator
        item_hashes = sets.selectExpr(
            "set_id",
            "scope",
            "size(items) AS size",
            "transform(items, x -> xxhash64(x)) AS own",
        )
        hash_members = (
            self._band_members(item_hashes)
            if approximate
            else self._covering_members(item_hashes)
        )
        self._members = materialize(
            self._prefix_members()
            .selectExpr("*", "true AS is_prefix")
            .union(
                hash_members.selectExpr(
                    "bucket", "set_id", "size", "size AS reach", "false AS is_prefix"
                )
            )
        )

    def clusters(self) -> DataFrame:
        """Return `set_id` and `cluster_id` for each set that is transitively similar to one with a lower id."""
        components = connected_components(
            self._nearby_matches().select("set_id", "other_id")
        )
        component_sizes = aggregate(components, ["component"], "count(*) + 1 AS sets")
        labelled_nodes = components.union(
            component_sizes.selectExpr("component AS node", "component")
        )
        initial_clusters = lookup_join(
            labelled_nodes, component_sizes, ["component"]
        ).selectExpr("node AS set_id", "sets", "component")
        members = lookup_join(self._members, initial_clusters, ["set_id"]).selectExpr(
            *self._members.columns,
            "struct(coalesce(sets, 1) AS sets, coalesce(component, set_id) AS id) AS family",
        )
        # A set probes only members of larger clusters, so the largest cluster in a bucket does no probing.
        bucket_bounds = aggregate(
            members, ["bucket"], "max(family) AS largest", "min(family) AS smallest"
        )
        members = materialize(
            lookup_join(
                members, bucket_bounds.where("smallest < largest"), ["bucket"], "inner"
            )
        )
        candidate_pairs = self._feasible_pairs(
            members.where("family < largest"), members
        ).where("family < other.family")
        edges = self._verify(
            candidate_pairs.selectExpr("set_id", "other.set_id AS other_id")
        )
        return connected_components(
            edges.select("set_id", "other_id").union(components)
        ).toDF("set_id", "cluster_id")

    def earlier_matches(self) -> DataFrame:
        """Return `set_id`, one `other_id` and `similarity` for each set that is similar to one with a lower id."""
        initial_matches = materialize(self._nearby_matches())
        unmatched = lookup_join(
            self._members,
            initial_matches.select("set_id").distinct(),
            ["set_id"],
            "left_anti",
        )
        candidate_pairs = self._feasible_pairs(unmatched, self._members).where(
            "other.set_id < set_id"
        )
        matches = initial_matches.unionByName(
            self._verify(
                candidate_pairs.selectExpr("set_id", "other.set_id AS other_id")
            )
        )
        best_matches = aggregate(
            matches, ["set_id"], "max(struct(similarity, other_id)) AS best"
        )
        return best_matches.select("set_id", "best.other_id", "best.similarity")

    def _band_members(self, item_hashes: DataFrame) -> DataFrame:
        minhash_exprs = ", ".join(
            f"array_min(transform(own, x -> xxhash64(x, band, {row})))"
            for row in range(BAND_ROWS)
        )
        bands = item_hashes.selectExpr("*", f"explode(sequence(1, {BANDS})) AS band")
        return bands.selectExpr("*", f"xxhash64(scope, {minhash_exprs}) AS bucket")

    def _covering_members(self, item_hashes: DataFrame) -> DataFrame:
        """Assign covering LSH buckets (Pagh, "Locality-sensitive Hashing without False Negatives").

        Items are hashed into enough parts that similar sets differ in fewer than `_MASK_BITS` items of
        some part. Each item has a bit vector, and some mask is orthogonal to all those differing items.
        A bucket hashes the items of a part that are not orthogonal to a mask (about half), so the two
        sets share that mask's bucket. The smaller set determines the number of parts.
        """
        num_masks = (1 << _MASK_BITS) - 1
        num_parts_template = f"int(ceil({{}}) * {self._either - self._shared} DIV {self._shared * _MASK_BITS}) + 1"
        min_parts = num_parts_template.format(f"size * {self._shared} / {self._either}")
        max_parts = num_parts_template.format("size")
        masked_item_expr = (
            f"IF(bit_count((pmod(x, {num_masks}) + 1) & mask) % 2 = 1, x, 0L)"
        )
        signature_expr = (
            f"aggregate(own, 0L, (all_so_far, x) -> all_so_far ^ {masked_item_expr})"
        )
        return (
            item_hashes.selectExpr(
                "*", f"explode(sequence({min_parts}, {max_parts})) AS parts"
            )
            .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
            .withColumn(
                "own", expr("filter(own, x -> pmod(shiftright(x, 32), parts) = part)")
            )
            .selectExpr("*", f"explode(sequence(1, {num_masks})) AS mask")
            .selectExpr(
                "*", f"xxhash64(scope, parts, part, mask, {signature_expr}) AS bucket"
            )
        )

    def _prefix_members(self) -> DataFrame:
        """Return one row per set and prefix bucket.

        `reach` is the maximum overlap with another set if the bucket's items are the first two they share.
        """
        items = self._sets.selectExpr("set_id", "scope", "explode(items) AS item")
        item_counts = aggregate(items, ["scope", "item"], "count(*) AS holders")
        # Items unique to one set count towards its size but produce no bucket.
        token_expr = (
            "IF(holders > 1, struct(holders, xxhash64(scope, item) AS token), NULL)"
        )
        sorted_tokens = aggregate(
            lookup_join(items, item_counts, ["scope", "item"]),
            ["set_id"],
            "int(count(*)) AS size",
            f"sort_array(collect_list({token_expr})).token AS tokens",
        )
        min_overlap_expr = f"int(ceil(size * {self._shared} / {self._either}))"
        prefix_expr = f"slice(tokens, 1, greatest(size(tokens) - {min_overlap_expr} + 2, 0)) AS front"
        return (
            sorted_tokens.selectExpr(
                "set_id", "size", "size(tokens) AS shareable", prefix_expr
            )
            .selectExpr("*", "posexplode(front) AS (skipped, second)")
            .selectExpr("*", "explode(slice(front, 1, skipped)) AS first")
            .selectExpr(
                "xxhash64(first, second) AS bucket",
                "set_id",
                "size",
                "shareable - skipped + 1 AS reach",
            )
        )

    def _nearby_matches(self) -> DataFrame:
        """Compare each set with the first and the previous member of each of its prefix buckets."""
        neighbours = group_and_sort(
            self._members.where("is_prefix").select("bucket", "set_id"),
            ["bucket"],
            ["set_id"],
        ).scan(
            first_id=preceding("min", "set_id"), previous_id=preceding("max", "set_id")
        )
        candidate_pairs = neighbours.rows.selectExpr(
            "set_id", "explode(array(first_id, previous_id)) AS other_id"
        )
        return self._verify(candidate_pairs.where("other_id < set_id"))

    def _feasible_pairs(self, members: DataFrame, others: DataFrame) -> DataFrame:
        """Return candidate pairs within each bucket whose `size` and `reach` allow the required overlap.

        The filter runs once per (bucket, size, reach) group, so pruned pairs are never generated. Each
        set then uses only the bucket type (prefix or hash) with fewer remaining candidates.
        """
        join_keys = ["bucket", "other_size", "other_reach"]
        others = others.selectExpr(
            "bucket", "size AS other_size", "reach AS other_reach", "struct(*) AS other"
        )
        candidate_groups = lookup_join(
            members, others.groupBy(*join_keys).count(), ["bucket"], "inner"
        ).where(self._is_enough("least(reach, other_reach)", "size + other_size"))
        count_template = "sum(IF({}, count, 0)) OVER (PARTITION BY set_id)"
        prefix_count = count_template.format("is_prefix")
        hash_count = count_template.format("NOT is_prefix")
        with_strategy = candidate_groups.selectExpr(
            "*",
            f"{prefix_count} <= greatest({hash_count}, {_SMALL_CANDIDATE_COUNT}) AS by_prefix",
        )
        return tiled_join(
            materialize(with_strategy.where("is_prefix = by_prefix")), others, join_keys
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        set_items = self._sets.select("set_id", "items")
        pairs_with_items = lookup_join(
            lookup_join(pairs.distinct(), set_items, ["set_id"]),
            set_items.toDF("other_id", "other_items"),
            ["other_id"],
        )
        return (
            pairs_with_items.selectExpr(
                "set_id",
                "other_id",
                "size(array_intersect(items, other_items)) AS shared",
                "size(items) + size(other_items) AS sizes",
            )
            .where(self._is_enough("shared", "sizes"))
            .selectExpr("set_id", "other_id", "shared / (sizes - shared) AS similarity")
        )

    def _is_enough(self, overlap: str, total_size: str) -> str:
        """Return the Jaccard threshold as an integer SQL predicate, for two sets whose sizes sum to `total_size`."""
        return f"{overlap} * {self._shared + self._either} >= ({total_size}) * {self._shared}"
