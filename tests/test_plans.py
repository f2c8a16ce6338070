"""The building blocks: exact results, and hot keys that really are split."""

import itertools
import math
import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from telemill.functions.pii import scrub_text
from telemill.operators.traces.trees import span_tree_depth, trace_critical_path
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.components import connected_components
from telemill.plans.evaluation import area_under_roc
from telemill.plans.forest import LOCAL_TRACE_ROWS_SETTING
from telemill.plans.joins import lookup_join, tiled_join
from telemill.plans.ordered import (
    BLOCK_ROWS_SETTING,
    MAX_BLOCK_BOUNDARIES,
    group_and_sort,
    overall,
    preceding,
    running,
)
from telemill.plans.ranking import deduplicate_by_id, top_per_group
from telemill.plans.similarity import SimilarSets
from tests.plain.errors import similar_pairs
from tests.plain.users import merge_overlapping
from tests.support.compare import assert_same_rows, rows_of
from tests.support.data import frame


def get_final_plan(result, capsys) -> str:
    result.collect()
    result.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def make_skewed_df(spark, rows: int):
    """A third of the rows under key 0, and the rest under keys of their own."""
    return spark.range(0, rows, 1, 8).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")


@pytest.mark.parametrize("block_rows", [16, 10**9])
def test_scans_are_exact_with_and_without_cuts(spark, settings, block_rows):
    settings({BLOCK_ROWS_SETTING: block_rows})
    draw = random.Random(1)
    rows = [
        (
            draw.choice([None, "hot", str(n % 90)]),
            n,
            draw.choice([None, draw.randint(-9, 9)]),
        )
        for n in range(900)
    ]
    ordered = group_and_sort(
        frame(spark, "key STRING, n INT, v BIGINT", rows), ["key"], ["n"]
    )
    assert ordered.is_split == (block_rows == 16)

    def expected(key, n):
        values = [(m, v) for k, m, v in rows if k == key and v is not None]
        frames = (
            [v for m, v in values if m <= n],
            [v for m, v in values if m < n],
            [v for _, v in values],
        )
        return [
            function(frame) if frame else None
            for frame in frames
            for function in (sum, max, min)
        ]

    scans = {
        f"{kind.__name__}_{f}": kind(f, "v")
        for kind in (running, preceding, overall)
        for f in ("sum", "max", "min")
    }
    assert_same_rows(
        ordered.scan(**scans).rows, [(*row, *expected(*row[:2])) for row in rows]
    )


def test_a_hot_key_is_cut_into_even_blocks_even_within_one_instant(spark, settings):
    settings({BLOCK_ROWS_SETTING: 2000})
    rows = make_skewed_df(spark, 300_000).selectExpr("*", "timestamp_seconds(0) AS at")
    ordered = group_and_sort(rows, ["key"], ["at", "id"]).scan(seen=running("sum", "1"))
    assert (
        ordered.rows_with_block.groupBy("key", "_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 8000
    )
    assert ordered.rows.where("seen != IF(key = 0, id / 3 + 1, 1)").isEmpty()


def test_blocks_grow_once_there_would_be_too_many_cuts(spark, settings):
    settings({BLOCK_ROWS_SETTING: 8})
    ordered = group_and_sort(
        spark.range(400_000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
    )
    assert (
        MAX_BLOCK_BOUNDARIES / 2
        < ordered.rows_with_block.select("_block").distinct().count()
        <= MAX_BLOCK_BOUNDARIES + 1
    )
    assert (
        ordered.scan(seen=running("sum", "1"))
        .rows.where("seen != id DIV 2 + 1")
        .count()
        == 0
    )


def test_a_hot_key_is_split_even_if_its_rows_are_already_together(spark, settings):
    settings(
        {
            BLOCK_ROWS_SETTING: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    ordered = group_and_sort(
        make_skewed_df(spark, 150_000).repartition("key"), ["key"], ["id"]
    ).scan(seen=running("sum", "1"))
    tasks = (
        ordered.rows.withColumn("task", spark_partition_id())
        .where("seen > 1")
        .select("task")
        .distinct()
    )
    assert tasks.count() > 4


def test_area_under_roc_counts_ties_half(spark):
    rows = frame(
        spark,
        "g INT, score DOUBLE, y BOOLEAN",
        [(1, 0.1, False), (1, 0.5, False), (1, 0.5, True), (2, 0.3, True)],
    )
    assert_same_rows(
        area_under_roc(rows, ["g"], "score", "y"), [(1, 1, 2, 0.75), (2, 1, 0, None)]
    )


def test_lookup_lets_spark_split_a_hot_key_against_a_grouped_table(
    spark, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    rows = make_skewed_df(spark, 150_000)
    joined = lookup_join(rows, rows.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(
        joined.groupBy("count").agg(F.sum("id")), capsys
    )


@pytest.mark.parametrize(
    "limit",
    [
        lambda rows: deduplicate_by_id(rows, "key"),
        lambda rows: top_per_group(rows, ["key"], ["id"], 500),
    ],
)
def test_groups_are_limited_before_the_shuffle(spark, capsys, limit):
    below_shuffle = get_final_plan(
        limit(make_skewed_df(spark, 3000)), capsys
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in below_shuffle and "Partial" in below_shuffle


def test_a_filter_does_not_repeat_a_computed_column(spark, capsys):
    rows = with_columns_no_pushdown(
        spark.range(3), text=scrub_text("string(id)")
    ).where("text != '1' AND text != '2'")
    assert get_final_plan(rows, capsys).count("[JWT FILTERED]") == 1


def test_tiled_join_gives_every_pair_once_and_spreads_a_crowded_key(spark):
    left = make_skewed_df(spark, 600)
    right = make_skewed_df(spark, 450).withColumnRenamed("id", "other")
    pairs = rows_of(
        tiled_join(left, right, ["key"], tile_rows=20).withColumn(
            "task", spark_partition_id()
        )
    )
    assert_same_rows([pair[:3] for pair in pairs], left.join(right, "key"))
    assert max(Counter(pair[3] for pair in pairs).values()) < len(pairs) / 3


@pytest.mark.parametrize("edges_per_merge", [1, 40, 10**6])
def test_components_of_chains_stars_and_loops(spark, edges_per_merge):
    draw = random.Random(3)
    chain = draw.sample(range(-60, 60), 120)
    edges = [
        *itertools.pairwise(chain),
        *((900, n) for n in range(700, 800)),
        (5000, 5000),
        (6000, 6001),
        (6001, 6000),
    ]
    edges += [(draw.randrange(100, 300), draw.randrange(100, 300)) for _ in range(120)]
    clusters = merge_overlapping({node for edge in edges for node in edge}, edges)
    found = connected_components(
        frame(spark, "a BIGINT, b BIGINT", edges), edges_per_merge
    )
    assert_same_rows(
        found,
        [
            (node, min(cluster))
            for node, cluster in clusters.items()
            if node != min(cluster)
        ],
    )


def test_a_chain_that_takes_many_passes_does_not_stall_planning(spark):
    chain = spark.range(20_000).selectExpr("id", "id + 1")
    assert_same_rows(
        connected_components(chain, edges_per_merge=20).groupBy("component").count(),
        [(0, 20_000)],
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(4, 5)])
def test_similar_sets_miss_nothing_in_a_small_vocabulary(spark, threshold):
    draw = random.Random(4)
    drawn = dict.fromkeys(
        (draw.randrange(2), frozenset(draw.sample(range(16), draw.randint(1, 11))))
        for _ in range(700)
    )
    sets = dict(enumerate(drawn))
    pairs = similar_pairs(dict(enumerate(drawn)), threshold)
    rows = [(number, scope, list(items)) for number, (scope, items) in sets.items()]
    matcher = SimilarSets(
        frame(spark, "set_id BIGINT, scope INT, items ARRAY<INT>", rows), threshold
    )
    clusters = merge_overlapping(sets, pairs)
    assert_same_rows(
        matcher.clusters(),
        [(n, min(cluster)) for n, cluster in clusters.items() if n != min(cluster)],
    )
    matches = rows_of(matcher.earlier_matches())
    assert sorted(later for later, _, _ in matches) == sorted(
        {later for _, later in pairs}
    )
    assert all(
        pairs[earlier, later] == similarity for later, earlier, similarity in matches
    )


def test_a_huge_family_of_near_copies_needs_no_pairwise_comparison(spark):
    family = spark.range(60_000).selectExpr(
        "id AS set_id", "1 AS scope", "array_append(sequence(-12L, -1L), id) AS items"
    )
    assert_same_rows(
        SimilarSets(family, Fraction(4, 5)).clusters().groupBy("cluster_id").count(),
        [(0, 59_999)],
    )


def test_a_huge_family_that_just_misses_the_threshold_needs_no_pairwise_comparison(
    spark,
):
    # Neighbours share one more item, so that the tails cannot be set aside as unique.
    items = (
        "concat(sequence(-12L, -1L), array(2 * id, 2 * id + 1, 2 * id + 2)) AS items"
    )
    family = spark.range(100_000).selectExpr("id AS set_id", "1 AS scope", items)
    assert SimilarSets(family, Fraction(4, 5)).clusters().count() == 0


@pytest.mark.parametrize("local_rows", [10, 10**6])
def test_a_very_deep_trace_with_both_methods(spark, settings, build, local_rows):
    settings({LOCAL_TRACE_ROWS_SETTING: local_rows})
    chain = [
        {
            "record_id": n,
            "trace_id": "t",
            "span_id": str(n),
            "parent_span_id": str(n - 1),
        }
        for n in range(1025)
    ]
    expected = [
        ("t", str(n), str(n - 1) if n else None, n, "0", 1025 - n) for n in range(1025)
    ]
    assert_same_rows(span_tree_depth(spark, build(spans=chain).folder), expected)


@pytest.mark.parametrize("job", [span_tree_depth, trace_critical_path])
def test_ordinary_traces_are_shuffled_once(spark, sample, capsys, job):
    assert get_final_plan(job(spark, sample.folder), capsys).count("Exchange") == 1
