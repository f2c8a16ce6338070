"""Stack trace analysis: frame parsing, culprit frame ranking and similarity clustering."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from telemill.functions.frames import app_frames, in_app, parse_frames
from telemill.functions.rule import let
from telemill.operators.settings import with_settings
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.joins import lookup_join
from telemill.plans.similarity import SimilarSets
from telemill.session import materialize
from telemill.sources.inputs import read_input, read_projects

CLUSTER_SIMILARITY_THRESHOLD = Fraction(4, 5)
APPROX_SIMILARITY_THRESHOLD = Fraction(7, 10)


def explode_frames(captures: DataFrame, projects: DataFrame) -> DataFrame:
    """Return one row per frame of each capture, numbered from the innermost frame."""
    stacks = captures.select(
        "capture_id", "project_id", parse_frames("call_stack").alias("frames")
    ).distinct()
    return (
        with_settings(stacks, projects, "executable_name")
        .selectExpr(
            "capture_id",
            "executable_name",
            "posexplode_outer(frames) AS (index, frame)",
        )
        .where("index IS NOT NULL")
        .selectExpr(
            "capture_id",
            "index + 1 AS position",
            "frame.*",
            f"{in_app.sql('frame.image', 'executable_name')} AS in_app",
        )
    )


def rank_culprit_frames(captures: DataFrame, projects: DataFrame) -> DataFrame:
    """Rank culprit frames by event count. The culprit is the first in-app frame, or else the top frame."""
    culprit_sql = let(
        parse_frames.sql("call_stack"),
        lambda frames: f"coalesce(get({app_frames.sql(frames, 'executable_name')}, 0), get({frames}, 0))",
    )
    with_culprit = with_columns_no_pushdown(
        with_settings(captures, projects, "executable_name"), culprit=expr(culprit_sql)
    )
    culprits = with_culprit.where("culprit IS NOT NULL").select(
        "capture_id",
        "project_id",
        "install_id",
        "exception_class",
        "culprit.*",
        in_app("culprit.image", "executable_name").alias("in_app"),
    )
    frame_counts = materialize(
        aggregate(
            culprits.distinct(),
            ["project_id", "image", "symbol", "in_app"],
            "count(*) AS event_count",
            "count(DISTINCT install_id) AS install_count",
            "count(DISTINCT exception_class) AS class_count",
        )
    )
    # n events yield at most sqrt(2n) distinct counts, so these window partitions are small for any project.
    ranks = aggregate(
        frame_counts, ["project_id", "event_count"], "count(*) AS ties"
    ).selectExpr(
        "project_id",
        "event_count",
        "event_count / sum(event_count * ties) OVER (PARTITION BY project_id) AS share",
        "int(sum(ties) OVER (PARTITION BY project_id ORDER BY event_count DESC) - ties + 1) AS rank",
    )
    return lookup_join(frame_counts, ranks, ["project_id", "event_count"])


def distinct_stacks(captures: DataFrame) -> DataFrame:
    """Return each project's distinct non-empty sets of `symbols`, identified by their lowest capture id."""
    symbols = expr(
        f"sort_array(array_distinct({parse_frames.sql('call_stack')}.symbol))"
    )
    stacks = with_columns_no_pushdown(captures, symbols=symbols).where(
        "size(symbols) > 0"
    )
    return aggregate(
        stacks,
        ["project_id", "symbols"],
        "min(capture_id) AS stack_id",
        "count(DISTINCT capture_id) AS events",
    )


def _to_symbol_sets(stacks: DataFrame) -> DataFrame:
    return stacks.selectExpr(
        "stack_id AS set_id", "project_id AS scope", "symbols AS items"
    )


def cluster_stacks(
    captures: DataFrame, threshold: Fraction = CLUSTER_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster stacks into connected components of the similarity graph. Matching is exact, so no edge is missed."""
    stacks = materialize(distinct_stacks(captures))
    clusters = (
        SimilarSets(_to_symbol_sets(stacks), threshold)
        .clusters()
        .withColumnRenamed("set_id", "stack_id")
    )
    members = stacks.join(clusters, "stack_id", "left").selectExpr(
        "stack_id",
        "project_id",
        "coalesce(cluster_id, stack_id) AS cluster_id",
        "events",
    )
    totals = aggregate(
        members,
        ["cluster_id"],
        "count(*) AS cluster_stacks",
        "sum(events) AS cluster_events",
    )
    return lookup_join(members, totals, ["cluster_id"]).drop("events")


def find_earlier_similar_stacks(
    captures: DataFrame, threshold: Fraction = APPROX_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Match each stack to one similar earlier stack, not always the closest. A few matches may be missed."""
    stacks = materialize(distinct_stacks(captures))
    similarity_index = SimilarSets(_to_symbol_sets(stacks), threshold, approximate=True)
    matches = similarity_index.earlier_matches().toDF(
        "stack_id", "similar_stack_id", "similarity"
    )
    return stacks.select("stack_id", "project_id").join(matches, "stack_id")


def backtrace_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw call stacks into frames and flag the in-app ones."""
    return explode_frames(
        read_input(spark, data_dir, "error_captures", spread=True),
        read_projects(spark, data_dir),
    )


def culprit_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the code locations where each app's errors originate."""
    return rank_culprit_frames(
        read_input(spark, data_dir, "error_captures", spread=True),
        read_projects(spark, data_dir),
    )


def stack_similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate stacks, so that a bug reached through several call paths appears once."""
    return cluster_stacks(read_input(spark, data_dir, "error_captures", spread=True))


def approx_similar_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a similar earlier stack for each stack that has one, using approximate matching."""
    return find_earlier_similar_stacks(
        read_input(spark, data_dir, "error_captures", spread=True)
    )
