"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is filled first with full copies of all its documents. For the remainder, each
document gets an inclusion probability and is ranked by its random odds divided by its inclusion odds.
A fixed-size sample then takes the lowest ranks.

Sampling is stratified by source and document length, with about `STRATUM_DOCS` documents per stratum.
A fixed document count therefore gives a nearly fixed word count, and ranking a source is spread across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from telemill.llm.corpus import (
    configure_session,
    read_corpus,
    row_key,
    store,
    unwrap_row,
    wrap_row,
)
from telemill.llm.texts import word_count
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.plans.ordered import group_and_sort, overall, preceding

STRATUM_DOCS = 128

# Document lengths within a class differ by less than a factor of sqrt(2).
_LENGTH_CLASS = "IF(size = 0, -1, int(floor(2 * log2(size))))"
# Its multiples modulo 1 form a low-discrepancy sequence, so rounding errors cancel out across strata.
_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("0 AS everything", "source IS NULL AS is_null", "source")
    )
    ranked = (
        group_and_sort(store(sources), ["everything"], ["is_null", "source"])
        .scan(earlier=preceding("sum", "1"))
        .rows
    )
    weight_idx = (coalesce("earlier", lit(0)) % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in weights])[weight_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Allocates `budget` times the total word count across sources according to `weights` (`source`, `weight`).
    Each target is capped at `max_copies` times the source's word count, and the excess is redistributed
    to the other sources. Beyond full copies, a document's inclusion probability is proportional to its
    word count raised to `length_bias`, capped at 1.

    Adds `size` (word count), `source_size`, `target` and `copies`, replacing any existing columns with
    these names. Returns one row per input row, and duplicate rows count as separate documents. Null is
    treated as a regular source, and sources without a positive weight get no copies. Null texts and texts
    with no words have size 0 and are included only in full copies of their source. Sampling depends on
    `seed`, IDs and texts, not on partitioning or task retries. Long texts are counted in full and never
    split or truncated. Empty input returns no rows.
    """
    mix_plan = _sample_copies(docs, weights, budget, max_copies, length_bias, seed)
    return unwrap_row(mix_plan, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per copy assigned by `plan_mix`, with its columns unchanged."""
    mix_plan = _sample_copies(docs, weights, budget, max_copies, length_bias, seed)
    return unwrap_row(mix_plan.selectExpr("row", "explode(array_repeat(0, copies))"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document for a mix of 150% of the corpus, with round-robin source weights 3, 1, 2."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix_plan = plan_mix(docs, assign_round_robin_weights(docs))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def _sample_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    length_bias: float,
    seed: int,
) -> DataFrame:
    configure_session(docs.sparkSession)
    length_counts = store(
        docs.select("source", word_count().alias("size"))
        .groupBy("source", "size")
        .count()
    )
    # Decimal sums are order-independent, which keeps sample sizes deterministic across runs.
    probability_expr = f"CAST(IF(size = 0, 0, least(1, coalesce(level, 0) * pow(size, {length_bias}))) AS DECIMAL(13, 12))"
    design = _build_sampling_design(
        length_counts,
        _compute_source_targets(length_counts, weights, budget, max_copies),
        length_bias,
        probability_expr,
    )

    rows = lookup_join(
        docs.select(wrap_row(), "source", word_count().alias("size"), row_key()),
        design,
        ["source"],
    )
    rows = rows.selectExpr(
        "*",
        f"{probability_expr} AS chance",
        f"{_LENGTH_CLASS} AS class",
        f"(shiftrightunsigned(xxhash64(row_key, {seed}L, 'draw'), 12) + 0.5D) / {1 << 52} AS draw",
    ).selectExpr(
        "*",
        f"pmod(xxhash64(row_key, {seed}L), classes[class].strata) AS stratum",
        "classes[class].carry AS carry",
    )
    stratum_window = "PARTITION BY source, class, stratum"
    pareto_order = (
        "try_divide(draw / (1 - draw) * (1 - chance), chance) NULLS LAST, row_key"
    )
    sample_size = f"floor(sum(chance) OVER ({stratum_window}) + pmod(carry + stratum * {_GOLDEN_RATIO}D, 1))"
    is_sampled = (
        f"row_number() OVER ({stratum_window} ORDER BY {pareto_order}) <= {sample_size}"
    )
    return rows.selectExpr(
        "row", "size", "source_size", "target", f"whole + int({is_sampled}) AS copies"
    )


def _solve_water_filling(items: DataFrame, group_col: str) -> DataFrame:
    """Find the `level` for each group at which `least(capacity, level * weight)` sums to the group's `amount`.

    Items are sorted by the level at which they reach capacity. Each gives a candidate level, assuming
    all preceding items are saturated and the rest share the remainder. The solution is the maximum.
    """
    items = items.withColumn("weight", col("weight").cast("decimal(32, 10)")).where(
        "weight > 0"
    )
    running_totals = group_and_sort(
        items.selectExpr("*", "capacity / double(weight) AS brim"),
        [group_col],
        ["brim"],
    ).scan(
        filled=preceding("sum", "capacity"),
        closed=preceding("sum", "weight"),
        weights=overall("sum", "weight"),
    )
    level_expr = "max((amount - coalesce(filled, 0)) / double(greatest(weight, weights - coalesce(closed, 0)))) AS level"
    return aggregate(running_totals.rows, [group_col], level_expr)


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return each source's size, its target and the number of full copies (`whole`) that fit in the target."""
    source_sizes = aggregate(
        length_counts, ["source"], "sum(size * count) AS source_size"
    )
    total_words = source_sizes.agg(F.sum("source_size")).first()[0] or 0
    sources = store(
        lookup_join(
            source_sizes,
            aggregate(weights, ["source"], "max(weight) AS weight"),
            ["source"],
        ).selectExpr(
            "source",
            "source_size",
            "greatest(double(weight), 0) AS weight",
            f"{max_copies} * source_size AS capacity",
            f"{float(budget * total_words)}D AS amount",
        )
    )
    levels = _solve_water_filling(
        sources.withColumn("everything", lit(0)), "everything"
    ).collect()
    target_expr = f"least(double(capacity), {levels[0].level if levels else 0}D * weight) AS target"
    full_copies_expr = (
        "int(coalesce(floor(try_divide(target, source_size)), 0)) AS whole"
    )
    return sources.selectExpr("source", "source_size", target_expr).selectExpr(
        "*", full_copies_expr
    )


def _build_sampling_design(
    length_counts: DataFrame,
    targets: DataFrame,
    length_bias: float,
    probability_expr: str,
) -> DataFrame:
    """Add each source's inclusion probability scale (`level`), plus `strata` and `carry` for each length class.

    Sample sizes are rounded from the longest class to the shortest. Each class's rounding error is
    carried into the next, so the final error falls on the shortest documents.
    """
    length_counts = lookup_join(length_counts, targets, ["source"])
    capacities = length_counts.where("size > 0").selectExpr(
        "source",
        "target - whole * source_size AS amount",
        "size * count AS capacity",
        f"size * count * pow(size, {length_bias}) AS weight",
    )
    length_classes = aggregate(
        lookup_join(
            length_counts, _solve_water_filling(capacities, "source"), ["source"]
        ).repartition("source"),
        [*targets.columns, "level", expr(f"{_LENGTH_CLASS} AS class")],
        f"ceil(sum(count) / {STRATUM_DOCS}) AS strata",
        f"sum(count * {probability_expr}) AS expected",
    )
    carry_expr = "double(pmod(0.5 + sum(expected) OVER (PARTITION BY source ORDER BY class DESC) - expected, 1)) AS carry"
    class_map_expr = "map_from_entries(collect_list(struct(class, struct(strata, carry)))) AS classes"
    return store(
        aggregate(
            length_classes.selectExpr("*", carry_expr),
            [*targets.columns, "level"],
            class_map_expr,
        )
    )
