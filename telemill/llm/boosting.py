"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression.

The trees are oblivious: all nodes at a level use the same split. Each split is therefore chosen from
a single gradient histogram, and evaluating a tree is a lookup in a small array.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, lit

from telemill.plans.columns import aggregate
from telemill.session import cached

_BINS = 32
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Tree:
    """An oblivious tree. Each `feature > threshold` split sets one bit of the leaf index, least significant first."""

    splits: tuple[tuple[str, float], ...]
    leaves: tuple[float, ...]

    def leaf_sql(self) -> str:
        bits = [
            f"IF({name} > {threshold!r}D, {1 << level}, 0)"
            for level, (name, threshold) in enumerate(self.splits)
        ]
        return " + ".join(["0", *bits])

    def sql(self) -> str:
        return f"array({', '.join(f'{value!r}D' for value in self.leaves)})[{self.leaf_sql()}]"


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...] = ()

    def probability_sql(self) -> str:
        """Build SQL for the positive-class probability from the feature columns. An empty model predicts 0.5."""
        return f"1 / (1 + exp(-({' + '.join(['0D', *(tree.sql() for tree in self.trees)])})))"


def fit_boosted_trees(
    sample: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Minimize logistic loss with Newton steps on a bounded-size `sample`, stopping early if no split gains enough.

    Feature values must be finite numbers.
    """
    quantiles = ", ".join(str(i / _BINS) for i in range(_BINS + 1))
    # Use a single partition so that the bin edges and sums are deterministic.
    with cached(sample.select(*features, label).coalesce(1)) as sample:
        bin_edges = sample.selectExpr(
            *(
                f"percentile_approx(double({name}), array({quantiles}))"
                for name in features
            )
        ).first()
        if bin_edges[0] is None:
            return BoostedTrees()
        binned_features = [
            array_min(
                F.filter(lit(sorted(set(edges))), lambda edge: edge >= col(name))
            ).alias(name)
            for name, edges in zip(features, bin_edges)
        ]
        with cached(
            sample.select(*binned_features, label)
            .groupBy(*features, label)
            .count()
            .coalesce(1)
        ) as binned:
            model = BoostedTrees()
            for _ in range(trees):
                gradients = binned.selectExpr(
                    "*", f"{model.probability_sql()} AS p"
                ).selectExpr(
                    *features,
                    f"count * (int({label}) - p) AS gradient",
                    "count * p * (1 - p) AS hessian",
                )
                tree = _grow_tree(gradients, features, depth, learning_rate)
                model = BoostedTrees((*model.trees, tree))
                if not tree.splits:
                    break
            return model


def _grow_tree(
    gradients: DataFrame, features: Sequence[str], depth: int, learning_rate: float
) -> Tree:
    tree = Tree((), ())
    for level in range(depth):
        exploded = gradients.selectExpr(
            f"{tree.leaf_sql()} AS leaf",
            "gradient",
            "hessian",
            f"array({', '.join(features)}) AS values",
        ).selectExpr(
            "leaf", "gradient", "hessian", "posexplode(values) AS (feature, cut)"
        )
        histogram = aggregate(
            exploded.coalesce(1),
            ["feature", "cut", "leaf"],
            "sum(gradient) AS gradient",
            "sum(hessian) AS hessian",
        )
        split, leaf_sums = _find_best_split(sorted(histogram.collect()), 1 << level)
        leaf_values = tuple(
            learning_rate * gradient / (hessian + _L2_PENALTY)
            for gradient, hessian in leaf_sums
        )
        if split is None:
            return Tree(tree.splits, leaf_values)
        tree = Tree((*tree.splits, (features[split[0]], split[1])), leaf_values)
    return tree


def _find_best_split(
    histogram: list[Row], num_leaves: int
) -> tuple[tuple[int, float] | None, list[tuple[float, float]]]:
    """Return the best (feature, threshold), or None if its gain is too low, and the per-leaf gradient and hessian sums."""
    running_sums = defaultdict(lambda: [(0.0, 0.0)] * num_leaves)
    left_sums = {}
    for feature, threshold, leaf, gradient, hessian in histogram:
        sums = running_sums[feature]
        sums[leaf] = (sums[leaf][0] + gradient, sums[leaf][1] + hessian)
        left_sums[feature, threshold] = list(sums)
    totals = running_sums[0]
    candidates = {
        split: left
        + [
            (total_g - g, total_h - h)
            for (total_g, total_h), (g, h) in zip(totals, left)
        ]
        for split, left in left_sums.items()
    }

    def score(sums: list[tuple[float, float]]) -> float:
        return sum(gradient**2 / (hessian + _L2_PENALTY) for gradient, hessian in sums)

    best = max(candidates, key=lambda split: score(candidates[split]))
    return (
        (best, candidates[best])
        if score(candidates[best]) - score(totals) >= _MIN_GAIN
        else (None, totals)
    )
