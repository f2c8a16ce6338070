import numpy as np
import pytest

from telemill.llm.boosting import fit_boosted_trees


def reference_boosting(features, labels, trees, depth, learning_rate):
    """Fit oblivious trees by Newton boosting with an exhaustive split search and return the predicted probabilities."""
    scores = np.zeros(len(labels))
    for _ in range(trees):
        probabilities = 1 / (1 + np.exp(-scores))

        def sum_gradients_and_hessians(leaf_ids):
            return (
                np.bincount(leaf_ids, labels - probabilities),
                np.bincount(leaf_ids, probabilities * (1 - probabilities)) + 1,
            )

        def score_split(leaf_ids):
            gradient, hessian = sum_gradients_and_hessians(leaf_ids)
            return (gradient**2 / hessian).sum()

        leaf_ids = np.zeros(len(labels), int)
        for _ in range(depth):
            best_split = max(
                (
                    2 * leaf_ids + (column > threshold)
                    for column in features.T
                    for threshold in set(column)
                ),
                key=score_split,
            )
            leaf_ids = (
                best_split
                if score_split(best_split) - score_split(leaf_ids) >= 0.5
                else leaf_ids
            )
        scores += (
            learning_rate * np.divide(*sum_gradients_and_hessians(leaf_ids))[leaf_ids]
        )
    return 1 / (1 + np.exp(-scores))


def test_boosted_trees_match_brute_force(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (500, 3))
    labels = ((features[:, 0] > 2) & (features[:, 1] > 1) | (features[:, 2] == 5)) ^ (
        rng.random(500) < 0.1
    )
    rows = [
        (*values, label) for values, label in zip(features.tolist(), labels.tolist())
    ]
    train_df = spark.createDataFrame(rows, "a INT, b INT, c INT, label BOOLEAN")
    model = fit_boosted_trees(
        train_df, ["a", "b", "c"], "label", trees=4, depth=2, learning_rate=0.5
    )
    actual = [
        probability
        for (probability,) in train_df.selectExpr(model.probability_sql()).collect()
    ]
    assert actual == pytest.approx(
        reference_boosting(features, labels, trees=4, depth=2, learning_rate=0.5)
    )
