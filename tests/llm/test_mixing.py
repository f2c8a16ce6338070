import math
import random
from collections import Counter

import pytest

from telemill.llm.mixing import plan_mix, assign_round_robin_weights, source_mix

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def redistribute_targets(source_sizes):
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(result, tolerance):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in result:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = redistribute_targets(source_sizes)
    for row in result:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            0 <= row.copies <= 2
            and abs(row.copies - row.target / max(row.source_size, 1)) < 1
        )
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            max_doc_sizes[source], tolerance * target
        )


def test_fixed_size_sample_follows_unequal_inclusion_probabilities(spark):
    # Documents of 16 and 22 words fall in the same strata, so only their inclusion probabilities distinguish them.
    rows = [(i, "w " * (16, 22)[i % 2], "only") for i in range(6000)] + [
        (-1, "w w", "unweighted")
    ]
    weights_df = spark.createDataFrame(
        [("only", 1.0), ("absent", 5.0)], "source STRING, weight DOUBLE"
    )
    result = plan_mix(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        weights_df,
        budget=0.4,
        length_bias=3,
    ).collect()
    sampled_counts = Counter(row.size for row in result if row.copies)
    scale_factor = 0.4 * (16 + 22) / (16**4 + 22**4)
    assert sampled_counts == pytest.approx(
        {size: 3000 * scale_factor * size**3 for size in (16, 22)}, rel=0.08
    )
    assert sampled_counts.total() == pytest.approx(
        3000 * scale_factor * (16**3 + 22**3), abs=8
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    assert [
        row[3:]
        for row in plan_mix(docs_df, assign_round_robin_weights(docs_df)).collect()
    ] == [(0, 0, 0, 0)] * len(rows)


def test_sample_mix_meets_targets(spark, sample):
    result = source_mix(spark, sample.folder).collect()
    assert_meets_targets(result, 0.01)
    assert all(row.taken == row.size * row.copies for row in result)


def test_selects_lowest_pareto_ranks_within_stratum(spark):
    sizes = {doc_id: 64 + doc_id % 26 for doc_id in range(100)}
    docs_df = spark.createDataFrame(
        [(doc_id, "word " * size, "one") for doc_id, size in sizes.items()],
        DOCUMENT_SCHEMA,
    )
    hashes = docs_df.selectExpr(
        "doc_id", "xxhash64(xxhash64(doc_id, text), 0L, 'draw')"
    ).collect()
    uniforms = {doc_id: hash_value % 2**64 / 2**64 for doc_id, hash_value in hashes}
    # After one full copy, half of the words remain to be sampled, with probability proportional to squared document length.
    scale_factor = 0.5 * sum(sizes.values()) / sum(size**3 for size in sizes.values())
    probabilities = {doc_id: scale_factor * size**2 for doc_id, size in sizes.items()}
    ranked_ids = sorted(
        sizes,
        key=lambda doc_id: uniforms[doc_id]
        / (1 - uniforms[doc_id])
        / (probabilities[doc_id] / (1 - probabilities[doc_id])),
    )
    sampled_ids = ranked_ids[: math.floor(sum(probabilities.values()) + 0.5)]
    copies = dict(
        plan_mix(docs_df, assign_round_robin_weights(docs_df), length_bias=2)
        .select("doc_id", "copies")
        .collect()
    )
    assert copies == {doc_id: 1 + (doc_id in sampled_ids) for doc_id in sizes}
