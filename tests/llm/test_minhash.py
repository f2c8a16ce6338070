import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from telemill.llm import minhash
from telemill.llm.minhash import (
    CirculantMinHash,
    drop_near_duplicates,
    mark_near_duplicates,
    near_duplicate_documents,
)
from tests.llm import samples


def shingles(text):
    words = samples.split_words(
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    )
    return (
        {tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(rows):
    sets = [shingles(text) for _, text in rows]
    holders = defaultdict(list)
    for row, own in enumerate(sets):
        for shingle in own:
            holders[shingle].append(row)
    pairs = {
        pair
        for together in set(map(tuple, holders.values()))
        for pair in itertools.combinations(together, 2)
    }
    common = {(a, b): len(sets[a] & sets[b]) for a, b in pairs}
    links = [
        (a, b)
        for (a, b), both in common.items()
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both)
    ]
    lowest = samples.reference_component_ids([doc_id for doc_id, _ in rows], links)
    return [
        (doc_id, len(own), first, doc_id == first)
        for (doc_id, _), own, first in zip(rows, sets, lowest)
    ]


def count_dedup_results(result):
    return Counter(
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in result
    )


def test_coordinates_and_bands_agree_as_often_as_independent_permutations_would():
    draw = random.Random(0)
    method = CirculantMinHash()
    words = [samples.random_text(draw, 84).split() for _ in range(400)]
    sides = [
        pa.array([" ".join(own[part]) for own in words])
        for part in (slice(0, 74), slice(10, 84))
    ]
    agree = np.equal(*(method.signatures(method.shingle_sets(side)) for side in sides))
    assert abs(agree.mean() - 0.75) < 0.01
    assert agree.mean(axis=1).std() < 1.15 * (0.75 * 0.25 / 128) ** 0.5
    assert abs(agree.reshape(-1, 4).all(axis=1).mean() - 0.75**4) < 0.02


def test_groups_equal_brute_force_on_odd_rows(spark):
    rows = samples.overlapping_documents()
    result = mark_near_duplicates(
        samples.with_clashing_columns(spark.createDataFrame(rows, samples.TEXT_SCHEMA))
    ).collect()
    assert count_dedup_results(result) == Counter(brute_force_dedup(rows))
    samples.assert_columns_preserved(result, "kept")


def test_the_threshold_is_inclusive_and_links_chain(spark):
    words = samples.random_text(random.Random(3), 400).split()
    rows = [(at, " ".join(words[at : at + 74])) for at in (0, 10, 20, 30, 41, 51)]
    result = mark_near_duplicates(
        spark.createDataFrame(rows, samples.TEXT_SCHEMA)
    ).collect()
    assert {row.doc_id: row.component_id for row in result} == {
        0: 0,
        10: 0,
        20: 0,
        30: 0,
        41: 41,
        51: 41,
    }


def test_large_families_and_boilerplate_cost_about_one_comparison_a_document(
    spark, monkeypatch
):
    draw, work = random.Random(5), {}
    original = samples.random_text(draw, 200)
    boilerplate = samples.random_text(draw, 80)
    texts = [samples.apply_random_edits(draw, original, 2) for _ in range(1000)]
    texts += [f"{samples.random_text(draw, 40)} {boilerplate}" for _ in range(1000)]

    def counted(step):
        return lambda rows, *others: work.update({step.__name__: rows.count()}) or step(
            rows, *others
        )

    for name in ("_verified", "map_tiles"):
        monkeypatch.setattr(minhash, name, counted(getattr(minhash, name)))
    result = mark_near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), samples.TEXT_SCHEMA)
    )
    assert result.where("kept").count() == 1001
    assert work["_verified"] < len(texts) and work["map_tiles"] < 20


def test_a_family_around_the_threshold_equals_brute_force_in_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "TILE_TEXTS", 20)
    draw = random.Random(6)
    original = samples.random_text(draw, 50)
    rows = list(
        enumerate(
            samples.apply_random_edits(draw, original, draw.randint(1, 4))
            for _ in range(300)
        )
    )
    result = mark_near_duplicates(
        spark.createDataFrame(rows, samples.TEXT_SCHEMA)
    ).collect()
    assert count_dedup_results(result) == Counter(brute_force_dedup(rows))


def test_exactly_one_row_of_each_group_stays(spark):
    text, other = (samples.random_text(random.Random(seed), 80) for seed in (1, 2))
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (None, other),
        (None, other),
    ]
    docs = spark.createDataFrame(
        [*rows, (7, None), (8, None), (9, " ")], samples.TEXT_SCHEMA
    )
    kept = drop_near_duplicates(samples.with_clashing_columns(docs)).collect()
    assert Counter(row[:2] for row in kept) == Counter(
        [rows[1], rows[4], (7, None), (8, None), (9, " ")]
    )
    samples.assert_columns_preserved(kept)


def test_links_and_sizes_go_by_the_words_even_if_all_hashes_collide(spark):
    class Colliding(CirculantMinHash):
        def _hashed_sets(self, words):
            return [
                hashes[:1] * 0 for hashes in CirculantMinHash._hashed_sets(self, words)
            ]

    text = samples.random_text(random.Random(7), 60)
    rows = list(
        enumerate(
            [
                *samples.HASH_COLLISION_PAIR,
                text,
                f"{text} more",
                "a b " * 9,
                "A B a b a b",
                "a b",
                "a",
                "",
            ]
        )
    )
    result = mark_near_duplicates(
        spark.createDataFrame(rows, samples.TEXT_SCHEMA), Colliding()
    ).collect()
    assert count_dedup_results(result) == Counter(brute_force_dedup(rows))


def test_no_documents_give_no_rows(spark):
    assert (
        mark_near_duplicates(spark.createDataFrame([], samples.TEXT_SCHEMA)).collect()
        == []
    )


def test_the_report_on_the_sample_equals_brute_force(spark, sample):
    rows = (
        spark.read.parquet(f"{sample.folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert count_dedup_results(
        near_duplicate_documents(spark, sample.folder).collect()
    ) == Counter(brute_force_dedup(rows))
