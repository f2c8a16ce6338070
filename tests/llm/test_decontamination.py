import random
import re

from telemill.llm import decontamination
from telemill.llm.decontamination import (
    benchmark_contamination,
    describe_items,
    drop_contaminated,
    mark_contamination,
)
from tests.llm import samples

ITEM_SCHEMA = "item_id BIGINT, text STRING"
# The questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} carries {1} {2} of flour to the market and sells {3} {2} to {4} for ${5}. On the way home {6} drops "
    "half of the rest. How much flour does {0} still have, and what did {4} pay for it?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Maria", 12, "kg", 5, "Tom", "7.50", "Maria"
)
PASSAGE = samples.random_text(random.Random(1), 40)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "name the longest river on earth"),
    (4, "the end"),
]
BENCHMARK += [(5, None), (6, ""), (None, "一个篮子里有十二个苹果小明吃了三个还剩几个")]


def test_detects_verbatim_and_consistently_reparameterised_items(spark):
    filler = samples.random_text(random.Random(2), 70_000)
    verbatim = [(1, "verbatim")]
    reparameterised = [(1, "reparameterised")]
    cases = [
        (f"Exercise 3. {ORIGINAL_QUESTION} Answer below.", verbatim),
        (re.sub("[.,] ", "!!\n", ORIGINAL_QUESTION).upper(), verbatim),
        (
            QUESTION_TEMPLATE.format(
                "Amir", "1,200", "pounds", "seven", "Léa", 3, "Amir"
            ),
            reparameterised,
        ),
        (
            QUESTION_TEMPLATE.format("Al", 9, "g", 2, "Léa", 3, "Al")
            + QUESTION_TEMPLATE.format(" Bo", 8, "oz", 1, "Cy", 4, "Bo"),
            reparameterised,
        ),
        (QUESTION_TEMPLATE.format("Amir", 30, "grams", 8, "Léa", 3, "Zoe"), []),
        (QUESTION_TEMPLATE.format("Amir", 30, "grams", 8, "Amir", 3, "Amir"), []),
        ("Amir carries 3 kg of flour to the market, as on every day.", []),
        (f"{filler} {PASSAGE} {ORIGINAL_QUESTION}", [*verbatim, (2, "verbatim")]),
        (" ".join(PASSAGE.split()[5:18]), [(2, "verbatim")]),
        (" ".join(PASSAGE.split()[5:17]), []),
        (" ".join(PASSAGE.split()[17:29]), []),
        ("Name the longest river on Earth.", [(3, "verbatim")]),
        (
            "问题：一个篮子里有十二个苹果，小明吃了三个，还剩几个？",
            [(None, "verbatim")],
        ),
        *(
            (text, [(4, "verbatim")])
            for text in ("the end", "They left.\r\nThe End.\nCredits")
        ),
        *(
            (text, [])
            for text in (
                filler,
                "in the end",
                "the end of it",
                "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
                "",
                None,
            )
        ),
    ]
    rows = [
        *enumerate(text for text, _ in cases),
        (0, cases[0][0]),
        (0, "in the end"),
        (None, cases[2][0]),
    ]
    docs_df = samples.with_clashing_columns(
        spark.createDataFrame(rows, samples.TEXT_SCHEMA).coalesce(2)
    )
    benchmark_df = spark.createDataFrame(BENCHMARK, ITEM_SCHEMA)
    expected = dict(cases)

    result = mark_contamination(docs_df, benchmark_df).collect()
    assert len(result) == len(rows)
    for row in result:
        assert [leak[:2] for leak in row.leaks] == expected[row.text], row.text[:300]
        assert row.contaminated == bool(expected[row.text])
    samples.assert_columns_preserved(result, "leaks")

    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert {row[:2] for row in clean_rows} == {
        row for row in rows if not expected[row[1]]
    }
    samples.assert_columns_preserved(clean_rows)


def test_multiword_name_or_number_matches_one_placeholder(spark):
    cases = {
        QUESTION_TEMPLATE.format(
            "Mary Ann Lee",
            "twenty-five",
            "grams",
            "3 dozen",
            "Jean-Luc Roy",
            4,
            "Mary Ann Lee",
        ): True,
        QUESTION_TEMPLATE.format(
            "Mary Ann Lee", "two hundred", "grams", 3, "Jean-Luc Roy", 4, "Mary Jo Lee"
        ): False,
        "Asked by Ada Quinn\n"
        + QUESTION_TEMPLATE.format("Amir", 30, "grams", 8, "Léa", 3, "Amir"): True,
    }
    docs_df = spark.createDataFrame(list(enumerate(cases)), samples.TEXT_SCHEMA)
    for row in mark_contamination(
        docs_df, spark.createDataFrame(BENCHMARK, ITEM_SCHEMA)
    ).collect():
        assert row.leaks == [(1, "reparameterised", 1.0)] * cases[row.text], row.text


def reference_contamination(text, item):
    """Return an item's match kind and coverage by trying every offset. Inputs hold only plain words, names and numbers."""

    def mask_word(word):
        return "<number>" if word.isdigit() else "<name>" if word.istitle() else word

    item_words = item.split(", ")
    text_words = text.split(", ")
    matches = []
    for verbatim, normalize in ((True, str), (False, mask_word)):
        covered, is_eligible, normalized = (
            set(),
            verbatim,
            [list(map(normalize, words)) for words in (item_words, text_words)],
        )
        for offset in range(-len(item_words), len(text_words)):
            windows = [
                (i, normalized[0][i : i + 8])
                for i in range(max(0, -offset), len(item_words) - 7)
            ]
            windows = [
                (i, window)
                for i, window in windows
                if window == normalized[1][i + offset : i + offset + 8]
            ]
            starts = [
                i
                for i, window in windows
                if verbatim or sum(word[0] != "<" for word in window) >= 3
            ]
            positions = {i + step for i in starts for step in range(8)}
            pairs = {(item_words[i], text_words[i + offset]) for i in positions}
            names = [text_word for item_word, text_word in pairs if item_word.istitle()]
            if len({item_word for item_word, _ in pairs}) == len(pairs) and len(
                set(names)
            ) == len(names):
                covered = covered | positions
                is_eligible = is_eligible or any(
                    item_word != text_word for item_word, text_word in pairs
                )
        if (
            is_eligible
            and len(covered) >= min(13, len(item_words))
            and (verbatim or 10 * len(covered) >= 7 * len(item_words))
        ):
            matches.append(
                (
                    len(covered) / len(item_words),
                    "verbatim" if verbatim else "reparameterised",
                )
            )
    return max(matches)[::-1] if matches else None


def test_verbatim_and_template_detection_matches_brute_force(spark):
    rng = random.Random(4)
    value_pools = [["Ann", "Bob", "Cyd", "Dee", "Eve", "Flo"], ["1", "2", "3"]]

    def random_words(count):
        return [
            rng.choice(rng.choice([*value_pools, *[["ka", "lo", "ren"]] * 5]))
            for _ in range(count)
        ]

    def perturb_item(item):
        substitutions = {
            old: new
            for pool in value_pools
            for old, new in zip(pool, rng.sample(pool, len(pool)))
        }
        substitutions = rng.choice([{}, substitutions, substitutions])
        return [
            random_words(1)[0] if rng.random() < 0.03 else substitutions.get(word, word)
            for word in item[rng.randrange(5) :]
        ]

    prefix, suffix = random_words(9), random_words(9)
    items = [
        random_words(10),
        ["ka", "lo", "1"] * 9,
        *(prefix + random_words(rng.randrange(20)) + suffix for _ in range(8)),
    ]
    texts = [
        random_words(rng.randrange(4))
        + perturb_item(rng.choice(items)) * rng.randint(1, 2)
        for _ in range(120)
    ]
    items, texts = (
        [", ".join(words) for words in word_lists]
        for word_lists in (items, [*texts, prefix, suffix])
    )
    docs_df = spark.createDataFrame(list(enumerate(texts)), samples.TEXT_SCHEMA)
    result = mark_contamination(
        docs_df, spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    ).collect()
    assert {leak.kind for row in result for leak in row.leaks} == {
        "verbatim",
        "reparameterised",
    }
    for row in result:
        assert row.leaks == [
            (item_id, *leak)
            for item_id, item in enumerate(items)
            if (leak := reference_contamination(row.text, item))
        ]


def test_shared_phrases_and_periodic_texts_do_not_explode_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(5)
    candidate_counts = []
    original_covering = decontamination._covering
    monkeypatch.setattr(
        decontamination,
        "_covering",
        lambda pairs_df, *args: candidate_counts.append(pairs_df.count())
        or original_covering(pairs_df, *args),
    )
    prefix = samples.random_text(rng, 9)
    suffix = samples.random_text(rng, 9)
    items = [
        *(
            f"{prefix} x{n}y {samples.random_text(rng, 20)} z {suffix}"
            for n in range(500)
        ),
        "0 " * 100,
    ]
    texts = [
        f"{samples.random_text(rng, 5)} {rng.choice([prefix, suffix])} {samples.random_text(rng, 5)}"
        for _ in range(500)
    ]
    docs_df = spark.createDataFrame(
        list(enumerate([*texts, items[7], "0 " * 20_000])), samples.TEXT_SCHEMA
    )
    result_df = mark_contamination(
        docs_df, spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    )
    flagged = {
        row.doc_id: row.leaks for row in result_df.where("contaminated").collect()
    }
    assert flagged.keys() == {500, 501} and (7, "verbatim", 1.0) in flagged[500]
    assert flagged[501] == [(500, "verbatim", 1.0)] and candidate_counts[0] < 2 * len(
        texts
    )


def test_describe_items_reports_detectability(spark):
    descriptions = describe_items(
        spark.createDataFrame([*BENCHMARK[:-1], (7, "1 2 3 4 5 6 7 8 9")], ITEM_SCHEMA)
    ).collect()
    assert sorted(
        (row.item_id, row.verbatim, row.reparameterised) for row in descriptions
    ) == [
        *((item_id, "anywhere", True) for item_id in (1, 2, 3)),
        (4, "whole_lines", False),
        *((item_id, "never", False) for item_id in (5, 6)),
        (7, "anywhere", False),
    ]


def test_empty_tables(spark):
    docs_df = spark.createDataFrame([(1, ORIGINAL_QUESTION)], samples.TEXT_SCHEMA)
    benchmark_df = spark.createDataFrame(BENCHMARK, ITEM_SCHEMA)
    assert mark_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert [
        row.contaminated
        for row in mark_contamination(docs_df, benchmark_df.limit(0)).collect()
    ] == [False]


def test_flags_exactly_the_sample_documents_with_13gram_overlap(spark, sample):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    items = spark.read.parquet(f"{sample.folder}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{sample.folder}/documents.parquet").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    expected = {
        row.doc_id: bool(extract_ngrams(row.text) & benchmark_ngrams) for row in docs
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, sample.folder).collect()
    } == expected
