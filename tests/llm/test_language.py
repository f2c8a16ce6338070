import math
import zlib
from collections import Counter

import pytest

from telemill.llm.language import (
    document_languages,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm import samples
from tests.support.compare import assert_same_rows

LABELLED_SCHEMA = "text STRING, lang STRING"
EXAMPLES = [
    ("the weather is nice and the children are playing outside", "en"),
    ("we think that this is the right thing", "en"),
    ("das wetter ist schön und die kinder spielen draußen", "de"),
    ("погода хорошая и дети играют на улице", "ru"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(
            [*EXAMPLES, (None, "xx"), ("no label", None)], LABELLED_SCHEMA
        ),
        2,
        20,
    )


def test_scores_match_naive_bayes_without_feature_hashing(spark, model):
    def extract_ngrams(text):
        padded = f" {text} "
        return [
            padded[max(0, end - order) : end]
            for order in (1, 2)
            for end in range(1, len(padded) + 1)
        ]

    def compute_joint_score(text, language):
        language_examples = [
            example for example, label in EXAMPLES if label == language
        ]
        counts = Counter(
            ngram for example in language_examples for ngram in extract_ngrams(example)
        )
        log_likelihood = sum(
            math.log((counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**20))
            for ngram in extract_ngrams(text)
        )
        return len(language_examples) * math.exp(log_likelihood / 2)

    texts = ["wind", "ist", "the kinder", "дети", "x"]
    for row in identify_languages(
        spark.createDataFrame(list(enumerate(texts)), samples.TEXT_SCHEMA), model
    ).collect():
        joint_scores = {
            language: compute_joint_score(row.text, language)
            for language in ("de", "en", "ru")
        }
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.score == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
        )


def test_handles_edge_case_rows(spark, model):
    mostly_german_text = (
        "the children are playing " * 20_000 + "die kinder spielen draußen " * 60_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ́😀"),
        (None, "THE Children!"),
        (4, "дети"),
        (4, "дети"),
        (5, mostly_german_text),
    ]
    docs_df = samples.with_clashing_columns(
        spark.createDataFrame(rows, samples.TEXT_SCHEMA).coalesce(1)
    )
    result = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in result] == [
        "und",
        "und",
        "und",
        "en",
        "ru",
        "ru",
        "de",
    ]
    assert [row.score for row in result[:3]] == [0, 0, 0] and result[4].score == result[
        5
    ].score
    samples.assert_columns_preserved(result, "score")
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [
        None,
        4,
        4,
        5,
    ]
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["de"]).collect()
    ] == [5]
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    docs_df = spark.createDataFrame(
        [(1, "words"), (2, "123"), (3, None)], samples.TEXT_SCHEMA
    )
    assert {row[2:] for row in identify_languages(docs_df, empty_model).collect()} == {
        ("und", 0)
    }
    assert [
        row.doc_id for row in filter_by_language(docs_df, empty_model).collect()
    ] == [1]


def test_block_size_does_not_affect_results_and_ties_break_alphabetically(
    spark, monkeypatch
):
    labelled_df = spark.createDataFrame(
        [*EXAMPLES, (EXAMPLES[2][0], "de twin")], LABELLED_SCHEMA
    )
    docs_df = spark.createDataFrame(
        list(enumerate(["wind", "die kinder", "дети", "x", "1", None])),
        samples.TEXT_SCHEMA,
    )
    baseline = identify_languages(docs_df, train_language_model(labelled_df)).collect()
    monkeypatch.setattr("telemill.llm.language.BLOCK_CELLS", 1)
    assert_same_rows(
        identify_languages(docs_df, train_language_model(labelled_df)), baseline
    )
    assert baseline[1].lang_pred == "de" and baseline[1].score <= 0.5


def test_trains_on_two_hundred_languages(spark):
    rows = [(chr(0x4E00 + i) * 9, f"l{i:03}") for i in range(200)]
    docs_df = spark.createDataFrame(rows, LABELLED_SCHEMA).coalesce(2)
    model = train_language_model(docs_df)
    assert (
        len(model.counts) == 2
        and identify_languages(docs_df, model).where("lang_pred = lang").count() == 200
    )


def test_classifies_held_out_sample_documents_without_label_leakage(spark, sample, out):
    docs_df = spark.read.parquet(f"{sample.folder}/documents.parquet")
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    masked_lang_expr = "IF(crc32(string(doc_id)) % 4 = 2, 'hidden', lang) AS lang"
    docs_df.selectExpr("doc_id", "text", masked_lang_expr).write.parquet(
        f"{out}/documents.parquet"
    )
    result = document_languages(spark, out).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 < row.score <= 1 and row.lang_pred != "hidden" for row in result)
