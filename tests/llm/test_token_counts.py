"""Tests comparing token counts with the SentencePiece library. The malformed texts are synthetic."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from telemill.llm import token_counts
from telemill.llm.token_counts import (
    TOKENIZER_FILE,
    BpeTokenCounter,
    count_merges,
    count_tokens,
    document_token_counts,
)
from tests.llm.samples import (
    TEXT_SCHEMA,
    assert_columns_preserved,
    overlapping_documents,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.data import frame


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokens(model_file):
    model = SentencePieceProcessor(model_file=model_file)
    return lambda text: len(model.encode(text or ""))


@pytest.fixture(scope="module")
def counter(model_file):
    return BpeTokenCounter(model_file)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 1}) == 1
    assert count_merges("abcd", {"bc": 1, "ab": 1, "cd": 1}) == 2
    assert count_merges("aaab", {"aa": 0, "ab": 1, "aaab": 2}) == 3
    assert count_merges("", {}) == count_merges("a", {"a": 0}) == 0


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁\n\t\0.”the漢😀\U0001f9ff<>/s0x"), max_size=8))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, tokens, texts):
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(tokens, texts)
    )


def test_counts_match_sentencepiece_for_random_pieces_and_invalid_utf8(
    counter, tokens, model_file, monkeypatch
):
    monkeypatch.setattr(token_counts, "REMEMBERED_SEGMENTS", 100)
    rng = random.Random(1)
    pieces = SentencePieceProcessor(model_file=model_file).id_to_piece(
        list(range(32_000))
    )
    texts = [
        "".join(rng.choices(pieces, k=rng.randint(1, 12))).encode() for _ in range(5000)
    ]
    texts += [b" " * num_spaces + b"x" for num_spaces in range(70)] + [
        b"a\xffb\xe2\x96",
        b"\x80",
    ]
    assert counter.count(pa.array(texts)).to_pylist() == list(map(tokens, texts))


def test_edge_case_rows_preserve_columns_and_are_counted_without_truncation(
    spark, model_file, tokens
):
    rows = [*overlapping_documents(), (1, "ab" * 200_000), (2, "<s> </s> <unk> <0x41>")]
    input_df = with_clashing_columns(frame(spark, TEXT_SCHEMA, rows)).selectExpr(
        "*", "0 AS n_tokens"
    )
    counts_df = count_tokens(input_df, model_file, 2)
    result = counts_df.collect()
    assert_columns_preserved(result)
    assert_same_rows(
        [(row.doc_id, row.n_bytes, row.n_tokens, row.over_limit) for row in result],
        [
            (doc_id, len((text or "").encode()), tokens(text), tokens(text) > 2)
            for doc_id, text in rows
        ],
    )
    assert count_tokens(frame(spark, TEXT_SCHEMA, []), model_file).collect() == []


def test_counts_match_sentencepiece_for_sample_documents(spark, sample, tokens):
    docs = sample.arrow("documents").to_pylist()
    assert_same_rows(
        document_token_counts(spark, sample.folder),
        [
            (
                doc["doc_id"],
                len(doc["text"].encode()),
                tokens(doc["text"]),
                tokens(doc["text"]) > 4096,
            )
            for doc in docs
        ],
    )
