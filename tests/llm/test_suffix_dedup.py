import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from telemill.llm.anchors import Anchors
from telemill.llm.suffix_dedup import remove_repeated_bytes, repeated_byte_removal
from telemill.llm.texts import flat_bytes
from tests.llm import samples

small_alphabet_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaa"]), max_size=120
).map(b"".join)


def utf8(text):
    return (text or "").encode()


@settings(deadline=None, derandomize=True)
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=5))
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(texts):
    segments = Anchors(flat_bytes, 9, 4).segments(pa.array(texts))
    anchor_by_window = {}
    positions = []
    starts = segments.start - segments.offsets[segments.row]
    for row_idx, start, num_windows, anchor in zip(
        segments.row, starts, segments.windows, segments.anchor
    ):
        for pos in range(start, start + num_windows):
            positions.append((row_idx, pos))
            assert (
                anchor_by_window.setdefault(texts[row_idx][pos : pos + 9], anchor)
                == anchor
            )
    assert positions == [
        (row_idx, pos)
        for row_idx, text in enumerate(texts)
        for pos in range(len(text) - 8)
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"length": 24, "frequent_sightings": 1}],
    ids=["usual", "frequent anchors"],
)
def test_removal_matches_brute_force_on_edge_cases(spark, options):
    rows = samples.overlapping_documents()
    docs_df = samples.with_clashing_columns(
        spark.createDataFrame(rows, samples.TEXT_SCHEMA)
    )
    result = remove_repeated_bytes(docs_df, **options).collect()
    spans_per_row = samples.reference_duplicate_spans(
        rows, options.get("length", 50), utf8
    )
    expected = [
        (*row, tuple(spans), bytes(samples.outside(utf8(row[1]), spans)))
        for row, spans in zip(rows, spans_per_row)
    ]
    actual = [
        (
            row.doc_id,
            row.text,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in result
    ]
    assert Counter(actual) == Counter(expected)
    samples.assert_columns_preserved(result, "kept_bytes")


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_bytes(spark.createDataFrame([], samples.TEXT_SCHEMA)).collect()
        == []
    )


def test_sample_report_matches_brute_force(spark, sample):
    rows = (
        spark.read.parquet(f"{sample.folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for (doc_id, text), spans in zip(
        rows, samples.reference_duplicate_spans(rows, 50, utf8)
    ):
        num_bytes = len(utf8(text))
        kept_bytes = bytes(samples.outside(utf8(text), spans))
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(
        map(tuple, repeated_byte_removal(spark, sample.folder).collect())
    ) == sorted(expected)
