import io
import itertools
import os
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from telemill.llm.encoding import WordEncoder
from telemill.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from telemill.llm.token_store import (
    read_token_store,
    tokenised_documents,
    write_token_store,
)
from tests.llm import samples

WORD_FILE, BYTE_FILE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
WORDS = Tokenizer.from_file(str(WORD_FILE))
WORD_BY_WORD = WordEncoder(WORD_FILE.read_text("utf-8"), 50)
TEXT_FRAGMENTS = [
    *"aZ7é.,'!  \n\t\x0b\x1c ́Σİ…😀\0",
    "'s",
    "'ll",
    "...",
    "<|endoftext|>",
    "word",
]


def compress_seekable(content, frame_bytes):
    writer = SeekableWriter(buffer := io.BytesIO(), frame_bytes)
    writer.write(content[:7])
    writer.write(content[7:])
    writer.finish()
    return buffer.getvalue()


def decompress_frames(compressed):
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )


def decode_token_ids(row):
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


def test_seekable_file_supports_range_reads_and_standard_zstd_decoding():
    content = random.Random(0).randbytes(50)
    compressed = compress_seekable(content, 16)
    assert (
        decompress_frames(compressed) == content
        and decompress_frames(compress_seekable(b"", 16)) == b""
    )
    last_checksum = xxhash.xxh64_intdigest(content[48:]) % 2**32
    assert struct.unpack("<IIIBI", compressed[-17:]) == (
        2,
        last_checksum,
        4,
        0x80,
        0x8F92EAB1,
    )
    reader = SeekableReader(io.BytesIO(compressed))
    for start, end in itertools.combinations_with_replacement(range(51), 2):
        assert reader.read(start, end - start) == content[start:end]


def test_corruption_fails_only_overlapping_reads():
    # The corruption is simulated.
    content = random.Random(0).randbytes(300)
    compressed = bytearray(compress_seekable(content, 100))
    compressed[50] ^= 1
    reader = SeekableReader(io.BytesIO(compressed))
    assert reader.read(100, 200) == content[100:]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(99, 2)
    for truncated in (compressed[:-1], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_full_text_encoding(texts):
    expected = [WORDS.encode(text, add_special_tokens=False).ids for text in texts]
    assert WORD_BY_WORD.encode(pa.array(texts)).to_pylist() == expected


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="whole texts"):
        WordEncoder(BYTE_FILE.read_text("utf-8")).encode(pa.array(["two words"]))


@pytest.mark.parametrize(
    ("file", "end_id", "width"), [(WORD_FILE, 1, "<u2"), (BYTE_FILE, 70_000, "<u4")]
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, file, end_id, width
):
    rows = samples.overlapping_documents()
    tokenizer = Tokenizer.from_file(str(file))
    store_dir = tmp_path / "a store"
    docs_df = samples.with_clashing_columns(
        spark.createDataFrame(rows, samples.TEXT_SCHEMA)
    )
    write_token_store(
        docs_df,
        str(store_dir),
        str(file),
        end_id,
        word_by_word=file == WORD_FILE,
        frame_bytes=1000,
    )

    result = sorted(
        read_token_store(spark, str(store_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (key, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for key, text in rows
    ]
    assert Counter((row.doc_id, decode_token_ids(row)) for row in result) == Counter(
        expected
    )
    assert [row.doc_id for row in result] == sorted(
        (key for key, _ in rows), key=lambda key: (key is None, key or 0)
    )
    assert [row.start for row in result[1:]] == list(
        itertools.accumulate(row.n_tokens for row in result[:-1])
    )
    token_bytes = b"".join(
        decompress_frames(path.read_bytes())
        for path in sorted((store_dir / "tokens").iterdir())
    )
    assert np.frombuffer(token_bytes, width).tolist() == [
        token for row in result for token in decode_token_ids(row)
    ]


def test_reads_only_frames_of_requested_documents(spark, out):
    rows = [
        (doc_id, samples.random_text(random.Random(doc_id), 200))
        for doc_id in range(100)
    ]
    write_token_store(
        spark.createDataFrame(rows, samples.TEXT_SCHEMA),
        out,
        str(WORD_FILE),
        1,
        frame_bytes=200,
    )
    # Simulate a corrupt shard and an orphaned file from a failed task attempt.
    first_shard = min(Path(out, "tokens").iterdir())
    first_shard.write_bytes(b"\0" * 20 + first_shard.read_bytes()[20:])
    Path(out, "tokens", "shard-00000000-lost.zst").write_bytes(b"half a file")

    (row,) = read_token_store(
        spark, out, spark.createDataFrame([(1,), (1,), (-5,)], "doc_id BIGINT")
    ).collect()
    assert decode_token_ids(row) == (
        *WORDS.encode(rows[1][1], add_special_tokens=False).ids,
        1,
    )
    with pytest.raises(PythonException, match="CorruptFileError"):
        read_token_store(spark, out).collect()


def test_empty_input_writes_empty_store(spark, out):
    write_token_store(
        spark.createDataFrame([], samples.TEXT_SCHEMA), out, str(WORD_FILE), 1
    )
    assert read_token_store(spark, out).collect() == []


def test_sample_round_trip_matches_tokenizer_output(spark, sample):
    rows = sorted(
        spark.read.parquet(f"{sample.folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected, start = [], 0
    for doc_id, text in rows:
        ids = [*WORDS.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(map(tuple, tokenised_documents(spark, sample.folder).collect()))
        == expected
    )
