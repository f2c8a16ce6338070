"""Convert text columns to flat arrays of bytes, words or characters. Null texts are treated as empty."""

from __future__ import annotations

import functools
import itertools
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from telemill.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_size
from telemill.llm.memory import release_memory

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Process texts in chunks small enough for their arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

OTHER, LETTER, MARK, DIGIT, IDEOGRAPH, UNIT_SIGN = range(6)
# Code points at or above this limit include no letters, digits or unit signs.
_NUM_CODE_POINTS = 0x34000
_WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"


def as_binary(texts: pa.Array) -> pa.BinaryArray:
    return texts.cast(pa.binary()).fill_null(b"")


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [
        text.decode(errors="replace")
        for text in as_binary(texts).to_numpy(zero_copy_only=False)
    ]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offset of each text."""
    texts = as_binary(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `CHUNK_BYTES` in the `text` column. Texts are never split."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slice_by_size(byte_lengths(batch["text"]), CHUNK_BYTES)
        )


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to chunks of the `text` column as an Arrow UDF."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk])
            for chunk in slice_by_size(byte_lengths(texts), CHUNK_BYTES)
        ]
        release_memory()
        return pa.concat_arrays(results)

    return apply_in_chunks(col("text").cast("string"))


class WordSpans:
    """Byte spans of the `WORD_PATTERN` matches in a text column.

    Word `i` is `data[starts[i]:ends[i]]` and is always followed by whitespace. Text `t` contains the
    words from `offsets[t]` up to `offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = flat_bytes(
            pc.binary_join_element_wise(as_binary(texts), b"", b" ")
        )
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(boundaries, text_offsets) // 2

    def numbered(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        return to_binary_array(
            self.data.tobytes().translate(None, _WHITESPACE_BYTES),
            self.ends - self.starts,
        ).dictionary_encode()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word with XXH3. Unlike with a polynomial hash, collisions cannot be crafted algebraically."""
        words = self.numbered()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words, itertools.repeat(seed)),
            np.uint64,
            len(distinct_words),
        )
        return hashes[words.indices.to_numpy()]


def word_count() -> Column:
    """Count the words in the `text` column."""
    return map_texts(
        lambda texts: pa.array(np.diff(WordSpans(texts).offsets)), "BIGINT"
    )


@dataclass(frozen=True)
class CharacterTable:
    """Lookup tables for each character's kind and lowercase form, indexed by code point."""

    kind: np.ndarray
    lower: np.ndarray

    def code_points(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points and text offsets, padding each text with a space on both sides."""
        padded = [f" {text} " for text in as_strings(texts)]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        return np.minimum(code_points, len(self.kind) - 1).astype(
            np.intp
        ), lengths_to_offsets(list(map(len, padded)))


def _kind(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category == "Sc" or character in "%°":
        return UNIT_SIGN
    return (
        DIGIT if category == "Nd" else {"L": LETTER, "M": MARK}.get(category[0], OTHER)
    )


@functools.cache
def alphabet() -> CharacterTable:
    """Build the character table. Call this on the driver so that all executors use the same Unicode version."""
    characters = list(map(chr, range(_NUM_CODE_POINTS)))
    lower = [ord(character.lower()[0]) for character in characters]
    return CharacterTable(
        np.array(list(map(_kind, characters)), np.uint8), np.array(lower, np.uint32)
    )
