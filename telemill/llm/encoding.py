"""Encode a text column as token IDs, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from telemill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from telemill.llm.texts import CHUNK_BYTES, WordSpans, as_strings, byte_lengths

# Each cached word takes about 40 bytes.
WORD_CACHE_SIZE = 1_000_000

_WORDS_PER_CALL = 512
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


class TextEncoder:
    """Encodes each text in full, without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = (
            as_strings(texts[chunk_slice])
            for chunk_slice in slice_by_size(byte_lengths(texts), CHUNK_BYTES)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        return pa.concat_arrays(
            [
                pa.array([encoding.ids for encoding in chunk], pa.list_(pa.uint32()))
                for chunk in encoded
            ]
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, which is several times faster than encoding full texts.

    Requires a tokenizer that discards whitespace and splits a trailing period or comma from a word.
    As a sanity check, one text per batch is also encoded in full, and a mismatch raises ValueError.
    """

    def __init__(self, tokenizer_json: str, cache_size: int = WORD_CACHE_SIZE):
        super().__init__(tokenizer_json)
        self._limit = cache_size
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens, offsets = _pre_tokenize(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        encoded = pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
        median_index = int(np.argsort(byte_lengths(texts))[len(texts) // 2])
        if not encoded.slice(median_index, 1).equals(
            super().encode(texts.slice(median_index, 1))
        ):
            raise ValueError(
                "This tokenizer does not encode words one by one; let it encode whole texts."
            )
        return encoded

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return token IDs for distinct words. The cache keeps the first words seen, which tend to be the most common."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        uncached_words = as_strings(words.take(misses))
        is_alpha = np.fromiter(map(str.isalpha, uncached_words), bool)
        alpha_batches, other_batches = (
            itertools.batched(itertools.compress(uncached_words, mask), _WORDS_PER_CALL)
            for mask in (is_alpha, ~is_alpha)
        )
        misses = np.concatenate([misses[is_alpha], misses[~is_alpha]])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._encode_plain_words, alpha_batches),
                *map(self._encode_words, other_batches),
            ]
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, words.take(misses)])[: self._limit],
            ids[: self._limit],
        )
        return ids.take(cache_indices)

    def _encode_plain_words(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode alphabetic words as one string for speed, splitting at end-of-word tokens if there is one per word."""
        if self._ends_word.any():
            [encoded] = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encoded.ids, np.uint32)
            if len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return to_list_array(ids, np.diff(word_ends, prepend=-1))
        return self._encode_words(words)

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(words))
        return to_list_array(np.array(encoded.ids, np.uint32), lengths)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into words and trailing periods or commas. Return these pre-tokens and each text's offset."""
    words = WordSpans(texts)
    last_byte = words.data[words.ends - 1]
    needs_split = (
        (last_byte == ord(".")) | (last_byte == ord(","))
    ) & _IS_ALPHANUMERIC[words.data[words.ends - 2]]
    pre_token_offsets = lengths_to_offsets(1 + needs_split)
    lengths = np.ones(pre_token_offsets[-1], np.int32)
    lengths[pre_token_offsets[:-1]] = words.ends - words.starts - needs_split
    return (
        to_binary_array(words.data[words.in_word], lengths),
        pre_token_offsets[words.offsets],
    )
