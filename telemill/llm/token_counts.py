"""Count byte-pair encoding (BPE) tokens with a heap and a linked list, without materializing token ids.

Each merge combines two symbols into one, so the token count is the initial symbol count minus the merges.
A merge cannot span two bytes that are never adjacent in any vocabulary piece. Texts are split at all
such boundaries, mostly between words, and each distinct segment is merged only once.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from sentencepiece import SentencePieceProcessor

from telemill.llm.arrays import to_binary_array, lengths_to_offsets
from telemill.llm.corpus import configure_session, read_corpus
from telemill.llm.texts import as_binary, map_texts

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
# Limits of the per-worker token count cache: maximum entries, and maximum bytes per cached segment.
REMEMBERED_SEGMENTS = 1 << 19
REMEMBERED_BYTES = 48

# Map SentencePiece's whitespace marker to a byte that never occurs in UTF-8, so it shares no bytes with other characters.
_SPACE_SIGN, _SPACE_BYTE = "▁".encode(), b"\xff"


def count_merges(text: str, ranks: Mapping[str, int]) -> int:
    """Count the BPE merges in `text`, merging the lowest-ranked adjacent pair (leftmost on ties) until none remain."""
    size, get_rank = len(text), ranks.get
    # Doubly linked list of symbols, each identified by its start position.
    prev_start = list(range(-1, size))
    next_start = list(range(1, size + 2))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if middle >= end or next_start[middle] != end:
            continue
        next_start[start], prev_start[end], next_start[middle] = end, start, size + 1
        num_merges += 1
        if start and (rank := get_rank(text[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(text[start : next_start[end]])) is not None:
            heappush(heap, (rank, start, next_start[end]))
    return num_merges


class BpeTokenCounter:
    """Counts tokens for a SentencePiece BPE model with byte fallback, using the library only to normalize texts.

    Raises ValueError for any other model type.
    """

    def __init__(self, model_file: str):
        self._model = model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = model.id_to_piece(normal_ids)
        scores = np.array(model.get_score(normal_ids))
        self._ranks = dict(
            zip(pieces, np.unique(-scores, return_inverse=True)[1].tolist())
        )
        self._characters = frozenset(piece for piece in pieces if len(piece) == 1)
        self._remembered: dict[bytes, int] = {}

        # Lookup table of adjacent byte pairs: true if the pair can occur within a single piece or character.
        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[:, 0x80:0xC0] = True
        encoded_pieces = (
            piece.encode().replace(_SPACE_SIGN, _SPACE_BYTE) for piece in pieces
        )
        self._inseparable[
            *zip(*{pair for piece in encoded_pieces for pair in zip(piece, piece[1:])})
        ] = True

        # These probe texts detect unigram models, user-defined symbols and a missing byte fallback.
        probes = [
            "".join(pieces[::97]),
            "\U0010fffd" * 2,
            *(pieces[i] for i in np.flatnonzero(scores >= 0)),
        ]
        counts_match = self.count(pa.array(probes)).to_pylist() == [
            len(model.encode(probe)) for probe in probes
        ]
        if not (counts_match and self._characters.issuperset("".join(pieces))):
            raise ValueError(
                f"{model_file} is not a plain BPE model with byte fallback."
            )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        normalize = self._model.normalize
        normalized = [
            text and normalize(text).replace(_SPACE_SIGN, _SPACE_BYTE)
            for text in as_binary(texts).to_pylist()
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, normalized)))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        get_cached = self._remembered.get
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [
                get_cached(segment) or self._count_segment(segment)
                for segment in distinct_segments
            ],
            np.int64,
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(counts[segments.indices.to_numpy()])[
                    np.searchsorted(boundaries, text_offsets)
                ]
            )
        )

    def _count_segment(self, segment: bytes) -> int:
        text = segment.replace(_SPACE_BYTE, _SPACE_SIGN).decode()
        num_symbols = len(text)
        if not self._characters.issuperset(text):
            # An out-of-vocabulary character falls back to one symbol per byte, and these never merge.
            num_symbols = sum(
                1 if character in self._characters else len(character.encode())
                for character in text
            )
        num_tokens = num_symbols - count_merges(text, self._ranks)
        if len(segment) <= REMEMBERED_BYTES:
            if len(self._remembered) >= REMEMBERED_SEGMENTS:
                self._remembered.clear()
            self._remembered[segment] = num_tokens
        return num_tokens


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` columns for each `text`, without a shuffle.

    BOS and EOS tokens are not counted, and special token strings in a text are treated as plain text.
    The model is loaded on the driver and broadcast.

    Returns one row per input row, including duplicates; empty input gives empty output. A null or empty
    text has 0 bytes and 0 tokens. Long texts are never truncated, so task memory grows with text length.
    Rank ties merge the leftmost pair first. Existing columns with the output names are overwritten.
    """
    counter = configure_session(docs.sparkSession).sparkContext.broadcast(
        BpeTokenCounter(model_file)
    )
    size_columns = {
        "n_bytes": expr("bigint(coalesce(octet_length(text), 0))"),
        "n_tokens": map_texts(lambda texts: counter.value.count(texts), "BIGINT"),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    model_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), model_file
    ).drop("text")
