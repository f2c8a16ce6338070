"""Generate a superset of the frequent phrases using Apriori pruning, without a self-join on phrases.

A counting pass sums occurrences per hash cell. A phrase's count cannot exceed that of its cell or of
any subphrase. A phrase is therefore a candidate if its cell is heavy (reaches `min_count`) and both
subphrases that are one word shorter are also candidates. Hash collisions can only add false
positives, which the exact count later removes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from telemill.llm.arrays import to_binary_array, find_runs
from telemill.llm.corpus import get_shuffle_partitions, store, total_text_bytes
from telemill.llm.exchange import coalesce_batches, iter_sorted_groups
from telemill.llm.hashing import BASE, mix64
from telemill.llm.memory import Batches, with_memory_release
from telemill.llm.texts import as_binary, flat_bytes

# Both sets delimit words. BREAKS also delimit segments, and a phrase never crosses a segment boundary.
BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
# Scale the cell count with the corpus so that collisions with heavy cells stay rare at any size.
CELLS_PER_TEXT_BYTE = 2
# Maximum number of counters that a counting task holds in memory at once.
BUCKET_CELLS = 1 << 24
# Each task deduplicates its candidates in buffers of this size.
CANDIDATE_BUFFER_BYTES = 16 << 20

_IN_WORD, _BLANK, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if byte in BREAKS else _BLANK if byte in BLANKS else _IN_WORD
    for byte in range(256)
)
_LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenizedBlock:
    """The dictionary-encoded words of a batch's `text` column, with A-Z lowercased.

    The word at position `i` is `vocabulary[words[i]]` and its language is `languages[lang[i]]`.
    `goes_on[i]` is true if the next word is in the same segment.
    """

    def __init__(self, block: pa.RecordBatch):
        data, text_offsets = flat_bytes(
            pc.binary_join_element_wise(as_binary(block["text"]), b"", b".")
        )
        text = data.tobytes()
        byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
        boundaries = np.flatnonzero(np.diff(byte_classes == _IN_WORD, prepend=False))
        starts = boundaries[0::2].copy()
        words = to_binary_array(
            text.translate(_LOWERCASE_TABLE, BLANKS + BREAKS), boundaries[1::2] - starts
        ).dictionary_encode()
        self.vocabulary = words.dictionary
        self.words = words.indices.to_numpy()

        continues_segment = np.ones(len(starts) + 1, bool)
        continues_segment[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _BREAK))
        ] = False
        self.goes_on = continues_segment[1:]

        languages = as_binary(block["lang"]).dictionary_encode()
        self.languages = languages.dictionary
        self.lang = np.repeat(
            languages.indices.to_numpy(), np.diff(np.searchsorted(starts, text_offsets))
        )

    def phrase_hashes(self, max_words: int) -> Iterator[np.ndarray]:
        """For each n from 1 to `max_words`, yield the hash of the language and the n-gram at every position."""
        word_hashes = _hash_values(self.vocabulary)[self.words]
        hashes = _hash_values(self.languages)[self.lang]
        for offset in range(max_words):
            hashes = hashes[: len(word_hashes[offset:])]
            hashes = (hashes ^ (hashes >> 29) ^ word_hashes[offset:]) * np.uint64(BASE)
            yield hashes

    def distinct_phrases(
        self, positions: np.ndarray, length: int, buckets: np.ndarray
    ) -> pa.RecordBatch:
        """Return the distinct `bucket`, `lang` and space-joined `phrase` for the `length`-word phrases at `positions`."""
        word_id_columns = {
            str(offset): self.words[positions + offset] for offset in range(length)
        }
        encoded_phrases = pa.table(
            {
                "bucket": buckets.astype(np.int32),
                "lang": self.lang[positions],
                **word_id_columns,
            }
        )
        distinct = encoded_phrases.group_by(
            encoded_phrases.column_names, use_threads=False
        ).aggregate([])
        bucket, lang, *word_ids = (
            column.combine_chunks() for column in distinct.columns
        )
        phrase = pc.binary_join_element_wise(*map(self.vocabulary.take, word_ids), b" ")
        return pa.record_batch(
            {"bucket": bucket, "lang": self.languages.take(lang), "phrase": phrase}
        )


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress small numbers with Zstandard after a byte shuffle (all first bytes, then all second bytes, and so on)."""
    return zstandard.compress(
        numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), 1
    )


def unpack_numbers(packed: bytes, dtype: str) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), dtype)


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


@dataclass(frozen=True)
class _CellCounter:
    """Count occurrences per hash cell, saturating at `min_count`. Each bucket is a range of `span` cells."""

    min_count: int
    max_words: int
    buckets: int
    span: int

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes // np.uint64((1 << 64) // (self.buckets * self.span) + 1)).view(
            np.int64
        )

    def tallies(self, batches: Batches) -> Batches:
        """Pre-aggregate counts into one row per text block and bucket, so frequent phrases do not skew the shuffle."""
        for block in map(TokenizedBlock, coalesce_batches(batches)):
            within_segment = np.ones(len(block.words), bool)
            cells_by_length = []
            for offset, hashes in enumerate(block.phrase_hashes(self.max_words)):
                cells_by_length.append(self.cells(hashes[within_segment]))
                within_segment = (within_segment & block.goes_on[offset:])[:-1]
            cells = np.concatenate(cells_by_length)
            cells.sort()
            buckets, packed_counts = [], []
            for start, size in zip(*find_runs(cells // self.span)):
                buckets.append(cells[start] // self.span)
                run_starts, counts = find_runs(cells[start : start + size])
                deltas = np.diff(
                    cells[start + run_starts], prepend=buckets[-1] * self.span
                )
                packed_counts.append(
                    pack_numbers(
                        np.stack(
                            [deltas, np.minimum(counts, self.min_count)], axis=1
                        ).astype("<u4")
                    )
                )
            yield pa.record_batch(
                {
                    "bucket": pa.array(buckets, pa.int32()),
                    "tally": pa.array(packed_counts, pa.binary()),
                }
            )

    def heavy_cells(self, batches: Batches) -> Batches:
        for (bucket,), group_batches in iter_sorted_groups(batches, "bucket"):
            totals = np.zeros(self.span, np.min_scalar_type(self.min_count))
            for packed in (
                packed
                for batch in group_batches
                for packed in batch["tally"].to_pylist()
            ):
                deltas, counts = unpack_numbers(packed, "(2,)<u4").T
                cells = np.cumsum(deltas, dtype=np.intp)
                totals[cells] = np.minimum(totals[cells] + counts, self.min_count)
            yield pa.record_batch(
                {
                    "cell": np.flatnonzero(totals == self.min_count)
                    + int(bucket) * self.span
                }
            )


class _HeavyCellFilter:
    """A blocked Bloom filter of the heavy cells in the range [`first`, `end`), using four bytes per cell."""

    def __init__(self, cells: np.ndarray, first: int, end: int):
        self.first, self.end = first, end
        self._words = np.zeros(len(cells) // 2 + 1, np.uint64)
        np.bitwise_or.at(self._words, *self._places(cells))

    def _places(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, one = mix64(cells), np.uint64(1)
        masks = reduce(
            np.bitwise_or, (one << (hashes >> shift & 63) for shift in (0, 6, 12, 18))
        )
        return ((hashes >> 32) * len(self._words) >> 32).view(np.int64), masks

    def may_hold(self, cells: np.ndarray) -> np.ndarray:
        word_idx, masks = self._places(cells)
        return self._words[word_idx] & masks == masks


def _generate_candidates(
    counter: _CellCounter, heavy_filter: _HeavyCellFilter, batches: Batches
) -> Batches:
    """Yield the candidates in the cell range of `heavy_filter`. Subphrases outside it are assumed to be frequent."""
    for block in map(TokenizedBlock, coalesce_batches(batches)):
        positions = np.arange(len(block.words))
        for length, hashes in enumerate(block.phrase_hashes(counter.max_words), 1):
            cells = counter.cells(hashes[positions])
            in_range = (cells >= heavy_filter.first) & (cells < heavy_filter.end)
            is_heavy = heavy_filter.may_hold(cells)
            candidate_idx = np.flatnonzero(in_range & is_heavy)
            yield block.distinct_phrases(
                positions[candidate_idx], length, cells[candidate_idx] // counter.span
            )
            unpruned = positions[is_heavy | ~in_range]
            positions = unpruned[:-1][
                (np.diff(unpruned) == 1) & block.goes_on[unpruned[:-1]]
            ]


def _pack_candidates(candidates: Batches) -> Batches:
    """Pack candidates into one compressed list per bucket and language, since most tasks shuffle the same ones."""
    for block in coalesce_batches(candidates, CANDIDATE_BUFFER_BYTES):
        groups = (
            pa.table(block)
            .group_by(["bucket", "lang"], use_threads=False)
            .aggregate([("phrase", "distinct")])
        )
        packed_phrases = [
            zstandard.compress(lines, 1)
            for lines in pc.binary_join(groups["phrase_distinct"], b"\n").to_pylist()
        ]
        yield from groups.select(["bucket", "lang"]).append_column(
            "phrases", pa.array(packed_phrases)
        ).to_batches()


def _merge_candidates(batches: Batches) -> Batches:
    for (_, lang), group_batches in iter_sorted_groups(batches, "bucket", "lang"):
        phrases = set()
        for packed in (
            packed for batch in group_batches for packed in batch["phrases"].to_pylist()
        ):
            phrases.update(zstandard.decompress(packed).split(b"\n"))
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(phrases)),
                "phrase": pa.array(phrases, pa.binary()),
            }
        )


def find_candidate_phrases(
    texts: DataFrame, min_count: int, max_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return the distinct (`lang`, `phrase`) pairs that may occur at least `min_count` times.

    Both columns are binary, and single words are included. Heavy cells are broadcast in ranges of
    about `broadcast_bytes`, and each range requires one scan of the texts.
    """
    spark = texts.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    target_cells = CELLS_PER_TEXT_BYTE * (total_text_bytes(texts) + 1)
    num_buckets = num_partitions * math.ceil(
        target_cells / BUCKET_CELLS / num_partitions
    )
    counter = _CellCounter(
        min_count, max_words, num_buckets, math.ceil(target_cells / num_buckets)
    )
    partial_counts = texts.mapInArrow(
        with_memory_release(counter.tallies), "bucket INT, tally BINARY"
    )
    counts_by_bucket = partial_counts.repartitionById(
        num_partitions, "bucket"
    ).sortWithinPartitions("bucket")
    heavy_cells = store(
        counts_by_bucket.mapInArrow(
            with_memory_release(counter.heavy_cells), "cell BIGINT"
        )
    )

    def find_candidates_in_range(first: int, end: int) -> DataFrame:
        cells_in_range = (
            heavy_cells.where(f"cell >= {first} AND cell < {end}")
            .toArrow()["cell"]
            .to_numpy()
        )
        broadcast_filter = spark.sparkContext.broadcast(
            _HeavyCellFilter(cells_in_range, first, end)
        )
        generate_packed = with_memory_release(
            lambda batches: _pack_candidates(
                _generate_candidates(counter, broadcast_filter.value, batches)
            )
        )
        packed = texts.mapInArrow(
            generate_packed, "bucket INT, lang BINARY, phrases BINARY"
        )
        packed_by_bucket = packed.repartitionById(
            num_partitions, "bucket"
        ).sortWithinPartitions("bucket", "lang")
        candidates = store(
            packed_by_bucket.mapInArrow(
                lambda batches: coalesce_batches(_merge_candidates(batches)),
                "lang BINARY, phrase BINARY",
            )
        )
        broadcast_filter.destroy()
        return candidates

    total_cells = counter.buckets * counter.span
    range_size = math.ceil(
        total_cells / (heavy_cells.count() * 8 // broadcast_bytes + 1)
    )
    return reduce(
        DataFrame.union,
        [
            find_candidates_in_range(first, first + range_size)
            for first in range(0, total_cells, range_size)
        ],
    )
