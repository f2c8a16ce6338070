"""Minimizer-based prefilter that finds candidate duplicate windows in a corpus, with no false negatives.

A window's anchor is its minimizer: the lowest hash among the shorter n-grams inside it. Identical
windows have the same anchor, and adjacent windows usually share one, so a text splits into a few
segments: runs of windows with the same anchor. A segment whose anchor is unique in the corpus
contains no duplicate window and does not need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from telemill.llm.corpus import doc_id, row_key, store
from telemill.llm.exchange import HashBuckets, columns, coalesce_batches, packed_schema
from telemill.llm.hashing import window_hashes
from telemill.llm.texts import iter_text_chunks


@dataclass(frozen=True)
class Segments:
    """Runs of windows that share an anchor in a batch of texts. `start` and `offsets` index into `symbols`."""

    symbols: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=len(self.offsets) - 1)

    def take(self, selection: np.ndarray) -> Segments:
        fields = (self.row, self.start, self.windows, self.anchor)
        return Segments(
            self.symbols, self.offsets, *(field[selection] for field in fields)
        )


@dataclass(frozen=True)
class Anchors:
    """Minimizer scheme with window size `window` and n-gram size `gram`. `spell` maps texts to symbols and offsets."""

    spell: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int

    def segments(self, texts: pa.Array) -> Segments:
        symbols, offsets = self.spell(texts)
        anchor = _sliding_minimum(
            window_hashes(symbols, self.gram).view(np.int64),
            self.window - self.gram + 1,
        )
        is_boundary = np.ones(len(anchor) + 1, bool)
        is_boundary[1:-1] = anchor[1:] != anchor[:-1]
        is_boundary[
            np.concatenate([offsets, offsets - self.window + 1]).clip(0, len(anchor))
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        start = boundaries[:-1]
        row = np.searchsorted(offsets, start, "right") - 1
        within_one_text = start + self.window <= offsets[row + 1]
        return Segments(
            symbols, offsets, row, start, np.diff(boundaries), anchor[start]
        ).take(within_one_text)

    def marked_segments(self, chunk: pa.RecordBatch) -> Segments:
        """Return the segments with a duplicate anchor in a chunk of `mark_segments` output. Runs on executors."""
        segments = self.segments(chunk["text"])
        counts = segments.per_row()
        row = parent_indices(chunk["marked"].value_lengths())
        segment_idx = chunk["marked"].flatten().to_numpy()
        # Texts with colliding row keys also get each other's marks, which adds work but does not affect correctness.
        return segments.take(
            (lengths_to_offsets(counts)[row] + segment_idx)[segment_idx < counts[row]]
        )


def mark_segments(docs: DataFrame, anchors: Anchors, buckets: HashBuckets) -> DataFrame:
    """Return `doc_id`, `row_key`, `text` and `marked` for documents with an ID and a duplicate anchor.

    The result is hash-partitioned by `row_key`, one partition per bucket, and sorted by it within partitions.
    Map-side combining depends on row order, and a retried task must emit the same output as the original attempt.
    """
    docs = docs.select(doc_id(), row_key(), "text").where("doc_id IS NOT NULL")

    def extract_anchors(chunk: pa.RecordBatch) -> pa.RecordBatch:
        segments = anchors.segments(chunk["text"])
        keys = chunk["row_key"].take(segments.row)
        indices = concat_ranges(0, segments.per_row()).astype(np.int32)
        return pa.record_batch(
            {"anchor": segments.anchor, "row_key": keys, "segment": indices}
        )

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each batch sends one occurrence of an anchor to its bucket. The rest are known duplicates and can go anywhere.
        for batch in coalesce_batches(map(extract_anchors, iter_text_chunks(batches))):
            anchor, key, segment = columns(batch, "anchor", "row_key", "segment")
            is_duplicate, is_first = _find_duplicate_keys(anchor)
            yield buckets.pack(
                batch.append_column("repeats", is_duplicate),
                np.where(is_first, anchor, key ^ segment),
            )

    def mark_duplicates(entries: pa.RecordBatch) -> pa.RecordBatch:
        anchor, is_known_duplicate = columns(entries, "anchor", "repeats")
        marked = entries.select(["row_key", "segment"]).filter(
            is_known_duplicate | _find_duplicate_keys(anchor)[0]
        )
        return buckets.pack(marked, marked["row_key"].to_numpy())

    entry_schema = packed_schema(
        anchor="BIGINT", row_key="BIGINT", segment="INT", repeats="BOOLEAN"
    )
    packed_anchors = docs.sortWithinPartitions("row_key").mapInArrow(
        partition_anchors, entry_schema
    )
    duplicates = buckets.reduce(
        packed_anchors, mark_duplicates, packed_schema(row_key="BIGINT", segment="INT")
    )
    marks = store(
        buckets.reduce(
            duplicates, _group_marks_by_row, "row_key BIGINT, marked ARRAY<INT>"
        )
    )
    return (
        docs.repartition(buckets.count, "row_key")
        .join(marks, "row_key")
        .sortWithinPartitions("row_key")
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: keys that occur more than once, and one occurrence of each distinct key."""
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    is_duplicate = np.empty(len(keys), bool)
    is_first = np.zeros(len(keys), bool)
    is_duplicate[order] = np.repeat(lengths > 1, lengths)
    is_first[order[starts]] = True
    return is_duplicate, is_first


def _group_marks_by_row(entries: pa.RecordBatch) -> pa.RecordBatch:
    keys = entries["row_key"].dictionary_encode()
    marks = np.sort(
        keys.indices.to_numpy().astype(np.int64) << 32 | entries["segment"].to_numpy()
    )
    marks = marks[find_runs(marks)[0]]
    marked = to_list_array(marks.astype(np.int32), find_runs(marks >> 32)[1])
    return pa.record_batch({"row_key": keys.dictionary, "marked": marked})
