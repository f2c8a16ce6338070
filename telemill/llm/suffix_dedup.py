"""Cross-document exact substring deduplication using suffix arrays.

1. `mark_segments` finds the candidate segments that may contain a duplicate.
2. Each task sorts the suffixes of its own segments and resolves duplicates among its own documents
   map-side, so it shuffles a passage's text only once, however many copies it has.
3. The remaining segments are shuffled by anchor, and their suffixes are sorted together.
4. In each run of suffixes that share their first `length` bytes, only those of the earliest document are kept.

A frequent anchor that appears in many different contexts would skew its bucket, so its suffixes are
partitioned individually by their own window hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from telemill.functions.rule import bind
from telemill.llm.anchors import Anchors, mark_segments
from telemill.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    slice_by_size,
)
from telemill.llm.corpus import (
    doc_id,
    configure_session,
    read_corpus,
    row_key,
    store,
    unwrap_row,
    wrap_row,
)
from telemill.llm.exchange import HashBuckets, columns, coalesce_batches, packed_schema
from telemill.llm.hashing import window_hashes
from telemill.llm.suffix_sort import Suffixes
from telemill.llm.texts import flat_bytes, iter_text_chunks

# Frequent anchors are estimated from a sample. This affects only partitioning, not the result.
SAMPLE_FRACTION = 1 / 64
FREQUENT_ANCHOR_THRESHOLD = 2048
# Caps the broadcast size. Any anchor ranked beyond this limit accounts for under a millionth of all segments.
MAX_FREQUENT_ANCHORS = 1 << 20

_SORT_BATCH_SIZE = 1 << 16
_LOCATION_FIELDS = {
    "doc_id": "BIGINT",
    "row_key": "BIGINT",
    "start": "INT",
    "windows": "INT",
}


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    *,
    frequent_sightings: int = FREQUENT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in a document with a lower `doc_id`.

    Adds `removed_spans` (maximal runs of removed bytes as `start` and `end`) and `kept_bytes`, replacing
    existing columns with these names. Duplicates are detected on the original input and never cross
    document boundaries. `kept_bytes` is binary because a removal can split a multi-byte character.

    Returns one row per input row, so empty input gives empty output. Null text is treated as empty.
    Repeats within a document are kept, rows with the same id are not deduplicated against each other,
    and rows with a null id neither lose bytes nor cause removals. Task memory scales with the longest
    text, not with corpus size.
    """
    spark = configure_session(docs.sparkSession)
    anchors = Anchors(flat_bytes, length, max(1, 2 * length // 5))
    buckets = HashBuckets.for_texts(docs)
    frequent_anchors = spark.sparkContext.broadcast(
        _find_frequent_anchors(docs, anchors, frequent_sightings)
    )

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(
            _extract_segments(chunk, anchors)
            for chunk in iter_text_chunks(_deduplicate_rows(batches))
        ):
            classified = _classify_segments(block, length, frequent_anchors.value)
            yield buckets.pack(classified, classified["anchor"].to_numpy())

    def find_bucket_duplicates(segments: pa.RecordBatch) -> pa.RecordBatch:
        classified = _classify_segments(
            segments.filter(segments["text"].is_valid()), length
        )
        duplicates = pa.concat_batches(
            [batch.filter(batch["text"].is_null()) for batch in (segments, classified)]
        )
        return buckets.pack(
            duplicates.select(list(_LOCATION_FIELDS)), duplicates["row_key"].to_numpy()
        )

    marked_docs = mark_segments(docs, anchors, buckets)
    segments = marked_docs.mapInArrow(
        classify_partition,
        packed_schema(**_LOCATION_FIELDS, anchor="BIGINT", text="BINARY"),
    )
    spans = buckets.reduce(
        buckets.reduce(
            segments, find_bucket_duplicates, packed_schema(**_LOCATION_FIELDS)
        ),
        lambda duplicates: _merge_spans_by_row(duplicates, length),
        "doc_id BIGINT, row_key BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>",
    )
    docs_with_spans = docs.select(wrap_row(), doc_id(), row_key()).join(
        store(spans), ["doc_id", "row_key"], "left"
    )
    docs_with_spans = docs_with_spans.withColumn(
        "removed_spans", expr("coalesce(spans, array())")
    )
    return unwrap_row(
        docs_with_spans.withColumn("kept_bytes", _text_outside_spans()),
        "removed_spans",
        "kept_bytes",
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings and return each document's removal counts and the SHA-256 of its remaining bytes."""
    return remove_repeated_bytes(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def _find_frequent_anchors(
    docs: DataFrame, anchors: Anchors, min_count: int
) -> np.ndarray:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"anchor": anchors.segments(chunk["text"]).anchor})
            for chunk in iter_text_chunks(batches)
        )

    counts = (
        docs.select("text")
        .sample(SAMPLE_FRACTION, 0)
        .mapInArrow(extract_anchors, "anchor BIGINT")
        .groupBy("anchor")
        .count()
    )
    frequent_anchors = counts.where(
        col("count") >= min_count * SAMPLE_FRACTION
    ).orderBy(desc("count"))
    return np.sort(
        frequent_anchors.limit(MAX_FREQUENT_ANCHORS).toArrow()["anchor"].to_numpy()
    )


def _deduplicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a task's rows on (`doc_id`, `row_key`). Dropped rows get their spans from the final join."""
    seen = set()
    for batch in batches:
        index_by_key = {
            key: index
            for index, key in enumerate(zip(*columns(batch, "doc_id", "row_key")))
            if key not in seen
        }
        seen.update(index_by_key)
        yield batch.take(np.fromiter(index_by_key.values(), np.int64))


def _extract_segments(chunk: pa.RecordBatch, anchors: Anchors) -> pa.RecordBatch:
    """Return the marked segments of a chunk of documents, each with the bytes its windows cover."""
    segments = anchors.marked_segments(chunk)
    sizes = segments.windows + anchors.window - 1
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(segments.row),
            "row_key": chunk["row_key"].take(segments.row),
            "start": (segments.start - segments.offsets[segments.row]).astype(np.int32),
            "windows": segments.windows.astype(np.int32),
            "anchor": segments.anchor,
            "text": to_binary_array(
                segments.symbols[concat_ranges(segments.start, sizes)], sizes
            ),
        }
    )


def _classify_segments(
    segments: pa.RecordBatch, length: int, frequent_anchors: np.ndarray | tuple = ()
) -> pa.RecordBatch:
    """Split segments into runs in which either every window or no window occurs in an earlier document.

    Duplicate runs have a null `text` and carry their row key in the `anchor` column.
    """
    anchor, windows = columns(segments, "anchor", "windows")
    order = np.argsort(anchor)
    run_starts, run_lengths = find_runs(anchor[order])
    run_offsets = lengths_to_offsets(run_lengths)
    results = [segments[:0]]
    for run_slice in slice_by_size(
        np.add.reduceat(windows[order], run_starts), _SORT_BATCH_SIZE
    ):
        batch = segments.take(
            order[run_offsets[run_slice.start] : run_offsets[run_slice.stop]]
        )
        results.append(
            _split_segments(
                batch,
                _occurs_in_earlier_document(
                    batch, parent_indices(run_lengths[run_slice]), length
                ),
                length,
                frequent_anchors,
            )
        )
    # Sort by document for better compression.
    return pa.concat_batches(results).sort_by("doc_id")


def _occurs_in_earlier_document(
    segments: pa.RecordBatch, group_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a lower `doc_id` in the same group."""
    doc_ids, windows = columns(segments, "doc_id", "windows")
    data, offsets = flat_bytes(segments["text"])
    candidate_counts = np.where(np.bincount(group_ids)[group_ids] > 1, windows, 0)
    order, rank = Suffixes(data, length).sort(
        concat_ranges(offsets[:-1], candidate_counts),
        np.repeat(group_ids, candidate_counts),
    )
    suffix_doc_ids = np.repeat(doc_ids, np.diff(offsets))[order]
    run_starts, run_lengths = find_runs(rank)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[order] = suffix_doc_ids > np.repeat(
        np.minimum.reduceat(suffix_doc_ids, run_starts), run_lengths
    )
    return is_duplicate[concat_ranges(offsets[:-1], windows)]


def _split_segments(
    segments: pa.RecordBatch,
    is_duplicate: np.ndarray,
    length: int,
    frequent_anchors: np.ndarray | tuple,
) -> pa.RecordBatch:
    key, start, windows, anchor = columns(
        segments, "row_key", "start", "windows", "anchor"
    )
    data, offsets = flat_bytes(segments["text"])
    is_frequent = np.searchsorted(frequent_anchors, anchor, "right") > np.searchsorted(
        frequent_anchors, anchor
    )
    segment_indices = parent_indices(windows)
    is_skewed = np.repeat(is_frequent, windows) & ~is_duplicate
    run_starts, run_lengths = find_runs(
        segment_indices, is_duplicate, np.cumsum(is_skewed)
    )
    segment_indices = segment_indices[run_starts]
    is_duplicate = is_duplicate[run_starts]
    is_skewed = is_skewed[run_starts]
    offset_in_segment = run_starts - lengths_to_offsets(windows)[segment_indices]
    positions = offsets[segment_indices] + offset_in_segment
    sizes = run_lengths[~is_duplicate] + length - 1
    partition_keys = np.where(
        is_duplicate, key[segment_indices], anchor[segment_indices]
    )
    if is_skewed.any():
        partition_keys[is_skewed] = window_hashes(data, length).view(np.int64)[
            positions[is_skewed]
        ]
    texts = to_binary_array(data[concat_ranges(positions[~is_duplicate], sizes)], sizes)
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(segment_indices),
            "row_key": key[segment_indices],
            "start": (start[segment_indices] + offset_in_segment).astype(np.int32),
            "windows": run_lengths.astype(np.int32),
            "anchor": partition_keys,
            "text": texts.take(
                pa.array(np.cumsum(~is_duplicate) - 1, mask=is_duplicate)
            ),
        }
    )


def _merge_spans_by_row(duplicates: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Merge each document's duplicate windows into maximal byte spans."""
    duplicates = duplicates.sort_by(
        [(name, "ascending") for name in ("doc_id", "row_key", "start")]
    )
    doc_ids, key, start, windows = columns(duplicates, *_LOCATION_FIELDS)
    end = start + windows + length - 1
    run_starts, run_lengths = find_runs(
        doc_ids, key, np.cumsum(start > np.roll(end, 1))
    )
    row_starts, span_counts = find_runs(doc_ids[run_starts], key[run_starts])
    spans = to_list_array(
        to_struct_array(start=start[run_starts], end=end[run_starts + run_lengths - 1]),
        span_counts,
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[run_starts[row_starts]],
            "row_key": key[run_starts[row_starts]],
            "spans": spans,
        }
    )


def _text_outside_spans() -> Column:
    """Return the bytes of `row.text` that fall outside `removed_spans`."""

    def build_kept_bytes_sql(data: str) -> str:
        return f"""binary(array_join(zip_with(
            concat(array(0), removed_spans.end), concat(removed_spans.start, array(length({data}))),
            (low, high) -> string(substring({data}, low + 1, high - low))), ''))"""

    return bind(expr("binary(coalesce(row.text, ''))"), build_kept_bytes_sql)
