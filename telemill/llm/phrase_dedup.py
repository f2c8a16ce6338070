"""Cross-document phrase deduplication using Aho-Corasick automata.

1. `mark_segments` finds the candidate segments that may contain a duplicate word window.
2. An aggregation over those windows finds the duplicates, their first occurrences, and the shards
   that contain a later occurrence. It keeps only minima and sums, never lists of occurrences.
3. Consecutive windows that always occur together are merged into a passage. Its text is extracted
   from the earliest document containing it (the source document) and sent to the shards that need it.
4. Each shard compiles its passages into automata and streams all its documents through them.

A document is only matched against the automata of its own shard, so the cost scales with corpus size,
not corpus size times passage count. Words are removed only after an exact match with the source text.
"""

from __future__ import annotations

import itertools
import secrets
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, regexp_extract_all
from pyspark.sql.types import StructType

from telemill.llm.anchors import Anchors, mark_segments
from telemill.llm.arrays import (
    to_list_array,
    to_struct_array,
    argmin_per_run,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slice_by_size,
)
from telemill.llm.corpus import (
    doc_id,
    configure_session,
    read_corpus,
    row_key,
    get_shuffle_partitions,
    store,
    unwrap_row,
    wrap_row,
)
from telemill.llm.exchange import (
    BUCKET_TEXT_BYTES,
    HashBuckets,
    columns,
    coalesce_batches,
    packed_schema,
    iter_sorted_groups,
)
from telemill.llm.hashing import BASE, INVERSE_BASE, mix64, powers, window_hashes
from telemill.llm.texts import (
    CHUNK_BYTES,
    WORD_PATTERN,
    WordSpans,
    byte_lengths,
    iter_text_chunks,
)
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join

# An automaton uses about 80 bytes per word. Shards with more passage words than this build several automata.
AUTOMATON_WORDS = 500_000

# Child lookup in a trie node is a linear scan, so words are hashed to a small alphabet.
_ALPHABET_SIZE = 16
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ADDED_COLUMNS_SCHEMA = "n_words BIGINT, removed_spans ARRAY<STRUCT<start: INT, end: INT>>, kept_text STRING"
# Per window and shard: the first occurrence, whether other documents in the shard contain the window,
# and the sum of `_position_hash` over the other occurrences.
_WINDOW_STATS_SCHEMA = packed_schema(
    window="BIGINT",
    shard="INT",
    doc_id="BIGINT",
    row_key="BIGINT",
    start="INT",
    recurs="BOOLEAN",
    others="BIGINT",
)


def remove_repeated_phrases(
    docs: DataFrame, window: int = 13, automaton_words: int = AUTOMATON_WORDS
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a lower `doc_id`.

    Text is split on ASCII whitespace and words are compared without normalisation. Adds `n_words`,
    `removed_spans` (maximal runs of removed words as `start` and `end`) and `kept_text` (the remaining
    words, joined by single spaces), replacing existing columns with these names. Duplicates are
    detected on the original input, before any removal.

    Returns one row per input row, so empty input gives empty output. Null text has no words. Repeats
    within a document are kept, rows with the same id are not deduplicated against each other, and rows
    with a null id neither lose words nor cause removals. Task memory scales with the longest text,
    not with corpus size.
    """
    spark = configure_session(docs.sparkSession)
    shards = HashBuckets.for_texts(docs)
    excerpts = _extract_excerpts(
        docs, _find_repeated_passages(docs, window, shards), window
    )
    sharded_docs = docs.select(_shard_id(row_key(), shards), doc_id(), wrap_row())
    combined = sharded_docs.unionByName(excerpts, allowMissingColumns=True).withColumn(
        "is_document", isnull("excerpt")
    )
    deduplicated = (
        combined.repartitionById(get_shuffle_partitions(spark), "shard")
        .sortWithinPartitions("shard", "is_document")
        .mapInArrow(
            lambda batches: _search_shards(batches, window, automaton_words),
            StructType(
                [combined.schema["row"], *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)]
            ),
        )
    )
    return unwrap_row(deduplicated, "n_words", "removed_spans", "kept_text")


def repeated_phrase_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word windows and return each document's word counts and the SHA-256 of its remaining text."""
    return remove_repeated_phrases(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "sha2(kept_text, 256) AS kept_sha256",
    )


def _shard_id(key: Column, shards: HashBuckets) -> Column:
    """Return the shard id, matching the hash partitioning of `mark_segments` so window stats combine within a task."""
    return pmod(F.hash(key), lit(shards.count)).alias("shard")


def _extract_excerpts(docs: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Extract the excerpts each shard needs. A source document is tokenised and sliced once for all shards."""
    join_keys = ["row_key", "start", "windows"]
    requests = passages.selectExpr("row_key", "shard", "inline(excerpts)")
    ranges_by_row = aggregate(
        requests, ["row_key"], "collect_set(struct(start, windows)) AS cuts"
    )
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
    source_docs = docs.select(doc_id(), row_key(), "text").join(
        store(ranges_by_row), "row_key"
    )
    excerpts = source_docs.select("row_key", "doc_id", "cuts", words).selectExpr(
        "row_key",
        "doc_id",
        f"""inline(transform(cuts, cut -> struct(cut.start, cut.windows,
            array_join(slice(words, cut.start + 1, cut.windows + {window - 1}), ' ') AS excerpt)))""",
    )
    return lookup_join(requests, excerpts, join_keys, "inner").select(
        "shard", "doc_id", "excerpt", "passages"
    )


def _word_hashes(seed: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = WordSpans(texts)
    return words.hashes(seed), words.offsets


def _find_repeated_passages(
    docs: DataFrame, window: int, shards: HashBuckets
) -> DataFrame:
    """Return the window ranges to extract per source document and shard, with each passage's window count."""
    # A random seed prevents crafted hash collisions. The result does not depend on it.
    anchors = Anchors(
        partial(_word_hashes, secrets.randbits(64)), window, (window + 1) // 2
    )

    def compute_window_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(
            _window_occurrences(chunk, anchors) for chunk in iter_text_chunks(batches)
        ):
            window_stats = _aggregate_occurrences(block)
            # The partition key includes the anchor, so a false match needs a collision in more than one hash.
            yield shards.pack(
                window_stats.drop_columns("anchor"),
                np.add(*columns(window_stats, "window", "anchor")),
            )

    def reduce_window_stats(window_stats: pa.RecordBatch) -> pa.RecordBatch:
        repeated_windows = _find_repeated_windows(window_stats)
        return shards.pack(
            repeated_windows, np.add(*columns(repeated_windows, "row_key", "shard"))
        )

    marked_docs = mark_segments(docs, anchors, shards).select(
        "*", _shard_id(col("row_key"), shards)
    )
    repeated_windows = shards.reduce(
        marked_docs.mapInArrow(compute_window_stats, _WINDOW_STATS_SCHEMA),
        reduce_window_stats,
        packed_schema(row_key="BIGINT", shard="INT", start="INT", places="BIGINT"),
    )
    excerpts_type = "ARRAY<STRUCT<start: INT, windows: INT, passages: ARRAY<INT>>>"
    return store(
        shards.reduce(
            repeated_windows,
            _merge_windows,
            f"row_key BIGINT, shard INT, excerpts {excerpts_type}",
        )
    )


def _window_occurrences(chunk: pa.RecordBatch, anchors: Anchors) -> pa.RecordBatch:
    segments = anchors.marked_segments(chunk)
    positions = concat_ranges(segments.start, segments.windows)
    row_indices = np.repeat(segments.row, segments.windows)
    return pa.record_batch(
        {
            "window": window_hashes(segments.symbols, anchors.window).view(np.int64)[
                positions
            ],
            **{
                name: chunk[name].take(row_indices)
                for name in ("shard", "doc_id", "row_key")
            },
            "start": (positions - segments.offsets[row_indices]).astype(np.int32),
            "anchor": np.repeat(segments.anchor, segments.windows),
        }
    )


def _position_hash(key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash each (row key, start) position. Shifting all positions by one word multiplies the hash sum by `BASE`."""
    return (mix64(key) * powers(BASE, start.max() + 1)[start]).view(np.int64)


def _aggregate_occurrences(occurrences: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate occurrences to one row per window and shard, preserving document order."""
    order = np.argsort(np.add(*columns(occurrences, "window", "shard")))
    fields = columns(occurrences, "window", "shard", "doc_id", "row_key", "start")
    window, shard, doc_ids, key, start = (field[order] for field in fields)
    run_starts, run_lengths = find_runs(window, shard)
    first = argmin_per_run(run_starts, run_lengths, doc_ids, key, start)
    position_hashes = _position_hash(key, start)
    is_first = np.zeros(len(order), bool)
    in_other_docs = np.zeros(len(order), bool)
    other_hash_sums = np.zeros(len(order), np.int64)
    is_first[order[first]] = True
    in_other_docs[order[first]] = (
        np.maximum.reduceat(doc_ids, run_starts) > doc_ids[first]
    )
    other_hash_sums[order[first]] = (
        np.add.reduceat(position_hashes, run_starts) - position_hashes[first]
    )
    return (
        occurrences.append_column("recurs", in_other_docs)
        .append_column("others", other_hash_sums)
        .filter(is_first)
    )


def _find_repeated_windows(window_stats: pa.RecordBatch) -> pa.RecordBatch:
    """Return each window's first occurrence, once per shard that contains the window in a later document.

    `places` is a hash of all the window's occurrences relative to the first. Two consecutive windows
    have the same value if and only if they always occur together.
    """
    order = np.argsort(window_stats["window"].to_numpy())
    fields = columns(
        window_stats,
        "window",
        "shard",
        "doc_id",
        "row_key",
        "start",
        "recurs",
        "others",
    )
    window, shard, doc_ids, key, start, in_other_docs, other_hash_sums = (
        field[order] for field in fields
    )
    run_starts, run_lengths = find_runs(window)
    first = np.repeat(
        argmin_per_run(run_starts, run_lengths, doc_ids, key, start), run_lengths
    )
    occurrence_hashes = np.repeat(
        np.add.reduceat(_position_hash(key, start) + other_hash_sums, run_starts),
        run_lengths,
    )
    occurrence_hashes *= powers(INVERSE_BASE, start.max() + 1).view(np.int64)[
        start[first]
    ]
    first_occurrences = pa.record_batch(
        {
            "row_key": key[first],
            "shard": shard,
            "start": start[first],
            "places": occurrence_hashes,
        }
    )
    # Restore document order for better compression.
    duplicate_indices = np.flatnonzero(in_other_docs | (doc_ids > doc_ids[first]))
    return first_occurrences.take(
        duplicate_indices[np.argsort(order[duplicate_indices])]
    )


def _merge_windows(wanted: pa.RecordBatch) -> pa.RecordBatch:
    wanted = wanted.sort_by(
        [(name, "ascending") for name in ("row_key", "shard", "start")]
    )
    key, shard, start, occurrence_hashes = columns(
        wanted, "row_key", "shard", "start", "places"
    )
    island_ids = start - np.arange(len(start))
    passage_starts, passage_windows = find_runs(
        key, shard, island_ids, occurrence_hashes
    )
    excerpt_starts, excerpt_windows = find_runs(key, shard, island_ids)
    _, passage_counts = find_runs(
        key[passage_starts], shard[passage_starts], island_ids[passage_starts]
    )
    row_starts, excerpt_counts = find_runs(key[excerpt_starts], shard[excerpt_starts])
    excerpts = to_struct_array(
        start=start[excerpt_starts],
        windows=excerpt_windows.astype(np.int32),
        passages=to_list_array(passage_windows.astype(np.int32), passage_counts),
    )
    return pa.record_batch(
        {
            "row_key": key[excerpt_starts[row_starts]],
            "shard": shard[excerpt_starts[row_starts]],
            "excerpts": to_list_array(excerpts, excerpt_counts),
        }
    )


@dataclass(frozen=True)
class _EncodedText:
    """A text encoded as one letter per word. `data` holds the space-terminated words and `bounds` their byte offsets."""

    doc_id: int | None
    letters: str
    data: bytes
    bounds: np.ndarray

    def words(self, start: int, end: int) -> bytes:
        return self.data[self.bounds[start] : self.bounds[end]]


def _encode_texts(doc_ids: pa.Array, texts: pa.Array) -> Iterator[_EncodedText]:
    for chunk_slice in slice_by_size(byte_lengths(texts), CHUNK_BYTES):
        words = WordSpans(texts[chunk_slice])
        letters = (
            (words.hashes() % _ALPHABET_SIZE + ord("a"))
            .astype(np.uint8)
            .tobytes()
            .decode()
        )
        data = np.where(words.in_word, words.data, np.uint8(0x20))[
            words.in_word | np.roll(words.in_word, 1)
        ].tobytes()
        bounds = lengths_to_offsets(words.ends - words.starts + 1).astype(np.uint32)
        for document_id, start, end in zip(
            doc_ids[chunk_slice].to_pylist(), words.offsets, words.offsets[1:]
        ):
            yield _EncodedText(
                document_id, letters[start:end], data, bounds[start : end + 1]
            )


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int, automaton_words: int
) -> Iterator[pa.RecordBatch]:
    """Match each shard's documents against automata built from its excerpts, which must be sorted first."""
    excerpts_by_shard = {}
    for (shard, is_document), group_batches in iter_sorted_groups(
        batches, "shard", "is_document"
    ):
        if not is_document:
            excerpts_by_shard = {shard: list(group_batches)}
            continue
        for block in coalesce_batches(group_batches, BUCKET_TEXT_BYTES):
            documents = list(_encode_texts(block["doc_id"], block["row"].field("text")))
            matches = [[] for _ in documents]
            for automaton in _build_automata(
                excerpts_by_shard.get(shard, []), window, automaton_words
            ):
                for document, spans in zip(documents, matches):
                    spans[:] = _merge_spans(
                        [*spans, *_find_matches(automaton, document)]
                    )
            yield pa.record_batch(
                {
                    "row": block["row"],
                    "n_words": pa.array(
                        [len(document.letters) for document in documents], pa.int64()
                    ),
                    "removed_spans": pa.array(matches, _SPANS_TYPE),
                    "kept_text": pa.array(
                        map(_remove_spans, documents, matches), pa.binary()
                    ).view(pa.string()),
                }
            )


def _build_automata(
    excerpts: list[pa.RecordBatch], window: int, automaton_words: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield automata mapping each encoded pattern to its length and passages. Each is cleared when the iterator advances."""
    passages = [
        (excerpt, start, end + window - 1)
        for batch in excerpts
        for excerpt, window_counts in zip(
            _encode_texts(batch["doc_id"], batch["excerpt"]),
            batch["passages"].to_pylist(),
        )
        for start, end in itertools.pairwise(
            itertools.accumulate(window_counts, initial=0)
        )
        if end + window - 1 <= len(excerpt.letters)
    ]
    for passage_slice in slice_by_size(
        [end - start for _, start, end in passages], automaton_words
    ):
        passages_by_pattern = defaultdict(dict)
        for excerpt, start, end in passages[passage_slice]:
            passages_by_pattern[excerpt.letters[start:end]][
                excerpt.words(start, end)
            ] = excerpt.doc_id
        automaton = ahocorasick.Automaton()
        for pattern, source_doc_ids in passages_by_pattern.items():
            automaton.add_word(pattern, (len(pattern), source_doc_ids))
        automaton.make_automaton()
        yield automaton
        automaton.clear()


def _find_matches(
    automaton: ahocorasick.Automaton, document: _EncodedText
) -> Iterator[tuple[int, int]]:
    """Yield the word spans that exactly match a passage from an earlier document."""
    if document.doc_id is not None:
        for last_index, (length, source_doc_ids) in automaton.iter(document.letters):
            span = (last_index + 1 - length, last_index + 1)
            if (
                source_doc_ids.get(document.words(*span), document.doc_id)
                < document.doc_id
            ):
                yield span


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(document: _EncodedText, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *itertools.chain.from_iterable(spans), len(document.letters)]
    return b"".join(
        document.words(start, end) for start, end in itertools.batched(boundaries, 2)
    )[:-1]
