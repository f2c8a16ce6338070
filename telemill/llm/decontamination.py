"""Detect benchmark items in training documents, either verbatim or with different numbers, names and units.

Items and documents are converted to templates, and their token windows are joined by hash. Matches at
the same offset form an alignment. An alignment is consistent if each item value always maps to the same
document value, and distinct names map to distinct names. This separates a reparameterised question from
one that is only phrased similarly. A multi-word name or number fills one slot, so it does not shift the
alignment.

A size-bounded Bloom filter drops most corpus windows before the join. An oversized benchmark only raises
its false positive rate. Two optimizations keep phrases shared by many items and documents, such as the
opening of a question, from producing a cross product of those items and documents:

- Items that match the corpus on exactly the same windows share a *shape* and are searched once.
- Prefix filtering: a shape's most frequent windows, as many as cannot amount to a leak on their own,
  generate no candidates. They still count towards coverage once a rarer window has made a document a
  candidate, so no leak is missed.
"""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, expr

from telemill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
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
from telemill.llm.exchange import coalesce_batches
from telemill.llm.memory import with_memory_release
from telemill.llm.templates import LITERAL, CanonicalTokenizer, TokenBatch
from telemill.llm.texts import alphabet, iter_text_chunks
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.plans.ranking import first_per_group

# The Bloom filter uses one 64-bit word per benchmark window, clamped to these bounds (0.5 to 64 MB).
MIN_FILTER_WORDS = 1 << 16
MAX_FILTER_WORDS = 1 << 23

_DOCUMENT_KEYS = ["doc_id", "row_key"]
_ITEM_VARIANT_COLUMNS = ["item_id", "item_key", "item_tokens", "verbatim", "width"]
_SHAPE_WINDOWS_TYPE = pa.list_(
    pa.struct(
        {"key": pa.int64(), "covers": pa.list_(pa.int64()), "nominates": pa.bool_()}
    )
)
_ALIGNMENT_TYPE = pa.struct({"tokens": pa.int64(), "changed": pa.bool_()})


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    For a verbatim match, the matching windows must cover `min_tokens` of the item, or all of a shorter
    item. For a template match they must also cover the fraction `template_coverage`, and each window
    needs at least `window_literals` non-placeholder tokens. An item shorter than `window` is matched in
    full. An item shorter than `shortest_inline` is indistinguishable from ordinary text, so it must
    match whole lines verbatim.
    """

    window: int = 8
    min_tokens: int = 13
    template_coverage: float = 0.7
    window_literals: int = 3
    shortest_inline: int = 5

    @property
    def needed_tokens(self) -> str:
        """SQL expression for the number of tokens a match must cover, given `item_tokens` and `verbatim`."""
        template_tokens_expr = (
            f"IF(verbatim, 0, ceil({self.template_coverage} * item_tokens))"
        )
        return f"bigint(greatest(least({self.min_tokens}, item_tokens), {template_tokens_expr}))"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Flag documents that contain items from `benchmark` (`item_id`, `text`), ignoring case and punctuation.

    Adds `contaminated` and `leaks`, replacing existing columns with those names. `leaks` has one entry
    per matched item: its `item_id`, the `kind` ('verbatim', or 'reparameterised' if the template with
    different values covers more tokens) and the token `coverage`.

    Returns one row per input row, each evaluated on its own full text, even if ids are null or duplicated.
    Null or empty documents and items never match. Duplicate items are counted once. Empty `docs` yields
    no rows, and an empty `benchmark` yields no leaks. Long texts are not truncated. If a text and an item
    both repeat the same template, time grows with the product of their lengths, and memory with the sum.
    """
    marked = lookup_join(
        docs.select(wrap_row(), doc_id(), row_key()),
        _find_leaks(docs, benchmark, rules),
        ["doc_id", "row_key"],
    )
    marked = marked.selectExpr(
        "row", "leaks IS NOT NULL AS contaminated", "coalesce(leaks, array()) AS leaks"
    )
    return unwrap_row(marked, "contaminated", "leaks")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the rows that `mark_contamination` would not flag, with their columns unchanged."""
    contaminated_keys = _find_leaks(docs, benchmark, rules).drop("leaks")
    return unwrap_row(
        lookup_join(
            docs.select(wrap_row(), doc_id(), row_key()),
            contaminated_keys,
            ["doc_id", "row_key"],
            "left_anti",
        )
    )


def describe_items(
    benchmark: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Report how each distinct `item_id` and `text` can be detected, to show where a clean result is inconclusive.

    `verbatim` is 'anywhere', 'whole_lines', or 'never' for a text with no tokens. `reparameterised` is
    false if too few literal words remain between the item's numbers, names and units to identify it.
    """
    configure_session(benchmark.sparkSession)
    items = _distinct_items(benchmark)
    covered_tokens_expr = "size(array_distinct(flatten(collect_list(sequence(item_position, item_position + width - 1)))))"
    variants = aggregate(
        _build_item_windows(items, CanonicalTokenizer(alphabet()), rules),
        _ITEM_VARIANT_COLUMNS,
        f"{covered_tokens_expr} AS tokens",
    )
    match_modes = aggregate(
        variants,
        _ITEM_VARIANT_COLUMNS[:2],
        "max(width) FILTER (WHERE verbatim) AS width",
        f"bool_or(NOT verbatim AND tokens >= {rules.needed_tokens}) AS as_template",
    )
    return lookup_join(items, match_modes, _ITEM_VARIANT_COLUMNS[:2]).selectExpr(
        "item_id",
        "text",
        f"""CASE WHEN width IS NULL THEN 'never' WHEN width < {rules.shortest_inline} THEN 'whole_lines'
            ELSE 'anywhere' END AS verbatim""",
        "coalesce(as_template, false) AS reparameterised",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains, verbatim or reparameterised."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contamination(docs, read_corpus(spark, data_dir, "benchmark")).drop(
        "text"
    )


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.selectExpr(
        "bigint(item_id)", "string(text)", "xxhash64(text) AS item_key"
    ).distinct()


def _build_item_windows(
    items: DataFrame, tokenizer: CanonicalTokenizer, rules: ContaminationRules
) -> DataFrame:
    return items.mapInArrow(
        lambda batches: coalesce_batches(_iter_item_windows(batches, tokenizer, rules)),
        """key BIGINT, item_id BIGINT, item_key BIGINT, item_tokens BIGINT, item_position BIGINT,
           width BIGINT, verbatim BOOLEAN, item_slots ARRAY<BIGINT>""",
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the `leaks` of each contaminated document, keyed by `doc_id` and `row_key`."""
    spark = configure_session(docs.sparkSession)
    tokenizer = CanonicalTokenizer(alphabet())
    item_windows = store(
        _build_item_windows(_distinct_items(benchmark), tokenizer, rules)
    )
    width_counts = dict(item_windows.groupBy("width").count().collect())
    bloom = spark.sparkContext.broadcast(
        _build_bloom_filter(item_windows, sum(width_counts.values()))
    )
    prefiltered_windows = docs.select(doc_id(), row_key(), "text").mapInArrow(
        with_memory_release(
            lambda batches: coalesce_batches(
                _iter_document_windows(
                    batches, tokenizer, list(width_counts), bloom.value, rules
                )
            )
        ),
        "key BIGINT, doc_id BIGINT, row_key BIGINT, positions ARRAY<BIGINT>, slots ARRAY<ARRAY<BIGINT>>",
    )
    matched_windows = lookup_join(
        prefiltered_windows, item_windows.select("key").distinct(), ["key"], "left_semi"
    )
    doc_windows = store(
        first_per_group(matched_windows, [*_DOCUMENT_KEYS, "key"], ["key"])
    )

    items = store(_with_item_shapes(item_windows, doc_windows, rules))
    shapes = first_per_group(items, ["shape"], ["shape"]).selectExpr(
        "shape", "needed", "inline(shape_windows)"
    )
    matches = _verify_matches(
        lookup_join(
            _covering(_find_candidates(doc_windows, shapes), doc_windows, shapes),
            items,
            ["shape"],
            "inner",
        )
    )
    best_match_expr = "max(struct(tokens / item_tokens AS coverage, verbatim)) AS best"
    best_matches = aggregate(matches, [*_DOCUMENT_KEYS, "item_id"], best_match_expr)
    leak_expr = "struct(item_id, IF(best.verbatim, 'verbatim', 'reparameterised') AS kind, best.coverage)"
    return store(
        aggregate(
            best_matches,
            _DOCUMENT_KEYS,
            f"sort_array(collect_list({leak_expr})) AS leaks",
        )
    )


def _with_item_shapes(
    item_windows: DataFrame, seen: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return each item variant with its `windows` that occur in the corpus, and the `shape` hash derived from them."""

    @arrow_udf("ARRAY<STRUCT<key: BIGINT, covers: ARRAY<BIGINT>, nominates: BOOLEAN>>")
    def compute_shape_windows(
        windows: pa.Array, width: pa.Array, needed: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                _compute_shape,
                windows.to_pylist(),
                width.to_pylist(),
                needed.to_pylist(),
            ),
            _SHAPE_WINDOWS_TYPE,
        )

    matched_windows = lookup_join(
        item_windows, aggregate(seen, ["key"], "count(*) AS holders"), ["key"], "inner"
    )
    windows_expr = "sort_array(collect_list(struct(item_position, key, holders, item_slots))) AS windows"
    items = aggregate(matched_windows, _ITEM_VARIANT_COLUMNS, windows_expr).withColumn(
        "needed", expr(rules.needed_tokens)
    )
    item_shapes = items.withColumn(
        "shape_windows", compute_shape_windows("windows", "width", "needed")
    )
    return item_shapes.selectExpr(
        "*", "unhex(sha2(to_json(struct(needed, shape_windows)), 256)) AS shape"
    )


def _compute_shape(windows: list[dict], width: int, needed: int) -> list[tuple]:
    """Return each window key with its covered tokens (densely renumbered) and whether it generates candidates."""
    dense_ids, tokens_by_key = {}, defaultdict(set)
    for window in windows:
        tokens = range(window["item_position"], window["item_position"] + width)
        tokens_by_key[-window["holders"], window["key"]].update(
            dense_ids.setdefault(token, len(dense_ids)) for token in tokens
        )
    covered, shape = set(), []
    for (_, key), tokens in sorted(tokens_by_key.items()):
        covered |= tokens
        shape.append((key, sorted(tokens), len(covered) >= needed))
    return shape


def _find_candidates(seen: DataFrame, shapes: DataFrame) -> DataFrame:
    candidate_keys = shapes.where("nominates").select("key", "shape")
    return (
        lookup_join(seen, candidate_keys, ["key"], "inner")
        .select(*_DOCUMENT_KEYS, "shape")
        .distinct()
    )


def _covering(nominated: DataFrame, seen: DataFrame, shapes: DataFrame) -> DataFrame:
    """Keep candidate documents whose windows cover enough `tokens` of their shape, collecting those windows as `hits`."""
    hits = lookup_join(
        lookup_join(nominated, shapes, ["shape"], "inner"),
        seen,
        [*_DOCUMENT_KEYS, "key"],
        "inner",
    )
    coverage = aggregate(
        hits,
        [*_DOCUMENT_KEYS, "shape", "needed"],
        "size(array_distinct(flatten(collect_list(covers)))) AS tokens",
        "collect_list(struct(key, positions, slots)) FILTER (WHERE size(positions) > 0) AS hits",
    )
    return coverage.where("tokens >= needed").drop("needed")


def _verify_matches(matches: DataFrame) -> DataFrame:
    """Keep verbatim matches, and template matches whose consistent alignments cover enough tokens and change a value."""

    @arrow_udf("STRUCT<tokens: BIGINT, changed: BOOLEAN>")
    def align_templates(windows: pa.Array, hits: pa.Array, width: pa.Array) -> pa.Array:
        rows = zip(windows, hits, width)
        return pa.array(
            (
                (
                    _align_template(*(value.as_py() for value in row))
                    if len(row[1])
                    else None
                )
                for row in rows
            ),
            _ALIGNMENT_TYPE,
        )

    aligned = matches.withColumn(
        "aligned", align_templates.asNondeterministic()("windows", "hits", "width")
    )
    leaks = aligned.where("verbatim OR aligned.changed AND aligned.tokens >= needed")
    return leaks.withColumn("tokens", coalesce("aligned.tokens", "tokens"))


def _align_template(
    windows: list[dict], hits: list[dict], width: int
) -> tuple[int, bool]:
    """Return the number of item tokens covered by consistent alignments, and whether any of them changes a value."""
    hits_by_key = {hit["key"]: hit for hit in hits}

    def iter_matches(window: dict) -> Iterator[tuple]:
        start = window["item_position"]
        hit = hits_by_key[window["key"]]
        for position, slots in zip(hit["positions"], hit["slots"]):
            yield position - start, start, zip(window["item_slots"], slots)

    covered, changed = set(), False
    matches_by_offset = heapq.merge(
        *(iter_matches(window) for window in windows if window["key"] in hits_by_key)
    )
    for _, alignment in itertools.groupby(matches_by_offset, lambda match: match[0]):
        _, starts, slot_pairs = zip(*alignment)
        bindings = set(itertools.chain(*slot_pairs))
        names = [doc_value for item_value, doc_value in bindings if item_value % 2]
        if len(dict(bindings)) == len(bindings) and len(set(names)) == len(names):
            covered.update(*(range(start, start + width) for start in starts))
            changed |= any(
                item_value != doc_value for item_value, doc_value in bindings
            )
    return len(covered), changed


def _tokenize_variants(
    batches: Iterator[pa.RecordBatch], tokenizer: CanonicalTokenizer
) -> Iterator[tuple[pa.RecordBatch, TokenBatch, bool]]:
    """Yield each chunk of texts twice: tokenized for verbatim matching, then for template matching."""
    for chunk in iter_text_chunks(batches):
        tokens = tokenizer.tokens(chunk["text"])
        yield chunk, tokens, True
        yield chunk, tokens.with_whole_values(), False


def _iter_item_windows(
    batches: Iterator[pa.RecordBatch],
    tokenizer: CanonicalTokenizer,
    rules: ContaminationRules,
) -> Iterator[pa.RecordBatch]:
    for chunk, tokens, verbatim in _tokenize_variants(batches, tokenizer):
        token_counts = np.diff(tokens.offsets)
        literal_cumsum = lengths_to_offsets(tokens.roles == LITERAL)
        widths = np.where(
            verbatim | (token_counts >= rules.shortest_inline),
            np.minimum(token_counts, rules.window),
            0,
        )
        for width in set(widths.tolist()) - {0}:
            positions = concat_ranges(
                tokens.offsets[:-1],
                np.where(widths == width, token_counts - width + 1, 0),
            )
            if not verbatim:
                positions = positions[
                    literal_cumsum[positions + width] - literal_cumsum[positions]
                    >= rules.window_literals
                ]
            row_indices = np.searchsorted(tokens.offsets, positions, "right") - 1
            yield pa.record_batch(
                {
                    "key": tokens.window_keys(width, verbatim)[positions].view(
                        np.int64
                    ),
                    "item_id": chunk["item_id"].take(row_indices),
                    "item_key": chunk["item_key"].take(row_indices),
                    "item_tokens": token_counts[row_indices],
                    "item_position": positions - tokens.offsets[row_indices],
                    "width": np.full(len(row_indices), width),
                    "verbatim": np.full(len(row_indices), verbatim),
                    "item_slots": tokens.slots(positions, width),
                }
            )


def _build_bloom_filter(item_windows: DataFrame, windows: int) -> np.ndarray:
    """Build a blocked Bloom filter: a key's low bits select a word, and its top two 6-bit fields each set a bit in it."""
    num_words = min(max(1 << windows.bit_length(), MIN_FILTER_WORDS), MAX_FILTER_WORDS)
    bitmask_expr = "shiftleft(1L, int(shiftrightunsigned(key, 58))) | shiftleft(1L, int(shiftrightunsigned(key, 52) & 63))"
    nonzero_words = aggregate(
        item_windows,
        [expr(f"key & {num_words - 1} AS word")],
        f"bit_or({bitmask_expr}) AS bits",
    ).toArrow()
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _probe_bloom_filter(keys: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    words = bloom[keys.view(np.int64) & (len(bloom) - 1)]
    return np.flatnonzero((words >> (keys >> 58)) & (words >> ((keys >> 52) & 63)) & 1)


def _iter_document_windows(
    batches: Iterator[pa.RecordBatch],
    tokenizer: CanonicalTokenizer,
    widths: list[int],
    bloom: np.ndarray,
    rules: ContaminationRules,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and window key that passes the Bloom filter, with positions and slots for templates."""
    for chunk, tokens, verbatim in _tokenize_variants(batches, tokenizer):
        for width in (
            width for width in widths if verbatim or width >= rules.shortest_inline
        ):
            keys = tokens.window_keys(width, verbatim)
            positions = _probe_bloom_filter(keys, bloom)
            if width < rules.shortest_inline:
                positions = positions[
                    np.isin(positions, tokens.lines)
                    & np.isin(positions + width, tokens.lines)
                ]
            positions = positions[np.argsort(keys[positions], kind="stable")]
            row_indices = np.searchsorted(tokens.offsets, positions, "right") - 1
            within_document = positions + width <= tokens.offsets[row_indices + 1]
            positions = positions[within_document]
            row_indices = row_indices[within_document]
            run_starts, counts = find_runs(keys[positions], row_indices)
            output_slice, counts = (
                (slice(0), 0 * counts) if verbatim else (slice(None), counts)
            )
            yield pa.record_batch(
                {
                    "key": keys[positions[run_starts]].view(np.int64),
                    "doc_id": chunk["doc_id"].take(row_indices[run_starts]),
                    "row_key": chunk["row_key"].take(row_indices[run_starts]),
                    "positions": to_list_array(
                        (positions - tokens.offsets[row_indices])[output_slice], counts
                    ),
                    "slots": to_list_array(
                        tokens.slots(positions[output_slice], width), counts
                    ),
                }
            )
