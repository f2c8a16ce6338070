"""Collocation mining: find phrases whose words co-occur far more often than their frequencies suggest.

Candidate phrases are compiled into size-bounded double-array tries, which are broadcast. Each task
starts a trie traversal at every word of its texts, advances all traversals one word at a time, and
bincounts the visited states. The per-task counts of accepting states are then summed.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, pmod, xxhash64

from telemill.llm.arrays import to_binary_array, lengths_to_offsets
from telemill.llm.corpus import (
    configure_session,
    read_corpus,
    get_shuffle_partitions,
    store,
)
from telemill.llm.double_array import ROOT, DoubleArray
from telemill.llm.exchange import coalesce_batches, iter_sorted_groups
from telemill.llm.memory import Batches, with_memory_release
from telemill.llm.phrase_candidates import (
    TokenizedBlock,
    find_candidate_phrases,
    pack_numbers,
    unpack_numbers,
)
from telemill.llm.texts import byte_lengths, flat_bytes
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.plans.ranking import top_per_group

MIN_COUNT, MAX_WORDS, TOP_PHRASES = 30, 4, 2000
# A phrase is dropped if a longer phrase containing it has at least this percentage of its occurrences.
SUBSUMED_PERCENT = 80
# Target size of the candidate text per trie. Larger candidate sets are sharded, at one corpus scan per trie.
TRIE_BYTES = 64 << 20

# DuckDB reference query for `document_collocations`.
DOCUMENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), places AS (SELECT *, unnest(range(1, len(words) + 1)) AS i FROM pieces
), grams AS (SELECT lang, words[i:i + unnest(range(least(4, len(words) - i + 1)))] AS words FROM places
), counts AS (SELECT lang, words, count(*) AS a FROM grams GROUP BY ALL HAVING a >= 30
), cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts
), scored AS (
    SELECT c.lang, c.words, c.a, x.a AS l, y.a AS r, (2000000::HUGEINT * c.a // (x.a + y.a))::BIGINT AS score
    FROM cuts c JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
        JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, a, len(words) AS size, words[k:k + unnest(range(1, len(words) - k + 1))] AS part FROM cuts
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM scored s
    WHERE NOT EXISTS (
        FROM inside i WHERE i.lang = s.lang AND i.part = s.words AND i.size > len(s.words) AND 100 * i.a >= 80 * s.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

_PHRASE_KEYS = ["lang", "phrase"]
_STATES_PER_SLICE = 1 << 14
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class PhraseTrie:
    """A trie of phrases, each stored as its language followed by its words, encoded as `vocabulary` indices."""

    vocabulary: pa.BinaryArray
    paths: DoubleArray
    accepting: np.ndarray

    @classmethod
    def build(
        cls, langs: pa.BinaryArray, phrases: pa.BinaryArray
    ) -> tuple[PhraseTrie, np.ndarray]:
        """Return the trie and each phrase's accepting state. A null phrase matches every word of its language."""
        words = pc.split_pattern(phrases, b" ")
        lengths = pc.list_value_length(words).fill_null(0).to_numpy()
        symbols = pa.concat_arrays([langs, words.flatten()]).dictionary_encode()
        # Assign ids by descending frequency so that the children of most states have nearby ids.
        frequency_order = np.argsort(-np.bincount(symbols.indices), kind="stable")
        symbol_ids = np.argsort(frequency_order)[symbols.indices]
        sequences = np.insert(
            symbol_ids[len(langs) :],
            lengths_to_offsets(lengths)[:-1],
            symbol_ids[: len(langs)],
        )
        paths, states = DoubleArray.build(sequences, lengths + 1)
        accepting = np.zeros(len(paths.base), bool)
        accepting[states] = True
        return cls(symbols.dictionary.take(frequency_order), paths, accepting), states

    def to_bytes(self) -> bytes:
        vocab_arrays = (flat_bytes(self.vocabulary)[0], byte_lengths(self.vocabulary))
        buffer = io.BytesIO()
        np.savez(
            buffer,
            *vocab_arrays,
            self.paths.base,
            self.paths.check,
            self.paths.symbol_bytes,
            self.accepting,
        )
        return zstandard.compress(buffer.getbuffer())

    @classmethod
    def from_bytes(cls, payload: bytes) -> PhraseTrie:
        data, lengths, base, check, symbol_bytes, accepting = np.load(
            io.BytesIO(zstandard.decompress(payload))
        ).values()
        return cls(
            to_binary_array(data, lengths),
            DoubleArray(base, check, int(symbol_bytes)),
            accepting,
        )

    def count(self, batches: Batches) -> Batches:
        """Count visits to each accepting state in a partition, yielding one row of counts per slice of states."""
        visits = np.zeros(len(self.accepting), np.int64)
        for block in map(TokenizedBlock, coalesce_batches(batches)):
            word_ids = self._numbers(block.vocabulary)[block.words]
            lang_ids = self._numbers(block.languages)
            known_langs, lang_roots = self.paths.advance(
                np.full(len(lang_ids), ROOT), lang_ids
            )
            start_states = np.full(len(lang_ids), ROOT, np.int32)
            start_states[known_langs] = lang_roots
            positions = np.flatnonzero(start_states[block.lang] != ROOT)
            states = start_states[block.lang[positions]]
            visited_states = [states]
            while len(positions):
                matched, states = self.paths.advance(states, word_ids[positions])
                visited_states.append(states)
                positions = positions[matched]
                has_next = block.goes_on[positions]
                positions = positions[has_next] + 1
                states = states[has_next]
            visits += np.bincount(np.concatenate(visited_states), minlength=len(visits))
        slices = np.split(
            (visits * self.accepting).astype("<i8"),
            range(_STATES_PER_SLICE, len(visits), _STATES_PER_SLICE),
        )
        yield pa.record_batch(
            {
                "slice": np.arange(len(slices), dtype=np.int32),
                "visits": [*map(pack_numbers, slices)],
            }
        )

    def _numbers(self, values: pa.BinaryArray) -> np.ndarray:
        return pc.index_in(values, self.vocabulary).fill_null(-1).to_numpy()


def _build_trie(candidates: pa.Table) -> pa.Table:
    """Add the accepting state to each candidate in a shard, and the serialized trie to the first row."""
    trie, states = PhraseTrie.build(
        *(candidates[name].combine_chunks() for name in _PHRASE_KEYS)
    )
    trie_column = pa.concat_arrays(
        [pa.array([trie.to_bytes()]), pa.nulls(len(states) - 1, pa.binary())]
    )
    return candidates.append_column("state", pa.array(states)).append_column(
        "trie", trie_column
    )


def _sum_state_visits(batches: Batches) -> Batches:
    for (slice_id,), slice_batches in iter_sorted_groups(batches, "slice"):
        totals = sum(
            unpack_numbers(packed, "<i8")
            for batch in slice_batches
            for packed in batch["visits"].to_pylist()
        )
        visited = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "state": visited + int(slice_id) * _STATES_PER_SLICE,
                "occurrences": totals[visited],
            }
        )


def count_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return, per `lang`, each `phrase` of up to `max_words` words with at least `min_count` `occurrences`.

    ASCII letters are lowercased. Phrases may overlap but never span `.,;:!?` or a line break. Each
    language with at least one frequent word also gets a null-phrase row holding its total word count.
    """
    spark = configure_session(docs.sparkSession)
    texts = docs.selectExpr(
        "coalesce(string(lang), 'und') AS lang", "string(text) AS text"
    )
    candidate_phrases = find_candidate_phrases(texts, min_count, max_words, trie_bytes)
    candidates = candidate_phrases.unionByName(
        candidate_phrases.select("lang").distinct(), allowMissingColumns=True
    )
    num_shards = (
        candidates.agg(expr("sum(length(lang) + length(phrase))")).first()[0] or 0
    ) // trie_bytes + 1
    sharded = candidates.withColumn("shard", pmod(xxhash64(*_PHRASE_KEYS), num_shards))
    schema = "lang BINARY, phrase BINARY, shard BIGINT, state BIGINT, trie BINARY"
    compiled = store(sharded.groupBy("shard").applyInArrow(_build_trie, schema))

    def count_shard(shard: int) -> DataFrame:
        shard_df = compiled.where(col("shard") == shard)
        trie_rows = shard_df.where("trie IS NOT NULL").select("trie").collect()
        if not trie_rows:
            return shard_df.selectExpr(
                "string(lang)", "string(phrase)", "0L AS occurrences"
            )
        broadcast_trie = spark.sparkContext.broadcast(trie_rows[0].trie)
        count_visits = with_memory_release(
            lambda batches: PhraseTrie.from_bytes(broadcast_trie.value).count(batches)
        )
        visits = texts.mapInArrow(
            count_visits, "slice INT, visits BINARY"
        ).repartitionById(get_shuffle_partitions(spark), "slice")
        totals = visits.sortWithinPartitions("slice").mapInArrow(
            _sum_state_visits, "state BIGINT, occurrences BIGINT"
        )
        frequent = shard_df.join(totals.where(f"occurrences >= {min_count}"), "state")
        materialized = store(
            frequent.selectExpr("string(lang)", "string(phrase)", "occurrences")
        )
        broadcast_trie.destroy()
        return materialized

    return reduce(DataFrame.union, [count_shard(shard) for shard in range(num_shards)])


def score_phrases(
    counts: DataFrame, subsumed_percent: int = SUBSUMED_PERCENT
) -> DataFrame:
    """Score the multi-word phrases from `count_phrases` by their lowest-scoring split and drop subsumed ones.

    A split divides a phrase with `a` occurrences into two parts with `l` and `r` occurrences. Its `score`
    is their Dice coefficient in millionths, rounded down. `n` is the language's total word count.
    """
    phrases = counts.where("contains(phrase, ' ')").selectExpr(
        *_PHRASE_KEYS,
        "occurrences AS a",
        "octet_length(phrase) - octet_length(replace(phrase, ' ')) + 1 AS words",
    )
    splits = phrases.selectExpr("*", "explode(sequence(1, words - 1)) AS k")
    for side, index_expr in (("l", "k"), ("r", "k - words")):
        part_counts = counts.selectExpr(
            "lang", "phrase AS part", f"occurrences AS {side}"
        )
        splits = lookup_join(
            splits.withColumn(
                "part", expr(f"substring_index(phrase, ' ', {index_expr})")
            ),
            part_counts,
            ["lang", "part"],
        )
    # Counts fit in 64 bits, but their products and sums can overflow.
    to_decimal = "CAST({} AS DECIMAL(20, 0))".format
    score_expr = f"2000000 * {to_decimal('a')} DIV ({to_decimal('l')} + r)"
    scored = aggregate(
        splits,
        [*_PHRASE_KEYS, "a"],
        f"min(struct({score_expr} AS score, k, l, r)) AS weakest",
    )

    subphrases = phrases.where("words > 2").selectExpr(
        "*", "explode(sequence(2, words - 1)) AS size"
    )
    subphrases = subphrases.selectExpr(
        "*", "explode(sequence(size, words)) AS last"
    ).selectExpr(
        "lang",
        "substring_index(substring_index(phrase, ' ', last), ' ', -size) AS phrase",
        "a",
    )
    unsubsumed = scored.join(
        aggregate(subphrases, _PHRASE_KEYS, "max(a) AS longer"), _PHRASE_KEYS, "left"
    ).where(
        f"longer IS NULL OR 100 * {to_decimal('longer')} < {subsumed_percent} * {to_decimal('a')}"
    )
    totals = counts.where("phrase IS NULL").selectExpr("lang", "occurrences AS n")
    return lookup_join(unsubsumed, totals, ["lang"]).select(
        *_PHRASE_KEYS, "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top_k: int = TOP_PHRASES,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return the `top_k` phrases per `lang` according to `score_phrases`, with a 1-based `rank`.

    Ties between splits go to the earliest one. Ties between phrases are broken by descending count,
    then by byte order. A null `lang` is treated as 'und', and a null or empty `text` has no words.
    Long texts are not truncated, so task memory grows with text length. Duplicate rows are counted
    each time. All other columns are ignored. The result is empty if the input is empty or has no
    frequent phrase.
    """
    conf = docs.sparkSession.conf
    # Spark only pushes the limit below the shuffle up to this threshold; otherwise one task gets a whole language.
    conf.set(
        _WINDOW_GROUP_LIMIT_CONF,
        str(max(top_k + 1, int(conf.get(_WINDOW_GROUP_LIMIT_CONF)))),
    )
    scored = score_phrases(count_phrases(docs, min_count, max_words, trie_bytes))
    ranked = top_per_group(scored, ["lang"], ["score DESC", "a DESC", "phrase"], top_k)
    return ranked.selectExpr(
        "lang", "bigint(rank)", "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring phrases of two to four words for each language."""
    return mine_collocations(read_corpus(spark, data_dir, "documents"))
