"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts n-grams within each task and sums the counts by language and bucket. The log-probability
matrix, whose size is independent of the corpus, is broadcast, and each batch of texts is scored against
it as a sparse matrix. If the languages exceed the size limit of one matrix, they are split into blocks
with one pass over the texts per block; this does not change the result.
"""

from __future__ import annotations

import itertools
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from telemill.llm.arrays import to_struct_array, lengths_to_offsets
from telemill.llm.corpus import (
    configure_session,
    read_corpus,
    store,
    unwrap_row,
    wrap_row,
)
from telemill.llm.memory import with_memory_release
from telemill.llm.texts import (
    IDEOGRAPH,
    LETTER,
    MARK,
    CharacterTable,
    alphabet,
    map_texts,
    iter_text_chunks,
)

UNDETERMINED = "und"
# Maximum cells (languages x buckets) per block. Bounds the per-task counts, the collected counts and the broadcast.
BLOCK_CELLS = 1 << 24

_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))
# A prediction holds the top language, its joint log-probability, and the total probability of all languages relative to it.
_PREDICTION_TYPE = "STRUCT<lang: STRING, joint: DOUBLE, mass: DOUBLE>"
_MERGE_PREDICTIONS_SQL = """IF(next.joint > guess.joint,
    struct(next.lang, next.joint, next.mass + guess.mass * exp(guess.joint - next.joint) AS mass),
    struct(guess.lang, guess.joint, guess.mass + next.mass * exp(next.joint - guess.joint) AS mass))"""


@dataclass(frozen=True)
class CharacterNgrams:
    """Extracts hashed, lowercased n-grams of up to `orders` characters, collapsing word separators to one space."""

    alphabet: CharacterTable
    orders: int
    hash_bits: int

    def sparse_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash bucket per n-gram order and position, the text offsets, and a mask of texts with letters."""
        code_points, text_offsets = self.alphabet.code_points(texts)
        char_class = self.alphabet.kind[code_points]
        is_letter = (char_class == LETTER) | (char_class == IDEOGRAPH)
        in_word = is_letter | (char_class == MARK)
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[text_offsets[:-1]] = True
        symbols = np.where(in_word, self.alphabet.lower[code_points], _SPACE)[keep_mask]
        offsets = lengths_to_offsets(np.add.reduceat(keep_mask, text_offsets[:-1]))
        buckets = np.empty((self.orders, len(symbols)), np.intp)
        hashes = np.zeros(len(symbols), np.uint32)
        for order in range(self.orders):
            hashes = np.roll(hashes ^ (hashes >> 15), 1)
            hashes[offsets[:-1]] = 0
            hashes = (hashes + symbols) * _MULTIPLIER
            buckets[order] = hashes >> (32 - self.hash_bits)
        return buckets, offsets, np.logical_or.reduceat(is_letter, text_offsets[:-1])


@dataclass(frozen=True)
class LanguageBlock:
    """Log priors and per-bucket n-gram log-likelihoods for a subset of the model's languages."""

    grams: CharacterNgrams
    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Return a `_PREDICTION_TYPE` struct per text over this block's languages. `lang` is null for texts without letters."""
        buckets, offsets, has_letters = self.grams.sparse_rows(texts)
        text_log_likelihood = np.stack(
            [
                np.add.reduceat(
                    row.take(buckets).sum(axis=0), offsets[:-1], dtype=float
                )
                for row in self.log_likelihood
            ]
        )
        # All n-gram orders cover the same characters, so average them to avoid overcounting.
        log_joint = text_log_likelihood / self.grams.orders + self.log_prior[:, None]
        top_language = pa.array(self.languages).take(
            pa.array(log_joint.argmax(axis=0), mask=~has_letters)
        )
        return to_struct_array(
            lang=top_language,
            joint=log_joint.max(axis=0),
            mass=np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Document counts per language, plus a DataFrame of n-gram counts for each block of languages."""

    grams: CharacterNgrams
    smoothing: float
    documents: Mapping[str, int]
    counts: Mapping[tuple[str, ...], DataFrame]

    def blocks(self) -> Iterator[LanguageBlock]:
        for languages, counts_df in self.counts.items():
            counts = np.full(
                (len(languages), 1 << self.grams.hash_bits), self.smoothing
            )
            totals = counts_df.toArrow()
            counts.ravel()[totals["cell"].to_numpy()] += totals["grams"].to_numpy()
            counts /= counts.sum(axis=1, keepdims=True)
            prior = np.array(
                [self.documents[language] for language in languages]
            ) / sum(self.documents.values())
            yield LanguageBlock(
                self.grams, languages, np.log(prior), np.log(counts).astype(np.float32)
            )


def train_language_model(
    labelled_df: DataFrame,
    max_order: int = 4,
    hash_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full `text` of rows with non-null `text` and `lang`, for any number of languages. Duplicates count too."""
    configure_session(labelled_df.sparkSession)
    examples_df = labelled_df.selectExpr("string(text)", "string(lang)").dropna()
    doc_counts = dict(sorted(examples_df.groupBy("lang").count().collect()))
    ngrams = CharacterNgrams(alphabet(), max_order, hash_bits)

    def count_block(languages: tuple[str, ...]) -> DataFrame:
        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(languages) << hash_bits, np.int64)
            for chunk in iter_text_chunks(batches):
                buckets, offsets, _ = ngrams.sparse_rows(chunk["text"])
                language_indices = pc.index_in(
                    chunk["lang"], pa.array(languages)
                ).to_numpy()
                buckets += np.repeat(language_indices << hash_bits, np.diff(offsets))
                np.add.at(counts, buckets.ravel(), 1)
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "grams": counts[counts > 0]}
            )

        partial_counts_df = examples_df.where(col("lang").isin(*languages)).mapInArrow(
            with_memory_release(count_ngrams), "cell BIGINT, grams BIGINT"
        )
        return store(
            partial_counts_df.groupBy("cell").agg(F.sum("grams").alias("grams"))
        )

    blocks = itertools.batched(doc_counts, max(1, BLOCK_CELLS >> hash_bits))
    return LanguageModel(
        ngrams,
        float(smoothing),
        doc_counts,
        {block: count_block(block) for block in blocks},
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, based only on `text`.

    Returns one row per input row and overwrites existing columns with these names. Null texts and texts
    without letters get 'und' with a score of 0, as do all texts if the model had no training data.
    Ties are broken by language name in ascending order. Texts are never truncated, so task memory
    grows with text length. Empty input returns no rows.
    """
    return unwrap_row(_predict_languages(docs, model), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` (default: all in the model) with a score of at least `min_score`.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.documents:
        return docs.where(col("text").rlike(r"\p{L}"))
    is_target_language = col("lang_pred").isin(
        list(model.documents if languages is None else languages)
    )
    return unwrap_row(
        _predict_languages(docs, model).where(
            is_target_language & (col("score") >= min_score)
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained with a quarter of the documents held out."""
    held_out_expr = "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    docs = read_corpus(spark, data_dir, "documents").selectExpr(
        "doc_id", held_out_expr, "text", "lang"
    )
    return identify_languages(
        docs, train_language_model(docs.where("NOT held_out"))
    ).drop("text", "lang")


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row, wrapped by `wrap_row`, with `lang_pred` and `score`. Executors hold one block at a time."""
    sc = configure_session(docs.sparkSession).sparkContext
    scored_df, broadcast = (
        docs.select(wrap_row(), lit(None).cast(_PREDICTION_TYPE).alias("guess")),
        None,
    )
    for block in model.blocks():
        if broadcast:
            scored_df = store(scored_df)
            broadcast.destroy()
        prediction_expr, broadcast = (
            _MERGE_PREDICTIONS_SQL if broadcast else "next"
        ), sc.broadcast(block)
        block_prediction = map_texts(
            lambda texts, broadcast=broadcast: broadcast.value.guess(texts),
            _PREDICTION_TYPE,
        )
        scored_df = (
            scored_df.select("*", "row.text")
            .withColumn("next", block_prediction)
            .selectExpr("row", f"{prediction_expr} AS guess")
        )
    score_expr = "IF(guess.lang IS NULL, 0D, 1 / guess.mass) AS score"
    return scored_df.selectExpr(
        "row", f"coalesce(guess.lang, '{UNDETERMINED}') AS lang_pred", score_expr
    )
