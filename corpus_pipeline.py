"""Pipeline from raw documents to token files: language ID, deduplication, decontamination, mixing, tokenisation.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/telemill corpus_pipeline.py DATA_DIR OUT_DIR

Each stage consumes the output of the previous one. All stages except the last preserve the input columns,
including extra ones, and an empty input produces an empty result. Texts are never truncated, so task
memory grows with the longest text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from telemill.llm.corpus import read_corpus, store
from telemill.llm.decontamination import drop_contaminated
from telemill.llm.language import filter_by_language, train_language_model
from telemill.llm.minhash import drop_near_duplicates
from telemill.llm.mixing import mix_sources, assign_round_robin_weights
from telemill.llm.token_store import export_tokens
from telemill.session import create_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep the documents it classifies confidently.

    Texts that are null or contain no letters are dropped. Unlabelled documents can still be kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact duplicates, near duplicates and repeated rows.

    Texts that are null or contain no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`, verbatim or with different values.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the word count, with round-robin source weights of 3, 1, 2 (null source last).

    A document sampled twice produces two rows. Null texts count as zero words, and duplicate rows all count.
    Sampling is based on row hashes, so reruns are deterministic.
    """
    return mix_sources(docs, assign_round_robin_weights(docs))


def tokenise(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids and return its location, length and checksum as read back from the files.

    Null texts are treated as empty. Rows with the same `doc_id` are all written, consecutively.
    """
    return export_tokens(docs, out_dir)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_output", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet.

    The token store is written to `out_dir`, or by default to a new subdirectory of the shared directory.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    *preprocessing_stages, export_stage = (stage for _, stage in STAGES)
    for stage in preprocessing_stages:
        docs = store(stage(spark, docs, sf_dir))
    return store(export_stage(spark, docs, sf_dir, out_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="folder for the token store")
    options = parser.parse_args()
    written = run(create_session(), options.data_dir, options.out_dir)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
