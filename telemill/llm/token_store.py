"""Store token ids in seekable Zstandard files that support random access to individual documents.

A store is a directory. `tokens/` has one file per shard, holding its documents' concatenated ids as
little-endian 16-bit integers, or 32-bit if the vocabulary requires it. `index/` is a Parquet table of
document locations, and `shards/` is a Parquet table of the number of ids that precede each file.

Each task attempt writes a uniquely named file, and the index only references files from attempts that
Spark commits. A lost executor can therefore leave an orphaned file, but that file is never read.
"""

from __future__ import annotations

import itertools
import math
import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, expr, lit
from tokenizers import Tokenizer

from telemill.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_size
from telemill.llm.corpus import (
    doc_id,
    configure_session,
    read_corpus,
    row_key,
    total_text_bytes,
)
from telemill.llm.encoding import TextEncoder, WordEncoder
from telemill.llm.exchange import columns, coalesce_batches, iter_sorted_groups
from telemill.llm.memory import with_memory_release
from telemill.llm.seekable import FRAME_BYTES, SeekableReader, SeekableWriter
from telemill.plans.columns import aggregate
from telemill.plans.ordered import group_and_sort, preceding
from telemill.session import resolve_output_dir
from telemill.sources.files import StoragePath

SHARD_TEXT_BYTES = 128 << 20
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

_ENCODE_BATCH_BYTES = 3 << 20
_IDS_PER_READ = 1 << 20
_INDEX_SCHEMA = (
    "doc_id BIGINT, file STRING, id_bytes INT, offset BIGINT, n_tokens BIGINT"
)
_SHARDS_SCHEMA = "file STRING, ids_before BIGINT"


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    eos_token_id: int,
    *,
    word_by_word: bool = False,
    frame_bytes: int = FRAME_BYTES,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each `text` without truncation, append `eos_token_id`, and write the ids in `doc_id` order.

    `store_dir` must be accessible to Spark and PyArrow from every executor, and must not already
    contain a store. `tokenizer_file` is read on the driver. `word_by_word` is faster for the
    tokenizers that `WordEncoder` supports, and produces the same ids.

    Every row is written, including duplicates; a null or empty text produces only `eos_token_id`. Rows
    with a null `doc_id` sort last, and ties are broken by a hash of the text. Other columns are not
    read. Empty input produces an empty store. A long document can span multiple frames.
    """
    spark = configure_session(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    tokens_uri = _tokens_dir_uri(spark, store_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coalesced = coalesce_batches(batches, _ENCODE_BATCH_BYTES)
        if (first_batch := next(coalesced, None)) is not None:
            # Disable tokenizer threading, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder = (WordEncoder if word_by_word else TextEncoder)(
                tokenizer_broadcast.value
            )
            encoded = (
                (batch["doc_id"], encoder.encode(batch["text"]))
                for batch in itertools.chain([first_batch], coalesced)
            )
            yield from _write_shard(
                encoded, tokens_uri, eos_token_id, id_bytes, frame_bytes
            )

    num_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_text_bytes(docs) / shard_text_bytes),
    )
    sort_keys = [asc_nulls_last("doc_id"), asc("row_key")]
    sorted_df = (
        docs.select(doc_id(), row_key(), "text")
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df.mapInArrow(
        with_memory_release(write_partition), _INDEX_SCHEMA
    ).write.parquet(f"{store_dir}/index")

    shard_sizes_df = aggregate(
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index"),
        ["file"],
        "sum(n_tokens) AS ids",
    )
    shard_offsets = group_and_sort(
        shard_sizes_df.withColumn("store", lit(0)), ["store"], ["file"]
    ).scan(before=preceding("sum", "ids"))
    shard_offsets.rows.selectExpr(
        "file", "coalesce(before, 0) AS ids_before"
    ).write.parquet(f"{store_dir}/shards")


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read documents from a store, optionally filtered to `doc_ids`. Only the required frames are read.

    Returns `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`, packed as
    little-endian 32-bit integers. A corrupt frame fails the read with a `CorruptFileError`.
    """
    index_df = (
        configure_session(spark)
        .read.schema(_INDEX_SCHEMA)
        .parquet(f"{store_dir}/index")
    )
    if doc_ids is not None:
        index_df = index_df.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    shards_df = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{store_dir}/shards")
    tokens_uri = _tokens_dir_uri(spark, store_dir)
    # Set the partition count explicitly, since index rows are small relative to the work they represent.
    num_partitions = max(spark.sparkContext.defaultParallelism, shards_df.count())
    return (
        index_df.join(shards_df, "file")
        .repartition(num_partitions, "file", expr(f"offset DIV {_IDS_PER_READ}"))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            with_memory_release(lambda batches: _read_documents(batches, tokens_uri)),
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        )
    )


def export_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to `token_store` with the word tokenizer, then read them back and summarize each one.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    spark = docs.sparkSession
    store_dir = f"{resolve_output_dir(spark, out_dir)}/token_store"
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE
    )
    write_token_store(docs, store_dir, tokenizer_file, EOS_TOKEN_ID, word_by_word=True)
    return read_token_store(spark, store_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def tokenised_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, and return each one's offset, length and checksum as read back."""
    return export_tokens(read_corpus(spark, data_dir, "documents"), out_dir)


def _tokens_dir_uri(spark: SparkSession, store_dir: str) -> str:
    return StoragePath(spark, f"{store_dir}/tokens").arrow_uri()


def _write_shard(
    encoded: Iterator[tuple[pa.Array, pa.ListArray]],
    tokens_uri: str,
    eos_token_id: int,
    id_bytes: int,
    frame_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write one shard file and yield its index rows."""
    filesystem, path = fs.FileSystem.from_uri(tokens_uri)
    filesystem.create_dir(path)
    file_name = f"shard-{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.zst"
    tokens_written = 0
    with filesystem.open_output_stream(f"{path}/{file_name}", compression=None) as file:
        writer = SeekableWriter(file, frame_bytes)
        for doc_ids, token_ids in encoded:
            lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
            token_stream = np.insert(
                token_ids.flatten().to_numpy().astype(f"<u{id_bytes}"),
                np.cumsum(lengths),
                eos_token_id,
            )
            writer.write(token_stream.tobytes())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "file": pa.repeat(file_name, len(token_ids)),
                    "id_bytes": np.full(len(token_ids), id_bytes, np.int32),
                    "offset": tokens_written + lengths_to_offsets(lengths + 1)[:-1],
                    "n_tokens": lengths + 1,
                }
            )
            tokens_written += len(token_stream)
        writer.finish()


def _read_documents(
    batches: Iterator[pa.RecordBatch], tokens_uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(tokens_uri)
    for (file_name, id_bytes), file_batches in iter_sorted_groups(
        batches, "file", "id_bytes"
    ):
        with filesystem.open_input_file(f"{path}/{file_name}") as file:
            reader = SeekableReader(file)
            for rows in (
                batch[chunk]
                for batch in file_batches
                for chunk in slice_by_size(batch["n_tokens"], _IDS_PER_READ)
            ):
                shard_offsets, offsets, lengths = columns(
                    rows, "ids_before", "offset", "n_tokens"
                )
                raw_bytes = b"".join(
                    map(
                        reader.read,
                        (offsets * id_bytes).tolist(),
                        (lengths * id_bytes).tolist(),
                    )
                )
                token_ids = to_binary_array(
                    np.frombuffer(raw_bytes, f"<u{id_bytes}").astype("<u4"), 4 * lengths
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "start": shard_offsets + offsets,
                        "n_tokens": lengths,
                        "ids": token_ids,
                    }
                )
