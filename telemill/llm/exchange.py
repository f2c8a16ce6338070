"""Shuffle large numbers of small entries by packing them into one row of arrays per task and bucket.

With an entry for every few words of a corpus, Spark's per-row overhead would dominate shuffle size and
runtime. A packed entry takes only the width of its fields, and both map and reduce tasks work on whole arrays.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from telemill.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    find_runs,
)
from telemill.llm.corpus import get_shuffle_partitions, total_text_bytes
from telemill.llm.hashing import mix64
from telemill.llm.texts import flat_bytes

# Target bytes of input text per bucket. This bounds the memory of the reduce task that reads the bucket.
BUCKET_TEXT_BYTES = 16 << 20
# Entries are combined and packed in blocks of this size.
BLOCK_BYTES = 8 << 20

_COMPRESSED_TYPE = "STRUCT<lengths: ARRAY<INT>, frame: BINARY>"


def packed_schema(**fields: str) -> str:
    """Return the DDL schema for packed entries whose fields have the given SQL types."""
    packed_types = {
        name: _COMPRESSED_TYPE if sql_type == "BINARY" else f"ARRAY<{sql_type}>"
        for name, sql_type in fields.items()
    }
    return ", ".join(["bucket INT", *map(" ".join, packed_types.items())])


def _pack_field(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Pack a field by bucket. Binary values are compressed here because the shuffle codec does poorly on short strings."""
    if values.type != pa.binary():
        return to_list_array(values, counts)
    (data, offsets), compress = flat_bytes(values), zstandard.ZstdCompressor(1).compress
    frames = [
        compress(data[start:end])
        for start, end in itertools.pairwise(offsets[lengths_to_offsets(counts)])
    ]
    return to_struct_array(
        lengths=to_list_array(pc.binary_length(values), counts),
        frame=pa.array(frames, pa.binary()),
    )


def _unpack_field(packed: pa.Array) -> pa.Array:
    if pa.types.is_list(packed.type):
        return packed.flatten()
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, packed.field("frame").to_pylist())
    )
    lengths = packed.field("lengths").flatten()
    return pc.if_else(
        lengths.is_valid(), to_binary_array(data, lengths.fill_null(0)), None
    )


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about `target_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            block = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield block
    if buffer:
        yield pa.concat_batches(buffer)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield each key with an iterator over its batches. The partition must already be sorted by `keys`."""

    def iter_keyed_slices():
        for batch in batches:
            key_columns = columns(batch, *keys)
            for start, length in zip(*find_runs(*key_columns)):
                yield tuple(column[start] for column in key_columns), batch.slice(
                    start, length
                )

    for key, group in itertools.groupby(
        iter_keyed_slices(), lambda keyed_slice: keyed_slice[0]
    ):
        yield key, (rows for _, rows in group)


@dataclass(frozen=True)
class HashBuckets:
    """A fixed number of hash buckets, distributed evenly across the session's shuffle partitions."""

    count: int

    @classmethod
    def for_texts(cls, docs: DataFrame) -> HashBuckets:
        num_partitions = get_shuffle_partitions(docs.sparkSession)
        return cls(
            num_partitions
            * max(
                1,
                math.ceil(total_text_bytes(docs) / BUCKET_TEXT_BYTES / num_partitions),
            )
        )

    def pack(self, entries: pa.RecordBatch, keys: np.ndarray) -> pa.RecordBatch:
        """Pack entries into one row per bucket on the map side. Entries with equal `keys` share a bucket."""
        bucket_ids = (mix64(keys) % self.count).astype(np.min_scalar_type(self.count))
        order = np.argsort(bucket_ids, kind="stable")
        starts, lengths = find_runs(bucket_ids[order])
        fields = {
            name: _pack_field(entries[name].take(order), lengths)
            for name in entries.schema.names
        }
        return pa.record_batch(
            {"bucket": bucket_ids[order[starts]].astype(np.int32), **fields}
        )

    def reduce(
        self,
        packed_df: DataFrame,
        func: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle `packed_df` by bucket and apply `func` to the unpacked entries of each bucket."""

        def reduce_bucket(bucket: pa.Table) -> pa.Table:
            fields = {
                name: _unpack_field(bucket[name].combine_chunks())
                for name in bucket.column_names[1:]
            }
            return pa.table(func(pa.record_batch(fields)))

        partitioned_df = packed_df.repartitionById(
            get_shuffle_partitions(packed_df.sparkSession), "bucket"
        )
        return partitioned_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)
