"""Store documents of any size in plain files, from which a sender can stream them unchanged.

A document consists of numbered parts. Each task streams them to storage in order, holding at most
one record batch in memory. A multi-part document gets its own `.json` file. Single-part documents
share `.jsonl` files, one per line, because billions of small files would overwhelm any store.
"""

import contextlib
import itertools
import sys
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from telemill.sources.files import StoragePath

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_READ = 8 << 20
_LOCATION_SCHEMA = "file STRING, offset BIGINT, length BIGINT"


def write_documents(parts: DataFrame, key_cols: Sequence[str], root: str) -> DataFrame:
    """Write each document (the `value`s of one key, in `part` order) to its `folder` under `root`.

    Input rows must also carry their document's part count in `parts`. Returns one row per input row, with
    `folder` and `value` replaced by `file` (relative to `root`) and the `offset` and `length` in bytes.
    Files are written lazily, when the result is computed. Each write is atomic: a failed task deletes its
    temporary file, and a retried task rewrites the same files. `root` must be accessible to PyArrow.
    """
    uri = StoragePath(parts.sparkSession, root).arrow_uri()
    file_stem_expr = f"IF(parts > 1, sha2(to_json(struct({', '.join(key_cols)})), 256), '') AS own_name"
    sorted_df = (
        parts.selectExpr("*", file_stem_expr)
        .repartition(*key_cols)
        .sortWithinPartitions("folder", "own_name", *key_cols, "part")
    )
    schema = StructType(
        [*parts.drop("folder", "value").schema, *StructType.fromDDL(_LOCATION_SCHEMA)]
    )
    return sorted_df.mapInArrow(lambda batches: _write_files(batches, uri), schema)


def read_parts(locations: DataFrame, root: str) -> DataFrame:
    """Add the `value` stored at each row's `file`, `offset` and `length`. Nearby byte ranges are read together."""
    uri = StoragePath(locations.sparkSession, root).arrow_uri()
    chunked_df = locations.selectExpr(
        "*", f"offset DIV {_BYTES_PER_READ} AS _stretch"
    ).repartition("file", "_stretch")
    schema = StructType(list(chunked_df.schema)).add("value", "string")
    sorted_df = chunked_df.sortWithinPartitions("file", "offset")
    return sorted_df.mapInArrow(lambda batches: _read_files(batches, uri), schema).drop(
        "_stretch"
    )


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key, batch slice) for each run of consecutive rows in a batch with equal `key_cols`."""
    for batch in batches:
        start = 0
        for key, rows in itertools.groupby(
            zip(*(batch[name].to_pylist() for name in key_cols))
        ):
            run_length = sum(1 for _ in rows)
            yield key, batch.slice(start, run_length)
            start += run_length


@contextlib.contextmanager
def _open_atomic_output(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    parent_dir = path.rpartition("/")[0]
    system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    try:
        with system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        system.move(temp_path, path)
    except BaseException:
        with contextlib.suppress(FileNotFoundError):
            system.delete_file(temp_path)
        raise


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    system, root = fs.FileSystem.from_uri(uri)
    jsonl_name = f"part-{TaskContext.get().partitionId():05d}.jsonl"
    for (folder, file_stem), runs in itertools.groupby(
        _iter_key_runs(batches, "folder", "own_name"), lambda run: run[0]
    ):
        relative_path = (
            f"{folder}/{file_stem}.json" if file_stem else f"{folder}/{jsonl_name}"
        )
        with _open_atomic_output(
            system, f"{root.rstrip('/')}/{relative_path}"
        ) as stream:
            for _, parts in runs:
                terminator = b"" if file_stem else b"\n"
                lengths = pc.binary_length(parts["value"]).to_numpy().astype(np.int64)
                offsets = (
                    stream.tell()
                    + np.cumsum(lengths + len(terminator))
                    - lengths
                    - len(terminator)
                )
                stream.write(
                    terminator.join(parts["value"].cast(pa.large_binary()).to_pylist())
                    + terminator
                )
                locations = parts.drop_columns(["folder", "value", "own_name"])
                locations = locations.append_column(
                    "file", pa.repeat(relative_path, len(parts))
                )
                yield locations.append_column(
                    "offset", pa.array(offsets)
                ).append_column("length", pa.array(lengths))


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    system, root = fs.FileSystem.from_uri(uri)
    for (relative_path, _), locations in _iter_key_runs(batches, "file", "_stretch"):
        base_offset = locations["offset"][0].as_py()
        starts = locations["offset"].to_numpy() - base_offset
        ends = starts + locations["length"].to_numpy()
        with system.open_input_file(f"{root.rstrip('/')}/{relative_path}") as stream:
            content = stream.read_at(int(ends.max()), base_offset)
        values = [
            content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield locations.append_column("value", pa.array(values, pa.string()))
