"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all keys are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def argmin_per_run(
    starts: np.ndarray, lengths: np.ndarray, *keys: np.ndarray
) -> np.ndarray:
    """Return the index of each run's minimum, comparing the integer keys lexicographically."""
    is_min = np.ones(len(keys[0]), bool)
    for key in keys:
        run_min = np.minimum.reduceat(
            np.where(is_min, key, np.iinfo(key.dtype).max), starts
        )
        is_min &= key == np.repeat(run_min, lengths)
    return np.maximum.reduceat(np.where(is_min, np.arange(len(is_min)), 0), starts)


def slice_by_size(sizes, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values, lengths) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray | bytes, lengths) -> pa.BinaryArray:
    """Split `data` into binary values of the given byte lengths."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
