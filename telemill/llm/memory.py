"""Release unused memory to the OS. Spark reuses Python workers across tasks, so they otherwise stay at peak size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Release unused memory and switch Arrow to the system allocator, so that it shares a heap with NumPy."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def with_memory_release(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a `mapInArrow` function to release unused memory at the start, after each output batch and at the end."""

    def wrapper(batches: Batches) -> Batches:
        release_memory()
        for batch in func(batches):
            yield batch
            release_memory()
        release_memory()

    return wrapper
