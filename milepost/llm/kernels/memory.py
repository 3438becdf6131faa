"""Memory cleanup for reused Python workers, whose allocators would otherwise retain freed memory between tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

ArrowBatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release freed memory to the OS, so that an idle worker doesn't count against its executor's memory limit."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing_memory(task: ArrowBatchTransform) -> ArrowBatchTransform:
    """Decorate a ``mapInArrow`` function to release unused memory after its last batch."""

    @wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper
