"""Memory of Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Run = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def giving_back_memory(run: Run) -> Run:
    """``run``, after which freed memory goes back to the system.

    Spark keeps workers for later tasks; what an idle one holds is missing from
    the executor's share.
    """

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems only
        if trim:
            trim(0)

    return wrapped
