"""Helpers to reduce executor memory overhead from Arrow buffers and reused Python workers."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from examlake.runtime import get_capped_bytes_setting

ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at about ``ARROW_BATCH_BYTES`` for this session. Larger rows are not split.

    Both the JVM and the Python worker hold several off-heap copies of each batch.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(key, get_capped_bytes_setting(spark, key, at_most=ARROW_BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow and glibc allocators otherwise retain it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to release unused worker memory after its last batch."""

    @wraps(func)
    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        release_memory()

    return wrapper
