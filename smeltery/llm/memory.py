"""Limit Python worker memory usage during and between tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

# The executor and its worker each hold several copies of a batch, so Spark's default is too large.
BATCH_BYTES = 2**22
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a size.

    The setting is not restored, because Spark reads it only when an operator's result is computed.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def frees_memory(func: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a generator to release unused memory to the OS once it is exhausted.

    The Arrow and libc allocators each retain freed pages, so a worker would otherwise hold the sum
    of their peak usage across all the stages it has run.
    """

    @wraps(func)
    def wrapper(*args) -> Iterator:
        yield from func(*args)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper
