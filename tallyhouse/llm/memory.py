"""Limit the executor off-heap memory used by Arrow batches and Python workers."""

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes of text a task processes at a time. A single larger text is still processed whole.
SLICE_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``SLICE_BYTES``. Results are unaffected.

    The session setting is not restored, because an operator's final step is evaluated lazily.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))


def release_freed_memory() -> None:
    """Release freed memory to the OS. Workers are reused, and allocators retain peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
