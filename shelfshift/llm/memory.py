"""Utilities for limiting the off-heap memory usage of executors and their Python workers."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 1 << 21


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size for jobs run in this context, unless it is already configured.

    By default a batch holds tens of megabytes of text. Each task keeps several copies of it, in
    buffers that grow by doubling and are not tracked by Spark's memory manager.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_SETTING)


def release_spare_memory() -> None:
    """Release unused memory held by the Arrow memory pool and the C allocator back to the OS.

    Spark reuses its Python workers, so without this each would stay at its peak memory usage
    through all later stages and while idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
