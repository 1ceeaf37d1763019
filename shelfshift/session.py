"""Spark session setup and materialization of intermediate results that survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MAX_THREADS = 16

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs that repeat a plan once per batch have more stages than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run without them."""
    builder = SparkSession.builder.appName("shelfshift")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        parent_dir = posixpath.dirname(urlparse(current_dir or "").path)
        if not parent_dir.endswith(posixpath.normpath(urlparse(configured_dir).path)):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfshift-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as a Parquet table.

    A checkpoint inherits its plan's size estimate, which every join multiplies. Loops with an
    unknown iteration count use a table instead, so Spark re-estimates the size from its files.
    """
    return _materialize(rows, new_shared_path(rows.sparkSession, "scratch"), **options)


def compressed_scratch_table(rows: DataFrame) -> DataFrame:
    """Write a zstd-compressed :func:`scratch_table`, for rows with long, repetitive names."""
    return scratch_table(rows, compression="zstd")


def _materialize(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchWorkspace:
    """Context manager for scratch tables in a new shared folder, which is deleted on exit.

    Use :func:`scratch_table` for any result that is read after the ``with`` block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_shared_path(spark, "work")

    def __enter__(self) -> ScratchWorkspace:
        return self

    def __exit__(self, *_: object) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        folder.getFileSystem(hadoop_conf).delete(folder, True)

    def table(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` and read them back. ``options`` are passed to the Parquet writer."""
        return _materialize(rows, f"{self._folder}/{uuid.uuid4().hex}", **options)

    def counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``rows`` like :meth:`table`, and also return the row count."""
        return measured(self.table, rows, count("*"))


def measured(
    keep: Callable[[DataFrame], DataFrame], rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` with ``keep`` and compute ``aggregate`` over them in the same job."""
    observation = Observation()
    materialized = keep(rows.observe(observation, aggregate.alias("value")))
    return materialized, observation.get["value"]


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose output is much larger than its input."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Call a few independent functions in a thread pool so their Spark jobs run concurrently."""
    return side_by_side(spark, lambda func: func(), funcs)


def side_by_side(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to a few items in a thread pool so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
