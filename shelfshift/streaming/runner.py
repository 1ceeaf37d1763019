"""Helpers for streaming a table's files and publishing each micro-batch exactly once.

A streaming job processes all available files and stops. When rerun with the same output directory,
it resumes from the checkpoint stored there. The table may be a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from shelfshift.model import SCHEMAS
from shelfshift.operators.pruning import build_range_filter
from shelfshift.sources.layouts import sorted_by
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import escaped_table_path

STREAM_CHECKPOINT = "_checkpoint"


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory, but a glob can also match a single file.
    path = escaped_table_path(folder, table_name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def follow(
    stream: DataFrame,
    output: Output,
    publish: Callable[[DataFrame, int], object],
    stride: int = 1,
) -> None:
    """Call ``publish(batch, number)`` to write a version for each available micro-batch.

    Version numbers start at 0 and increase by ``stride``. On restart, Spark replays the last batch.
    If it was not published, it is recomputed from the same earlier versions.
    """

    def publish_once(batch: DataFrame, batch_id: int) -> None:
        if not output.versions or output.latest.number < stride * batch_id:
            publish(batch, stride * batch_id)

    writer = (
        stream.writeStream.foreachBatch(publish_once)
        .option("checkpointLocation", f"{output.folder}/{STREAM_CHECKPOINT}")
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table with one current row per key, maintained by streaming upserts.

    ``place`` is an integer clustering key derived from the key columns, whose values tend to be
    shared by rows in the same batch. Files are sorted by it, so a batch reads only matching pages.
    """

    name: str
    keys: Sequence[str]
    place: Column

    def newest(self, df: DataFrame) -> DataFrame:
        value_columns = [column for column in df.columns if column not in self.keys]
        latest = df.groupBy(*self.keys).agg(
            max_by(struct(*value_columns), "batch_id").alias("row")
        )
        return latest.select(*self.keys, "row.*")


class KeyedState:
    """Keyed tables in an output directory. Each version stores only the rows its batches changed."""

    def __init__(self, spark: SparkSession, folder: str | None, *tables: KeyedTable):
        self.output = Output(
            spark, folder, {table.name: sorted_by("place") for table in tables}
        )

    def revisions(self, table: KeyedTable, keys_df: DataFrame) -> DataFrame:
        """Return current and superseded rows in the clustering key ranges of ``keys_df``."""
        range_filter = build_range_filter(
            keys_df.select(table.place.alias("place")), "place"
        )
        return self.output.read_all(table.name).filter(range_filter)

    def current(self, table: KeyedTable, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``among``."""
        if among is None:
            df = self.output.read_all(table.name)
        else:
            # Wrap the join key in a struct to make the comparison null-safe.
            join_key = struct(*table.keys)
            requested_keys = among.select(join_key.alias("_key")).distinct()
            df = self.revisions(table, among).join(
                requested_keys, join_key == col("_key"), "semi"
            )
        df = table.newest(df) if len(self.output.versions) > 1 else df
        return df.drop("place", "batch_id")

    def revise(self, updates: Mapping[KeyedTable, DataFrame], batch_id: int) -> None:
        """Upsert a batch's changed rows into each table by publishing a new version."""
        batch_id_column = lit(batch_id).cast("bigint")
        appends = {
            table.name: df.withColumns(
                {"place": table.place, "batch_id": batch_id_column}
            )
            for table, df in updates.items()
        }
        self.output.append(
            appends, number=batch_id, compact={t.name: t.newest for t in updates}
        )
