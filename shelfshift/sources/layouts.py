"""Partitioning and sort order of published tables, for data skipping on key lookups.

Tables are plain Parquet with Hive-style partitions, which any engine can read:

    stock_levels.parquet/lookup_bucket=17-of-64/         sorted by product_id
    shift_assignments.parquet/lookup_bucket=17-of-64/    sorted by employee_id
    shifts.parquet/lookup_month=202401/                  sorted by shift_id

A lookup prunes to one partition, then uses file and page statistics to find the matching rows.

Partitioning requires a shuffle. Jobs that rewrite a stored table only sort within each file, so a
lookup on their output opens every file but reads about one page per row group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    month,
    pmod,
    spark_partition_id,
    substring_index,
    year,
)

from shelfshift.model import STORED_TABLES

Layout = Callable[[DataFrame], DataFrame]

PARTITION_COLUMNS = ("lookup_month", "lookup_bucket")
ROWS_PER_BUCKET = 20_000_000
MAX_BUCKETS = 4096
PAGE_ROWS = 2048
# Keep dictionaries small: reading any page of a column also reads its entire dictionary.
DICTIONARY_BYTES = 64 * 1024


def write_table(df: DataFrame, path: str, layout: Layout | None = None) -> None:
    """Write ``df`` to a new ``path``. With a layout, use small pages to improve data skipping."""
    writer = df.write
    if layout:
        df = layout(df)
        partition_columns = [
            column for column in PARTITION_COLUMNS if column in df.columns
        ]
        writer = df.write.option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy(
            partition_columns
        )
        writer = writer.option("parquet.dictionary.page.size", DICTIONARY_BYTES)
    writer.parquet(path)


def sorted_by(*columns: str) -> Layout:
    """Return a layout that sorts within partitions without a shuffle, suited to micro-batches."""
    return lambda df: df.sortWithinPartitions(*columns)


def _range_partition_and_sort(df: DataFrame, *order: str) -> DataFrame:
    """Sort globally. Later columns split hot keys; the source partition id splits duplicates."""
    return df.repartitionByRange(*order, spark_partition_id()).sortWithinPartitions(
        *order
    )


@dataclass(frozen=True)
class HashBucketLayout:
    """Partition by id hash bucket. The bucket count scales with size and is part of the path."""

    column: str
    then: str

    def key(self) -> Column:
        return col(self.column)

    def __call__(self, df: DataFrame) -> DataFrame:
        num_buckets = lit(min(1 + df.count() // ROWS_PER_BUCKET, MAX_BUCKETS))
        df = df.withColumn("lookup_bucket", _hash_bucket(self.key(), num_buckets))
        return _range_partition_and_sort(df, "lookup_bucket", self.column, self.then)

    def folder_of(self, df: DataFrame, value: Column) -> DataFrame:
        if "lookup_bucket" not in df.columns:
            return df
        num_buckets = substring_index("lookup_bucket", "-", -1).cast("int")
        return df.filter(col("lookup_bucket") == _hash_bucket(value, num_buckets))


def _hash_bucket(value: Column, num_buckets: Column) -> Column:
    return concat_ws(
        "-of-", pmod(F.hash(value.cast("bigint")), num_buckets), num_buckets
    )


@dataclass(frozen=True)
class MonthlyLayout:
    """Partition by the calendar month of a timestamp, encoded as ``year * 100 + month``."""

    column: str
    then: str

    def key(self) -> Column:
        return year(self.column) * 100 + month(self.column)

    def __call__(self, df: DataFrame) -> DataFrame:
        return _range_partition_and_sort(
            df.withColumn("lookup_month", self.key()), "lookup_month", self.then
        )

    def folder_of(self, df: DataFrame, value: Column) -> DataFrame:
        is_partitioned = "lookup_month" in df.columns
        return (
            df.filter(col("lookup_month").eqNullSafe(value)) if is_partitioned else df
        )


LOOKUP_LAYOUTS = {
    "stock_levels": HashBucketLayout("product_id", then="storage_id"),
    "shift_assignments": HashBucketLayout("employee_id", then="shift_id"),
    "shifts": MonthlyLayout("begin_ts", then="shift_id"),
}
KEY_SORTED_LAYOUTS = {
    **{table.name: sorted_by(*table.key) for table in STORED_TABLES},
    "stock_levels": sorted_by("product_id", "storage_id"),
}
