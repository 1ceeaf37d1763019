"""Publish the three large tables for lookups by key; see :mod:`shelfshift.sources.layouts`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfshift.operators.joins import union_all
from shelfshift.sources.layouts import LOOKUP_LAYOUTS
from shelfshift.sources.outputs import Output, open_published
from shelfshift.sources.tables import Source, open_database


def publish_lookup_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish stock keyed by product, assignments by employee and shifts by start month.

    All rows are written unchanged. The layout lets :func:`look_up` and the reports that filter by
    product or employee skip nearly all of the data. Returns statistics read back from the output:
    the row count and min and max secondary id per table and ``lookup_key``, including null keys.
    """
    db = open_database(spark, source)
    output = Output(spark, output_dir, LOOKUP_LAYOUTS)
    output.publish({name: db[name] for name in LOOKUP_LAYOUTS})
    published_keys = union_all(
        output.read(name).select(
            lit(name).alias("table_name"),
            layout.key().cast("bigint").alias("lookup_key"),
            col(layout.then).alias("id"),
        )
        for name, layout in LOOKUP_LAYOUTS.items()
    )
    return published_keys.groupBy("table_name", "lookup_key").agg(
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def look_up(
    spark: SparkSession, folder: Source, table: str, key: int | None = None
) -> DataFrame:
    """Return the stock of one product, the assignments of one employee, or the shifts of one month.

    ``folder`` may be a job's output folder. Months use the ``yyyyMM`` format, such as 202401. If
    ``key`` is omitted, the rows with a null key are returned.
    """
    if table not in LOOKUP_LAYOUTS:
        raise ValueError(f"table must be one of {', '.join(LOOKUP_LAYOUTS)}")
    return open_published(spark, folder).look_up(table, key)
