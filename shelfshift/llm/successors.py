"""Pair each document with its successor without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    lead,
    lit,
    percentile_approx,
    struct,
    when,
)

from shelfshift.session import get_task_count

_RANGES_PER_TASK = 8
_MAX_RANGES = 1 << 20
_MIN_ID = -(1 << 63)


def _count_below(key: Column, bounds: list[int]) -> Column:
    """Count the values in ascending ``bounds`` that are less than ``key``, using binary search."""
    bounds_array = from_json(lit(str(bounds)), "array<long>")
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(bounds_array, acc + step - 1) < key, acc + step).otherwise(acc)

    return aggregate(steps, lit(0), advance)


def with_next_row(docs: DataFrame) -> DataFrame:
    """Pair each ``row`` of ``docs`` with the ``next`` in descending id order, wrapping around.

    Null ids sort last, ties are broken by the other columns, and empty input returns no rows. Ids
    are range-partitioned by quantile. Each range's highest document is replicated to the range
    above as the successor of that range's lowest document, so only one shuffle is needed.
    """
    key = coalesce(col("doc_id").cast("long"), lit(_MIN_ID))
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))
    num_ranges = min(_RANGES_PER_TASK * get_task_count(docs.sparkSession), _MAX_RANGES)
    probs = from_json(
        lit(str([n / num_ranges for n in range(1, num_ranges)])), "array<double>"
    )
    quantiles, max_key = keyed_docs.agg(
        percentile_approx("key", probs, 4 * num_ranges), F.max("key")
    ).first()
    upper_bounds = sorted({*(quantiles or []), max_key or 0})

    range_id = col("stretch")
    is_range_max = col("key") == get(
        from_json(lit(str(upper_bounds)), "array<long>"), range_id
    )
    range_offset = explode(when(is_range_max, lit([0, 1])).otherwise(lit([0])))
    window_spec = Window.partitionBy("stretch").orderBy(
        "visiting", desc("row.doc_id"), "row"
    )
    return (
        keyed_docs.withColumn("stretch", _count_below(col("key"), upper_bounds))
        .withColumn("visiting", range_offset)
        .withColumn("stretch", (range_id + col("visiting")) % len(upper_bounds))
        .withColumn("next", lead("row").over(window_spec))
        .filter("visiting = 0")
        .select("row", "next")
    )
