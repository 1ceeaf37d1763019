"""Consecutive global row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfshift.session import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add the column ``name`` with consecutive row numbers from ``start``, sorted by ``order``.

    Rows are range-partitioned, then sorted and numbered within each partition. The per-partition
    row counts determine each partition's offset. If ``order`` has no ties, the numbering is
    independent of the partition boundaries.
    """
    indexed = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_place": monotonically_increasing_id().bitwiseAND(
                    _PARTITION_OFFSET_MASK
                ),
            }
        )
    )
    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return indexed.withColumn(name, offset + col("_place")).drop("_range", "_place")
