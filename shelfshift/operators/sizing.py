"""Repartitioning based on row count.

Adaptive query execution sizes partitions by compressed bytes. Narrow rows of ids compress to a
tenth of their size in a sort or hash table, so a partition of the advisory size can need gigabytes
of memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, targeting ``ROWS_PER_TASK`` rows per partition.

    ``row_count`` may be an estimate. A later aggregation or window over these keys, or a superset,
    needs no further shuffle. Input that fits in one task is returned unchanged.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(row_count / ROWS_PER_TASK / cores), *keys)
