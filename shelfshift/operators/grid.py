"""Dense grid (cross product) reports, such as every product in every warehouse."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)

from shelfshift.operators.joins import BROADCAST_BYTES, lookup_join, size_in_bytes
from shelfshift.session import get_task_count

COLUMNS_PER_PAGE = 128


def dense_grid(
    rows: DataFrame,
    row_id: str,
    columns: DataFrame,
    column_id: str,
    cells: DataFrame | None = None,
    columns_per_page: int = COLUMNS_PER_PAGE,
) -> DataFrame:
    """Return the cross product of the grid rows and grid columns, with the attributes of both.

    ``cells`` optionally supplies at most one ``value`` per (row id, column id) pair. Pairs missing
    from ``cells`` get a null ``value``.

    The grid is far larger than its inputs, so it is never shuffled. The grid columns are counted
    and hashed into pages of bounded size. All joins run at (row, page) granularity, and the pages
    are exploded last. The pages are broadcast only if their measured size is within the broadcast
    threshold; otherwise there are enough of them to distribute a shuffle join evenly.
    """
    column_struct = struct(*columns.columns)
    column_count, size_bytes = columns.agg(count("*"), size_in_bytes(columns)).first()
    page_count = max(1, math.ceil(column_count / columns_per_page))
    page = pmod(xxhash64(column_id), lit(page_count)).alias("_page")
    pages = columns.groupBy(page).agg(collect_list(column_struct).alias("_columns"))
    pages = pages.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "merge")
    page_numbers = sequence(lit(0), lit(page_count - 1).cast("bigint"))
    row_pages = rows.withColumn("_page", explode(page_numbers)).repartition(
        get_task_count(rows.sparkSession), row_id, "_page"
    )
    if cells is None:
        return lookup_join(row_pages, pages, "_page", "inner").select(
            *rows.columns, inline("_columns")
        )

    page_values = (
        lookup_join(cells, columns, column_id, "semi")
        .groupBy(row_id, page)
        .agg(
            map_from_entries(collect_list(struct(column_id, "value"))).alias("_values")
        )
    )
    row_pages = lookup_join(
        row_pages.join(page_values, [row_id, "_page"], "left"), pages, "_page", "inner"
    )
    exploded = row_pages.select(*rows.columns, "_values", inline("_columns"))
    return exploded.withColumn("value", try_element_at("_values", column_id)).drop(
        "_values"
    )
