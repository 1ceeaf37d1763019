"""Stock levels per (warehouse, product) key, derived from the stock table and its change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfshift.model import QUANTITY_RANGE
from shelfshift.operators.joins import all_not_null, lookup_join, union_all
from shelfshift.sources.tables import Database

STOCK_KEY = ["storage_id", "product_id"]
CHANGE_ORDER = ["changed_at", "change_id"]


def aggregate_stock_levels(stock_levels: DataFrame) -> DataFrame:
    """Sum ``quantity`` per stock key, defaulting to 0 if all values are null."""
    quantity = coalesce(F.sum("quantity"), lit(0)).alias("quantity")
    return (
        stock_levels.filter(all_not_null(*STOCK_KEY)).groupBy(*STOCK_KEY).agg(quantity)
    )


def to_stock_rows(levels: DataFrame) -> DataFrame:
    """Convert levels to stock table rows, splitting quantities that overflow an int across rows."""
    max_int = 2**31 - 1
    full_chunks_sql = f"array_repeat(int(sign(quantity)) * {max_int}, int((abs(quantity) - 1) DIV {max_int}))"
    all_chunks_sql = f"array_append(full, int(quantity - bigint(sign(quantity)) * size(full) * {max_int}))"
    chunked = levels.withColumn("full", expr(full_chunks_sql))
    return chunked.select(*STOCK_KEY, explode(expr(all_chunks_sql)).alias("quantity"))


def filter_known_stock_keys(df: DataFrame, db: Database) -> DataFrame:
    """Keep rows whose warehouse and product both exist."""
    return lookup_join(
        lookup_join(df, db.warehouses, "storage_id", "semi"),
        db.products,
        "product_id",
        "semi",
    )


def sets_quantity() -> Column:
    return col("action").isin("insert", "update")


def quantity_in_range() -> Column:
    return col("quantity").between(*QUANTITY_RANGE)


def filter_valid_changes(stock_changes: DataFrame) -> DataFrame:
    """Keep inserts and updates with a valid ``quantity``, and deletes, which get a null quantity.

    Duplicates are kept, because jobs that only need the latest change can skip deduplication.
    """
    is_valid = (col("action") == "delete") | (sets_quantity() & quantity_in_range())
    return stock_changes.filter(all_not_null(*STOCK_KEY) & is_valid).select(
        *STOCK_KEY,
        *CHANGE_ORDER,
        when(sets_quantity(), col("quantity")).alias("quantity"),
    )


def latest_change() -> Column:
    """Return an aggregate selecting the latest of the valid changes. Null timestamps sort first."""
    return F.max(struct(*CHANGE_ORDER, "quantity"))


def merge_stock_changes(levels: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge valid ``changes`` into ``levels`` using last-write-wins, returning one row per key.

    ``levels`` is either a previous merge result or stock rows, which are summed for keys with no
    changes. Each row keeps the id and timestamp of its latest change, and deleted keys remain as
    tombstones with a null quantity. A late or duplicate change therefore cannot overwrite a newer
    one or restore a deleted key.
    """
    is_unchanged = col("last.change_id").isNull()
    quantity = when(is_unchanged, zeroifnull("opening")).otherwise(col("last.quantity"))
    return (
        union_all([levels.filter(all_not_null(*STOCK_KEY)), changes])
        .groupBy(*STOCK_KEY)
        .agg(F.sum("quantity").alias("opening"), latest_change().alias("last"))
        .select(
            *STOCK_KEY, quantity.alias("quantity"), "last.change_id", "last.changed_at"
        )
    )
