"""Product totals maintained incrementally from the stock change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from shelfshift.operators.joins import all_not_null, union_all
from shelfshift.plans.inventory.levels import (
    STOCK_KEY,
    merge_stock_changes,
    filter_known_stock_keys,
    filter_valid_changes,
)
from shelfshift.session import checkpoint
from shelfshift.sources.tables import open_database
from shelfshift.streaming.runner import KeyedState, KeyedTable, follow, read_stream


def _signed_contributions(levels: DataFrame, sign: int) -> DataFrame:
    return levels.filter(all_not_null("quantity")).select(
        "product_id",
        (sign * col("quantity")).alias("total"),
        lit(sign).alias("warehouse_count"),
    )


def _sum_contributions(*contributions: DataFrame) -> DataFrame:
    count = zeroifnull(F.sum("warehouse_count"))
    total = when(count > 0, F.sum("total"))
    return (
        union_all(contributions)
        .groupBy("product_id")
        .agg(total.alias("total"), count.alias("warehouse_count"))
    )


def stream_product_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``product_totals``, the total quantity and warehouse count for each product.

    The ``levels`` table stores the latest change for every known (warehouse, product) key,
    including deletes, so stale or duplicate changes have no effect. Each batch upserts only its own
    keys and applies the deltas to the product totals. The total is null for a product that no
    warehouse stocks.
    """
    levels = KeyedTable("levels", STOCK_KEY, col("storage_id"))
    totals = KeyedTable("product_totals", ["product_id"], col("product_id"))
    db = open_database(spark, data_dir)
    state = KeyedState(spark, output_dir, levels, totals)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changes = filter_known_stock_keys(filter_valid_changes(batch), db)
        if state.output.versions:
            old_levels = checkpoint(state.current(levels, among=changes))
            new_levels = checkpoint(merge_stock_changes(old_levels, changes))
            base_contributions = [
                state.current(totals, among=new_levels),
                _signed_contributions(old_levels, -1),
            ]
        else:
            new_levels = checkpoint(
                merge_stock_changes(
                    filter_known_stock_keys(db.stock_levels, db), changes
                )
            )
            base_contributions = [db.products.select("product_id")]
        new_totals = _sum_contributions(
            _signed_contributions(new_levels, 1), *base_contributions
        )
        state.revise({levels: new_levels, totals: new_totals}, batch_id)

    follow(
        read_stream(spark, data_dir, "stock_changes", files_per_batch),
        state.output,
        process_batch,
    )
    return state.current(totals)
