"""Reports on current stock levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    row_number,
    substring,
    zeroifnull,
)

from shelfshift.functions.text import format_int_within_width
from shelfshift.operators.grid import dense_grid
from shelfshift.operators.joins import lookup_join
from shelfshift.plans.inventory.levels import (
    STOCK_KEY,
    filter_known_stock_keys,
    aggregate_stock_levels,
)
from shelfshift.sources.tables import Database, Source, open_database

LABEL_WIDTH = 5


def stock_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantity of every product in every warehouse, or 0 where it is not stocked."""
    db = open_database(spark, source)
    grid = dense_grid(
        db.warehouses,
        "storage_id",
        db.products.select("product_id", "product_name"),
        "product_id",
        cells=aggregate_stock_levels(db.stock_levels).withColumnRenamed(
            "quantity", "value"
        ),
    )
    quantity = coalesce("value", lit(0)).alias("quantity")
    return grid.select(*STOCK_KEY, "product_name", "storage_address", quantity)


def compute_stock_totals(stock_levels: DataFrame) -> DataFrame:
    """Return the ``total`` quantity per product with a stock row; null if all quantities are null."""
    return stock_levels.groupBy("product_id").agg(F.sum("quantity").alias("total"))


def _filter_by_product(db: Database, product_id: int | None) -> Database:
    if product_id is None:
        return db
    return db.replacing(stock_levels=db.look_up("stock_levels", product_id))


def _join_to_products(
    results: DataFrame, products: DataFrame, product_id: int | None
) -> DataFrame:
    """Left join ``results`` onto all products, or onto ``product_id`` alone even if it is unknown."""
    requested_ids = products.select("product_id")
    if product_id is not None:
        requested_ids = results.sparkSession.sql(
            "SELECT bigint(?) AS product_id", args=[product_id]
        )
        results = results.filter(col("product_id") == product_id)
    return requested_ids.join(results, "product_id", "left")


def product_total(
    spark: SparkSession, source: Source, product_id: int | None = None
) -> DataFrame:
    """Return the total quantity across warehouses for each product, or for one ``product_id``.

    The total is null, not 0, for a product without any recorded quantity.
    """
    db = _filter_by_product(open_database(spark, source), product_id)
    return _join_to_products(
        compute_stock_totals(db.stock_levels), db.products, product_id
    )


def build_stock_labels(db: Database, corrected: bool = False) -> DataFrame:
    """Build a ``label`` of the form ``<name>: <total>`` for every product with a stock row.

    Null parts are left empty. The standard label is limited to five characters: a longer total
    becomes ``*``, and the whole text is then truncated. The corrected label is never truncated.
    """
    total = col("total")
    total_text = (
        total.cast("string")
        if corrected
        else format_int_within_width(total, LABEL_WIDTH)
    )
    full_label = concat_ws("", "product_name", lit(": "), total_text)
    label = full_label if corrected else substring(full_label, 1, LABEL_WIDTH)
    stocked_products = db.products.join(
        compute_stock_totals(db.stock_levels), "product_id"
    )
    return stocked_products.select("product_id", label.alias("label"))


def product_label(
    spark: SparkSession,
    source: Source,
    product_id: int | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Return each product's five-character name and total label; null if it has no stock row."""
    db = _filter_by_product(open_database(spark, source), product_id)
    return _join_to_products(build_stock_labels(db, corrected), db.products, product_id)


def product_label_corrected(
    spark: SparkSession, source: Source, product_id: int | None = None
) -> DataFrame:
    """Return each product's untruncated name and total label; null if it has no stock row."""
    return product_label(spark, source, product_id, corrected=True)


def product_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Count the warehouses where each product is in stock, sold out or not carried."""
    db = open_database(spark, source)
    availability_counts = (
        lookup_join(
            aggregate_stock_levels(db.stock_levels), db.warehouses, "storage_id", "semi"
        )
        .groupBy("product_id")
        .agg(
            count_if(col("quantity") > 0).alias("in_stock"),
            count_if(col("quantity") <= 0).alias("sold_out"),
        )
    )
    warehouse_count = db.warehouses.agg(count("*")).scalar()
    return (
        db.products.select("product_id")
        .join(availability_counts, "product_id", "left")
        .fillna(0, ["in_stock", "sold_out"])
        .withColumn("not_carried", warehouse_count - col("in_stock") - col("sold_out"))
    )


def top_warehouses_per_product(
    spark: SparkSession, source: Source, top: int = 3
) -> DataFrame:
    """Return each product's ``top`` warehouses by quantity, breaking ties by lowest id.

    Spark also applies the rank limit before the shuffle, so each partition shuffles at most
    ``top`` rows per product, regardless of how many warehouses carry it.
    """
    db = open_database(spark, source)
    in_stock = filter_known_stock_keys(
        aggregate_stock_levels(db.stock_levels).filter("quantity > 0"), db
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("quantity"), "storage_id"
    )
    ranked = in_stock.withColumn("rank_no", row_number().over(rank_window))
    top_ranked = lookup_join(
        ranked.filter(col("rank_no") <= top), db.warehouses, "storage_id"
    )
    return top_ranked.select(
        "product_id", "rank_no", "storage_id", "storage_address", "quantity"
    )


def warehouse_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return each warehouse's product count, unit count, and exact total weight and volume.

    Null or non-positive weights and dimensions are excluded from the corresponding total.
    """
    db = open_database(spark, source)
    in_stock = aggregate_stock_levels(db.stock_levels.filter("quantity > 0"))
    product_measures = db.products.selectExpr(
        "product_id",
        "if(weight > 0, weight, NULL) AS weight",
        "if(length > 0 AND height > 0 AND width > 0, length * height * width, NULL) AS volume",
    )
    units = col("quantity").cast("decimal(19,0)")
    warehouse_totals = (
        lookup_join(in_stock, product_measures, "product_id", "inner")
        .groupBy("storage_id")
        .agg(
            count("*").alias("product_count"),
            F.sum("quantity").alias("units"),
            F.sum(units * col("weight")).alias("total_weight"),
            F.sum(units * col("volume")).alias("total_volume"),
        )
    )
    return db.warehouses.join(warehouse_totals, "storage_id", "left").select(
        "storage_id",
        zeroifnull("product_count").alias("product_count"),
        zeroifnull("units").alias("units"),
        zeroifnull("total_weight").cast("decimal(38,2)").alias("total_weight"),
        zeroifnull("total_volume").cast("decimal(38,6)").alias("total_volume"),
    )
