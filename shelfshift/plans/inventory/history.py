"""Stock history, rebuilt from a change feed with late, duplicate and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shelfshift.functions.clock import month_start, month_sequence
from shelfshift.operators.joins import all_not_null, lookup_join, union_all
from shelfshift.operators.ordered import running_max, find_runs, add_running_aggregates
from shelfshift.operators.sizing import spread
from shelfshift.plans.inventory.levels import (
    CHANGE_ORDER,
    STOCK_KEY,
    latest_change,
    aggregate_stock_levels,
    filter_valid_changes,
)
from shelfshift.session import checkpoint
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import Source, open_database


def build_quantity_periods(changes: DataFrame) -> DataFrame:
    """Build periods of constant quantity per stock key from deduplicated, valid changes."""
    periods = find_runs(changes, STOCK_KEY, CHANGE_ORDER, col("quantity")).filter(
        all_not_null("value")
    )
    return periods.select(
        "first.change_id",
        *STOCK_KEY,
        col("value").alias("quantity"),
        col("first.changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
    )


def stock_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain an SCD Type 2 table of quantities per stock key.

    A no-op change opens no period, a delete closes one, and the current period has a null
    ``valid_to``. Each run publishes ``stock_history`` and the newly processed ``changes``. Later
    runs into the same directory rebuild only the keys with new changes. They replay each such key's
    full history, since a late-arriving change can turn a former no-op into a real change.
    """
    output = Output(spark, output_dir)
    changes = filter_valid_changes(
        open_database(spark, source).stock_changes
    ).distinct()
    if output.versions:
        processed_changes = output.read_all("changes")
        changes = checkpoint(changes.join(processed_changes, "change_id", "anti"))
        affected_keys = changes.select(*STOCK_KEY).distinct()
        rebuilt = build_quantity_periods(
            union_all(
                [
                    changes,
                    lookup_join(processed_changes, affected_keys, STOCK_KEY, "semi"),
                ]
            )
        )
        history = union_all(
            [
                rebuilt,
                lookup_join(
                    output.read("stock_history"), affected_keys, STOCK_KEY, "anti"
                ),
            ]
        )
    else:
        history = build_quantity_periods(changes)
    output.append({"changes": changes}, whole={"stock_history": history})
    return output.read("stock_history")


def stock_out_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock-out periods for each warehouse and product, and how each one ended.

    A stock-out is a run of consecutive changes with quantity 0. ``ended_by`` is ``restocked`` for a
    new quantity, ``delisted`` for a delete, or ``open`` if the stock-out is ongoing.
    """
    changes = filter_valid_changes(open_database(spark, source).stock_changes)
    stock_out_keys = changes.filter("quantity = 0").select(*STOCK_KEY).distinct()
    changes = lookup_join(changes, stock_out_keys, STOCK_KEY, "semi").distinct()
    stock_outs = find_runs(
        changes, STOCK_KEY, CHANGE_ORDER, col("quantity").eqNullSafe(0)
    ).filter("value")
    ended_by = (
        when(col("next").isNull(), "open")
        .when(col("next.quantity").isNull(), "delisted")
        .otherwise("restocked")
    )
    return stock_outs.select(
        "first.change_id",
        *STOCK_KEY,
        col("first.changed_at").alias("out_from"),
        col("next.changed_at").alias("out_until"),
        col("length").alias("report_count"),
        ended_by.alias("ended_by"),
    )


def stock_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Build a monthly ledger per stock key, where ``closing = opening + received - issued``.

    Increases count as received, and decreases, including deletes, as issued. Every key with a stock
    row or a valid change gets one row for each month in the feed's date range.
    """
    db = open_database(spark, source)
    # Opening stock has a null timestamp, so it sorts first. Duplicate changes have a delta of 0.
    levels = union_all(
        [
            aggregate_stock_levels(db.stock_levels),
            filter_valid_changes(db.stock_changes),
        ]
    )
    previous_level_agg = {"previous": running_max(struct(*CHANGE_ORDER, "quantity"))}
    history = add_running_aggregates(
        levels.fillna(0, ["quantity"]),
        STOCK_KEY,
        CHANGE_ORDER,
        before=previous_level_agg,
        slice_column="slice",
    )
    partial_sums = (
        history.withColumn("step", col("quantity") - zeroifnull("previous.quantity"))
        .groupBy(*STOCK_KEY, "slice", month_start("changed_at").alias("month_start"))
        .agg(
            expr("sum(greatest(step, 0)) AS received"),
            expr("sum(greatest(-step, 0)) AS issued"),
            expr("bool_or(previous IS NULL) AS is_first"),
        )
    )
    months = month_sequence(F.min("changed_at"), F.max("changed_at"))
    change_count, month_count = db.stock_changes.agg(
        count("*"), array_size(months)
    ).first()
    row_count = change_count + db.stock_levels.count() * (1 + (month_count or 0))
    # Fill gaps by emitting a zero entry for every month from each key's first row.
    entries = array(struct("month_start", "received", "issued"))
    zero_entries = expr(
        "transform(months, m -> struct(m month_start, 0L received, 0L issued))"
    )
    cumulative_window = Window.partitionBy(*STOCK_KEY).orderBy("month_start")
    return (
        spread(partial_sums, row_count, *STOCK_KEY)
        .withColumn(
            "months", when(col("is_first"), db.stock_changes.agg(months).scalar())
        )
        .select(*STOCK_KEY, inline(coalesce(concat(entries, zero_entries), entries)))
        .groupBy(*STOCK_KEY, "month_start")
        .agg(F.sum("received").alias("received"), F.sum("issued").alias("issued"))
        .withColumn(
            "closing", F.sum(col("received") - col("issued")).over(cumulative_window)
        )
        .filter(all_not_null("month_start"))
        .withColumn("opening", expr("closing - received + issued"))
        .select(*STOCK_KEY, "month_start", "opening", "received", "issued", "closing")
    )


def daily_product_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's end-of-day total across warehouses for every day in the feed's range.

    Daily closing levels are converted to deltas per stock key. The deltas are summed per product
    before days without changes are forward-filled, so stock keys are never exploded over the date
    range, and both windows process at most one row per day in each partition.
    """
    db = open_database(spark, source)
    day = col("changed_at").cast("date")
    opening = db.stock_levels.filter(all_not_null(*STOCK_KEY)).withColumnRenamed(
        "quantity", "opening"
    )
    # Opening stock has a null day, so it sorts before all changes.
    closing_levels = (
        union_all([filter_valid_changes(db.stock_changes), opening])
        .groupBy(*STOCK_KEY, day.alias("day"))
        .agg(
            coalesce(F.sum("opening"), latest_change()["quantity"], lit(0)).alias(
                "level"
            )
        )
    )
    previous_level = lag("level", default=0).over(
        Window.partitionBy(*STOCK_KEY).orderBy("day")
    )
    deltas = closing_levels.select(
        "product_id", "day", (col("level") - previous_level).alias("step")
    )
    daily_deltas = (
        union_all([deltas, db.products.select("product_id", lit(0).alias("step"))])
        .groupBy("product_id", "day")
        .agg(F.sum("step").alias("step"))
        .join(db.products, "product_id", "semi")
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    date_bounds = db.stock_changes.agg(array(F.min(day), F.max(day))).scalar()
    periods = daily_deltas.select(
        "product_id",
        coalesce("day", date_bounds[0]).alias("first_day"),
        coalesce(lead("day").over(product_window) - 1, date_bounds[1]).alias(
            "last_day"
        ),
        F.sum("step").over(product_window).alias("total"),
    )
    return periods.filter("first_day <= last_day").select(
        "product_id",
        explode(sequence("first_day", "last_day")).alias("stock_date"),
        "total",
    )
