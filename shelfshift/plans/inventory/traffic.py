"""Stock feed traffic by warehouse, shift and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
)

from shelfshift.functions.clock import (
    to_minute_index,
    to_period_index,
    from_minute_index,
)
from shelfshift.model import MIN_SHIFT_MINUTES
from shelfshift.operators.joins import all_not_null, flag_key_exists, union_all
from shelfshift.operators.ordered import running_max, add_running_aggregates
from shelfshift.operators.sizing import spread
from shelfshift.plans.inventory.levels import STOCK_KEY
from shelfshift.plans.roster.duty import select_valid_spans
from shelfshift.session import scratch_table
from shelfshift.sources.tables import Source, open_database

_SKETCH_MERGE_PARTITIONS = 256


def _with_shift_on_duty(changes: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add the ``shift_id`` active at each change, preferring the latest start, then the highest id.

    Each minute has two ticks: the exact minute boundary, when a shift ending then is still active,
    and the remainder. Time is bucketed into cells no longer than the shortest shift. A shift that
    starts in a cell lasts to the cell's end and takes precedence over earlier shifts, while one
    that started earlier is active from the cell's start. A forward running max finds the former
    and a backward one the latter, which avoids a range join.
    """
    first_cell, last_cell = (
        to_period_index(bound, MIN_SHIFT_MINUTES) for bound in ("begin", "end")
    )
    is_first_cell = col("cell") == first_cell
    priority = struct("begin", "shift_id")
    shift_events = (
        select_valid_spans(shifts.filter(all_not_null("storage_id")), "storage_id")
        .withColumn("cell", explode(sequence(first_cell, last_cell)))
        .select(
            "storage_id",
            "cell",
            (2 * when(is_first_cell, col("begin")).otherwise(col("end"))).alias("tick"),
            when(is_first_cell, -1).otherwise(1).alias("side"),
            when(is_first_cell, priority).alias("beginning"),
            when(~is_first_cell, priority).alias("ending"),
        )
    )
    cell = to_period_index("tick", 2 * MIN_SHIFT_MINUTES)
    timeline = add_running_aggregates(
        union_all([changes.withColumns({"cell": cell, "side": lit(0)}), shift_events]),
        ["storage_id", "cell"],
        ["tick", "side"],
        before={"begun": running_max("beginning")},
        after={"lasting": running_max("ending")},
    )
    active_shift_id = coalesce("begun.shift_id", "lasting.shift_id").alias("shift_id")
    return timeline.filter("side = 0").select(*changes.columns, active_shift_id)


def stock_changes_by_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Count stock changes per warehouse and active shift, to identify unattended changes.

    Changes outside any shift of a valid length are counted under a null ``shift_id``. Where shifts
    overlap, a change is attributed to the one that started last.
    """
    db = open_database(spark, source)
    minute = to_minute_index("changed_at")
    tick = 2 * minute + (col("changed_at") > from_minute_index(minute)).cast("int")
    changes = db.stock_changes.filter(all_not_null("storage_id"))
    changes = changes.select("change_id", *STOCK_KEY, tick.alias("tick"))
    row_count = db.stock_changes.count()
    changes = scratch_table(spread(changes, row_count, *changes.columns).distinct())
    counts = (
        spread(
            _with_shift_on_duty(changes, db.shifts), row_count, *STOCK_KEY, "shift_id"
        )
        .groupBy(*STOCK_KEY, "shift_id")
        .count()
        .groupBy("storage_id", "shift_id")
        .agg(
            F.sum("count").alias("change_count"),
            count("product_id").alias("product_count"),
        )
    )
    staffed_ids = (
        db.shift_assignments.filter(all_not_null("employee_id"))
        .select("shift_id")
        .distinct()
    )
    return flag_key_exists(counts, staffed_ids, "shift_id", "staffed")


def approx_busiest_stock(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Estimate which (warehouse, product) pairs make up at least ``share`` of the stock feed rows.

    Redelivered rows are counted too. Frequent-item sketches are built in one pass, so no input rows
    are shuffled. Their error is below ``share / 4``, so a threshold of ``0.75 * share`` returns
    every pair that reaches ``share`` and none below ``share / 2``.
    """
    top_k = round(2 / share)
    max_tracked = round(16 / share)
    changes = open_database(spark, source).stock_changes.filter(
        all_not_null(*STOCK_KEY)
    )
    sketches = (
        changes.select(
            concat_ws(" ", *STOCK_KEY).alias("pair"),
            (spark_partition_id() % _SKETCH_MERGE_PARTITIONS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {max_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged_sketch = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    counts = merged_sketch.selectExpr(
        "rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    ids = split("item", " ").cast("array<bigint>")
    return counts.filter(col("count") >= 0.75 * share * col("rows")).select(
        ids[0].alias("storage_id"),
        ids[1].alias("product_id"),
        col("count").alias("change_count"),
    )
