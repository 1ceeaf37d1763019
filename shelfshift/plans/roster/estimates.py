"""Approximate workforce statistics using mergeable sketches that do not grow with headcount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    sequence,
    struct,
)

from shelfshift.operators.joins import all_not_null, lookup_join
from shelfshift.operators.ordered import running_max, add_running_aggregates
from shelfshift.plans.roster.duty import build_bookings, select_valid_spans
from shelfshift.sources.tables import Source, open_database

# 2^14 registers give a standard error of 0.8%.
_HYPERLOGLOG_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approx_active_staff(
    spark: SparkSession, source: Source, days: int = 28
) -> DataFrame:
    """Estimate the distinct employees active in the trailing ``days`` for each shift start date.

    Shifts of any length are included. One HyperLogLog sketch is built per day, and only the
    sketches are replicated across the rolling windows.
    """
    db = open_database(spark, source)
    start_dates = db.shifts.select(
        "shift_id", col("begin_ts").cast("date").alias("day")
    )
    sketches = (
        lookup_join(db.shift_assignments, start_dates, "shift_id", "inner")
        .filter(all_not_null("employee_id", "day"))
        .groupBy("day")
        .agg(hll_sketch_agg("employee_id", _HYPERLOGLOG_BITS).alias("sketch"))
    )
    window_ends = sequence("day", date_add("day", days - 1))
    return (
        sketches.withColumn("work_date", explode(window_ends))
        .groupBy("work_date")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_staff"),
            F.max("day").alias("last_work_day"),
        )
        .filter("work_date = last_work_day")
        .drop("last_work_day")
    )


def approx_rest_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of rest between consecutive shifts by position.

    Rest is in minutes and negative for overlapping shifts. Shifts of invalid length are excluded.
    """
    db = open_database(spark, source)
    positions = db.employees.select("employee_id", "position_id").filter(
        all_not_null("position_id")
    )
    bookings = build_bookings(db.shift_assignments, select_valid_spans(db.shifts))
    with_previous = add_running_aggregates(
        lookup_join(bookings, positions, "employee_id", "inner"),
        ["employee_id"],
        ["begin", "shift_id"],
        before={"previous": running_max(struct("begin", "shift_id", "end"))},
    )
    rest_minutes = col("begin") - col("previous.end")
    return (
        with_previous.filter(all_not_null("previous"))
        .groupBy("position_id")
        .agg(
            count("*").alias("rest_count"),
            percentile_approx(rest_minutes, [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "q"
            ),
        )
        .selectExpr(
            "position_id", "rest_count", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )
