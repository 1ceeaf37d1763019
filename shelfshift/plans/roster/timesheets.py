"""Reports on time worked, labour cost and warehouse coverage.

Only shifts with a valid length are included, unless a job states otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shelfshift.functions.clock import (
    MINUTES_PER_DAY,
    month_start,
    to_period_index,
    from_minute_index,
)
from shelfshift.operators.joins import all_not_null, lookup_join
from shelfshift.operators.ordered import running_max, add_running_aggregates
from shelfshift.plans.roster.duty import (
    build_bookings,
    has_valid_length,
    shift_minutes,
    get_known_employee_assignments,
    select_valid_spans,
)
from shelfshift.sources.tables import Database, Source, open_database


def _split_shifts_by_day(db: Database) -> DataFrame:
    """Split employees' shifts at midnight into half-open ``[begin, end)`` segments per ``day``.

    Identical segments are grouped into one row: ``shifts`` counts them, and ``started`` counts
    those whose shift began that day. ``[fresh_begin, end)`` is the part not covered by the
    employee's earlier segments, so summing these parts counts each minute on duty exactly once.
    """
    days = sequence(
        to_period_index("begin", MINUTES_PER_DAY),
        to_period_index(col("end") - 1, MINUTES_PER_DAY),
    )
    day_begin = col("day") * MINUTES_PER_DAY
    segments = (
        build_bookings(
            get_known_employee_assignments(db), select_valid_spans(db.shifts)
        )
        .withColumn("day", explode(days))
        .groupBy(
            "employee_id",
            "day",
            greatest("begin", day_begin).alias("begin"),
            least("end", day_begin + MINUTES_PER_DAY).alias("end"),
        )
        .agg(
            count("*").alias("shifts"),
            count_if(col("begin") >= day_begin).alias("started"),
        )
    )
    window = Window.partitionBy("employee_id", "day").orderBy("begin", "end")
    covered_until = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return segments.withColumn(
        "fresh_begin", least(greatest("begin", covered_until), "end")
    )


def employee_monthly_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly timesheets: shift count, booked minutes and non-overlapping worked minutes.

    A shift that crosses a month boundary is split there and counted in both months.
    """
    work_date = from_minute_index("begin").cast("date")
    new_shift_count = when(dayofmonth(work_date) == 1, col("shifts")).otherwise(
        col("started")
    )
    return (
        _split_shifts_by_day(open_database(spark, source))
        .groupBy("employee_id", month_start(work_date).alias("month_start"))
        .agg(
            F.sum(new_shift_count).alias("shift_count"),
            F.sum(expr("shifts * (end - begin)")).alias("booked_minutes"),
            F.sum(expr("end - fresh_begin")).alias("worked_minutes"),
        )
    )


def peak_staff_on_duty(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's peak concurrent headcount across all warehouses and when it first occurs.

    Headcount deltas are pre-aggregated per minute, so a day's running sum covers at most 1,441
    rows regardless of workforce size.
    """
    segments = _split_shifts_by_day(open_database(spark, source)).filter(
        "fresh_begin < end"
    )
    deltas = array(
        struct(col("fresh_begin").alias("at"), lit(1).alias("step")),
        struct(col("end").alias("at"), lit(-1).alias("step")),
    )
    net_deltas = (
        segments.select("day", inline(deltas))
        .groupBy("day", "at")
        .agg(F.sum("step").alias("step"))
    )
    headcount = F.sum("step").over(Window.partitionBy("day").orderBy("at"))
    peaks = (
        net_deltas.withColumn("staff", headcount)
        .groupBy("day")
        .agg(
            F.max("staff").alias("peak_staff"),
            from_minute_index(min_by("at", struct(-col("staff"), "at"))).alias(
                "peak_at"
            ),
        )
    )
    return peaks.select(
        col("peak_at").cast("date").alias("duty_date"), "peak_staff", "peak_at"
    )


def coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the gaps between each warehouse's staffed shifts when nobody is on duty."""
    db = open_database(spark, source)
    staffed_shifts = (
        select_valid_spans(db.shifts, "storage_id")
        .filter(all_not_null("storage_id"))
        .join(
            get_known_employee_assignments(db).select("shift_id").distinct(),
            "shift_id",
            "semi",
        )
    )
    with_coverage = add_running_aggregates(
        staffed_shifts,
        ["storage_id"],
        ["begin", "shift_id"],
        before={"covered_until": running_max("end")},
    )
    return with_coverage.filter("begin > covered_until").select(
        "storage_id",
        from_minute_index("covered_until").alias("gap_begin"),
        from_minute_index("begin").alias("gap_end"),
        expr("begin - covered_until").alias("gap_minutes"),
    )


def warehouse_labour_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate monthly salaries to warehouses in proportion to the minutes worked in each.

    A shift is attributed to the month in which it begins. Missing salaries are treated as zero.
    """
    db = open_database(spark, source)
    valid_shifts = db.shifts.filter(has_valid_length())
    shifts = lookup_join(valid_shifts, db.warehouses, "storage_id", "semi").select(
        "shift_id",
        "storage_id",
        month_start("begin_ts").alias("month_start"),
        shift_minutes().alias("minutes"),
    )
    payroll_keys = ["employee_id", "month_start"]
    warehouse_minutes = (
        build_bookings(db.shift_assignments, shifts)
        .groupBy(*payroll_keys, "storage_id")
        .agg(F.sum("minutes").alias("minutes"))
    )
    salaries = lookup_join(db.employees, db.job_positions, "position_id").select(
        "employee_id", "salary"
    )
    payroll = (
        warehouse_minutes.groupBy(*payroll_keys)
        .agg(F.sum("minutes").alias("all_minutes"))
        .join(salaries, "employee_id")
    )
    prorated_salary = (
        zeroifnull("salary").cast("double") * col("minutes") / col("all_minutes")
    )
    return (
        lookup_join(warehouse_minutes, payroll, payroll_keys, "inner")
        .groupBy("storage_id", "month_start")
        .agg(
            count("*").alias("employee_count"),
            F.sum("minutes").alias("staff_minutes"),
            F.sum(prorated_salary).alias("labour_cost"),
        )
    )
