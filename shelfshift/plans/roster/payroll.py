"""Monthly payroll, prorated daily by each employee's effective position and salary."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    day,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    max_by,
    sort_array,
    struct,
    trunc,
)

from shelfshift.functions.clock import day_literal, month_sequence
from shelfshift.functions.literals import is_listed, literal_text, parse_as
from shelfshift.model import JOB_POSITIONS, SALARY_RANGE
from shelfshift.operators.joins import lookup_join, union_all
from shelfshift.sources.tables import Database, Source, open_database

FIRST_MONTH = date(2023, 11, 1)
LAST_MONTH = date(2024, 1, 1)


def _build_effective_periods(
    stored: DataFrame,
    changes: DataFrame,
    key_col: str,
    value_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Build contiguous ``first_day`` to ``last_day`` periods of ``value_col`` for each stored key.

    The latest change on a day applies to the whole day. Changes are deduplicated before the window
    function, so it sees at most one row per key and day.
    """
    effective_date = greatest(
        col("changed_at").cast("date"), day_literal(start_date)
    ).alias("first_day")
    # Stored rows have a null timestamp, so any change takes precedence.
    latest_value = F.max(struct("changed_at", "change_id", value_col))[value_col].alias(
        value_col
    )
    matched_changes = lookup_join(
        changes.select(key_col, value_col, "changed_at", "change_id"),
        stored,
        key_col,
        "semi",
    )
    next_start = lead("first_day").over(
        Window.partitionBy(key_col).orderBy("first_day")
    )
    return (
        union_all([stored.select(key_col, value_col), matched_changes])
        .groupBy(key_col, effective_date)
        .agg(latest_value)
        .filter(col("first_day") <= day_literal(end_date))
        .withColumn("last_day", coalesce(next_start - 1, day_literal(end_date)))
    )


def _get_daily_salaries(db: Database, start_date: date, end_date: date) -> DataFrame:
    """Return an array of each day's effective monthly salary, in cents, per position and month."""
    (salary_field,) = (
        field for field in JOB_POSITIONS.fields if field.name == "salary"
    )
    salary_text = literal_text("salary")
    changes = (
        db.master_changes.filter("table_name = 'job_positions' AND action = 'update'")
        .withColumn("salary", parse_as(salary_field, salary_text))
        .filter(
            is_listed("salary")
            & (salary_text.isNull() | col("salary").between(*SALARY_RANGE))
        )
    )
    return (
        _build_effective_periods(
            db.job_positions, changes, "position_id", "salary", start_date, end_date
        )
        .selectExpr(
            "position_id",
            "explode(sequence(first_day, last_day)) AS day",
            "bigint(coalesce(salary, 0) * 100) AS cents",
        )
        .groupBy("position_id", trunc("day", "month").alias("month_start"))
        .agg(sort_array(collect_list(struct("day", "cents")))["cents"].alias("cents"))
    )


def monthly_payroll(
    spark: SparkSession,
    source: Source,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute monthly pay per employee, applying transfers and salary changes from the master feed.

    Pay is prorated daily from the hire date using the position and salary effective on each day;
    an unknown position or salary contributes zero. Each monthly total is rounded once.
    ``position_id`` is the position at month end. Changes are validated individually, and those
    with an unknown position or out-of-range salary are ignored. ``first_month`` and ``last_month``
    accept any date in the month.
    """
    db = open_database(spark, source)
    start_date = first_month.replace(day=1)
    end_date = (last_month.replace(day=1) + timedelta(31)).replace(day=1) - timedelta(1)
    transfers = db.master_changes.filter(
        "table_name = 'employees' AND action = 'update'"
    )
    transfers = lookup_join(transfers, db.job_positions, "position_id", "semi")
    position_periods = _build_effective_periods(
        db.employees, transfers, "employee_id", "position_id", start_date, end_date
    )
    monthly_periods = (
        position_periods.join(
            db.employees.select("employee_id", "hire_date"), "employee_id"
        )
        .filter("hire_date <= last_day")
        .withColumn("first_day", greatest("first_day", "hire_date"))
        .withColumn("month_start", explode(month_sequence("first_day", "last_day")))
        .withColumns(
            {
                "first_day": greatest("first_day", "month_start"),
                "last_day": least("last_day", last_day("month_start")),
            }
        )
        .withColumn("days", datediff("last_day", "first_day") + 1)
    )
    salary_sum_sql = (
        "aggregate(slice(cents, day(first_day), days), 0L, (total, one) -> total + one)"
    )
    monthly_totals = (
        lookup_join(
            monthly_periods,
            _get_daily_salaries(db, start_date, end_date),
            ["position_id", "month_start"],
        )
        .groupBy("employee_id", "month_start")
        .agg(
            max_by("position_id", "last_day").alias("position_id"),
            F.sum("days").cast("int").alias("paid_days"),
            expr(f"coalesce(sum({salary_sum_sql}), 0) AS cents"),
        )
    )
    pay = col("cents").cast("decimal(12,0)") / (100 * day(last_day("month_start")))
    return monthly_totals.withColumn("pay", pay.cast("decimal(9,2)")).drop("cents")
