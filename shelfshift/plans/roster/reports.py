"""Roster lookups and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from shelfshift.functions.clock import age_on, to_minute_index, from_minute_index
from shelfshift.model import MIN_AGE
from shelfshift.operators.grid import dense_grid
from shelfshift.operators.joins import all_not_null, is_true, lookup_join, union_all
from shelfshift.operators.numbering import add_row_numbers
from shelfshift.operators.ordered import running_max, add_running_aggregates
from shelfshift.operators.pruning import build_range_filter
from shelfshift.plans.roster.duty import (
    ASSIGNMENT_KEY,
    build_bookings,
    select_spans,
    get_known_employee_assignments,
)
from shelfshift.sources.tables import Database, Source, open_database

# Pages that end within this many rows are fetched with a per-partition top-N.
_SHALLOW_PAGE_ROWS = 100_000


def _filter_by_employee(db: Database, employee_id: int | None) -> Database:
    """Filter the tables to one employee, using their shift ids to prune the shifts scan."""
    if employee_id is None:
        return db
    assignments = db.look_up("shift_assignments", employee_id)
    return db.replacing(
        employees=db.employees.filter(col("employee_id") == employee_id),
        shift_assignments=assignments,
        shifts=db.shifts.filter(build_range_filter(assignments, "shift_id")),
    )


def latest_shift_end(
    spark: SparkSession, source: Source, employee_id: int | None = None
) -> DataFrame:
    """Return the latest shift end time for each employee, including future shifts.

    Employees without shifts are omitted. Pass ``employee_id`` to look up a single employee.
    """
    db = _filter_by_employee(open_database(spark, source), employee_id)
    return (
        lookup_join(db.shift_assignments, db.shifts, "shift_id", "inner")
        .groupBy("employee_id")
        .agg(F.max("end_ts").alias("end_ts"))
        .join(db.employees, "employee_id", "semi")
    )


def employee_shifts(
    spark: SparkSession, source: Source, employee_id: int | None
) -> DataFrame:
    """Cross join one employee's shift times with every employee id.

    This preserves the layout that existing consumers receive. A null id matches no shifts. See
    :func:`employee_shifts_corrected` for each employee's own shifts.
    """
    db = open_database(spark, source)
    employee_db = _filter_by_employee(db, employee_id)
    assignments = employee_db.shift_assignments.filter(
        col("employee_id") == lit(employee_id)
    )
    shifts = build_bookings(assignments, employee_db.shifts).select(
        "shift_id", "begin_ts", "end_ts"
    )
    grid = dense_grid(
        db.employees.select("employee_id"), "employee_id", shifts, "shift_id"
    )
    return grid.drop("shift_id")


def newest_employee_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Run :func:`employee_shifts` for the highest employee id that has a shift."""
    db = open_database(spark, source)
    assignments = lookup_join(
        get_known_employee_assignments(db), db.shifts, "shift_id", "semi"
    )
    return employee_shifts(spark, db, assignments.agg(F.max("employee_id")).first()[0])


def employee_shifts_corrected(
    spark: SparkSession, source: Source, employee_id: int | None = None
) -> DataFrame:
    """Return each employee's own shifts and their times, optionally filtered by ``employee_id``."""
    db = _filter_by_employee(open_database(spark, source), employee_id)
    return build_bookings(get_known_employee_assignments(db), db.shifts).select(
        *ASSIGNMENT_KEY, "begin_ts", "end_ts"
    )


def shift_page(
    spark: SparkSession, source: Source, offset: int = 100, page_size: int = 100
) -> DataFrame:
    """Return one page of shifts, ranked by end time descending, with global row numbers."""
    if offset < 0 or page_size < 0:
        raise ValueError("offset and page_size must not be negative")
    shifts = open_database(spark, source).shifts
    with_sort_keys = shifts.withColumns(
        {"no_end": isnull("end_ts"), "age": -to_minute_index("end_ts")}
    )
    sort_keys = ["no_end", "age", "shift_id"]
    page_end = offset + page_size
    if page_end <= _SHALLOW_PAGE_ROWS:
        row_no = row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
        numbered = (
            with_sort_keys.orderBy(*sort_keys)
            .limit(page_end)
            .withColumn("row_no", row_no)
        )
    else:
        numbered = add_row_numbers(with_sort_keys, sort_keys, "row_no")
    page = numbered.filter(col("row_no").between(offset + 1, page_end))
    return page.select("shift_id", "row_no", "begin_ts", "end_ts", "storage_id")


def shift_crews(spark: SparkSession, source: Source) -> DataFrame:
    """Return every shift with its crew's sorted employee ids, including unstaffed shifts."""
    db = open_database(spark, source)
    positions = db.employees.select("employee_id", "position_id")
    crews = (
        lookup_join(db.shift_assignments, positions, "employee_id", "inner")
        .groupBy("shift_id")
        .agg(
            count_distinct("position_id").alias("position_count"),
            sort_array(collect_set("employee_id")).alias("employee_ids"),
        )
    )
    return db.shifts.join(crews, "shift_id", "left").select(
        "shift_id",
        "storage_id",
        "begin_ts",
        zeroifnull(array_size("employee_ids")).cast("bigint").alias("crew_size"),
        zeroifnull("position_count").alias("position_count"),
        coalesce("employee_ids", array()).alias("employee_ids"),
    )


def previous_shift_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last completed shift and the minutes of rest as of each logged roster lookup.

    The as-of join unions lookups and shift ends into one timeline per employee and forward-fills
    the latest end. This avoids joining each lookup to the employee's full history.
    """
    db = open_database(spark, source)
    lookups = (
        db.access_requests.filter(col("object_name") == "latest_shift_end")
        .select(
            "request_id", "employee_id", to_minute_index("requested_at").alias("at")
        )
        .distinct()
    )
    shift_ends = (
        lookup_join(db.shift_assignments, select_spans(db.shifts), "shift_id", "inner")
        .filter(all_not_null("employee_id", "end"))
        .groupBy("employee_id", col("end").alias("at"))
        .agg(F.max("shift_id").alias("shift_id"))
        .withColumn("ending", struct("at", "shift_id"))
    )
    # Shift ends have a null request id, so they sort before lookups in the same minute.
    timeline = add_running_aggregates(
        union_all([lookups, shift_ends]),
        ["employee_id"],
        ["at", "request_id"],
        before={"last": running_max("ending")},
    )
    return timeline.filter(all_not_null("request_id")).select(
        "request_id",
        "employee_id",
        "last.shift_id",
        from_minute_index("last.at").alias("end_ts"),
        (col("at") - col("last.at")).alias("rested_minutes"),
    )


def ineligible_work(spark: SparkSession, source: Source) -> DataFrame:
    """Return assignments that begin before the employee was hired or turned 18."""
    db = open_database(spark, source)
    shift_dates = db.shifts.select(
        "shift_id", col("begin_ts").cast("date").alias("work_date")
    )
    assignments = lookup_join(db.shift_assignments, shift_dates, "shift_id", "inner")
    flagged = lookup_join(assignments, db.employees, "employee_id", "inner").select(
        *ASSIGNMENT_KEY,
        "work_date",
        is_true(col("work_date") < col("hire_date")).alias("before_hire"),
        is_true(age_on("birth_date", "work_date") < MIN_AGE).alias("underage"),
    )
    return flagged.filter("before_hire OR underage").distinct()
