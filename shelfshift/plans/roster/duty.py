"""Represent shifts and assignments as intervals with ``begin`` and ``end`` minute indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfshift.functions.clock import to_minute_index, minutes_between
from shelfshift.model import MAX_SHIFT_MINUTES, MIN_SHIFT_MINUTES
from shelfshift.operators.joins import all_not_null, is_true, lookup_join, union_all
from shelfshift.sources.tables import Database

ASSIGNMENT_KEY = ["employee_id", "shift_id"]
OLD_ASSIGNMENT_KEY = ["old_employee_id", "old_shift_id"]


def shift_minutes() -> Column:
    return minutes_between("begin_ts", "end_ts")


def has_valid_length() -> Column:
    """Return whether a shift lasts 8 to 24 hours; false if either bound is null."""
    return is_true(shift_minutes().between(MIN_SHIFT_MINUTES, MAX_SHIFT_MINUTES))


def with_span(shifts: DataFrame) -> DataFrame:
    return shifts.withColumns(
        {"begin": to_minute_index("begin_ts"), "end": to_minute_index("end_ts")}
    )


def select_spans(shifts: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``shift_id``, ``begin``, ``end`` and any ``extra_cols`` for each shift."""
    return with_span(shifts).select("shift_id", "begin", "end", *extra_cols)


def select_valid_spans(shifts: DataFrame, *extra_cols: str) -> DataFrame:
    return select_spans(shifts.filter(has_valid_length()), *extra_cols)


def get_max_span_length(*intervals: DataFrame) -> int:
    lengths = union_all(df.selectExpr("end - begin AS length") for df in intervals)
    return lengths.agg(F.max("length")).first()[0] or 0


def build_bookings(assignments: DataFrame, shifts: DataFrame) -> DataFrame:
    """Drop assignments with null keys, deduplicate the rest and inner join them to ``shifts``."""
    deduplicated = assignments.filter(all_not_null(*ASSIGNMENT_KEY)).distinct()
    return lookup_join(deduplicated, shifts, "shift_id", "inner")


def get_known_employee_assignments(db: Database) -> DataFrame:
    """Return the assignments that reference an existing employee."""
    return lookup_join(db.shift_assignments, db.employees, "employee_id", "semi")


def filter_roster_changes(
    changes: DataFrame, table_name: str, *actions: str
) -> DataFrame:
    """Filter the roster change feed by table and, optionally, by action."""
    table_changes = changes.filter(col("table_name") == table_name)
    return (
        table_changes.filter(col("action").isin(*actions)) if actions else table_changes
    )
