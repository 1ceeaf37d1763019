"""Repair rest rule violations in a stored roster by removing as few assignments as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from shelfshift.operators.joins import lookup_join, flag_key_exists
from shelfshift.operators.selection import select_non_overlapping
from shelfshift.plans.roster.duty import (
    ASSIGNMENT_KEY,
    build_bookings,
    select_valid_spans,
)
from shelfshift.plans.roster.rules import MAX_REST_CONFLICT_GAP
from shelfshift.session import checkpoint, scratch_table
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import Source, open_database


def repair_roster(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Withdraw the fewest assignments needed to give every employee eight hours between shifts.

    Only assignments to shifts of 8 to 24 hours are evaluated; other rows are retained and cause no
    conflicts. Returns each evaluated assignment with a ``kept`` flag and the employee's
    ``withdrawn_count``. Ties favor shifts that end earlier. Publishes the ``withdrawn``
    assignments, and ``shift_assignments`` with all their occurrences removed.
    """
    db = open_database(spark, source)
    bookings = checkpoint(
        build_bookings(db.shift_assignments, select_valid_spans(db.shifts))
    )
    selected = select_non_overlapping(
        bookings, ["employee_id"], "shift_id", MAX_REST_CONFLICT_GAP
    )
    flagged = scratch_table(
        flag_key_exists(
            bookings.select(*ASSIGNMENT_KEY), selected, ASSIGNMENT_KEY, "kept"
        )
    )
    withdrawn = flagged.filter("NOT kept").select(*ASSIGNMENT_KEY)
    remaining = lookup_join(db.shift_assignments, withdrawn, ASSIGNMENT_KEY, "anti")
    Output(spark, output_dir).publish(
        {"shift_assignments": remaining, "withdrawn": withdrawn}
    )
    with_counts = lookup_join(
        flagged, withdrawn.groupBy("employee_id").count(), "employee_id"
    )
    return with_counts.select(
        *flagged.columns, zeroifnull("count").alias("withdrawn_count")
    )
