"""Archive old shifts to remove them from the roster that the daily jobs read."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, zeroifnull

from shelfshift.functions.clock import to_minute_index
from shelfshift.model import EXTRACT_DATE, MIN_REST_MINUTES, SHIFTS
from shelfshift.operators.joins import (
    all_not_null,
    is_true,
    lookup_join,
    flag_key_exists,
)
from shelfshift.operators.pruning import KeySet
from shelfshift.plans.roster.duty import (
    ASSIGNMENT_KEY,
    build_bookings,
    get_known_employee_assignments,
)
from shelfshift.session import checkpoint, scratch_table
from shelfshift.sources.layouts import sorted_by
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import Database, Source, open_database

_LAYOUTS = dict.fromkeys(
    ["archived_shifts", "archived_assignments"], sorted_by("shift_id")
)


def _get_latest_shift_ids(db: Database) -> DataFrame:
    """Return the ``shift_id`` of each known employee's latest shift by end time, including ties."""
    bookings = checkpoint(
        build_bookings(
            get_known_employee_assignments(db), db.shifts.select("shift_id", "end_ts")
        )
    )
    latest_ends = bookings.groupBy("employee_id").agg(F.max("end_ts").alias("end_ts"))
    return (
        lookup_join(bookings, latest_ends, latest_ends.columns, "semi")
        .select("shift_id")
        .distinct()
    )


def archive_roster(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: datetime = datetime.combine(EXTRACT_DATE, time.min),
) -> DataFrame:
    """Archive the shifts that have expired as of ``cutoff``, along with their assignments.

    A shift expires once its start and end are both at least eight hours before the cutoff, since it
    then cannot conflict with anything from the cutoff on. Returns each shift's ``assignment_count``
    and ``status``: ``live``, ``latest`` (expired but retained as an employee's latest shift), or
    ``archived``.

    Atomically publishes the remaining ``shifts`` and ``shift_assignments`` and appends to
    ``archived_shifts`` and ``archived_assignments``. Reruns are idempotent whether the source is
    the full or the remaining roster: rows are never archived twice or restored. Archive reads are
    pruned to the source's shift ids.
    """
    db = open_database(spark, source)
    output = Output(spark, output_dir, _LAYOUTS)
    threshold = (
        to_minute_index(lit(cutoff.isoformat()).cast("timestamp_ntz"))
        - MIN_REST_MINUTES
    )
    is_expired = all_not_null("begin_ts", "end_ts") & (
        to_minute_index(greatest("begin_ts", "end_ts")) <= threshold
    )
    already_archived = db.shifts.limit(0)
    if output.versions:
        already_archived = KeySet.of(db.shifts, "shift_id").filter(
            output.read_all("archived_shifts")
        )
    shifts = flag_key_exists(
        db.shifts, _get_latest_shift_ids(db), "shift_id", "is_last"
    )
    shifts = flag_key_exists(shifts, already_archived, "shift_id", "was_archived")
    status = (
        when(col("was_archived") | is_true(is_expired) & ~col("is_last"), "archived")
        .when(is_expired, "latest")
        .otherwise("live")
    )
    shifts = scratch_table(shifts.withColumn("status", status))

    archived_shifts = shifts.filter("status = 'archived'")
    assignments = scratch_table(
        flag_key_exists(db.shift_assignments, archived_shifts, "shift_id", "goes")
    )
    assignments_to_archive = assignments.filter("goes").select(*ASSIGNMENT_KEY)
    if output.versions:
        existing_keys = KeySet.of(archived_shifts.filter("was_archived"), "shift_id")
        assignments_to_archive = assignments_to_archive.exceptAll(
            existing_keys.filter(output.read_all("archived_assignments"))
        )
    output.append(
        added={
            "archived_shifts": archived_shifts.filter("NOT was_archived").select(
                *SHIFTS.columns
            ),
            "archived_assignments": assignments_to_archive,
        },
        whole={
            "shifts": shifts.filter("status != 'archived'").select(*SHIFTS.columns),
            "shift_assignments": assignments.filter("NOT goes").select(*ASSIGNMENT_KEY),
        },
    )
    shifts_with_counts = shifts.join(
        assignments.groupBy("shift_id").count(), "shift_id", "left"
    )
    return shifts_with_counts.select(
        "shift_id", "status", zeroifnull("count").alias("assignment_count")
    )
