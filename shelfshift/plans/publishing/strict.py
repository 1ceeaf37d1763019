"""Publish one roster upload per run, and fail the run if the upload violates a rule.

The jobs in :mod:`shelfshift.plans.writes.uploads` quarantine invalid uploads and succeed. The jobs
here are for schedulers that need to detect a rejection from the run's status.

The first accepted run copies the stored roster. Each later run appends only its own rows, as an
increment of ``shifts``, ``shifts_updates`` and ``shift_assignments``. The ``calendar`` table records
each shift's current and past intervals. All tables are sorted, so a run reads only the pages with
its own shifts, employees and days. Use ``Output.input_tables`` or ``--after`` to read full tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
)

from shelfshift.model import (
    CONSTRAINT_ERROR,
    DENIED,
    EXTRACT_DATE,
    OVERLAP_ERROR,
    REST_ERROR,
    SHIFT_ASSIGNMENTS,
    SHIFTS,
)
from shelfshift.operators.joins import (
    all_not_null,
    lookup_join,
    flag_key_exists,
    union_all,
)
from shelfshift.operators.pruning import KeySet, build_range_filter
from shelfshift.plans.quality.rules import first_violation_kind, with_parents
from shelfshift.plans.roster.duty import (
    ASSIGNMENT_KEY,
    OLD_ASSIGNMENT_KEY,
    filter_roster_changes,
    select_spans,
)
from shelfshift.plans.roster.rules import (
    MAX_REST_CONFLICT_GAP,
    filter_near,
    start_day_bucket,
    day_bucket_range,
    overlap_violators,
    rest_violators,
)
from shelfshift.session import checkpoint, measured, scratch_table, run_concurrently
from shelfshift.sources.layouts import sorted_by
from shelfshift.sources.outputs import Output, apply_latest_updates
from shelfshift.sources.tables import Database, Source, open_database

PUBLISHED = "published"

# An error code and a function that returns the rows violating the corresponding rule.
Check = tuple[str, Callable[[], DataFrame]]

_RUN_SCHEMA = """batch_no int, outcome string, violation_count bigint,
          shift_count bigint, assignment_count bigint"""
_LAYOUTS = {
    SHIFTS.name: sorted_by("shift_id"),
    "shifts_updates": sorted_by("shift_id"),
    "calendar": sorted_by("day"),
    SHIFT_ASSIGNMENTS.name: sorted_by("employee_id"),
}
_ERROR_MESSAGES = {
    DENIED: "a login may not make its change",
    CONSTRAINT_ERROR: "a key, a reference or a value is not valid",
    OVERLAP_ERROR: "a shift begins or ends within another of its warehouse",
    REST_ERROR: "an employee would get under eight hours of rest",
}


class WriteRejected(Exception):
    """A write failed validation. ``violations`` holds its ``count`` invalid rows, already persisted."""

    def __init__(self, code: str, violations: DataFrame, count: int):
        super().__init__(
            f"Error {code} in {count} of the rows: {_ERROR_MESSAGES[code]}"
        )
        self.code = code
        self.violations = violations
        self.count = count


def enforce_checks(checks: Sequence[Check]) -> None:
    """Raise :class:`WriteRejected` with the code of the first check that finds violations.

    The remaining checks are skipped because they cannot change the error.
    """
    for code, find_violations in checks:
        violations, count = measured(scratch_table, find_violations(), F.count("*"))
        if count:
            raise WriteRejected(code, violations, count)


def _mark_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    return flag_key_exists(
        df, df.groupBy(*key).count().filter("count > 1"), key, "repeated"
    )


def _build_calendar(shifts: DataFrame) -> DataFrame:
    return select_spans(shifts, "storage_id").withColumn("day", start_day_bucket())


def _get_nearby_entries(
    intervals: DataFrame, db: Database, max_gap: int = 0
) -> DataFrame:
    return db["calendar"].filter(
        build_range_filter(intervals, "day", *day_bucket_range(max_gap))
    )


def _resolve_current_shifts(entries: DataFrame, db: Database) -> DataFrame:
    """Return the current state of the shifts referenced by the given calendar entries.

    Each entry contains all of its shift's values, so only the updates need a lookup. ``entries``
    is read multiple times.
    """
    updates = KeySet.of(entries, "shift_id").filter(db["shifts_updates"])
    entries = entries.filter(all_not_null("shift_id")).drop("day")
    return apply_latest_updates(entries, select_spans(updates, "storage_id", "version"))


def _validate_shifts(shift_changes: DataFrame, db: Database) -> None:
    """Reject the upload if ``shift_changes`` violates a constraint or the overlap rule."""

    def find_invalid_shifts() -> DataFrame:
        warehouse_keys, shift_keys = (
            KeySet.of(shift_changes, key) for key in ("storage_id", "shift_id")
        )
        df = with_parents(
            shift_changes,
            SHIFTS,
            db.replacing(warehouses=warehouse_keys.filter(db.warehouses)),
        )
        df = _mark_duplicate_keys(df, ["shift_id"])
        df = flag_key_exists(df, shift_keys.filter(db.shifts), "shift_id", "held")
        has_key_violation = expr("repeated OR held = (action = 'insert')")
        is_invalid = has_key_violation | isnotnull(
            first_violation_kind(SHIFTS, EXTRACT_DATE)
        )
        return df.filter(is_invalid).select(*shift_changes.columns)

    def find_overlapping_shifts() -> DataFrame:
        new_spans = select_spans(shift_changes, "storage_id").withColumn("turn", lit(1))
        entries = checkpoint(
            filter_near(_get_nearby_entries(new_spans, db), new_spans, "storage_id")
        )
        unchanged_spans = checkpoint(
            _resolve_current_shifts(entries, db).join(new_spans, "shift_id", "anti")
        )
        return lookup_join(
            shift_changes,
            overlap_violators(new_spans, unchanged_spans),
            "shift_id",
            "semi",
        )

    enforce_checks(
        [
            (CONSTRAINT_ERROR, find_invalid_shifts),
            (OVERLAP_ERROR, find_overlapping_shifts),
        ]
    )


def _times(stored: DataFrame, shift_changes: DataFrame) -> DataFrame:
    """Return one row per shift with its post-upload time bounds, even if the upload has duplicates."""
    spans = union_all(
        [
            select_spans(stored),
            select_spans(shift_changes).withColumn("is_written", lit(True)),
        ]
    )
    latest = spans.groupBy("shift_id").agg(
        F.max(struct("is_written", "begin", "end")).alias("at")
    )
    return latest.selectExpr("shift_id", "at.begin", "at.end", "true AS scheduled")


def _get_changes_with_bounds(upload: DataFrame, db: Database) -> DataFrame:
    """Join the upload's assignment changes to the post-upload time bounds of their shifts."""
    changes = filter_roster_changes(upload, SHIFT_ASSIGNMENTS.name).withColumn(
        "turn", lit(1)
    )
    stored = KeySet.of(changes, "shift_id").filter(db.shifts)
    return lookup_join(
        changes, _times(stored, filter_roster_changes(upload, SHIFTS.name)), "shift_id"
    )


def _get_nearby_assignments(
    assignment_changes: DataFrame,
    shift_changes: DataFrame,
    employee_keys: KeySet,
    db: Database,
) -> DataFrame:
    """Return the employees' existing assignments that the changes reference or could conflict with.

    Assignments to shifts in ``shift_changes`` are included because the calendar does not have
    their times yet.
    """
    referenced_shifts = assignment_changes.select(
        explode(array("shift_id", "old_shift_id")).alias("shift_id")
    )
    shifts = union_all(
        [
            referenced_shifts.distinct(),
            shift_changes,
            _get_nearby_entries(assignment_changes, db, MAX_REST_CONFLICT_GAP),
        ]
    )
    return lookup_join(
        employee_keys.filter(db.shift_assignments), shifts, "shift_id", "semi"
    ).distinct()


def _validate_assignments(
    upload: DataFrame, assignment_changes: DataFrame, db: Database
) -> tuple[DataFrame, int]:
    """Return the upload's new assignments and their count, or raise :class:`WriteRejected`.

    An update adds its new assignment only if the old one exists. The old assignment is retained.
    """
    shift_changes = filter_roster_changes(upload, SHIFTS.name)
    referenced_employees = assignment_changes.withColumn(
        "employee_id", explode(array("employee_id", "old_employee_id"))
    )
    employee_keys = KeySet.of(referenced_employees, "employee_id")
    existing_assignments = checkpoint(
        _get_nearby_assignments(assignment_changes, shift_changes, employee_keys, db)
    )
    new_assignments = flag_key_exists(
        assignment_changes,
        existing_assignments,
        dict(zip(OLD_ASSIGNMENT_KEY, ASSIGNMENT_KEY)),
        "found",
    )
    new_assignments, count = measured(
        checkpoint, new_assignments.filter("action = 'insert' OR found"), F.count("*")
    )

    def find_rest_conflicts() -> DataFrame:
        shift_bounds = _times(
            KeySet.of(existing_assignments, "shift_id").filter(db.shifts), shift_changes
        )
        existing_spans = lookup_join(
            existing_assignments, shift_bounds, "shift_id", "inner"
        )
        violations = rest_violators(
            new_assignments, checkpoint(existing_spans)
        ).distinct()
        return lookup_join(new_assignments, violations, ASSIGNMENT_KEY, "semi").select(
            *upload.columns
        )

    def find_invalid_assignments() -> DataFrame:
        df = _mark_duplicate_keys(new_assignments, ASSIGNMENT_KEY)
        df = flag_key_exists(
            df, employee_keys.filter(db.employees), "employee_id", "known"
        )
        df = flag_key_exists(df, existing_assignments, ASSIGNMENT_KEY, "held")
        is_invalid = "held OR repeated OR NOT known OR scheduled IS NULL"
        return df.filter(is_invalid).select(*upload.columns)

    enforce_checks(
        [
            (REST_ERROR, find_rest_conflicts),
            (CONSTRAINT_ERROR, find_invalid_assignments),
        ]
    )
    return new_assignments, count


class _PublishedRoster:
    """The roster published to ``output``, or the stored roster before the first publish."""

    def __init__(self, stored: Database, output: Output, resume: bool):
        self.stored = stored
        self.output = output
        self.is_published = resume
        self.uploads = stored.roster_changes.filter(
            col("action").isin("insert", "update")
            & col("table_name").isin(SHIFTS.name, SHIFT_ASSIGNMENTS.name)
        )
        self._start = {
            SHIFTS.name: stored.shifts,
            "calendar": _build_calendar(stored.shifts),
            SHIFT_ASSIGNMENTS.name: stored.shift_assignments.filter(
                all_not_null(*ASSIGNMENT_KEY)
            ).distinct(),
        }
        if resume:
            self.db = self._published()
            self.sizes = list(output.read("sizes").first())
        else:
            empty_updates = stored.shifts.limit(0).withColumn("version", lit(0))
            self.db = stored.replacing(
                calendar=self._start["calendar"], shifts_updates=empty_updates
            )
            count_actions = (
                self._start[table.name].count for table in (SHIFTS, SHIFT_ASSIGNMENTS)
            )
            self.sizes = run_concurrently(output.spark, *count_actions)

    def _published(self) -> Database:
        history = {
            name: self.output.read_all(name) for name in ("calendar", "shifts_updates")
        }
        return self.stored.replacing(**self.output.input_tables(), **history)

    def publish(self, batch_no: int) -> None:
        """Validate and append one upload, or raise :class:`WriteRejected` and change nothing."""
        spark, output = self.output.spark, self.output
        upload = self.uploads.filter(col("batch_no") == batch_no).distinct()
        is_shift = col("table_name") == SHIFTS.name
        is_shift_insert = is_shift & (col("action") == "insert")
        change_counts = array(*map(count_if, (is_shift_insert, is_shift, ~is_shift)))
        upload, (new_shift_count, shift_change_count, assignment_change_count) = (
            measured(checkpoint, upload, change_counts)
        )
        db = self.db
        shift_changes = upload.filter(is_shift)
        assignment_changes = (
            checkpoint(_get_changes_with_bounds(upload, db))
            if assignment_change_count
            else None
        )
        if shift_change_count and assignment_change_count:
            # Read the calendar once: shift and assignment validation query mostly the same days.
            entries = _get_nearby_entries(
                union_all([select_spans(shift_changes), assignment_changes]),
                db,
                MAX_REST_CONFLICT_GAP,
            )
            db = db.replacing(calendar=checkpoint(entries))
        if shift_change_count:
            _validate_shifts(shift_changes, db)
        new_assignments, new_assignment_count = (
            _validate_assignments(upload, assignment_changes, db)
            if assignment_change_count
            else (upload.limit(0), 0)
        )

        sizes = [self.sizes[0] + new_shift_count, self.sizes[1] + new_assignment_count]
        increments = {
            SHIFTS.name: upload.filter(is_shift_insert).select(*SHIFTS.columns),
            "calendar": _build_calendar(shift_changes),
            SHIFT_ASSIGNMENTS.name: new_assignments.select(*ASSIGNMENT_KEY),
        }
        if not self.is_published:
            increments = {
                name: self._start[name].unionByName(df)
                for name, df in increments.items()
            }
        version = lit(output.latest.number + 1 if output.versions else 0).alias(
            "version"
        )
        updates = filter_roster_changes(upload, SHIFTS.name, "update")
        increments["shifts_updates"] = updates.select(*SHIFTS.columns, version)
        increments["uploads"] = spark.range(1).select(lit(batch_no).alias("batch_no"))
        counts = spark.sql(
            "SELECT bigint(?) AS shift_count, bigint(?) AS assignment_count", sizes
        )
        stale_versions = () if self.is_published else output.versions
        output.append(increments, {"sizes": counts}, replacing=stale_versions)
        self.db, self.sizes = self._published(), sizes
        self.is_published = True


def publish_upload(
    spark: SparkSession, source: Source, batch_no: int, output_dir: str
) -> DataFrame:
    """Apply one upload to the published roster, or raise an error and publish nothing.

    The upload's shifts are inserted or replaced, and then its assignments are added. The first of
    these checks that fails raises ``WriteRejected`` with the violating rows: ``constraint`` for the
    shifts, the overlap rule 51001, the rest rule 51002, and ``constraint`` for the assignments.

    Rerunning a published upload is a no-op. Returns the row counts of the two tables.
    """
    output = Output(spark, output_dir, _LAYOUTS)
    is_requested_batch = col("batch_no") == batch_no
    roster = _PublishedRoster(
        open_database(spark, source), output, resume=bool(output.versions)
    )
    if (
        not output.versions
        or output.read_all("uploads").filter(is_requested_batch).isEmpty()
    ):
        if roster.uploads.filter(is_requested_batch).isEmpty():
            raise LookupError(f"The roster feed has no upload {batch_no}")
        roster.publish(batch_no)
    return spark.createDataFrame([(batch_no, PUBLISHED, 0, *roster.sizes)], _RUN_SCHEMA)


def publish_or_fail(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Process each upload in batch order as :func:`publish_upload` does, and report the outcomes.

    A run's ``outcome`` is ``published`` or the error code it raised, reported with the violation
    count and the resulting table row counts. The first run starts from the stored roster,
    regardless of any existing data in the output directory.
    """
    output = Output(spark, output_dir, _LAYOUTS)
    runs = []
    roster = _PublishedRoster(open_database(spark, source), output, resume=False)
    for (batch_no,) in sorted(roster.uploads.select("batch_no").distinct().collect()):
        try:
            roster.publish(batch_no)
        except WriteRejected as error:
            runs.append((batch_no, error.code, error.count, *roster.sizes))
        else:
            runs.append((batch_no, PUBLISHED, 0, *roster.sizes))
    return spark.createDataFrame(runs, _RUN_SCHEMA)
