"""Shift conflict detection: previews of incoming changes and audits of stored data.

Shifts of any length are included. Null bounds and null or unknown ids never produce conflicts. The
rules are defined in :mod:`shelfshift.plans.roster.rules`. Conflict pairs can far outnumber the
input rows, so pairs involving stored shifts are generated once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr, lit

from shelfshift.model import MIN_REST_MINUTES, OVERLAP_ERROR, REST_ERROR, SHIFTS
from shelfshift.operators.intervals import (
    count_covering_intervals,
    interval_gap,
    join_nearby_intervals,
)
from shelfshift.operators.joins import all_not_null, is_true, lookup_join, union_all
from shelfshift.operators.skew import salted_join
from shelfshift.plans.roster.duty import (
    ASSIGNMENT_KEY,
    OLD_ASSIGNMENT_KEY,
    build_bookings,
    get_max_span_length,
    filter_roster_changes,
    select_spans,
    with_span,
)
from shelfshift.plans.roster.rules import (
    MAX_REST_CONFLICT_GAP,
    filter_near,
    to_point_intervals,
    explode_endpoints,
    rest_violators,
)
from shelfshift.session import checkpoint
from shelfshift.sources.tables import Database, Source, open_database


def _exclude_replaced(
    pairs: DataFrame, replacements: DataFrame, *keys: str
) -> DataFrame:
    """Drop pairs whose stored row is replaced by the incoming row's upload."""
    join_keys = {name: name for name in ("batch_no", *keys)} | {
        "other_shift_id": "shift_id"
    }
    return lookup_join(
        pairs, replacements.select(*join_keys.values()).distinct(), join_keys, "anti"
    )


def shift_conflicts(
    spark: SparkSession, source: Source, corrected: bool = False
) -> DataFrame:
    """Find incoming shifts that begin or end within another shift in the same warehouse.

    Each upload is checked independently against its own rows and the stored shifts it does not
    replace.
    """
    db = open_database(spark, source)
    changes = filter_roster_changes(db.roster_changes, "shifts").filter(
        all_not_null(*SHIFTS.columns)
    )
    incoming = checkpoint(
        select_spans(changes, "storage_id", "batch_no", "change_id").distinct()
    )
    probes = incoming if corrected else to_point_intervals(explode_endpoints(incoming))
    stored = select_spans(db.shifts, "storage_id")
    max_length = get_max_span_length(stored, incoming)

    def find_conflicts(candidates: DataFrame, *keys: str) -> DataFrame:
        pairs = join_nearby_intervals(
            probes, candidates, ["storage_id", *keys], longest=max_length
        )
        if not corrected:
            pairs = pairs.filter(
                "side = 0 OR shift_begin NOT BETWEEN other_begin AND other_end"
            )
        return pairs.filter("shift_id != other_shift_id")

    columns = ["change_id", "other_shift_id", "batch_no", "shift_id", "storage_id"]
    stored_conflicts = _exclude_replaced(find_conflicts(stored), incoming)
    # An upload may contain duplicate shift ids, and each version can produce a match.
    upload_conflicts = find_conflicts(incoming.drop("change_id").distinct(), "batch_no")
    return stored_conflicts.select(*columns).union(
        upload_conflicts.select(*columns).distinct()
    )


def shift_conflicts_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming shifts that touch, overlap or contain another shift in the same warehouse."""
    return shift_conflicts(spark, source, corrected=True)


def _get_incoming_bookings(db: Database) -> DataFrame:
    changes = filter_roster_changes(db.roster_changes, "shift_assignments")
    return checkpoint(
        build_bookings(
            changes.select("batch_no", *ASSIGNMENT_KEY), select_spans(db.shifts)
        )
    )


def _get_nearby_stored_bookings(
    db: Database, incoming: DataFrame, max_gap: int
) -> DataFrame:
    """Return distinct stored bookings that may be within ``max_gap`` minutes of an incoming one."""
    stored = lookup_join(
        db.shift_assignments, select_spans(db.shifts), "shift_id", "inner"
    )
    return checkpoint(filter_near(stored, incoming, "employee_id", max_gap).distinct())


def rest_conflicts(
    spark: SparkSession, source: Source, min_rest: int = MIN_REST_MINUTES
) -> DataFrame:
    """Find incoming assignments that violate the rest rule against the employee's stored shifts.

    Two shifts conflict if the start of one is less than ``min_rest`` minutes from the end of the
    other. Incoming assignments are not compared with each other.
    """
    db = open_database(spark, source)
    incoming = _get_incoming_bookings(db)
    max_gap = min_rest - 1
    pairs = join_nearby_intervals(
        to_point_intervals(explode_endpoints(incoming)),
        to_point_intervals(
            explode_endpoints(
                _get_nearby_stored_bookings(db, incoming, max_gap), facing=True
            )
        ),
        ["employee_id", "side"],
        max_gap,
    )
    shift_gap = interval_gap(
        "shift_begin", "shift_end", "other_shift_begin", "other_shift_end"
    )
    # Two short shifts can match on both endpoints; keep the first match to avoid duplicates.
    is_first_match = expr(f"side = 0 OR abs(shift_begin - other_shift_end) > {max_gap}")
    return pairs.filter(is_first_match).select(
        "batch_no", *ASSIGNMENT_KEY, "other_shift_id", shift_gap.alias("gap_minutes")
    )


def rest_conflicts_corrected(
    spark: SparkSession, source: Source, min_rest: int = MIN_REST_MINUTES
) -> DataFrame:
    """Find incoming assignments that double-book an employee or leave insufficient rest.

    Each upload is checked independently against its own rows and the stored assignments it does
    not replace.
    """
    db = open_database(spark, source)
    incoming = _get_incoming_bookings(db)
    max_gap = min_rest - 1
    max_length = get_max_span_length(select_spans(db.shifts))
    stored = _get_nearby_stored_bookings(db, incoming, max_gap)
    updates = filter_roster_changes(db.roster_changes, "shift_assignments", "update")
    old_keys = updates.select("batch_no", *OLD_ASSIGNMENT_KEY).toDF(
        "batch_no", *ASSIGNMENT_KEY
    )
    # A stored assignment that also appears in the upload is matched as an upload row instead.
    new_keys = filter_roster_changes(db.roster_changes, "shift_assignments").select(
        *old_keys.columns
    )
    stored_conflicts = join_nearby_intervals(
        incoming, stored, ["employee_id"], max_gap, max_length
    )

    pairs = [
        _exclude_replaced(stored_conflicts, old_keys.union(new_keys), "employee_id"),
        join_nearby_intervals(
            incoming, incoming, ["employee_id", "batch_no"], max_gap, max_length
        ),
    ]
    return (
        union_all(pairs)
        .filter("shift_id != other_shift_id")
        .select(
            "batch_no",
            *ASSIGNMENT_KEY,
            "other_shift_id",
            interval_gap().alias("gap_minutes"),
        )
    )


def roster_overlap_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find all pairs of stored shifts that touch or overlap in a warehouse, over the full history."""
    shifts = select_spans(open_database(spark, source).shifts, "storage_id")
    pairs = join_nearby_intervals(
        shifts, shifts, ["storage_id"], longest=get_max_span_length(shifts)
    )
    return pairs.filter("shift_id < other_shift_id").select(
        "shift_id",
        "other_shift_id",
        "storage_id",
        (-interval_gap()).alias("overlap_minutes"),
    )


def roster_rest_audit(
    spark: SparkSession, source: Source, min_rest: int = MIN_REST_MINUTES
) -> DataFrame:
    """Find all pairs of stored shifts that double-book an employee or leave insufficient rest."""
    db = open_database(spark, source)
    spans = select_spans(db.shifts, "storage_id")
    bookings = checkpoint(build_bookings(db.shift_assignments, spans))
    pairs = join_nearby_intervals(
        bookings, bookings, ["employee_id"], min_rest - 1, get_max_span_length(spans)
    )
    return pairs.filter("shift_id < other_shift_id").select(
        *ASSIGNMENT_KEY,
        "other_shift_id",
        interval_gap().alias("gap_minutes"),
        is_true(col("storage_id") == col("other_storage_id")).alias("same_warehouse"),
    )


def shift_move_impact(
    spark: SparkSession, source: Source, min_rest: int = MIN_REST_MINUTES
) -> DataFrame:
    """Find the employees that each proposed shift time change would leave with insufficient rest.

    Each change is evaluated independently. Reports the gap to the other shift before and after.
    """
    db = open_database(spark, source)
    spans = select_spans(db.shifts)
    proposed = select_spans(
        filter_roster_changes(db.roster_changes, "shifts", "update"), "change_id"
    )
    stored = spans.withColumnsRenamed({"begin": "old_begin", "end": "old_end"})
    moves = checkpoint(lookup_join(proposed.distinct(), stored, "shift_id", "inner"))
    affected_assignments = lookup_join(
        db.shift_assignments, moves.select("shift_id").distinct(), "shift_id", "semi"
    )
    moved_bookings = checkpoint(
        salted_join(affected_assignments.distinct(), moves, ["shift_id"])
    )
    stored_bookings = _get_nearby_stored_bookings(db, moved_bookings, min_rest - 1)
    pairs = join_nearby_intervals(
        moved_bookings,
        stored_bookings,
        ["employee_id"],
        min_rest - 1,
        get_max_span_length(spans, proposed),
    )
    return pairs.filter("shift_id != other_shift_id").select(
        "change_id",
        "employee_id",
        "other_shift_id",
        "shift_id",
        interval_gap("old_begin", "old_end").alias("old_gap"),
        interval_gap().alias("new_gap"),
    )


def statement_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run each roster statement independently against the stored roster with the standard rules.

    Returns each statement's row count, number of rows violating a scheduling rule, and lowest
    error code.
    """
    db = open_database(spark, source)
    columns = ["change_id", "statement_id", "table_name", "storage_id", *ASSIGNMENT_KEY]
    changes = checkpoint(
        with_span(db.roster_changes).select(*columns, "begin", "end").distinct()
    )

    overlap_violations = _find_overlapping_rows(
        filter_roster_changes(changes, "shifts"), select_spans(db.shifts, "storage_id")
    )
    spans = select_spans(db.shifts)
    assignment_changes = filter_roster_changes(changes, "shift_assignments")
    incoming = checkpoint(
        build_bookings(
            assignment_changes.select(*ASSIGNMENT_KEY, lit(0).alias("turn")), spans
        )
    )
    stored = _get_nearby_stored_bookings(db, incoming, MAX_REST_CONFLICT_GAP)
    rest_violations = lookup_join(
        assignment_changes, rest_violators(incoming, stored), ASSIGNMENT_KEY, "semi"
    )

    count_inputs = [
        changes.select("statement_id"),
        overlap_violations.select(
            "statement_id", lit(int(OVERLAP_ERROR)).alias("code")
        ),
        rest_violations.select("statement_id", lit(int(REST_ERROR)).alias("code")),
    ]
    return (
        union_all(count_inputs)
        .groupBy("statement_id")
        .agg(
            count_if(col("code").isNull()).alias("row_count"),
            count("code").alias("violation_count"),
            F.min("code").alias("code"),
        )
    )


def _find_overlapping_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Find incoming rows with an endpoint inside a different shift once their statement is applied.

    Each statement sees its own version of the table. To avoid materializing those versions, the
    shifts covering an endpoint are counted in three scopes and summed: all stored shifts; plus the
    statement's rows, minus the stored shifts it replaces; minus its rows with the endpoint's own
    shift id.
    """
    global_scope = array().cast("array<bigint>")
    statement_scope = array("statement_id")
    shift_scope = array("statement_id", "shift_id")
    comparable = incoming.filter(all_not_null("shift_id", "storage_id", "begin", "end"))
    replaced = lookup_join(
        incoming.select("statement_id", "shift_id").distinct(),
        stored,
        "shift_id",
        "inner",
    )
    weighted_inputs = [
        (filter_near(stored, comparable, "storage_id"), global_scope, 1),
        (comparable, statement_scope, 1),
        (replaced, statement_scope, -1),
        (comparable, shift_scope, -1),
    ]
    coverage_counts = count_covering_intervals(
        explode_endpoints(comparable).withColumn(
            "scope", explode(array(global_scope, statement_scope, shift_scope))
        ),
        union_all(
            df.withColumns({"scope": scope, "weight": lit(weight)})
            for df, scope, weight in weighted_inputs
        ),
        ["storage_id", "scope"],
        "shifts",
    )
    return (
        coverage_counts.groupBy("statement_id", "change_id")
        .agg(F.sum("shifts").alias("shifts"))
        .filter("shifts > 0")
    )
