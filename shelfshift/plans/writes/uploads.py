"""Apply the roster feed in upload order. Each ``batch_no`` is one atomic write.

Each upload is validated against the state left by earlier uploads, without iterating over them.
All uploads are checked at once for internal violations and for conflicts with stored rows that no
upload modifies. :mod:`shelfshift.operators.holdings` resolves the remaining conflicts between
uploads over ids and time ranges.

Each job publishes the updated table, where ``batch_no`` identifies the upload that last wrote a
row, and a ``quarantine`` table with every row of the rejected uploads: ``error_code`` is the
upload's error, and ``row_error`` is set on the rows that violate a rule. No output is visible until
all uploads have been validated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from shelfshift.model import CONSTRAINT_ERROR, OVERLAP_ERROR, REST_ERROR, SHIFTS
from shelfshift.operators.claims import (
    first_cell_resource,
    build_sparse_interval_claims,
    resource,
)
from shelfshift.operators.holdings import (
    OPTIONAL_COLUMNS,
    STORED_TURN,
    ClaimResolution,
    resolve_claims,
    exists_before_turn,
)
from shelfshift.operators.joins import (
    all_not_null,
    lookup_join,
    flag_key_exists,
    union_all,
)
from shelfshift.operators.skew import salted_join
from shelfshift.plans.quality.rules import first_by_precedence
from shelfshift.plans.roster.duty import (
    ASSIGNMENT_KEY,
    OLD_ASSIGNMENT_KEY,
    has_valid_length,
    filter_roster_changes,
    select_spans,
    with_span,
)
from shelfshift.plans.roster.rules import (
    MAX_REST_CONFLICT_GAP,
    filter_near,
    mark_near,
    build_overlap_ranges,
    overlap_violators,
    build_rest_ranges,
    rest_violators,
)
from shelfshift.plans.writes.backlog import find_invalid_or_duplicate
from shelfshift.session import checkpoint, measured, scratch_table, run_concurrently
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import Database, Source, open_database

# The error codes of each table, in order of precedence.
_SHIFT_ERRORS = [CONSTRAINT_ERROR, OVERLAP_ERROR, REST_ERROR]
_ASSIGNMENT_ERRORS = [REST_ERROR, CONSTRAINT_ERROR]


def _with_stored_turn(df: DataFrame) -> DataFrame:
    return df.withColumn("turn", lit(STORED_TURN))


def _build_marker_range(
    df: DataFrame, name: Column, needs: str, takes: str
) -> DataFrame:
    """Build a zero-length range that represents a row's state, such as its existence."""
    flags = {"needs": expr(needs), "takes": expr(takes), "sees_own": lit(True)}
    return df.withColumns({"name": name, "first": lit(0), "last": lit(0), **flags})


def _find_violations(
    key_columns: list[str],
    offenders: dict[str, DataFrame],
    stretches: dict[str, DataFrame],
    removed: DataFrame | None = None,
) -> ClaimResolution:
    """Return each violation's ``turn``, ``row`` and ``error``, and the satisfied conditions.

    ``offenders`` are rows that fail regardless of other uploads, and ``stretches`` are the ranges
    that rows claim. Both are keyed by error code. ``removed`` rows release their claims.
    """
    row_key = struct(*key_columns).alias("row")
    holder = resource(*key_columns)

    def union_with_error_code(dfs: dict[str, DataFrame]) -> DataFrame:
        return union_all(
            df.withColumn("error", lit(error)) for error, df in dfs.items()
        )

    ranges = union_with_error_code(stretches)
    resolved_holder = (
        coalesce("holder", holder) if "holder" in ranges.columns else holder
    )
    columns = ["name", "first", "last", "needs", "takes", "sees_own"]
    columns += [column for column in OPTIONAL_COLUMNS if column in ranges.columns]
    ranges = ranges.select(
        "turn", row_key, "error", resolved_holder.alias("holder"), *columns
    )
    ranges = ranges.filter(all_not_null("holder")).withColumn(
        "needs", col("needs") & (col("turn") > STORED_TURN)
    )
    violations, claims = run_concurrently(
        ranges.sparkSession,
        lambda: scratch_table(
            union_with_error_code(offenders).select("turn", row_key, "error")
        ),
        lambda: build_sparse_interval_claims(ranges),
    )
    releases = (
        [] if removed is None else [removed.select("turn", holder.alias("holder"))]
    )
    conflicts, met_conditions = resolve_claims(
        union_all([claims, *releases]), violations
    )
    return ClaimResolution(
        scratch_table(violations.union(conflicts.select(*violations.columns))),
        met_conditions,
    )


def _with_error_codes(
    incoming: DataFrame,
    violations: DataFrame,
    key_columns: list[str],
    error_codes: list[str],
) -> DataFrame:
    """Add the upload-level ``error_code`` and the row-level ``row_error`` to ``incoming``."""
    first_error = first_by_precedence("error", error_codes)
    by_upload = violations.groupBy("turn").agg(first_error.alias("error_code"))
    by_row = violations.groupBy("turn", "row").agg(first_error.alias("row_error"))
    df = incoming.withColumn("row", struct(*key_columns))
    return checkpoint(
        lookup_join(lookup_join(df, by_upload, "turn"), by_row, ["turn", "row"])
    )


def _publish(
    db: Database, output: Output, name: str, table: DataFrame, validated: DataFrame
) -> DataFrame:
    rejected = validated.filter(all_not_null("error_code"))
    quarantine = rejected.select(*db.roster_changes.columns, "error_code", "row_error")
    return output.publish({name: table, "quarantine": quarantine}).read(name)


def _get_upload_rows(db: Database, table_name: str, *actions: str) -> DataFrame:
    changes = filter_roster_changes(db.roster_changes, table_name, *actions).distinct()
    return changes.withColumn("turn", col("batch_no").cast("bigint"))


def _check_rest_for_moved_shifts(
    db: Database, versions: DataFrame, unchanged: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the violations and claim ranges of the corrected rest rule for moved shifts."""
    assignments = db.shift_assignments.filter(all_not_null(*ASSIGNMENT_KEY))
    affected = lookup_join(
        assignments, versions.select("shift_id").distinct(), "shift_id", "semi"
    )
    assigned = checkpoint(
        salted_join(checkpoint(affected.distinct()), versions, ["shift_id"])
    )
    updated = assigned.filter("action = 'update'")
    nearby_unchanged = filter_near(
        lookup_join(assignments, unchanged, "shift_id", "inner"),
        updated,
        "employee_id",
        MAX_REST_CONFLICT_GAP,
    )
    violations = rest_violators(
        assigned.filter(col("turn") > STORED_TURN), nearby_unchanged, corrected=True
    )
    updated_keys = updated.select("turn", "shift_id").distinct()
    ranges = build_rest_ranges(assigned, corrected=True).withColumn(
        "needs", expr("action = 'update'")
    )
    return lookup_join(violations, updated_keys, ["turn", "shift_id"], "semi"), ranges


def admit_shifts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Apply shift inserts and updates in upload order, and return the final table.

    An upload is rejected with ``constraint`` if a row is invalid, has a duplicate id, inserts an
    existing id or updates a missing one; otherwise with 51001 if it violates the overlap rule.
    """
    db = open_database(spark, source)
    changes = with_span(_get_upload_rows(db, "shifts", "insert", "update"))
    is_valid = col("valid") & all_not_null("shift_id") & has_valid_length()
    incoming = checkpoint(
        flag_key_exists(changes, db.warehouses, "storage_id", "valid").withColumn(
            "valid", is_valid
        )
    )
    stored = select_spans(db.shifts, "storage_id")
    valid = incoming.filter("valid").select("turn", "action", *stored.columns)
    # The initial state of each changed id is its stored shift, or "absent" if there is none.
    changed_ids = valid.select("shift_id").distinct()
    initial = changed_ids.join(
        stored.withColumn("action", lit("stored")), "shift_id", "left"
    )
    initial = checkpoint(_with_stored_turn(initial.fillna("absent", ["action"])))
    unchanged = stored.join(initial, "shift_id", "anti")
    versions = union_all([initial, valid])

    violating_rows = {
        CONSTRAINT_ERROR: find_invalid_or_duplicate(incoming, ["shift_id"]),
        OVERLAP_ERROR: overlap_violators(
            valid, filter_near(unchanged, valid, "storage_id"), corrected
        ),
    }
    exists, absent = (
        resource(lit(state), "shift_id") for state in ("exists", "absent")
    )
    markers = [
        _build_marker_range(
            versions, exists, needs="action = 'insert'", takes="action != 'absent'"
        ),
        _build_marker_range(
            versions, absent, needs="action = 'update'", takes="action = 'absent'"
        ),
    ]
    ranges = {
        CONSTRAINT_ERROR: union_all(markers),
        OVERLAP_ERROR: build_overlap_ranges(versions, corrected),
    }
    if corrected:
        violating_rows[REST_ERROR], ranges[REST_ERROR] = _check_rest_for_moved_shifts(
            db, versions, unchanged
        )
    violations = _find_violations(["shift_id"], violating_rows, ranges).failed
    validated = _with_error_codes(incoming, violations, ["shift_id"], _SHIFT_ERRORS)

    latest = F.max(struct("batch_no", *SHIFTS.columns)).alias("row")
    upserts = (
        validated.filter("error_code IS NULL")
        .groupBy("shift_id")
        .agg(latest)
        .select("row.*")
    )
    table = union_all([db.shifts.join(upserts, "shift_id", "anti"), upserts])
    return _publish(db, Output(spark, output_dir), "shifts", table, validated)


def admit_shifts_corrected(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply shift uploads, rejecting any overlap (51001) or move with too little rest (51002)."""
    return admit_shifts(spark, source, output_dir, corrected=True)


def _get_old_assignments(updates: DataFrame) -> DataFrame:
    keys = updates.filter(all_not_null(*OLD_ASSIGNMENT_KEY)).select(
        "turn", *OLD_ASSIGNMENT_KEY
    )
    return keys.toDF("turn", *ASSIGNMENT_KEY).distinct()


def _existence_resource(key_columns: list[str]) -> Column:
    return resource(lit("exists"), *key_columns)


def _with_conditions(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``found`` (the old key exists) and ``freed`` (the same upload removes the new key).

    If ``found`` depends on which earlier uploads are accepted, it is null and ``given`` holds the
    old key's existence as a precondition.
    """
    removals = _get_old_assignments(updates.filter("removes"))
    key_events = [
        stored.filter("named").selectExpr(*ASSIGNMENT_KEY, "true AS stored"),
        updates.selectExpr(*ASSIGNMENT_KEY, "turn AS first_added"),
        removals.withColumnRenamed("turn", "first_removed"),
    ]
    aggregates = (
        F.min(name).alias(name) for name in ("stored", "first_added", "first_removed")
    )
    key_summary = union_all(key_events).groupBy(*ASSIGNMENT_KEY).agg(*aggregates)
    df = lookup_join(
        updates, key_summary, dict(zip(OLD_ASSIGNMENT_KEY, ASSIGNMENT_KEY))
    )
    precondition = when(
        isnull(exists_before_turn()),
        array(first_cell_resource(_existence_resource(OLD_ASSIGNMENT_KEY))),
    )
    return flag_key_exists(df, removals, ["turn", *ASSIGNMENT_KEY], "freed").select(
        *updates.columns,
        exists_before_turn().alias("found"),
        "freed",
        precondition.alias("given"),
    )


def _build_conditional_claims(df: DataFrame) -> DataFrame:
    """Build claims that reject invalid or duplicate rows only if their preconditions are met."""
    changes = df.withColumn("holder", resource(lit("change"), "change_id"))
    uniqueness = _build_marker_range(
        changes,
        resource(lit("once"), "turn", *ASSIGNMENT_KEY),
        needs="true",
        takes="true",
    )
    invalid = _build_marker_range(
        changes.filter("NOT valid"), col("holder"), needs="true", takes="false"
    )
    return union_all(
        [
            uniqueness.withColumn("sees_peers", lit(True)),
            invalid.withColumn("blocked", lit(True)),
        ]
    )


def _find_assignment_violations(
    df: DataFrame, stored: DataFrame, corrected: bool, has_conditions: bool
) -> ClaimResolution:
    """Find rest and constraint violations in assignment uploads.

    Stored assignments are claim holders if flagged ``named``, and fixed constraints otherwise.
    Only rows where ``found`` is true are checked directly. The others are checked via claims only.
    """
    initial = _with_stored_turn(stored.filter("named"))
    nearby_unchanged = stored.filter("near AND NOT named")
    columns = ["begin", "end", "found", "freed", *(["given"] if has_conditions else [])]
    assignments = df.select("turn", *ASSIGNMENT_KEY, *columns).filter(
        all_not_null(*ASSIGNMENT_KEY)
    )
    if corrected:
        assignments = assignments.distinct()
    versions = union_all([initial, assignments])
    rest_ranges = build_rest_ranges(versions, corrected).withColumn(
        "sees_own", lit(not corrected)
    )
    key_ranges = _build_marker_range(
        versions, _existence_resource(ASSIGNMENT_KEY), needs="NOT freed", takes="true"
    )
    if has_conditions:
        rest_ranges = rest_ranges.withColumn("sees_peers", lit(corrected))
        key_ranges = union_all([key_ranges, _build_conditional_claims(df)])
    return _find_violations(
        ASSIGNMENT_KEY,
        offenders={
            REST_ERROR: rest_violators(
                assignments.filter("found"), nearby_unchanged, corrected
            ),
            CONSTRAINT_ERROR: find_invalid_or_duplicate(
                df.filter("found"), ASSIGNMENT_KEY
            ),
        },
        stretches={REST_ERROR: rest_ranges, CONSTRAINT_ERROR: key_ranges},
        removed=_get_old_assignments(df.filter("removes")) if corrected else None,
    )


def _build_assignment_history(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the add (``held``) and remove events for each referenced assignment.

    Within a turn, an add takes precedence over a remove.
    """
    applied = validated.filter("error_code IS NULL AND found")
    additions = union_all([_with_stored_turn(stored.filter("named")), applied]).select(
        "turn", *ASSIGNMENT_KEY, "batch_no"
    )
    removals = _get_old_assignments(applied.filter("removes"))
    return union_all(
        [
            additions.withColumn("held", lit(True)),
            removals.withColumn("held", lit(False)),
        ]
    )


def _write_assignments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    action: str,
    corrected: bool,
) -> DataFrame:
    """Validate and apply assignment inserts or updates, and publish the result.

    An update applies only if its old key is ``found``, which can depend on earlier uploads. Such
    rows make conditional claims, so all uploads are validated once, even with chained dependencies.
    """
    db = open_database(spark, source)
    is_update = action == "update"
    shift_spans = select_spans(db.shifts)
    changes = _get_upload_rows(db, "shift_assignments", action)
    changes = lookup_join(
        changes, shift_spans.withColumn("scheduled", lit(True)), "shift_id"
    )
    incoming = checkpoint(
        flag_key_exists(changes, db.employees, "employee_id", "employed").withColumns(
            {
                "valid": expr("employed AND scheduled IS TRUE"),
                "removes": lit(is_update and corrected),
            }
        )
    )
    referenced = (
        union_all([incoming, _get_old_assignments(incoming)]) if is_update else incoming
    )
    stored = lookup_join(
        db.shift_assignments.filter(all_not_null(*ASSIGNMENT_KEY)).distinct(),
        shift_spans,
        "shift_id",
    )
    stored = flag_key_exists(
        stored, referenced.select(*ASSIGNMENT_KEY).distinct(), ASSIGNMENT_KEY, "named"
    )
    stored = checkpoint(
        mark_near(stored, incoming, "employee_id", MAX_REST_CONFLICT_GAP)
    )

    changes = incoming.selectExpr("*", "true AS found", "false AS freed")
    has_conditions = False
    if is_update:
        changes = _with_conditions(incoming, stored)
        changes, has_conditions = measured(checkpoint, changes, count("given") > 0)
    if has_conditions:
        stored = stored.withColumnRenamed("near", "near_any")
        stored = mark_near(
            stored,
            changes.filter(all_not_null("given")),
            "employee_id",
            MAX_REST_CONFLICT_GAP,
        )
        flags = {"named": expr("named OR near"), "near": col("near_any")}
        stored = checkpoint(stored.withColumns(flags).drop("near_any"))
    candidates = changes.filter("found IS NOT FALSE")
    violations, met_conditions = _find_assignment_violations(
        candidates, stored, corrected, has_conditions
    )
    if has_conditions:
        with_resource = changes.withColumn("resource", col("given")[0])
        changes = flag_key_exists(
            with_resource, met_conditions, ["turn", "resource"], "met"
        )
        changes = changes.withColumn("found", coalesce("found", "met"))
    validated = _with_error_codes(
        changes, violations, ASSIGNMENT_KEY, _ASSIGNMENT_ERRORS
    )

    latest = F.max(struct("turn", "held", "batch_no")).alias("last")
    referenced = (
        _build_assignment_history(validated, stored)
        .groupBy(*ASSIGNMENT_KEY)
        .agg(latest)
        .filter("last.held")
    )
    table = union_all(
        [
            stored.filter("NOT named"),
            referenced.select(*ASSIGNMENT_KEY, "last.batch_no"),
        ]
    )
    table = table.select(*ASSIGNMENT_KEY, "batch_no")
    return _publish(
        db, Output(spark, output_dir), "shift_assignments", table, validated
    )


def admit_assignments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Apply assignment inserts in upload order, and return the final deduplicated table.

    An upload is rejected with 51002 if it violates the rest rule; otherwise with ``constraint`` if
    a row references an unknown employee or shift, or its key already exists or is duplicated.
    """
    return _write_assignments(spark, source, output_dir, "insert", corrected)


def admit_assignments_corrected(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert assignments, requiring eight hours of rest around both stored and incoming shifts."""
    return admit_assignments(spark, source, output_dir, corrected=True)


def update_assignments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Apply assignment updates as inserts, keeping the old assignments.

    The old assignment still counts for the rest rule. Rows whose old key is missing are skipped.
    """
    return _write_assignments(spark, source, output_dir, "update", corrected)


def update_assignments_corrected(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete each upload's old assignments, then insert its new ones subject to the rest rule."""
    return update_assignments(spark, source, output_dir, corrected=True)


def delete_assignments(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply the roster feed's assignment deletes, and return the remaining assignments.

    No foreign key references an assignment, so deletes are never rejected. Deleting a missing
    assignment is a no-op.
    """
    db = open_database(spark, source)
    deleted = filter_roster_changes(
        db.roster_changes, "shift_assignments", "delete"
    ).select(*ASSIGNMENT_KEY)
    remaining = lookup_join(
        db.shift_assignments, deleted.distinct(), ASSIGNMENT_KEY, "anti"
    )
    output = Output(spark, output_dir).publish({"shift_assignments": remaining})
    return output.read("shift_assignments")
