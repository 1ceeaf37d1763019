"""Evaluate a backlog of roster inserts as if the writes ran sequentially.

The backlog can be arbitrarily large, so writes are evaluated in bulk rather than in a loop. Each is
first validated against the stored tables and its own rows. Conflicts between writes are then
resolved by :mod:`shelfshift.operators.claims`. The standard scheduling rules apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
)

from shelfshift.model import (
    ACCEPTED,
    CONSTRAINT_ERROR,
    OVERLAP_ERROR,
    REST_ERROR,
    SHIFTS,
)
from shelfshift.operators.claims import (
    SPAN_COLUMNS,
    failed_claims,
    resource,
    build_resource_claims,
)
from shelfshift.operators.joins import (
    all_not_null,
    lookup_join,
    flag_key_exists,
    union_all,
)
from shelfshift.plans.quality.rules import first_by_precedence
from shelfshift.plans.roster.duty import (
    ASSIGNMENT_KEY,
    has_valid_length,
    filter_roster_changes,
    select_spans,
    with_span,
)
from shelfshift.plans.roster.rules import (
    MAX_REST_CONFLICT_GAP,
    filter_near,
    build_overlap_claims,
    overlap_violators,
    build_rest_claims,
    rest_violators,
)
from shelfshift.session import checkpoint, scratch_table
from shelfshift.sources.tables import Database, Source, open_database


def resolve_turn_outcomes(
    rows: DataFrame, offenders: dict[str, DataFrame], claims: dict[str, DataFrame]
) -> DataFrame:
    """Return the ``outcome`` and ``row_count`` of each write, identified by ``turn``.

    ``offenders`` holds the writes that fail regardless of other writes, and ``claims`` the resources
    that writes contend for. Both are keyed by error code, in order of precedence. A failed write
    reserves nothing, so its claims are checked only if they could yield a higher-precedence error.
    """

    def union_with_error_codes(
        dfs_by_error: dict[str, DataFrame], *columns: str
    ) -> DataFrame:
        return union_all(
            df.select(*columns, lit(error).alias("error"))
            for error, df in dfs_by_error.items()
        )

    def get_error_rank(error_column: str) -> Column:
        return array_position(lit(list(offenders)), col(error_column))

    first_error = first_by_precedence("error", list(offenders))
    # Materialize as a table so Spark knows its size and, if it is small, avoids shuffling the claims.
    failed_turns = (
        union_with_error_codes(offenders, "turn")
        .groupBy("turn")
        .agg(first_error.alias("error"))
    )
    failed_turns = scratch_table(failed_turns)
    pending_claims = union_with_error_codes(
        claims, "turn", *SPAN_COLUMNS, "needs", "takes"
    )
    pending_claims = lookup_join(
        pending_claims, failed_turns.withColumnRenamed("error", "failed_as"), "turn"
    )
    is_valid = isnull("failed_as")
    pending_claims = pending_claims.filter(
        is_valid
        | (col("needs") & (get_error_rank("error") < get_error_rank("failed_as")))
    )
    rejected_claims = failed_claims(
        pending_claims.withColumn("takes", col("takes") & is_valid).drop("failed_as")
    )
    outcome = coalesce(first_error, lit(ACCEPTED))
    return (
        union_all(
            [rows.select("turn"), failed_turns, rejected_claims.select("turn", "error")]
        )
        .groupBy("turn")
        .agg(outcome.alias("outcome"), count_if(isnull("error")).alias("row_count"))
    )


def find_invalid_or_duplicate(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return the ``turn`` and ``key`` of rows that are not ``valid`` or are duplicated on both."""
    key_validity = rows.groupBy("turn", *key).agg(
        expr("count(*) = 1 AND bool_and(valid) AS fine")
    )
    return key_validity.filter("NOT fine")


def evaluate_shift_inserts(inserts: DataFrame, db: Database) -> DataFrame:
    """Evaluate deduplicated shift ``inserts``. Rows sharing a ``turn`` form one write."""
    inserts = inserts.select("turn", "change_id", *SHIFTS.columns)
    flagged = flag_key_exists(inserts, db.warehouses, "storage_id", "placed")
    flagged = flag_key_exists(with_span(flagged), db.shifts, "shift_id", "held")
    is_valid = (
        all_not_null("shift_id") & has_valid_length() & expr("placed AND NOT held")
    )
    rows = checkpoint(flagged.withColumn("valid", is_valid))
    valid_rows = rows.filter("valid")
    existing = filter_near(
        select_spans(db.shifts, "storage_id"), valid_rows, "storage_id"
    )
    return resolve_turn_outcomes(
        rows,
        offenders={
            CONSTRAINT_ERROR: find_invalid_or_duplicate(rows, ["shift_id"]),
            OVERLAP_ERROR: overlap_violators(valid_rows, existing),
        },
        claims={
            CONSTRAINT_ERROR: build_resource_claims(valid_rows, resource("shift_id")),
            OVERLAP_ERROR: build_overlap_claims(valid_rows),
        },
    )


def evaluate_assignment_inserts(
    inserts: DataFrame, db: Database, new_shifts: DataFrame | None = None
) -> DataFrame:
    """Evaluate deduplicated assignment ``inserts``. Rows sharing a ``turn`` form one write.

    ``new_shifts`` become visible at their own ``turn``, interleaved with the writes. Existing
    assignments that reference a new shift take effect from that turn onward.
    """
    shifts = select_spans(db.shifts).withColumn("since", lit(None).cast("bigint"))
    if new_shifts is not None:
        shifts = union_all(
            [
                shifts,
                select_spans(new_shifts, "turn").withColumnRenamed("turn", "since"),
            ]
        )
    incoming = lookup_join(
        inserts.select("turn", "change_id", *ASSIGNMENT_KEY),
        shifts.withColumn("scheduled", lit(True)),
        "shift_id",
        where=expr("since IS NULL OR since < turn"),
    )
    incoming = checkpoint(
        flag_key_exists(incoming, db.employees, "employee_id", "employed")
    )
    existing = lookup_join(db.shift_assignments, shifts, "shift_id")
    existing = checkpoint(
        filter_near(existing, incoming, "employee_id", MAX_REST_CONFLICT_GAP).distinct()
    )
    rows = flag_key_exists(incoming, existing, ASSIGNMENT_KEY, "held").withColumn(
        "valid", expr("scheduled IS NOT NULL AND employed AND NOT held")
    )
    activated_bookings = existing.filter(all_not_null("since")).withColumnRenamed(
        "since", "turn"
    )
    return resolve_turn_outcomes(
        incoming,
        offenders={
            REST_ERROR: rest_violators(incoming, existing.filter("since IS NULL")),
            CONSTRAINT_ERROR: find_invalid_or_duplicate(rows, ASSIGNMENT_KEY),
        },
        claims={
            REST_ERROR: union_all(
                [
                    build_rest_claims(incoming),
                    build_rest_claims(activated_bookings).filter("takes"),
                ]
            ),
            CONSTRAINT_ERROR: build_resource_claims(
                incoming, resource(*ASSIGNMENT_KEY)
            ),
        },
    )


def _get_insert_statements(db: Database, table_name: str) -> DataFrame:
    inserts = filter_roster_changes(db.roster_changes, table_name, "insert").distinct()
    return inserts.withColumnRenamed("statement_id", "turn")


def replay_shift_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Replay shift insert statements in id order and return the outcome of each.

    A ``constraint`` error takes precedence over 51001. Rejected statements do not block later ones.
    """
    db = open_database(spark, source)
    outcomes = evaluate_shift_inserts(_get_insert_statements(db, "shifts"), db)
    return outcomes.withColumnRenamed("turn", "statement_id")


def replay_assignment_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Replay assignment insert statements in id order and return the outcome of each.

    Error 51002 takes precedence over ``constraint``. Rejected statements do not block later ones.
    """
    db = open_database(spark, source)
    outcomes = evaluate_assignment_inserts(
        _get_insert_statements(db, "shift_assignments"), db
    )
    return outcomes.withColumnRenamed("turn", "statement_id")
