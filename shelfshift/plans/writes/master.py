"""Insert, update and delete master data from the manually entered change feed.

Statements are atomic: one invalid row rejects the whole statement. Each job publishes the new table
and a ``quarantine`` with all rows of the rejected statements, each listing its ``broken_rules``.
The output is deterministic, so a rerun on the same input gives the same rows and ids. Permissions
are checked separately, by :func:`shelfshift.plans.access.gate.authorize_writes`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfshift.functions.literals import literal_text
from shelfshift.functions.text import comparison_key
from shelfshift.model import (
    ACCEPTED,
    CONSTRAINT_ERROR,
    EMPLOYEES,
    EXTRACT_DATE,
    JOB_POSITIONS,
    MASTER_TABLES,
    OVERLAP_ERROR,
    PRODUCTS,
    SHIFTS,
    WAREHOUSES,
    Table,
    get_child_tables,
)
from shelfshift.operators.claims import resource, build_resource_claims
from shelfshift.operators.holdings import STORED_TURN, failed_holdings
from shelfshift.operators.joins import (
    all_not_null,
    lookup_join,
    flag_key_exists,
    find_duplicate_groups,
    union_all,
)
from shelfshift.operators.numbering import add_row_numbers
from shelfshift.plans.quality.rules import matching_names, parent_rules, with_parents
from shelfshift.plans.roster.duty import has_valid_length, shift_minutes, select_spans
from shelfshift.plans.roster.rules import (
    filter_near,
    build_overlap_claims,
    overlap_violators,
)
from shelfshift.plans.writes.backlog import resolve_turn_outcomes
from shelfshift.plans.writes.changes import (
    SUBMISSION,
    apply_writes,
    literal_rules,
    mark_rejected,
    sets,
    typed_changes,
)
from shelfshift.session import checkpoint, scratch_table
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import Database, Source, open_database

_SUBMISSION_ORDER = ["statement_id", "change_id"]


def _validate_changes(
    db: Database, table: Table, action: str, today: date
) -> DataFrame:
    """Return the typed changes with their row-level violations in ``broken_rules``."""
    changes = typed_changes(db.master_changes, table, today, action)
    rules = {**literal_rules(table, today), **parent_rules(table)}
    validated = with_parents(changes, table, db).withColumn(
        "broken_rules", matching_names(rules)
    )
    return checkpoint(validated.select(*changes.columns, "broken_rules"))


def _mark_rejected(
    changes: DataFrame, existing: DataFrame, table: Table, action: str
) -> DataFrame:
    """Add the ``rejected`` flag and record uniqueness violations as the ``taken`` rule.

    Uniqueness is checked at the end of each statement, so only the last name it sets for a row
    counts, and rows may swap names. A rename frees the old name for later statements.
    """
    unique_column = table.unique_column
    if not unique_column:
        return mark_rejected(changes)
    row_key = (
        resource(lit("new"), "change_id") if action == "insert" else resource(table.id)
    )
    name_key = comparison_key(unique_column)
    latest_name = F.max(struct("change_id", name_key.alias("name"))).alias("last")
    new_names = (
        changes.filter(sets(unique_column))
        .groupBy(col("statement_id").alias("turn"), row_key.alias("holder"))
        .agg(latest_name)
        .select("turn", "holder", "last.*")
    )
    duplicates = find_duplicate_groups(new_names, ["turn", "name"], "change_id").select(
        "turn", "change_id"
    )
    invalid = changes.filter("size(broken_rules) > 0").selectExpr(
        "statement_id AS turn"
    )
    known_failures = scratch_table(union_all([duplicates, invalid]))

    existing_names = existing.select(
        lit(STORED_TURN).alias("turn"),
        resource(table.id).alias("holder"),
        name_key.alias("name"),
    )
    claims = build_resource_claims(
        union_all([existing_names, new_names]),
        col("name"),
        needs=all_not_null("change_id"),
    )
    conflicts = failed_holdings(
        claims.withColumn("sees_own", lit(False)), known_failures
    )
    failures = scratch_table(
        known_failures.union(conflicts.select(*known_failures.columns))
    )
    flagged = flag_key_exists(
        changes, failures.select("change_id").distinct(), "change_id", "taken"
    )
    flagged = flag_key_exists(
        flagged,
        failures.select("turn").distinct(),
        {"statement_id": "turn"},
        "rejected",
    )
    broken_rules = when(
        col("taken"), array_append("broken_rules", f"{unique_column}:taken")
    )
    return checkpoint(
        flagged.withColumn("broken_rules", coalesce(broken_rules, "broken_rules")).drop(
            "taken"
        )
    )


def _assign_new_ids(
    accepted: DataFrame, existing: DataFrame, table: Table
) -> DataFrame:
    """Return each insert's ``change_id`` and row, with consecutive ids after the current maximum."""
    next_id = existing.agg(coalesce(F.max(table.id) + 1, lit(1))).first()[0]
    rows = accepted.select(*_SUBMISSION_ORDER, *table.columns)
    return add_row_numbers(rows, _SUBMISSION_ORDER, table.id, next_id).select(
        "change_id", *table.columns
    )


def _quarantine(changes: DataFrame, table: Table) -> DataFrame:
    return changes.filter("rejected").drop(
        "rejected", *(field.name for field in table.attributes)
    )


def insert_rows(
    spark: SparkSession,
    source: Source,
    table: Table,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Append the accepted inserts to ``table``, and return them with their ``change_id``.

    They get consecutive ids after the maximum existing id, ordered by statement and change.
    Rejected rows do not consume ids or reserve unique names.
    """
    db = open_database(spark, source)
    existing = db[table.name]
    changes = _mark_rejected(
        _validate_changes(db, table, "insert", today), existing, table, "insert"
    )
    accepted = _assign_new_ids(changes.filter("NOT rejected"), existing, table)
    appended = union_all([existing, accepted.drop("change_id")])
    Output(spark, output_dir).publish(
        {table.name: appended, "quarantine": _quarantine(changes, table)}
    )
    return accepted


def insert_positions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert job positions. Name and salary are nullable, but must be valid if provided."""
    return insert_rows(spark, source, JOB_POSITIONS, output_dir)


def insert_employees(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Insert employees who are at least 18 as of ``today``, which is also the default hire date."""
    return insert_rows(spark, source, EMPLOYEES, output_dir, today)


def insert_products(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert catalogue products, rounding their measurements and enforcing unique names."""
    return insert_rows(spark, source, PRODUCTS, output_dir)


def insert_warehouses(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert warehouses, enforcing unique addresses."""
    return insert_rows(spark, source, WAREHOUSES, output_dir)


def insert_shifts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert manually entered shifts, and return each with its statement's ``outcome`` and new id.

    A statement fails as ``constraint`` if a time cannot be parsed, a duration is not 8 to 24 hours
    or a warehouse is unknown. Otherwise it fails as 51001 if one of its shifts begins or ends within
    another that already exists, was accepted earlier or is in the same statement. Accepted rows get
    consecutive ids. Publishes ``shifts``, and the rejected statements with their raw text as
    ``quarantine``.
    """
    db = open_database(spark, source)
    changes = _validate_changes(db, SHIFTS, "insert", EXTRACT_DATE)
    candidates = changes.withColumns(
        {"turn": col("statement_id"), "shift_id": col("change_id")}
    )
    valid_spans = select_spans(
        candidates.filter("size(broken_rules) = 0"), "storage_id", "turn"
    )
    existing_spans = filter_near(
        select_spans(db.shifts, "storage_id"), valid_spans, "storage_id"
    )
    violations = {
        CONSTRAINT_ERROR: candidates.filter("size(broken_rules) > 0"),
        OVERLAP_ERROR: overlap_violators(valid_spans, existing_spans),
    }
    outcomes = resolve_turn_outcomes(
        candidates,
        violations,
        claims={OVERLAP_ERROR: build_overlap_claims(valid_spans)},
    )
    resolved = checkpoint(
        lookup_join(changes, outcomes.drop("row_count"), {"statement_id": "turn"})
    )
    resolved = resolved.withColumn("rejected", col("outcome") != ACCEPTED)

    accepted = _assign_new_ids(resolved.filter("NOT rejected"), db.shifts, SHIFTS)
    appended = union_all([db.shifts, accepted.drop("change_id")])
    Output(spark, output_dir).publish(
        {"shifts": appended, "quarantine": _quarantine(resolved, SHIFTS)}
    )
    report_parts = [
        accepted.withColumn("outcome", lit(ACCEPTED)),
        resolved.filter("rejected").drop("shift_id"),
    ]
    return union_all(report_parts).select(
        "change_id", "outcome", "shift_id", "storage_id", "begin_ts", "end_ts"
    )


def _update_rows(
    spark: SparkSession,
    source: Source,
    table: Table,
    output_dir: str | None,
    today: date,
) -> DataFrame:
    db = open_database(spark, source)
    changes = _validate_changes(db, table, "update", today)
    matched = lookup_join(changes, db[table.name], table.id, "semi")
    flagged = _mark_rejected(matched, db[table.name], table, "update")
    accepted = flagged.filter("NOT rejected")
    updated = checkpoint(
        apply_writes(db[table.name], accepted, table, _SUBMISSION_ORDER)
    )
    Output(spark, output_dir).publish(
        {
            table.name: updated.drop("write_count"),
            "quarantine": _quarantine(flagged, table),
        }
    )
    return updated.withColumnRenamed("write_count", "update_count")


def update_employees(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Apply partial updates to employees, and return all employees with their ``update_count``.

    Only the values that a change sets are validated, and each column takes its last accepted value.
    Changes to employees who do not exist are skipped.
    """
    return _update_rows(spark, source, EMPLOYEES, output_dir, today)


def update_positions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update job position names and salaries, with the same semantics as :func:`update_employees`.

    Both columns are nullable, so an explicit null clears the value.
    """
    return _update_rows(spark, source, JOB_POSITIONS, output_dir, EXTRACT_DATE)


def update_products(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply partial updates to products, as :func:`update_employees` does, enforcing unique names.

    Products may swap names within a statement, and a rename frees the old name for later ones.
    """
    return _update_rows(spark, source, PRODUCTS, output_dir, EXTRACT_DATE)


def update_warehouses(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update warehouse addresses, enforcing uniqueness as :func:`update_products` does."""
    return _update_rows(spark, source, WAREHOUSES, output_dir, EXTRACT_DATE)


def delete_rows(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete master rows by id, rejecting statements that would orphan child rows.

    Returns each delete with ``blockers``, the number of rows referencing its target, and a
    ``status``: ``missing``, ``blocked``, ``rolled_back`` (its statement has a blocked row) or
    ``deleted``. All deletes are validated against the input tables, and none cascade. Publishes the
    five master tables, and all rows of the rejected statements as ``quarantine``.
    """
    db = open_database(spark, source)
    target_key = ["table_name", "row_id"]
    table_name = col("table_name")
    row_id = coalesce(*(when(table_name == t.name, col(t.id)) for t in MASTER_TABLES))
    deletes = (
        db.master_changes.filter("action = 'delete'")
        .filter(table_name.isin([table.name for table in MASTER_TABLES]))
        .select("change_id", "statement_id", "table_name", row_id.alias("row_id"))
        .distinct()
    )
    key_occurrences = union_all(
        db[source_table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS row_id",
            f"{source_table is table} AS itself",
        )
        for table in MASTER_TABLES
        for source_table in (table, *get_child_tables(table))
    )
    reference_counts = (
        key_occurrences.groupBy(*target_key)
        .agg(
            bool_or("itself").alias("exists"),
            count_if(~col("itself")).alias("blockers"),
        )
        .filter("exists")
    )
    validated = checkpoint(lookup_join(deletes, reference_counts, target_key))
    blocked_statements = (
        validated.filter("blockers > 0").select("statement_id").distinct()
    )
    status = (
        when(col("exists").isNull(), "missing")
        .when(col("blockers") > 0, "blocked")
        .when(col("statement_blocked"), "rolled_back")
        .otherwise("deleted")
    )
    flagged = flag_key_exists(
        validated, blocked_statements, "statement_id", "statement_blocked"
    )
    report_columns = [
        *target_key,
        status.alias("status"),
        zeroifnull("blockers").alias("blockers"),
    ]
    report = flagged.select("change_id", *report_columns)
    rejected = flagged.filter("statement_blocked").select(
        "change_id", "statement_id", *report_columns
    )

    def apply_deletes(table: Table) -> DataFrame:
        deleted = report.filter(
            (table_name == table.name) & (col("status") == "deleted")
        )
        return db[table.name].join(
            deleted.select("row_id").distinct().toDF(table.id), table.id, "anti"
        )

    tables = {table.name: apply_deletes(table) for table in MASTER_TABLES}
    Output(spark, output_dir).publish({**tables, "quarantine": rejected})
    return report


def stage_shift_literals(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse raw shift times into minute-precision timestamps and add a ``status`` to each row.

    The status is ``bad_time``, ``bad_length``, ``bad_warehouse`` or ``ok``. Rows are validated
    independently; overlaps are checked by :func:`insert_shifts`. Publishes the valid rows as
    ``staged_shifts`` and the invalid rows, with their raw text, as ``quarantine``.
    """
    db = open_database(spark, source)
    changes = typed_changes(db.master_changes, SHIFTS, EXTRACT_DATE, "insert")
    status = (
        when(~all_not_null("begin_ts", "end_ts"), "bad_time")
        .when(~has_valid_length(), "bad_length")
        .when(~col("storage_id_found"), "bad_warehouse")
        .otherwise("ok")
    )
    staged = checkpoint(with_parents(changes, SHIFTS, db).withColumn("status", status))
    shift_columns = ["storage_id", "begin_ts", "end_ts"]
    raw_columns = [
        literal_text("begin_ts").alias("begin_text"),
        literal_text("end_ts").alias("end_text"),
    ]
    Output(spark, output_dir).publish(
        {
            "staged_shifts": staged.filter("status = 'ok'").select(
                *SUBMISSION, *shift_columns
            ),
            "quarantine": staged.filter("status != 'ok'").select(
                *SUBMISSION, "storage_id", *raw_columns, "status"
            ),
        }
    )
    return staged.select(
        "change_id", *shift_columns, shift_minutes().alias("minutes"), "status"
    )
