"""Audit a table by diffing two snapshots and attributing the differences to principals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from shelfshift.model import (
    DENIED,
    EMPLOYEES,
    EXTRACT_DATE,
    MASTER_TABLES,
    STORED_TABLES,
    Table,
)
from shelfshift.operators.joins import lookup_join
from shelfshift.operators.snapshots import diff_snapshots
from shelfshift.plans.access.gate import with_permitted
from shelfshift.plans.writes.changes import typed_changes
from shelfshift.sources.outputs import open_published
from shelfshift.sources.tables import Source, open_database

PROTECTED_COLUMNS = {EMPLOYEES.name: ("birth_date", "hire_date")}


def snapshot_diff(
    spark: SparkSession,
    source: Source,
    newer: Source,
    table: str = EMPLOYEES.name,
    key: str | None = None,
    protected: str | None = None,
) -> DataFrame:
    """Return the added rows, removed rows and changed values between two snapshots of a table.

    ``newer`` is another directory of tables or a job's output directory. ``key`` and ``protected``
    are comma-separated column lists. ``key`` defaults to the stored table's key. For employees,
    ``protected`` defaults to the birth and hire dates, whose edits are flagged in ``is_protected``.
    """
    keys_by_table = {
        stored_table.name: stored_table.key for stored_table in STORED_TABLES
    }
    return diff_snapshots(
        open_database(spark, source)[table],
        open_published(spark, newer)[table],
        key.split(",") if key else keys_by_table.get(table, ()),
        protected.split(",") if protected else PROTECTED_COLUMNS.get(table, ()),
    )


def trace_changes(
    spark: SparkSession,
    source: Source,
    newer: Source,
    table: str = EMPLOYEES.name,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Reconcile a master table's snapshot diff against the feed of manually entered changes.

    Returns one row per changed value, and one with a null ``column_name`` per added or removed row.
    A changed value matches an update of that row to exactly that value, a removed row matches a
    delete, and an added row matches an insert of all its values.

    ``status`` is ``permitted`` if any matching change came from an authorized principal, and
    ``denied`` if none did. ``change_id`` and ``principal`` identify the latest match with that
    status. A difference with no match bypassed the feed and is ``unexplained``. A change can match
    even if its statement was invalid, and one insert can match any number of identical rows.
    """
    master_table = next(
        (candidate for candidate in MASTER_TABLES if candidate.name == table), None
    )
    if not master_table:
        raise ValueError(
            f"table must be one of {', '.join(t.name for t in MASTER_TABLES)}"
        )
    db = open_database(spark, source)
    findings = _diff_to_findings(snapshot_diff(spark, db, newer, table), master_table)
    changes = typed_changes(with_permitted(db).master_changes, master_table, today)
    best_match = F.max(
        struct("permitted", "statement_id", "change_id", "principal")
    ).alias("cause")
    causes = (
        _expected_findings(changes, master_table)
        .groupBy(_change_signature(master_table))
        .agg(best_match)
    )
    status = (
        when(isnull("cause"), "unexplained")
        .when(col("cause.permitted"), "permitted")
        .otherwise(DENIED)
    )
    return lookup_join(
        findings.select("*", _change_signature(master_table)), causes, "effect"
    ).select(
        *findings.drop("cells").columns,
        status.alias("status"),
        "cause.change_id",
        "cause.principal",
    )


def _change_signature(table: Table) -> Column:
    """Build a JSON join key that matches a difference to exactly the changes that explain it."""
    row_id = when(col("kind") != "added", col(table.id)).alias("id")
    cells = when(col("kind") != "removed", col("cells")).alias("cells")
    return to_json(struct("kind", row_id, cells)).alias("effect")


def _diff_to_findings(diff: DataFrame, table: Table) -> DataFrame:
    """Return one row per changed value, added row or removed row, with new values in ``cells``."""

    def value_if_changed(name: str) -> Column:
        return when(col("kind") == "changed", col(name))

    cell = struct(col("column_name").alias("name"), col("new_value").alias("value"))
    diff_cells = diff.withColumns(
        {"cell": cell, "column_name": value_if_changed("column_name")}
    )
    return diff_cells.groupBy(table.id, "column_name", "kind").agg(
        *(
            F.max(value_if_changed(name)).alias(name)
            for name in ("old_value", "new_value")
        ),
        bool_or("is_protected").alias("is_protected"),
        sort_array(collect_list("cell")).alias("cells"),
    )


def _expected_findings(changes: DataFrame, table: Table) -> DataFrame:
    """Return the findings each change could produce. An update yields one per column it sets."""
    cells = (
        struct(lit(name).alias("name"), col(name).cast("string").alias("value"))
        for name in sorted(table.columns[1:])
    )
    written_cells = F.filter(
        array(*cells), lambda cell: array_contains("set_columns", cell["name"])
    )
    kind_sql = """CASE action WHEN 'insert' THEN 'added' WHEN 'update' THEN 'changed'
                          WHEN 'delete' THEN 'removed' END"""
    findings = changes.withColumns(
        {"kind": expr(kind_sql), "cells": written_cells}
    ).dropna(subset="kind")
    cell_groups_sql = (
        "if(kind = 'changed', transform(cells, cell -> array(cell)), array(cells))"
    )
    return findings.withColumn("cells", explode(expr(cell_groups_sql)))
