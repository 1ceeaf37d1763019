"""Analyze dependencies between warehouses that share employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from shelfshift.operators.components import connected_components
from shelfshift.operators.joins import lookup_join, find_duplicate_groups, union_all
from shelfshift.plans.roster.duty import get_known_employee_assignments
from shelfshift.sources.tables import Database, Source, open_database


def _get_employee_warehouses(db: Database) -> DataFrame:
    """Return distinct employee-warehouse pairs linked by an assignment, excluding unknown ids."""
    shift_warehouses = lookup_join(
        db.shifts.select("shift_id", "storage_id"), db.warehouses, "storage_id", "semi"
    )
    assignments = lookup_join(
        get_known_employee_assignments(db), shift_warehouses, "shift_id", "inner"
    )
    return assignments.select("employee_id", "storage_id").distinct()


def staff_sharing_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of warehouses that share employees and must be planned together.

    Each of an employee's warehouses is linked only to the one with the lowest id. This yields the
    same components as linking all pairs, with just one edge per employee-warehouse pair.
    """
    db = open_database(spark, source)
    employee_warehouses = _get_employee_warehouses(db)
    anchors = employee_warehouses.groupBy("employee_id").agg(
        F.min("storage_id").alias("anchor")
    )
    edges = lookup_join(employee_warehouses, anchors, "employee_id").selectExpr(
        "anchor AS a", "storage_id AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "storage_id")
    groups = find_duplicate_groups(components, ["component"], "storage_id")
    return db.warehouses.join(groups, "storage_id", "left").select(
        "storage_id",
        coalesce("first_id", "storage_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def warehouse_closure_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows blocking each warehouse's deletion and the employees who work only there.

    Row counts include duplicate and invalid rows, since those also block a delete.
    """
    db = open_database(spark, source)
    employee_warehouses = _get_employee_warehouses(db)
    count_inputs = {
        "stock_rows": db.stock_levels,
        "shift_rows": db.shifts,
        "assignment_rows": lookup_join(
            db.shift_assignments, db.shifts, "shift_id", "inner"
        ),
        "employee_count": employee_warehouses,
        "stranded_count": employee_warehouses.groupBy("employee_id")
        .agg(F.min("storage_id").alias("storage_id"), count("*").alias("workplaces"))
        .filter("workplaces = 1"),
    }
    counts = (
        union_all(
            df.select("storage_id", lit(1).alias(name))
            for name, df in count_inputs.items()
        )
        .groupBy("storage_id")
        .agg(*(count(name).alias(name) for name in count_inputs))
    )
    impact = db.warehouses.select("storage_id").join(counts, "storage_id", "left")
    return impact.fillna(0, list(count_inputs))
