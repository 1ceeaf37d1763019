"""Merge duplicate employee records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, count_if, expr, lit, struct, xxhash64

from shelfshift.functions.clock import MINUTES_PER_DAY, to_period_index
from shelfshift.operators.claims import resource
from shelfshift.operators.intervals import count_nearby_intervals, join_nearby_intervals
from shelfshift.operators.joins import all_not_null, lookup_join, union_all
from shelfshift.operators.skew import salted_join
from shelfshift.plans.quality.checks import duplicate_employees
from shelfshift.plans.roster.duty import ASSIGNMENT_KEY, select_spans
from shelfshift.plans.roster.rules import MAX_REST_CONFLICT_GAP
from shelfshift.session import checkpoint, measured, scratch_table
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import Source, open_database


def _merge_assignments(assignment_spans: DataFrame) -> DataFrame:
    """Deduplicate assignments by merged employee and shift, adding ``anchor`` and ``bundle``.

    Of the employee's original ids assigned to the shift, the anchor is the one with the most
    assignments. A bundle groups one day's shifts that share exactly the same set of original ids.
    """
    assignment_counts = assignment_spans.groupBy("entered_id").count()
    id_set_hashes = (bit_xor(xxhash64(lit(seed), "entered_id")) for seed in range(2))
    return (
        lookup_join(assignment_spans, assignment_counts, "entered_id")
        .groupBy(*ASSIGNMENT_KEY, "begin", "end")
        .agg(
            F.max(struct("count", "entered_id"))["entered_id"].alias("anchor"),
            (count("*") > 1).alias("is_shared"),
            resource(*id_set_hashes, to_period_index("begin", MINUTES_PER_DAY)).alias(
                "bundle"
            ),
        )
    )


def _find_non_anchor_bundles(
    merged: DataFrame, assignment_spans: DataFrame
) -> DataFrame:
    """Join each assignment to every nearby ``other_bundle`` with one of its ids but not its anchor."""
    bundle_members = (
        lookup_join(assignment_spans, merged.drop("begin", "end"), ASSIGNMENT_KEY)
        .groupBy("entered_id", "bundle", "anchor")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    )
    bundle_members, max_duration = measured(
        checkpoint, bundle_members, expr("max(end - begin)")
    )
    non_anchors = bundle_members.filter("entered_id != anchor")
    nearby = join_nearby_intervals(
        non_anchors, bundle_members, ["entered_id"], MAX_REST_CONFLICT_GAP, max_duration
    )
    nearby = nearby.select("bundle", "anchor", "other_bundle").distinct()
    anchor_keys = {"anchor": "entered_id", "other_bundle": "bundle"}
    nearby = lookup_join(
        nearby, bundle_members.select("entered_id", "bundle"), anchor_keys, "anti"
    )
    return salted_join(merged, checkpoint(nearby.drop("anchor")), ["bundle"])


def _count_merge_conflicts(assignments: DataFrame, shifts: DataFrame) -> DataFrame:
    """Count each merged assignment's rest conflicts with shifts that share no original id with it.

    Uses a sweep line to avoid a pairwise join of shifts: count all the merged employee's nearby
    shifts, then subtract the anchor's and those shared only through the assignment's other ids.
    """
    shift_spans = select_spans(shifts).filter(all_not_null("begin", "end"))
    assignment_spans = checkpoint(
        lookup_join(assignments.distinct(), shift_spans, "shift_id", "inner")
    )
    merged, shared_count = measured(
        checkpoint, _merge_assignments(assignment_spans), count_if("is_shared")
    )

    def with_scope(df: DataFrame, scope: str, column: str, sign: int = 1) -> DataFrame:
        scope_key = resource(lit(scope), column).alias("scope")
        return df.select(
            *ASSIGNMENT_KEY, "begin", "end", scope_key, lit(sign).alias("sign")
        )

    probes = [
        with_scope(merged, "person", "employee_id"),
        with_scope(merged, "id", "anchor", -1),
    ]
    targets = [
        with_scope(merged, "person", "employee_id"),
        with_scope(assignment_spans, "id", "entered_id"),
    ]
    if shared_count:
        probes.append(
            with_scope(
                _find_non_anchor_bundles(merged, assignment_spans),
                "bundle",
                "other_bundle",
                -1,
            )
        )
        targets.append(with_scope(merged, "bundle", "bundle"))
    counts = count_nearby_intervals(
        union_all(probes), union_all(targets), ["scope"], "near", MAX_REST_CONFLICT_GAP
    )
    return counts.groupBy(*ASSIGNMENT_KEY).agg(
        expr("sum(sign * near) AS hidden_conflicts")
    )


def merge_employees(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate employees, keeping each one's lowest id and reassigning their shifts to it.

    Returns the resulting distinct assignments. ``moved`` flags those that are new to the retained
    id, and ``hidden_conflicts`` counts the shifts under eight hours away that the rest rule missed
    because of the duplicate records. Conflicting assignments are not removed. Publishes together
    ``employees``, ``shift_assignments``, the ``merged_ids`` mapped to their ``kept_id``, and the
    assignments with a null key as ``quarantine``.
    """
    db = open_database(spark, source)
    id_mapping = duplicate_employees(spark, db).selectExpr(
        "employee_id", "first_id AS kept_id"
    )
    id_mapping = scratch_table(id_mapping)
    merged_ids = id_mapping.filter("employee_id != kept_id")
    assignments = lookup_join(
        db.shift_assignments.filter(all_not_null(*ASSIGNMENT_KEY)),
        id_mapping,
        "employee_id",
    )
    assignments = assignments.selectExpr(
        "coalesce(kept_id, employee_id) AS employee_id",
        "shift_id",
        "employee_id AS entered_id",
        "kept_id",
    )
    conflict_counts = _count_merge_conflicts(
        assignments.filter(all_not_null("kept_id")), db.shifts
    )
    merged_assignments = checkpoint(
        assignments.groupBy(*ASSIGNMENT_KEY)
        .agg(expr("bool_and(entered_id != employee_id) AS moved"))
        .join(conflict_counts, ASSIGNMENT_KEY, "left")
        .fillna(0, ["hidden_conflicts"])
    )
    Output(spark, output_dir).publish(
        {
            "employees": db.employees.join(merged_ids, "employee_id", "anti"),
            "shift_assignments": merged_assignments.select(*ASSIGNMENT_KEY),
            "merged_ids": merged_ids,
            "quarantine": db.shift_assignments.filter(~all_not_null(*ASSIGNMENT_KEY)),
        }
    )
    return merged_assignments
