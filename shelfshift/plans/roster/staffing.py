"""Find employees for upcoming unassigned shifts.

An employee is eligible for an open shift if they have worked in its warehouse and it leaves eight
hours of rest before and after each of their existing shifts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelfshift.functions.clock import MINUTES_PER_DAY, start_of_day, to_period_index
from shelfshift.model import EXTRACT_DATE
from shelfshift.operators.claims import (
    failed_claims,
    resource,
    build_interval_claims,
    build_resource_claims,
)
from shelfshift.operators.intervals import flag_nearby_intervals, join_nearby_intervals
from shelfshift.operators.joins import all_not_null, lookup_join, union_all
from shelfshift.operators.numbering import add_row_numbers
from shelfshift.plans.roster.duty import (
    build_bookings,
    get_max_span_length,
    select_spans,
    get_known_employee_assignments,
    select_valid_spans,
)
from shelfshift.plans.roster.rules import MAX_REST_CONFLICT_GAP
from shelfshift.session import checkpoint, measured, scratch_table, get_task_count
from shelfshift.sources.tables import Database, Source, open_database

_EMPLOYEES_PER_LISTING = 1000
_EMPLOYEES_PER_OFFER = 4
_EXPANSION_FACTOR = 16


def _get_open_shifts(db: Database, today: date) -> DataFrame:
    upcoming = db.shifts.filter(
        (col("begin_ts") >= start_of_day(today)) & all_not_null("storage_id")
    )
    assigned_ids = db.shift_assignments.select("shift_id").distinct()
    return select_valid_spans(upcoming, "storage_id").join(
        assigned_ids, "shift_id", "anti"
    )


def _get_booked_intervals(db: Database, today: date) -> DataFrame:
    """Return each employee's booked intervals that could conflict with an open shift."""
    cutoff = start_of_day(today) - lit(MAX_REST_CONFLICT_GAP).cast("interval minute")
    relevant_shifts = select_spans(db.shifts.filter(col("end_ts") >= cutoff))
    bookings = lookup_join(db.shift_assignments, relevant_shifts, "shift_id", "inner")
    return checkpoint(
        bookings.groupBy("employee_id", "begin").agg(F.max("end").alias("end"))
    )


def _assign_teams(db: Database, team_size: int) -> tuple[DataFrame, DataFrame]:
    """Hash each warehouse's employees into teams of about ``team_size``.

    Returns the team memberships and the ``team_count`` per warehouse.
    """
    shift_warehouses = db.shifts.select("shift_id", "storage_id").filter(
        all_not_null("storage_id")
    )
    employees = (
        build_bookings(get_known_employee_assignments(db), shift_warehouses)
        .groupBy("storage_id", "employee_id")
        .agg(count("*").alias("local_shift_count"))
    )
    team_counts = employees.groupBy("storage_id").agg(
        ceil(count("*") / team_size).alias("team_count")
    )
    team = pmod(xxhash64("employee_id"), "team_count")
    teams = checkpoint(
        lookup_join(employees, team_counts, "storage_id").withColumn("team", team)
    )
    return teams.drop("team_count"), teams.select(*team_counts.columns).distinct()


def open_shift_candidates(
    spark: SparkSession, source: Source, today: date = EXTRACT_DATE
) -> DataFrame:
    """Return all eligible employees for each open shift from ``today`` onward.

    ``local_shift_count`` is the employee's number of shifts in that warehouse. The result can be
    far larger than the inputs, so it is never shuffled: bookings are first collected per employee
    and day, then joined to the shifts with both sides partitioned by warehouse, team and day.
    """
    db = open_database(spark, source)
    teams, team_counts = _assign_teams(db, _EMPLOYEES_PER_LISTING)
    bookings = _get_booked_intervals(db, today)
    shifts = lookup_join(
        _get_open_shifts(db, today), team_counts, "storage_id", "inner"
    )
    shifts = checkpoint(
        shifts.withColumn("day", to_period_index("begin", MINUTES_PER_DAY))
    )

    team_keys = ["storage_id", "team"]
    all_team_ids = explode(expr("sequence(0, team_count - 1)"))
    open_days = (
        shifts.groupBy("storage_id", "team_count", "day")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
        .withColumn("team", all_team_ids)
        .repartition(get_task_count(spark), *team_keys)
    )
    employee_days = teams.repartition(get_task_count(spark), *team_keys).join(
        open_days, team_keys
    )
    nearby_bookings = join_nearby_intervals(
        employee_days,
        bookings,
        ["employee_id"],
        MAX_REST_CONFLICT_GAP,
        get_max_span_length(bookings),
    )
    schedules = (
        union_all(
            [
                employee_days,
                nearby_bookings.withColumn("busy", struct("other_begin", "other_end")),
            ]
        )
        .groupBy(*teams.columns, "day")
        .agg(collect_list("busy").alias("diary"))
    )

    join_keys = ["storage_id", "team", "day"]
    team_shifts = shifts.withColumn("team", all_team_ids)
    has_enough_rest = forall(
        "diary",
        lambda booking: greatest("begin", booking.other_begin)
        - least("end", booking.other_end)
        > MAX_REST_CONFLICT_GAP,
    )
    team_shifts, schedules = (
        df.repartition(get_task_count(spark), *join_keys)
        for df in (team_shifts, schedules)
    )
    candidates = team_shifts.join(schedules, join_keys).filter(has_enough_rest)
    return candidates.select(
        "shift_id", "employee_id", "storage_id", "local_shift_count"
    )


def fill_open_shifts(
    spark: SparkSession, source: Source, today: date = EXTRACT_DATE
) -> DataFrame:
    """Propose one employee per open shift, or null if no eligible employee remains.

    Each shift is first matched against one small team in its warehouse, then against exponentially
    more teams until it is filled or all are exhausted. Proposals only reduce availability, so no
    team is retried, and the full candidate list is built only for shifts that are hard to fill.
    """
    db = open_database(spark, source)
    teams, team_counts = _assign_teams(db, _EMPLOYEES_PER_OFFER)
    open_shifts = checkpoint(
        lookup_join(_get_open_shifts(db, today), team_counts, "storage_id")
    )
    bookings = _get_booked_intervals(db, today)

    proposals: list[DataFrame] = []
    unfilled = open_shifts.filter(all_not_null("team_count"))
    start_step = 0
    end_step = 1
    while True:
        steps = expr(f"sequence({start_step}, least({end_step}, team_count) - 1)")
        team_shifts = unfilled.withColumn("step", explode(steps)).withColumn(
            "team", expr("(pmod(xxhash64(shift_id), team_count) + step) % team_count")
        )
        candidates = lookup_join(team_shifts, teams, ["storage_id", "team"], "inner")
        all_bookings = union_all([bookings, *proposals])
        candidates = flag_nearby_intervals(
            candidates, all_bookings, ["employee_id"], "busy", MAX_REST_CONFLICT_GAP
        )
        proposals.append(
            scratch_table(_select_compatible_candidates(candidates.filter("NOT busy")))
        )
        not_exhausted = unfilled.filter(col("team_count") > end_step)
        unfilled, unfilled_count = measured(
            checkpoint,
            not_exhausted.join(proposals[-1], "shift_id", "anti"),
            count("*"),
        )
        if not unfilled_count:
            break
        start_step = end_step
        end_step = end_step * _EXPANSION_FACTOR

    staffing_plan = open_shifts.join(union_all(proposals), "shift_id", "left")
    return staffing_plan.select("shift_id", "storage_id", "employee_id")


def _select_compatible_candidates(candidates: DataFrame) -> DataFrame:
    """Select a maximal set of candidates with one employee per shift and no rest violations.

    Ordering by hash spreads shifts evenly across employees and keeps conflict chains short.
    """
    sort_hash = xxhash64("shift_id", "employee_id").alias("lot")
    columns = ["shift_id", "employee_id", "begin", "end"]
    ranked = add_row_numbers(
        candidates.select("storage_id", sort_hash, *columns),
        ["storage_id", "lot", "shift_id", "employee_id"],
        "turn",
    )
    claims = [
        build_resource_claims(ranked, resource(lit("shift"), "shift_id")),
        build_interval_claims(
            ranked,
            resource("employee_id"),
            col("begin"),
            col("end") + MAX_REST_CONFLICT_GAP,
        ),
    ]
    rejected_turns = failed_claims(
        union_all(claims).drop("storage_id", "lot", *columns)
    ).select("turn")
    return ranked.join(rejected_turns, "turn", "anti").select(*columns)
