"""Streaming jobs for the roster change feed.

The scheduling rules depend on the full history, so a watermark would change the results. The
published tables serve as state instead: each micro-batch is validated against earlier versions.
Files are sorted by key, so a batch reads only the pages containing its shifts, employees and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, greatest, least, lit

from shelfshift.model import ACCEPTED, SHIFT_ASSIGNMENTS, SHIFTS
from shelfshift.operators.intervals import interval_gap, join_nearby_intervals
from shelfshift.operators.joins import all_not_null, is_true, lookup_join, union_all
from shelfshift.operators.pruning import build_range_filter
from shelfshift.plans.roster.duty import (
    ASSIGNMENT_KEY,
    filter_roster_changes,
    select_spans,
    with_span,
)
from shelfshift.plans.roster.rules import (
    MAX_REST_CONFLICT_GAP,
    start_day_bucket,
    day_bucket_range,
)
from shelfshift.plans.writes.backlog import (
    evaluate_assignment_inserts,
    evaluate_shift_inserts,
)
from shelfshift.session import checkpoint, measured, scratch_table, side_by_side
from shelfshift.sources.layouts import sorted_by
from shelfshift.sources.outputs import Output, Version
from shelfshift.sources.tables import Database, open_database
from shelfshift.streaming.runner import follow, read_stream

_ROSTER_TABLES = (SHIFTS, SHIFT_ASSIGNMENTS)
# The calendar table is a second copy of the shifts, sorted for lookups by day.
_LAYOUTS = {
    SHIFTS.name: sorted_by("shift_id"),
    "calendar": sorted_by("day"),
    SHIFT_ASSIGNMENTS.name: sorted_by("employee_id"),
    "seen": sorted_by("batch_no"),
}


def _load_relevant_roster(rows: DataFrame, db: Database) -> Database:
    """Load and checkpoint the subset of the accepted roster needed to validate the inserts."""
    spark = rows.sparkSession
    keys = ("shift_id", "employee_id", "storage_id")
    shift_filter, employee_filter, warehouse_filter = side_by_side(
        spark, lambda key: build_range_filter(rows, key), keys
    )
    referenced_shifts = checkpoint(
        db.shifts.filter(shift_filter).join(rows.select("shift_id"), "shift_id", "semi")
    )
    day_filter = build_range_filter(
        with_span(union_all([referenced_shifts, rows])),
        "day",
        *day_bucket_range(MAX_REST_CONFLICT_GAP),
    )
    subsets = {
        SHIFTS.name: union_all([referenced_shifts, db["calendar"].filter(day_filter)])
        .select(*SHIFTS.columns)
        .distinct(),
        SHIFT_ASSIGNMENTS.name: db.shift_assignments.filter(employee_filter).select(
            *ASSIGNMENT_KEY
        ),
    }
    return db.replacing(
        **dict(zip(subsets, side_by_side(spark, checkpoint, subsets.values()))),
        employees=db.employees.filter(employee_filter),
        warehouses=db.warehouses.filter(warehouse_filter),
    )


def _judged(rows: DataFrame, db: Database) -> DataFrame:
    """Validate deduplicated inserts and add the ``outcome`` of each row's write."""
    is_shift = col("table_name") == SHIFTS.name
    sequenced = rows.withColumn(
        "turn", 2 * col("batch_no").cast("bigint") + (~is_shift).cast("int")
    )
    # There is one outcome per write. Materializing them provides size statistics, so the joins
    # can avoid shuffling the input rows.
    shift_outcomes = scratch_table(
        evaluate_shift_inserts(sequenced.filter(is_shift), db)
    )
    new_shifts = lookup_join(
        sequenced, shift_outcomes.filter(col("outcome") == ACCEPTED), "turn", "semi"
    )
    assignment_outcomes = evaluate_assignment_inserts(
        sequenced.filter(~is_shift), db, new_shifts
    )
    outcomes = union_all([shift_outcomes, scratch_table(assignment_outcomes)])
    return checkpoint(
        lookup_join(sequenced, outcomes, "turn").select(*rows.columns, "outcome")
    )


def _build_version_appends(
    evaluated: DataFrame, number: int, start: Database | None = None
) -> dict[str, DataFrame]:
    """Build the rows that version ``number`` appends to each table from the evaluated uploads.

    If ``start`` is given, its roster is included as the initial snapshot.
    """
    is_accepted = col("outcome") == ACCEPTED
    group_columns = ["batch_no", "table_name", "outcome"]
    tables = {}
    for table in _ROSTER_TABLES:
        rows = filter_roster_changes(evaluated.filter(is_accepted), table.name)
        rows = rows.select(*table.columns, "batch_no")
        tables[table.name] = union_all([rows, start[table.name]]) if start else rows
    calendar = with_span(tables[SHIFTS.name]).withColumn("day", start_day_bucket())
    return tables | {
        "calendar": calendar.drop("begin", "end"),
        "outcomes": evaluated.groupBy(*group_columns).agg(
            count("*").alias("row_count")
        ),
        "quarantine": evaluated.filter(~is_accepted),
        "seen": evaluated.drop("outcome").withColumn(
            "version", lit(number).cast("bigint")
        ),
    }


def _get_rows_to_validate(
    batch: DataFrame, output: Output, committed_versions: list[Version]
) -> tuple[DataFrame, Column, list[Version]]:
    """Return the new and pending rows, plus all uploads from their earliest ``batch_no`` onward.

    Also return a predicate matching the unaffected published rows, and the versions to rewrite.
    """
    rows = checkpoint(
        batch.union(output.read("pending").select(*batch.columns)).distinct()
    )
    seen = output.read("seen", committed_versions)
    rows = rows.join(
        seen.filter(build_range_filter(rows, "batch_no")), "change_id", "anti"
    )
    rows, min_batch_no = measured(checkpoint, rows, F.min("batch_no"))
    needs_replay = col("batch_no") >= min_batch_no
    replay_rows, min_version = measured(
        checkpoint, seen.filter(needs_replay), F.min("version")
    )
    stale_versions = [
        version
        for version in committed_versions
        if min_version is not None and version.number >= min_version
    ]
    return (
        rows.union(replay_rows.select(*batch.columns)),
        ~is_true(needs_replay),
        stale_versions,
    )


def admit_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    hold_newest: bool = False,
) -> DataFrame:
    """Validate incoming inserts against the standard rules and return each write's ``outcome``.

    Each upload is applied as two atomic writes: shifts, then assignments. ``shifts`` and
    ``shift_assignments`` are initialized from the stored tables and receive the accepted writes.
    All rows of a rejected write go to ``quarantine``. The result is independent of file boundaries
    and arrival order, and redelivered rows are ignored.

    The latest upload may be incomplete, so it stays ``pending`` until a later one arrives. Once a
    run has consumed all input, it publishes that upload in a provisional version, which the next
    batch rolls back; ``hold_newest`` skips this step. If late rows arrive for an earlier upload,
    that upload and all later ones are revalidated, and a new version replaces those containing
    them. The tables record each row's ``batch_no`` so that preceding uploads can be preserved.
    """
    source_db = open_database(spark, data_dir)
    output = Output(spark, output_dir, _LAYOUTS)

    def process_batch(batch: DataFrame, number: int) -> None:
        # Micro-batches publish even version numbers; provisional versions are odd.
        committed_versions = [
            version for version in output.versions if version.number % 2 == 0
        ]
        rows, db, stale_versions = batch.distinct(), source_db, []
        if committed_versions:
            rows, is_unaffected, stale_versions = _get_rows_to_validate(
                batch, output, committed_versions
            )
        rows, max_batch_no = measured(checkpoint, rows, F.max("batch_no"))
        if committed_versions:
            accepted = {
                name: output.read(name, committed_versions).filter(is_unaffected)
                for name in _LAYOUTS
            }
            db = _load_relevant_roster(rows, source_db.replacing(**accepted))
        evaluated = _judged(rows, db)

        completed = evaluated.filter(col("batch_no") != max_batch_no)
        appends = _build_version_appends(
            completed, number, start=None if committed_versions else source_db
        )
        if stale_versions:
            retained = {
                name: output.read(name, stale_versions).filter(is_unaffected)
                for name in appends
            }
            appends = {
                name: retained[name].unionByName(rows) for name, rows in appends.items()
            }
        pending = {"pending": evaluated.filter(col("batch_no") == max_batch_no)}
        output.append(
            appends,
            pending,
            number,
            output.versions[len(committed_versions) - len(stale_versions) :],
        )

    inserts = read_stream(spark, data_dir, "roster_changes", files_per_batch).filter(
        (col("action") == "insert")
        & col("table_name").isin([t.name for t in _ROSTER_TABLES])
    )
    follow(inserts, output, process_batch, stride=2)
    if output.latest.number % 2 == 0:
        pending = output.read("pending")
        number = output.latest.number + 1
        provisional = _build_version_appends(pending, number)
        if hold_newest:
            return output.read_all("outcomes").union(provisional["outcomes"])
        output.publish(provisional | {"pending": pending}, number)
    return output.read_all("outcomes")


def stream_rest_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append to ``alerts`` each pair of an employee's shifts less than eight hours apart.

    At least one of the two is a proposed assignment; the other is stored or proposed in any upload.
    Each alert is emitted once, by the batch that completes the pair. Returns all alerts so far.
    """
    db = open_database(spark, data_dir)
    output = Output(spark, output_dir, {"proposals": sorted_by("employee_id")})

    def process_batch(batch: DataFrame, number: int) -> None:
        employee_filter = build_range_filter(batch, "employee_id")
        prior_proposals = (
            output.read_all("proposals").filter(employee_filter)
            if output.versions
            else batch.limit(0)
        )
        new_proposals = batch.distinct().join(prior_proposals, ASSIGNMENT_KEY, "anti")
        stored_assignments = db.shift_assignments.filter(employee_filter)
        origins = {
            "stored": stored_assignments,
            "earlier": prior_proposals,
            "fresh": new_proposals,
        }
        assignments = union_all(
            rows.withColumn("origin", lit(name)) for name, rows in origins.items()
        )
        roster = checkpoint(
            lookup_join(
                assignments,
                batch.select("employee_id").distinct(),
                "employee_id",
                "semi",
            )
            .groupBy(*ASSIGNMENT_KEY)
            .agg(*(bool_or(col("origin") == name).alias(name) for name in origins))
        )
        roster = lookup_join(
            roster,
            select_spans(db.shifts.filter(build_range_filter(roster, "shift_id"))),
            "shift_id",
        )
        roster, max_duration = measured(
            checkpoint, roster, expr("coalesce(max(end - begin), 0)")
        )
        pairs = join_nearby_intervals(
            roster.filter("fresh"),
            roster,
            ["employee_id"],
            MAX_REST_CONFLICT_GAP,
            max_duration,
        )
        # Avoid duplicate alerts: two new proposals match in both directions, and prior proposals
        # have already been checked against every stored assignment.
        is_new_alert = (
            "if(other_fresh, shift_id < other_shift_id, NOT (stored AND other_earlier))"
        )
        alerts = pairs.filter(is_new_alert).select(
            "employee_id",
            least("shift_id", "other_shift_id").alias("shift_id"),
            greatest("shift_id", "other_shift_id").alias("other_shift_id"),
            interval_gap().alias("gap_minutes"),
        )
        proposed = roster.filter("fresh").select(*ASSIGNMENT_KEY)
        output.append({"alerts": alerts, "proposals": proposed}, number=number)

    changes = read_stream(spark, data_dir, "roster_changes", files_per_batch)
    proposals = filter_roster_changes(changes, SHIFT_ASSIGNMENTS.name, "insert").select(
        *ASSIGNMENT_KEY
    )
    follow(proposals.filter(all_not_null(*ASSIGNMENT_KEY)), output, process_batch)
    return output.read_all("alerts")
