"""Build the seven stored tables from raw extracts, enforcing all validation rules.

Rows are validated individually, in id order, and get the first outcome that applies:

=============  ==============================================================================
``null``       a required column is null
``value``      a text, number, age, time or shift length fails validation
``reference``  a parent row was not loaded
``duplicate``  a loaded row has the same key, product name or address
``conflict``   the row conflicts with a loaded row under a standard scheduling rule
``loaded``     none of the above
=============  ==============================================================================
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from shelfshift.functions.text import comparison_key
from shelfshift.model import (
    EXTRACT_DATE,
    SHIFT_ASSIGNMENTS,
    SHIFTS,
    STOCK_LEVELS,
    STORED_TABLES,
    Table,
)
from shelfshift.operators.claims import failed_claims
from shelfshift.operators.intervals import flag_nearby_peers
from shelfshift.operators.joins import lookup_join, union_all
from shelfshift.operators.numbering import add_row_numbers
from shelfshift.plans.quality.rules import first_violation_kind, with_parents
from shelfshift.plans.roster.duty import ASSIGNMENT_KEY, build_bookings, select_spans
from shelfshift.plans.roster.rules import (
    MAX_REST_CONFLICT_GAP,
    build_overlap_claims,
    build_rest_claims,
)
from shelfshift.session import scratch_table, side_by_side
from shelfshift.sources.layouts import LOOKUP_LAYOUTS
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import Database, Source, open_database

LOADED = "loaded"


def _is_loaded() -> Column:
    return col("outcome") == LOADED


def _find_duplicate_keys(rows: DataFrame, keys: list[str], rank: Column) -> DataFrame:
    """Return duplicated ``keys`` with the ``first_rank`` that identifies the row to keep."""
    key_counts = rows.groupBy(*keys).agg(
        F.min(rank).alias("first_rank"), count("*").alias("rivals")
    )
    return key_counts.filter("rivals > 1").drop("rivals")


def _find_failed_claim_keys(claims: DataFrame, table: Table) -> DataFrame:
    return failed_claims(claims).select(*table.key, lit(True).alias("beaten"))


def _build_shift_claims(shifts: DataFrame) -> DataFrame:
    """Build claims for shifts that overlap or touch, found in one sweep. No others can conflict."""
    flagged = flag_nearby_peers(
        select_spans(shifts, "storage_id"), ["storage_id"], "shift_id", "crowded"
    )
    overlapping = scratch_table(flagged.filter("crowded"))
    return build_overlap_claims(overlapping.withColumn("turn", col("shift_id")))


def _build_assignment_claims(assignments: DataFrame, shifts: DataFrame) -> DataFrame:
    bookings = build_bookings(assignments.select(*ASSIGNMENT_KEY), select_spans(shifts))
    flagged = flag_nearby_peers(
        bookings, ["employee_id"], "shift_id", "crowded", MAX_REST_CONFLICT_GAP
    )
    return build_rest_claims(
        add_row_numbers(flagged.filter("crowded"), ASSIGNMENT_KEY, "turn")
    )


def _validate_extract(
    extract: DataFrame, table: Table, loaded_db: Database, today: date
) -> DataFrame:
    """Return the extract's rows with their ``outcome``, using the parent tables in ``loaded_db``.

    The few duplicate or conflicting keys are computed first, then attached with a single join.
    """
    rows = with_parents(extract, table, loaded_db)
    rows = rows.select(
        *table.columns, first_violation_kind(table, today).alias("fault")
    )
    keys, rank, violation_dfs = list(table.key), None, []
    if table.unique_column:
        rows = rows.withColumn("name", comparison_key(table.unique_column))
        keys, rank = ["name"], col(table.id)
    elif len(keys) > 1:
        # Distinguish exact duplicates by row id, materialized to stay stable across task retries.
        rows = scratch_table(rows.withColumn("row_id", monotonically_increasing_id()))
        rank = (
            struct(-col("quantity"), "row_id")
            if table is STOCK_LEVELS
            else col("row_id")
        )
    valid_rows = rows.filter("fault IS NULL")
    outcomes = [col("fault")]

    # Duplicates of a conflicting assignment are conflicts too, because no loaded row has their key.
    if table in (SHIFTS, SHIFT_ASSIGNMENTS):
        claims = (
            _build_shift_claims(valid_rows)
            if table is SHIFTS
            else _build_assignment_claims(valid_rows, loaded_db.shifts)
        )
        violation_dfs.append(_find_failed_claim_keys(claims, table))
        outcomes.append(when(col("beaten"), "conflict"))
    if rank is not None:
        violation_dfs.append(_find_duplicate_keys(valid_rows, keys, rank))
        outcomes.append(when(rank > col("first_rank"), "duplicate"))
    if violation_dfs:
        violations = union_all(violation_dfs)
        agg_exprs = (
            F.max(name).alias(name) for name in violations.columns if name not in keys
        )
        rows = lookup_join(rows, violations.groupBy(*keys).agg(*agg_exprs), keys)
    return scratch_table(
        rows.select(*table.columns, coalesce(*outcomes, lit(LOADED)).alias("outcome"))
    )


def load_database(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Load the extracts in dependency order and return the ``row_count`` per table and outcome.

    Publishes the seven tables with their declared types, and rejected rows with their outcome as
    ``<table>_quarantine``. All are published atomically and replace the output of any earlier run.
    A missing column in an extract fails the load before anything is written. Stock, assignments
    and shifts are laid out for lookups by product, employee and month respectively.
    """
    db = open_database(spark, source, strict=True)
    extracts = dict(
        zip(STORED_TABLES, side_by_side(spark, lambda t: db[t.name], STORED_TABLES))
    )
    validated: dict[str, DataFrame] = {}
    loaded_db = Database(
        lambda name: validated[name].filter(_is_loaded()).drop("outcome")
    )

    def validate_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, _validate_extract(extracts[table], table, loaded_db, today)

    while pending := [table for table in STORED_TABLES if table.name not in validated]:
        ready = [
            t
            for t in pending
            if all(field.parent in validated for field in t.foreign_keys)
        ]
        validated.update(side_by_side(spark, validate_table, ready))

    tables = {}
    for table in STORED_TABLES:
        typed_columns = [
            col(field.name).cast(field.stored_type or field.type)
            for field in table.fields
        ]
        tables[table.name] = loaded_db[table.name].select(*typed_columns)
        tables[f"{table.name}_quarantine"] = validated[table.name].filter(~_is_loaded())
    Output(spark, output_dir, LOOKUP_LAYOUTS).publish(tables)

    outcomes = union_all(
        rows.select(lit(name).alias("table_name"), "outcome")
        for name, rows in validated.items()
    )
    return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("row_count"))
