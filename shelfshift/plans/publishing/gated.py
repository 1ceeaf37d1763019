"""Run a write job in strict mode: fail without publishing instead of quarantining rejected writes.

The job validates its writes as usual. A validation gate on its output folder then checks the
quarantine tables before any table is written.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from shelfshift.model import CONSTRAINT_ERROR, DENIED, OVERLAP_ERROR, REST_ERROR
from shelfshift.operators.joins import union_all
from shelfshift.plans.access.gate import authorize_writes
from shelfshift.plans.publishing.strict import WriteRejected, enforce_checks
from shelfshift.plans.replay.journal import replay_all_writes
from shelfshift.plans.writes import load, master, stock, stock_statements, uploads
from shelfshift.session import measured, new_shared_path, scratch_table
from shelfshift.sources.outputs import GatedFolder
from shelfshift.sources.tables import Source

_ERROR_PRECEDENCE = (DENIED, CONSTRAINT_ERROR, OVERLAP_ERROR, REST_ERROR)
_CONSTRAINT_ERROR_SQL = f"'{CONSTRAINT_ERROR}'"
_BROKEN_RULES_ERROR_SQL = f"if(size(broken_rules) > 0, {_CONSTRAINT_ERROR_SQL}, NULL)"

# Per-job SQL for a quarantined row's error code. Null if only other rows caused the rejection.
ROW_ERROR_EXPRESSIONS: dict[Callable[..., DataFrame], str] = {
    master.insert_positions: _BROKEN_RULES_ERROR_SQL,
    master.insert_employees: _BROKEN_RULES_ERROR_SQL,
    master.insert_products: _BROKEN_RULES_ERROR_SQL,
    master.insert_warehouses: _BROKEN_RULES_ERROR_SQL,
    master.insert_shifts: f"coalesce({_BROKEN_RULES_ERROR_SQL}, nullif(outcome, {_CONSTRAINT_ERROR_SQL}))",
    master.update_positions: _BROKEN_RULES_ERROR_SQL,
    master.update_employees: _BROKEN_RULES_ERROR_SQL,
    master.update_products: _BROKEN_RULES_ERROR_SQL,
    master.update_warehouses: _BROKEN_RULES_ERROR_SQL,
    master.delete_rows: f"if(status = 'blocked', {_CONSTRAINT_ERROR_SQL}, NULL)",
    master.stage_shift_literals: _CONSTRAINT_ERROR_SQL,
    stock.append_stock: _CONSTRAINT_ERROR_SQL,
    stock.merge_stock: _CONSTRAINT_ERROR_SQL,
    stock_statements.replay_stock_statements: _CONSTRAINT_ERROR_SQL,
    uploads.admit_shifts: "row_error",
    uploads.admit_shifts_corrected: "row_error",
    uploads.admit_assignments: "row_error",
    uploads.admit_assignments_corrected: "row_error",
    uploads.update_assignments: "row_error",
    uploads.update_assignments_corrected: "row_error",
    authorize_writes: f"if(permitted, NULL, '{DENIED}')",
    replay_all_writes: f"if(outcome IN {_ERROR_PRECEDENCE}, outcome, {_CONSTRAINT_ERROR_SQL})",
    load.load_database: f"""CASE WHEN outcome != 'conflict' THEN {_CONSTRAINT_ERROR_SQL}
                                 WHEN quarantine = 'shifts_quarantine' THEN '{OVERLAP_ERROR}'
                                 ELSE '{REST_ERROR}' END""",
}


def run_strictly(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    source: Source,
    output_dir: str | os.PathLike | None = None,
    **options: object,
) -> DataFrame:
    """Run a write ``job``, raising ``WriteRejected`` without publishing if any write is rejected.

    The error code is the highest-precedence one on any row: ``denied``, ``constraint``, 51001, then
    51002. The violations are the rows with that code, including their ``quarantine`` table name and
    ``error``. For jobs that validate only whole statements, all rows of a rejected statement count.
    If nothing is rejected, the job publishes and returns its usual result.
    """
    if job not in ROW_ERROR_EXPRESSIONS:
        raise ValueError(f"{job.__name__} cannot run strictly")
    validator = partial(_without_rejections, ROW_ERROR_EXPRESSIONS[job])
    folder = GatedFolder(output_dir or new_shared_path(spark, "output"), validator)
    return job(spark, source, output_dir=folder, **options)


def _without_rejections(
    row_error: str, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return ``tables`` if all quarantine tables are empty; otherwise raise ``WriteRejected``.

    The quarantine tables are replaced with empty DataFrames to avoid recomputing them.
    """
    quarantines = {
        name: df for name, df in tables.items() if name.endswith("quarantine")
    }
    rejected = union_all(
        df.withColumn("quarantine", lit(name)) for name, df in quarantines.items()
    )
    rejected = rejected.withColumn("error", expr(row_error))
    rejected, rejected_count = measured(scratch_table, rejected, count("*"))
    if not rejected_count:
        return tables | {name: df.limit(0) for name, df in quarantines.items()}
    checks = [
        (code, partial(rejected.filter, col("error") == code))
        for code in _ERROR_PRECEDENCE
    ]
    enforce_checks(checks)
    # A rejected write fails the run even if none of its rows has an error code.
    raise WriteRejected(CONSTRAINT_ERROR, rejected, rejected_count)
