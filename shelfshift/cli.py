"""Command-line interface: ``python -m shelfshift <job> <input folder> [options]``.

Each job's options are generated from its function signature, and its help text from its docstring.
If a job rejects a write, the violating rows are output instead of the result and the exit status is
3. ``--strict`` enables the same behavior for jobs that normally quarantine invalid writes.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from shelfshift.plans.access import audits, gate, policy, snapshots, sql_api
from shelfshift.plans.inventory import history, traffic
from shelfshift.plans.inventory import reports as stock_reports
from shelfshift.plans.learning import anomalies, forecasts, segments
from shelfshift.plans.publishing import archive, extracts, gated, lookups, strict
from shelfshift.plans.quality import checks
from shelfshift.plans.replay import journal
from shelfshift.plans.roster import (
    conflicts,
    estimates,
    network,
    payroll,
    staffing,
    timesheets,
)
from shelfshift.plans.roster import reports as roster_reports
from shelfshift.plans.roster.repair import repair_roster
from shelfshift.plans.writes import (
    backlog,
    load,
    master,
    merges,
    stock,
    stock_statements,
    uploads,
)
from shelfshift.session import build_session
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import open_database
from shelfshift.streaming import monitors, roster, totals

REJECTED_STATUS = 3

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        stock_reports.stock_matrix,
        stock_reports.product_total,
        stock_reports.product_label,
        stock_reports.product_label_corrected,
        stock_reports.product_availability,
        stock_reports.top_warehouses_per_product,
        stock_reports.warehouse_load,
        history.stock_history,
        history.stock_out_periods,
        history.stock_ledger,
        history.daily_product_totals,
        traffic.stock_changes_by_shift,
        traffic.approx_busiest_stock,
        roster_reports.latest_shift_end,
        roster_reports.employee_shifts,
        roster_reports.newest_employee_shifts,
        roster_reports.employee_shifts_corrected,
        roster_reports.shift_page,
        roster_reports.shift_crews,
        roster_reports.previous_shift_as_of,
        roster_reports.ineligible_work,
        conflicts.shift_conflicts,
        conflicts.shift_conflicts_corrected,
        conflicts.rest_conflicts,
        conflicts.rest_conflicts_corrected,
        conflicts.roster_overlap_audit,
        conflicts.roster_rest_audit,
        conflicts.shift_move_impact,
        conflicts.statement_verdicts,
        timesheets.employee_monthly_minutes,
        timesheets.peak_staff_on_duty,
        timesheets.coverage_gaps,
        timesheets.warehouse_labour_cost,
        payroll.monthly_payroll,
        estimates.approx_active_staff,
        estimates.approx_rest_quantiles,
        network.staff_sharing_groups,
        network.warehouse_closure_impact,
        staffing.open_shift_candidates,
        staffing.fill_open_shifts,
        repair_roster,
        checks.check_not_null,
        checks.check_value_ranges,
        checks.check_text_values,
        checks.check_primary_key,
        checks.check_unique,
        checks.check_foreign_key,
        checks.check_types,
        checks.bad_shift_lengths,
        checks.underage_employees,
        checks.duplicate_employees,
        checks.rule_scorecard,
        policy.effective_permissions,
        audits.audit_requests,
        audits.unused_permissions,
        audits.new_deny_impact,
        audits.denied_request_bursts,
        audits.protected_changes,
        snapshots.snapshot_diff,
        snapshots.trace_changes,
        gate.authorize_writes,
        sql_api.sql_functions,
        master.insert_positions,
        master.insert_employees,
        master.insert_products,
        master.insert_warehouses,
        master.insert_shifts,
        master.update_employees,
        master.update_positions,
        master.update_products,
        master.update_warehouses,
        master.delete_rows,
        master.stage_shift_literals,
        merges.merge_employees,
        stock.append_stock,
        stock.merge_stock,
        stock_statements.replay_stock_statements,
        uploads.admit_shifts,
        uploads.admit_shifts_corrected,
        uploads.admit_assignments,
        uploads.admit_assignments_corrected,
        uploads.update_assignments,
        uploads.update_assignments_corrected,
        uploads.delete_assignments,
        backlog.replay_shift_statements,
        backlog.replay_assignment_statements,
        load.load_database,
        journal.replay_all_writes,
        strict.publish_upload,
        strict.publish_or_fail,
        lookups.publish_lookup_tables,
        lookups.look_up,
        extracts.publish_role_extracts,
        extracts.role_extract,
        archive.archive_roster,
        roster.admit_stream,
        roster.stream_rest_alerts,
        totals.stream_product_totals,
        monitors.stream_stock_activity,
        monitors.stream_request_audit,
        forecasts.forecast_crew_size,
        forecasts.predict_stock_out,
        segments.cluster_warehouses,
        anomalies.unusual_access_scores,
    )
}


def _add_job_parser(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("folder", help="the folder with the input tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to a new path"
    )
    _, source_param, *params = inspect.signature(job).parameters.values()
    if source_param.name == "source":
        parser.add_argument(
            "--after",
            action="append",
            default=[],
            metavar="OUTPUT_DIR",
            help="use the tables that an earlier job published there in place of the folder's",
        )
    if job in gated.ROW_ERROR_EXPRESSIONS:
        parser.add_argument(
            "--strict",
            action="store_true",
            help="fail and publish nothing if a write is rejected",
        )
    type_hints = get_type_hints(job)
    for param in params:
        param_type = (*get_args(type_hints[param.name]), type_hints[param.name])[0]
        option = "--" + param.name.replace("_", "-")
        converter = (
            param_type.fromisoformat if param_type in (date, datetime) else param_type
        )
        if param_type is bool:
            parser.add_argument(option, action="store_true")
        elif param.default is param.empty:
            parser.add_argument(option, type=converter, required=True)
        else:
            help_text = None if param.default is None else "default: %(default)s"
            parser.add_argument(
                option, type=converter, default=param.default, help=help_text
            )


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(50, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shelfshift", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        _add_job_parser(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    source = options.pop("folder")
    save_path = options.pop("save")
    if options.pop("strict", False):
        job = partial(gated.run_strictly, job)

    spark = build_session()
    if "after" in options:
        source = open_database(spark, source, strict=True)
        for output_dir in options.pop("after"):
            source = source.replacing(**Output(spark, output_dir).input_tables())

    try:
        _write_or_show(job(spark, source, **options), save_path)
    except strict.WriteRejected as exc:
        _write_or_show(exc.violations, save_path)
        parser.exit(REJECTED_STATUS, f"{exc}\n")
