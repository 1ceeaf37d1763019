"""Tests for the physical plan properties that jobs rely on at scale."""

from __future__ import annotations

import inspect

import pytest

from shelfshift.cli import JOBS
from shelfshift.plans.access.sql_api import register_functions
from tests.support import assert_scalable, get_executed_plan, settings

JOBS_REQUIRING_ARGUMENTS = {
    "employee_shifts",
    "snapshot_diff",
    "trace_changes",
    "look_up",
    "role_extract",
}
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
    and name not in JOBS_REQUIRING_ARGUMENTS
]


def _get_verbose_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return get_executed_plan(df)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_use_equi_joins_and_no_row_wise_python_udfs(spark, messy, name):
    assert_scalable(JOBS[name](spark, messy.folder))


@pytest.mark.parametrize(
    "name, column",
    [
        ("product_total", "product_id"),
        ("product_label", "product_id"),
        ("latest_shift_end", "employee_id"),
        ("employee_shifts", "employee_id"),
        ("employee_shifts_corrected", "employee_id"),
    ],
)
def test_id_filter_is_pushed_down_to_scan(spark, messy, name, column):
    assert f"EqualTo({column},5)" in _get_verbose_plan(
        JOBS[name](spark, messy.folder, 5)
    )


def test_constant_sql_argument_is_pushed_down_to_scan(spark, messy):
    register_functions(spark, messy.folder)
    for name in ("latest_shift_end", "employee_shifts"):
        assert "EqualTo(employee_id,5)" in _get_verbose_plan(
            spark.sql(f"SELECT * FROM {name}(5)")
        )


def test_scans_prune_unused_columns(spark, messy):
    assert "ReadSchema: struct<product_id:bigint,quantity:int>" in _get_verbose_plan(
        JOBS["product_total"](spark, messy.folder)
    )
    assert "principal" not in _get_verbose_plan(
        JOBS["stock_out_periods"](spark, messy.folder)
    )


def test_top_warehouses_applies_partial_limit_before_shuffle(spark, messy):
    assert "3, Partial" in _get_verbose_plan(
        JOBS["top_warehouses_per_product"](spark, messy.folder)
    )
