"""Tests for write jobs in strict mode. All names and logins are fictional."""

from __future__ import annotations

import pytest

from shelfshift import Output
from shelfshift.cli import JOBS, REJECTED_STATUS, main
from shelfshift.plans.publishing.gated import ROW_ERROR_EXPRESSIONS, run_strictly
from shelfshift.plans.publishing.strict import WriteRejected
from tests.support import (
    assert_same_rows,
    make_change,
    literals,
    make_assignment,
    make_shift,
)
from tests.test_worked_examples import _make_warehouse_tables

NON_OVERLAPPING_SHIFT = make_shift(20, "20 08:00", "20 16:00")
OVERLAPPING_SHIFT = make_shift(21, "09 07:00", "09 15:00")


def _make_statement(feed: str, table: str, action: str, *rows: dict) -> dict:
    defaults = dict(statement_id=1, principal="manager")
    return {
        feed: [
            make_change(table, action, change_id=n, **defaults | row)
            for n, row in enumerate(rows)
        ]
    }


def _make_master_insert(table: str, *rows: dict, **ids: int) -> dict:
    return _make_statement(
        "master_changes",
        table,
        "insert",
        *(dict(ids, literals=literals(**row)) for row in rows),
    )


def _make_roster_insert(table: str, *rows: dict) -> dict:
    return _make_statement("roster_changes", table, "insert", *rows)


def _make_stock_update(quantity: int) -> dict:
    row = dict(storage_id=1, product_id=1, quantity=quantity)
    return _make_statement("stock_changes", "stock_levels", "update", row)


def _make_shift_times(day: str, end: str) -> dict:
    return dict(begin_ts=f"202403{day} 7:00", end_ts=f"202403{day} {end}")


@pytest.mark.parametrize(
    "name, feed, code, offenders",
    [
        (
            "admit_shifts",
            _make_roster_insert("shifts", NON_OVERLAPPING_SHIFT, OVERLAPPING_SHIFT),
            "51001",
            [1],
        ),
        (
            "admit_assignments",
            _make_roster_insert("shift_assignments", make_assignment(1, 2)),
            "51002",
            [0],
        ),
        (
            "insert_shifts",
            _make_master_insert(
                "shifts", _make_shift_times("09", "15:00"), storage_id=1
            ),
            "51001",
            [0],
        ),
        (
            "insert_shifts",
            _make_master_insert(
                "shifts",
                _make_shift_times("20", "15:00"),
                _make_shift_times("22", "8:00"),
                storage_id=1,
            ),
            "constraint",
            [1],
        ),
        (
            "insert_positions",
            _make_master_insert(
                "job_positions", dict(salary="1"), dict(salary="20000")
            ),
            "constraint",
            [0],
        ),
        (
            "delete_rows",
            _make_statement(
                "master_changes",
                "products",
                "delete",
                dict(product_id=3),
                dict(product_id=1),
            ),
            "constraint",
            [1],
        ),
    ],
)
def test_rejected_write_raises_error_and_publishes_nothing(
    spark, make_data, tmp_path, name, feed, code, offenders
):
    data = make_data(**_make_warehouse_tables(), **feed)
    with pytest.raises(WriteRejected, match=code) as exc_info:
        run_strictly(JOBS[name], spark, data.folder, tmp_path / "out")
    assert (exc_info.value.code, exc_info.value.count) == (code, len(offenders))
    assert_same_rows(exc_info.value.violations.select("change_id"), zip(offenders))
    assert not (tmp_path / "out").exists()


def test_strict_load_reports_constraint_violations_before_conflicts(spark, make_data):
    tables = _make_warehouse_tables()
    for row, code in [
        (OVERLAPPING_SHIFT, "51001"),
        (make_shift(22, "25 08:00", "25 09:00"), "constraint"),
    ]:
        tables["shifts"].append(row)
        with pytest.raises(WriteRejected, match=code) as exc_info:
            run_strictly(JOBS["load_database"], spark, make_data(**tables).folder)
        violations_df = exc_info.value.violations.select("quarantine", "shift_id")
        assert_same_rows(violations_df, [("shifts_quarantine", row["shift_id"])])


def test_strict_mode_publishes_valid_run_and_preserves_output_on_rejection(
    spark, make_data, tmp_path
):
    valid_dir, invalid_dir = (
        make_data(**_make_warehouse_tables(), **_make_stock_update(quantity)).folder
        for quantity in (7, -1)
    )
    default_output, strict_output, violations_path = (
        str(tmp_path / name) for name in ("usual", "strict", "saved")
    )
    main(["merge_stock", valid_dir, "--output-dir", default_output])
    main(["merge_stock", valid_dir, "--output-dir", strict_output, "--strict"])
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "merge_stock",
                invalid_dir,
                "--output-dir",
                strict_output,
                "--strict",
                "--save",
                violations_path,
            ]
        )
    assert exc_info.value.code == REJECTED_STATUS
    assert_same_rows(
        spark.read.parquet(violations_path).select("quantity", "reason"),
        [(-1, "bad_quantity")],
    )

    default_output = Output(spark, default_output)
    strict_output = Output(spark, strict_output)
    assert (
        len(strict_output.versions) == 1
        and strict_output.table_names() == default_output.table_names()
    )
    for name in default_output.table_names():
        assert strict_output.read(name).schema == default_output.read(name).schema
        assert_same_rows(strict_output.read(name), default_output.read(name))


def test_rejection_fails_run_without_row_level_errors(spark, make_data, monkeypatch):
    monkeypatch.setitem(ROW_ERROR_EXPRESSIONS, JOBS["merge_stock"], "string(NULL)")
    with pytest.raises(WriteRejected, match="constraint"):
        run_strictly(
            JOBS["merge_stock"], spark, make_data(**_make_stock_update(-1)).folder
        )


def test_strict_mode_rejects_streaming_jobs(spark):
    with pytest.raises(ValueError, match="admit_stream"):
        run_strictly(JOBS["admit_stream"], spark, "anywhere")
