"""Test reports against hand-calculated results for scenarios on the small warehouse network.

All names and logins are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from shelfshift.cli import JOBS
from tests.support import (
    DataSet,
    assert_same_rows,
    march_time,
    make_change,
    literals,
    make_assignment,
    make_shift,
)
from tests.test_worked_examples import _make_warehouse_tables


def _march_date(day: int) -> date:
    return date(2024, 3, day)


def _make_numbered_change(number: int, table_name: str, action: str, **values) -> dict:
    return make_change(
        table_name, action, **{"change_id": number, "statement_id": number, **values}
    )


def _make_stock_changes() -> list[dict]:
    """Build changes where product 1 in warehouse 1 sells out, is restocked and is deleted.

    The result includes one duplicate change.
    """
    events = [
        (1, "09 15:00", "update", 30),
        (1, "09 16:00", "update", 0),
        (1, "10 00:30", "update", 0),
        (1, "10 00:45", "update", 12),
        (1, "10 01:00", "delete", None),
        (1, "12 08:00", "insert", 0),
        (1, "12 09:00", "update", 40_000),
        (3, "11 10:00", "update", 7),
    ]
    rows = [
        _make_numbered_change(
            n,
            "stock_levels",
            action,
            storage_id=storage_id,
            product_id=1,
            quantity=quantity,
        )
        | dict(
            changed_at=march_time(time),
            received_at=march_time("12 10:00:01" if n == 7 else time),
        )
        for n, (storage_id, time, action, quantity) in enumerate(events, 1)
    ]
    return [*reversed(rows), rows[1]]


def _make_requests() -> list[dict]:
    one_off_requests = [
        ("manager", "update", "employees", "last_name"),
        ("manager", "update", "employees", "hire_date"),
        ("manager", "update", "employees", None),
        ("operator", "update", "warehouses", None),
        ("director", "select", "product_total", None),
        ("customer", "execute", "product_total", None),
    ]
    denied_request_times = [
        "10:00",
        "10:05",
        "10:05",
        "10:10",
        "10:15",
        *["10:20:01"] * 4,
    ]
    lookups = [(1, "00:29"), (1, "00:30"), (1, "12:00:59"), (None, "12:00")]
    rows = [(*request, "10:07", None) for request in one_off_requests]
    for n, time in enumerate(denied_request_times):
        rows.append(
            ("customer", "select", "shifts" if n else "products", None, time, None)
        )
    rows += [
        ("manager", "select", "latest_shift_end", None, time, employee_id)
        for employee_id, time in lookups
    ]
    columns = ["principal", "action", "object_name", "column_name"]
    return [
        dict(
            zip(columns, request),
            request_id=n,
            requested_at=march_time(f"10 {time}"),
            employee_id=employee_id,
        )
        for n, (*request, time, employee_id) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def stories(tmp_path_factory) -> str:
    tables = _make_warehouse_tables()
    tables["shifts"] += [
        make_shift(10, "31 20:00", "31 20:00", storage_id=2)
        | dict(end_ts=datetime(2024, 4, 1, 6)),
        make_shift(11, "31 16:00", "31 16:00", storage_id=2)
        | dict(end_ts=datetime(2024, 4, 1)),
        make_shift(12, "11 07:59", "11 16:00"),
        make_shift(13, "11 08:00", "11 16:00"),
    ]
    tables["shift_assignments"] += [make_assignment(3, 10), make_assignment(3, 11)]
    # Employee 7 duplicates employee 5 with first and last names swapped. Employee 14 is hired mid-month.
    tables["employees"][6] |= dict(last_name="SAM ", first_name="no 5")
    tables["employees"].append(
        dict(employee_id=14, hire_date=date(2023, 11, 16), position_id=2)
    )
    tables["roster_changes"] = [
        _make_numbered_change(
            1, "shifts", "update", **make_shift(3, "10 08:29", "10 20:00")
        ),
        _make_numbered_change(
            2, "shift_assignments", "insert", **make_assignment(3, 3)
        ),
        _make_numbered_change(
            3, "shift_assignments", "insert", **make_assignment(1, 9), statement_id=2
        ),
        _make_numbered_change(
            4, "shift_assignments", "delete", **make_assignment(13, 9)
        ),
    ]
    employee_updates = [
        ("manager", literals(hire_date="2020.01.01", birth_date="1991.01.01")),
        ("director", literals(birth_date="1992.01.01")),
        ("manager", literals(hire_date="soon")),
    ]
    salary_updates = [
        (datetime(2023, 1, 1), "31000"),
        (datetime(2024, 1, 31, 23), "62000"),
    ]
    salary_updates.append((datetime(2024, 1, 5), "9999.99"))
    tables["master_changes"] = [
        *(
            _make_numbered_change(
                -n,
                "employees",
                "update",
                employee_id=1,
                principal=principal,
                literals=literal_values,
            )
            for n, (principal, literal_values) in enumerate(employee_updates, 1)
        ),
        *(
            make_change("job_positions", "update", position_id=3, changed_at=time)
            | dict(literals=literals(salary=salary))
            for time, salary in salary_updates
        ),
        make_change("employees", "update", employee_id=14, position_id=3)
        | dict(changed_at=datetime(2023, 12, 11, 18)),
    ]
    tables |= dict(
        stock_changes=_make_stock_changes(), access_requests=_make_requests()
    )
    return DataSet.write(tmp_path_factory.mktemp("stories"), **tables).folder


# Maps each job name to a filter predicate for its result, followed by the expected rows.
EXPECTED_REPORTS = {
    "stock_history": (
        "true",
        (1, 1, 1, 30, march_time("09 15:00"), march_time("09 16:00")),
        (2, 1, 1, 0, march_time("09 16:00"), march_time("10 00:45")),
        (4, 1, 1, 12, march_time("10 00:45"), march_time("10 01:00")),
        (6, 1, 1, 0, march_time("12 08:00"), None),
        (8, 3, 1, 7, march_time("11 10:00"), None),
    ),
    "stock_out_periods": (
        "true",
        (2, 1, 1, march_time("09 16:00"), march_time("10 00:45"), 2, "restocked"),
        (6, 1, 1, march_time("12 08:00"), None, 1, "open"),
    ),
    "daily_product_totals": (
        "product_id = 1",
        *(
            (1, _march_date(day), total)
            for day, total in [(9, 3), (10, 3), (11, 7), (12, 7)]
        ),
    ),
    "stock_ledger": (
        "product_id IN (1, 4)",
        (1, 1, _march_date(1), 30, 12, 42, 0),
        (3, 1, _march_date(1), 3, 4, 0, 7),
        (2, 4, _march_date(1), 8, 0, 0, 8),
    ),
    "stock_changes_by_shift": (
        "true",
        (1, 1, 3, 1, True),
        (1, 2, 1, 1, True),
        (1, None, 3, 1, False),
        (3, None, 1, 1, False),
    ),
    "replay_stock_statements": (
        "true",
        *(
            (n, "accepted", 1, 1, units)
            for n, units in enumerate([0, -30, 0, 12, -12, 0], 1)
        ),
        (7, "value", 1, 0, 0),
        (8, "accepted", 1, 1, 4),
    ),
    "stream_product_totals": (
        "true",
        (1, 7, 2),
        (2, 15, 3),
        (3, None, 0),
        (4, 8, 1),
        (5, 10, 2),
    ),
    "stream_stock_activity": (
        "true",
        (1, _march_date(9), 2, 1, 0, 0),
        (1, _march_date(10), 3, 1, 0, 0),
        (1, _march_date(12), 2, 1, 1, 1),
        (3, _march_date(11), 1, 0, 0, 0),
    ),
    "statement_verdicts": ("true", (1, 1, 1, 51001), (2, 2, 1, 51002), (4, 1, 0, None)),
    "shift_move_impact": ("true", (1, 1, 1, 3, 630, 479), (1, 2, 1, 3, 630, 479)),
    "stream_rest_alerts": ("true", (3, 2, 3, 60), (1, 3, 9, -780)),
    "delete_assignments": ("employee_id IN (10, 13)", (10, 7), (10, 9), (13, 1)),
    "open_shift_candidates": (
        "true",
        *((12, employee_id, 1, 1) for employee_id in (3, 4)),
        *((13, employee_id, 1, 1) for employee_id in (3, 4, 13)),
        *((13, employee_id, 1, 2) for employee_id in (1, 2)),
    ),
    "employee_monthly_minutes": (
        "employee_id IN (1, 3)",
        (1, _march_date(1), 2, 1380, 1380),
        (3, _march_date(1), 3, 1260, 1020),
        (3, date(2024, 4, 1), 1, 360, 360),
    ),
    "peak_staff_on_duty": (
        "true",
        (_march_date(9), 7, march_time("09 14:30")),
        (_march_date(10), 7, march_time("10 00:00")),
        (_march_date(31), 1, march_time("31 16:00")),
        (date(2024, 4, 1), 1, datetime(2024, 4, 1)),
    ),
    "previous_shift_as_of": (
        "true",
        (15, 1, None, None, None),
        (16, 1, 1, march_time("10 00:30"), 0),
        (17, 1, 1, march_time("10 00:30"), 690),
        (18, None, None, None, None),
    ),
    "merge_employees": (
        "employee_id IN (5, 7)",
        (5, 4, False, 1),
        (5, 5, True, 2),
        (5, 6, False, 1),
    ),
    "monthly_payroll": (
        "employee_id = 14",
        (14, date(2023, 11, 1), 2, 15, Decimal("10000.00")),
        (14, date(2023, 12, 1), 3, 31, Decimal("27451.61")),
        (14, date(2024, 1, 1), 3, 31, Decimal("32000.00")),
    ),
    "audit_requests": (
        "request_id < 6",
        (0, "manager", "update", "employees", "last_name", True, "granted"),
        (1, "manager", "update", "employees", "hire_date", False, "denied"),
        (2, "manager", "update", "employees", None, True, "granted"),
        (3, "operator", "update", "warehouses", None, False, "denied"),
        (4, "director", "select", "product_total", None, False, "no_grant"),
        (5, "customer", "execute", "product_total", None, True, "granted"),
    ),
    "denied_request_bursts": (
        "true",
        ("customer", march_time("10 10:00"), march_time("10 10:15"), 5, 2),
    ),
    "stream_request_audit": (
        "true",
        ("customer", march_time("10 10:00"), 10, 9),
        ("manager", march_time("10 10:00"), 3, 1),
        ("operator", march_time("10 10:00"), 1, 1),
        ("director", march_time("10 10:00"), 1, 1),
    ),
    "protected_changes": (
        "true",
        (-1, "birth_date", 1, "manager", date(1990, 1, 1), date(1991, 1, 1)),
        (-3, "hire_date", 1, "manager", date(2020, 1, 1), None),
    ),
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, stories, name):
    predicate, *expected = EXPECTED_REPORTS[name]
    assert_same_rows(JOBS[name](spark, stories).filter(predicate), expected)


def test_payroll_covers_requested_months(spark, stories):
    february = date(2024, 2, 1)
    payroll_df = JOBS["monthly_payroll"](spark, stories, february, date(2024, 2, 20))
    assert_same_rows(
        payroll_df.filter("employee_id = 14"), [(14, february, 3, 29, 62000)]
    )
