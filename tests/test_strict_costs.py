"""Tests that strict publishing scans each roster table no more often than validation requires."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from shelfshift import open_database
from shelfshift.operators import pruning
from shelfshift.plans.publishing import strict
from shelfshift.plans.publishing.strict import (
    WriteRejected,
    publish_or_fail,
    publish_upload,
)
from tests.support import (
    assert_same_rows,
    make_change,
    with_read_counter,
    make_assignment,
    make_shift,
)

_PARENT_TABLES = dict(warehouses=[dict(storage_id=1)], employees=[dict(employee_id=1)])


@pytest.mark.parametrize(
    "table, row, code, scans",
    [
        # One scan each for the row count, the IDs and the calendar, plus one for assigned shift times.
        ("shifts", make_shift(3, "01 16:00", "02 00:00"), "51001", 3),
        ("shift_assignments", make_assignment(1, 2), "51002", 4),
    ],
)
def test_shifts_are_scanned_once_per_check(
    spark, make_data, tmp_path, monkeypatch, table, row, code, scans
):
    monkeypatch.setattr(pruning, "_MOST_COLLECTED", 2)
    shifts = [make_shift(n, "01 08:00", "01 16:00") for n in range(10, 15)]
    assignments = [make_assignment(1, row["shift_id"]) for row in shifts]
    shifts.append(make_shift(2, "01 17:00", "02 01:00", 2))
    feed = [make_change(table, "insert", **row)]
    data = make_data(
        **_PARENT_TABLES,
        shifts=shifts,
        shift_assignments=assignments,
        roster_changes=feed,
    )
    db = open_database(spark, data.folder)
    shifts_df, rows_read = with_read_counter(db.shifts)
    with pytest.raises(WriteRejected, match=code):
        publish_upload(spark, db.replacing(shifts=shifts_df), 1, tmp_path)
    assert rows_read.value <= scans * len(shifts)


def test_validation_stops_at_first_failed_check(
    spark, make_data, tmp_path, monkeypatch
):
    fail_if_called = Mock(side_effect=AssertionError)
    for name in ("overlap_violators", "rest_violators"):
        monkeypatch.setattr(strict, name, fail_if_called)
    feed = [
        make_change("shifts", "insert", **make_shift(1, "01 08:00", "01 09:00")),
        make_change("shift_assignments", "insert", **make_assignment(1, 1)),
    ]
    with pytest.raises(WriteRejected, match="constraint"):
        publish_upload(
            spark, make_data(**_PARENT_TABLES, roster_changes=feed).folder, 1, tmp_path
        )


def test_handles_invalid_existing_rows_and_rescheduling_within_upload(spark, make_data):
    shifts = [
        make_shift(None, "01 08:00", "01 16:00"),
        # When two rows share a shift ID, the rest rule uses the later one.
        make_shift(1, "05 08:00", "05 16:00"),
        make_shift(1, "15 08:00", "15 16:00"),
        make_shift(2, "05 17:00", "06 01:00", 2),
        dict(shift_id=3, storage_id=1),
    ]
    rows = [
        (1, "shifts", "insert", make_shift(4, "01 08:00", "01 16:00")),
        (
            1,
            "shift_assignments",
            "update",
            make_assignment(1, 2) | dict(old_employee_id=1, old_shift_id=9),
        ),
        (2, "shifts", "update", make_shift(3, "25 08:00", "25 16:00")),
        (2, "shifts", "insert", make_shift(5, "25 17:00", "26 01:00")),
        (2, "shift_assignments", "insert", make_assignment(1, 5)),
        (3, "shift_assignments", "insert", make_assignment(1, 3)),
        (3, "shift_assignments", "insert", make_assignment(None, 4)),
    ]
    data = make_data(
        **_PARENT_TABLES,
        shifts=shifts,
        shift_assignments=[
            make_assignment(1, 1),
            make_assignment(1, 1),
            make_assignment(1, 3),
            make_assignment(1, 9),
            make_assignment(1, None),
        ],
        roster_changes=[
            make_change(*operation, batch_no=n, **row) for n, *operation, row in rows
        ]
        * 2,
    )
    expected = [
        (1, "published", 0, 6, 4),
        (2, "51002", 1, 6, 4),
        (3, "constraint", 2, 6, 4),
    ]
    assert_same_rows(publish_or_fail(spark, data.folder), expected)
