"""Tests that the I/O of a small micro-batch does not grow with the size of the history."""

from __future__ import annotations

from datetime import timedelta
from statistics import mean, median
from unittest.mock import Mock

import numpy as np
import pytest

from shelfshift import Output
from shelfshift.plans.writes import backlog
from shelfshift.streaming import monitors, roster
from shelfshift.streaming.runner import follow
from tests.support import (
    MINUTE,
    assert_same_rows,
    march_time,
    make_change,
    get_file_io_bytes,
    make_assignment,
    get_executed_plan,
    settings,
)
from tests.test_reruns import Inbox


@pytest.fixture
def traffic(spark, monkeypatch) -> list:
    """Record the bytes read and written by each micro-batch."""
    batch_io_bytes = []

    def run_with_metrics(stream, output, publish, **options):
        def publish_with_metrics(batch_df, batch_id):
            bytes_before = get_file_io_bytes(spark)
            publish(batch_df, batch_id)
            batch_io_bytes.append(
                np.subtract(get_file_io_bytes(spark), bytes_before).tolist()
            )

        follow(stream, output, publish_with_metrics, **options)

    for module in (monitors, roster):
        monkeypatch.setattr(module, "follow", run_with_metrics)
    return batch_io_bytes


def test_batch_io_stays_flat_over_64_batches(spark, empty, tmp_path, traffic):
    inbox = Inbox(empty, "stock_changes", tmp_path / "in")
    batch_size = 3000
    ids = np.random.default_rng(0).integers(2**62, size=(64, batch_size)).tolist()

    def make_rows(day: int, count: int) -> list[dict]:
        start = march_time("01 00:00") + timedelta(day)
        return [
            dict(
                change_id=ids[day][n],
                changed_at=start + n // 3 * MINUTE,
                storage_id=n % 20,
            )
            for n in range(count)
        ]

    for day in range(64):
        inbox.deliver(make_rows(day, batch_size) + make_rows(day // 2, 3))
    activity = monitors.stream_stock_activity(spark, inbox.folder, tmp_path / "out", 1)
    assert_same_rows(
        activity.groupBy("change_count").count(), [(batch_size // 20, 64 * 20)]
    )

    for io_bytes in zip(*traffic):
        assert median(io_bytes[48:]) < 1.5 * median(io_bytes[8:24])
        assert mean(io_bytes[32:]) < 2.5 * mean(io_bytes[8:24])
    assert len(Output(spark, tmp_path / "out").versions) <= 12


def _make_shift(day: int, storage_id: int) -> dict:
    begin = march_time("01 08:00") + timedelta(day)
    times = dict(begin_ts=begin, end_ts=begin + 480 * MINUTE)
    return dict(times, shift_id=1000 * day + storage_id, storage_id=storage_id)


@pytest.mark.parametrize("job", [roster.admit_stream, roster.stream_rest_alerts])
def test_small_roster_batch_avoids_full_history_scan_and_rewrite(
    spark, make_data, tmp_path, traffic, job
):
    def make_upload(batch_no: int, days, storage_ids) -> list[dict]:
        shifts = [
            _make_shift(day, storage_id) for day in days for storage_id in storage_ids
        ]
        assignments = [
            make_assignment(row["shift_id"] * 7919 % 50_021, row["shift_id"])
            for row in shifts
        ]
        writes = [("shifts", row) for row in shifts] + [
            ("shift_assignments", row) for row in assignments
        ]
        return [
            make_change(table, "insert", batch_no=batch_no, **row)
            for table, row in writes
        ]

    data = make_data(
        warehouses=[dict(storage_id=n) for n in range(200)],
        employees=[dict(employee_id=n * 7919 % 50_021) for n in range(50_021)],
    )
    inbox = Inbox(data, "roster_changes", tmp_path / "in")
    inbox.deliver(make_upload(1, range(500), range(200)) + make_upload(2, [500], [0]))
    inbox.deliver(make_upload(3, [-1, 501], [0]))
    result = job(spark, inbox.folder, tmp_path / "out", files_per_batch=1)
    assert result.count() == (6 if job is roster.admit_stream else 0)

    (_, history_bytes), (bytes_read, bytes_written) = traffic
    employee_bytes = (inbox.folder / "employees.parquet").stat().st_size * (
        job is roster.admit_stream
    )
    assert (
        bytes_read - employee_bytes < history_bytes / 3
        and bytes_written < history_bytes / 10
    )


def test_rows_with_known_outcomes_are_not_shuffled(spark, make_data, monkeypatch):
    rows = [
        (1, "shifts", _make_shift(1, 1)),
        (2, "shifts", _make_shift(2, 1)),
        (2, "shifts", _make_shift(3, 1) | dict(shift_id=None)),
        # These shifts overlap, but one duplicates an accepted ID and that error takes precedence.
        (3, "shifts", _make_shift(4, 1)),
        (3, "shifts", _make_shift(4, 1) | dict(shift_id=1001)),
        (4, "shift_assignments", make_assignment(1, 1001)),
        # The null employee ID is invalid, but the rest violation takes precedence.
        (5, "shift_assignments", make_assignment(None, 1001)),
        (5, "shift_assignments", make_assignment(1, 7)),
    ]
    data = make_data(
        warehouses=[dict(storage_id=1)],
        employees=[dict(employee_id=1)],
        shifts=[
            dict(
                shift_id=7,
                begin_ts=march_time("02 17:00"),
                end_ts=march_time("03 01:00"),
            )
        ],
        roster_changes=[
            make_change(table, "insert", batch_no=n, **row) for n, table, row in rows
        ]
        * 2,
    )
    plans = []
    claims = []
    original_failed_claims = backlog.failed_claims
    original_checkpoint = roster.checkpoint

    def capture_claims(claims_df):
        claims.extend(claims_df.collect())
        return original_failed_claims(claims_df)

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(backlog, "failed_claims", capture_claims)
    monkeypatch.setattr(roster, "checkpoint", capture_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        outcomes = roster.admit_stream(spark, data.folder).select("batch_no", "outcome")
    expected = ["accepted", "constraint", "constraint", "accepted", "51002"]
    assert_same_rows(outcomes, enumerate(expected, 1))
    assert {claim.turn // 2 for claim in claims} == {1, 3, 4, 5}
    assert {claim.turn // 2 for claim in claims if claim.takes} == {1, 4}
    assert "Exchange hashpartitioning" not in plans[-1]


def test_late_row_reprocesses_only_its_own_and_later_uploads(
    spark, make_data, tmp_path, monkeypatch
):
    feed = [
        make_change("shifts", "insert", batch_no=n, **_make_shift(n, 1))
        for n in range(10)
    ]
    late_row = make_change(
        "shifts", "insert", batch_no=7, **_make_shift(8, 1) | dict(shift_id=-1)
    )
    inbox = Inbox(
        make_data(warehouses=[dict(storage_id=1)]), "roster_changes", tmp_path / "in"
    )
    inbox.deliver(feed)
    inbox.deliver([late_row, feed[0]])
    monkeypatch.setattr(roster, "_judged", Mock(wraps=roster._judged))
    outcomes = roster.admit_stream(
        spark, inbox.folder, tmp_path / "out", files_per_batch=1
    )
    assert_same_rows(
        roster._judged.call_args.args[0].select("batch_no"), zip([7, 7, 8, 9])
    )
    expected = [(n, "51001" if n == 8 else "accepted") for n in range(10)]
    assert_same_rows(outcomes.select("batch_no", "outcome"), expected)
