"""Failure recovery and idempotency tests for jobs that persist tables."""

from __future__ import annotations

import os
import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import shelfshift
from shelfshift import Output, open_database
from shelfshift.cli import JOBS
from shelfshift.plans.writes.load import load_database
from shelfshift.plans.writes.master import insert_products
from shelfshift.plans.writes.merges import merge_employees
from shelfshift.sources import outputs
from shelfshift.sources.tables import MissingColumnError
from shelfshift.streaming.roster import admit_stream
from shelfshift.streaming.runner import KeyedState, KeyedTable
from tests import by_hand
from tests.support import (
    assert_same_rows,
    to_multiset,
    make_change,
    group_rows,
    make_shift,
    write_rows,
)


def _expected(data, job_name: str):
    (path,) = Path(shelfshift.__file__).parent.rglob(f"{job_name}.sql")
    return data.sql(path.read_text(encoding="utf-8"))


class Inbox:
    """A copy of a dataset with one table replaced by a landing directory for incoming files."""

    def __init__(self, data, feed: str, folder: Path):
        shutil.copytree(
            data.folder, folder, ignore=shutil.ignore_patterns(f"{feed}.parquet")
        )
        self.folder = folder
        self.feed = feed
        self.delivered = 0

    def deliver(self, rows) -> None:
        self.delivered += 1
        path = self.folder / f"{self.feed}.parquet" / f"{self.delivered}.parquet"
        write_rows(
            path,
            self.feed,
            (row if isinstance(row, dict) else vars(row) for row in rows),
        )
        os.utime(path, (1e9 + self.delivered, 1e9 + self.delivered))


@contextmanager
def stopped(when: str):
    """Inject a failure just ``before`` or ``after`` a job commits its tables and expect it to raise."""
    target, attr_name = (
        (outputs, "side_by_side") if when == "before" else (Output, "publish")
    )
    original = getattr(target, attr_name)

    def call_then_fail(*args):
        original(*args)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, attr_name, call_then_fail)
        with pytest.raises(
            (RuntimeError, PySparkException), match="stopped on purpose"
        ):
            yield


def _assert_admitted(spark, data, outcomes, folder):
    roster, expected = by_hand.admit_uploads(data)
    assert_same_rows(outcomes, expected)
    output = Output(spark, folder)
    tables = output.input_tables()
    assert_same_rows(
        tables["shifts"], [(n, *row[:3]) for n, row in roster.shifts.items()]
    )
    inserted = [pair for pair, batch_no in roster.pairs.items() if batch_no is not None]
    existing = [vars(row).values() for row in data["shift_assignments"]]
    assert_same_rows(tables["shift_assignments"], existing + inserted)
    assert_same_rows(
        output.read_all("quarantine")
        .groupBy("batch_no", "table_name", "outcome")
        .count(),
        [write for write in expected if write[2] != "accepted"],
    )


def test_admission_result_is_independent_of_batching_and_failures(
    spark, messy, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "MERGE_RATIO", 0)
    inbox = Inbox(messy, "roster_changes", tmp_path / "in")
    uploads = [rows for _, rows in group_rows(messy["roster_changes"], "batch_no")]

    def run_stream():
        return admit_stream(spark, inbox.folder, tmp_path / "out", files_per_batch=1)

    def take_half(batches: list, offset: int) -> list:
        return [row for rows in batches for row in rows[offset::2]]

    inbox.deliver(take_half(uploads[:4], 0))
    with stopped("after"):
        run_stream()
    inbox.deliver(take_half(uploads[:4], 1) + take_half(uploads[4:5], 0))
    with stopped("before"):
        run_stream()
    inbox.deliver(take_half(uploads[4:8], 1) + take_half(uploads[5:], 0))
    run_stream()
    inbox.deliver(take_half(uploads[8:], 1) + uploads[0])
    _assert_admitted(spark, messy, run_stream(), tmp_path / "out")
    _assert_admitted(spark, messy, run_stream(), tmp_path / "out")
    assert len(Output(spark, tmp_path / "out").versions) == 2


def test_partial_upload_is_rolled_back_and_late_upload_is_applied_in_order(
    spark, make_data, tmp_path
):
    upload_2a, upload_2b, upload_3, upload_1 = (
        make_change(
            "shifts",
            "insert",
            batch_no=batch_no,
            **make_shift(n, f"{day} 08:00", f"{day} 16:00"),
        )
        for n, (batch_no, day) in enumerate([(2, 11), (2, 11), (3, 12), (1, 12)])
    )
    data = make_data(
        warehouses=[dict(storage_id=1)],
        roster_changes=[upload_2a, upload_2b, upload_3, upload_1],
    )
    inbox = Inbox(data, "roster_changes", tmp_path / "in")
    folder = tmp_path / "out"

    inbox.deliver([upload_2a])
    pending_outcomes = admit_stream(spark, inbox.folder, folder, hold_newest=True)
    assert_same_rows(pending_outcomes, [(2, "shifts", "accepted", 1)])
    assert Output(spark, folder).read_all("shifts").isEmpty()
    admit_stream(spark, inbox.folder, folder)
    assert Output(spark, folder).read_all("shifts").count() == 1

    inbox.deliver([upload_2b, upload_3])
    inbox.deliver([upload_1])
    outcomes = admit_stream(spark, inbox.folder, folder, files_per_batch=1)
    assert_same_rows(
        outcomes.drop("table_name"),
        [(1, "accepted", 1), (2, "51001", 2), (3, "51001", 1)],
    )
    _assert_admitted(spark, data, outcomes, folder)


def test_merge_employees_is_idempotent(spark, messy, tmp_path):
    merged_df = merge_employees(spark, messy.folder, tmp_path)
    tables = Output(spark, tmp_path).input_tables()
    removed_count = Output(spark, tmp_path).read("merged_ids").count()
    assert 0 < removed_count == len(messy["employees"]) - tables["employees"].count()
    rerun_df = merge_employees(
        spark, open_database(spark, messy.folder).replacing(**tables), tmp_path
    )
    assert_same_rows(
        rerun_df, merged_df.selectExpr("employee_id", "shift_id", "false", "0")
    )
    assert_same_rows(Output(spark, tmp_path).read("employees"), tables["employees"])


def test_compaction_merges_small_increments_without_rewriting_large_one(
    spark, tmp_path
):
    large_version = (
        Output(spark, tmp_path).append({"numbers": spark.range(-20_000, 0)}).latest
    )
    for number in range(20):
        Output(spark, tmp_path).append(
            {"numbers": spark.range(number, number + 1, 1, 1)}
        )
        versions = Output(spark, tmp_path).versions
        # The large version, plus at most four uncompacted and four compacted increments.
        assert len(versions) <= 9 and versions[0] == large_version
    assert_same_rows(
        Output(spark, tmp_path).read_all("numbers"), zip(range(-20_000, 20))
    )


@pytest.mark.parametrize("job_name", ["merge_stock", "stock_history"])
def test_incremental_runs_handle_late_and_duplicate_changes(
    spark, messy, tmp_path, job_name
):
    db = open_database(spark, messy.folder)

    def run_job(condition: str):
        return JOBS[job_name](
            spark,
            db.replacing(stock_changes=db.stock_changes.filter(condition)),
            tmp_path,
        )

    first_df = run_job("change_id % 3 = 0")
    first_rows = to_multiset(first_df)
    with stopped("before"):
        run_job("change_id % 3 = 1")
    assert len(Output(spark, tmp_path).versions) == 1
    run_job("change_id % 3 = 1")
    assert_same_rows(run_job("change_id % 3 = 2"), _expected(messy, job_name))
    assert_same_rows(run_job("change_id % 3 = 0"), _expected(messy, job_name))
    assert to_multiset(first_df) == first_rows


def test_rerun_inserts_same_rows_with_same_ids(spark, messy, tmp_path):
    with stopped("after"):
        insert_products(spark, messy.folder, tmp_path)
    first_df = Output(spark, tmp_path).read("products")
    insert_products(spark, messy.folder, tmp_path)
    assert_same_rows(Output(spark, tmp_path).read("products"), first_df)


def test_failed_load_publishes_nothing_and_reload_is_lossless(spark, messy, tmp_path):
    with stopped("before"):
        load_database(spark, messy.folder, tmp_path)
    with pytest.raises(FileNotFoundError):
        Output(spark, tmp_path).read("products")
    summary = load_database(spark, messy.folder, tmp_path)
    reload_summary = load_database(
        spark, Output(spark, tmp_path).latest.folder, tmp_path
    )
    assert_same_rows(reload_summary, summary.filter("outcome = 'loaded'"))
    assert Output(spark, tmp_path).read("shifts_quarantine").isEmpty()


def test_load_fails_on_missing_column(spark, messy, tmp_path):
    folder = Inbox(messy, "shifts", tmp_path / "in").folder
    open_database(spark, messy.folder).shifts.drop("end_ts").write.parquet(
        f"{folder}/shifts.parquet"
    )
    with pytest.raises(MissingColumnError, match="end_ts"):
        load_database(spark, folder, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_keyed_table_compaction_drops_superseded_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MERGE_RATIO", 0)
    table = KeyedTable("counts", ["key"], F.ascii("key"))
    expected = {}
    state = KeyedState(spark, tmp_path, table)
    for batch_id, key in enumerate(["a", None, "b", None, "b"]):
        updates_df = spark.createDataFrame([(key, batch_id)], "key string, value int")
        state.revise({table: updates_df}, batch_id)
        expected[key] = batch_id
        assert_same_rows(state.current(table), expected.items())
        assert_same_rows(state.current(table, among=updates_df), updates_df)
    assert state.output.read_all("counts").count() == 3
