"""Tests for snapshot diffs (against a full outer join) and change tracing. Names and logins are fictional."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr, lit, struct

from shelfshift import Output, open_database
from shelfshift.operators import joins
from shelfshift.operators.snapshots import diff_snapshots
from shelfshift.plans.access.snapshots import snapshot_diff, trace_changes
from shelfshift.plans.writes import master
from shelfshift.sources.layouts import sorted_by
from tests.support import (
    assert_same_rows,
    assert_scalable,
    make_change,
    literals,
    collect_plan_metrics,
    to_records,
)
from tests.test_worked_examples import _make_warehouse_tables


def _diff_by_full_join(before, after, key: str, protected_columns: list[str]):
    old, new = (
        df.select(key, struct("*").alias(n))
        for df, n in ((before, "old"), (after, "new"))
    )
    kind_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    joined = old.join(new, key, "full").withColumn("kind", expr(kind_expr))
    return joins.union_all(
        joined.filter(f"kind != 'changed' OR NOT old.{name} <=> new.{name}").selectExpr(
            key,
            f"'{name}' AS column_name",
            "kind",
            f"string(old.{name}) AS old_value",
            f"string(new.{name}) AS new_value",
            f"kind = 'changed' AND {name in protected_columns} AS is_protected",
        )
        for name in before.columns[1:]
    )


def test_diff_of_updated_employees_matches_full_join(spark, data, tmp_path):
    after = master.update_employees(spark, data.folder, tmp_path).drop("update_count")
    before = open_database(spark, data.folder).employees
    diff = snapshot_diff(spark, data.folder, tmp_path)
    assert_scalable(diff)
    assert_same_rows(
        diff,
        _diff_by_full_join(before, after, "employee_id", ["birth_date", "hire_date"]),
    )
    assert diff.filter("is_protected").isEmpty() == before.isEmpty()


@pytest.mark.parametrize(
    "key_type, broadcast_bytes", [("bigint", 10**6), ("string", 0)]
)
def test_diff_compares_values_exactly(spark, monkeypatch, key_type, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    birth_date = date(1590, 1, 2)
    max_long = 2**63 - 1
    nulls = [None] * 3
    before = [
        (1, "a", None, birth_date),
        (2, "Kim", "x", birth_date),
        (3, "", "x", None),
        (-max_long, *nulls),
    ]
    after = [
        (1, None, "a", birth_date),
        (2, "kim", "x ", birth_date),
        (3, None, "x", birth_date),
        (max_long, *nulls),
    ]
    before += [
        (4, "p", "q", birth_date),
        (5, "q", "p", birth_date),
        (6, "same", None, None),
    ]
    after += [
        (5, "p", "q", birth_date),
        (4, "q", "p", birth_date),
        (6, "same", None, None),
    ]
    before, after = (
        spark.createDataFrame(
            rows, f"id {key_type}, name string, value string, born date"
        )
        for rows in (before, after)
    )
    diff = diff_snapshots(before, after, ["id"], ["born"])
    assert_same_rows(diff, _diff_by_full_join(before, after, "id", ["born"]))
    assert diff.filter("is_protected").first().new_value == "1590-01-02"


def test_diff_handles_duplicate_keys_null_keys_and_schema_changes(spark):
    before = [
        (1, 1, 5),
        (1, 1, 5),
        (1, 2, 5),
        (1, 2, 6),
        (2, 2, 5),
        (2, 2, 6),
        (None, 1, 5),
    ]
    after = [(1, 1, 5), (1, 2, 6), (1, 2, 5), (2, 2, 6), (None, 1, 7), (3, None, 0)]
    before, after = (
        spark.createDataFrame(rows, "a int, b int, n int") for rows in (before, after)
    )
    assert_same_rows(
        diff_snapshots(before, after, ["a", "b"]).drop("is_protected"),
        [
            (2, 2, None, "ambiguous", None, None),
            (None, 1, "n", "changed", "5", "7"),
            (3, None, "n", "added", None, "0"),
        ],
    )
    keys_only_diff = diff_snapshots(before.drop("n"), after.drop("n"), ["a", "b"])
    assert_same_rows(keys_only_diff, [(3, None, None, "added", None, None, False)])
    added_column_diff = diff_snapshots(
        spark.range(1), spark.range(1).withColumn("n", lit(4)), ["id"]
    )
    assert_same_rows(added_column_diff, [(0, "n", "changed", None, "4", False)])
    with pytest.raises(ValueError, match="missing"):
        diff_snapshots(before, after, ["a"], ["missing"])


def test_diff_rescans_and_compares_only_changed_key_ranges(spark, tmp_path):
    before = spark.range(400_000).selectExpr("id", "string(id) AS name")
    after = before.withColumn("name", expr("if(id % 100000 = 7, 'edited', name)"))
    tables = {"before": before, "after": after}
    output = Output(spark, tmp_path, dict.fromkeys(tables, sorted_by("id"))).publish(
        tables
    )
    diff = diff_snapshots(*map(output.read, tables), ["id"])
    rows, rows_scanned = collect_plan_metrics(
        spark, lambda: diff.select("*"), ("Scan parquet",)
    )
    _, rows_shuffled = collect_plan_metrics(
        spark, lambda: diff.select("*"), ("Aggregate",)
    )
    assert len(rows) == 4 and sum(rows_scanned) < 40_000 and max(rows_shuffled) < 1000


@pytest.mark.parametrize("hub", ["7", "NULL"])
def test_diff_compares_few_rows_for_sparse_changes_in_hot_key(spark, hub):
    df = spark.range(600_000).selectExpr(
        f"if(id % 3 = 0, {hub}, 100 + id % 5000) AS storage_id",
        "id AS product_id",
        "5 AS quantity",
    )
    before = df.filter("product_id != 3")
    after = df.filter("product_id != 6")
    after = after.withColumn("quantity", expr("if(product_id IN (9, 10), 0, quantity)"))
    diff = diff_snapshots(before, after, ["storage_id", "product_id"])
    rows, rows_compared = collect_plan_metrics(
        spark, lambda: diff.select("product_id", "kind"), ("Aggregate",)
    )
    assert_same_rows(
        rows, [(3, "added"), (6, "removed"), (9, "changed"), (10, "changed")]
    )
    assert max(rows_compared) < 200_000 / 20


def test_trace_classifies_differences_as_permitted_denied_or_unexplained(
    spark, make_data
):
    def make_employee_change(
        change_id: int, principal, action: str, employee_id=None, **values
    ) -> dict:
        fields = dict(change_id=change_id, principal=principal, employee_id=employee_id)
        position = dict(position_id=1) if action == "insert" else {}
        return make_change(
            "employees", action, literals=literals(**values), **fields, **position
        )

    new_hire = dict(first_name="Sam", birth_date="1990.01.01")
    feed = [
        make_employee_change(1, "manager", "update", 1, last_name="Ray"),
        make_employee_change(
            2, "customer", "update", 1, last_name="Ray", first_name="Kim"
        ),
        make_employee_change(3, "manager", "update", 2, birth_date=" 1991.02.03"),
        make_employee_change(4, "manager", "update", 3, last_name="ray"),
        make_employee_change(5, "manager", "update", 4, first_name=None),
        make_employee_change(6, None, "delete", 5),
        make_employee_change(7, "manager", "insert", last_name="New", **new_hire),
        make_employee_change(8, "manager", "erase", 6),
    ]
    tables = _make_warehouse_tables()
    employees = {row["employee_id"]: dict(row) for row in tables["employees"]}
    employees[1].update(last_name="Ray", first_name="Kim")
    employees[2].update(birth_date=date(1991, 2, 3))
    employees[3].update(last_name="Ray", first_name=None)
    employees[4].update(first_name=None)
    employees[20] = employees.pop(5) | dict(
        employee_id=20, last_name="New", hire_date=date(2024, 2, 1)
    )
    employees[21] = employees.pop(6) | dict(employee_id=21, last_name="New")
    old_snapshot = make_data(**tables, master_changes=feed + feed)
    traced = trace_changes(
        spark, old_snapshot.folder, make_data(employees=employees.values()).folder
    )
    assert_scalable(traced)
    assert_same_rows(
        traced,
        [
            (
                1,
                "last_name",
                "changed",
                "No 1",
                "Ray",
                False,
                "permitted",
                1,
                "manager",
            ),
            (1, "first_name", "changed", "Sam", "Kim", False, "denied", 2, "customer"),
            (
                2,
                "birth_date",
                "changed",
                "1990-01-01",
                "1991-02-03",
                True,
                "denied",
                3,
                "manager",
            ),
            (
                3,
                "last_name",
                "changed",
                "No 3",
                "Ray",
                False,
                "unexplained",
                None,
                None,
            ),
            (3, "first_name", "changed", "Sam", None, False, "unexplained", None, None),
            (4, "first_name", "changed", "Sam", None, False, "permitted", 5, "manager"),
            (5, None, "removed", None, None, False, "denied", 6, None),
            (6, None, "removed", None, None, False, "unexplained", None, None),
            (20, None, "added", None, None, False, "permitted", 7, "manager"),
            (21, None, "added", None, None, False, "unexplained", None, None),
        ],
    )
    with pytest.raises(ValueError, match="employees"):
        trace_changes(spark, old_snapshot.folder, old_snapshot.folder, "stock_levels")


@pytest.mark.parametrize(
    "job, table",
    [
        (master.update_employees, "employees"),
        (master.insert_positions, "job_positions"),
        (master.update_products, "products"),
        (master.insert_shifts, "shifts"),
    ],
)
def test_all_write_job_changes_are_traced_to_change_feed(
    spark, sample, tmp_path, job, table
):
    job(spark, sample.folder, tmp_path)
    traced = to_records(trace_changes(spark, sample.folder, tmp_path, table))
    principal_by_change_id = {
        row.change_id: row.principal for row in sample["master_changes"]
    }
    assert traced and {row.status for row in traced} <= {"permitted", "denied"}
    assert all(row.principal == principal_by_change_id[row.change_id] for row in traced)


def test_trace_of_empty_snapshots_is_empty(spark, empty):
    assert trace_changes(spark, empty.folder, empty.folder).isEmpty()
