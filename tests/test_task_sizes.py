"""Test that the number of rows per task stays bounded regardless of compression ratio."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from shelfshift.operators import ordered, sizing
from shelfshift.plans.inventory.history import stock_ledger
from shelfshift.plans.inventory.traffic import stock_changes_by_shift
from tests.support import (
    assert_same_rows,
    march_time,
    make_change,
    make_assignment,
    make_shift,
)

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


def _max_rows_per_task(df) -> int:
    rows = df.withColumn("task", spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values())


@pytest.mark.parametrize("hot_rows", [0, 1000])
def test_ordered_operators_limit_partition_size(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 32)
    df = spark.range(4000).selectExpr(f"if(id < {hot_rows}, -1, id DIV 2) AS key", "id")
    running_counts_df = ordered.add_running_aggregates(
        df, ["key"], ["id"], before={"earlier": ordered.total(lit(1))}
    )
    expected = [(n, n if n < hot_rows else n % 2) for n in range(4000)]
    assert_same_rows(running_counts_df.select("id", "earlier"), expected)
    for result_df in (
        running_counts_df,
        ordered.find_runs(df, ["key"], ["id"], col("id")),
    ):
        assert _max_rows_per_task(result_df) <= 3 * ROWS_PER_TASK


def test_stock_changes_by_shift_aggregates_across_partitions(spark, make_data):
    in_shift_fields = dict(storage_id=1, changed_at=march_time("01 09:00"))
    changes = [
        make_change("", "update", product_id=n % 300 or None, **in_shift_fields)
        for n in range(900)
    ]
    data = make_data(
        shifts=[make_shift(7, "01 08:00", "01 16:00")],
        shift_assignments=[make_assignment(1, 7)],
        stock_changes=[
            *changes,
            *changes[:50],
            make_change("", "delete", storage_id=1),
        ],
    )
    expected = [(1, 7, 900, 299, True), (1, None, 1, 0, False)]
    assert_same_rows(stock_changes_by_shift(spark, data.folder), expected)


def test_stock_ledger_limits_partition_size(spark, make_data, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 32)
    hot_key_fields = dict(storage_id=0, product_id=1, changed_at=march_time("01 09:00"))
    changes = [
        make_change("", "update", quantity=n % 2, **hot_key_fields) for n in range(400)
    ]
    levels = [dict(storage_id=n, product_id=1, quantity=n) for n in range(2000)]
    ledger_df = stock_ledger(
        spark, make_data(stock_levels=levels, stock_changes=changes * 2).folder
    )
    assert_same_rows(
        ledger_df.drop("product_id", "month_start"),
        [(0, 0, 200, 199, 1), *((n, n, 0, 0, n) for n in range(1, 2000))],
    )
    assert _max_rows_per_task(ledger_df) <= ROWS_PER_TASK
