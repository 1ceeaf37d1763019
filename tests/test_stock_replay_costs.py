"""Tests that stock replay excludes irrelevant rows from conflict resolution and avoids redundant scans."""

from __future__ import annotations

from unittest.mock import Mock

from shelfshift import Output
from shelfshift.plans.writes import stock_statements
from shelfshift.session import scratch_table
from tests.support import assert_same_rows, make_change, with_read_counter


def test_conflict_resolution_only_receives_keys_that_affect_outcomes(
    spark, make_data, monkeypatch
):
    resolver_spy = Mock(wraps=stock_statements.failed_holdings)
    monkeypatch.setattr(stock_statements, "failed_holdings", resolver_spy)
    levels = [dict(storage_id=1, product_id=n, quantity=5) for n in range(300)]
    updates = [make_change("", "update", **row | dict(quantity=7)) for row in levels]
    duplicate_insert = make_change("", "insert", **levels[0])
    data = make_data(
        warehouses=[dict(storage_id=1)],
        products=[dict(product_id=0)],
        stock_levels=levels,
        stock_changes=[*updates, duplicate_insert, updates[0]],
    )
    expected = [(row["statement_id"], "accepted", 1, 1, 2) for row in updates]
    expected.append((duplicate_insert["statement_id"], "duplicate", 1, 0, 0))
    assert_same_rows(
        stock_statements.replay_stock_statements(spark, data.folder), expected
    )
    assert resolver_spy.call_args.args[0].count() == 3


def test_feed_is_scanned_once_per_use_and_opening_stock_is_not_copied(
    spark, make_data, monkeypatch
):
    table_stats = []

    def materialize_with_counter(df):
        materialized_df = scratch_table(df)
        counted_df, rows_read = with_read_counter(materialized_df)
        table_stats.append((materialized_df.count(), rows_read))
        return counted_df

    monkeypatch.setattr(stock_statements, "scratch_table", materialize_with_counter)
    levels = [dict(storage_id=1, product_id=n, quantity=5) for n in range(20)]
    feed = [
        *(make_change("", "update", **row) for row in levels),
        make_change("", "insert", **levels[0]),
    ]
    data = make_data(stock_levels=levels, stock_changes=feed)
    stock_statements.replay_stock_statements(spark, data.folder).collect()
    # One scan each for statements, rows that affect outcomes, accepted rows and quarantined rows.
    assert table_stats[0][1].value <= 4 * len(feed)
    assert max(num_rows for num_rows, _ in table_stats) == len(feed)


def test_replay_handles_null_ids_and_duplicate_rows(spark, make_data, tmp_path):
    existing_key = dict(storage_id=1, product_id=1)
    feed = [
        make_change("", "update", statement_id=1, storage_id=1, quantity=9),
        make_change("", "insert", statement_id=2, storage_id=1, quantity=9),
        make_change("", "delete", statement_id=2, **existing_key),
        make_change("", "update", statement_id=3, **existing_key, quantity=1),
    ]
    levels = [existing_key | dict(quantity=2)] * 2 + [
        dict(storage_id=1, product_id=2),
        dict(quantity=3),
    ]
    data = make_data(stock_levels=levels, stock_changes=feed * 2)
    outcomes = stock_statements.replay_stock_statements(spark, data.folder, tmp_path)
    expected = [
        (1, "accepted", 1, 0, 0),
        (2, "null", 2, 0, 0),
        (3, "accepted", 1, 1, -3),
    ]
    assert_same_rows(outcomes, expected)
    output = Output(spark, tmp_path)
    assert_same_rows(output.read("stock_levels"), [(1, 1, 1), (1, 2, 0)])
    assert_same_rows(
        output.read("quarantine").select("statement_id", "outcome"), [(2, "null")] * 2
    )
