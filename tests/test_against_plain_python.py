"""Compare jobs that depend on write order with sequential Python reference implementations."""

from __future__ import annotations

import pytest

from shelfshift import Output
from shelfshift.plans.publishing.strict import publish_or_fail
from shelfshift.plans.writes import backlog, master, stock, uploads
from shelfshift.plans.writes.load import load_database
from shelfshift.plans.writes.stock_statements import replay_stock_statements
from shelfshift.streaming.roster import admit_stream
from tests import by_hand
from tests.by_hand import (
    KEYS,
    UNIQUE_COLUMNS,
    VALUES,
    Roster,
    fault,
    normalize_name,
    has_duplicates,
)
from tests.support import assert_same_rows, group_rows, to_records

parametrize_rule_modes = pytest.mark.parametrize(
    "corrected", [False, True], ids=["standard", "corrected"]
)


def _assert_quarantined(spark, output_dir, uploads_and_outcomes):
    assert_same_rows(
        Output(spark, output_dir).read("quarantine").select("change_id", "error_code"),
        [
            (r.change_id, outcome)
            for rows, outcome in uploads_and_outcomes
            for r in rows
            if outcome != "accepted"
        ],
    )


@parametrize_rule_modes
def test_admit_shifts_matches_reference(spark, data, corrected, tmp_path):
    roster = Roster(data, corrected)
    batches = group_rows(
        data.changes("roster_changes", table_name="shifts"), "batch_no"
    )
    outcomes = [
        (rows, roster.write_shifts(rows, batch_no)) for batch_no, rows in batches
    ]
    result_df = uploads.admit_shifts(spark, data.folder, tmp_path, corrected)
    assert_same_rows(
        result_df, [(shift_id, *row) for shift_id, row in roster.shifts.items()]
    )
    _assert_quarantined(spark, tmp_path, outcomes)


@parametrize_rule_modes
@pytest.mark.parametrize(
    "action, job",
    [("insert", uploads.admit_assignments), ("update", uploads.update_assignments)],
)
def test_assignment_writes_match_reference(
    spark, data, action, job, corrected, tmp_path
):
    roster = Roster(data, corrected)
    changes = data.changes(
        "roster_changes", table_name="shift_assignments", action=action
    )
    outcomes = [
        (rows, roster.write_assignments(rows, n))
        for n, rows in group_rows(changes, "batch_no")
    ]
    result_df = job(spark, data.folder, tmp_path, corrected)
    assert_same_rows(
        result_df, [(*pair, batch_no) for pair, batch_no in roster.pairs.items()]
    )
    _assert_quarantined(spark, tmp_path, outcomes)


@pytest.mark.parametrize(
    "table, write, job",
    [
        ("shifts", Roster.write_shifts, backlog.replay_shift_statements),
        (
            "shift_assignments",
            Roster.write_assignments,
            backlog.replay_assignment_statements,
        ),
    ],
    ids=["shifts", "assignments"],
)
def test_backlog_replay_matches_reference(spark, data, table, write, job):
    roster = Roster(data)
    changes = data.changes("roster_changes", table_name=table, action="insert")
    expected = [
        (n, write(roster, rows, n), len(rows))
        for n, rows in group_rows(changes, "statement_id")
    ]
    assert_same_rows(job(spark, data.folder), expected)


def test_admit_stream_matches_reference(spark, data, tmp_path):
    roster, expected = by_hand.admit_uploads(data)
    assert_same_rows(admit_stream(spark, data.folder, tmp_path), expected)
    output = Output(spark, tmp_path)
    assert_same_rows(
        output.read_all("shifts"), [(n, *row) for n, row in roster.shifts.items()]
    )
    assignments_df = output.read_all("shift_assignments").dropna(
        subset=["employee_id", "shift_id"]
    )
    assert_same_rows(
        assignments_df.distinct(), [(*pair, n) for pair, n in roster.pairs.items()]
    )
    rejected_count = sum(
        num_rows for _, _, outcome, num_rows in expected if outcome != "accepted"
    )
    assert output.read_all("quarantine").count() == rejected_count


def test_publish_or_fail_matches_reference(spark, data, tmp_path):
    roster, expected = by_hand.publish_uploads(data)
    assert_same_rows(publish_or_fail(spark, data.folder, tmp_path), expected)
    output = Output(spark, tmp_path)
    assert bool(output.versions) == any(run[1] == "published" for run in expected)
    if output.versions:
        tables = output.input_tables()
        assert_same_rows(
            tables["shifts"], [(n, *row[:3]) for n, row in roster.shifts.items()]
        )
        assert_same_rows(tables["shift_assignments"], list(roster.pairs))


@pytest.mark.parametrize(
    "table, job",
    [
        ("products", master.insert_products),
        ("warehouses", master.insert_warehouses),
        ("job_positions", master.insert_positions),
        ("employees", master.insert_employees),
    ],
)
def test_master_inserts_match_reference(spark, data, table, job, tmp_path):
    existing_rows = [vars(row) for row in data[table]]
    unique_column = UNIQUE_COLUMNS.get(table)
    max_id = max((row[KEYS[table][0]] for row in existing_rows), default=0)
    existing_names = {normalize_name(row.get(unique_column)) for row in existing_rows}
    position_ids = {row.position_id for row in data["job_positions"]}
    accepted, rejected = [], []
    changes = data.changes("master_changes", table_name=table, action="insert")
    for _, rows in group_rows(changes, "statement_id"):
        parsed_rows = [by_hand.parse_change_values(row) for row in rows]
        names = [
            normalize_name(values[unique_column])
            for values in parsed_rows
            if unique_column
        ]
        has_orphans = table == "employees" and any(
            row.position_id not in position_ids for row in rows
        )
        if (
            any(map(fault, parsed_rows))
            or has_orphans
            or has_duplicates(names)
            or existing_names.intersection(names)
        ):
            rejected += [(row.change_id,) for row in rows]
            continue
        existing_names.update(names)
        for row, values in zip(rows, parsed_rows):
            accepted.append(
                (row.change_id, max_id + len(accepted) + 1, *values.values())
            )

    assert_same_rows(job(spark, data.folder, tmp_path), accepted)
    output = Output(spark, tmp_path)
    expected_rows = [
        *(row.values() for row in existing_rows),
        *(row[1:] for row in accepted),
    ]
    assert_same_rows(output.read(table), expected_rows)
    assert_same_rows(output.read("quarantine").select("change_id"), rejected)


def test_shift_inserts_from_literals_match_reference(spark, data, tmp_path):
    shifts = {
        row.shift_id: (row.begin_ts, row.end_ts, row.storage_id)
        for row in data["shifts"]
    }
    storage_ids = {row.storage_id for row in data["warehouses"]}
    expected = []
    changes = data.changes("master_changes", table_name="shifts", action="insert")
    for _, rows in group_rows(changes, "statement_id"):
        parsed_rows = [by_hand.parse_change_values(row) for row in rows]
        new_shifts = [
            (
                *(None if fault({"begin_ts": ts}) else ts for ts in timestamps),
                storage_id,
            )
            for *timestamps, storage_id in map(dict.values, parsed_rows)
        ]
        if any(
            fault(values) or values["storage_id"] not in storage_ids
            for values in parsed_rows
        ):
            outcome = "constraint"
        elif any(
            by_hand.overlaps(shift, other)
            for n, shift in enumerate(new_shifts)
            for other in [*shifts.values(), *new_shifts[:n], *new_shifts[n + 1 :]]
        ):
            outcome = "51001"
        else:
            outcome = "accepted"
        for row, (begin, end, storage_id) in zip(rows, new_shifts):
            shift_id = max(shifts, default=0) + 1 if outcome == "accepted" else None
            expected.append((row.change_id, outcome, shift_id, storage_id, begin, end))
            if shift_id:
                shifts[shift_id] = (begin, end, storage_id)

    assert_same_rows(master.insert_shifts(spark, data.folder, tmp_path), expected)
    output = Output(spark, tmp_path)
    assert_same_rows(
        output.input_tables()["shifts"], [(n, *row) for n, row in shifts.items()]
    )
    rejected = [row[:2] for row in expected if row[1] != "accepted"]
    assert_same_rows(output.read("quarantine").select("change_id", "outcome"), rejected)
    assert "literals" in output.read("quarantine").columns


@pytest.mark.parametrize(
    "table, job",
    [
        ("products", master.update_products),
        ("warehouses", master.update_warehouses),
        ("job_positions", master.update_positions),
        ("employees", master.update_employees),
    ],
)
def test_master_updates_match_reference(spark, data, table, job, tmp_path):
    expected, rejected = by_hand.update_rows(data, table)
    assert_same_rows(job(spark, data.folder, tmp_path), expected)
    output = Output(spark, tmp_path)
    assert_same_rows(output.input_tables()[table], [row[:-1] for row in expected])
    quarantine = to_records(output.read("quarantine"))
    assert sorted(row.change_id for row in quarantine) == sorted(rejected)
    for _, rows in group_rows(quarantine, "statement_id"):
        assert any(row.broken_rules for row in rows)


def test_stock_replay_matches_reference(spark, data, tmp_path):
    expected, levels = by_hand.replay_stock(data)
    assert_same_rows(replay_stock_statements(spark, data.folder, tmp_path), expected)
    output = Output(spark, tmp_path)
    totals_df = (
        output.input_tables()["stock_levels"]
        .groupBy("storage_id", "product_id")
        .sum("quantity")
    )
    assert_same_rows(totals_df, [(*key, quantity) for key, quantity in levels.items()])
    assert_same_rows(
        output.read("quarantine").groupBy("statement_id", "outcome").count(),
        [row[:3] for row in expected if row[1] != "accepted"],
    )


def test_append_stock_matches_reference(spark, data, tmp_path):
    stock_rows = [
        (row.storage_id, row.product_id, row.quantity) for row in data["stock_levels"]
    ]
    existing_keys = {row[:2] for row in stock_rows}
    storage_ids = {row.storage_id for row in data["warehouses"]}
    product_ids = {row.product_id for row in data["products"]}
    expected, quarantined = [], []
    for statement_id, rows in group_rows(
        data.changes("stock_changes", action="insert"), "statement_id"
    ):
        new_rows = [(row.storage_id, row.product_id, row.quantity) for row in rows]
        new_keys = [row[:2] for row in new_rows]
        if any(None in row for row in new_rows):
            outcome = "null"
        elif any(not 0 <= row.quantity <= 32767 for row in rows):
            outcome = "value"
        elif any(
            storage_id not in storage_ids or product_id not in product_ids
            for storage_id, product_id in new_keys
        ):
            outcome = "reference"
        elif has_duplicates(new_keys) or existing_keys.intersection(new_keys):
            outcome = "duplicate"
        else:
            outcome = "accepted"
            existing_keys.update(new_keys)
            stock_rows += new_rows
        expected.append((statement_id, outcome, len(rows)))
        quarantined += [
            (row.change_id, outcome) for row in rows if outcome != "accepted"
        ]

    assert_same_rows(stock.append_stock(spark, data.folder, tmp_path), expected)
    output = Output(spark, tmp_path)
    assert_same_rows(output.read("stock_levels"), stock_rows)
    assert_same_rows(
        output.read("quarantine").select("change_id", "outcome"), quarantined
    )


def _table_to_tuples(tables, name):
    columns = KEYS[name] + VALUES[name]
    return [
        tuple(row[column] for column in columns) for row in tables.rows[name].values()
    ]


def test_load_database_matches_reference(spark, data, tmp_path):
    outcomes, tables = by_hand.load(data)
    summary_df = load_database(spark, data.folder, tmp_path)
    assert_same_rows(
        summary_df, [(*key, num_rows) for key, num_rows in outcomes.items()]
    )
    output = Output(spark, tmp_path)
    for name in KEYS:
        loaded_df = output.read(name)
        quarantine_df = output.read(f"{name}_quarantine").drop("outcome")
        assert_same_rows(loaded_df, _table_to_tuples(tables, name))
        assert_same_rows(
            quarantine_df.union(loaded_df), [vars(row).values() for row in data[name]]
        )
    assert dict(output.read("stock_levels").dtypes)["quantity"] == "smallint"
