"""Test a small warehouse network and boundary cases against hand-calculated results.

All names, addresses and logins are made up for the tests.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfshift import Output
from shelfshift.functions.clock import age_on
from shelfshift.plans.access import audits
from shelfshift.plans.access.sql_api import register_functions
from shelfshift.plans.inventory import reports as stock_reports
from shelfshift.plans.roster import conflicts
from shelfshift.plans.roster import reports as roster_reports
from shelfshift.plans.writes import master, stock, uploads
from shelfshift.plans.writes.load import load_database
from shelfshift.streaming.roster import admit_stream
from tests.support import (
    DataSet,
    assert_same_rows,
    march_time,
    to_multiset,
    make_change,
    literals,
    make_assignment,
    to_records,
    make_shift,
)

WRITE_ACTIONS = ["insert", "update", "delete"]
OBJECTS = {
    ("inventory", "table"): ["products", "warehouses", "stock_levels"],
    ("inventory", "table_function"): ["stock_matrix"],
    ("inventory", "scalar_function"): ["product_total", "product_label"],
    ("roster", "table"): ["job_positions", "employees", "shifts", "shift_assignments"],
    ("roster", "table_function"): ["latest_shift_end", "employee_shifts"],
}
# Each rule is (kind, role, actions, scope), where scope is a schema, an object or a column.
RULES = [
    ("grant", "director", ["select"], "inventory"),
    ("grant", "director", ["select"], "roster"),
    ("grant", "director", WRITE_ACTIONS, "inventory.warehouses"),
    ("grant", "director", WRITE_ACTIONS, "roster.job_positions"),
    ("grant", "operator", ["select", *WRITE_ACTIONS], "inventory"),
    ("deny", "operator", WRITE_ACTIONS, "inventory.warehouses"),
    ("grant", "manager", ["select", *WRITE_ACTIONS], "roster"),
    ("deny", "manager", WRITE_ACTIONS, "roster.job_positions"),
    ("deny", "manager", ["update"], "roster.employees.hire_date"),
    ("deny", "manager", ["update"], "roster.employees.birth_date"),
    ("grant", "manager", ["select"], "inventory.warehouses"),
    ("grant", "customer", ["select"], "inventory.stock_matrix"),
    ("grant", "customer", ["execute"], "inventory.product_total"),
    ("grant", "customer", ["execute"], "inventory.product_label"),
]


def _make_policy() -> list[dict]:
    rows = [
        dict(
            entry_kind="object", schema_name=schema, object_kind=kind, object_name=name
        )
        for (schema, kind), names in OBJECTS.items()
        for name in names
    ]
    for kind, role, actions, scope in RULES:
        target = dict(
            zip(["schema_name", "object_name", "column_name"], scope.split("."))
        )
        rows += [
            dict(target, entry_kind=kind, role_name=role, action=action)
            for action in actions
        ]
        rows.append(dict(entry_kind="member", principal=role, role_name=role))
    return rows


def _make_warehouse_tables() -> dict[str, list[dict]]:
    """Build three warehouses with three shifts each. Employees with two shifts rest 630 minutes."""
    product_names = ["Table oak", "Table pine", "Шкаф узкий", "Bench grey", "Shoe rack"]
    stock_levels = [
        (1, 1, 30),
        (3, 1, 3),
        (1, 2, 4),
        (2, 2, 9),
        (3, 2, 2),
        (2, 4, 8),
        (2, 5, 1),
        (3, 5, 9),
    ]
    shift_times = [
        ("09 14:30", "10 00:30"),
        ("10 01:00", "10 10:00"),
        ("10 11:00", "11 00:00"),
    ]
    crews = [
        [1, 2, 13],
        [3, 4],
        [1, 2],
        [5, 6],
        [7, 8],
        [5, 6],
        [9, 10],
        [11, 12],
        [9, 10, 13],
    ]
    employee_defaults = dict(
        first_name="Sam", birth_date=date(1990, 1, 1), hire_date=date(2020, 1, 1)
    )
    return dict(
        products=[
            dict(product_id=n, product_name=name, weight=1, length=1, height=1, width=1)
            for n, name in enumerate(product_names, 1)
        ],
        warehouses=[
            dict(storage_id=n, storage_address=f"{n} Dock Road") for n in (1, 2, 3)
        ],
        stock_levels=[
            dict(storage_id=w, product_id=p, quantity=q) for w, p, q in stock_levels
        ],
        job_positions=[dict(position_id=n, salary=20000) for n in (1, 2, 3, 4)],
        employees=[
            dict(employee_defaults, employee_id=n, last_name=f"No {n}", position_id=1)
            for n in range(1, 14)
        ],
        shifts=[
            make_shift(n + 1, *shift_times[n % 3], storage_id=n // 3 + 1)
            for n in range(9)
        ],
        shift_assignments=[
            make_assignment(e, n) for n, crew in enumerate(crews, 1) for e in crew
        ],
        access_policy=_make_policy(),
    )


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    return DataSet.write(
        tmp_path_factory.mktemp("network"), **_make_warehouse_tables()
    ).folder


def test_sample_network_loads_without_rejections(spark, network):
    summary_df = load_database(spark, network).groupBy("outcome").sum("row_count")
    assert_same_rows(summary_df, [("loaded", 62)])


def test_stock_reports(spark, network):
    quantities = [
        row.quantity for row in to_records(stock_reports.stock_matrix(spark, network))
    ]
    assert (len(quantities), quantities.count(0), sum(quantities)) == (15, 7, 66)
    expected_totals = [(1, 33), (2, 15), (3, None), (4, 8), (5, 10)]
    assert_same_rows(stock_reports.product_total(spark, network), expected_totals)


@pytest.mark.parametrize(
    "job, argument, expected",
    [
        (stock_reports.product_total, 2, [(2, 15)]),
        (stock_reports.product_total, 3, [(3, None)]),
        (stock_reports.product_total, 2**63 - 1, [(2**63 - 1, None)]),
        (stock_reports.product_label, 2, [(2, "Table")]),
        (stock_reports.product_label_corrected, 2, [(2, "Table pine: 15")]),
        (stock_reports.product_label_corrected, 3, [(3, None)]),
        (roster_reports.latest_shift_end, 13, [(13, march_time("11 00:00"))]),
        (roster_reports.latest_shift_end, 99, []),
        (
            roster_reports.employee_shifts_corrected,
            3,
            [(3, 2, march_time("10 01:00"), march_time("10 10:00"))],
        ),
        (
            roster_reports.employee_shifts,
            3,
            [(n, march_time("10 01:00"), march_time("10 10:00")) for n in range(1, 14)],
        ),
        (roster_reports.employee_shifts, None, []),
    ],
)
def test_report_lookup_by_id(spark, network, job, argument, expected):
    assert_same_rows(job(spark, network, argument), expected)


def test_product_label_truncates_total(spark, make_data):
    labels_by_total = {
        0: "A: 0",
        123: "A: 12",
        99999: "A: 99",
        100000: "A: *",
        -10000: "A: *",
        None: "A: ",
    }
    data = make_data(
        products=[
            dict(product_id=n, product_name="A") for n in range(len(labels_by_total))
        ],
        stock_levels=[
            dict(product_id=n, quantity=total)
            for n, total in enumerate(labels_by_total)
        ],
    )
    assert_same_rows(
        stock_reports.product_label(spark, data.folder),
        enumerate(labels_by_total.values()),
    )


@pytest.mark.parametrize("corrected", [False, True])
def test_sql_functions_with_constant_and_per_row_arguments(spark, network, corrected):
    register_functions(spark, network, corrected)
    scalars_df = spark.sql(
        "SELECT product_total(2), product_label(2), product_total(3), product_label(NULL)"
    )
    assert_same_rows(
        scalars_df, [(15, "Table pine: 15" if corrected else "Table", None, None)]
    )
    assert_same_rows(
        spark.sql("SELECT count(*), sum(quantity) FROM stock_matrix()"), [(15, 66)]
    )
    assert spark.sql("SELECT * FROM employee_shifts(1)").count() == (
        2 if corrected else 26
    )

    arguments = ["1", "1", "3", "99", "NULL"]
    # The argument columns share names with columns inside the functions and must resolve separately.
    inline_table = f"VALUES {', '.join(f'({a}, {a})' for a in arguments)} AS t(product_id, employee_id)"
    for name in ("product_total", "product_label"):
        expected = sum(
            (to_multiset(spark.sql(f"SELECT {name}({a})")) for a in arguments),
            Counter(),
        )
        assert (
            to_multiset(spark.sql(f"SELECT {name}(product_id) FROM {inline_table}"))
            == expected
        )
    for name in ("latest_shift_end", "employee_shifts"):
        expected = sum(
            (to_multiset(spark.sql(f"SELECT * FROM {name}({a})")) for a in arguments),
            Counter(),
        )
        assert (
            to_multiset(
                spark.sql(
                    f"SELECT f.* FROM {inline_table}, LATERAL {name}(employee_id) f"
                )
            )
            == expected
        )


@pytest.mark.parametrize("shallow_rows", [0, 1000])
def test_pagination_returns_each_row_exactly_once(
    spark, messy, monkeypatch, shallow_rows
):
    monkeypatch.setattr(roster_reports, "_SHALLOW_PAGE_ROWS", shallow_rows)
    pages = [
        roster_reports.shift_page(spark, messy.folder, offset, 70)
        for offset in (0, 70, 140)
    ]
    expected_sql = "SELECT shift_id, row_number() OVER (ORDER BY end_ts DESC, shift_id) FROM shifts"
    actual = [(row.shift_id, row.row_no) for page in pages for row in to_records(page)]
    assert_same_rows(actual, messy.sql(expected_sql))


def test_overlap_rule_boundary_cases(spark, make_data):
    shifts_by_batch = {
        1: [make_shift(2, "05 16:01", "06 00:01")],
        2: [make_shift(2, "05 16:00", "06 00:00")],
        3: [make_shift(2, "05 08:00", "05 16:00")],
        4: [make_shift(2, "05 08:00", "05 16:00", storage_id=2)],
        5: [make_shift(2, "05 07:00", "05 17:00")],
        6: [
            make_shift(2, "07 07:00", "07 17:00"),
            make_shift(3, "07 08:00", "07 16:00"),
        ],
    }
    data = make_data(
        shifts=[make_shift(1, "05 08:00", "05 16:00")],
        roster_changes=[
            make_change("shifts", "insert", batch_no=n, **row)
            for n, rows in shifts_by_batch.items()
            for row in rows
        ],
    )
    base_conflicts = [(2, 2), (3, 2), (6, 3)]
    for corrected, expected in (
        (False, base_conflicts),
        (True, [*base_conflicts, (5, 2), (6, 2)]),
    ):
        conflicts_df = conflicts.shift_conflicts(spark, data.folder, corrected)
        assert_same_rows(conflicts_df.select("batch_no", "shift_id"), expected)


def test_rest_rule_boundary_cases(spark, make_data):
    candidate_shifts = [
        make_shift(2, "06 00:00", "06 08:00"),
        make_shift(3, "05 23:59", "06 08:00"),
        make_shift(4, "04 16:00", "05 00:01"),
        make_shift(5, "05 16:00", "06 00:00"),
        make_shift(6, "05 08:01", "05 16:01"),
        make_shift(7, "05 08:00", "05 16:00"),
    ]
    data = make_data(
        shifts=[make_shift(1, "05 08:00", "05 16:00"), *candidate_shifts],
        shift_assignments=[make_assignment(1, 1)],
        roster_changes=[
            make_change(
                "shift_assignments", "insert", batch_no=n, **make_assignment(1, n)
            )
            for n in range(2, 8)
        ],
    )
    base_conflicts = [(3, 479), (4, 479), (5, 0), (6, -479)]
    for job, expected in (
        (conflicts.rest_conflicts, base_conflicts),
        (conflicts.rest_conflicts_corrected, [*base_conflicts, (7, -480)]),
    ):
        assert_same_rows(
            job(spark, data.folder).select("shift_id", "gap_minutes"), expected
        )


@pytest.mark.parametrize("corrected", [False, True])
def test_shift_update_checks_rest_only_in_corrected_mode(
    spark, make_data, tmp_path, corrected
):
    shift_updates = [
        make_shift(9, "10 10:01", "10 23:01", storage_id=3),
        make_shift(3, "09 04:00", "09 14:00"),
    ]
    data = make_data(
        **_make_warehouse_tables(),
        roster_changes=[
            make_change("shifts", "update", **row) for row in shift_updates
        ],
    )
    shifts_df = uploads.admit_shifts(spark, data.folder, tmp_path, corrected)
    assert shifts_df.filter("batch_no = 1").count() == (0 if corrected else 2)
    quarantine_df = (
        Output(spark, tmp_path)
        .read("quarantine")
        .select("shift_id", "error_code", "row_error")
    )
    assert_same_rows(
        quarantine_df, [(9, "51002", None), (3, "51002", "51002")] if corrected else []
    )


@pytest.mark.parametrize("corrected", [False, True])
def test_each_batch_is_validated_against_committed_state(
    spark, make_data, tmp_path, corrected
):
    day_5 = ("05 08:00", "05 16:00")
    day_7 = ("07 08:00", "07 16:00")
    batches = [
        (
            "51001",
            [("insert", make_shift(2, *day_5)), ("insert", make_shift(3, *day_7))],
        ),
        ("constraint", [("update", make_shift(3, *day_7))]),
        (None, [("update", make_shift(1, *day_7))]),
        (None, [("insert", make_shift(2, *day_5))]),
        ("constraint", [("insert", make_shift(2, "20 08:00", "20 16:00"))]),
        (None, [("update", make_shift(1, *day_5)), ("update", make_shift(2, *day_7))]),
        (
            "51001" if corrected else None,
            [("insert", make_shift(3, "07 07:59", "07 16:01"))],
        ),
    ]
    data = make_data(
        warehouses=[dict(storage_id=1)],
        shifts=[make_shift(1, *day_5)],
        roster_changes=[
            make_change("shifts", action, batch_no=batch_no, **row)
            for batch_no, (_, changes) in enumerate(batches)
            for action, row in changes
        ],
    )
    shifts_df = uploads.admit_shifts(spark, data.folder, tmp_path, corrected)
    expected = [
        (1, march_time("05 08:00"), 5),
        (2, march_time("07 08:00"), 5),
        (3, march_time("07 07:59"), 6),
    ]
    assert_same_rows(
        shifts_df.drop("end_ts", "storage_id"), expected[:2] if corrected else expected
    )
    errors_df = (
        Output(spark, tmp_path)
        .read("quarantine")
        .select("batch_no", "error_code")
        .distinct()
    )
    assert_same_rows(
        errors_df, [(n, error) for n, (error, _) in enumerate(batches) if error]
    )


def test_rest_check_includes_orphan_assignment_after_shift_insert(spark, make_data):
    data = make_data(
        warehouses=[dict(storage_id=1), dict(storage_id=2)],
        employees=[dict(employee_id=1)],
        shifts=[
            make_shift(1, "05 00:00", "05 08:00"),
            make_shift(3, "05 16:00", "06 00:00"),
        ],
        shift_assignments=[make_assignment(1, 2)],
        roster_changes=[
            make_change(
                "shift_assignments", "insert", batch_no=1, **make_assignment(1, 1)
            ),
            make_change(
                "shifts",
                "insert",
                batch_no=2,
                **make_shift(2, "05 08:00", "05 16:00", 2),
            ),
            make_change(
                "shift_assignments", "insert", batch_no=2, **make_assignment(1, 3)
            ),
        ],
    )
    outcomes_df = admit_stream(spark, data.folder).select("batch_no", "outcome")
    assert_same_rows(outcomes_df, [(1, "accepted"), (2, "accepted"), (2, "51002")])


@pytest.mark.parametrize(
    "corrected, held", [(False, [(2, None), (5, 1)]), (True, [(5, 1)])]
)
def test_update_removes_old_assignment_only_in_corrected_mode(
    spark, make_data, corrected, held
):
    reassignment = make_change(
        "shift_assignments",
        "update",
        **make_assignment(3, 5),
        old_employee_id=3,
        old_shift_id=2,
    )
    data = make_data(**_make_warehouse_tables(), roster_changes=[reassignment])
    assignments_df = uploads.update_assignments(spark, data.folder, corrected=corrected)
    assert_same_rows(assignments_df.filter("employee_id = 3").drop("employee_id"), held)


def test_delete_is_blocked_for_referenced_rows(spark, make_data, tmp_path):
    deletes = [
        make_change("products", "delete", product_id=3),
        make_change("products", "delete", product_id=99),
        make_change("job_positions", "delete", position_id=1, statement_id=-1),
        make_change("job_positions", "delete", position_id=2, statement_id=-1),
    ]
    report_df = master.delete_rows(
        spark,
        make_data(**_make_warehouse_tables(), master_changes=deletes).folder,
        tmp_path,
    )
    assert_same_rows(
        report_df.select("row_id", "status", "blockers"),
        [
            (3, "deleted", 0),
            (99, "missing", 0),
            (1, "blocked", 13),
            (2, "rolled_back", 0),
        ],
    )
    output = Output(spark, tmp_path)
    row_counts = {name: output.read(name).count() for name in output.table_names()}
    assert row_counts == dict(
        products=4, warehouses=3, job_positions=4, employees=13, shifts=9, quarantine=2
    )
    quarantine_df = Output(spark, tmp_path).read("quarantine")
    assert_same_rows(quarantine_df.select("status"), [("blocked",), ("rolled_back",)])


@pytest.mark.parametrize(
    "rule, lost",
    [
        (dict(object_name="employees"), 2),
        (dict(object_name="employees", column_name="last_name"), 1),
        (dict(schema_name="roster"), 3),
    ],
)
def test_proposed_deny_rule_impact(spark, make_data, rule, lost):
    targets = [
        ("employees", None),
        ("employees", "last_name"),
        ("employees", "hire_date"),
        ("shifts", None),
    ]
    request_defaults = dict(
        principal="manager", action="update", requested_at=march_time("01 09:00")
    )
    requests = [
        dict(request_defaults, request_id=n, object_name=o, column_name=c)
        for n, (o, c) in enumerate(targets)
    ]
    data = make_data(access_policy=_make_policy(), access_requests=requests)
    impact_df = audits.new_deny_impact(spark, data.folder, action="update", **rule)
    assert_same_rows(impact_df, [("manager", lost, 3, march_time("01 09:00"))])


def test_insert_employees_uses_supplied_current_date(spark, make_data, tmp_path):
    def make_employee_insert(**dates):
        literal_values = literals(last_name="Doe", first_name="Al", **dates)
        return make_change(
            "employees", "insert", position_id=1, literals=literal_values
        )

    inserts = [
        make_employee_insert(birth_date="2012.05.01"),
        make_employee_insert(birth_date="2012.05.02"),
        make_employee_insert(birth_date="1.5.90", hire_date=None),
    ]
    data = make_data(**_make_warehouse_tables(), master_changes=inserts)
    inserted_df = master.insert_employees(
        spark, data.folder, tmp_path, today=date(2030, 5, 1)
    )
    assert_same_rows(
        inserted_df.select("employee_id", "hire_date"), [(14, date(2030, 5, 1))]
    )
    assert_same_rows(
        Output(spark, tmp_path).read("quarantine").select("broken_rules"),
        [(["birth_date:underage"],), (["birth_date:unreadable", "hire_date:null"],)],
    )


def test_age_around_birthdays_and_leap_days(spark):
    cases = [
        ("2000-06-15", "2018-06-14", 17),
        ("2000-06-15", "2018-06-15", 18),
        ("2004-02-29", "2022-02-28", 17),
        ("2004-02-29", "2022-03-01", 18),
        ("2006-02-28", "2024-02-29", 18),
        ("2006-03-01", "2024-02-29", 17),
        ("2024-03-01", "2024-02-29", -1),
    ]
    df = spark.createDataFrame(cases, "born string, day string, age int")
    age = age_on(col("born").cast("date"), col("day").cast("date"))
    assert_same_rows(df.withColumn("age", age), cases)


def _collect_change_ids(*dfs):
    return [
        (row.change_id,) for df in dfs for row in to_records(df.select("change_id"))
    ]


def test_staging_preserves_raw_text_of_invalid_rows(spark, make_data, tmp_path):
    changes = [
        make_change(
            "shifts",
            "insert",
            storage_id=1,
            literals=literals(end_ts=end_text, begin_ts="20240310 1:00"),
        )
        for end_text in ("20240310 9:00", "10 March")
    ]
    master.stage_shift_literals(
        spark,
        make_data(**_make_warehouse_tables(), master_changes=changes).folder,
        tmp_path,
    )
    output = Output(spark, tmp_path)
    assert_same_rows(
        output.read("staged_shifts").select("end_ts"), [(march_time("10 09:00"),)]
    )
    assert_same_rows(
        output.read("quarantine").select("end_text", "status"),
        [("10 March", "bad_time")],
    )


def test_merge_stock_quarantines_invalid_changes_with_reason(
    spark, make_data, tmp_path
):
    cases = {
        "unknown_warehouse": make_change("", "delete", storage_id=9, product_id=1),
        "unknown_product": make_change("", "insert", storage_id=1, quantity=1),
        "bad_quantity": make_change(
            "", "update", storage_id=1, product_id=1, quantity=32768
        ),
        "unknown_action": make_change(
            "", "count", storage_id=1, product_id=1, quantity=1
        ),
    }
    data = make_data(**_make_warehouse_tables(), stock_changes=[*cases.values()] * 2)
    assert stock.merge_stock(spark, data.folder, tmp_path).dropna().isEmpty()
    quarantine_df = (
        Output(spark, tmp_path).read("quarantine").select("reason", "change_id")
    )
    assert_same_rows(
        quarantine_df, [(reason, row["change_id"]) for reason, row in cases.items()]
    )
