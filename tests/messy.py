"""Generate small random tables with frequent edge cases. All data is synthetic.

Only the guarantees of the real tables hold: counter-generated IDs are unique, and a redelivered row
is an exact duplicate. IDs exceed 32 bits, timestamps span a leap day, a month end and a
daylight-saving gap, and statements may mix tables and actions.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

from shelfshift.model import MASTER_TABLES, STORED_TABLES
from tests.support import MINUTE

_LARGE_INT = 2**60
_START = datetime(2024, 2, 26)
_ID_COUNTS = {
    "product_id": 14,
    "storage_id": 9,
    "position_id": 6,
    "employee_id": 45,
    "shift_id": 150,
}
_BLANKS = [None, "", "  "]
_EDGE_CASE_NAMES = [
    *_BLANKS,
    "\t",
    "A",
    "a ",
    " a",
    "Стол",
    "СТОЛ  ",
    "😀" * 50,
    "x" * 51,
    "y" * 256,
]
_EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " 12 ",
        "+7.005",
        "-1",
        "0",
        "0.004",
        "0.005",
        "999.994",
        "999.995",
        "1e2",
        "1.",
    ),
    *(".5", "1,5", "١٢", "12\n", "0" * 45 + "3", "9" * 45, "2." + "4" * 45),
    *("9999.995", "200000.005"),
]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        " 1990.01.02 ",
        "2006.02.01",
        "2006.02.02",
        "2023.02.29",
        "2000.02.29",
        "1990.1.2",
    ),
    *(
        "0000.01.01",
        "0001.01.01",
        "1582.10.10",
        "1990-01-02",
        "1990.13.01",
        "1990.01.02\n",
    ),
]
_EDGE_CASE_TIMES = [
    *(None, "", "20240310 2:30", " 20240310 10:29:59.999 ", "20240310 10:29:29.998"),
    *("20240230 1:00", "20240310 10:29:29.999", "20240310 24:00", "20240310 10:30:60"),
    *(
        "20240310 10:30:10.5",
        "18991231 23:59:30",
        "18991231 23:59",
        "20790606 23:59:30",
    ),
    *("99991231 23:59:59", "00000101 0:00"),
]
_FUNCTIONS = {
    "stock_matrix": "table_function",
    "latest_shift_end": "table_function",
    "product_total": "scalar_function",
    "product_label": "scalar_function",
}
_ACTIONS = ["select", "insert", "update", "delete", "execute"]
_LOGINS = ["root", "ann", "Ann", "bo", "cy", "di", "stranger", None]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    return _MessyDataGenerator(seed).tables()


class _MessyDataGenerator(random.Random):
    def mostly(self, default, edge_cases, rate=0.08):
        return self.choice(edge_cases) if self.random() < rate else default

    def id(self, column: str, rate=0.06):
        return self.mostly(
            _LARGE_INT + self.randrange(_ID_COUNTS[column]),
            [None, 7, _LARGE_INT + _ID_COUNTS[column]],
            rate,
        )

    def name(self):
        return self.mostly(f"Name {self.randrange(60)}", _EDGE_CASE_NAMES, 0.15)

    def bounds(self, days=16, rate=0.2, start=_START) -> dict:
        begin = start + MINUTE * (
            120 * self.randrange(12 * days) + self.choice([0, 0, 0, 1, -1])
        )
        edge_case_durations = [0, -1, -479, -480, -900, 30, 479, 1441, 9000]
        duration = self.mostly(
            self.choice([480, 480, 481, 600, 1440]), edge_case_durations, rate
        )
        return dict(
            begin_ts=self.mostly(begin, [None, None, datetime(1, 1, 1)], rate / 5),
            end_ts=self.mostly(
                begin + MINUTE * duration,
                [None, None, datetime(9999, 12, 31)],
                rate / 5,
            ),
        )

    def moment(self, days=16) -> datetime:
        seconds = self.choice([0, 0, 0.5, 30, 60, 300, 300.5])
        return _START + timedelta(hours=2 * self.randrange(12 * days), seconds=seconds)

    def numbered(self, column: str, make_row) -> list[dict]:
        return [
            {**make_row(), column: _LARGE_INT + n} for n in range(_ID_COUNTS[column])
        ]

    def delivered(self, rows: list[dict], id_column: str | None = None) -> list[dict]:
        """Optionally assign IDs in random order, then add duplicates and shuffle the rows."""
        if id_column:
            self.shuffle(rows)
            rows = [{**row, id_column: _LARGE_INT + n} for n, row in enumerate(rows)]
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def tables(self) -> dict[str, list[dict]]:
        def make_measurement():
            return self.mostly(
                Decimal(self.randrange(1, 99999)) / 100, [None, 0, -1], 0.04
            )

        def make_employee():
            edge_case_birth_dates = [
                None,
                date(2006, 2, 1),
                date(2006, 3, 1),
                date(2008, 2, 29),
                date(2030, 5, 1),
            ]
            return dict(
                last_name=self.mostly(
                    self.choice(["Kim", "LEE ", "Юн"]), _EDGE_CASE_NAMES
                ),
                first_name=self.mostly(
                    self.choice(["kim", "Lee", "юн"]), _EDGE_CASE_NAMES
                ),
                birth_date=self.mostly(
                    date(1990, 1, self.randint(1, 3)), edge_case_birth_dates, 0.2
                ),
                hire_date=self.mostly(date(2020, 1, 1), [None, date(2024, 3, 3)], 0.15),
                position_id=self.id("position_id"),
            )

        def make_position():
            salary = self.mostly(30001, [None, 10000, 200000, Decimal("9999.99")], 0.5)
            return dict(position_name=self.name(), salary=salary)

        size_columns = ["weight", "length", "height", "width"]
        tables = dict(
            products=self.numbered(
                "product_id",
                lambda: dict(
                    {c: make_measurement() for c in size_columns},
                    product_name=self.name(),
                ),
            ),
            warehouses=self.numbered(
                "storage_id", lambda: dict(storage_address=self.name())
            ),
            stock_levels=self.delivered([self.stock(0.15) for _ in range(40)]),
            job_positions=self.numbered("position_id", make_position),
            employees=self.numbered("employee_id", make_employee),
            shifts=self.numbered(
                "shift_id",
                lambda: dict(self.bounds(), storage_id=self.id("storage_id")),
            ),
            shift_assignments=self.delivered([self.assignment() for _ in range(140)]),
            stock_changes=self.feed(260, self.stock_statement),
            master_changes=self.feed(330, self.master_statement),
            access_policy=self.policy(),
            access_requests=self.delivered(
                [self.request() for _ in range(500)], "request_id"
            ),
        )
        return dict(
            tables, roster_changes=self.roster_feed(tables["shift_assignments"])
        )

    def stock(self, rate: float) -> dict:
        return dict(
            storage_id=self.id("storage_id", rate),
            product_id=self.id("product_id", rate),
            quantity=self.mostly(
                self.choice([0, 0, 1, 5, 32767]), [None, -9, 32768, 2**31 - 1], rate
            ),
        )

    def assignment(self, rate=0.06) -> dict:
        return dict(
            employee_id=self.id("employee_id", rate), shift_id=self.id("shift_id", rate)
        )

    def feed(self, num_statements: int, make_rows) -> list[dict]:
        rows = []
        for index in range(num_statements):
            changed_at = self.moment()
            login = self.mostly(self.choice(["root", "ann"]), _LOGINS, 0.2)
            for row in make_rows() + self.mostly([], [make_rows()], 0.04):
                delay = timedelta(seconds=self.choice([0, 3600, 3600.001, 90000]))
                timestamps = dict(changed_at=changed_at, received_at=changed_at + delay)
                rows.append(
                    dict(
                        row,
                        **timestamps,
                        statement_id=_LARGE_INT + index,
                        principal=login,
                    )
                )
        return self.delivered(rows, "change_id")

    def stock_statement(self) -> list[dict]:
        action = self.choices(["insert", "update", "delete", "UPSERT"], [10, 12, 5, 1])[
            0
        ]
        hot_key = self.mostly(
            {}, [dict(storage_id=_LARGE_INT, product_id=_LARGE_INT)], 0.3
        )
        num_rows = 1 if hot_key else self.randint(1, 3)
        return [
            dict(self.stock(0.03), action=action, **hot_key) for _ in range(num_rows)
        ]

    def master_statement(self) -> list[dict]:
        table = self.choice(MASTER_TABLES)
        action = self.choice(["insert", "update", "delete"])

        def make_literal(field, bounds: dict):
            if field.type == "string":
                return self.name()
            if field.type == "date":
                return self.mostly(
                    f"1990.01.0{self.randint(1, 3)}", _EDGE_CASE_DATES, 0.25
                )
            if field.type == "timestamp_ntz":
                return self.mostly(
                    f"{bounds[field.name]:%Y%m%d %H:%M}", _EDGE_CASE_TIMES, 0.3
                )
            default, rate = (
                ("25000.125", 0.3) if field.name == "salary" else ("12.345", 0.08)
            )
            return self.mostly(default, _EDGE_CASE_NUMBERS, rate)

        def make_row() -> dict:
            bounds = self.bounds(rate=0)
            field_probability = 0.6 if action == "update" else 0.96
            fields = [
                field for field in table.attributes if self.random() < field_probability
            ]
            fields += self.mostly([], [table.attributes], 0.1)
            entries = [
                dict(name=field.name, value=make_literal(field, bounds))
                for field in fields
            ]
            entries += self.mostly(
                [],
                [
                    [None],
                    [dict(name=None, value="1")],
                    [dict(name="Weight", value="?")],
                ],
            )
            ids = {column: self.id(column, 0.12) for column in _ID_COUNTS}
            entries = self.mostly(self.sample(entries, len(entries)), [None, []], 0.03)
            return dict(ids, table_name=table.name, action=action, literals=entries)

        return [make_row() for _ in range(self.choice([1, 1, 2, 3]))]

    def roster_feed(self, assignments: list[dict]) -> list[dict]:
        """Generate small, often interdependent batches, followed by one large backlog batch."""
        new_ids = count(_LARGE_INT + _ID_COUNTS["shift_id"])
        recent_shifts = [_LARGE_INT]
        recent_pairs = assignments[:1]

        def make_row(table_name: str, action: str, rate: float) -> dict:
            if table_name == "shifts":
                known_id = self.choice(
                    [*recent_shifts[-3:], self.choice(assignments)["shift_id"]]
                )
                shift_id = (
                    self.mostly(next(new_ids), [known_id])
                    if action == "insert"
                    else known_id
                )
                start = self.choice([_START, _START + timedelta(days=20)])
                row = dict(self.bounds(8, rate, start), shift_id=shift_id)
                row["storage_id"] = self.id("storage_id", rate)
                recent_shifts.append(shift_id)
            else:
                row = self.mostly(self.assignment(rate), recent_pairs[-4:], 0.12)
                row = dict(
                    row,
                    shift_id=self.mostly(row["shift_id"], recent_shifts[-9:], 3 * rate),
                )
                old = self.mostly(self.choice(assignments), recent_pairs[-4:], 0.4)
                recent_pairs.extend([old, dict(row)])
                if action == "update":
                    row.update(
                        old_employee_id=old["employee_id"], old_shift_id=old["shift_id"]
                    )
            return dict(row, table_name=table_name, action=action)

        operations = [
            (t, a)
            for t in ("shifts", "shift_assignments")
            for a in ("insert", "update")
        ]
        statement_specs = [
            (batch_no, op, 0.02) for batch_no in range(1, 9) for op in operations
        ]
        statement_specs += [
            (9, op, 0.08) for op in self.choices(operations, [3, 1, 5, 1], k=170)
        ]
        rows = []
        for index, (batch_no, op, rate) in enumerate(statement_specs):
            changed_at = _START + timedelta(hours=2 * index)
            metadata = dict(
                batch_no=batch_no,
                statement_id=_LARGE_INT + index,
                changed_at=changed_at,
            )
            num_rows = self.choice([1, 1, 2, 3] if batch_no == 9 else [0, 1, 1, 2])
            rows += [
                dict(make_row(*op, rate), **metadata, principal="root")
                for _ in range(num_rows)
            ]
        return self.delivered(rows, "change_id")

    def policy(self) -> list[dict]:
        object_kinds = {
            **{table.name: "table" for table in STORED_TABLES},
            **_FUNCTIONS,
        }
        roles = ["manager", "clerk", "guest", None]
        rows = [
            dict(
                entry_kind="object",
                object_name=name,
                object_kind=kind,
                schema_name=self.choice("ab"),
            )
            for name, kind in [*object_kinds.items(), (None, "table"), ("notes", None)]
        ]
        rows.append(dict(entry_kind="member", principal="root", role_name="admin"))
        rows.append(dict(entry_kind="member", principal="ann", role_name="manager"))
        rows += [
            dict(
                entry_kind="member",
                principal=self.choice(_LOGINS[2:6] + [None]),
                role_name=role,
            )
            for role in roles * 2
        ]
        rows += [
            dict(entry_kind="grant", role_name=role, action=action, schema_name=schema)
            for role in ("admin", "manager")
            for action in _ACTIONS
            for schema in "ab"
        ]
        deny_entry = dict(entry_kind="deny", action="update", object_name="employees")
        rows += [
            dict(deny_entry, role_name=role, column_name="birth_date") for role in roles
        ]
        for _ in range(30):
            rows.append(
                dict(
                    entry_kind=self.choice(["grant", "grant", "deny"]),
                    role_name=self.choice(roles[1:]),
                    action=self.mostly(self.choice(_ACTIONS), [None]),
                    schema_name=self.choice(["a", "b", None]),
                    object_name=self.mostly(
                        self.choice(list(object_kinds)), [None, "gone", "notes"], 0.4
                    ),
                    column_name=self.mostly(None, ["hire_date", "salary"], 0.3),
                )
            )
        return [dict(row, entry_id=n) for n, row in enumerate(self.delivered(rows))]

    def request(self) -> dict:
        default_request = self.choice(
            [
                ("latest_shift_end", "select"),
                ("employees", "update"),
                ("product_total", "execute"),
                ("product_label", "execute"),
            ]
        )
        burst_ts = _START + timedelta(
            seconds=150 * self.randrange(40) + self.choice([0, 0, 0.5])
        )
        return dict(
            requested_at=self.choice(
                [self.moment(), burst_ts, burst_ts, datetime(2024, 1, 2) - MINUTE]
            ),
            principal=self.choice(_LOGINS),
            object_name=self.mostly(
                default_request[0],
                [None, "notes", "Shifts", "shifts", *_FUNCTIONS],
                0.25,
            ),
            action=self.mostly(default_request[1], [None, *_ACTIONS], 0.25),
            column_name=self.mostly(None, ["birth_date", "hire_date", "salary"], 0.3),
            product_id=self.id("product_id"),
            employee_id=self.id("employee_id"),
        )
