"""The write rules in plain Python, one row after another, for checking the jobs against."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.support import MINUTE, DataSet, group_rows

TODAY = date(2024, 2, 1)
KEYS = {
    "products": ("product_id",),
    "warehouses": ("storage_id",),
    "stock_levels": ("storage_id", "product_id"),
    "job_positions": ("position_id",),
    "employees": ("employee_id",),
    "shifts": ("shift_id",),
    "shift_assignments": ("employee_id", "shift_id"),
}
VALUES = {
    "products": ("product_name", "weight", "length", "height", "width"),
    "warehouses": ("storage_address",),
    "stock_levels": ("quantity",),
    "job_positions": ("position_name", "salary"),
    "employees": ("last_name", "first_name", "birth_date", "hire_date", "position_id"),
    "shifts": ("begin_ts", "end_ts", "storage_id"),
    "shift_assignments": (),
}
FOREIGN_KEYS = {
    "stock_levels": {"storage_id": "warehouses", "product_id": "products"},
    "employees": {"position_id": "job_positions"},
    "shifts": {"storage_id": "warehouses"},
    "shift_assignments": {"employee_id": "employees", "shift_id": "shifts"},
}
UNIQUE_COLUMNS = {"products": "product_name", "warehouses": "storage_address"}
UNPARSEABLE = object()

_RANGES = {
    "weight": (Decimal("0.01"), Decimal("99999.99")),
    **dict.fromkeys(
        ("length", "height", "width"), (Decimal("0.01"), Decimal("999.99"))
    ),
    "quantity": (0, 32767),
    "salary": (10000, 200000),
    "birth_date": (date.min, date(2006, 2, 1)),
    **dict.fromkeys(
        ("begin_ts", "end_ts"), (datetime(1900, 1, 1), datetime(2079, 6, 6, 23, 59))
    ),
}


def parse_literal(column: str, text: str | None):
    if text is None or column.endswith(("_name", "_address")):
        return text
    text = text.strip(" ")
    try:
        if column.endswith("_date"):
            return date(
                *map(int, re.fullmatch(r"(\d{4})\.(\d\d)\.(\d\d)", text, re.A).groups())
            )
        if column.endswith("_ts"):
            form = r"(\d{4})(\d\d)(\d\d) (\d\d?):(\d\d)(?::([0-5]\d)(?:\.(\d{3}))?)?"
            *minute, seconds, millis = map(
                int, re.fullmatch(form, text, re.A).groups("0")
            )
            return datetime(*minute) + MINUTE * (seconds * 1000 + millis >= 29999)
        number = Decimal(re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.A).group())
        return number.quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=len(text) + 3)
        )
    except (AttributeError, ValueError, OverflowError):
        return UNPARSEABLE


def parse_change_values(change) -> dict:
    """The values that a row of master_changes sets."""
    texts = {
        entry["name"]: entry["value"]
        for entry in reversed(change.literals or [])
        if entry
    }
    sets_all = change.action == "insert" or change.table_name == "shifts"
    values = {}
    for column in VALUES[change.table_name]:
        if column.endswith("_id"):
            if sets_all or getattr(change, column) is not None:
                values[column] = getattr(change, column)
        elif column in texts:
            values[column] = parse_literal(column, texts[column])
        elif sets_all:
            values[column] = TODAY if column == "hire_date" else None
    return values


def fault(values: dict) -> str | None:
    """``null`` or ``value`` if one of the given columns breaks such a rule."""
    given = {column: value for column, value in values.items() if value is not None}
    if values.keys() - given.keys() - {"position_name", "salary"}:
        return "null"
    for column, value in given.items():
        if value is UNPARSEABLE:
            return "value"
        if isinstance(value, str):
            if (
                not 1
                <= len(value.rstrip(" "))
                <= (255 if column == "storage_address" else 50)
            ):
                return "value"
        elif (
            column in _RANGES and not _RANGES[column][0] <= value <= _RANGES[column][1]
        ):
            return "value"
    if "end_ts" in values and not is_valid_length(values["begin_ts"], values["end_ts"]):
        return "value"
    return None


def is_valid_length(begin, end) -> bool:
    return None not in (begin, end) and 480 <= (end - begin) / MINUTE <= 1440


def normalize_name(name: str | None) -> str | None:
    return name and name.rstrip(" ").lower()


def has_duplicates(values) -> bool:
    values = list(values)
    return len(set(values)) < len(values)


def gap_minutes(a, b) -> float:
    return (max(a[0], b[0]) - min(a[1], b[1])) / MINUTE


def overlaps(new, other, corrected=False) -> bool:
    """The overlap rule for two (begin, end, storage_id)."""
    if new[2] != other[2] or None in other[:3]:
        return False
    return (
        gap_minutes(new, other) <= 0
        if corrected
        else any(other[0] <= t <= other[1] for t in new[:2])
    )


def cuts_rest(new, other, corrected=False) -> bool:
    """The rest rule for two (begin, end, ...), either of which may be unknown."""
    if new is None or other is None or None in (*new[:2], *other[:2]):
        return False
    if corrected:
        return gap_minutes(new, other) < 480
    return min(abs(new[0] - other[1]), abs(new[1] - other[0])) <= 479 * MINUTE


def index_by_first(pairs) -> dict:
    index = defaultdict(list)
    for first, second in pairs:
        if first is not None:
            index[first].append(second)
    return index


class Roster:
    """The shifts and the assignments, each with the label of the write that last set it."""

    def __init__(self, data: DataSet, corrected: bool = False):
        self.corrected = corrected
        self.warehouses = {row.storage_id for row in data["warehouses"]}
        self.employees = {row.employee_id for row in data["employees"]}
        self.shifts = {
            s.shift_id: (s.begin_ts, s.end_ts, s.storage_id, None)
            for s in data["shifts"]
        }
        pairs = ((row.employee_id, row.shift_id) for row in data["shift_assignments"])
        self.pairs = {pair: None for pair in pairs if None not in pair}

    def write_shifts(self, rows, label) -> str:
        if has_duplicates(row.shift_id for row in rows) or any(
            row.shift_id is None
            or row.storage_id not in self.warehouses
            or not is_valid_length(row.begin_ts, row.end_ts)
            or (row.shift_id in self.shifts) == (row.action == "insert")
            for row in rows
        ):
            return "constraint"
        after = self.shifts | {
            r.shift_id: (r.begin_ts, r.end_ts, r.storage_id, label) for r in rows
        }
        in_warehouse = index_by_first(
            (times[2], shift_id) for shift_id, times in after.items()
        )
        for row in rows:
            for other in in_warehouse[row.storage_id]:
                if other != row.shift_id and overlaps(
                    after[row.shift_id], after[other], self.corrected
                ):
                    return "51001"
        moved = {row.shift_id for row in rows if row.action == "update"}
        if self.corrected and self._restless(
            [p for p in self.pairs if p[1] in moved], self.pairs, after
        ):
            return "51002"
        self.shifts = after
        return "accepted"

    def _restless(self, new, held, shifts) -> bool:
        shifts_of = index_by_first(held)
        return any(
            cuts_rest(shifts.get(shift_id), shifts.get(other), self.corrected)
            for employee_id, shift_id in new
            for other in shifts_of[employee_id]
            if other != shift_id or not self.corrected
        )

    def write_assignments(self, rows, label) -> str:
        old = {
            (row.old_employee_id, row.old_shift_id)
            for row in rows
            if row.action == "update"
        }
        new = [
            (row.employee_id, row.shift_id)
            for row in rows
            if row.action == "insert"
            or (row.old_employee_id, row.old_shift_id) in self.pairs
        ]
        kept = (
            {p: v for p, v in self.pairs.items() if p not in old}
            if self.corrected
            else self.pairs
        )
        if self._restless(new, [*kept, *new] if self.corrected else kept, self.shifts):
            return "51002"
        if has_duplicates(new) or any(
            pair in kept or pair[0] not in self.employees or pair[1] not in self.shifts
            for pair in new
        ):
            return "constraint"
        self.pairs = kept | dict.fromkeys(new, label)
        return "accepted"


def admit_uploads(data: DataSet) -> tuple[Roster, list[tuple]]:
    """The roster after all inserts, and (batch_no, table, outcome, size) for each write."""
    roster, outcomes = Roster(data), []
    writers = {
        "shifts": roster.write_shifts,
        "shift_assignments": roster.write_assignments,
    }
    for batch_no, upload in group_rows(
        data.changes("roster_changes", action="insert"), "batch_no"
    ):
        for table, write in writers.items():
            if rows := [row for row in upload if row.table_name == table]:
                outcomes.append((batch_no, table, write(rows, batch_no), len(rows)))
    return roster, outcomes


def publish_uploads(data: DataSet) -> tuple[Roster, list[tuple]]:
    """The roster after one strict run per upload, and how each run ended."""
    roster, runs = Roster(data), []
    feed = [
        row
        for row in data.changes("roster_changes")
        if row.action in ("insert", "update")
    ]
    for batch_no, upload in group_rows(feed, "batch_no"):
        written = [row for row in upload if row.table_name == "shifts"]
        after = roster.shifts | {
            r.shift_id: (r.begin_ts, r.end_ts, r.storage_id) for r in written
        }
        new = [
            (row.employee_id, row.shift_id)
            for row in upload
            if row.table_name == "shift_assignments"
            and (
                row.action == "insert"
                or (row.old_employee_id, row.old_shift_id) in roster.pairs
            )
        ]
        repeats = Counter([*new, *(row.shift_id for row in written)])
        in_warehouse = index_by_first(
            (times[2], shift_id) for shift_id, times in after.items()
        )
        shifts_of = index_by_first(roster.pairs)
        invalid_shifts = sum(
            bool(
                fault(
                    {
                        name: getattr(row, name)
                        for name in KEYS["shifts"] + VALUES["shifts"]
                    }
                )
            )
            or row.storage_id not in roster.warehouses
            or repeats[row.shift_id] > 1
            or (row.shift_id in roster.shifts) == (row.action == "insert")
            for row in written
        )
        overlapping = invalid_shifts or sum(
            any(
                n != r.shift_id and overlaps(after[r.shift_id], after[n])
                for n in others
            )
            for r in written
            for others in [in_warehouse[r.storage_id]]
        )
        restless = sum(
            any(
                cuts_rest(after.get(shift_id), after.get(n))
                for n in shifts_of[employee_id]
            )
            for employee_id, shift_id in new
        )
        invalid_pairs = sum(
            p in roster.pairs
            or repeats[p] > 1
            or p[0] not in roster.employees
            or p[1] not in after
            for p in new
        )
        counts = invalid_shifts, overlapping, restless, invalid_pairs
        failures = zip(("constraint", "51001", "51002", "constraint"), counts)
        outcome, count = next(
            (failure for failure in failures if failure[1]), ("published", 0)
        )
        if not count:
            roster.shifts, roster.pairs = after, roster.pairs | dict.fromkeys(new)
        runs.append((batch_no, outcome, count, len(roster.shifts), len(roster.pairs)))
    return roster, runs


def update_rows(data: DataSet, table: str) -> tuple[list[tuple], list[int]]:
    """A master table's rows with their update counts, and the ids of the rejected changes."""
    (key,), unique, rejected = KEYS[table], UNIQUE_COLUMNS.get(table), []
    state = {getattr(row, key): {**vars(row), "updates": 0} for row in data[table]}
    positions = {row.position_id for row in data["job_positions"]}
    changes = data.changes("master_changes", table_name=table, action="update")
    for _, rows in group_rows(
        (row for row in changes if getattr(row, key) in state), "statement_id"
    ):
        after, writes = dict(state), [
            (getattr(row, key), parse_change_values(row)) for row in rows
        ]
        for row_id, values in writes:
            after[row_id] = {
                **after[row_id],
                **values,
                "updates": after[row_id]["updates"] + 1,
            }
        names = Counter(normalize_name(row.get(unique)) for row in after.values())
        if any(
            fault(values)
            or ("position_id" in values and values["position_id"] not in positions)
            or (unique in values and names[normalize_name(after[row_id][unique])] > 1)
            for row_id, values in writes
        ):
            rejected += [row.change_id for row in rows]
        else:
            state = after
    return [tuple(row.values()) for row in state.values()], rejected


def replay_stock(data: DataSet) -> tuple[list[tuple], dict]:
    """Each stock statement's outcome, size, applied rows and unit change, and the final levels."""
    warehouses = {row.storage_id for row in data["warehouses"]}
    products = {row.product_id for row in data["products"]}
    levels, results = {}, []
    for row in data["stock_levels"]:
        if None not in (pair := (row.storage_id, row.product_id)):
            levels[pair] = levels.get(pair, 0) + (row.quantity or 0)
    changes = [
        r
        for r in data.changes("stock_changes")
        if r.action in ("insert", "update", "delete")
    ]
    statements = group_rows(changes, "statement_id")
    for statement_id, rows in sorted(
        statements, key=lambda s: min(row.changed_at for row in s[1])
    ):
        written, faults, applied = {}, set(), 0
        for row in rows:
            pair, is_insert = (row.storage_id, row.product_id), row.action == "insert"
            present = written.get(pair, levels.get(pair)) is not None
            if not (is_insert or present):
                continue
            applied += 1
            written[pair] = None if row.action == "delete" else row.quantity or 0
            checks = {
                "null": None in (*pair, row.quantity),
                "value": not 0 <= (row.quantity or 0) <= 32767,
                "reference": is_insert
                and (pair[0] not in warehouses or pair[1] not in products),
                "duplicate": is_insert and present,
            }
            faults.update(
                name for name, met in checks.items() if met and row.action != "delete"
            )
        if faults:
            first = min(faults, key=["null", "value", "reference", "duplicate"].index)
            results.append((statement_id, first, len(rows), 0, 0))
            continue
        units = sum(
            (level or 0) - (levels.get(pair) or 0) for pair, level in written.items()
        )
        results.append((statement_id, "accepted", len(rows), applied, units))
        levels.update(written)
    return results, {pair: level for pair, level in levels.items() if level is not None}


class Tables:
    """The seven tables as dicts from key to row, with an index from parents to their children."""

    def __init__(self):
        self.rows = {table: {} for table in KEYS}
        self.children = defaultdict(set)

    def put(self, table: str, key: tuple, row: dict | None) -> None:
        """Insert or replace a row, or delete it if ``row`` is None."""
        before = self.rows[table].pop(key, None)
        for column, parent in FOREIGN_KEYS.get(table, {}).items():
            if before:
                self.children[parent, before[column]].discard((table, key))
            if row:
                self.children[parent, row[column]].add((table, key))
        if row:
            self.rows[table][key] = row

    def _times(self, shift_id):
        row = self.rows["shifts"].get((shift_id,))
        return row and (row["begin_ts"], row["end_ts"], row["storage_id"])

    def is_orphan(self, table: str, values: dict) -> bool:
        parents = FOREIGN_KEYS.get(table, {})
        return any(
            (values[c],) not in self.rows[parents[c]]
            for c in parents.keys() & values.keys()
        )

    def name_is_taken(self, table: str, key: tuple, values: dict) -> bool:
        column = UNIQUE_COLUMNS.get(table)
        return column in values and any(
            other != key
            and normalize_name(row[column]) == normalize_name(values[column])
            for other, row in self.rows[table].items()
        )

    def overlaps(self, table: str, key: tuple, row: dict) -> bool:
        return table == "shifts" and any(
            overlaps(
                (row["begin_ts"], row["end_ts"], row["storage_id"]),
                self._times(other[0]),
            )
            for child, other in self.children["warehouses", row["storage_id"]]
            if child == "shifts" and other != key
        )

    def cuts_rest(self, table: str, key: tuple) -> bool:
        return table == "shift_assignments" and any(
            cuts_rest(self._times(key[1]), self._times(held[1]))
            for _, held in self.children["employees", key[0]]
        )


def get_row_key(table: str, row: dict) -> tuple:
    return tuple(row[column] for column in KEYS[table])


def load(data: DataSet) -> tuple[Counter, Tables]:
    """The count of each (table, outcome), and the loaded tables."""
    loaded, outcomes = Tables(), Counter()
    for table in KEYS:
        rank, sign = (
            ("quantity", -1) if table == "stock_levels" else (KEYS[table][-1], 1)
        )
        for row in sorted(
            map(vars, data[table]), key=lambda row: sign * (row[rank] or 0)
        ):
            key = get_row_key(table, row)
            if fault(row):
                outcome = fault(row)
            elif loaded.is_orphan(table, row):
                outcome = "reference"
            elif key in loaded.rows[table] or loaded.name_is_taken(table, key, row):
                outcome = "duplicate"
            elif loaded.overlaps(table, key, row) or loaded.cuts_rest(table, key):
                outcome = "conflict"
            else:
                outcome = "loaded"
                loaded.put(table, key, row)
            outcomes[table, outcome] += 1
    return outcomes, loaded


def replay_statements(data: DataSet, allowed: set) -> tuple[dict, Tables]:
    """The outcome of each (feed, statement_id), of which some are ``allowed``, and the tables."""
    tables, last_id = Tables(), {}
    for table in KEYS:
        for row in map(vars, data[table]):
            tables.put(table, get_row_key(table, row), row)
        last_id[table] = max((key[0] or 0 for key in tables.rows[table]), default=0)
    reserved = data.changes("roster_changes", table_name="shifts", action="insert")
    last_id["shifts"] = max(
        [last_id["shifts"], *(row.shift_id or 0 for row in reserved)]
    )

    statements = [
        (min(row.changed_at for row in rows), feed, statement_id, rows)
        for feed in ("stock_changes", "roster_changes", "master_changes")
        for statement_id, rows in group_rows(data.changes(feed), "statement_id")
    ]
    outcomes = {}
    for _, feed, statement_id, rows in sorted(statements):
        is_allowed = (feed, statement_id) in allowed
        outcomes[feed, statement_id] = (
            _execute_statement(feed, rows, tables, last_id) if is_allowed else "denied"
        )
    return outcomes, tables


def _execute_statement(feed: str, rows, tables: Tables, last_id: dict) -> str:
    table, *other_tables = {getattr(row, "table_name", "stock_levels") for row in rows}
    if other_tables or any(
        row.action not in ("insert", "update", "delete") for row in rows
    ):
        return "invalid"
    writes = []
    for row in rows:
        if row.action == "delete":
            values = {}
        elif feed == "master_changes":
            values = parse_change_values(row)
        else:
            values = {
                column: getattr(row, column) for column in KEYS[table] + VALUES[table]
            }
        draws_id = feed == "master_changes" and row.action == "insert"
        writes.append(
            (row, (None,) if draws_id else get_row_key(table, vars(row)), values)
        )
    if any(fault(w[2]) for w in writes) or has_duplicates(
        w[1] for w in writes if None not in w[1]
    ):
        return "invalid"

    effective = []
    for row, key, values in writes:
        action = row.action
        if action == "insert" and key == (None,):
            last_id[table] += 1
            key = (last_id[table],)
        if table == "shift_assignments" and action == "update":
            old = (row.old_employee_id, row.old_shift_id)
            action = "insert"
            found = None not in old and old in tables.rows[table]
        else:
            found = action == "insert" or (
                None not in key and key in tables.rows[table]
            )
        if found:
            effective.append((action, key, values))
    return _apply_writes(table, effective, tables)


def _apply_writes(table: str, writes, tables: Tables) -> str:
    if any(
        action != "delete" and tables.cuts_rest(table, key) for action, key, _ in writes
    ):
        return "51002"
    checked = [
        values
        for action, _, values in writes
        if (table, action) != ("stock_levels", "update")
    ]
    if any(tables.is_orphan(table, values) for values in checked):
        return "reference"
    if any(
        action == "insert" and key in tables.rows[table] for action, key, _ in writes
    ):
        return "duplicate"

    before = {key: tables.rows[table].get(key) for _, key, _ in writes}
    for action, key, values in writes:
        row = {**dict(zip(KEYS[table], key)), **(before[key] or {}), **values}
        tables.put(table, key, None if action == "delete" else row)
    if any(tables.name_is_taken(table, key, values) for _, key, values in writes):
        outcome = "duplicate"
    elif any(
        action == "delete" and tables.children[table, key[0]]
        for action, key, _ in writes
    ):
        outcome = "in_use"
    elif any(
        values and tables.overlaps(table, key, values) for _, key, values in writes
    ):
        outcome = "51001"
    else:
        return "accepted"
    for key, row in before.items():
        tables.put(table, key, row)
    return outcome
