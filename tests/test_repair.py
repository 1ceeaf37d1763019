"""Tests for roster repair against a brute-force search and on a long chain of conflicts."""

from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import Mock

from shelfshift import Output, open_database
from shelfshift.operators import ordered, selection
from shelfshift.plans.roster.repair import repair_roster
from tests.by_hand import gap_minutes
from tests.support import (
    MINUTE,
    assert_same_rows,
    march_time,
    group_rows,
    make_assignment,
    to_records,
)


def test_repair_is_minimal_and_idempotent(spark, make_data, tmp_path):
    rng, intervals = random.Random(0), []
    for _ in range(60):
        begin = (
            march_time("08 00:00")
            + (240 * rng.randrange(24) + rng.randint(0, 1)) * MINUTE
        )
        intervals.append((begin, begin + rng.choice([480, 480, 720, 1440]) * MINUTE))
    assignments = [
        make_assignment(e, n) for e in range(40) for n in rng.choices(range(60), k=9)
    ]
    assignments += [
        make_assignment(None, 0),
        make_assignment(None, 0),
        make_assignment(1, 99),
        make_assignment(1, None),
    ]
    shifts = [
        dict(shift_id=n, begin_ts=begin, end_ts=end)
        for n, (begin, end) in enumerate(intervals)
    ]
    data = make_data(shifts=shifts, shift_assignments=assignments)

    def satisfies_rest_rule(rows) -> bool:
        return all(
            gap_minutes(*pair) >= 480
            for pair in combinations([intervals[r.shift_id] for r in rows], 2)
        )

    result = to_records(repair_roster(spark, data.folder, tmp_path))
    for _, rows in group_rows(result, "employee_id"):
        retained = [row for row in rows if row.kept]
        assert satisfies_rest_rule(retained) and not any(
            map(satisfies_rest_rule, combinations(rows, len(retained) + 1))
        )
        assert {row.withdrawn_count for row in rows} == {len(rows) - len(retained)}

    output = Output(spark, tmp_path)
    withdrawn = {(row.employee_id, row.shift_id) for row in result if not row.kept}
    remaining = [
        row.values() for row in assignments if tuple(row.values()) not in withdrawn
    ]
    assert_same_rows(output.read("withdrawn"), withdrawn)
    assert_same_rows(output.read("shift_assignments"), remaining)
    repaired_db = open_database(spark, data.folder).replacing(**output.input_tables())
    assert repair_roster(spark, repaired_db).filter("NOT kept").isEmpty()


def test_hot_key_with_long_conflict_chain_takes_logarithmic_passes(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 500)
    monkeypatch.setattr(selection, "measured", Mock(wraps=selection.measured))
    intervals_df = spark.range(6000).selectExpr(
        "1 key", "id", "id * 400 begin", "id * 400 + 480 end"
    )
    selected_df = selection.select_non_overlapping(intervals_df, ["key"], "id", 479)
    assert_same_rows(selected_df.select("id"), zip(range(0, 6000, 3)))
    assert selection.measured.call_count == 12
