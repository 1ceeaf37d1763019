"""Tests for high-contention writes, where most depend on whether earlier writes succeeded.

Results must match sequential execution, both within one block of the holdings operator and across
multiple blocks. All names and logins are synthetic.
"""

from __future__ import annotations

import os
from random import Random

import pytest

from shelfshift import Output
from shelfshift.operators import holdings
from shelfshift.plans.writes.uploads import update_assignments
from tests import by_hand
from tests.support import (
    MINUTE,
    assert_same_rows,
    march_time,
    make_change,
    group_rows,
    literals,
    make_assignment,
)


@pytest.fixture
def rng() -> Random:
    return Random(int(os.environ.get("MESSY_SEED", "1")))


def _random_shift(rng: Random, shift_id: int, days: int) -> dict:
    begin = march_time("08 00:00") + 180 * rng.randrange(8 * days) * MINUTE
    timestamps = dict(begin_ts=begin, end_ts=begin + 540 * MINUTE)
    return dict(timestamps, shift_id=shift_id, storage_id=rng.randint(1, 6))


def _random_statement(rng: Random) -> tuple[str, list[dict]]:
    def random_assignment() -> dict:
        return make_assignment(rng.choice([1, 2, 14]), rng.choice([1, 10, 11, 12]))

    def random_address() -> list[dict]:
        return literals(storage_address=f"{rng.randrange(8)} Dock Road")

    row_factories = {
        ("roster_changes", "shifts", "manager"): lambda: _random_shift(
            rng, random_assignment()["shift_id"], 4
        ),
        ("roster_changes", "shift_assignments", "manager"): lambda: random_assignment()
        | {f"old_{name}": value for name, value in random_assignment().items()},
        ("master_changes", "warehouses", "director"): lambda: dict(
            storage_id=rng.randint(3, 7), literals=random_address()
        ),
        ("stock_changes", "stock_levels", "operator"): lambda: dict(
            storage_id=rng.randint(4, 7), product_id=1, quantity=rng.randrange(9)
        ),
    }
    (kind,) = rng.choices(list(row_factories), [4, 6, 1, 1])
    feed, table, principal = kind
    rows = [
        make_change(
            table, rng.choice(["insert", "update", "delete"]), **row_factories[kind]()
        )
        for _ in range(rng.choice([1, 1, 2]))
    ]
    metadata = dict(statement_id=rows[0]["statement_id"], principal=principal)
    return feed, [row | metadata for row in rows]


@pytest.mark.parametrize(
    "corrected, claims_per_task", [(False, 200_000), (True, 200_000), (True, 1500)]
)
def test_dependent_assignment_updates_match_sequential_execution(
    spark, make_data, tmp_path, monkeypatch, rng, walks, corrected, claims_per_task
):
    monkeypatch.setattr(holdings, "CLAIMS_PER_TASK", claims_per_task)
    existing_rows = [
        make_assignment(rng.randrange(12), rng.randrange(20)) for _ in range(30)
    ]
    known_pairs, feed = existing_rows[:20], []
    for batch_no in range(200):
        employee_id, prior_pairs = rng.randrange(13), list(known_pairs)
        for _ in range(rng.choice([1, 1, 2, 3])):
            known_pairs.append(
                make_assignment(
                    employee_id, rng.choice([batch_no % 20, rng.randrange(21)])
                )
            )
            old_key = {
                f"old_{name}": value for name, value in rng.choice(prior_pairs).items()
            }
            feed += [
                make_change(
                    "shift_assignments",
                    "update",
                    batch_no=batch_no,
                    **known_pairs[-1],
                    **old_key,
                )
            ]
    data = make_data(
        employees=[dict(employee_id=n) for n in range(12)],
        shifts=[_random_shift(rng, n, 12) for n in range(20)],
        shift_assignments=existing_rows,
        roster_changes=feed,
    )
    roster = by_hand.Roster(data, corrected)
    batches = group_rows(data["roster_changes"], "batch_no")
    outcomes = [(n, roster.write_assignments(rows, n)) for n, rows in batches]

    result_df = update_assignments(spark, data.folder, tmp_path, corrected)
    assert_same_rows(
        result_df, [(*pair, batch_no) for pair, batch_no in roster.pairs.items()]
    )
    rejected_df = (
        Output(spark, tmp_path).read("quarantine").select("batch_no", "error_code")
    )
    assert_same_rows(
        rejected_df.distinct(), [row for row in outcomes if row[1] != "accepted"]
    )
