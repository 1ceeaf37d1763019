"""Invariant checks for jobs that have no reference SQL or no single correct result."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import desc

from shelfshift import open_database
from shelfshift.plans.inventory.traffic import approx_busiest_stock
from shelfshift.plans.learning.anomalies import unusual_access_scores
from shelfshift.plans.learning.forecasts import forecast_crew_size, predict_stock_out
from shelfshift.plans.learning.segments import cluster_warehouses
from shelfshift.plans.roster.estimates import approx_active_staff, approx_rest_quantiles
from shelfshift.plans.roster.network import staff_sharing_groups
from shelfshift.plans.roster.staffing import fill_open_shifts
from tests.by_hand import Roster, index_by_first, cuts_rest, is_valid_length
from tests.support import (
    MINUTE,
    assert_same_rows,
    group_rows,
    make_assignment,
    to_records,
    make_shift,
)

DAY = timedelta(days=1)


def _get_bookings(roster: Roster):
    return [
        (e, s, *roster.shifts[s][:3]) for e, s in roster.pairs if s in roster.shifts
    ]


def test_staff_sharing_groups(spark, data):
    roster = Roster(data)
    group_by_warehouse = {storage_id: {storage_id} for storage_id in roster.warehouses}
    for employee_id, storage_ids in index_by_first(
        (b[0], b[4]) for b in _get_bookings(roster)
    ).items():
        if employee_id in roster.employees:
            merged = set().union(
                *(group_by_warehouse.get(storage_id, ()) for storage_id in storage_ids)
            )
            group_by_warehouse.update(dict.fromkeys(merged, merged))
    expected = [
        (storage_id, min(group), len(group))
        for storage_id, group in group_by_warehouse.items()
    ]
    assert_same_rows(staff_sharing_groups(spark, data.folder), expected)


def _assert_plan_is_valid_and_maximal(spark, data):
    roster = Roster(data)
    assigned_shift_ids = {row.shift_id for row in data["shift_assignments"]}
    open_shifts = [
        (shift_id, storage_id)
        for shift_id, (begin, end, storage_id, _) in roster.shifts.items()
        if is_valid_length(begin, end) and begin >= datetime(2024, 2, 1)
        if storage_id is not None and shift_id not in assigned_shift_ids
    ]
    plan = to_records(fill_open_shifts(spark, data.folder))
    assert_same_rows([(row.shift_id, row.storage_id) for row in plan], open_shifts)

    employees_by_warehouse = index_by_first(
        {(b[4], b[0]) for b in _get_bookings(roster) if b[0] in roster.employees}
    )
    shifts_by_employee = index_by_first(
        [*roster.pairs, *((row.employee_id, row.shift_id) for row in plan)]
    )

    def is_available(employee_id, shift_id):
        other_shifts = (
            roster.shifts.get(n)
            for n in shifts_by_employee[employee_id]
            if n != shift_id
        )
        return not any(
            cuts_rest(roster.shifts[shift_id], other, corrected=True)
            for other in other_shifts
        )

    for row in plan:
        available_employees = [
            e
            for e in employees_by_warehouse[row.storage_id]
            if is_available(e, row.shift_id)
        ]
        assert row.employee_id in available_employees or (
            row.employee_id is None and not available_employees
        )
    return plan


def test_fill_open_shifts(spark, data):
    _assert_plan_is_valid_and_maximal(spark, data)


def test_fill_open_shifts_assigns_all_available_employees_in_large_warehouse(
    spark, make_data
):
    employee_ids = range(100)
    data = make_data(
        employees=[dict(employee_id=n) for n in employee_ids],
        shifts=[
            make_shift(0, "01 08:00", "01 16:00"),
            *(make_shift(n, "05 08:00", "05 16:00") for n in range(1, 103)),
        ],
        shift_assignments=[make_assignment(n, 0) for n in employee_ids],
    )
    plan = _assert_plan_is_valid_and_maximal(spark, data)
    assert {row.employee_id for row in plan} == {*employee_ids, None}


def test_active_staff_is_within_five_percent(spark, data):
    employees_by_date = index_by_first(
        (b[2] and b[2].date(), b[0]) for b in _get_bookings(Roster(data))
    )
    estimates = to_records(approx_active_staff(spark, data.folder))
    assert sorted(row.work_date for row in estimates) == sorted(employees_by_date)
    for row in estimates:
        window_days = [
            day for day in employees_by_date if 0 <= (row.work_date - day).days < 28
        ]
        exact_count = len(
            {
                employee_id
                for day in window_days
                for employee_id in employees_by_date[day]
            }
        )
        assert abs(row.active_staff - exact_count) <= max(2, 0.05 * exact_count)


def test_rest_quantiles_are_within_one_percent_of_rank(spark, data):
    position_by_employee = {
        row.employee_id: row.position_id for row in data["employees"]
    }
    valid_bookings = (
        (e, (b, s, end))
        for e, s, b, end, _ in _get_bookings(Roster(data))
        if is_valid_length(b, end)
    )
    rest_minutes_by_position = index_by_first(
        (
            position_by_employee.get(employee_id),
            (next_shift[0] - prev_shift[2]) // MINUTE,
        )
        for employee_id, shifts in index_by_first(valid_bookings).items()
        for prev_shift, next_shift in pairwise(sorted(shifts))
    )
    estimates = to_records(approx_rest_quantiles(spark, data.folder))
    assert {row.position_id: row.rest_count for row in estimates} == {
        p: len(r) for p, r in rest_minutes_by_position.items()
    }
    for row in estimates:
        values = sorted(rest_minutes_by_position[row.position_id])
        n = row.rest_count
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = math.ceil((q - 0.01) * n - 1)
            max_rank = math.floor((q + 0.01) * n + 1)
            assert value in values[max(min_rank, 1) - 1 : max_rank]


def _assert_heavy_hitters(exact_counts: Counter, result_df, min_support):
    estimates = {
        (row.storage_id, row.product_id): row.change_count
        for row in to_records(result_df)
    }
    threshold = exact_counts.total() * min_support
    assert {
        key for key, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= threshold / 2
            and abs(estimate - exact_counts[key]) <= threshold / 2
        )


def test_busiest_stock(spark, data):
    pairs = ((row.storage_id, row.product_id) for row in data["stock_changes"])
    exact_counts = Counter(key for key in pairs if None not in key)
    _assert_heavy_hitters(exact_counts, approx_busiest_stock(spark, data.folder), 0.001)


def test_busiest_stock_when_key_cardinality_exceeds_sketch_size(spark):
    changes_df = spark.range(0, 300_000, numPartitions=7).selectExpr(
        "if(id % 5 = 0, floor(sqrt(id % 10000)), -id) AS storage_id", "1L AS product_id"
    )
    exact_counts = Counter(
        (row.storage_id, row.product_id) for row in to_records(changes_df)
    )
    _assert_heavy_hitters(
        exact_counts, approx_busiest_stock(spark, {"stock_changes": changes_df}), 0.001
    )


def test_crew_forecast_outperforms_warehouse_mean_baseline(spark, data):
    valid_bookings = (
        b
        for b in _get_bookings(Roster(data))
        if is_valid_length(*b[2:4]) and b[4] is not None
    )
    crew_sizes = Counter(
        (shift_id, begin, storage_id)
        for _, shift_id, begin, _, storage_id in valid_bookings
    )
    split_date = datetime(2024, 1, 25)
    training = index_by_first(
        (key[2], size) for key, size in crew_sizes.items() if key[1] < split_date
    )
    held_out = {
        key: size
        for key, size in crew_sizes.items()
        if split_date <= key[1] < split_date + 7 * DAY
    }

    forecast = to_records(forecast_crew_size(spark, data.folder))
    assert {row.shift_id: row.crew_size for row in forecast} == {
        k[0]: n for k, n in held_out.items()
    }
    assert all(0 <= row.predicted_size < math.inf for row in forecast)
    if len(forecast) >= 500:
        global_mean = [fmean(size for sizes in training.values() for size in sizes)]
        baseline_mse = fmean(
            (fmean(training.get(k[2], global_mean)) - n) ** 2
            for k, n in held_out.items()
        )
        assert (
            fmean((row.predicted_size - row.crew_size) ** 2 for row in forecast)
            <= 0.9 * baseline_mse
        )


def test_crew_forecast_ignores_held_out_labels(spark, sample):
    db = open_database(spark, sample.folder)
    candidates_df = db.shifts.filter("begin_ts >= '2024-01-25'").selectExpr(
        "-1L AS employee_id", "shift_id"
    )
    extra_assignments_df = candidates_df.join(
        db.shift_assignments.dropna(), "shift_id", "semi"
    )
    modified_db = db.replacing(
        shift_assignments=db.shift_assignments.unionByName(extra_assignments_df)
    )
    assert_same_rows(
        *(
            forecast_crew_size(spark, source).drop("crew_size")
            for source in (modified_db, db)
        )
    )


def test_crew_forecast_defaults_to_one_without_history(spark, make_data):
    data = make_data(
        shifts=[make_shift(1, "05 08:00", "05 16:00")],
        shift_assignments=[make_assignment(1, 1), make_assignment(2, 1)],
    )
    assert_same_rows(
        forecast_crew_size(spark, data.folder, datetime(2024, 3, 8).date()),
        [(1, 2, 1.0)],
    )


def test_stock_out_risk_meets_auc_threshold(spark, data):
    valid_changes = [
        row
        for row in data.changes("stock_changes")
        if row.action in ("insert", "update") and row.quantity in range(32768)
        if None not in (row.storage_id, row.product_id)
    ]
    expected_labels = {}
    for _, rows in group_rows(valid_changes, "storage_id", "product_id"):
        stock_out_times = [row.changed_at for row in rows if row.quantity == 0]
        for row in rows:
            if row.quantity and datetime(2024, 1, 18) <= row.changed_at < datetime(
                2024, 1, 25
            ):
                expected_labels[row.change_id] = any(
                    0 < (ts - row.changed_at) / DAY <= 7 for ts in stock_out_times
                )

    predictions = to_records(predict_stock_out(spark, data.folder))
    assert_same_rows(
        [(row.change_id, row.sold_out) for row in predictions], expected_labels.items()
    )
    assert all(0 <= row.risk <= 1 for row in predictions)
    negative_scores, positive_scores = (
        sorted(row.risk for row in predictions if row.sold_out == label)
        for label in (False, True)
    )
    if min(len(negative_scores), len(positive_scores)) >= 100:
        doubled_ranks = (
            bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk)
            for risk in positive_scores
        )
        assert fmean(doubled_ranks) / 2 / len(negative_scores) >= 0.75


def test_stock_out_risk_does_not_use_future_data(spark, sample):
    changes_df = open_database(spark, sample.folder).stock_changes
    truncated_risks, full_risks = (
        {
            row.change_id: row.risk
            for row in to_records(predict_stock_out(spark, {"stock_changes": df}))
        }
        for df in (changes_df.filter("changed_at < '2024-01-21'"), changes_df)
    )
    assert truncated_risks and truncated_risks == pytest.approx(
        {change_id: full_risks[change_id] for change_id in truncated_risks}
    )


def _assert_good_clustering(spark, data):
    warehouse_ids = {row.storage_id for row in data["warehouses"]}
    stocked_ids, catalogue_ids = (
        {row.product_id for row in data[t]} for t in ("stock_levels", "products")
    )
    product_index = {
        product_id: n for n, product_id in enumerate(stocked_ids & catalogue_ids)
    }
    products_by_warehouse = defaultdict(set)
    for row in data["stock_levels"]:
        if (
            row.storage_id in warehouse_ids
            and row.product_id in product_index
            and (row.quantity or 0) > 0
        ):
            products_by_warehouse[row.storage_id].add(product_index[row.product_id])

    rows = to_records(cluster_warehouses(spark, data.folder))
    assert_same_rows(
        [(r.storage_id, r.product_count) for r in rows],
        [(w, len(p)) for w, p in products_by_warehouse.items()],
    )
    clusters = range(min(6, len(set(map(frozenset, products_by_warehouse.values())))))
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == set(clusters)
    if not rows:
        return
    vectors = np.zeros((len(rows), len(product_index)))
    for vector, row in zip(vectors, rows):
        vector[list(products_by_warehouse[row.storage_id])] = row.product_count**-0.5
    centroids = [vectors[labels == cluster].mean(axis=0) for cluster in clusters]
    distances = np.array(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[labels, np.arange(len(rows))]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-6)
    assert np.mean(assigned_distances <= distances.min(axis=0) + 0.001) >= 0.98
    if len(rows) >= 50:
        assert (assigned_distances**2).sum() <= 0.9 * (
            (vectors - vectors.mean(axis=0)) ** 2
        ).sum()


def test_clustering(spark, data):
    _assert_good_clustering(spark, data)


@pytest.mark.parametrize("kinds", [1, 6, 7])
def test_clustering_with_few_distinct_product_sets(spark, make_data, kinds):
    data = make_data(
        warehouses=[dict(storage_id=n) for n in range(30)],
        products=[dict(product_id=n) for n in range(kinds)],
        stock_levels=[
            dict(storage_id=n, product_id=n % kinds, quantity=1) for n in range(30)
        ],
    )
    _assert_good_clustering(spark, data)


def test_clustering_is_exact_with_large_catalogue(spark, make_data):
    stocked_ids = [66, 221, 351, 570, 49, 823] * 20 + [3999]
    data = make_data(
        warehouses=[dict(storage_id=n) for n in range(len(stocked_ids))],
        products=[dict(product_id=n) for n in range(300_000)],
        stock_levels=[
            dict(storage_id=n, product_id=p, quantity=1)
            for n, p in enumerate(stocked_ids)
        ],
    )
    _assert_good_clustering(spark, data)


def test_anomaly_score_is_finite_for_each_principal_and_date(spark, data):
    requests = {
        row.request_id: row
        for row in data["access_requests"]
        if row.principal is not None
    }
    daily_counts = Counter(
        (row.principal, row.requested_at.date()) for row in requests.values()
    )
    scores = to_records(unusual_access_scores(spark, data.folder))
    assert {
        (row.principal, row.request_date): row.request_count for row in scores
    } == daily_counts
    assert all(math.isfinite(row.score) for row in scores)


def test_anomaly_scores_detect_deviations_from_role_baseline(spark, make_data):
    # Fictional logins. Clerks read stock levels during the day and guards read shifts at night.
    access_patterns = {"clerk": ("stock_levels", 10), "guard": ("shifts", 2)}
    role_by_login = {f"{role}{n}": role for role in access_patterns for n in range(10)}
    requests = [
        (login, day, *access_patterns[role])
        for login, role in role_by_login.items()
        for day in (1, 2, 3)
    ] * 4
    requests += [("clerk0", 4, "shifts", 2)] * 500 + [
        ("clerk1", 4, "stock_levels", 22)
    ] * 4
    data = make_data(
        access_policy=[
            dict(entry_kind="member", principal=p, role_name=r)
            for p, r in role_by_login.items()
        ],
        access_requests=[
            dict(
                request_id=n,
                principal=login,
                object_name=name,
                requested_at=datetime(2024, 1, day, hour),
            )
            for n, (login, day, name, hour) in enumerate(requests)
        ],
    )
    first, second, *others = to_records(
        unusual_access_scores(spark, data.folder).orderBy(desc("score"))
    )
    assert (first.principal, second.principal) == ("clerk0", "clerk1")
    assert first.use_bits > 3 and second.hour_bits > 3 > second.use_bits
    assert all(row.score < 0.5 for row in others)
