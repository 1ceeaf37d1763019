"""Test operators against brute-force results, with thresholds that force large-scale code paths."""

from __future__ import annotations

import random
from collections import namedtuple
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from shelfshift.operators import grid, holdings, ordered, skew
from shelfshift.operators.claims import (
    failed_claims,
    resource,
    build_interval_claims,
    build_resource_claims,
)
from shelfshift.operators.components import connected_components
from shelfshift.operators.grid import dense_grid
from shelfshift.operators.holdings import STORED_TURN, failed_holdings, resolve_claims
from shelfshift.operators.intervals import (
    count_covering_intervals,
    count_nearby_intervals,
    flag_nearby_peers,
    flag_nearby_intervals,
    join_nearby_intervals,
)
from shelfshift.operators.joins import lookup_join
from shelfshift.operators.numbering import add_row_numbers
from shelfshift.operators.ordered import (
    running_max,
    running_min,
    find_runs,
    add_running_aggregates,
    total,
)
from tests.support import assert_same_rows, group_rows, to_records, settings


@pytest.fixture(autouse=True)
def some_keys_are_hot(monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 9)
    monkeypatch.setattr(skew, "TILE_ROWS", 2)


def _generate_intervals(seed: int) -> list[tuple]:
    """Generate (key, id, begin, end) intervals, including reversed, very long and partly null ones."""
    rng = random.Random(seed)
    lengths = [0, 480, 480, 1440, 1440, -1, -479, -480, 9000] * 8 + [
        400_000,
        60_000_000,
    ]
    rows = []
    for interval_id in range(150):
        begin = 240 * rng.randrange(900) + rng.choice([0, 0, 1, -1])
        rows.append(
            (
                rng.choice([1, 1, 2, 3, None]),
                interval_id,
                begin,
                begin + rng.choice(lengths),
            )
        )
    return rows + [(1, 150, None, 5000), (1, 151, 5000, None)]


def _create_intervals_df(spark, intervals):
    return spark.createDataFrame(intervals, "key int, id int, begin bigint, end bigint")


def _is_within_distance(a, b, max_distance) -> bool:
    return (
        None not in a + b
        and a[0] == b[0]
        and max(a[2], b[2]) - min(a[3], b[3]) <= max_distance
    )


@pytest.mark.parametrize("reach", [0, 479])
def test_count_nearby_intervals(spark, reach):
    probes = _generate_intervals(1)
    intervals = _generate_intervals(2)
    counts_df = count_nearby_intervals(
        _create_intervals_df(spark, probes),
        _create_intervals_df(spark, intervals),
        ["key"],
        "n",
        reach,
    )
    assert_same_rows(
        counts_df,
        [
            (*a, sum(_is_within_distance(a, b, reach) for b in intervals))
            for a in probes
        ],
    )


@pytest.mark.parametrize("reach", [0, 479])
@pytest.mark.parametrize("longest", [0, 400_000, 60_000_000])
def test_join_nearby_intervals(spark, reach, longest):
    left = _generate_intervals(1)
    right = _generate_intervals(2)
    pairs_df = join_nearby_intervals(
        _create_intervals_df(spark, left),
        _create_intervals_df(spark, right),
        ["key"],
        reach,
        longest,
    )
    expected = [
        (a[1], b[1]) for a in left for b in right if _is_within_distance(a, b, reach)
    ]
    assert_same_rows(pairs_df.select("id", "other_id"), expected)


@pytest.mark.parametrize("reach", [0, 479])
def test_flag_nearby_intervals(spark, reach):
    probes = _generate_intervals(3)
    intervals = _generate_intervals(4)
    flagged_df = flag_nearby_intervals(
        _create_intervals_df(spark, probes),
        _create_intervals_df(spark, intervals),
        ["key"],
        "hit",
        reach,
    )
    assert_same_rows(
        flagged_df,
        [
            (*a, any(_is_within_distance(a, b, reach) for b in intervals))
            for a in probes
        ],
    )


@pytest.mark.parametrize("reach", [0, 479])
def test_flag_nearby_peers(spark, reach):
    rows = _generate_intervals(5)
    flagged_df = flag_nearby_peers(
        _create_intervals_df(spark, rows), ["key"], "id", "hit", reach
    )
    assert_same_rows(
        flagged_df,
        [
            (*a, any(a != b and _is_within_distance(a, b, reach) for b in rows))
            for a in rows
        ],
    )


def test_count_covering_intervals(spark):
    points = [
        (key, point_id, begin, begin)
        for key, point_id, begin, _ in _generate_intervals(6)
    ]
    intervals = _generate_intervals(7)
    points_df = _create_intervals_df(spark, points).selectExpr(
        "key", "id", "begin AS at"
    )
    counts_df = count_covering_intervals(
        points_df, _create_intervals_df(spark, intervals), ["key"], "n"
    ).select("id", "n")
    assert_same_rows(
        counts_df,
        [(p[1], sum(_is_within_distance(p, b, 0) for b in intervals)) for p in points],
    )


def _generate_series() -> list[tuple]:
    rng = random.Random(8)
    return [
        (key, t, rng.choice([None, 1, 1, 1, 2]))
        for key, start in (("hot", 0), ("cold", 75))
        for t in range(start, 80)
    ]


@pytest.mark.parametrize("slice_size", [1, 2, 7, 1000])
def test_running_aggregates_are_independent_of_slice_size(
    spark, monkeypatch, slice_size
):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", slice_size)
    rows = _generate_series()
    expected = []
    for key, t, value in rows:
        preceding_values = [
            v for k, other_t, v in rows if k == key and other_t < t and v
        ]
        following_times = [
            other_t for k, other_t, v in rows if k == key and other_t > t and v == 2
        ]
        expected.append(
            (
                key,
                t,
                value,
                max(preceding_values, default=None),
                sum(preceding_values),
                min(following_times, default=None),
            )
        )
    result_df = add_running_aggregates(
        spark.createDataFrame(rows, "key string, t int, v int"),
        ["key"],
        ["t"],
        before={"peak": running_max("v"), "sum": total("v")},
        after={"next_two": running_min(when(col("v") == 2, col("t")))},
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("slice_size", [1, 2, 7, 1000])
def test_runs_are_independent_of_slice_size(spark, monkeypatch, slice_size):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", slice_size)
    expected = []
    for (key, value), run in groupby(_generate_series(), lambda row: (row[0], row[2])):
        times = [row[1] for row in run]
        expected.append(
            (
                key,
                value,
                len(times),
                times[0],
                times[-1] + 1 if times[-1] < 79 else None,
            )
        )
    df = spark.createDataFrame(_generate_series(), "key string, t int, v int")
    runs_df = find_runs(df, ["key"], ["t"], col("v"))
    assert_same_rows(
        runs_df.selectExpr("key", "value", "length", "first.t", "next.t AS until"),
        expected,
    )


def test_hot_key_is_split_across_partitions_when_sort_keys_tie(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 500)
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "0 AS t", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = add_running_aggregates(
            df, ["key"], ["t"], before={"earlier": total(lit(1))}
        )
        hot_key_rows = to_records(
            result_df.withColumn("task", spark_partition_id()).filter("key = -1")
        )
    assert sorted(row.earlier for row in hot_key_rows) == list(range(20_000))
    assert (
        max(len(partition) for _, partition in group_rows(hot_key_rows, "task"))
        < len(hot_key_rows) / 3
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id % 3 = 0 AS hot", "hash(id) AS lot", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = to_records(
            add_row_numbers(df, ["hot", "lot", "id"], "n", start=2**40)
        )
    numbered_rows.sort(key=lambda row: (row.hot, row.lot, row.id))
    assert [row.n for row in numbered_rows] == list(range(2**40, 2**40 + 5000))


@pytest.mark.parametrize("claims_per_task", [60, 100_000])
def test_claims_match_sequential_resolution(spark, claims_per_task):
    rng = random.Random(9)
    claims = []
    for turn in range(120):
        for _ in range(100 if turn in (3, 70) else rng.randint(1, 3)):
            begin = rng.randrange(12_000)
            resource_interval = (
                rng.randrange(60),
                begin,
                begin + rng.choice([0, 500, 3000]),
            )
            claims.append(
                (
                    len(claims),
                    turn,
                    *resource_interval,
                    rng.random() < 0.8,
                    rng.random() < 0.8,
                )
            )
    acquired, failed = [], []
    for _, request in groupby(claims, lambda claim: claim[1]):
        request = list(request)
        conflicts = [
            (claim_id,)
            for claim_id, _, name, begin, end, needs, _ in request
            if needs
            and any(name == c[2] and begin <= c[4] and c[3] <= end for c in acquired)
        ]
        failed += conflicts
        acquired += [claim for claim in request if claim[6] and not conflicts]

    df = spark.createDataFrame(
        claims, "id int, turn bigint, name int, a int, b int, n boolean, t boolean"
    )
    claims_df = build_interval_claims(df, resource("name"), *map(col, "abnt"))
    assert_same_rows(
        failed_claims(claims_df, claims_per_task).select("id").distinct(), failed
    )


@pytest.mark.parametrize("claims_per_task", [1500, 100_000])
def test_long_conflict_chain_rejects_alternate_requests(spark, claims_per_task):
    chain_df = spark.range(3000).selectExpr(
        "id AS turn", "explode(array(id, id + 1)) AS name"
    )
    failed_df = failed_claims(
        build_resource_claims(chain_df, resource("name")), claims_per_task
    )
    assert_same_rows(failed_df.select("turn"), [(turn,) for turn in range(1, 3000, 2)])


@pytest.mark.parametrize("claims_per_task", [40, 10_000])
def test_holdings_match_sequential_resolution(spark, monkeypatch, claims_per_task):
    monkeypatch.setattr(holdings, "CLAIMS_PER_TASK", claims_per_task)
    rng, claims, active_claims, expected = random.Random(claims_per_task), [], [], []
    pre_rejected_turns = set(rng.sample(range(150), 15))
    for turn in [STORED_TURN, *range(150)]:
        request, prefix = [], rng.choice("aabc")
        for _ in range({STORED_TURN: 12, 70: 90}.get(turn, rng.randint(1, 3))):
            low, needs = rng.randrange(6), turn != STORED_TURN and rng.random() < 0.6
            holder, name = f"{prefix}{rng.randrange(5)}", f"{prefix}{rng.randrange(3)}"
            holding = holder, name, low, low + rng.randrange(3)
            request.append((*holding, needs, rng.random() < 0.6, rng.random() < 0.3))
        updated_holders = {claim[0] for claim in request}
        conflicts = [
            (turn, holder, name, low, high, needs, takes, sees_own)
            for holder, name, low, high, needs, takes, sees_own in request
            if needs
            and any(
                other[1] == name and other[2] <= high and low <= other[3]
                for other in active_claims
                if sees_own or other[0] not in updated_holders
            )
        ]
        if not conflicts and turn not in pre_rejected_turns:
            active_claims = [
                c for c in active_claims if c[0] not in updated_holders
            ] + [c for c in request if c[5]]
        claims += [(turn, *claim) for claim in request]
        expected += conflicts
    input_dfs = spark.createDataFrame(
        claims, holdings.HOLDING_COLUMNS
    ), spark.createDataFrame(zip(pre_rejected_turns), ["turn"])
    assert_same_rows(failed_holdings(*input_dfs), expected)


@pytest.mark.parametrize("claims_per_task", [150, 10_000])
def test_conditional_holdings_match_sequential_resolution(
    spark, monkeypatch, claims_per_task
):
    monkeypatch.setattr(holdings, "CLAIMS_PER_TASK", claims_per_task)
    Claim = namedtuple("Claim", holdings.HOLDING_COLUMNS + holdings.OPTIONAL_COLUMNS)
    rng, claims, active_claims, failed, met_preconditions = (
        random.Random(claims_per_task),
        [],
        [],
        [],
        set(),
    )
    pre_rejected_turns = set(rng.sample(range(120), 10))
    for turn in [STORED_TURN, *range(120)]:
        request, prefix, is_write = [], rng.choice("aabc"), turn != STORED_TURN
        for _ in range({STORED_TURN: 6, 70: 160}.get(turn, rng.randint(1, 3))):
            holder, name, *preconditions = (
                f"{prefix}{rng.randrange(6)}" for _ in range(rng.randint(2, 4))
            )
            needs, sees_own, sees_peers = (
                is_write and rng.random() < p for p in (0.5, 0.3, 0.5)
            )
            flags = (
                needs,
                rng.random() < 0.7,
                sees_own,
                sees_peers,
                needs and rng.random() < 0.1,
            )
            request.append(
                Claim(
                    turn, holder, name, 0, 0, *flags, is_write and preconditions or None
                )
            )
        claims += request
        held_resources = {claim.resource for claim in active_claims}
        met_preconditions |= {
            (turn, name)
            for claim in request
            for name in held_resources.intersection(claim.given or [])
        }
        request = [
            claim for claim in request if held_resources.issuperset(claim.given or [])
        ]
        unchanged_claims = [
            c
            for c in active_claims
            if c.holder not in {claim.holder for claim in request}
        ]

        def get_competing_claims(claim: Claim) -> list[Claim]:
            peers = [
                c
                for c in request
                if claim.sees_peers and c.takes and c[1] != claim.holder
            ]
            return (active_claims if claim.sees_own else unchanged_claims) + peers

        conflicts = [
            claim
            for claim in request
            if claim.needs
            and (
                claim.blocked
                or claim.resource in {c[2] for c in get_competing_claims(claim)}
            )
        ]
        failed += conflicts
        if not conflicts and turn not in pre_rejected_turns:
            active_claims = unchanged_claims + [
                claim for claim in request if claim.takes
            ]
    input_dfs = spark.createDataFrame(claims), spark.createDataFrame(
        zip(pre_rejected_turns), ["turn"]
    )
    resolution = resolve_claims(*input_dfs)
    assert_same_rows(resolution.failed, failed)
    assert_same_rows(resolution.met, met_preconditions)


@pytest.mark.parametrize("edges_per_task", [0, 300, 100_000])
def test_connected_components_of_chain_and_star_graphs(spark, edges_per_task):
    chain = random.Random(10).sample(range(2000), 2000)
    star = range(2**60, 2**60 + 500)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    )
    components = [
        sorted(row.node for row in rows)
        for _, rows in group_rows(to_records(labels_df), "component")
    ]
    assert components == [[-2, -1], sorted(chain), list(star)]


@pytest.mark.parametrize(
    "columns_per_page, broadcast_bytes", [(1, 0), (4, 0), (100, 10_000)]
)
def test_dense_grid_contains_each_cell_exactly_once(
    spark, monkeypatch, columns_per_page, broadcast_bytes
):
    monkeypatch.setattr(grid, "BROADCAST_BYTES", broadcast_bytes)
    rows_df = spark.range(5).toDF("r")
    columns_df = spark.range(11).toDF("c")
    cells_df = spark.createDataFrame(
        [(1, 2, 7), (9, 2, 8), (1, 99, 9)], "r bigint, c bigint, value int"
    )
    expected = [
        (r, c, 7 if (r, c) == (1, 2) else None) for r in range(5) for c in range(11)
    ]
    assert_same_rows(
        dense_grid(rows_df, "r", columns_df, "c", cells_df, columns_per_page), expected
    )


def test_lookup_join_never_matches_null_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "k int, name string"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "k"), [(1, "one"), (2, None), (None, None)]
    )
    assert_same_rows(lookup_join(df, lookup_df, "k", "anti"), [(2,), (None,)])


def test_lookup_join_triggers_aqe_skew_handling_unlike_plain_join(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "hash(id) AS v"
    )
    lookup_df = df.groupBy("k").agg(F.max("v").alias("top"))

    def uses_skew_join(joined_df) -> bool:
        result_df = joined_df.groupBy("k").agg(count_if(col("v") < col("top")))
        result_df.toArrow()
        return "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()

    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(spark, skew_join_conf):
        assert uses_skew_join(lookup_join(df, lookup_df, "k"))
        assert not uses_skew_join(df.join(lookup_df, "k", "left"))
