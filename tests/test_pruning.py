"""Test that Bloom filters and key ranges have no false negatives and few false positives."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from shelfshift.functions.clock import MINUTES_PER_DAY
from shelfshift.operators import joins, pruning
from shelfshift.operators.pruning import BloomFilter, KeySet, build_range_filter
from shelfshift.plans.roster.rules import filter_near
from tests.support import get_executed_plan, settings

_INTERVAL_SCHEMA = "key bigint, id bigint, begin bigint, end bigint"


@pytest.mark.parametrize("is_small", [True, False], ids=["broadcast", "shuffled"])
def test_bloom_filter_matches_all_keys_with_few_false_positives(
    spark, monkeypatch, is_small
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10**6 * is_small)
    keys_df = spark.range(0, 200_000, 40).selectExpr("int(id) AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = BloomFilter.of(keys_df.union(keys_df)).filter(
            spark.range(200_000), ["id"]
        )
        assert ("Broadcast" in get_executed_plan(filtered_df)) == is_small
        true_positives, false_positives = filtered_df.selectExpr(
            "count_if(id % 40 = 0)", "count_if(id % 40 > 0)"
        ).first()
    assert true_positives == 5000 and false_positives < 0.025 * 200_000


@pytest.mark.parametrize("count", [0, 50, 9000])
def test_range_filter_matches_all_keys_and_excludes_large_gaps(
    spark, monkeypatch, count
):
    monkeypatch.setattr(pruning, "MOST_RANGES", 8)
    range_starts = [-(2**63), -70_000, 0, 2**40, 2**63 - 30_000]
    df = (
        spark.range(30_000)
        .select(explode(lit(range_starts)), "id")
        .selectExpr("col + id AS k")
    )
    keys_df = df.filter("pmod(k, 7) = 0 AND k NOT BETWEEN 0 AND 30000").orderBy(
        F.hash("k")
    )
    keys_df = keys_df.limit(count)
    filtered_df = df.filter(build_range_filter(keys_df, "k"))
    assert (
        keys_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.filter("k BETWEEN 0 AND 30000").isEmpty()
    )


@pytest.mark.parametrize("count", [0, 300, 9000])
def test_key_set_keeps_matching_rows_with_few_false_positives(spark, count):
    df = spark.range(100_000).selectExpr("id", "xxhash64(id) AS k")
    df = df.union(
        spark.sql(f"VALUES (0L, NULL), (1L, {-(2**63)}L), (2L, {2**63 - 1}L)")
    )
    keys_df = df.filter(col("id") < count)
    filtered_df = KeySet.of(keys_df.union(keys_df), "k").filter(df)
    assert (
        keys_df.dropna().exceptAll(filtered_df).isEmpty()
        and filtered_df.filter("k IS NULL").isEmpty()
    )
    assert filtered_df.exceptAll(keys_df).count() <= (2500 if count > 5000 else 0)


@pytest.mark.parametrize("reach", [0, 479])
def test_filter_near_keeps_all_potentially_conflicting_intervals(spark, reach):
    rng = random.Random(reach)
    lengths = [
        0,
        480,
        MINUTES_PER_DAY,
        MINUTES_PER_DAY + 1,
        -1,
        -MINUTES_PER_DAY,
        -9 * MINUTES_PER_DAY,
        60 * MINUTES_PER_DAY,
    ] * 9 + [400 * MINUTES_PER_DAY, 10**9]

    def generate_intervals(count: int) -> list[tuple]:
        begin_times = (
            480 * rng.randrange(1500) + rng.randint(-1, 1) for _ in range(count)
        )
        return [
            (n % 50, n, begin, begin + rng.choice(lengths))
            for n, begin in enumerate(begin_times)
        ]

    existing_rows = generate_intervals(20_000)
    incoming_rows = generate_intervals(150)
    unbounded_rows = [(1, -1, None, 5), (1, -2, None, None)]
    input_dfs = (
        spark.createDataFrame(rows + unbounded_rows, _INTERVAL_SCHEMA)
        for rows in (existing_rows, incoming_rows)
    )
    nearby_ids = {row.id for row in filter_near(*input_dfs, "key", reach).collect()}
    expected_ids = {
        a[1]
        for b in incoming_rows
        for a in existing_rows[b[0] :: 50]
        if max(min(a[2:]), min(b[2:])) - min(max(a[2:]), max(b[2:])) <= reach
    }
    assert expected_ids | {-1, -2} <= nearby_ids


def test_filter_near_prunes_key_history_between_distant_dates(spark):
    existing_df = spark.range(3650).selectExpr(
        "1L key", f"id * {MINUTES_PER_DAY} begin", f"id * {MINUTES_PER_DAY} + 480 end"
    )
    incoming_df = existing_df.filter(f"begin IN (0, {3649 * MINUTES_PER_DAY})")
    assert 2 <= filter_near(existing_df, incoming_df, "key", 479).count() < 100
