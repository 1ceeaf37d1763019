"""Test source mixing against a water-filling reference and the optimality conditions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from shelfshift.llm import mixing
from shelfshift.llm.queries import fit_source_mix, source_mix_report
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, split_words
from tests.support import assert_same_rows, to_records


def _expected_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((3, 1, 2))))
    targets = {}
    while True:
        level = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * level > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * level for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def _assert_balanced(plan, rows) -> list[float]:
    """Validate a plan against its input rows and return each source's relative error from target."""
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert_same_rows([(row.doc_id, row.source, row.size) for row in plan], doc_sizes)
    rows_by_source = defaultdict(list)
    relative_errors = []
    for row in plan:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in _expected_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == pytest.approx((source_sizes[source], target))
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-300 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
        absolute_error = abs(sum(row.copies * row.size for row in source_rows) - target)
        assert absolute_error <= max(row.size for row in source_rows) / 2 + 1
        relative_errors.append(absolute_error / max(target, 1))
    return relative_errors


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    sources = ["hot"] * 12 + ["", "a", "B", "é", "\uffff", "😀", None]
    texts = [
        "w " * int(rng.lognormvariate(3, 1.2)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    rows += [(2000 + i, "same size", "ties") for i in range(3000)]
    return rows + [
        (-1, "w " * 30_000, "one long"),
        (-2, None, "blank"),
        (None, "no id", "a"),
    ]


def _create_source_documents_df(spark, rows, num_partitions=3):
    return create_documents_df(
        spark,
        [(doc_id, text, None, source) for doc_id, text, source in rows],
        num_partitions,
    )


def test_mixture_meets_targets_regardless_of_row_order(spark, rows):
    conflicting_columns = {
        name: lit("stale") for name in ("size", "key", "row", "copies", "tilt", "col")
    }
    docs_df = _create_source_documents_df(spark, rows).withColumns(conflicting_columns)
    doc_sizes_df, mixture = fit_source_mix(docs_df)
    plan = to_records(mixture.plan(doc_sizes_df))
    _assert_balanced(plan, rows)

    _, reordered_mixture = fit_source_mix(
        _create_source_documents_df(spark, rows[::-1], 5)
    )
    mixed_df = reordered_mixture.apply(docs_df, mixing.word_count("text"))
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in to_records(mixed_df)) == Counter(
        {row.doc_id: row.copies for row in plan}
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_rows_are_all_counted_and_get_equal_copy_counts(spark):
    rows = [(i // 2, "a b c", "only") for i in range(40)]
    doc_sizes_df, mixture = fit_source_mix(_create_source_documents_df(spark, rows))
    plan = to_records(mixture.plan(doc_sizes_df))
    assert sum(row.copies for row in plan) == 60
    assert len({(row.doc_id, row.copies) for row in plan}) == 20


def test_meets_extreme_downsampling_and_upsampling_targets(spark):
    doc_sizes_df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "id % 97 AS size"
    )
    sampling_rate = lit([0.0, 0.002, 4.99])[col("source").cast("int")]
    targets_df = mixing.compute_source_sizes(doc_sizes_df).withColumn(
        "target", col("source_size") * sampling_rate
    )
    plan_df = mixing.fit_mixture(doc_sizes_df, targets_df, max_copies=5).plan(
        doc_sizes_df
    )
    sampled_totals = plan_df.groupBy("target").agg(expr("sum(size * copies)")).collect()
    assert len(sampled_totals) == 3 and all(
        abs(target - num_words) <= 3 for target, num_words in sampled_totals
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_handles_empty_input_and_null_text(spark, rows):
    doc_sizes_df, mixture = fit_source_mix(_create_source_documents_df(spark, rows))
    assert [
        (row.target, row.copies) for row in to_records(mixture.plan(doc_sizes_df))
    ] == [(0.0, 1)] * len(rows)


def test_report_meets_targets_on_sample_data(spark, sample):
    plan = to_records(source_mix_report(spark, sample.folder))
    relative_errors = _assert_balanced(
        plan, [(doc.doc_id, doc.text, doc.source) for doc in sample["documents"]]
    )
    assert (
        all(row.taken == row.size * row.copies for row in plan)
        and max(relative_errors) < 0.02
    )
