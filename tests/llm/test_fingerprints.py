"""Tests comparing one-permutation MinHash estimates with exact Jaccard similarities."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfshift.llm.fingerprints import OnePermutationMinHash
from shelfshift.llm.queries import fingerprinted_neighbours, revision_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    jaccard,
    numbered,
    generate_text,
    shingles_of,
)
from tests.support import assert_same_rows, to_records


def _estimate_similarities(spark, minhash, pairs) -> list[float]:
    pairs_df = create_documents_df(spark, [(n, a, b) for n, (a, b) in enumerate(pairs)])
    fingerprints = pairs_df.select(
        "doc_id", *(minhash.fingerprint(c).alias(c) for c in ("text", "lang"))
    )
    similarities = fingerprints.select(
        "doc_id", minhash.likeness("text", "lang")
    ).collect()
    return [value for _, value in sorted(similarities)]


@pytest.mark.parametrize("bits, error", [(1, 0.08), (4, 0.05), (8, 0.05)])
@pytest.mark.parametrize("words", [12, 600], ids=["mostly empty bins", "full bins"])
def test_jaccard_estimate_is_unbiased(spark, bits, error, words):
    rng, pairs = Random(words), []
    for _ in range(200):
        prefix_length = rng.randint(words // 2, words)
        prefix = generate_text(rng, prefix_length)
        pairs.append(
            [f"{prefix} {generate_text(rng, words - prefix_length)}" for _ in range(2)]
        )
    exact = [jaccard(*map(shingles_of, pair)) for pair in pairs]
    errors = (
        np.array(_estimate_similarities(spark, OnePermutationMinHash(bits=bits), pairs))
        - exact
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < error


def test_similarity_of_equal_unrelated_and_blank_texts(spark):
    pairs = [("A b\tc", "a B c "), (None, " "), ("", "a"), ("one", "other")]
    *exact, unrelated = _estimate_similarities(spark, OnePermutationMinHash(), pairs)
    assert exact == [1.0, 1.0, 0.0] and unrelated < 0.06


def test_long_text_is_not_truncated(spark):
    prefix, rng = "same " * 300_000, Random(0)
    pair = [prefix + generate_text(rng, 500) for _ in range(2)]
    assert _estimate_similarities(spark, OnePermutationMinHash(), [pair])[0] < 0.06


def test_fingerprint_depends_only_on_text(spark):
    minhash = OnePermutationMinHash(bins=64, bits=2)
    fingerprints = (
        numbered(spark, EDGE_CASE_TEXTS * 3)
        .select("text", minhash.fingerprint("text"))
        .collect()
    )
    assert len(fingerprints) == 3 * len(set(fingerprints)) == 3 * len(EDGE_CASE_TEXTS)
    assert {len(fingerprint) for _, fingerprint in fingerprints} == {32}
    assert dict(fingerprints)[None] == "0" * 32


def test_handles_empty_input_and_null_fingerprints(spark):
    minhash = OnePermutationMinHash()
    assert numbered(spark, []).select(minhash.fingerprint("text")).collect() == []
    null_similarity = minhash.likeness(lit(None).cast("string"), lit("1" * 256))
    assert spark.range(1).select(null_similarity).first()[0] is None


@pytest.mark.parametrize("count", [0, 1, 300])
def test_successors_match_sort_order_with_ties_and_nulls(spark, count):
    rng = Random(count)
    ids = [None, 7, 7, -(2**63), 2**63 - 1, *range(100)]
    rows = [
        (rng.choice(ids), rng.choice([None, generate_text(rng, 3)]))
        for _ in range(count)
    ]
    sorted_rows = [(doc_id, text or "") for doc_id, text in rows]
    sorted_rows.sort(key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    actual = fingerprinted_neighbours(
        create_documents_df(spark, rows).withColumn("next", lit(0))
    )
    assert_same_rows(
        actual.selectExpr(
            "row.doc_id", "row.text", "next.doc_id AS id", "next.text AS other"
        ),
        [
            row + next_row
            for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
        ],
    )


def test_revision_report_estimates_both_similarities(spark):
    words = generate_text(Random(7), 400).split()
    texts = [" ".join(words[20 * n : 20 * n + 200]) for n in range(10)]
    neighbours = fingerprinted_neighbours(numbered(spark, texts))
    for row in to_records(
        revision_report(neighbours.selectExpr("*", "left(row.text, 900) edited"))
    ):
        text = texts[row.doc_id]
        next_text = texts[row.doc_id - 1]
        for estimate, other_text in (
            (row.near_edited, text[:900]),
            (row.near_next, next_text),
        ):
            assert (
                abs(estimate - jaccard(shingles_of(text), shingles_of(other_text)))
                < 0.12
            )
