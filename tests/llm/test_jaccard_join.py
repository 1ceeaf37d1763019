"""Test the n-gram Jaccard join and its signatures against a brute-force reference."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfshift.llm import jaccard_join
from shelfshift.llm.arrays import spanning_forest_edges
from shelfshift.llm.combinations import compute_signatures
from shelfshift.llm.jaccard_join import JaccardJoinConfig, jaccard_groups, jaccard_pairs
from shelfshift.llm.overlaps import SetIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    numbered,
    generate_text,
    shingles_of,
    without_broadcasts,
)
from tests.support import assert_same_rows


def _compute_signatures(
    tokens: set, frequency: np.ndarray, threshold: Fraction, limits=(3, 6)
) -> dict:
    shared_tokens = np.array(
        [token for token in tokens if frequency[token] > 1], np.int64
    )
    signatures = compute_signatures(
        shared_tokens, frequency[shared_tokens], len(tokens), threshold, limits
    )
    return dict(zip(*(column.tolist() for column in signatures)))


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(85, 100), Fraction(1)])
def test_similar_sets_share_signature_with_valid_overlap_bound(threshold):
    rng = np.random.default_rng(0)
    num_similar_pairs = 0
    for _ in range(1500):
        size = int(rng.choice([2, 5, 9, 17, 35, 70, 300]))
        left, right = (
            set(np.flatnonzero(rng.random(size) < (1 + threshold) / 2))
            for _ in range(2)
        )
        frequency = rng.integers(rng.choice([1, 4, 7]), 9, size)
        frequency[list(left & right)] += 1
        if left and len(left & right) >= threshold * len(left | right):
            left_sigs, right_sigs = (
                _compute_signatures(tokens, frequency, threshold)
                for tokens in (left, right)
            )
            bounds = [
                min(left_sigs[key], right_sigs[key])
                for key in left_sigs.keys() & right_sigs.keys()
            ]
            assert max(bounds) >= len(left & right)
            num_similar_pairs += 1
    assert num_similar_pairs > 500


def test_token_combinations_prune_candidates_with_bounded_signature_count():
    rng, threshold = Random(0), Fraction(85, 100)
    token_sets = [set(rng.sample(range(600), 60)) for _ in range(200)]

    def count_candidates(limits: tuple) -> int:
        signatures = [
            _compute_signatures(tokens, np.full(600, 9), threshold, limits).keys()
            for tokens in token_sets
        ]
        return sum(bool(left & right) for left, right in combinations(signatures, 2))

    assert count_candidates((3, 6)) < count_candidates(()) / 10
    assert (
        len(_compute_signatures(set(range(50_000)), np.full(50_000, 9), threshold))
        < 3 * 50_000
    )


def test_overlaps_match_intersection_sizes_for_common_and_rare_elements():
    rng = np.random.default_rng(0)
    index_sets, probe_sets = (
        rng.random((n, 3000)) < np.linspace(0, 1, 3000) ** 12 for n in (70, 50)
    )
    overlaps = SetIndex(*np.nonzero(index_sets), 70).overlaps(
        *np.nonzero(probe_sets), 50
    )
    assert (overlaps == probe_sets.astype(int) @ index_sets.T).all()


def test_spanning_forest_preserves_connected_components():
    sources = np.random.default_rng(0).permutation(300)
    roots, nodes = spanning_forest_edges(
        np.r_[sources, sources, 999], np.r_[sources + 3, sources + 6, 999]
    )
    assert sorted(nodes) == list(range(3, 306)) and (roots == nodes % 3).all()


def _expected_groups(rows: list[tuple], config: JaccardJoinConfig) -> list[tuple]:
    doc_shingles = [
        (doc_id, shingles_of(text, config.shingle_words)) for doc_id, text in rows
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        if (
            None not in (left_id, right_id)
            and left
            and len(left & right) >= config.threshold * len(left | right)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), len(groups[doc_id]))
        for doc_id, shingles in doc_shingles
    ]


def _apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, rng.choice([0, 1, 1, 2]), "bb")
    return " ".join(words)


def _generate_corpus(rng: Random) -> list[tuple]:
    """Generate chained edits, variants around the threshold, shared passages, and edge cases."""
    texts = [generate_text(rng, 80)]
    for _ in range(25):
        texts.append(_apply_random_edits(rng, texts[-1], 1))
    for num_words in (66, 130, 200):
        original = generate_text(rng, num_words)
        texts += [
            _apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(50)
        ]
    passages = [generate_text(rng, 30) for _ in range(8)]
    texts += [" ".join(rng.sample(passages, rng.randint(5, 8))) for _ in range(60)]
    texts += [
        f"{passages[0]} {generate_text(rng, rng.randint(1, 6))}" for _ in range(40)
    ]
    letters = "a b c d e f g h i j k l m n o p q r s t"
    texts += [letters, f"{letters.upper()}\nu v w", f"1 2 3 4 {letters}", "É", "é"]
    texts += EDGE_CASE_TEXTS * 2 + texts[:1] * 30
    rng.shuffle(texts)
    rows = [(2**60 + i, text) for i, text in enumerate(texts)]
    return (
        rows
        + rows[:5]
        + [(None, letters), (None, letters), (-7, "x"), (-7, f"{letters} z")]
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(class_limits=(2, 8), task_shingles=4000, edges_per_task=100),
        JaccardJoinConfig(Fraction(3, 4), shingle_words=5, class_limits=()),
    ],
    ids=["usual", "small tasks", "single tokens"],
)
def test_groups_match_brute_force(spark, join):
    rows = _generate_corpus(Random(len(join.class_limits)))
    with without_broadcasts(spark, join.task_shingles == 4000):
        assert_same_rows(
            jaccard_groups(create_documents_df(spark, rows), join),
            _expected_groups(rows, join),
        )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(Fraction(1, 2), class_limits=(2, 8), task_shingles=20_000),
    ],
    ids=["usual", "small tasks"],
)
def test_pairs_and_link_counts_match_brute_force(spark, join):
    rows, doc_ids_by_set = _generate_corpus(Random(5)), defaultdict(set)
    rows += [(-7, text) for _, text in rows[:20]]
    doc_shingles = [
        (doc_id, frozenset(shingles_of(text, join.shingle_words)))
        for doc_id, text in rows
    ]
    for doc_id, shingles in doc_shingles:
        if shingles and doc_id is not None:
            doc_ids_by_set[shingles].add(doc_id)
    expected = []
    link_counts = Counter(
        {shingles: len(ids) - 1 for shingles, ids in doc_ids_by_set.items()}
    )
    for left, right in combinations(doc_ids_by_set, 2):
        if (overlap := len(left & right)) >= join.threshold * len(left | right):
            pair_ids = sorted([min(doc_ids_by_set[left]), min(doc_ids_by_set[right])])
            expected.append((*pair_ids, overlap, overlap / len(left | right)))
            link_counts.update(
                {left: len(doc_ids_by_set[right]), right: len(doc_ids_by_set[left])}
            )

    members_df, pairs_df = jaccard_pairs(
        create_documents_df(spark, rows).withColumn("n", lit(0)), join
    )
    assert len(expected) > 500
    assert_same_rows(pairs_df.drop("class_a", "class_b"), expected)
    assert_same_rows(
        members_df.drop("class_id"),
        [
            (doc_id, len(shingles), link_counts[shingles] * (doc_id is not None))
            for doc_id, shingles in doc_shingles
        ],
    )
    representatives_df = (
        members_df.dropna(subset="class_id").groupBy("class_id").agg(F.min("doc_id"))
    )
    assert_same_rows(
        representatives_df.drop("class_id"),
        [(min(ids),) for ids in doc_ids_by_set.values()],
    )
    assert (
        pairs_df.selectExpr("stack(2, class_a, doc_a, class_b, doc_b)")
        .subtract(representatives_df)
        .isEmpty()
    )


def test_work_is_linear_for_large_clusters_and_shared_passages(spark, monkeypatch):
    rng = Random(0)
    row_counts = Counter()
    original_verified = jaccard_join._SimilaritySearch._verified
    original = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    texts = [_apply_random_edits(rng, original, 1) for _ in range(1500)]
    texts += [f"{passage} n{i} {generate_text(rng, 11)}" for i in range(1500)]

    def spy_verified(search, sets_df, index_df, probe_df):
        row_counts.update(hosts=index_df.count(), visits=probe_df.count())
        return original_verified(search, sets_df, index_df, probe_df)

    monkeypatch.setattr(jaccard_join._SimilaritySearch, "_verified", spy_verified)
    groups_df = jaccard_groups(
        numbered(spark, texts), JaccardJoinConfig(task_shingles=30_000)
    )
    assert_same_rows(groups_df.groupBy("group_size").count(), [(1500, 1500), (1, 1500)])
    assert row_counts.total() < 3 * 1500


def test_handles_long_texts_and_conflicting_column_names(spark):
    text = generate_text(Random(0), 150_000)
    texts = [
        text,
        f"more {text}",
        text[: len(text) * 4 // 5] + generate_text(Random(1), 30_000),
    ]
    conflicting_columns = {
        name: lit(0) for name in ("size", "id", "component_id", "set", "shared")
    }
    groups_df = jaccard_groups(numbered(spark, texts).withColumns(conflicting_columns))
    assert_same_rows(
        groups_df, _expected_groups(list(enumerate(texts)), JaccardJoinConfig())
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(numbered(spark, [])).collect() == []
    assert [df.collect() for df in jaccard_pairs(numbered(spark, []))] == [[], []]
