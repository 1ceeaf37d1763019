"""Test SetSketch and near-duplicate grouping against a brute-force reference."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfshift.llm import near_duplicates
from shelfshift.llm.arrays import lengths_to_offsets, mix_hash64
from shelfshift.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shelfshift.llm.setsketch import SetSketch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    numbered,
    generate_text,
    shingles_of,
    without_broadcasts,
)
from tests.support import assert_same_rows

SKETCH = SetSketch()


def _build_sketches(sets: list[np.ndarray]) -> np.ndarray:
    return SKETCH.of_sets(
        mix_hash64(np.concatenate(sets)),
        lengths_to_offsets([len(elements) for elements in sets]),
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = _build_sketches(
        [np.arange(300), np.arange(200, 900), np.arange(900), np.arange(0)]
    )
    assert (SKETCH.merge(left, right) == union).all() and (
        SKETCH.merge(left, empty) == left
    ).all()


@pytest.mark.parametrize(
    "size, other_size, common", [(3, 4, 3), (70, 70, 60), (500, 560, 200)]
)
def test_jaccard_estimate_is_accurate_and_retains_pairs_at_threshold(
    size, other_size, common
):
    starts = 10_000 * np.arange(2000)
    true_jaccard = common / (size + other_size - common)
    left = _build_sketches([start + np.arange(size) for start in starts])
    right = _build_sketches(
        [start + size - common + np.arange(other_size) for start in starts]
    )
    comparison = SKETCH.compare(
        left, right, np.full(2000, size), np.full(2000, other_size)
    )
    errors = comparison.similarity() - true_jaccard
    assert (
        abs(errors.mean()) < 0.015
        and errors.std() < 1.1 * (true_jaccard * (1 - true_jaccard) / 256) ** 0.5
    )
    assert (comparison.may_reach(0.75) == (true_jaccard >= 0.75)).all()
    if true_jaccard >= 0.75:
        assert SKETCH.band_width(0.75, NearDuplicateConfig().max_miss) == 5
        assert (left == right)[:, :255].reshape(-1, 51, 5).all(axis=2).any(axis=1).all()


def _expected_groups(rows: list[tuple]) -> list[tuple]:
    doc_shingles = [(doc_id, shingles_of(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in doc_shingles
    ]


def _apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1, "bb")
    return " ".join(words)


def _generate_corpus(seed: int) -> list[tuple]:
    """Generate chained edits, variants around the threshold, a shared passage, and edge cases."""
    rng = Random(seed)
    texts = [generate_text(rng, 80)]
    for _ in range(25):
        texts.append(_apply_random_edits(rng, texts[-1], 2))
    for num_edits in (1, 2, 3):
        original = generate_text(rng, 90)
        texts += [_apply_random_edits(rng, original, num_edits) for _ in range(40)]
    passage = generate_text(rng, 60)
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 40))}" for _ in range(80)]
    texts += ["a b c d e f g", "A B C\nD E F G h", "a b c d e f g h i j k", "É", "é"]
    texts += EDGE_CASE_TEXTS * 2 + texts[:1] * 30
    rng.shuffle(texts)
    rows = [(2**40 + i, text) for i, text in enumerate(texts)]
    return (
        rows
        + rows[:5]
        + [(None, passage), (None, passage), (7, "x"), (7, "one two three four")]
    )


@pytest.mark.parametrize(
    "linking",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(max_outsiders=0, tile_rows=4, edges_per_task=20),
    ],
    ids=["usual", "all buckets crowded, all joins shuffled"],
)
def test_groups_match_brute_force(spark, linking):
    rows = _generate_corpus(linking.tile_rows)
    with without_broadcasts(spark, linking != NearDuplicateConfig()):
        assert_same_rows(
            near_duplicate_groups(create_documents_df(spark, rows), linking),
            _expected_groups(rows),
        )


def test_work_is_linear_for_large_clusters_and_shared_passages(spark, monkeypatch):
    rng, row_counts = Random(0), {}
    original = generate_text(rng, 200)
    passage = generate_text(rng, 80)
    texts = [_apply_random_edits(rng, original, 1) for _ in range(1000)]
    texts += [f"{passage} {generate_text(rng, 20)}" for _ in range(1000)]

    def track_input_rows(method_name: str):
        original_method = getattr(near_duplicates._SimilaritySearch, method_name)

        def spy_method(search, df):
            row_counts[method_name] = row_counts.get(method_name, 0) + df.count()
            return original_method(search, df)

        monkeypatch.setattr(near_duplicates._SimilaritySearch, method_name, spy_method)

    track_input_rows("_confirmed")
    track_input_rows("_likely_in_tiles")
    groups_df = near_duplicate_groups(
        numbered(spark, texts), NearDuplicateConfig(tile_rows=32)
    )
    assert groups_df.filter("kept").count() == 1001
    assert row_counts["_confirmed"] < 5000 and row_counts["_likely_in_tiles"] < 1000


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(Random(0), 150_000)
    rows = [(3, "a b"), (2, "A b"), (2, "A b"), (5, None), (6, None), (None, "a b")]
    rows += [
        (8, long_text),
        (9, f"{long_text} more"),
        (10, long_text[: len(long_text) // 2]),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {name: lit(0) for name in ("kept", "row", "id", "size")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), zip([2, 5, 6, None, 8, 10]))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(numbered(spark, [])).collect() == []
