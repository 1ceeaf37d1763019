"""Test spelling groups against a brute-force reference. All words and typos are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, product
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfshift.llm import spelling
from shelfshift.llm.spelling import choose_pivots, group_spellings, extract_words
from shelfshift.session import ScratchWorkspace
from tests.llm.support import EDGE_CASE_TEXTS, numbered
from tests.support import assert_same_rows, settings


def _create_words_df(spark, words):
    return spark.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))


def _is_within_one_edit(left: str, right: str) -> bool:
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    matching_chars = len(commonprefix([left, right])) + len(
        commonprefix([left[::-1], right[::-1]])
    )
    return matching_chars >= max(len(left), len(right)) - 1


def _expected_groups(words: list, min_length: int) -> list[tuple]:
    counts = {
        word: count
        for word, count in Counter(words).items()
        if word and len(word) >= min_length and count >= 2
    }
    neighbors = {
        word: [other for other in counts if _is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbors[word]
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            count,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, count in counts.items()
    ]


def _generate_vocabulary(rng: Random) -> list:
    """Generate dense clusters of similar words, plus edge cases.

    Small alphabets produce repeated bigrams and frequency ties.
    """
    vocabulary = {
        "".join(letters)
        for length in (4, 5, 7, 8)
        for letters in product("ab", repeat=length)
    }
    for alphabet in ("abc", "aéÿ😀", "abcdefghijklmnop"):
        for _ in range(25):
            word = "".join(rng.choices(alphabet, k=rng.randint(4, 14)))
            for _ in range(10):
                position = rng.randrange(len(word) + 1)
                letter = rng.choice(["", *alphabet])
                word = word[:position] + letter + word[position + rng.randint(0, 1) :]
                vocabulary.add(word)
    vocabulary |= {"w" * 50_000, "w" * 50_001, "w" * 20_000 + "v" + "w" * 29_999}
    words = [
        word
        for word in sorted(vocabulary)
        for _ in range(rng.choice([1, 2, 2, 3, 20, 30]))
    ]
    return words + [None, None, "", ""]


@pytest.mark.parametrize(
    "min_length, shard_entries", [(7, spelling.SHARD_ENTRIES), (4, 8)]
)
def test_groups_match_brute_force(spark, min_length, shard_entries):
    words = _generate_vocabulary(Random(min_length))
    occurrences_df = _create_words_df(spark, words).withColumns(
        {"n": lit(0), "form": lit(0)}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups_df = group_spellings(
            occurrences_df, min_length, shard_entries=shard_entries
        )
    assert_same_rows(groups_df, _expected_groups(words, min_length))


def test_corrections_resolve_to_root_and_ties_break_lexicographically(spark):
    counts = {
        "abcdefg": 2,
        "abcdefh": 20,
        "abcdeih": 200,
        "abcdjih": 2000,
        "abckjih": 20_000,
    }
    counts |= {"zbcdefg": 20, "ébcdefg": 20, "mnopqrs": 2, "mnopqrst": 19}
    groups_df = group_spellings(
        _create_words_df(spark, list(Counter(counts).elements()))
    )
    assert_same_rows(
        groups_df.filter("n = 2"),
        [
            ("abcdefg", "abcdefh", "abckjih", 2, 3, 20),
            ("mnopqrs", None, "mnopqrs", 2, 1, None),
        ],
    )


def test_pivots_are_lowest_cost_non_overlapping_bigrams():
    rng = np.random.default_rng(0)
    positions = np.array([rng.permutation(7)[:5] for _ in range(200)])
    costs = rng.integers(1, 50, positions.shape)
    for num_pivots in (2, 3):
        for row_positions, row_costs, pivot_mask in zip(
            positions, costs, choose_pivots(positions, costs, num_pivots)
        ):
            subsets = map(list, combinations(range(5), num_pivots))
            non_overlapping = [
                subset
                for subset in subsets
                if np.diff(np.sort(row_positions[subset])).min() >= 2
            ]
            assert np.flatnonzero(pivot_mask).tolist() in non_overlapping
            assert row_costs[pivot_mask].sum() == min(
                row_costs[subset].sum() for subset in non_overlapping
            )


def test_work_is_linear_for_vocabulary_without_rare_bigrams(spark):
    rng = Random(0)
    words = {"zy" + "".join(rng.choices("acgt", k=14)) for _ in range(5000)}
    with ScratchWorkspace(spark) as workspace:
        entries = spelling._build_prefix_index(
            spelling._with_prefixes(_create_words_df(spark, sorted(words)))
        )
        entries = spelling._assign_buckets(entries, workspace, 500).toArrow()
    assert max(Counter(entries["bucket"].to_pylist()).values()) <= 500
    candidates = spelling._iter_candidate_pairs(
        entries, *spelling._flatten_code_points(entries["word"].to_pylist())
    )
    assert sum(len(pivots) for pivots, _ in candidates) < 10 * len(words)


def test_extracts_letter_sequences_from_full_text(spark):
    texts = [
        "Überholt, ABCDEFG-abcdef_abcdefgh9 naïveté\nStraßenłbahn",
        *EDGE_CASE_TEXTS,
    ]
    words_df = extract_words(numbered(spark, texts * 2).withColumn("word", lit(0)))
    expected = ["Überholt", "abcdefg", "abcdefgh", "naïveté", "straßen", "w" * 5000]
    assert_same_rows(words_df.select("word"), zip(expected * 2))


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(extract_words(numbered(spark, []))).collect() == []
