"""Tests for shingling, batch slicing, and edge-case inputs to the row-wise transforms."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfshift.llm.language import fit_language_model, identify_language
from shelfshift.llm.pii import find_pii
from shelfshift.llm.repetition import judge_repetition
from shelfshift.llm.secret_scan import find_secrets
from shelfshift.llm.tagger import train_tagger
from shelfshift.llm.text import shingle_sets, iter_batch_slices
from tests.llm.support import create_documents_df, shingles_of

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\x00",
    "longer-than-eight-bytes",
    " ",
    " ",
    "\n",
    "\x1c",
    "\x0b",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingle_hashes_preserve_set_overlap(texts):
    hashes, offsets = shingle_sets(texts, 5)
    hash_sets = [set(part) for part in np.split(hashes, offsets[1:-1])]
    exact_sets = [shingles_of(text) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in exact_sets]
    for a, b in combinations(range(len(texts)), 2):
        assert len(hash_sets[a] & hash_sets[b]) == len(exact_sets[a] & exact_sets[b])
    assert set(shingle_sets(texts[-1:], 5)[0]) == hash_sets[-1]


def test_slices_are_bounded_and_cover_every_row():
    slices = iter_batch_slices(
        pa.array([4, 4, 4, 50, 0, 0, 0, 0]), max_bytes=10, max_rows=3
    )
    assert [(s.start, s.stop) for s in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


ROW_WISE_TRANSFORMS = {
    "score": lambda docs: identify_language(docs, fit_language_model(docs)),
    "kept": judge_repetition,
    "spans": find_secrets,
    "SPANS": lambda docs: find_pii(
        docs, train_tagger([("none", [])], ["email"], steps=2)
    ),
}


@pytest.mark.parametrize("clashing", ROW_WISE_TRANSFORMS)
def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark, clashing):
    rows = [(1, "some words", "aa"), (1, "some words", "aa"), (None, None, None)]
    extra_columns = {"old": 1, "new": 2, "hash": 3, "rank": 4, "with.dot": 5}
    docs = create_documents_df(spark, rows).withColumns(
        {n: lit(v) for n, v in extra_columns.items()}
    )
    result_df = ROW_WISE_TRANSFORMS[clashing](docs.withColumn(clashing, lit("stale")))
    assert [name.lower() for name in result_df.columns].count(clashing.lower()) == 1
    first, second, null_row = sorted(
        result_df.toArrow().to_pylist(), key=lambda row: not row["text"]
    )
    assert first == second and null_row["doc_id"] is null_row["text"] is None
    assert extra_columns.items() <= first.items() and "stale" not in first.values()


@pytest.mark.parametrize("name", ROW_WISE_TRANSFORMS)
def test_empty_input_returns_no_rows(spark, name):
    assert ROW_WISE_TRANSFORMS[name](create_documents_df(spark, [])).collect() == []
