"""Test line deduplication and incremental index updates against a pure-Python reference."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfshift.llm.arrays import mix_hash64
from shelfshift.llm.cuckoo import CuckooFilter, FilterFullError
from shelfshift.llm.lines import LineIndex, drop_common_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    numbered,
    generate_text,
    without_broadcasts,
)
from tests.support import assert_same_rows, to_records


def test_cuckoo_filter_supports_lookup_and_removal():
    retained_keys, removed_keys, unseen_keys = (
        mix_hash64(np.arange(60_000)).view(np.int64).reshape(3, -1)
    )
    cuckoo_filter = CuckooFilter.of(np.concatenate([retained_keys, removed_keys]))
    assert cuckoo_filter.contains(removed_keys).all()
    cuckoo_filter.remove(removed_keys)
    deserialized = CuckooFilter(cuckoo_filter.to_bytes())
    assert deserialized.contains(retained_keys).all()
    assert (
        deserialized.contains(np.concatenate([removed_keys, unseen_keys])).mean()
        < 0.0005
    )
    with pytest.raises(FilterFullError):
        CuckooFilter.of(retained_keys[:3]).add(unseen_keys[:20])


def _expected_cleaned_rows(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line, results = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_doc_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def _generate_corpus(seed: int, doc_ids: range, line_count: int) -> list[tuple]:
    rng = Random(seed)
    lines = [generate_text(Random(i), 5) for i in range(line_count)]
    lines += [
        "",
        "x" * 19,
        "x" * 20,
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
        "\x1c" + "x" * 20,
    ] * 3
    templates = ["{}", "{}", " {}\r", "\t{}\x0c", "{}\u00a0"]

    def generate_line() -> str:
        line = rng.choice(templates).format(rng.choice(lines))
        return line.upper() if rng.random() < 0.2 else line

    return [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 12))))
        for doc_id in doc_ids
    ]


def _assert_cleans(spark, index: LineIndex, rows: list[tuple]) -> None:
    cleaned_df = index.clean(create_documents_df(spark, rows))
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"),
        _expected_cleaned_rows(rows),
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_line_deduplication_matches_reference(spark, shuffled):
    rows = _generate_corpus(0, range(80), 150)
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *rows[:3],
        (5, rows[6][1]),
        (None, rows[7][1]),
    ]
    rows.append((-1, "\n".join([rows[8][1]] * 10_000)))
    with without_broadcasts(spark, shuffled):
        _assert_cleans(spark, LineIndex.build(create_documents_df(spark, rows)), rows)


def test_index_supports_adding_and_removing_documents(spark, tmp_path):
    initial_rows = _generate_corpus(1, range(40), 60)
    new_rows = _generate_corpus(2, range(40, 400), 500)
    initial_index = LineIndex.build(create_documents_df(spark, initial_rows))
    initial_index.add(create_documents_df(spark, new_rows + initial_rows[:5])).save(
        tmp_path
    )
    updated_index = LineIndex.load(spark, tmp_path)
    _assert_cleans(spark, updated_index, initial_rows + new_rows)

    reverted_index = updated_index.remove(
        create_documents_df(spark, new_rows + [(999, None)])
    )
    _assert_cleans(spark, reverted_index, initial_rows)
    assert_same_rows(reverted_index.counts(), initial_index.counts())
    occupied_slots = sum(
        np.count_nonzero(CuckooFilter(row.slots).slots)
        for row in to_records(reverted_index.filters())
    )
    assert (
        occupied_slots
        == reverted_index.common
        == initial_index.counts().filter("docs >= 3").count()
    )


def test_single_document_update_writes_only_a_delta_layer(spark):
    rows = [
        (i, f"{generate_text(Random(i), 9)}\n{generate_text(Random(i // 3), 9, 'bb')}")
        for i in range(900)
    ]
    full_index = LineIndex.build(create_documents_df(spark, rows))
    single_doc_df = create_documents_df(spark, rows[-1:])
    updated_index = full_index.remove(single_doc_df)
    base_layer, delta_layer = updated_index.layers
    assert base_layer is full_index.layers[0]
    assert [table.count() for table in delta_layer.tables.values()] == [2, 2, 1]
    _assert_cleans(spark, updated_index, rows[:-1])

    restored_index = updated_index.add(single_doc_df)
    assert restored_index.layers[0] is base_layer and len(restored_index.layers) == 2
    _assert_cleans(spark, restored_index, rows)


def test_shard_count_increases_with_index_size(spark):
    rows = _generate_corpus(3, range(200), 200)
    index = LineIndex.build(create_documents_df(spark, rows[:2]), shard_keys=2)
    updated_index = index.add(create_documents_df(spark, rows[2:]))
    assert updated_index.shards > index.shards
    _assert_cleans(spark, updated_index, rows)


def test_handles_conflicting_column_names_and_empty_input(spark):
    conflicting_columns = {
        name: lit(7)
        for name in ("row", "lines", "version", "dropped", "high", "n_lines")
    }
    docs_df = numbered(spark, ["a line that is long enough"] * 3).withColumns(
        conflicting_columns
    )
    cleaned_df = drop_common_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    assert_same_rows(
        cleaned_df.select("row", "n_lines", "n_dropped"),
        [(7, 1, 1), (7, 1, 1), (7, 1, 0)],
    )
    assert drop_common_lines(numbered(spark, [])).collect() == []
