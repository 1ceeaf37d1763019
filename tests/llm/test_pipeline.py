"""Test the corpus pipeline stages in sequence on a synthetic corpus with injected edge cases."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from shelfshift.session import scratch_table, get_shared_folder
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    numbered,
    generate_text,
    split_words,
)
from tests.support import to_records


def test_each_stage_processes_previous_stage_output(spark):
    rng, languages = Random(0), list(SYLLABLES) * 30
    clean_rows = [
        (i, generate_text(rng, 60, lang), lang, f"s{i % 4}")
        for i, lang in enumerate(languages)
    ]
    boilerplate = generate_text(rng, 6)
    edge_cases = [
        (100, None, None, None),
        (101, "12 34", "aa", "s0"),
        (102, "漢字文", None, "s0"),
    ]
    edge_cases += [
        (doc_id, f"{boilerplate}\n{generate_text(rng, 50)}", "aa", None)
        for doc_id in (110, 111, 112)
    ]
    edge_cases += [
        (120, clean_rows[0][1] + " kalo", "aa", "s1"),
        (121, *clean_rows[1][1:]),
        clean_rows[2],
    ]
    edge_cases += [
        (130, generate_text(rng, 5000), "aa", "s2"),
        (None, generate_text(rng, 40), None, "s3"),
    ]
    edge_cases += [(doc_id, *clean_rows[3][1:]) for doc_id in (-1, -2)]
    conflicting_columns = {
        name: lit(7) for name in ("score", "n_dropped", "kept", "size", "row")
    }
    docs_df = create_documents_df(spark, clean_rows + edge_cases).withColumns(
        {"n_chars": length("text"), **conflicting_columns}
    )

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = scratch_table(stage(spark, docs_df, "unused"))
        stage_outputs.append(to_records(docs_df))
    language_filtered, line_deduplicated, doc_deduplicated, mixed, packed = (
        stage_outputs
    )

    retained_ids = [*range(90), 110, 111, 112, 130, None]
    assert Counter(row.doc_id for row in language_filtered) == Counter(
        [*retained_ids, 120, 121, 2, -1, -2]
    )
    assert Counter(row.doc_id for row in line_deduplicated) == Counter(
        [*retained_ids, 120, 121, 2]
    )
    assert all(row.n_chars == len(row.text) for row in line_deduplicated)
    assert [row.doc_id for row in line_deduplicated if boilerplate in row.text] == [112]
    assert Counter(row.doc_id for row in doc_deduplicated) == Counter(retained_ids)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (doc_deduplicated, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 5000 / 2 + 4 * 60
    assert {getattr(row, name) for row in mixed for name in conflicting_columns} == {7}
    first_chunk_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert (
        first_chunk_counts == Counter(row.doc_id for row in mixed)
        and max(first_chunk_counts.values()) == 2
    )
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 4096
        for row in packed
    )


def test_empty_corpus_returns_no_rows_and_cleans_up_text_and_line_tables(
    spark, tmp_path
):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(shared_dir.rglob("part-*.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    part_file_by_table = {
        path.parent: path
        for path in set(shared_dir.rglob("part-*.parquet")) - existing_files
    }
    remaining_schemas = [
        set(pq.read_schema(path).names) for path in part_file_by_table.values()
    ]
    assert sum("ids" in columns for columns in remaining_schemas) == 1
    assert remaining_schemas and not any(
        columns & {"text", "high", "slots"} for columns in remaining_schemas
    )


def test_raises_on_corpus_without_language_labels(spark):
    with pytest.raises(ValueError, match="lang"):
        corpus_pipeline.keep_known_languages(
            spark, numbered(spark, ["kalo mina"]), "unused"
        )
