"""Test that reports with a SQL equivalent match the results from DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from shelfshift.llm import queries, report_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "report, sql",
    [
        (queries.common_line_report, report_sql.COMMON_LINE_REPORT),
        (queries.near_duplicate_report, report_sql.NEAR_DUPLICATE_REPORT),
        (queries.jaccard_report, report_sql.JACCARD_REPORT),
        (queries.url_report, report_sql.URL_REPORT),
    ],
    ids=["lines", "near duplicates", "jaccard join", "urls"],
)
def test_report_matches_reference_sql(spark, sample, report, sql):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{sample.folder}/{table}.parquet").create_view(table)
    actual = report(spark, sample.folder).toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
