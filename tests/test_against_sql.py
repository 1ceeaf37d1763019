"""Compare each job that has a companion .sql file with DuckDB's result for that query."""

from __future__ import annotations

from pathlib import Path

import pytest

import shelfshift
from shelfshift.cli import JOBS
from tests.support import assert_same_rows

SQL_FILES = sorted(Path(shelfshift.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("path", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, data, path):
    actual = JOBS[path.stem](spark, data.folder).toArrow()
    expected = data.sql(path.read_text(encoding="utf-8"))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
