"""Read the input tables with their declared schemas."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from shelfshift.model import SCHEMAS
from shelfshift.sources.layouts import PARTITION_COLUMNS, LOOKUP_LAYOUTS


class MissingColumnError(ValueError):
    """Raised when a table's files are missing a declared column."""


class Database:
    """Lazily opened tables, accessed by name as ``db.shifts`` or ``db["shifts"]``."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def _with_folders(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __getitem__(self, name: str) -> DataFrame:
        table = self._with_folders(name)
        return (
            table.drop(*PARTITION_COLUMNS)
            if set(PARTITION_COLUMNS) & set(table.columns)
            else table
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def look_up(self, name: str, key: int | None) -> DataFrame:
        """Look up stock by product, assignments by employee, or shifts by month.

        A ``key`` of ``None`` matches null keys. If the table was published with its lookup layout,
        only the key's partition is read.
        """
        layout = LOOKUP_LAYOUTS[name]
        value = lit(key).cast("bigint")
        df = layout.folder_of(self._with_folders(name), value).drop(*PARTITION_COLUMNS)
        return df.filter(isnull(layout.key()) if key is None else layout.key() == value)

    def replacing(self, **tables: DataFrame) -> Database:
        """Return a database with the given tables overridden, e.g. by an upstream job's output."""
        return Database(
            lambda name: tables[name] if name in tables else self._with_folders(name)
        )


Source = str | os.PathLike | Mapping[str, DataFrame] | Database


def table_path(folder: str | os.PathLike, name: str) -> str:
    """Return the path of a table in ``folder``: a single Parquet file or a folder of them."""
    return f"{os.fspath(folder).rstrip('/')}/{name}.parquet"


def escaped_table_path(folder: str | os.PathLike, name: str) -> str:
    """Return the table path with glob characters escaped, so Spark reads it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", table_path(folder, name))


def read_table(
    spark: SparkSession, folder: str | os.PathLike, name: str, strict: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Spark fills columns missing from the files with nulls. With ``strict``, a missing column raises
    :class:`MissingColumnError` instead, at the cost of reading a file footer first.
    """
    path = escaped_table_path(folder, name)
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    if strict:
        file_columns = spark.read.parquet(path).columns
        missing = [column for column in table.columns if column not in file_columns]
        if missing:
            raise MissingColumnError(f"{path} has no column {', '.join(missing)}")
    return table


def open_database(
    spark: SparkSession, source: Source, strict: bool = False
) -> Database:
    """Open a database from a folder or a mapping of table names to DataFrames."""
    if isinstance(source, Database):
        return source
    if isinstance(source, Mapping):
        return Database(source.__getitem__)
    return Database(lambda name: read_table(spark, source, name, strict))
