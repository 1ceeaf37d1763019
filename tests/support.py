"""Helpers for building small data sets and comparing results."""

from __future__ import annotations

from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cached_property
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfshift.model import SCHEMAS

MINUTE = timedelta(minutes=1)
_id_counter = count(1)


def arrow_schema(table_name: str) -> pa.Schema:
    ddl = SCHEMAS[table_name].replace("timestamp_ntz", "timestamp")
    ddl = ddl.replace(
        "array<struct<name: string, value: string>>",
        "struct(name string, value string)[]",
    )
    return (
        duckdb.sql(f"SELECT unnest(NULL::STRUCT({ddl})) LIMIT 0")
        .to_arrow_table()
        .schema
    )


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write dicts to a Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table_name)), path)


class DataSet:
    """A directory of Parquet tables that can be read as records or queried with DuckDB."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder: Path, **tables) -> DataSet:
        for name in SCHEMAS:
            write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
        return cls(folder)

    def __getitem__(self, name: str) -> list[SimpleNamespace]:
        return to_records(pq.read_table(f"{self.folder}/{name}.parquet"))

    def changes(self, feed: str, **filters) -> list[SimpleNamespace]:
        """Return the feed rows matching ``filters``, deduplicated and sorted by ``change_id``."""
        rows = {
            row.change_id: row
            for row in self[feed]
            if filters.items() <= vars(row).items()
        }
        return [rows[change_id] for change_id in sorted(rows)]

    @cached_property
    def _connection(self):
        connection = duckdb.connect()
        for name in SCHEMAS:
            connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(name)
        return connection

    def sql(self, query: str) -> pa.Table:
        return self._connection.sql(query).to_arrow_table()


def _to_arrow(table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def to_records(table) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in _to_arrow(table).to_pylist()]


def to_multiset(table) -> Counter:
    """Convert a DataFrame, Arrow table or collection of tuples to a multiset of rows."""
    if isinstance(table, pa.Table) or hasattr(table, "toArrow"):
        table = zip(*(column.to_pylist() for column in _to_arrow(table).columns))

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize_value, row)) for row in table)


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:5]}\nmissing: {missing[:5]}"


def group_rows(rows, *attributes: str) -> list[tuple]:
    """Return ``(key, rows)`` groups sorted by key. Multiple attributes produce a tuple key."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(getattr(row, name) for name in attributes)
        groups[key if len(key) > 1 else key[0]].append(row)
    return sorted(groups.items())


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(
    spark, build_df, node_types: tuple[str, ...], metric: str = "numOutputRows"
):
    """Return the result rows and ``metric`` for each plan node matching one of ``node_types``."""

    def iter_metrics(node):
        if any(node_type in node.nodeName() for node_type in node_types):
            yield node.metrics().apply(metric).value()
        for index in range(node.children().size()):
            yield from iter_metrics(node.children().apply(index))

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = build_df()
        return df.collect(), list(iter_metrics(df._jdf.queryExecution().executedPlan()))


def get_file_io_bytes(spark) -> tuple[int, int]:
    """Return the session's cumulative file I/O as ``(bytes_read, bytes_written)``."""
    counters = list(spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())
    return sum(c.getBytesRead() for c in counters), sum(
        c.getBytesWritten() for c in counters
    )


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts its rows on every read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def assert_scalable(df) -> None:
    """Assert that the plan uses only equi-joins and no row-at-a-time Python UDFs."""
    plan = get_executed_plan(df)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]


def check_stored_plans(spark, monkeypatch) -> None:
    """Apply :func:`assert_scalable` to every subsequent checkpoint and Parquet write."""
    df_cls = type(spark.range(0))
    writer_cls = type(spark.range(0).write)
    original_checkpoint = df_cls.checkpoint
    original_parquet = writer_cls.parquet

    def checked_checkpoint(df):
        assert_scalable(df)
        return original_checkpoint(df)

    def checked_parquet(writer, path):
        assert_scalable(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(df_cls, "checkpoint", checked_checkpoint)
    monkeypatch.setattr(writer_cls, "parquet", checked_parquet)


def march_time(text: str) -> datetime:
    """Parse ``dd hh:mm`` as a time in March 2024. New York's DST gap is 02:00-03:00 on the 10th."""
    return datetime.fromisoformat(f"2024-03-{text}")


def make_shift(shift_id: int, begin: str, end: str, storage_id: int = 1) -> dict:
    return dict(
        shift_id=shift_id,
        begin_ts=march_time(begin),
        end_ts=march_time(end),
        storage_id=storage_id,
    )


def make_assignment(employee_id: int, shift_id: int) -> dict:
    return dict(employee_id=employee_id, shift_id=shift_id)


def make_change(table_name: str, action: str, **values) -> dict:
    """Build a row for any change feed, by default with a new statement ID and a later timestamp."""
    change_id = next(_id_counter)
    ts = datetime(2024, 1, 1) + change_id * MINUTE
    defaults = dict(
        change_id=change_id, statement_id=change_id, changed_at=ts, received_at=ts
    )
    return {
        **defaults,
        "batch_no": 1,
        "table_name": table_name,
        "action": action,
        **values,
    }


def literals(**raw_values) -> list[dict]:
    return [dict(name=name, value=value) for name, value in raw_values.items()]
