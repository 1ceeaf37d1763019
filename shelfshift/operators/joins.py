"""Many-to-one joins that stay balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

JoinKeys = str | Sequence[str] | Mapping[str, str]

BROADCAST_BYTES = 32 * 1024 * 1024


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate that conservatively estimates the size of ``df`` for broadcast checks."""
    return zeroifnull(F.sum(octet_length(to_json(struct(*df.columns)))))


def fits_broadcast(measured_bytes: int) -> bool:
    return measured_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the broadcast threshold."""
    return broadcast(df) if fits_broadcast(measured_bytes) else df


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _normalize_join_keys(keys: JoinKeys) -> dict[str, str]:
    if isinstance(keys, Mapping):
        return dict(keys)
    return {key: key for key in ([keys] if isinstance(keys, str) else keys)}


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: JoinKeys,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    ``keys`` gives shared column names, or maps columns of ``df`` to columns of ``lookup_df``. The
    lookup table's key columns are dropped from the result, and null keys never match.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions of ``df``, but only if the join does not share its shuffles with an
    upstream or downstream aggregation on the same key. Null-safe equality guarantees this, because
    Spark then partitions by an expression over the key instead of the bare column. Consecutive
    lookups on the same key would still share a shuffle, so checkpoint between them.
    """
    key_mapping = _normalize_join_keys(keys)
    lookup_df = lookup_df.filter(all_not_null(*key_mapping.values()))
    lookup_df = lookup_df.withColumnsRenamed(
        {right_key: f"_key_{left_key}" for left_key, right_key in key_mapping.items()}
    )
    if how in ("inner", "semi"):
        df = df.filter(all_not_null(*key_mapping))
    join_condition = expr(
        " AND ".join(f"`{left_key}` <=> `_key_{left_key}`" for left_key in key_mapping)
    )
    joined = df.join(
        lookup_df, join_condition if where is None else join_condition & where, how
    )
    return joined.drop(*(f"_key_{left_key}" for left_key in key_mapping))


def flag_key_exists(
    df: DataFrame, lookup_df: DataFrame, keys: JoinKeys, name: str
) -> DataFrame:
    """Add the flag ``name``, true if the row's key is in ``lookup_df``, which needs unique keys."""
    lookup_keys = lookup_df.select(
        *_normalize_join_keys(keys).values(), lit(True).alias(name)
    )
    return lookup_join(df, lookup_keys, keys).withColumn(name, col(name).isNotNull())


def find_duplicate_groups(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return rows with duplicate ``keys``, adding their group's ``first_id`` and ``group_size``."""
    groups = df.groupBy(*keys).agg(
        F.min(id_column).alias("first_id"), count("*").alias("group_size")
    )
    return lookup_join(df, groups.filter("group_size > 1"), keys, "inner")
