"""Skew handling: detect keys too large for one task, so only they incur the cost of salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from shelfshift.operators.joins import broadcast_if_small, size_in_bytes
from shelfshift.session import checkpoint, measured, get_task_count

TILE_ROWS = 1000
_SAMPLES_PER_TILE = 32


def mark_hot_keys(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the columns of ``hot_keys``. The join is null-safe, as a null key can be hot."""
    hot_keys = hot_keys.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    join_condition = expr(" AND ".join(f"`{key}` <=> `_hot_{key}`" for key in keys))
    return df.join(hot_keys, join_condition, "left").drop(
        *(f"_hot_{key}" for key in keys)
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many join, salting skewed keys to distribute the work evenly.

    Each side of a skewed key is hashed into salt buckets of about ``TILE_ROWS`` rows, and each pair
    of buckets is joined separately. The partition count is then set explicitly, because adaptive
    query execution sizes partitions by their input rather than their output.
    """
    skewed_keys = _find_skewed_keys(left, right, keys)
    skewed_keys, size_bytes = measured(
        checkpoint, skewed_keys, size_in_bytes(skewed_keys)
    )
    if not size_bytes:
        return left.join(right, list(keys))
    skewed_keys = broadcast_if_small(skewed_keys, size_bytes)
    salted_keys = [*keys, "_left_lane", "_right_lane"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), zeroifnull(f"_last_{side}") + 1)
        other_salts = explode(expr(f"sequence(0, coalesce(_last_{other_side}, 0))"))
        salted = mark_hot_keys(df, skewed_keys, keys).select(
            *df.columns,
            salt.alias(f"_{side}_lane"),
            other_salts.alias(f"_{other_side}_lane"),
        )
        return salted.repartition(get_task_count(df.sparkSession), *salted_keys)

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), salted_keys
    )
    return joined.drop("_left_lane", "_right_lane")


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that need salting, with the maximum salt value for each side.

    Row counts are estimated from a hash-based sample. They affect only the partitioning, not the
    join result.
    """
    sample_stride = max(1, TILE_ROWS // _SAMPLES_PER_TILE)
    samples_per_bucket = TILE_ROWS // sample_stride

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        sampled = df.filter(xxhash64(lit("size"), *df.columns) % sample_stride == 0)
        return sampled.select(*keys, lit(is_left).alias("_is_left"))

    return (
        sample_keys(left, True)
        .union(sample_keys(right, False))
        .groupBy(*keys)
        .agg(
            count("*").alias("_rows"),
            expr(f"count_if(_is_left) DIV {samples_per_bucket} AS _last_left"),
            expr(f"count_if(NOT _is_left) DIV {samples_per_bucket} AS _last_right"),
        )
        .filter(col("_rows") > samples_per_bucket)
    )
