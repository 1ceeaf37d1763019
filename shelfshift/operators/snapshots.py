"""Diff two snapshots of a keyed table without shuffling unchanged data.

Both snapshots are first aggregated to one digest per key range. The digests are sums, so they allow
map-side aggregation and are independent of row order and file layout. Only ranges whose digests
differ are rescanned and compared row by row.

With a composite key a range can be very large, such as all the stock of a hub warehouse. These
ranges get a second level of digests, so that a single edit does not force a comparison of all
their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode_outer,
    greatest,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    to_json,
    try_sum,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType, MapType, StructField, StructType

from shelfshift.operators.joins import fits_broadcast, is_true, union_all
from shelfshift.operators.pruning import BloomFilter, build_range_filter
from shelfshift.session import checkpoint, measured

RANGE_BITS = 6
# Bounds on hash buckets (cells) per range. Fewer would not justify the extra scan, and more would
# defeat map-side aggregation.
_MIN_CELLS = 16
_MAX_CELLS = 1 << 14


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    protected_columns: Sequence[str] = (),
    range_bits: int = RANGE_BITS,
) -> DataFrame:
    """Return one row per key and ``column_name`` that differs, with both values as strings.

    ``kind`` is ``changed`` for a modified value, or ``added`` or ``removed`` for every column of a
    row found in only one snapshot. ``is_protected`` flags changed values in ``protected_columns``.
    Comparisons are exact and null-safe, including on keys. A column missing from a snapshot is
    treated as null, and a table with only key columns yields rows with a null ``column_name``.

    Exact duplicates count as one row. A key with conflicting rows that differ between the
    snapshots yields a single row of kind ``ambiguous``.
    """
    missing_columns = [
        name for name in keys if name not in before.columns or name not in after.columns
    ]
    missing_columns += [
        name
        for name in protected_columns
        if name not in {*before.columns, *after.columns}
    ]
    if missing_columns or not keys:
        raise ValueError(
            f"The snapshots need a key and have no column {', '.join(missing_columns)}"
        )

    combined = union_all(
        [before.withColumn("_sign", lit(-1)), after.withColumn("_sign", lit(1))]
    )
    combined = combined.select(*map(_to_comparable, combined.schema))
    value_columns = [name for name in combined.columns if name not in (*keys, "_sign")]
    # Spark's hashes skip nulls, so null flags are needed to detect a value moving to the next column.
    hash_inputs = (
        expr for name in (*keys, *value_columns) for expr in (isnull(name), col(name))
    )
    candidates = filter_differing_ranges(
        combined.withColumn("_hash", xxhash64(*hash_inputs)), keys, range_bits
    )

    old, new = (
        when(col("_sign") == sign, struct("_hash", *value_columns)) for sign in (-1, 1)
    )
    conflict_flags = (
        F.min(side["_hash"]) < F.max(side["_hash"]) for side in (old, new)
    )
    row_pairs = candidates.groupBy(*keys).agg(
        F.max(old).alias("_old"),
        F.max(new).alias("_new"),
        is_true(greatest(*conflict_flags)).alias("_several"),
        _digests_differ().alias("_differs"),
    )
    return _diff_by_column(
        row_pairs.filter("_differs"), keys, value_columns, protected_columns
    )


def filter_differing_ranges(
    df: DataFrame, keys: Sequence[str], range_bits: int
) -> DataFrame:
    """Filter rows with ``_sign`` and ``_hash`` to the ranges and buckets whose digests differ.

    A range covers ``2 ** range_bits`` consecutive integers in the first key column, or a single
    value for other types. If the differing ranges contain many more keys than that, they are
    hashed on the full key into buckets of about that size.
    """
    range_column = keys[0]
    is_integral = isinstance(df.schema[range_column].dataType, IntegralType)
    numeric_key = col(range_column).cast("bigint")
    range_id = (
        shiftright(numeric_key, range_bits) if is_integral else xxhash64(range_column)
    )
    ranges, mean_rows = measured(
        checkpoint, _find_differing_partitions(df, range_id), avg("rows")
    )
    if is_integral:
        range_start = shiftleft("part", range_bits)
        df = df.filter(
            build_range_filter(
                ranges, range_column, range_start, range_start + (2**range_bits - 1)
            )
        )
    df = _prune_to_partitions(df, ranges, range_id)

    bucket_count = min(int(mean_rows or 0) // (2 * 2**range_bits), _MAX_CELLS)
    if bucket_count < _MIN_CELLS:
        return df
    bucket_id = xxhash64(range_id, pmod(xxhash64(*keys), bucket_count))
    return _prune_to_partitions(
        df, _find_differing_partitions(df, bucket_id), bucket_id
    )


def _find_differing_partitions(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Return each ``part`` whose digests differ, with its total ``rows`` across both snapshots."""
    aggregates = _digests_differ().alias("differs"), count("*").alias("rows")
    return (
        df.groupBy(partition_expr.alias("part"))
        .agg(*aggregates)
        .filter("differs")
        .drop("differs")
    )


def _prune_to_partitions(
    df: DataFrame, partitions: DataFrame, partition_expr: Column
) -> DataFrame:
    """Prune ``df`` to ``partitions`` with a Bloom filter, which may keep false positives.

    If the filter is too large to broadcast, all rows are returned, since pruning would require the
    shuffle it is meant to avoid.
    """
    bloom_filter = BloomFilter.of(partitions.select("part"))
    return (
        bloom_filter.filter(df, [partition_expr])
        if fits_broadcast(bloom_filter.size_in_bytes)
        else df
    )


def _to_comparable(field: StructField) -> Column:
    is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
    return to_json(field.name).alias(field.name) if is_nested else col(field.name)


def _digests_differ() -> Column:
    """Return an aggregate that is true if the snapshots' hash sums differ or overflow."""
    hash_halves = shiftright("_hash", 32), col("_hash").bitwiseAND(0xFFFFFFFF)
    high_matches, low_matches = (
        try_sum(col("_sign") * half).eqNullSafe(0) for half in hash_halves
    )
    return ~(high_matches & low_matches)


def _diff_by_column(
    row_pairs: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    protected_columns: Sequence[str],
) -> DataFrame:
    def compare_column(name: str | None) -> Column:
        old, new = (col(side)[name] if name else lit(None) for side in ("_old", "_new"))
        return struct(
            lit(name).cast("string").alias("name"),
            old.cast("string").alias("old"),
            new.cast("string").alias("new"),
            old.eqNullSafe(new).alias("same"),
        )

    kind = (
        when(col("_several"), "ambiguous")
        .when(isnull("_old"), "added")
        .when(isnull("_new"), "removed")
        .otherwise("changed")
    )
    comparisons = when(col("_several"), array(compare_column(None)))
    comparisons = comparisons.otherwise(
        array(*map(compare_column, value_columns or [None]))
    )
    is_protected = is_true(col("_cell.name").isin(*protected_columns))
    return (
        row_pairs.withColumn("_cell", explode_outer(comparisons))
        .filter((kind != "changed") | ~col("_cell.same"))
        .select(
            *keys,
            col("_cell.name").alias("column_name"),
            kind.alias("kind"),
            col("_cell.old").alias("old_value"),
            col("_cell.new").alias("new_value"),
            ((kind == "changed") & is_protected).alias("is_protected"),
        )
    )
