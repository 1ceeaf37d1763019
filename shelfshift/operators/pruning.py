"""Pre-shuffle filters that prune a large table to the rows that may match a set of keys.

Both techniques allow false positives but never false negatives. A Bloom filter tests each row
during the scan. Key range predicates are pushed down to the Parquet reader, which skips
non-matching pages if the table is sorted by that key. :class:`KeySet` combines the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from shelfshift.functions.clock import as_column
from shelfshift.operators.joins import (
    broadcast_if_small,
    all_not_null,
    is_true,
    lookup_join,
)
from shelfshift.session import checkpoint, measured

MOST_RANGES = 64
_MOST_COLLECTED = 4096
# Five keys per 64-bit word, at four bits per key, give a false positive rate of about 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4
_WORD_BYTES = 16


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored as a table of 64-bit words. Each key maps to a single word.

    The filter is sized by key count, so the false positive rate is the same at any scale. Lookups
    use a broadcast join while the filter is small, and a shuffle join otherwise.
    """

    words: DataFrame
    word_count: int
    key_types: Sequence[str]

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build a filter keyed on all columns. Duplicates are allowed; null is a regular value."""
        hashes = keys.select(xxhash64(*keys.columns).alias("_key_hash"))
        hashes, distinct_count = measured(
            checkpoint, hashes, approx_count_distinct("_key_hash")
        )
        word_count = 1 + distinct_count // _KEYS_PER_WORD
        words = hashes.groupBy(_word(word_count)).agg(
            bit_or(_bit_mask()).alias("_bits")
        )
        return cls(words, word_count, [dtype for _, dtype in keys.dtypes])

    @property
    def size_in_bytes(self) -> int:
        return self.word_count * _WORD_BYTES

    def mark(self, df: DataFrame, key: Sequence[Column | str], name: str) -> DataFrame:
        """Add the boolean column ``name``, true if the filter might contain the row's ``key``."""
        key_columns = (
            as_column(column).cast(dtype)
            for column, dtype in zip(key, self.key_types, strict=True)
        )
        probes = df.withColumn("_key_hash", xxhash64(*key_columns))
        probes = probes.select("*", _word(self.word_count))
        joined = lookup_join(
            probes, broadcast_if_small(self.words, self.size_in_bytes), "_word"
        )
        might_contain = is_true(col("_bits").bitwiseAND(_bit_mask()) == _bit_mask())
        return joined.select(*df.columns, might_contain.alias(name))

    def filter(self, df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
        return self.mark(df, key, "_passes").filter("_passes").drop("_passes")


def _word(word_count: int) -> Column:
    return (shiftrightunsigned("_key_hash", 6 * _BITS_PER_KEY) % word_count).alias(
        "_word"
    )


def _bit_mask() -> Column:
    bit_positions = (
        f"int(shiftright(_key_hash, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))


@dataclass(frozen=True, eq=False)
class KeySet:
    """A set of integer keys from ``column``, used to fetch matching rows from other tables.

    The scan skips pages outside the key ranges. The remaining rows are tested against an IN list
    if there are at most a few thousand keys, and against a Bloom filter otherwise.
    """

    column: str
    condition: Column
    bloom: BloomFilter | None = None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> KeySet:
        """Build a key set from ``column`` of ``df``, ignoring duplicates and nulls."""
        keys = df.select(column).dropna()
        collected_keys = sorted(
            key for (key,) in keys.distinct().take(_MOST_COLLECTED + 1)
        )
        if len(collected_keys) > _MOST_COLLECTED:
            keys = checkpoint(keys)
            return cls(
                column,
                build_range_filter(keys, column) & all_not_null(column),
                BloomFilter.of(keys),
            )
        if not collected_keys:
            return cls(column, lit(False))
        in_predicate = expr(
            f"`{column}` IN ({', '.join(f'{key}L' for key in collected_keys)})"
        )
        return cls(
            column,
            _ranges_predicate(column, [(key, key) for key in collected_keys])
            & in_predicate,
        )

    def filter(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows with a matching key, with a false positive rate up to about 1%."""
        df = df.filter(self.condition)
        return self.bloom.filter(df, [self.column]) if self.bloom else df


def build_range_filter(
    df: DataFrame, column: str, low: Column | None = None, high: Column | None = None
) -> Column:
    """Build a predicate on the integer ``column`` that a scan can check against page statistics.

    It matches null and every value of ``column`` in ``df``, or every value from ``low`` to ``high``
    if those are given. To bound what is collected to the driver, neighbouring values are bucketed
    until there are few enough ranges. These are then merged across all but the widest gaps.
    """
    low, high = (col(column) if bound is None else bound for bound in (low, high))
    bounds = df.select(
        low.cast("bigint").alias("low"), high.cast("bigint").alias("high")
    )
    for shift_bits in range(0, 64, 10):
        buckets = bounds.dropna().groupBy(shiftright("low", shift_bits))
        stretches = buckets.agg(F.min("low"), F.max("high")).take(_MOST_COLLECTED + 1)
        if len(stretches) <= _MOST_COLLECTED:
            break
    return _ranges_predicate(
        column, sorted((lower, upper) for _, lower, upper in stretches)
    )


def _ranges_predicate(column: str, stretches: list[tuple[int, int]]) -> Column:
    ranges = _coalesce_ranges(stretches)
    predicates = (
        f"`{column}` >= {lower}L AND `{column}` <= {upper}L" for lower, upper in ranges
    )
    return expr(" OR ".join([f"`{column}` IS NULL", *predicates]))


def _coalesce_ranges(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge the sorted ranges in ``stretches`` into at most ``MOST_RANGES`` covering ranges."""
    disjoint = []
    for lower, upper in stretches:
        if disjoint and lower <= disjoint[-1][1] + 1:
            disjoint[-1] = disjoint[-1][0], max(disjoint[-1][1], upper)
        else:
            disjoint.append((lower, upper))
    indices_by_gap = sorted(
        range(1, len(disjoint)), key=lambda i: disjoint[i - 1][1] - disjoint[i][0]
    )
    split_indices = sorted({0, *indices_by_gap[: MOST_RANGES - 1], len(disjoint)})
    return [
        (disjoint[start][0], disjoint[stop - 1][1])
        for start, stop in pairwise(split_indices)
    ]
