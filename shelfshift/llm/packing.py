"""Bin-pack document pieces into as few fixed-length training sequences as possible.

At most two pieces longer than a third of the capacity fit in a sequence, so packing them is a
matching problem that a greedy pass solves exactly. The smaller pieces are then packed with
best-fit decreasing.

Pieces are hash-partitioned into shards that are packed independently. Shards have similar length
distributions, so sharding costs roughly one partially filled sequence per shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shelfshift.session import measured, scratch_table

SHARD_PIECES = 30_000


def match_large_pieces(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield a maximum matching of ``lengths`` (sorted descending) as lists of one or two indices.

    The longest remaining piece is paired with the longest piece that fits with it. It leaves the
    least free space of all remaining pieces, so its candidates also fit with every later piece.
    """
    pending = deque(range(len(lengths)))
    candidates = []
    while pending or candidates:
        longest = pending.popleft() if pending else candidates.pop()
        while pending and lengths[longest] + lengths[pending[-1]] <= capacity:
            candidates.append(pending.pop())
        yield [longest, candidates.pop()] if candidates else [longest]


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack ``lengths`` (sorted descending) and return the indices assigned to each sequence."""
    num_large = sum(3 * length > capacity for length in lengths)
    sequences = list(match_large_pieces(lengths[:num_large], capacity))
    gaps, sequences_by_gap = [], defaultdict(list)

    def register_gap(sequence: list[int], gap: int) -> None:
        if not sequences_by_gap[gap]:
            insort(gaps, gap)
        sequences_by_gap[gap].append(sequence)

    for sequence in sequences:
        register_gap(sequence, capacity - sum(lengths[idx] for idx in sequence))
    for idx in range(num_large, len(lengths)):
        best_fit = bisect_left(gaps, lengths[idx])
        if best_fit == len(gaps):
            sequences.append([])
            register_gap(sequences[-1], capacity)
        gap = gaps[best_fit]
        sequence = sequences_by_gap[gap].pop()
        if not sequences_by_gap[gap]:
            del gaps[best_fit]
        sequence.append(idx)
        register_gap(sequence, gap - lengths[idx])
    return sequences


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_shard: int = SHARD_PIECES,
    keep: Callable[..., DataFrame] = scratch_table,
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    No sequence exceeds ``capacity``, and its pieces are contiguous from offset 0. Duplicate rows
    are packed separately, a null length counts as 0, and a length outside 0 to ``capacity`` raises
    ``ValueError``. Ties in length are broken by input order. Existing ``sequence_id`` and
    ``offset`` columns are replaced; other columns are preserved but not sent to the packing tasks.
    Empty input gives empty output. ``keep`` materializes the pieces, which the result reads back.
    """
    length = coalesce("length", lit(0)).cast("long").alias("length")
    indexed_df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), length, monotonically_increasing_id().alias("number")
    )
    invalid_count = count_if(~col("length").between(0, capacity))
    indexed_df, (row_count, invalid_count) = measured(
        lambda df: keep(df, compression="zstd"),
        indexed_df,
        array(count("*"), invalid_count),
    )
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have a length outside 0 to {capacity}"
        )
    num_shards = 1 + row_count // pieces_per_shard

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        lengths = shard["length"].to_pylist()
        sequence_ids = [0] * len(lengths)
        offsets = [0] * len(lengths)
        for local_id, indices in enumerate(pack_lengths(lengths, capacity)):
            sequence_id = local_id * num_shards + key[0].as_py()
            offset = 0
            for idx in indices:
                sequence_ids[idx], offsets[idx] = sequence_id, offset
                offset += lengths[idx]
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments_df = (
        indexed_df.select(
            "number", "length", pmod(xxhash64("number"), num_shards).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "number long, sequence_id long, offset long")
    )
    packed_df = indexed_df.select("number", "row").join(
        assignments_df.hint("shuffle_hash"), "number"
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
