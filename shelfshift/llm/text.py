"""Batch tokenisation, shingling and hashing, and an Arrow UDF wrapper for batched texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from shelfshift.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    mix_hash64,
    run_start_mask,
    explode_indices,
)
from shelfshift.llm.memory import release_spare_memory

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
BATCH_BYTES = 1 << 19
BATCH_ROWS = 2048

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_batch_slices(
    row_sizes: pa.Array, max_bytes: int, max_rows: int
) -> Iterator[slice]:
    """Yield slices within the byte and row limits. A row over ``max_bytes`` gets its own slice."""
    offsets = lengths_to_offsets(row_sizes.to_numpy())
    start = 0
    while start < len(row_sizes):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def map_texts(
    text: Column | str,
    batch_fn: Callable[[list[str]], pa.Array],
    result_type: str,
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> Column:
    """Apply ``batch_fn`` to batches of whole texts and return a column with one value per text.

    Nulls are passed as empty strings. Peak memory scales with ``max_bytes`` or the longest text,
    regardless of the session's Arrow batch size.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = iter_batch_slices(pc.binary_length(texts), max_bytes, max_rows)
        values = pa.concat_arrays(
            [batch_fn(texts[batch].to_pylist()) for batch in batches]
        )
        release_spare_memory()
        return values

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when the result is filtered.
    return arrow_udf(apply_in_batches, result_type).asNondeterministic()(
        null_to_empty(text)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as columns, replacing any with the same name."""
    nested = df.select(F.struct("*").alias("old"), struct.alias("new"))
    new_names = nested.schema["new"].dataType.names
    retained_cols = [
        col("old")[name].alias(name)
        for name in df.columns
        if name.lower() not in new_names
    ]
    return nested.select(*retained_cols, "new.*")


def struct_array(**fields: Sequence | np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class WordBatch:
    """A batch of whitespace-tokenised texts, with words stored as UTF-8 byte ranges.

    ``data`` holds the texts, each followed by a line feed. Text ``i`` starts at byte
    ``text_starts[i]`` and covers word indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[str], lower_ascii: bool = False):
        encoded = [text.encode() for text in texts]
        joined = b"\n".join([*encoded, b" " * 8])
        self.data = np.frombuffer(joined.lower() if lower_ascii else joined, np.uint8)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self._windows = RollingHash(self.hash_bytes(self.starts, self.ends))

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each given non-empty range of ``data``, read in 8-byte blocks."""
        block_counts = (ends - starts + 7) >> 3
        range_idx, block_idx = explode_indices(block_counts)
        offsets = starts[range_idx] + 8 * block_idx
        remaining = ends[range_idx] - offsets
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        values = uint64_view[offsets] & _BYTE_MASKS[np.minimum(remaining, 8)]
        hashes = mix_hash64(mix_hash64(values) + remaining.astype(np.uint64))
        return np.add.reduceat(hashes, lengths_to_offsets(block_counts)[:-1])

    def hash_windows(
        self, start_idx: np.ndarray, width: np.ndarray | int
    ) -> np.ndarray:
        """Return the rolling hash of ``width`` words from each ``start_idx``, in O(1) each."""
        return self._windows.of(start_idx, width)


def shingle_sets(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    A shingle is ``width`` consecutive words with A-Z lowercased. A shorter text produces a single
    shingle, and a text without words produces none.
    """
    words = WordBatch(texts, lower_ascii=True)
    widths = np.clip(words.counts, 1, width)
    shingle_counts = words.counts - widths + 1
    text_idx, shingle_idx = explode_indices(shingle_counts)
    hashes = words.hash_windows(words.bounds[text_idx] + shingle_idx, widths[text_idx])
    for start, stop in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        hashes[start:stop].sort()
    is_distinct = run_start_mask(hashes) | (shingle_idx == 0)
    return hashes[is_distinct], np.searchsorted(
        text_idx[is_distinct], np.arange(len(texts) + 1)
    )
