"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017): each probes
the other bins in its own pseudo-random order and copies the first non-empty one. Only the lowest
bits of each bin are stored, as in b-bit MinHash (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    greatest,
    lit,
    rlike,
    sequence,
    shiftright,
    substring,
    when,
)

from shelfshift.llm.arrays import mix_hash64
from shelfshift.llm.text import SHINGLE_WORDS, map_texts, shingle_sets

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OnePermutationMinHash:
    """MinHash over word shingles, producing ``bins`` values of ``bits`` bits each."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or not 0 < self.bins <= 4096 or self.bins % 32:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins a multiple of 32 up to 4096"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a hex-encoded fingerprint of each full text, independent of other rows.

        ASCII case and the type of whitespace are ignored. Text shorter than a shingle counts as
        one shingle. Text that is null or has no words gets an all-zero fingerprint.
        """
        probe_ranks = self._probing_turns()
        return map_texts(
            text, lambda texts: self._encode(self._minima(texts, probe_ranks)), "string"
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints.

        Unrelated bins collide with probability ``1 / 2 ** bits``; the estimate is corrected for
        this bias and clamped to [0, 1]. Texts with no words score 1 against each other and 0
        against any other text. Returns null if either fingerprint is null.
        """
        low_bit_mask = sum(1 << offset for offset in range(0, 32, self.bits))

        def add_mismatches(acc: Column, start: Column) -> Column:
            a, b = (
                conv(substring(fp, start, 8), 16, 10).cast("long")
                for fp in (left, right)
            )
            flags = diff_bits = a.bitwiseXOR(b)
            for shift in range(1, self.bits):
                flags = flags.bitwiseOR(shiftright(diff_bits, shift))
            return acc + bit_count(flags.bitwiseAND(low_bit_mask))

        chunk_starts = sequence(lit(1), lit(self.bins * self.bits // 4), lit(8))
        mismatch_rate = aggregate(chunk_starts, lit(0), add_mismatches) / self.bins
        left_blank, right_blank = (rlike(fp, lit("^0*$")) for fp in (left, right))
        similarity = greatest(lit(0.0), 1 - mismatch_rate / (1 - 0.5**self.bits))
        return when(left_blank == right_blank, similarity).when(
            left_blank != right_blank, 0.0
        )

    def _probing_turns(self) -> np.ndarray:
        """Build the probe-order matrix used for densification.

        Entry (j, i) is ``rank * bins + j``, where ``rank`` is the position of bin j in the probe
        sequence of bin i. Each bin probes itself first.
        """
        hashes = mix_hash64(np.arange(self.bins**2)).reshape(self.bins, self.bins)
        np.fill_diagonal(hashes, 0)
        ranks = (
            hashes.argsort(axis=0).argsort(axis=0) * self.bins
            + np.arange(self.bins)[:, None]
        )
        return ranks.astype(np.min_scalar_type(self.bins**2 - 1))

    def _minima(self, texts: list[str], probe_ranks: np.ndarray) -> np.ndarray:
        hashes, offsets = shingle_sets(texts, self.shingle_words)
        bin_ids = ((hashes >> np.uint64(32)).astype(np.int64) * self.bins) >> 32
        row_offsets = np.repeat(np.arange(len(texts)) * self.bins, np.diff(offsets))
        minima = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        np.minimum.at(minima.reshape(-1), row_offsets + bin_ids, hashes)

        is_filled = minima != _EMPTY_BIN
        is_blank = ~is_filled.any(axis=1)
        for row in np.flatnonzero(~is_blank & ~is_filled.all(axis=1)):
            minima[row] = minima[
                row, probe_ranks[is_filled[row]].min(axis=0) % self.bins
            ]
        minima[is_blank] = 0
        return minima

    def _encode(self, minima: np.ndarray) -> pa.Array:
        # Rehash with a per-bin salt before taking the low bits, so that bins densified from the
        # same hash do not have correlated collisions.
        rehashed = np.where(
            minima == 0, 0, mix_hash64(minima ^ mix_hash64(np.arange(self.bins)))
        )
        low_bits = rehashed.astype(np.uint8) & ((1 << self.bits) - 1)
        bins_per_byte = 8 // self.bits
        packed = sum(
            low_bits[:, i::bins_per_byte] << i * self.bits for i in range(bins_per_byte)
        )
        return pa.array([row.tobytes().hex() for row in packed], pa.string())
