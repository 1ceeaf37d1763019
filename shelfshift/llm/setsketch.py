"""SetSketch (Ertl, 2021): mergeable like HyperLogLog and locality-sensitive like MinHash.

For each register, every element is hashed to an exponential variate. The register stores the
minimum, ``x``, as ``floor(1 - log_base(x))``, clipped to 16 bits. The sketch of a union is thus the
element-wise maximum, and the register collision probability is at least the Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfshift.llm.arrays import mix_hash64

REGISTER_DTYPE = np.dtype("<u2")

# Prune a pair when the log-likelihood at the threshold is this far below the maximum. For a pair
# exactly at the threshold, the false negative rate is about 3e-7.
_MAX_LOG_RATIO = 12.5
_BISECTION_STEPS = 20


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters. Defaults follow the paper: 16-bit registers, up to 10^18 elements."""

    registers: int = 256
    base: float = 1.001
    rate: float = 20.0

    def of_sets(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one sketch per set ``hashes[offsets[i]:offsets[i + 1]]``, all zeros if empty."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        elements = hashes.astype(np.uint32) | 1
        permuted = np.empty_like(elements)
        minima = np.empty((self.registers, len(starts)), np.uint32)
        for register, factor in enumerate(
            mix_hash64(np.arange(self.registers)).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(elements, factor, out=permuted),
                starts,
                out=minima[register],
            )
        exponential = -np.log1p(minima.T / -(2.0**32)) / self.rate
        levels = np.floor(1 - np.log(exponential) / np.log(self.base))
        sketches = np.zeros((len(non_empty), self.registers), REGISTER_DTYPE)
        sketches[non_empty] = np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max)
        return sketches

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of the two sets."""
        return np.maximum(left, right)

    def band_width(self, threshold: float, max_miss_rate: float) -> int:
        """Return the largest LSH band width that meets ``max_miss_rate`` at ``threshold``."""
        widths = range(1, self.registers + 1)
        valid = (
            w
            for w in widths
            if (1 - threshold**w) ** (self.registers // w) <= max_miss_rate
        )
        return max(valid, default=1)

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> SketchComparison:
        """Compare sketches pairwise, given the cardinalities of their non-empty sets."""
        above = (left > right).sum(axis=-1)
        below = (left < right).sum(axis=-1)
        equal = self.registers - above - below
        return SketchComparison(
            self.base, above, below, equal, left_size / (left_size + right_size)
        )


@dataclass(frozen=True, eq=False)
class SketchComparison:
    """Per-pair counts of registers where the left sketch is above, below or equal to the right.

    ``share`` is the left set's cardinality divided by the sum of both cardinalities.
    """

    base: float
    above: np.ndarray
    below: np.ndarray
    equal: np.ndarray
    share: np.ndarray

    @property
    def ceiling(self) -> np.ndarray:
        """Upper bound on the Jaccard similarity, given the set cardinalities."""
        return np.minimum(self.share, 1 - self.share) / np.maximum(
            self.share, 1 - self.share
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def probability_above(share: np.ndarray) -> np.ndarray:
            exclusive_share = share - (1 - share) * similarity
            return -np.log1p(-exclusive_share * (self.base - 1) / self.base) / np.log(
                self.base
            )

        p_above = probability_above(self.share)
        p_below = probability_above(1 - self.share)
        terms = (
            (self.above, p_above),
            (self.below, p_below),
            (self.equal, 1 - p_above - p_below),
        )
        return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in terms)

    def similarity(self) -> np.ndarray:
        """Estimate Jaccard similarity by maximising the concave log-likelihood with bisection."""
        low = np.zeros_like(self.share)
        high = self.ceiling
        for _ in range(_BISECTION_STEPS):
            mid, delta = (low + high) / 2, (high - low) / 1000
            is_increasing = self.log_likelihood(mid + delta) > self.log_likelihood(
                mid - delta
            )
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False where the size bound or likelihood rules out similarity >= ``threshold``."""
        mle = self.similarity()
        log_ratio = self.log_likelihood(mle) - self.log_likelihood(
            np.maximum(mle, threshold)
        )
        return (self.ceiling >= threshold - 1e-9) & (log_ratio <= _MAX_LOG_RATIO)
