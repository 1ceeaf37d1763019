"""NumPy helpers for hashing and for flattened ragged arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_ROLLING_BASE = 0xD1342543DE82EF95


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with a bijective mixer using the SplitMix64 constants."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """Polynomial rolling hash over 64-bit values that hashes any window in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(values), base, np.uint64))
            for base in (_ROLLING_BASE, pow(_ROLLING_BASE, -1, 1 << 64))
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    def of(self, start: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        return mix_hash64(
            (self._sums[start + width] - self._sums[start])
            * self._inverse_powers[start]
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position in that list."""
    parent_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - lengths_to_offsets(lengths)[parent_idx],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``np.unique``, but always by sorting, which is much faster for integers."""
    values = np.sort(values)
    return np.compress(run_start_mask(values), values)


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge per non-root node, preserving its connected components."""
    nodes = sorted_distinct(np.concatenate([src, dst]))
    src = np.searchsorted(nodes, src)
    dst = np.searchsorted(nodes, dst)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    has_parent = nodes[root] != nodes
    return nodes[root][has_parent], nodes[has_parent]
