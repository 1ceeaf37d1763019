"""Pairwise intersection sizes between two collections of sets, computed within one task."""

from __future__ import annotations

import numpy as np

from shelfshift.llm.arrays import lengths_to_offsets, explode_indices

# Approximate speedup of a matmul multiply-add over counting a single match individually.
_MATMUL_SPEEDUP = 200
_BLOCK_CELLS = 1 << 21


class SetIndex:
    """An inverted index of ``num_sets`` sets, built from distinct (set ID, element) pairs."""

    def __init__(self, set_ids: np.ndarray, elements: np.ndarray, num_sets: int):
        self.count = num_sets
        self.elements, sizes = np.unique(elements, return_counts=True)
        self._bounds = lengths_to_offsets(sizes)
        self._holders = set_ids[np.argsort(elements)].astype(np.int32)

    def holders(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return postings for the elements at ``positions`` as (query index, set ID) arrays."""
        query_idx, offsets = explode_indices(
            self._bounds[positions + 1] - self._bounds[positions]
        )
        return query_idx, self._holders[self._bounds[positions][query_idx] + offsets]

    def overlaps(
        self, set_ids: np.ndarray, elements: np.ndarray, num_sets: int
    ) -> np.ndarray:
        """Return the exact intersection sizes of query sets (rows) and indexed sets (columns).

        Elements that are frequent on both sides are counted by matrix multiplication. Matches on
        the remaining elements are counted individually.
        """
        counts = np.zeros((num_sets, self.count), np.int64)
        if not len(self.elements):
            return counts
        order = np.argsort(elements)
        positions = np.searchsorted(self.elements, elements[order]).clip(
            max=len(self.elements) - 1
        )
        in_index = self.elements[positions] == elements[order]
        set_ids = set_ids[order][in_index].astype(np.int64)
        positions = positions[in_index]
        _, query_freqs = np.unique(positions, return_counts=True)
        index_freqs = self._bounds[positions + 1] - self._bounds[positions]
        frequent = (
            np.repeat(query_freqs, query_freqs) * index_freqs * _MATMUL_SPEEDUP
            > counts.size
        )
        self._add_products(counts, set_ids[frequent], positions[frequent])

        rare_idx = np.flatnonzero(~frequent)
        block_ids = np.cumsum(index_freqs[rare_idx]) // _BLOCK_CELLS
        for block in np.split(rare_idx, np.flatnonzero(np.diff(block_ids)) + 1):
            query_idx, postings = self.holders(positions[block])
            np.add.at(
                counts.reshape(-1), set_ids[block][query_idx] * self.count + postings, 1
            )
        return counts

    def _add_products(
        self, counts: np.ndarray, set_ids: np.ndarray, positions: np.ndarray
    ) -> None:
        unique_positions, inverse = np.unique(positions, return_inverse=True)
        block_size = max(1, _BLOCK_CELLS // max(counts.shape))
        for start in range(0, len(unique_positions), block_size):
            block = unique_positions[start : start + block_size]
            query_matrix, index_matrix = (
                np.zeros((len(block), n), np.float32) for n in counts.shape
            )
            block_slice = slice(*np.searchsorted(inverse, [start, start + block_size]))
            query_matrix[inverse[block_slice] - start, set_ids[block_slice]] = 1
            index_matrix[self.holders(block)] = 1
            counts += (query_matrix.T @ index_matrix).astype(np.int32)
