"""Cuckoo filter (Fan et al., 2014): a compact probabilistic set of 64-bit hashes with deletion."""

from __future__ import annotations

import numpy as np

_SLOT = np.dtype("<u2")
_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_INITIAL_LOAD_FACTOR = 0.8


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. An entry is lost, so the filter must be rebuilt."""


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of two buckets; 0 marks an empty slot.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Only keys that
    were added may be removed, so the caller must keep an exact record of them.
    """

    def __init__(self, data: bytes | bytearray):
        """Wrap ``data`` without copying. The filter is mutable only if ``data`` is a bytearray."""
        self.slots = np.frombuffer(data, _SLOT).reshape(-1, _SLOTS_PER_BUCKET)

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``keys``, with spare capacity."""
        num_buckets = (
            1 << int(len(keys) / _INITIAL_LOAD_FACTOR / _SLOTS_PER_BUCKET).bit_length()
        )
        while True:
            cuckoo_filter = cls(
                bytearray(num_buckets * _SLOTS_PER_BUCKET * _SLOT.itemsize)
            )
            try:
                cuckoo_filter.add(keys)
            except FilterFullError:
                num_buckets *= 2
            else:
                return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _other(self, bucket, fingerprint):
        return (bucket ^ fingerprint * 0x5BD1E995 >> 7) & (len(self.slots) - 1)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints = (keys >> 32) % 0xFFFF + 1
        primary = keys & (len(self.slots) - 1)
        return fingerprints, primary, self._other(primary, fingerprints)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        entries = self.slots[bucket].tolist()
        if old in entries:
            self.slots[bucket, entries.index(old)] = new
        return old in entries

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, primary, alternate = self._places(keys)
        entries = np.hstack([self.slots[primary], self.slots[alternate]])
        return (entries == fingerprints[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        for fingerprint, primary, bucket in np.transpose(self._places(keys)).tolist():
            if self._replace(primary, 0, fingerprint):
                continue
            for eviction in range(_MAX_EVICTIONS):
                if self._replace(bucket, 0, fingerprint):
                    break
                slot = bucket, (fingerprint + eviction) % _SLOTS_PER_BUCKET
                fingerprint, self.slots[slot] = int(self.slots[slot]), fingerprint
                bucket = self._other(bucket, fingerprint)
            else:
                raise FilterFullError

    def remove(self, keys: np.ndarray) -> None:
        for fingerprint, primary, alternate in np.transpose(
            self._places(keys)
        ).tolist():
            if not (
                self._replace(primary, fingerprint, 0)
                or self._replace(alternate, fingerprint, 0)
            ):
                raise KeyError("The key was never added")
