"""A cuckoo filter over 64-bit keys that works on whole numpy arrays.

Each key leaves a 16-bit fingerprint in one of two buckets of four slots.  The
second bucket follows from the first and the fingerprint alone, so entries can
be moved and deleted without the keys.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_ROUNDS = 400


class CuckooFilter:
    """Set membership with deletion; a wrong "present" is rare, a wrong "absent" impossible."""

    def __init__(self, capacity: int, table: np.ndarray | None = None):
        buckets = 1 << max(2, int(np.ceil(np.log2(max(capacity, 1) / (SLOTS * 0.8)))))
        self.table = np.zeros((buckets, SLOTS), np.uint16) if table is None else table

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(0, np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of every key."""
        mark = (keys >> np.uint64(48)).astype(np.uint16)
        mark[mark == 0] = 1
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        spread = (mark.astype(np.uint64) * np.uint64(0xC6A4A7935BD1E995)) >> np.uint64(20)
        return bucket ^ (spread & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For every key, whether it may be present."""
        mark, a, b = self._places(keys)
        return ((self.table[a] == mark[:, None]) | (self.table[b] == mark[:, None])).any(axis=1)

    def entry(self, keys: np.ndarray) -> np.ndarray:
        """What the filter can tell keys apart by: fingerprint and lower bucket in one number."""
        mark, a, b = self._places(keys)
        return (np.minimum(a, b) << 16) | mark

    def _fill(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Put fingerprints into free slots of their buckets; returns which found none."""
        order = np.argsort(bucket, kind="stable")
        own = bucket[order]
        turn = np.arange(len(own)) - np.searchsorted(own, own)
        free = self.table[own] == 0
        nth = np.cumsum(free, axis=1) - 1
        hit = free & (nth == turn[:, None])
        found = hit.any(axis=1)
        self.table[own[found], hit[found].argmax(axis=1)] = mark[order[found]]
        left = np.ones(len(own), bool)
        left[order[found]] = False
        return left

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False if the filter is too full, which leaves it unusable."""
        mark, a, b = self._places(keys)
        left = self._fill(mark, a)
        mark, bucket = mark[left], b[left]
        for turn in range(MAX_ROUNDS):
            left = self._fill(mark, bucket)
            if not left.any():
                return True
            mark, bucket = mark[left], bucket[left]
            # One entry of every full bucket makes room and moves to its other bucket.
            _, one = np.unique(bucket, return_index=True)
            slot = (turn + mark[one]) % SLOTS
            out = self.table[bucket[one], slot]
            self.table[bucket[one], slot] = mark[one]
            mark[one], bucket[one] = out, self._other(bucket[one], out)
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove one entry for every key; all must have been inserted."""
        mark, a, b = self._places(keys)
        for m, x, y in zip(mark, a, b):
            row = x if (self.table[x] == m).any() else y
            self.table[row, np.flatnonzero(self.table[row] == m)[0]] = 0


def build(keys: np.ndarray, capacity: int) -> CuckooFilter:
    """A filter of the given keys, as large as it takes."""
    while True:
        out = CuckooFilter(max(capacity, len(keys)))
        if out.insert(keys):
            return out
        capacity = 2 * max(capacity, len(keys))
