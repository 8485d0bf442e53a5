"""A cuckoo filter over 128-bit keys: a small set that can say "not in it" for
certain, and from which keys can be taken out again."""

from __future__ import annotations

from array import array

import numpy as np

_SPREAD = 0x9E3779B97F4A7C15
_SLOTS = 4
_MOVES = 500


class CuckooFilter:
    """keys: pairs of 64-bit integers, all bits of which look random.

    Each key leaves a mark of 16 bits in one of two buckets of four slots.
    Marks that find no room push others to their second bucket.
    """

    def __init__(self, buckets: int, slots: array | None = None):
        self.mask = buckets - 1
        self.slots = slots if slots is not None else array("H", bytes(2 * _SLOTS * buckets))

    @classmethod
    def for_size(cls, keys: int) -> "CuckooFilter":
        """An empty filter with room for this many keys and half as many again."""
        return cls(1 << max(2, (max(keys, 1) * 3 // (2 * _SLOTS)).bit_length()))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(len(data) // (2 * _SLOTS), array("H", data))

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * _SPREAD >> 20)) & self.mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for at in range(bucket * _SLOTS, bucket * _SLOTS + _SLOTS):
            if self.slots[at] == old:
                self.slots[at] = new
                return True
        return False

    def add(self, high: int, low: int) -> bool:
        """Add a key; False if the filter is too full, which then must be made anew."""
        bucket, mark = high & self.mask, low & 0xFFFF or 1
        for move in range(_MOVES):
            if self._swap(bucket, 0, mark) or self._swap(self._other(bucket, mark), 0, mark):
                return True
            at = bucket * _SLOTS + move % _SLOTS
            self.slots[at], mark = mark, self.slots[at]
            bucket = self._other(bucket, mark)
        return False

    def remove(self, high: int, low: int) -> None:
        """Take out a key that was added before."""
        bucket, mark = high & self.mask, low & 0xFFFF or 1
        if not self._swap(bucket, mark, 0):
            self._swap(self._other(bucket, mark), mark, 0)

    def may_have(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Whether each key may be in the filter; True for every key that is."""
        table = np.frombuffer(self.slots, "uint16").reshape(-1, _SLOTS)
        mark = low.astype("uint64") & np.uint64(0xFFFF)
        mark[mark == 0] = 1
        one = high.astype("uint64") & np.uint64(self.mask)
        two = (one ^ (_shifted(mark))) & np.uint64(self.mask)
        wanted = mark.astype("uint16")[:, None]
        return (table[one] == wanted).any(axis=1) | (table[two] == wanted).any(axis=1)


def _shifted(mark: np.ndarray) -> np.ndarray:
    """mark * _SPREAD >> 20 for marks of 16 bits, whose product has up to 80 bits."""
    high, low = np.uint64(_SPREAD >> 32), np.uint64(_SPREAD & 0xFFFFFFFF)
    upper = mark * high + (mark * low >> np.uint64(32))
    return (upper << np.uint64(12)) | ((mark * low & np.uint64(0xFFFFFFFF)) >> np.uint64(20))
