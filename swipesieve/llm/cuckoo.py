"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) for 64-bit keys."""

from __future__ import annotations

from array import array
from collections.abc import Sequence

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500
MAX_LOAD = 0.9

_EMPTY = 0
_HASH_MULTIPLIER = 0x9E3779B1


class CuckooFilter:
    """An approximate set that stores a 16-bit fingerprint of each key in one of two candidate buckets.

    There are no false negatives, and the false positive rate is about 1 in 9,000. Keys must be uniformly
    distributed, as hash values are.
    """

    def __init__(self, table: bytes) -> None:
        self._slots = array("H", table)
        self._buckets = len(self._slots) // SLOTS_PER_BUCKET

    @classmethod
    def of(cls, keys: Sequence[int], room_for: int = 0) -> CuckooFilter:
        """Build the smallest filter that holds the distinct ``keys`` and has capacity for ``room_for`` keys."""
        num_buckets = (
            1
            << int(
                max(room_for, len(keys)) / (SLOTS_PER_BUCKET * MAX_LOAD)
            ).bit_length()
        )
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
            if all(map(cuckoo_filter.add, keys)):
                return cuckoo_filter
            num_buckets *= 2

    @property
    def capacity(self) -> int:
        return len(self._slots)

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, key: int) -> bool:
        fingerprint, *buckets = self._locate(key)
        return self._find(fingerprint, buckets) is not None

    def add(self, key: int) -> bool:
        """Add a key. Returns False on overflow, in which case the filter has lost a key and must be rebuilt larger."""
        fingerprint, *buckets = self._locate(key)
        for eviction in range(MAX_EVICTIONS):
            if (free_slot := self._find(_EMPTY, buckets)) is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim = (
                buckets[0] * SLOTS_PER_BUCKET
                + ((fingerprint + eviction) * _HASH_MULTIPLIER >> 16) % SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim] = self._slots[victim], fingerprint
            buckets = [self._other(buckets[0], fingerprint)]
        return False

    def remove(self, key: int) -> None:
        """Remove a previously added key. Removing any other key can cause a false negative if fingerprints collide."""
        fingerprint, *buckets = self._locate(key)
        if (slot := self._find(fingerprint, buckets)) is None:
            raise KeyError(key)
        self._slots[slot] = _EMPTY

    def _locate(self, key: int) -> tuple[int, int, int]:
        fingerprint = key & 0xFFFF or 1
        bucket = (key >> 16) % self._buckets
        return fingerprint, bucket, self._other(bucket, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * _HASH_MULTIPLIER >> 8) % self._buckets

    def _find(self, value: int, buckets: Sequence[int]) -> int | None:
        for bucket in buckets:
            fingerprints = self._slots[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if value in fingerprints:
                return bucket * SLOTS_PER_BUCKET + fingerprints.index(value)
        return None
