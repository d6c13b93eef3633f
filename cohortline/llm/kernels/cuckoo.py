"""Cuckoo filters (Fan et al., 2014): approximate sets of 64-bit keys that support deletion.

A filter is a table of 16-bit fingerprints, where 0 marks an empty slot. A key's fingerprint is
stored in one of two buckets, each computable from the other and the fingerprint alone. The false
positive rate is at most 1 in 8,000, and there are no false negatives.
"""

from __future__ import annotations

import random

import numpy as np

BUCKETS, SLOTS = 4096, 4
_MAX_EVICTIONS = 500


def empty_filter(*shape: int) -> np.ndarray:
    """Create an empty filter, or an array of empty filters with the given shape."""
    return np.zeros((*shape, BUCKETS, SLOTS), "<u2")


def from_bytes(data: bytes) -> np.ndarray:
    """Deserialise a filter from the output of ``tobytes()``."""
    return np.frombuffer(data, "<u2").reshape(BUCKETS, SLOTS).copy()


def contains(filters: np.ndarray, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return whether each key may be present in its shard's filter, ``filters[shard]``."""
    fingerprints, buckets = _place(keys)
    slots = np.hstack(
        [
            filters[shards, buckets],
            filters[shards, _alternate_bucket(buckets, fingerprints)],
        ]
    )
    return (slots == fingerprints[:, None]).any(axis=1)


def add(table: np.ndarray, keys: np.ndarray) -> bool:
    """Add keys in place. If the filter is too full, return False and leave it unusable."""
    rng = random.Random(0)
    for fingerprint, bucket in np.column_stack(_place(keys)).tolist():
        if table[bucket].all():
            bucket = _alternate_bucket(bucket, fingerprint)
        for _ in range(_MAX_EVICTIONS):
            slots = table[bucket].tolist()
            slot = slots.index(0) if 0 in slots else rng.randrange(SLOTS)
            table[bucket, slot], fingerprint = fingerprint, slots[slot]
            if not fingerprint:
                break
            bucket = _alternate_bucket(bucket, fingerprint)
        else:
            return False
    return True


def remove(table: np.ndarray, keys: np.ndarray) -> None:
    """Remove keys in place. Each key must have been added previously."""
    for fingerprint, bucket in np.column_stack(_place(keys)).tolist():
        if fingerprint not in table[bucket]:
            bucket = _alternate_bucket(bucket, fingerprint)
        table[bucket, table[bucket].tolist().index(fingerprint)] = 0


def _place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 32) % 0xFFFF + 1, keys % BUCKETS


def _alternate_bucket(
    bucket: np.ndarray | int, fingerprint: np.ndarray | int
) -> np.ndarray | int:
    return bucket ^ (fingerprint * 0x5BD1E995 >> 16) % BUCKETS
