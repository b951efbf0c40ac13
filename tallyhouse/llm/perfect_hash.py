"""Minimal perfect hashing using hash-and-displace: maps n distinct 64-bit keys one-to-one to slots 0 to n - 1.

Keys are hashed into buckets, and each bucket stores one *pilot*. A positive pilot seeds the hash that maps the
bucket's keys to slots. A negative pilot directly encodes the slot of a single-key bucket, so the last free slots
can be filled without a search.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.runtime import lengths_to_offsets

PILOT_TYPE = np.dtype("<i4")
_KEYS_PER_BUCKET = 2


def bucket_count(key_count: int) -> int:
    return key_count // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    return _hash_keys(keys, np.zeros(1, np.int64), bucket_count(key_count))


def compute_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. A key that was not indexed maps to another key's slot."""
    return np.where(pilots < 0, -pilots - 1, _hash_keys(keys, pilots, key_count))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket.

    The largest buckets are placed first, while most slots are free. Each seed is tried on all pending buckets of the
    same size at once.
    """
    key_count = len(keys)
    if len(np.unique(keys)) < key_count:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = compute_buckets(keys, key_count)
    sizes = np.bincount(buckets, minlength=bucket_count(key_count))
    grouped_keys = keys[np.argsort(buckets, kind="stable")]
    starts = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    is_occupied = np.zeros(key_count, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        seed = np.ones(1, np.int64)
        while len(pending):
            slots = _hash_keys(
                grouped_keys[starts[pending, None] + np.arange(size)], seed, key_count
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_placed = (
                is_first_occurrence.reshape(slots.shape) & ~is_occupied[slots]
            ).all(axis=1)
            pilots[pending[is_placed]], is_occupied[slots[is_placed]] = seed, True
            pending, seed = pending[~is_placed], seed + 1
    pilots[sizes == 1] = -np.flatnonzero(~is_occupied) - 1
    return pilots


def _hash_keys(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    # The constants are the SplitMix64 increment and multipliers.
    mixed = keys.astype(np.uint64) + seeds.astype(np.uint64) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return ((mixed ^ mixed >> 31) % size).astype(np.int64)
