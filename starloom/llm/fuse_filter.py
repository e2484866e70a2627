"""A static binary fuse filter over 64-bit keys (Graf and Lemire, "Binary fuse filters", 2022).

Each key maps to one slot in each of three consecutive segments, and the bytes in those slots XOR to its fingerprint.
The filter uses about 9.5 bits per key, with no false negatives and a false positive rate of 1/256.
"""

from dataclasses import dataclass
from itertools import count
from math import ceil, log

import numpy as np


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    slots: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from `keys`. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Use the segment length and size factor that the paper recommends for 3-wise filters.
        segment_length = 2 ** min(int(log(size, 3.33) + 2.25), 16)
        capacity = size * max(1.125, 0.875 + 0.25 * log(1e6) / log(size))
        slots = np.zeros(
            max(3, ceil(capacity / segment_length)) * segment_length, np.uint8
        )
        for seed in count():
            slot_indices, fingerprints = _hash_keys(
                keys, seed, segment_length, len(slots)
            )
            if (rounds := _peel(slot_indices, len(slots))) is not None:
                for peeled, assigned_slots in reversed(rounds):
                    slots[assigned_slots] = fingerprints[
                        peeled
                    ] ^ np.bitwise_xor.reduce(slots[slot_indices[:, peeled]])
                return cls(seed, segment_length, slots.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slot_indices, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(self.slots)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.slots, np.uint8)[slot_indices])
            == fingerprints
        )


def _mix(values: np.ndarray) -> np.ndarray:
    # The multipliers of MurmurHash3's 64-bit finaliser.
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> 33)) * np.uint64(multiplier)
    return values ^ (values >> 33)


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' slot indices, with shape (3, len(keys)), and their fingerprints."""
    hashes = _mix(_mix(keys.astype(np.uint64)) + np.uint64(seed))
    first = (hashes >> 32) * (n_slots - 2 * segment_length) >> 32
    second = (first + segment_length) ^ (hashes >> 16) % segment_length
    third = (first + 2 * segment_length) ^ hashes % segment_length
    return np.stack([first, second, third]).astype(np.int64), _mix(hashes).astype(
        np.uint8
    )


def _peel(
    slot_indices: np.ndarray, n_slots: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Iteratively peel keys from singleton slots, returning the key indices and their slots for each round.

    Return None if some keys cannot be peeled, in which case the caller must retry with another seed.
    """
    n_remaining = slot_indices.shape[1]
    slot_counts = np.bincount(slot_indices.ravel(), minlength=n_slots)
    # For a singleton slot, the sum is the index of its only key.
    key_index_sums = np.zeros(n_slots, np.int64)
    np.add.at(key_index_sums, slot_indices.ravel(), np.tile(np.arange(n_remaining), 3))
    rounds = []
    singleton_slots = np.flatnonzero(slot_counts == 1)
    while len(singleton_slots):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        rounds.append((peeled, singleton_slots[first_indices]))
        n_remaining -= len(peeled)
        affected_slots = slot_indices[:, peeled].ravel()
        np.subtract.at(slot_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, 3))
        singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
    return None if n_remaining else rounds
