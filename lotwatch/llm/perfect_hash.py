"""A minimal perfect hash function over digests.

Implements BBHash from Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets". A key
that hashes to a unique position in a level sets that bit, and colliding keys move to the next level. A key's slot is
the number of set bits before its own, so n keys fill slots 0 to n - 1, using about 3.3 bits per key.
"""

from typing import NamedTuple

import numpy as np

from lotwatch.llm.arrays import rehash

BITS_PER_KEY = 2


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.T:
        hashes = rehash(hashes ^ column, level)
    return (hashes % np.uint64(size)).astype(np.int64)


class PerfectHash(NamedTuple):
    """A minimal perfect hash stored as level sizes and concatenated bitmaps. Each key is a row of 64-bit integers."""

    levels: list[int]
    bits: bytes

    @classmethod
    def over(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct keys."""
        levels, bits = [], [np.empty(0, bool)]
        while len(keys):
            size = BITS_PER_KEY * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            has_single_key = np.bincount(positions, minlength=size) == 1
            if not has_single_key.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("A perfect hash needs distinct keys.")
            levels.append(size)
            bits.append(has_single_key)
            keys = keys[~has_single_key[positions]]
        return cls(levels, np.packbits(np.concatenate(bits)).tobytes())

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key gets -1 or another key's slot, so the caller must verify the match."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        rank = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.levels):
            positions = offset + _hash_positions(keys[unresolved], level, size)
            found = bits[positions]
            slots[unresolved[found]] = rank[positions[found]]
            unresolved = unresolved[~found]
            offset = offset + size
        return slots
