"""A minimal perfect hash function over 128-bit keys, using about 3.3 bits per key."""

from __future__ import annotations

import numpy as np

from starmart.llm.words import mix64

_BITS_PER_UNASSIGNED_KEY = 2


class PerfectHash:
    """Maps `n` known keys one-to-one to the slots 0 to n-1, without storing the keys.

    Implemented as a cascade of bit arrays. A key is assigned to the first level where it has no
    hash collision, and its slot is the number of set bits before its own. Keys are rows of two
    unsigned 64-bit integers.
    """

    def __init__(self, level_bits: np.ndarray, words: np.ndarray):
        self.level_bits, self.words = level_bits, words
        popcounts = np.bitwise_count(words)
        self._set_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function. `keys` must be non-empty and distinct."""
        levels = []
        while len(keys):
            num_bits = 64 * -(-_BITS_PER_UNASSIGNED_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(is_unique)
            keys = keys[~is_unique[positions]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array([len(level) for level in levels], np.int64), words)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to a known key's slot."""
        slots = np.full(len(keys), -1)
        pending, bit_offset = np.arange(len(keys)), 0
        for level, num_bits in enumerate(self.level_bits.tolist()):
            word, bit = np.divmod(
                bit_offset + _bit_positions(keys[pending], level, num_bits), 64
            )
            prefix_bits = self.words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            ranks = self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            bit_offset = bit_offset + num_bits
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(keys[:, 0] + mix64(keys[:, 1] + level)) % num_bits).astype(np.int64)
