"""A minimal perfect hash function over 128-bit keys, using about five bits per key.

Keys are hashed into a bit array. Keys without a collision set their bit; the rest are rehashed into
the next, smaller level. A key's slot is its rank, the number of preceding set bits (Limasset et
al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

import numpy as np

from cohortwise.llm.batches import sizes_to_offsets

_BITS_PER_KEY = 2
_WORD_BITS = 64

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(_MIX_A)
    values = (values ^ values >> 27) * np.uint64(_MIX_B)
    return values ^ values >> 31


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * _GAMMA % 2**64)
    return (_mix(_mix(keys[:, 0] + seed) + keys[:, 1]) % np.uint64(size)).astype(
        np.int64
    )


class PerfectHash:
    """Maps n known keys, given as rows of two ``uint64``, one-to-one onto ``range(n)``."""

    def __init__(self, level_sizes: np.ndarray, words: np.ndarray) -> None:
        self.level_sizes = level_sizes
        self.words = words
        self._ranks = sizes_to_offsets(np.bitwise_count(words)).astype(np.uint32)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys) or not levels:
            size = (len(keys) * _BITS_PER_KEY // _WORD_BITS + 1) * _WORD_BITS
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array([len(level) for level in levels], np.int64), words)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or collide with a known key."""
        slots = np.full(len(keys), -1, np.int64)
        pending, offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word, bit = np.divmod(
                offset + _hash_positions(keys[pending], level, size), _WORD_BITS
            )
            prefix_bits = self.words[word] << (_WORD_BITS - 1 - bit).astype(np.uint64)
            found = prefix_bits >> (_WORD_BITS - 1) == 1
            slots[pending[found]] += self._ranks[word[found]] + np.bitwise_count(
                prefix_bits[found]
            )
            pending, offset = pending[~found], offset + size
        return slots
