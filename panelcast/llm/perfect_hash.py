"""A minimal perfect hash function over 128-bit keys (Limasset et al., 2017).

Keys are hashed into a bit array with about two bits per key. Keys without a collision set their
bit, and colliding keys are rehashed at the next level. A key's slot is its bit's rank (the number of
set bits before it), so ``n`` keys map to slots 0 to ``n - 1`` using a few bits per key.
"""

from typing import NamedTuple

import numpy as np

from panelcast.llm.batches import sizes_to_offsets, mix64


class PerfectHash(NamedTuple):
    """Packed bits of all levels, the set-bit count before each 64-bit word, and level widths."""

    words: np.ndarray
    ranks: np.ndarray
    widths: np.ndarray

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        level_offset = 0
        for level, width in enumerate(self.widths.tolist()):
            positions = level_offset + _bit_positions(
                high[pending], low[pending], level, width
            )
            word = self.words[positions >> 6]
            bit = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = word & bit != 0
            rank = self.ranks[positions >> 6] + np.bitwise_count(word & (bit - 1))
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + width
        return slots


def build_perfect_hash(high: np.ndarray, low: np.ndarray) -> PerfectHash:
    """Build a minimal perfect hash for distinct keys, given as unsigned high and low 64 bits."""
    levels = []
    while len(high):
        width = 64 * (len(high) // 32 + 1)
        positions = _bit_positions(high, low, len(levels), width)
        levels.append(np.bincount(positions, minlength=width) == 1)
        collided = ~levels[-1][positions]
        high, low = high[collided], low[collided]
    bits = np.concatenate([np.zeros(0, bool), *levels])
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    ranks = sizes_to_offsets(np.bitwise_count(words)).astype(np.uint32)
    return PerfectHash(
        words, ranks, np.array([len(level) for level in levels], np.int64)
    )


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, width: int
) -> np.ndarray:
    return (mix64(high + mix64(low + level)) % width).astype(np.int64)
