"""A keyed permutation of [0, size) that any task can evaluate at any position, without a lookup table or a sort.

A Feistel network permutes integers of an even bit width. Cycle-walking (Black and Rogaway, 2002) restricts it to
the target range by reapplying the network to any out-of-range result.
"""

import hashlib
from collections.abc import Callable

import numpy as np

_ROUNDS = 8

# The multipliers of the SplitMix64 mixing function.
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Permutation:
    """A deterministic permutation for a given ``size`` and ``key``. For shuffling; not cryptographically secure."""

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._half_mask = (1 << self._half_bits) - 1
        self._keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def slots(self, positions: np.ndarray) -> np.ndarray:
        """Map original positions to their permuted slots."""
        return self._walk(positions, self._forward)

    def positions(self, slots: np.ndarray) -> np.ndarray:
        """Map permuted slots back to their original positions."""
        return self._walk(slots, self._backward)

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _forward(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for round_key in self._keys:
            left, right = right, left ^ self._scramble(right, round_key)
        return left << self._half_bits | right

    def _backward(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for round_key in self._keys[::-1]:
            left, right = right ^ self._scramble(left, round_key), left
        return left << self._half_bits | right

    def _scramble(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        mixed = half + key
        mixed = (mixed ^ mixed >> 30) * _MIXERS[0]
        mixed = (mixed ^ mixed >> 27) * _MIXERS[1]
        return (mixed ^ mixed >> 31) & self._half_mask
