"""Shingling, MinHash signatures, and sequential Bayesian pruning of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures use b-bit MinHash with one byte per
minimum (Li and König, 2010), so each position has a 1/256 collision probability, which the test accounts for.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

from idweave.llm.batches import shingle_set

_SHINGLES_PER_BATCH = 256
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their shingle sets (n-grams of ``shingle_words`` words) is
    at least ``threshold``. The false negative rate at the threshold is at most ``miss_probability``, split evenly
    between banding and pruning, and is far lower for more similar pairs. Use a smaller ``band_width`` for thresholds
    below 0.7. ``shingle_hash`` returns an unsigned 64-bit integer, used for candidate generation, never verification.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_width: int = 7
    batch_size: int = 64
    seed: int = 0
    shingle_hash: Callable[[bytes], int] = xxhash.xxh3_64_intdigest

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if not 1 <= self.band_width <= 8:
            raise ValueError("band_width must be from 1 to 8")

    @cached_property
    def agreement(self) -> float:
        """The probability that the signatures of a pair at the threshold match at a given position."""
        return self.threshold + (1 - self.threshold) / 256

    @cached_property
    def n_bands(self) -> int:
        """The minimum number of bands that keeps the banding false negative rate within ``miss_probability / 2``."""
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.agreement**self.band_width))
        )

    @cached_property
    def pruning_bounds(self) -> list[tuple[int, int]]:
        """The cumulative number of positions compared and the minimum matches required after each batch.

        Under a uniform prior, after m matches in n positions the posterior probability that the pair meets the
        threshold is P(Binomial(n + 1, agreement) <= m). A pair is pruned when that falls below a cutoff, chosen
        so that the false negative bound holds for a pair at the threshold regardless of the true prior.
        """
        signature_length = self.n_bands * self.band_width
        batch_ends = [
            *range(self.batch_size, signature_length, self.batch_size),
            signature_length,
        ]
        cutoff = self.miss_probability / 2 / len(batch_ends) * (1 - self.agreement)
        return [
            (n, int(np.searchsorted(_binomial_cdf(n + 1, self.agreement), cutoff)))
            for n in batch_ends
        ]

    @cached_property
    def _permutations(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return (
            rng.integers(1 << 32, size=self.n_bands * self.band_width, dtype=np.uint32)
            | 1
        )

    @cached_property
    def _exact_threshold(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the set of word shingles in ``text``."""
        return shingle_set(text, self.shingle_words)

    def signature(self, shingles: set[bytes]) -> bytes:
        """Compute the MinHash signature of a non-empty shingle set."""
        odd_hashes = (
            np.fromiter(
                map(self.shingle_hash, shingles), np.uint64, len(shingles)
            ).astype(np.uint32)
            | 1
        )
        min_hashes = odd_hashes[0] * self._permutations
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
            permuted = np.multiply.outer(
                odd_hashes[start : start + _SHINGLES_PER_BATCH], self._permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes * _GOLDEN_RATIO >> 24).astype(np.uint8).tobytes()

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of row indices into ``signatures`` that pass pruning, most similar first."""
        n_matches = np.zeros(len(left), np.int64)
        batch_start = 0
        for batch_end, min_matches in self.pruning_bounds:
            batch = signatures[:, batch_start:batch_end]
            n_matches += np.count_nonzero(batch[left] == batch[right], axis=1)
            keep = n_matches >= min_matches
            left = left[keep]
            right = right[keep]
            n_matches = n_matches[keep]
            batch_start = batch_end
            if not len(left):
                break
        order = np.argsort(-n_matches, kind="stable")
        return left[order], right[order]

    def share_band(
        self, left: np.ndarray, right: np.ndarray, n_bands: int
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of the signature pairs that match in any of the first ``n_bands``."""

        def pack_bands(signatures: np.ndarray) -> np.ndarray:
            bands = signatures.reshape(len(signatures), self.n_bands, self.band_width)[
                :, :n_bands
            ]
            return bands @ (1 << 8 * np.arange(self.band_width, dtype=np.uint64))

        return (pack_bands(left)[:, None] == pack_bands(right)).any(axis=2)

    def are_near(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether the exact Jaccard similarity of two sets meets the threshold, using integer arithmetic."""
        numerator, denominator = self._exact_threshold
        intersection_size = len(left & right)
        return intersection_size * denominator >= numerator * (
            len(left) + len(right) - intersection_size
        )


def _binomial_cdf(n: int, p: float) -> np.ndarray:
    k = np.arange(n + 1)
    log_factorials = np.append(0, np.cumsum(np.log(k[1:])))
    log_coefficients = log_factorials[n] - log_factorials - log_factorials[::-1]
    return np.cumsum(
        np.exp(log_coefficients + k * math.log(p) + (n - k) * math.log1p(-p))
    )
