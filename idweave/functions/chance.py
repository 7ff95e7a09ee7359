"""Deterministic pseudorandom column expressions.

Each value is a hash of a seed, a salt and the row key. Values do not depend on row order or
partitioning, are stable across task retries, and are independent for different salts.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)


def random_bits(seed: int, salt: str, *key: Column | str) -> Column:
    """Return a random 64-bit integer for each value of ``key``."""
    return xxhash64(lit(f"{salt}:{seed}"), *key)


def random_below(
    bound: Column | int, seed: int, salt: str, *key: Column | str
) -> Column:
    """Return a random integer in ``[0, bound)``."""
    return pmod(random_bits(seed, salt, *key), lit(bound))


def random_fraction(seed: int, salt: str, *key: Column | str) -> Column:
    """Return a random double in ``[0, 1)``."""
    return shiftrightunsigned(random_bits(seed, salt, *key), 11) / float(1 << 53)


def random_choice(weights: Mapping, seed: int, salt: str, *key: Column | str) -> Column:
    """Sample a key from ``weights`` with probability proportional to its weight."""
    draw = random_fraction(seed, salt, *key) * float(sum(weights.values()))
    *choices, last = weights
    cum_weights = accumulate(weights.values())
    return coalesce(
        *(when(draw < float(bound), name) for name, bound in zip(choices, cum_weights)),
        lit(last),
    )


def oversampled_size(min_rows: int) -> float:
    """Return an expected sample size for which the probability of fewer than ``min_rows`` rows is below 1e-20."""
    return min_rows + 10 * math.sqrt(min_rows) + 100
