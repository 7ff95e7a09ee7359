"""Match weights for compared pairs: Fellegi-Sunter, EpiLink, and Fellegi-Sunter with EM-estimated probabilities.

Sources: Fellegi and Sunter (1969); Winkler (1988) for the EM estimate; Contiero et al. (2005) for EpiLink.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, least, lit

# Default m-probability: the probability that a field agrees between two records of the same person.
DEFAULT_M = 0.95
EPILINK_ERROR_RATE = 0.01

# Probabilities are clipped to [epsilon, 1 - epsilon] so that a constant or empty field has a finite weight.
PROBABILITY_EPSILON = 1e-6

# Weights are rounded before any match decision so that floating-point summation order cannot change the result.
DECIMALS = 6


def _clip_probability(probability):
    return np.clip(probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)


def round_weight(weight: Column) -> Column:
    """Round the weight to the precision used for match decisions."""
    return F.round(weight, DECIMALS)


def bin_number(weight: Column, width: Decimal) -> Column:
    """Return the bin index of the rounded weight. Uses decimals because 0.3 / 0.1 < 3 in floating point."""
    return floor(
        round_weight(weight).cast(f"decimal(18, {DECIMALS})") / lit(width)
    ).cast("int")


@dataclass(frozen=True)
class AgreementRates:
    """Per-field agreement probabilities for matches (``m``) and non-matches (``u``)."""

    m: Mapping[str, float]
    u: Mapping[str, float]

    @classmethod
    def assumed(
        cls, n_distinct: Mapping[str, int], m: float = DEFAULT_M
    ) -> "AgreementRates":
        """Build rates with the same ``m`` for all fields and a ``u`` that assumes uniformly distributed values."""
        u = {
            name: float(_clip_probability(1 / count))
            for name, count in n_distinct.items()
        }
        return cls(dict.fromkeys(u, float(_clip_probability(m))), u)

    def evidence(self, name: str) -> tuple[float, float]:
        """Return the field's disagreement and agreement weights, in that order."""
        m, u = self.m[name], self.u[name]
        return math.log2((1 - m) / (1 - u)), math.log2(m / u)

    def weight(self, cutoff: float = 1.0) -> Column:
        """Return the Fellegi-Sunter weight. A score that is null or below ``cutoff`` counts as disagreement."""
        terms = []
        for name in self.m:
            disagreement_weight, agreement_weight = self.evidence(name)
            terms.append(
                f"IF(`cmp_{name}` >= {cutoff}D, {agreement_weight}D, {disagreement_weight}D)"
            )
        return expr(" + ".join(terms))


def epilink_weight(
    n_distinct: Mapping[str, int], error_rate: float = EPILINK_ERROR_RATE
) -> Column:
    """Return the weighted mean of a pair's scores, from 0 to 1, with more weight on high-cardinality fields."""
    field_weights = {
        name: max(0.0, math.log2((1 - error_rate) * count))
        for name, count in n_distinct.items()
    }
    weighted_sum = " + ".join(
        f"coalesce(`cmp_{name}`, 0) * {weight}D"
        for name, weight in field_weights.items()
    )
    return least(expr(weighted_sum) / (sum(field_weights.values()) or 1.0), lit(1.0))


@dataclass(frozen=True)
class Mixture:
    """Mixture model parameters fitted on ``n_pairs`` pairs: agreement rates and the proportion of matches."""

    rates: AgreementRates
    match_share: float
    n_pairs: int

    def match_probability(self, weight: Column) -> Column:
        """Return the posterior match probability for a weight computed from ``rates``."""
        prior_odds = self.match_share / (1 - self.match_share)
        return 1.0 / (1.0 + F.pow(2.0, -weight) / prior_odds)


def fit_mixture(
    patterns: DataFrame,
    initial_rates: AgreementRates,
    fields: Sequence[str],
    match_share: float = 0.1,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> Mixture:
    """Estimate the agreement rates of ``fields`` from unlabelled pairs using expectation-maximization.

    ``patterns`` is the output of ``pattern_counts``. It is a sufficient statistic with at most ``2 ** len(fields)``
    rows regardless of the number of pairs, so the pairs are scanned once rather than once per iteration.
    Exclude the blocking key from ``fields`` because it always agrees.
    """
    score_columns = [f"cmp_{name}" for name in fields]
    pattern_rows = patterns.groupBy(*score_columns).agg(F.sum("n_pairs")).collect()
    pattern_matrix = np.array(sorted(pattern_rows), dtype=float).reshape(
        -1, len(fields) + 1
    )
    agreements = pattern_matrix[:, :-1]
    n_pairs = pattern_matrix[:, -1]
    m, u = (
        np.array([rates[name] for name in fields])
        for rates in (initial_rates.m, initial_rates.u)
    )

    def likelihood(rates: np.ndarray) -> np.ndarray:
        return np.exp(agreements @ np.log(rates / (1 - rates)) + np.log1p(-rates).sum())

    for _ in range(max_iterations if pattern_rows else 0):
        p_match, p_non_match = match_share * likelihood(m), (
            1 - match_share
        ) * likelihood(u)
        matches, non_matches = (
            n_pairs * joint / (p_match + p_non_match)
            for joint in (p_match, p_non_match)
        )
        previous_params = np.r_[m, u, match_share]
        m, u = (
            _clip_probability(counts @ agreements / counts.sum())
            for counts in (matches, non_matches)
        )
        match_share = float(_clip_probability(matches.sum() / n_pairs.sum()))
        if np.abs(np.r_[m, u, match_share] - previous_params).max() < tolerance:
            break
    rates = AgreementRates(dict(zip(fields, m.tolist())), dict(zip(fields, u.tolist())))
    return Mixture(rates, match_share, sum(row[-1] for row in pattern_rows))
