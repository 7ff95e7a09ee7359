"""Find the pairs accepted by a match rule without comparing every pair in an oversized block.

Each rule reports which agreement patterns it can accept. These are used to derive narrower blocking keys
such that every acceptable pair shares at least one. Oversized blocks are joined on those keys instead,
which gives the same result as an exhaustive comparison.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from idweave.functions.barriers import with_pushdown_barrier
from idweave.functions.comparators import containment
from idweave.operators.blocking import BIRTH_DATE_KEY, Blocks, Key, PairPrefilter
from idweave.operators.comparison import BY_CONTAINMENT, Comparison
from idweave.operators.profiling import distinct_value_counts
from idweave.operators.weights import DECIMALS, AgreementRates, round_weight

DEFAULT_THRESHOLD = 20.0

# Approximate cost, in pair comparisons, of joining a record on one additional blocking key.
BLOCKING_KEY_COST = 50

# XOR of a pair's digests, with four bits per field. All four are 0 if the field agrees.
_FINE_DIFFERENCE = "(_digest_1 ^ _digest_2) | (_finer_1 ^ _finer_2)"


def match_candidate(name: str) -> Column:
    """Build a struct of a pair's ``score`` and ``match`` (the right record's ``name``). The best one sorts first."""
    return expr(f"struct(-score AS rank, {name}_2 AS match, score)")


def best_offers(
    matches: DataFrame, id_column: str, name: str, *aggregates: Column
) -> DataFrame:
    """Return one row per matched left record, with its ``best`` candidate and any additional aggregates."""
    return matches.groupBy(col(f"{id_column}_1").alias(id_column)).agg(
        F.min(match_candidate(name)).alias("best"), *aggregates
    )


def letter_bitmask_sql(name: str) -> str:
    """Return SQL for a non-null bitmask of the letters A to Z present in a string column."""
    return " | ".join(
        f"IF(contains({name}, '{letter}'), {1 << n}, 0)"
        for n, letter in enumerate(ascii_uppercase)
    )


class MatchRule(ABC):
    """Base class for rules that decide whether two records refer to the same person."""

    comparison: Comparison

    # Fields whose actual values the rule uses, not just whether they agree.
    inspected_fields: tuple[str, ...] = ()

    def matches(self, blocks: Blocks, with_self: bool = False) -> DataFrame:
        """Return each accepted pair in ``blocks`` once, with its ``bits`` and a ``score`` for ranking."""
        columns = ["score", "bits", *blocks.pair_columns]
        if not blocks.has_crowds:
            return self.accept(blocks, with_self).select(columns)
        if len(blocks.keys) > 1:
            by_key = (
                self.matches(key_blocks, with_self).filter(is_new)
                for key_blocks, is_new in blocks.key_by_key()
            )
            return reduce(DataFrame.union, by_key)
        regular, oversized = blocks.split_crowded()
        accepted = self.accept(regular, with_self).select(columns)
        return accepted.union(self.accept_crowded(oversized, with_self).select(columns))

    def best_offers(self, blocks: Blocks, name: str) -> DataFrame:
        """Return the id and ``best`` candidate (see ``match_candidate``) of each left record that has a match."""
        return best_offers(self.matches(blocks), blocks.id_column, name)

    @abstractmethod
    def accept(self, blocks: Blocks, with_self: bool) -> DataFrame:
        """Compare all pairs in ``blocks`` and return the accepted ones with their ``score``."""

    @abstractmethod
    def acceptable_patterns(self) -> np.ndarray:
        """Return a boolean mask of patterns that may be accepted, one axis per exact field (0 differs, 1 agrees)."""

    def settings(self) -> dict:
        """Return the rule's configuration as plain values, so a resumed run can check that it is unchanged."""
        return {
            "rule": type(self).__name__,
            "fields": list(self.comparison.fields),
            "cutoff": self.comparison.cutoff,
        }

    def fine_screen(self) -> PairPrefilter | None:
        """Return a prefilter that passes every accepted pair and few others, or None if the rule has none."""
        return None

    def accept_crowded(self, oversized: Blocks, with_self: bool) -> DataFrame:
        """Run ``accept`` on only the pairs that share one of the keys covering the acceptable patterns."""
        return self.accept(
            oversized.narrowed(self.keys_for(oversized, self.acceptable_patterns())),
            with_self,
        )

    def keys_for(
        self, oversized: Blocks, acceptable: np.ndarray, scale: float = 1.0
    ) -> list[Key]:
        """Return ``covering_keys`` for blocks scaled by ``scale``, or the narrowest key if nothing is acceptable."""
        exact_fields = self.comparison.exact_fields
        block_fields = oversized.common_fields
        other_fields = tuple(name for name in exact_fields if name not in block_fields)
        within_block = acceptable[
            tuple(1 if name in block_fields else slice(None) for name in exact_fields)
        ]
        pairs_per_record, agreement_counts = oversized.partners_by_field(other_fields)
        agreement_counts = {
            name: scale * count for name, count in agreement_counts.items()
        }
        return covering_keys(
            within_block, scale * pairs_per_record, agreement_counts
        ) or [other_fields]

    @property
    def _shifts(self) -> dict[str, int]:
        return dict(zip(self.comparison.exact_fields, range(0, 64, 4)))

    def _digest(self, null_sentinel: int, skipped_bits: int) -> str:
        hashes = {
            name: f"pmod(shiftright(xxhash64({name}), {skipped_bits}), 14) + 1"
            for name in self._shifts
        }
        return " | ".join(
            f"shiftleft(IF({name} IS NULL, {null_sentinel}, {hashes[name]}), {shift})"
            for name, shift in self._shifts.items()
        )

    def _on_fine_digests(
        self, condition: str, extra_columns: Sequence[tuple[str, str]]
    ) -> PairPrefilter:
        # Non-nullable digests avoid null checks in the join.
        left, right, finer = (
            f"coalesce({self._digest(*args)}, 0L)"
            for args in [(0, 0), (15, 0), (0, 32)]
        )
        return PairPrefilter(
            left, right, condition, [("_finer", finer), *extra_columns]
        )

    def _any_alike(self, fields: Iterable[str]) -> str:
        """Return SQL that tests whether any of ``fields`` may agree, using one comparison of their fine digests."""
        low_bit_mask = sum(1 << self._shifts[name] for name in fields)
        mismatch_bits = " | ".join(
            f"shiftright({_FINE_DIFFERENCE}, {offset})" for offset in range(4)
        )
        return f"({mismatch_bits}) & {low_bit_mask}L != {low_bit_mask}L"


@dataclass(frozen=True)
class WeightRule(MatchRule):
    """Accepts the pairs whose rounded Fellegi-Sunter weight reaches the threshold."""

    rates: AgreementRates
    threshold: float = DEFAULT_THRESHOLD
    comparison: Comparison = BY_CONTAINMENT

    @classmethod
    def from_records(
        cls, *tables: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> "WeightRule":
        """Build the default rule, estimating u-probabilities (chance agreement) across all ``tables``."""
        return cls(AgreementRates.assumed(distinct_value_counts(*tables)), threshold)

    def settings(self) -> dict:
        """Return the base settings plus the threshold and the m- and u-probabilities."""
        return super().settings() | {
            "threshold": self.threshold,
            "m": dict(self.rates.m),
            "u": dict(self.rates.u),
        }

    @property
    def _lowest_unrounded(self) -> float:
        return self.threshold - 10.0**-DECIMALS

    def accept(self, blocks: Blocks, with_self: bool) -> DataFrame:
        """Return the accepted pairs, with their match weight as ``score``."""
        score = col("score")
        compared = self.comparison.compare(blocks.pairs(with_self, self.fine_screen()))
        scored = compared.withColumn(
            "score", with_pushdown_barrier(self.rates.weight(self.comparison.cutoff))
        )
        # Rounding converts to decimal and is slow, so filter out most pairs first.
        candidates = scored.filter(score >= self._lowest_unrounded)
        return candidates.withColumn(
            "score", with_pushdown_barrier(round_weight(score))
        ).filter(score >= self.threshold)

    def acceptable_patterns(self) -> np.ndarray:
        """Return the patterns that reach the threshold when every non-exact field has its maximum weight."""
        exact_fields = self.comparison.exact_fields
        max_fuzzy_weight = sum(
            max(self.rates.evidence(name))
            for name in self.rates.m
            if name not in exact_fields
        )
        weights = [
            self.rates.evidence(name) if name in self.rates.m else (0.0, 0.0)
            for name in exact_fields
        ]
        return (
            reduce(np.add.outer, weights, np.float64(max_fuzzy_weight))
            >= self._lowest_unrounded
        )

    def screen(self, skipped_bits: int = 0) -> PairPrefilter | None:
        """Build a prefilter that rejects most non-matches using one integer per record, before reading any strings.

        The digest has four bits per field: a hash from 1 to 14 or, for nulls, 0 on one side and 15 on the other.
        A field cannot agree if its digests differ, and assuming the maximum weight for the rest gives an upper bound.
        Skipping the lower half of each hash gives a prefilter whose false positives are independent of the default's.
        """
        if not self._shifts:
            return None
        condition = self._may_reach(self._alike_in("_digest_1 ^ _digest_2"))
        return PairPrefilter(
            self._digest(0, skipped_bits), self._digest(15, skipped_bits), condition
        )

    def fine_screen(self) -> PairPrefilter | None:
        """Build a stricter ``screen`` with eight bits per field and a letter-subset check for containment fields.

        Weights grow with cardinality, so in a large table many non-matches pass ``screen``.
        The upper bound on the weight is only computed for pairs that may agree on one of the ``telling_fields``.
        """
        if not self._shifts:
            return None
        extra_columns = []
        may_agree = self._alike_in(_FINE_DIFFERENCE)
        for name in self.rates.m:
            if self.comparison.comparators.get(name) is containment:
                extra_columns.append((f"_{name}_letters", letter_bitmask_sql(name)))
                a, b = (f"_{name}_letters_{side}" for side in (1, 2))
                may_agree[name] = f"{a} & ~{b} = 0 OR {b} & ~{a} = 0"
        condition = self._may_reach(may_agree)
        if selective_fields := self.telling_fields():
            condition = f"{self._any_alike(selective_fields)} AND {condition}"
        return self._on_fine_digests(condition, extra_columns)

    def telling_fields(self) -> list[str]:
        """Return fields such that every accepted pair agrees on at least one; empty if no agreement is required.

        Fields common among non-matches are excluded as the threshold allows: birth date first, then by lowest weight.
        """
        weights = {name: self.rates.evidence(name) for name in self.rates.m}
        gains = {name: max(weights[name]) - weights[name][0] for name in self._shifts}
        shortfall = (
            self._lowest_unrounded
            - sum(map(max, weights.values()))
            + sum(gains.values())
        )
        if shortfall <= 0:
            return []
        selective_fields = []
        for name in sorted(
            gains, key=lambda name: (name not in BIRTH_DATE_KEY, gains[name])
        ):
            if gains[name] < shortfall:
                shortfall -= gains[name]
            else:
                selective_fields.append(name)
        return selective_fields

    @property
    def _shifts(self) -> dict[str, int]:
        return dict(
            zip(
                (name for name in self.comparison.exact_fields if name in self.rates.m),
                range(0, 64, 4),
            )
        )

    def _alike_in(self, diff_sql: str) -> dict[str, str]:
        return {
            name: f"({diff_sql}) & shiftleft(15L, {shift}) = 0"
            for name, shift in self._shifts.items()
        }

    def _may_reach(self, may_agree: Mapping[str, str]) -> str:
        """Return SQL that tests whether the threshold is reachable, given each field's ``may_agree`` predicate."""

        def max_weight_sql(name: str) -> str:
            disagree_weight, agree_weight = self.rates.evidence(name)
            return f"IF({may_agree.get(name, 'true')}, {max(disagree_weight, agree_weight)}D, {disagree_weight}D)"

        return f"{' + '.join(map(max_weight_sql, self.rates.m))} >= {self._lowest_unrounded}D"


def covering_keys(
    acceptable: np.ndarray,
    pairs_per_record: float,
    agreement_counts: Mapping[str, float],
) -> list[Key]:
    """Choose low-cost blocking keys such that every acceptable pattern agrees on all fields of at least one key.

    ``agreement_counts`` gives the agreeing pairs per record for each field, in the axis order of ``acceptable``.
    Patterns are split recursively, from the most selective field to the least, into those that agree on the
    field (which is added to their key) and those that do not. Splitting continues while the comparisons saved
    outweigh the cost of the extra keys. The counts only affect cost; the result always covers all patterns.
    """
    fields = list(agreement_counts)
    axis_order = sorted(
        range(len(fields)), key=lambda axis: agreement_counts[fields[axis]]
    )

    def find_cheapest_keys(
        patterns: np.ndarray, key: Key, n_candidates: float
    ) -> tuple[float, list[Key]]:
        if not n_candidates or not patterns.any():
            return 0.0, []
        unsplit_plan = BLOCKING_KEY_COST + n_candidates, [key]
        if patterns.ndim == 0 or n_candidates <= 1:
            return unsplit_plan
        name = fields[axis_order[-patterns.ndim]]
        # Fields are correlated (ZIP code nearly determines city), so dampen each additional field's selectivity.
        n_remaining = n_candidates * (agreement_counts[name] / pairs_per_record) ** (
            1 / (len(key) + 1)
        )
        cost_with, keys_with = find_cheapest_keys(
            patterns[1], key + (name,), n_remaining
        )
        if cost_with >= unsplit_plan[0]:
            return unsplit_plan
        cost_without, keys_without = find_cheapest_keys(patterns[0], key, n_candidates)
        return min(unsplit_plan, (cost_with + cost_without, keys_with + keys_without))

    return find_cheapest_keys(acceptable.transpose(axis_order), (), pairs_per_record)[1]
