"""Apply a match model to candidate pairs at scale.

All model features but one are binary, and the trees split the remaining one at a few dozen thresholds. The feature
space therefore has about a million cells, each with a constant score. When pairs outnumber cells, each cell is
scored once and pairs are joined to that lookup table, which gives the same scores several times faster.

Unpruned trees also overfit some weak patterns, so they accept a small, fixed fraction of all non-matches.
When only the best match per record is needed, oversized blocks are therefore searched at high score thresholds
first, which fewer non-matches reach. Lower thresholds are tried only for records that are still unmatched.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr

from idweave.functions.barriers import with_pushdown_barrier
from idweave.functions.comparators import edit_similarity
from idweave.operators.blocking import Blocks, PairPrefilter, shares_key
from idweave.operators.classifier import MatchModel
from idweave.operators.comparison import Comparison
from idweave.operators.matching import MatchRule, best_offers, letter_bitmask_sql
from idweave.operators.text_joins import meets_similarity_sql, near_pairs
from idweave.runtime import broadcast_if_small, checkpoint

# Below this edit similarity, strings overlap so little that a similarity join costs more than comparing all pairs.
LOWEST_SEARCHABLE_SIMILARITY = 0.6

# Exclusive score thresholds for successive best-match passes. The last is the model's own decision threshold.
MAJORITY_THRESHOLD = 0.5
SCORE_LEVELS = (0.9, 0.75, 0.6, MAJORITY_THRESHOLD)


@dataclass(frozen=True)
class ModelRule(MatchRule):
    """Accepts the pairs that a model predicts to match.

    ``comparison`` must have exactly one field with a comparator, the fuzzy field (``_graded``).
    """

    model: MatchModel
    comparison: Comparison

    def classify(self, blocks: Blocks, with_self: bool = False) -> DataFrame:
        """Compare all pairs and add their ``match_score`` and ``prediction``."""
        if self._looks_up(blocks):
            return self._look_up(blocks.pairs(with_self))
        return self.model.score(self.comparison.compare(blocks.pairs(with_self)))

    def settings(self) -> dict:
        """Return the base settings plus a digest of the model."""
        return super().settings() | {"model": self.model.digest()}

    def accept(
        self, blocks: Blocks, with_self: bool, above: float = MAJORITY_THRESHOLD
    ) -> DataFrame:
        """Return the predicted matches whose model ``score`` exceeds ``above``."""
        if self._looks_up(blocks) and self._grades_by_edits:
            pairs = blocks.pairs(with_self, self._screen(blocks, above))
            return _filter_by_score(
                self._look_up(self._within_reach(pairs, above)), above
            )
        return _filter_by_score(self.classify(blocks, with_self), above)

    def acceptable_patterns(self) -> np.ndarray:
        """Return the patterns that the model accepts for some similarity of the fuzzy field."""
        return self._exact.exact_patterns(
            dict(self._floors(MAJORITY_THRESHOLD).collect())
        )

    def accept_crowded(
        self, oversized: Blocks, with_self: bool, above: float = MAJORITY_THRESHOLD
    ) -> DataFrame:
        """Match on covering keys, then run a similarity join only as wide as the uncovered patterns require.

        Models tend to accept a pair on name similarity alone, which no blocking key can cover.
        """
        lower_bounds = dict(self._floors(above).collect())
        min_searchable = (
            LOWEST_SEARCHABLE_SIMILARITY if self._grades_by_edits else np.inf
        )
        unsearchable_patterns = [
            bits for bits, bound in lower_bounds.items() if bound < min_searchable
        ]
        keys = self.keys_for(
            oversized, self._exact.exact_patterns(unsearchable_patterns)
        )
        key_masks = [self._exact.bits_of(key) for key in keys]
        block_mask = self._exact.bits_of(oversized.common_fields)
        patterns = (bits for bits in lower_bounds if bits & block_mask == block_mask)
        uncovered_bounds = [
            lower_bounds[bits]
            for bits in patterns
            if all(bits & mask != mask for mask in key_masks)
        ]
        if not uncovered_bounds:
            return self.accept(oversized.narrowed(keys), with_self, above)

        key_matches = self.accept(
            oversized.narrowed([*keys, (self._graded,)]), with_self, above
        )
        fuzzy_pairs = near_pairs(oversized, self._graded, min(uncovered_bounds)).filter(
            ~reduce(or_, map(shares_key, keys))
        )
        columns = ["score", "bits", *oversized.pair_columns]
        return key_matches.select(columns).union(
            _filter_by_score(self._look_up(fuzzy_pairs), above).select(columns)
        )

    def best_offers(self, blocks: Blocks, name: str) -> DataFrame:
        """Return each left record's best candidate, stopping at its first ``SCORE_LEVELS`` hit in oversized blocks."""

        def select_best(matches: DataFrame) -> DataFrame:
            return best_offers(matches, blocks.id_column, name)

        results, pending = [], blocks
        for threshold in SCORE_LEVELS:
            if not pending.is_crowded:
                results.append(select_best(self.accept(pending, with_self=False)))
                break
            regular, oversized = pending.split_crowded()
            matched = checkpoint(
                select_best(
                    self.accept_crowded(oversized, with_self=False, above=threshold)
                )
            )
            results += [select_best(self.accept(regular, with_self=False)), matched]
            unmatched = checkpoint(
                oversized.left.join(matched, blocks.id_column, "left_anti")
            )
            pending = blocks.with_sides([unmatched, oversized.right])
        return reduce(DataFrame.union, results)

    @property
    def _graded(self) -> str:
        (name,) = self.comparison.comparators
        return name

    @property
    def _grades_by_edits(self) -> bool:
        return self.comparison.comparators[self._graded] is edit_similarity

    @property
    def _exact(self) -> Comparison:
        return Comparison(self.comparison.exact_fields)

    @cached_property
    def _cuts(self) -> list[float]:
        return self.model.cut_points(f"cmp_{self._graded}")

    @property
    def _n_patterns(self) -> int:
        return 1 << len(self._exact.fields)

    @property
    def _n_cells(self) -> int:
        return self._n_patterns * (len(self._cuts) + 1)

    @cached_property
    def _cells(self) -> DataFrame:
        """Lookup table of predictions per ``cell``: an exact-field pattern and a similarity bucket above ``floor``."""
        edges = f"array({', '.join(f'{edge}D' for edge in [0.0, *self._cuts, 1.0])})"
        bucket = f"int(id DIV {self._n_patterns})"
        cells = (
            SparkSession.active()
            .range(self._n_cells)
            .selectExpr(
                "id AS cell",
                f"id % {self._n_patterns} AS bits",
                f"{edges}[{bucket}] AS floor",
                f"{edges}[{bucket} + 1] AS cmp_{self._graded}",
            )
        )
        scored = self.model.score(self._exact.spell_out(cells))
        return checkpoint(
            scored.selectExpr(
                "cell", "bits AS exact_bits", "floor", "match_score", "prediction"
            )
        )

    def _floors(self, above: float) -> DataFrame:
        """Return the minimum similarity required by each pattern whose score can exceed ``above``."""
        return (
            self._cells.filter(col("match_score") > above)
            .groupBy("exact_bits")
            .agg(F.min("floor").alias("floor"))
        )

    def _looks_up(self, blocks: Blocks) -> bool:
        return (
            self.model.forest is not None
            and blocks.workload.n_pairs > blocks.tuning.worth_tabulating
        )

    def _look_up(self, pairs: DataFrame) -> DataFrame:
        bucket = " + ".join(
            [
                "0L",
                *(f"IF(cmp_{self._graded} > {split}D, 1, 0)" for split in self._cuts),
            ]
        )
        cell = expr(f"({bucket}) * {self._n_patterns}") + self._exact.identical_bits()
        predictions = broadcast_if_small(
            self._cells.select("cell", "match_score", "prediction"), self._n_cells, 32
        )
        return (
            self.comparison.compare(pairs)
            .withColumn("cell", with_pushdown_barrier(cell))
            .join(predictions, "cell")
        )

    def _screen(self, blocks: Blocks, above: float) -> PairPrefilter | None:
        """Return a prefilter that passes every pair whose score exceeds ``above``, or None if not worth the cost.

        Non-matches mostly agree on low-cardinality fields, and with only those the model requires similar strings.
        A pair must therefore either agree on a more selective field or have strings that share most of their letters.
        """
        workload = blocks.workload
        if (
            not self._shifts
            or workload.n_pairs <= blocks.tuning.worth_screening * workload.n_rows
        ):
            return None
        lower_bounds = dict(self._floors(above).collect())
        n_distinct = blocks.left.agg(
            *(approx_count_distinct(name, 0.2).alias(name) for name in self._shifts)
        ).first()

        def min_similarity_without(fields: set[str]) -> float:
            mask = self._exact.bits_of(fields)
            return min(
                (bound for bits, bound in lower_bounds.items() if not bits & mask),
                default=1.0,
            )

        selective_fields = set(self._shifts)
        if not min_similarity_without(selective_fields):
            return None
        for name in sorted(
            self._shifts,
            key=lambda name: (name not in blocks.common_fields, n_distinct[name]),
        ):
            if (
                min_similarity_without(selective_fields - {name})
                >= LOWEST_SEARCHABLE_SIMILARITY
            ):
                selective_fields.remove(name)
        condition = f"{self._any_alike(selective_fields)} OR {_similarity_prefilter_sql(min_similarity_without(selective_fields))}"
        # Cast to double to avoid an integer overflow check on every pair.
        length = f"double(coalesce(length({self._graded}), 0))"
        return self._on_fine_digests(
            condition,
            [("_length", length), ("_letters", letter_bitmask_sql(self._graded))],
        )

    def _within_reach(self, pairs: DataFrame, above: float) -> DataFrame:
        """Drop pairs below their pattern's minimum similarity, using a cheap bounded edit distance."""
        return (
            pairs.withColumn("exact_bits", self._exact.identical_bits())
            .join(
                broadcast_if_small(self._floors(above), self._n_patterns), "exact_bits"
            )
            .filter(f"floor = 0 OR {meets_similarity_sql(self._graded, 'floor')}")
            .drop("exact_bits", "floor")
        )


def _similarity_prefilter_sql(min_similarity: float) -> str:
    """SQL for whether two texts may reach an edit similarity, by their ``_length`` and ``_letters``.

    Each character of the longer text costs an edit unless it is kept, and a letter that one text lacks cannot be.
    """
    overlap_bounds = (
        f"_length_{a} - bit_count(_letters_{a} & ~_letters_{b})"
        for a, b in [(1, 2), (2, 1)]
    )
    # The tolerance guards against floating-point rounding errors.
    return f"least({', '.join(overlap_bounds)}) >= {min_similarity - 1e-9}D * greatest(_length_1, _length_2)"


def _filter_by_score(scored: DataFrame, above: float) -> DataFrame:
    return scored.filter(col("match_score") > above).withColumnRenamed(
        "match_score", "score"
    )
