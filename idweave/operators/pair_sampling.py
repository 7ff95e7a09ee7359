"""Sample random candidate pairs without enumerating every pair in an oversized block."""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from idweave.functions.chance import oversampled_size, random_below, random_fraction
from idweave.operators.blocking import Blocks, with_side_suffix
from idweave.operators.census import pattern_counts
from idweave.operators.comparison import Comparison
from idweave.operators.copies import RecordSet
from idweave.operators.lookup import lookup
from idweave.operators.matching import MatchRule
from idweave.operators.near_copies import mask_singleton_values
from idweave.operators.ordering import with_row_number
from idweave.runtime import broadcast_if_small, checkpoint, create_small_table

# Enumerating this many pairs per record costs about as much as the sort required for rejection sampling.
COMMON_PAIRS_PER_RECORD = 4


def sample_blocks(blocks: Blocks, n_buckets: int, seed: int) -> Blocks:
    """Randomly sample about one in ``n_buckets`` pairs.

    Records are hashed into buckets by id and only paired within a bucket. Pairs are selected with equal probability
    and are pairwise independent, so proportions have no more variance than in a simple random sample.
    """
    if n_buckets <= 1:
        return blocks
    bucketed_sides = [
        side.withColumn(
            "lot", random_below(n_buckets, seed, f"lot {index}", blocks.id_column)
        )
        for index, side in enumerate(blocks.sides, start=1)
    ]
    return blocks.with_sides(bucketed_sides).narrowed([("lot",)])


def sample_blocks_within_error(
    blocks: Blocks, n_pairs: int, max_error: float, seed: int
) -> Blocks:
    """Downsample the ``n_pairs`` pairs so that ``max_error`` covers six standard errors of any proportion."""
    return sample_blocks(blocks, int(n_pairs / (3 / max_error) ** 2), seed)


def sample_pairs_per_pattern(
    blocks: Blocks, comparison: Comparison, per_pattern: int, seed: int
) -> DataFrame:
    """Sample ``per_pattern`` pairs from one table for each agreement pattern, or all pairs if it has fewer.

    Returns ``id1``, ``id2``, ``bits``, ``pick`` (1-based) and ``pattern_pairs``, the pattern's total pair count.
    Sampling is uniform within each pattern and deterministic for a given seed and set of records.

    Patterns with several times more pairs than there are records use rejection sampling. All other patterns, and any
    that rejection sampling left incomplete, are small enough to enumerate in full and rank by a random sort key.
    """
    pair_counts = dict(
        pattern_counts(blocks, comparison).select("bits", "n_pairs").collect()
    )
    frequent = {
        bits: n
        for bits, n in pair_counts.items()
        if n > COMMON_PAIRS_PER_RECORD * blocks.workload.n_rows
    }
    if not frequent:
        return _PatternSampler(comparison, pair_counts, per_pattern, seed).by_tickets(
            blocks
        )

    frequent_sample = checkpoint(
        _PatternSampler(comparison, frequent, per_pattern, seed).by_blind_draws(blocks)
    )
    complete = frequent_sample.filter(col("pick") == per_pattern).select("bits")
    remaining = {
        bits: pair_counts[bits]
        for bits in pair_counts.keys() - {row.bits for row in complete.collect()}
    }
    remaining_sample = _PatternSampler(
        comparison, remaining, per_pattern, seed
    ).by_tickets(blocks)
    return frequent_sample.join(complete, "bits", "left_semi").unionByName(
        remaining_sample
    )


@dataclass(frozen=True)
class PatternRule(MatchRule):
    """Accepts the pairs whose ``bits`` are among ``patterns``."""

    comparison: Comparison
    patterns: Collection[int]

    def accept(self, blocks: Blocks, with_self: bool) -> DataFrame:
        """Return the pairs that have one of the patterns, all with the same ``score``."""
        patterns_df = create_small_table(
            blocks.left.sparkSession,
            ((bits, 1.0) for bits in self.patterns),
            "bits long, score double",
        )
        compared = self.comparison.compare(blocks.pairs(with_self))
        return compared.join(
            broadcast_if_small(patterns_df, len(self.patterns)), "bits"
        )

    def acceptable_patterns(self) -> np.ndarray:
        """Return the patterns projected onto the exact fields, ignoring fields with a comparator."""
        return self.comparison.exact_patterns(self.patterns)


@dataclass(frozen=True)
class _PatternSampler:
    """Samples each pattern in ``sizes`` by keeping the pairs with the lowest random sort key (``ticket``).

    A pattern's pair count gives a cutoff above which a key is unlikely to be selected, so only about a hundred
    extra pairs are shuffled and ranked, even for a pattern with billions.
    """

    comparison: Comparison
    sizes: Mapping[int, int]
    per_pattern: int
    seed: int

    def by_tickets(self, blocks: Blocks) -> DataFrame:
        """Sample by enumerating all pairs of the patterns, using a hash of each pair's ids as its sort key."""
        pairs = self._pairs(blocks).withColumn(
            "ticket", random_fraction(self.seed, "review", "id1", "id2")
        )
        return self._winners(self._contenders(pairs))

    def by_blind_draws(self, blocks: Blocks) -> DataFrame:
        """Draw pairs uniformly by rejection sampling, using the index of a pair's first draw as its sort key.

        Records are numbered in block order. Each draw is a row number and an offset smaller than the largest block
        size, and is rejected if it crosses a block boundary. Every pair thus maps to exactly one possible draw.
        """
        (key,) = blocks.keys
        records, n_records = with_row_number(
            blocks.left.dropna(subset=list(key)), [*key, blocks.id_column], "place"
        )
        block_stats = checkpoint(
            records.groupBy(*key).agg(
                count("*").alias("size"), F.max("place").alias("last")
            )
        )
        max_offset = block_stats.agg(F.max("size")).first()[0] - 1
        n_outcomes = n_records * max_offset
        n_draws = math.ceil(
            (2 * self.per_pattern + 8) * n_outcomes / min(self.sizes.values())
        )

        draws = records.sparkSession.range(n_draws).select(
            (col("id") / float(n_outcomes)).alias("ticket"),
            (1 + random_below(n_records, self.seed, "place", "id")).alias("place"),
            (1 + random_below(max_offset, self.seed, "distance", "id")).alias(
                "distance"
            ),
        )
        block_ends = lookup(
            records.select(*key, "place"), block_stats, key, counted_in="size"
        ).select("place", "last")
        valid_draws = draws.join(block_ends, "place").filter("place + distance <= last")
        pairs = valid_draws.selectExpr(
            "ticket", "place AS place_1", "place + distance AS place_2"
        )
        for side in (1, 2):
            pairs = pairs.join(with_side_suffix(records, side), f"place_{side}")
        candidates = self._contenders(self._compared(pairs, blocks, "ticket"))
        return self._winners(
            candidates.groupBy("bits", "id1", "id2", "pattern_pairs").agg(
                F.min("ticket").alias("ticket")
            )
        )

    def _compared(
        self, pairs: DataFrame, blocks: Blocks, *extra_columns: str
    ) -> DataFrame:
        ids = (f"{blocks.id_column}_{side} AS id{side}" for side in (1, 2))
        return self.comparison.compare(pairs).selectExpr(*ids, "bits", *extra_columns)

    def _pairs(self, blocks: Blocks) -> DataFrame:
        """Return ``id1``, ``id2`` and ``bits`` for all pairs with one of the patterns; may include other pairs.

        For oversized blocks, a match rule is applied to deduplicated profiles, which are then expanded to records.
        """
        if not blocks.is_crowded:
            return self._compared(blocks.pairs(), blocks)

        fields = list(dict.fromkeys([*blocks.common_fields, *self.comparison.fields]))
        masked = mask_singleton_values(blocks, self.comparison).left
        records = RecordSet(
            masked.withColumnRenamed(blocks.id_column, "member"), fields
        )
        profiles = blocks.with_sides([records.profiles], id_column="profile")
        profile_matches = PatternRule(self.comparison, self.sizes.keys()).matches(
            profiles, with_self=True
        )
        pairs = profile_matches.select("bits", "profile_1", "profile_2")
        for side in (1, 2):
            pairs = pairs.join(
                with_side_suffix(records.memberships, side), f"profile_{side}"
            )
        pairs = pairs.filter("profile_1 != profile_2 OR member_1 < member_2")
        return pairs.selectExpr(
            "least(member_1, member_2) AS id1",
            "greatest(member_1, member_2) AS id2",
            "bits",
        )

    def _contenders(self, pairs: DataFrame) -> DataFrame:
        """Prefilter on ``ticket``, which is scaled to the expected fraction of the pattern's pairs that sort lower."""
        pair_counts = create_small_table(
            pairs.sparkSession, self.sizes.items(), "bits long, pattern_pairs long"
        )
        with_counts = pairs.join(
            broadcast_if_small(pair_counts, len(self.sizes)), "bits"
        )
        return with_counts.filter(
            col("ticket") * col("pattern_pairs") < oversampled_size(self.per_pattern)
        )

    def _winners(self, candidates: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("bits").orderBy("ticket", "id1", "id2")
        )
        return (
            candidates.withColumn("pick", rank)
            .filter(col("pick") <= self.per_pattern)
            .drop("ticket")
        )
