"""Exact counts of candidate pairs by comparison pattern, without enumerating the pairs of crowded blocks.

Weights depend only on the pattern, so histograms, thresholds and parameter estimates all need
only this table, which has at most 2^n rows for n fields.

Regular blocks are joined and counted directly. In a crowded block nearly every pair is a non-match that shares
only frequent values, such as a sex, a county or a common surname. Those pairs are counted from group sizes.
Only pairs that share a rare value are generated. A value is frequent if it occurs in more than sqrt(N) of a
block's N profiles, so the number of generated pairs grows as N^1.5 rather than N^2.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from idweave.operators.blocking import Blocks
from idweave.operators.comparison import Comparison
from idweave.operators.copies import profile_blocks, record_pair_count
from idweave.operators.lookup import lookup
from idweave.operators.near_copies import mask_singleton_values
from idweave.operators.text_joins import declared_join
from idweave.runtime import checkpoint, run_concurrently

# Grouping columns for per-record or per-profile counts: the side, the record or profile id, and its number of copies.
_PROFILE_COLUMNS = ("side", "holder", "copies")

# Inclusion-exclusion multiplies the row count with every field, so re-aggregate after this many fields.
_FIELDS_PER_PASS = 6

# Subsets grow the same way. After the first pass, prune those that no pair shares at intervals of this many fields.
_FIELDS_PER_PRUNING = 2


def pattern_counts(blocks: Blocks, comparison: Comparison) -> DataFrame:
    """Return one row per observed pattern: ``bits``, ``pattern``, its scores as 0 or 1, and ``n_pairs``."""
    first, *rest = _PatternCounter(comparison).parts(blocks)
    return comparison.spell_out(
        _sum_pair_counts(reduce(DataFrame.unionByName, rest, first)) if rest else first
    )


def compute_pattern_coverage(blocks: Blocks, comparison: Comparison) -> DataFrame:
    """For two tables, return each pattern's ``bits``, ``n_pairs``, and record counts ``n_left`` and ``n_right``."""
    partial_counts = (
        df.drop("holder")
        for df in _PatternCounter(comparison, _PROFILE_COLUMNS).parts(blocks)
    )
    return (
        reduce(DataFrame.unionByName, partial_counts)
        .groupBy("bits")
        .agg(
            expr("sum(n_pairs) FILTER (WHERE side = 1) AS n_pairs"),
            expr("sum(copies) FILTER (WHERE side = 1) AS n_left"),
            expr("sum(copies) FILTER (WHERE side = 2) AS n_right"),
        )
    )


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    keys = [name for name in counts.columns if name != "n_pairs"]
    return (
        counts.groupBy(*keys)
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .filter("n_pairs != 0")
    )


@dataclass(frozen=True)
class _PatternCounter:
    """Computes ``n_pairs`` grouped by ``bits`` and the ``by`` columns, which are ``_PROFILE_COLUMNS`` or empty."""

    comparison: Comparison
    by: Sequence[str] = ()

    def parts(self, blocks: Blocks) -> list[DataFrame]:
        """Return counts as one DataFrame for all blocks, or one each for the regular and the crowded blocks."""
        # A comparator with no declared join must be evaluated on every pair.
        if not blocks.is_crowded or not all(
            map(declared_join, self.comparison.comparators.values())
        ):
            return [self._of_listed(blocks)]
        regular, crowded = blocks.split_crowded()
        spark = blocks.left.sparkSession
        return run_concurrently(
            spark, partial(self._of_listed, regular), partial(self._of_crowded, crowded)
        )

    def _of_listed(self, blocks: Blocks) -> DataFrame:
        pairs = self.comparison.compare(blocks.pairs()).selectExpr(
            "*", "1L AS copies_1", "1L AS copies_2"
        )
        return self._count(pairs, lit(1), blocks.id_column)

    def _count(self, pairs: DataFrame, n_pairs: Column, id_column: str) -> DataFrame:
        unpivot_sql = f"stack(2, 1, {id_column}_1, copies_1, 2, {id_column}_2, copies_2) AS ({', '.join(_PROFILE_COLUMNS)})"
        return _sum_pair_counts(
            pairs.select(
                *([expr(unpivot_sql)] if self.by else []),
                "bits",
                n_pairs.alias("n_pairs"),
            )
        )

    def _of_crowded(self, crowded: Blocks) -> DataFrame:
        """Count the patterns in crowded blocks by summing baseline counts and signed corrections.

        The baseline counts every pair as if it agreed on frequent values only. Each correction subtracts pairs with
        additional agreements from the pattern they were counted under and adds them to a more accurate one.
        """
        comparison = self.comparison
        block_fields = crowded.common_fields
        bits = {
            name: comparison.bit(name)
            for name in comparison.fields
            if name not in block_fields
        }
        # The steps below assume that identical values agree, so null out values that do not match themselves.
        matchable_values = {
            name: when(comparator(col(name), col(name)) >= comparison.cutoff, col(name))
            for name, comparator in comparison.comparators.items()
            if name not in block_fields
        }
        crowded = crowded.with_sides(
            [side.withColumns(matchable_values) for side in crowded.sides]
        )
        profiles = _with_frequent(
            profile_blocks(
                mask_singleton_values(crowded, comparison), comparison.fields
            ),
            bits,
        )

        def compute_deltas(
            pairs: DataFrame, old_bits_sql: str, new_bits_sql: str
        ) -> DataFrame:
            deltas = pairs.withColumn("identical", comparison.identical_bits())
            deltas = deltas.selectExpr(
                "*", f"stack(2, {old_bits_sql}, -1, {new_bits_sql}, 1) AS (bits, sign)"
            )
            return self._count(
                deltas, col("sign") * record_pair_count(profiles), "profile"
            )

        def correct_for_rare_values() -> DataFrame:
            rare_flags = {
                f"rare_{name}": expr(f"IF(frequent & {bit} = 0, true, NULL)")
                for name, bit in bits.items()
            }
            flagged = profiles.with_sides(
                [side.withColumns(rare_flags) for side in profiles.sides]
            )
            pairs = flagged.narrowed(list(zip(bits, rare_flags))).pairs(with_self=True)
            return compute_deltas(
                pairs,
                f"identical & (frequent_1 | {comparison.bits_of(block_fields)})",
                "identical",
            )

        def correct_for_fuzzy_matches(
            name: str, earlier_fields: Sequence[str]
        ) -> DataFrame:
            pairs = declared_join(comparison.comparators[name])(
                profiles, name, comparison.cutoff
            )
            compared = comparison.compare(pairs).withColumnRenamed("bits", "agreed")
            old_mask, new_mask = (
                comparison.bits_of(names)
                for names in (earlier_fields, [*earlier_fields, name])
            )
            return compute_deltas(
                compared,
                f"identical | (agreed & {old_mask})",
                f"identical | (agreed & {new_mask})",
            )

        steps = [
            partial(self._from_group_sizes, profiles, bits),
            *([correct_for_rare_values] if bits else []),
        ]
        steps += [
            partial(correct_for_fuzzy_matches, name, list(matchable_values)[:i])
            for i, name in enumerate(matchable_values)
        ]
        return _sum_pair_counts(
            reduce(
                DataFrame.unionByName,
                run_concurrently(crowded.left.sparkSession, *steps),
            )
        )

    def _from_group_sizes(self, profiles: Blocks, bits: dict[str, int]) -> DataFrame:
        """Count all pairs by the fields in which they share a frequent value.

        Grouping by a subset of a profile's frequent values gives the number of pairs that share at least that subset.
        Inclusion-exclusion converts this to the number that share exactly that subset.
        """
        block_fields = profiles.common_fields
        agg_exprs = (
            f"approx_count_distinct(IF(frequent & {bit} != 0, {name}, NULL))"
            for name, bit in bits.items()
        )
        cardinalities = dict(
            zip(bits, profiles.left.selectExpr(*agg_exprs, "count(*)").first())
        )
        # Process high-cardinality fields first, since they are the most selective.
        bits = {
            name: bits[name]
            for name in sorted(bits, key=cardinalities.get, reverse=True)
            if cardinalities[name]
        }
        subsets = shared_subsets(profiles, bits, self.by)
        side_counts = (
            expr(f"sum(IF(side = {side}, size, 0)) AS n_{side}") for side in (1, 2)
        )
        group_sizes = subsets.groupBy("bits", "shared").agg(*side_counts)

        if profiles.right is None:
            counts = group_sizes.selectExpr("bits", "n_1 * (n_1 - 1) DIV 2 AS n_pairs")
        elif self.by:
            joined = lookup(subsets, group_sizes, ["bits", "shared"])
            counts = joined.selectExpr(
                *self.by, "bits", "size * IF(side = 1, n_2, n_1) AS n_pairs"
            )
        else:
            counts = group_sizes.selectExpr("bits", "n_1 * n_2 AS n_pairs")

        for bit_batch in batched(bits.values(), _FIELDS_PER_PASS):
            counts = _sum_pair_counts(counts)
            for bit in bit_batch:
                # Pairs that share this field's value were also counted under the subset without it, so subtract them.
                dropped_sql = f"explode(IF(bits & {bit} = 0, array(0), array(0, {bit}))) AS dropped"
                signed_exprs = (
                    "bits - dropped AS bits",
                    "IF(dropped = 0, n_pairs, -n_pairs) AS n_pairs",
                )
                counts = counts.selectExpr("*", dropped_sql).selectExpr(
                    *self.by, *signed_exprs
                )
        return counts.withColumn(
            "bits", col("bits") + self.comparison.bits_of(block_fields)
        )


def _with_frequent(profiles: Blocks, bits: dict[str, int]) -> Blocks:
    """Add ``frequent`` to each profile: a bitmask of the fields whose value is frequent in its block.

    Values are counted by hash. A collision can only cause a rare value to be treated as frequent, which is harmless.
    """
    block_fields_sql = ", ".join(profiles.common_fields)
    # The sentinel entry with bit = 0 counts the whole block.
    hashes = [
        "0L, 0L",
        *(
            f"{bit}L, nvl2({name}, xxhash64({name}), NULL)"
            for name, bit in bits.items()
        ),
    ]
    unpivot_exprs = (
        f"xxhash64({block_fields_sql}) AS block",
        f"stack({len(hashes)}, {', '.join(hashes)}) AS (bit, value)",
    )
    unpivoted = [
        side.selectExpr("profile", f"{i} AS side", *unpivot_exprs).filter(
            "value IS NOT NULL"
        )
        for i, side in enumerate(profiles.sides)
    ]
    n_pairs = expr(
        f"double(count_if(side = 0)) * count_if(side = {len(unpivoted) - 1}) AS n_pairs"
    )
    sizes = (
        reduce(DataFrame.union, unpivoted)
        .groupBy("block", "bit", "value")
        .agg(n_pairs, count("*").alias("n_holders"))
    )
    sizes = checkpoint(
        sizes.filter(col("n_pairs") > 2 * profiles.tuning.affordable * col("n_holders"))
    )
    thresholds = sizes.filter("bit = 0").selectExpr(
        "block", "sqrt(n_pairs) AS rare_up_to"
    )
    frequent_values = checkpoint(
        sizes.join(thresholds, "block").filter("bit != 0 AND n_pairs > rare_up_to")
    )

    def add_frequent_mask(side: DataFrame, values: DataFrame) -> DataFrame:
        matched = lookup(
            values,
            frequent_values,
            ["block", "bit", "value"],
            "left_semi",
            counted_in="n_holders",
        )
        masks = matched.groupBy("profile").agg(bit_or("bit").alias("frequent"))
        return checkpoint(side.join(masks, "profile", "left").fillna(0, ["frequent"]))

    steps = (
        partial(add_frequent_mask, *args) for args in zip(profiles.sides, unpivoted)
    )
    return profiles.with_sides(run_concurrently(profiles.left.sparkSession, *steps))


def shared_subsets(
    profiles: Blocks, bits: dict[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Enumerate subsets (``bits``) of frequent values, with each group's ``shared`` values, ``side`` and ``size``.

    Subsets are built a few fields at a time, in the order of ``bits``. A subset that no pair shares is pruned, since
    no pair can share a superset of it (Apriori; Agrawal and Srikant, 1994). ``by`` lists additional grouping columns.
    """
    block_fields = profiles.common_fields
    group_columns = list(dict.fromkeys(["side", *by]))

    def mask_values(mask_column: str, names: Sequence[str]) -> dict[str, Column]:
        return {
            name: expr(f"IF({mask_column} & {bits[name]} != 0, {name}, NULL)")
            for name in names
        }

    def prune_subsets(df: DataFrame, processed_fields: Sequence[str]) -> DataFrame:
        # A hash collision can only retain a subset that no pair shares, which is harmless.
        df = checkpoint(
            df.withColumn("subset", xxhash64("bits", *block_fields, *processed_fields))
        )
        has_pair = expr(
            "sum(size) > 1" if profiles.right is None else "min(side) < max(side)"
        )
        shared = (
            df.groupBy("subset")
            .agg(count("*").alias("count"), has_pair.alias("has_pair"))
            .filter("has_pair")
        )
        return lookup(
            df, checkpoint(shared), ["subset"], "left_semi", counted_in="count"
        )

    fields = list(bits)
    initial_exprs = ("profile AS holder", "copies AS size", "0L AS bits")
    sides = (
        side.selectExpr("*", *initial_exprs, f"{i} AS side")
        for i, side in enumerate(profiles.sides, start=1)
    )
    subsets = reduce(DataFrame.unionByName, sides).withColumns(
        mask_values("frequent", fields)
    )
    for start, end in pairwise(
        [0, *range(_FIELDS_PER_PASS, len(fields), _FIELDS_PER_PRUNING), len(fields)]
    ):
        groups = (prune_subsets(subsets, fields[:start]) if start else subsets).groupBy(
            *group_columns, *block_fields, *fields, "bits"
        )
        subsets = groups.agg(F.sum("size").alias("size"))
        for name in fields[start:end]:
            subset_masks_sql = (
                f"IF({name} IS NULL, array(bits), array(bits, bits | {bits[name]}))"
            )
            subsets = subsets.withColumn("bits", explode(expr(subset_masks_sql)))
        subsets = subsets.withColumns(mask_values("bits", fields[start:end]))
    return subsets.select(
        *group_columns, "bits", struct(*block_fields, *fields).alias("shared"), "size"
    )
