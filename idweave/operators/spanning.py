"""Find enough accepted pairs to compute connected components, since listing all pairs is quadratic in block size.

Even a false match rate of one in a thousand merges most of an oversized block into one component. Each record is
therefore first compared with a small random sample of its block, sized to yield a few matches. Records still outside
the block's largest component are compared with progressively larger samples. The remainder is compared exhaustively,
skipping pairs that are already connected (after Sutton, Ben-Nun and Barak, 2018). Sampling affects only the cost,
never the resulting components.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by

from idweave.functions.chance import random_fraction
from idweave.operators.blocking import Blocks
from idweave.operators.components import connected_components
from idweave.operators.lookup import lookup
from idweave.operators.matching import MatchRule
from idweave.runtime import checkpoint

# Expected matches per record in the first sample, and the growth factor of the sampling fraction.
_MATCHES_SOUGHT, _GROWTH = 3, 8

# Above this fraction, sampling saves too little over an exhaustive comparison.
_LARGEST_SHARE = 0.25


def spanning_edges(rule: MatchRule, blocks: Blocks) -> DataFrame:
    """Return edges ``a``, ``b`` between one table's unique ids, with the same connectivity as the accepted pairs."""
    if not blocks.has_crowds:
        return _pairs_to_edges(rule.accept(blocks, with_self=False), blocks.id_column)
    if len(blocks.keys) > 1:
        return reduce(
            DataFrame.union,
            (spanning_edges(rule, key_blocks) for key_blocks, _ in blocks.key_by_key()),
        )

    regular, oversized = blocks.split_crowded()
    edges = [_pairs_to_edges(rule.accept(regular, with_self=False), blocks.id_column)]
    prev_fraction = 0.0
    fraction = _MATCHES_SOUGHT / max(1.0, _estimate_matches_per_record(rule, oversized))
    if fraction > _LARGEST_SHARE:
        return edges[0].union(
            _pairs_to_edges(
                rule.accept_crowded(oversized, with_self=False), blocks.id_column
            )
        )

    def find_cross_edges(*sides: DataFrame) -> DataFrame:
        return _pairs_to_edges(
            rule.matches(blocks.with_sides(sides)).filter("component_1 != component_2"),
            "component",
        )

    rand = random_fraction(0, "spanning", blocks.id_column)
    records = oversized.left.withColumns(
        {"component": col(blocks.id_column), "is_inner": lit(False)}
    )
    while fraction <= _LARGEST_SHARE:
        new_edges = find_cross_edges(
            records.filter("NOT is_inner"),
            records.filter((rand >= prev_fraction) & (rand < fraction)),
        )
        records = _flag_largest_component(
            _merge_components(records.drop("is_inner"), new_edges),
            list(blocks.common_fields),
        )
        prev_fraction = fraction
        fraction = fraction * _GROWTH
    remaining = records.filter("NOT is_inner")
    edges += [
        records.select(blocks.id_column, "component"),
        find_cross_edges(remaining),
        find_cross_edges(remaining, records.filter("is_inner")),
    ]
    return reduce(DataFrame.union, edges)


def _pairs_to_edges(pairs: DataFrame, column: str) -> DataFrame:
    return pairs.selectExpr(f"{column}_1 AS a", f"{column}_2 AS b")


def _estimate_matches_per_record(rule: MatchRule, blocks: Blocks) -> float:
    """Estimate the mean number of matches per record from a sample small enough to compare exhaustively."""
    workload = blocks.workload
    fraction = min(
        1.0,
        math.sqrt(
            max(1, blocks.tuning.affordable) * workload.n_rows / workload.n_pairs
        ),
    )
    sample = blocks.left.filter(
        random_fraction(0, "density", blocks.id_column) < fraction
    )
    return (
        2
        * rule.accept(blocks.with_sides([sample]), with_self=False).count()
        / fraction**2
        / workload.n_rows
    )


def _merge_components(records: DataFrame, edges: DataFrame) -> DataFrame:
    merges = connected_components(edges).toDF("component", "merged")
    joined = lookup(records, merges, ["component"], "left")
    return checkpoint(
        joined.withColumn("component", coalesce("merged", "component")).drop("merged")
    )


def _flag_largest_component(records: DataFrame, block_cols: list[str]) -> DataFrame:
    """Add ``is_inner``: whether a record is in the largest component of its block."""
    sizes = records.groupBy(*block_cols, "component").count()
    largest = sizes.groupBy(*block_cols).agg(
        max_by("component", "count").alias("largest"), F.sum("count").alias("count")
    )
    joined = lookup(records, checkpoint(largest), block_cols, counted_in="count")
    return checkpoint(
        joined.withColumn("is_inner", expr("component = largest")).drop(
            "largest", "count"
        )
    )
