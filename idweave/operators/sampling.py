"""Deterministic sampling and splitting. Results depend on the seed and row keys, never on row order."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from idweave.functions.chance import (
    oversampled_size,
    random_below,
    random_bits,
    random_fraction,
)
from idweave.operators.ordering import with_row_number
from idweave.runtime import broadcast_if_small, create_small_table


def draw_with_replacement(
    df: DataFrame, key: str, n_draws: int, seed: int
) -> DataFrame:
    """Sample ``n_draws`` rows with replacement, numbered by ``draw_no``. ``key`` must be unique and numeric."""
    # Sort and number only the keys, then join the sampled keys back to the wide rows.
    keys, n_rows = with_row_number(df.select(key), [key], "_position")
    draws = df.sparkSession.range(1, n_draws + 1).toDF("draw_no")
    draws = draws.withColumn(
        "_position", random_below(max(n_rows, 1), seed, "draw", "draw_no") + 1
    )
    sampled_keys = keys.join(broadcast_if_small(draws, n_draws), "_position").select(
        "draw_no", key
    )
    return df.join(broadcast_if_small(sampled_keys, n_draws), key).select(
        "draw_no", *df.columns
    )


def draw_without_replacement(
    df: DataFrame, key: Sequence[str], n_draws: int, seed: int
) -> DataFrame:
    """Sample ``n_draws`` rows without replacement (all rows if fewer), numbered in random order by ``draw_no``."""
    random_value = random_fraction(seed, "draw", *key)
    # The sample is the rows with the lowest random values, so prefilter to avoid sorting the whole table.
    candidates = df.filter(
        random_value < oversampled_size(n_draws) / max(df.count(), 1)
    )
    ranked, _ = with_row_number(candidates, [random_value, *key], "draw_no")
    return ranked.filter(col("draw_no") <= n_draws)


def split_within_classes(
    df: DataFrame,
    label_col: str,
    key: Sequence[str],
    train_fraction: Fraction,
    seed: int,
) -> DataFrame:
    """Add a stratified ``split_name``: ``train`` for ``train_fraction`` of each class, otherwise ``validation``.

    Training counts are exact, rounded up. ``label_col`` must have low cardinality.
    Also adds ``class_size`` and ``class_train``.
    """
    ranked, _ = with_row_number(
        df, [label_col, random_bits(seed, "stratify", *key), *key], "_position"
    )
    class_ranges = (
        ranked.groupBy(label_col).agg(F.min("_position"), count("*")).collect()
    )
    classes = create_small_table(
        df.sparkSession,
        [
            (value, start, size, math.ceil(size * train_fraction))
            for value, start, size in class_ranges
        ],
        f"_class {dict(df.dtypes)[label_col]}, _start long, class_size long, class_train long",
    )
    return (
        ranked.join(
            broadcast_if_small(classes, len(class_ranges)),
            col(label_col).eqNullSafe(col("_class")),
        )
        .withColumn(
            "split_name",
            expr("IF(_position - _start < class_train, 'train', 'validation')"),
        )
        .drop("_position", "_class", "_start")
    )
