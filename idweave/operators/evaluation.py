"""Evaluation of predictions against labels on held-out pairs.

Splits and folds are assigned per block, not per pair. Each record is in one block, so none leaks across splits.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from idweave.functions.chance import random_below, random_choice
from idweave.operators.classifier import train
from idweave.runtime import run_concurrently

SPLIT_CHANCES = {"train": 0.70, "test": 0.15, "validation": 0.15}
N_FOLDS = 5
CONFUSION = ("tp", "fp", "fn", "tn")


def random_split(seed: int, *key_columns: str) -> Column:
    """Assign each row to ``train``, ``test`` or ``validation``. Rows with the same key get the same split."""
    return random_choice(SPLIT_CHANCES, seed, "split", *key_columns)


def predict_out_of_fold(
    examples: DataFrame,
    features: Sequence[str],
    block_column: str,
    seed: int,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Add ``fold_no``, plus ``match_score`` and ``prediction`` from a model trained on the other folds."""
    folds_df = examples.withColumn(
        "fold_no", (random_below(n_folds, seed, "fold", block_column) + 1).cast("int")
    )

    def predict_fold(fold_no: int) -> DataFrame:
        model = train(folds_df.filter(f"fold_no != {fold_no}"), features, seed)
        return model.score(folds_df.filter(f"fold_no = {fold_no}"))

    predictions = run_concurrently(
        examples.sparkSession, *(partial(predict_fold, i + 1) for i in range(n_folds))
    )
    return reduce(DataFrame.unionByName, predictions)


def confusion_aggregates() -> list[Column]:
    """Return ``CONFUSION`` aggregates over ``prediction`` and ``is_match``. A null prediction is a non-match."""
    predicted = col("prediction").eqNullSafe(1)
    actual = col("is_match") == 1
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return [
        count_if(condition).alias(name)
        for condition, name in zip(conditions, CONFUSION)
    ]


def confusion_counts(predictions: DataFrame, groups: DataFrame) -> DataFrame:
    """Return confusion matrix counts for each row of ``groups``, with zeros for groups that have no pairs."""
    counts = predictions.groupBy(*groups.columns).agg(*confusion_aggregates())
    return groups.join(counts, groups.columns, "left").fillna(0, list(CONFUSION))


def with_quality(counts: DataFrame) -> DataFrame:
    """Add ``match_precision``, ``match_recall`` and ``f1`` to confusion counts; each is null if undefined."""
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS match_precision",
        "try_divide(tp, tp + fn) AS match_recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def leave_one_out_errors(label_counts: DataFrame) -> DataFrame:
    """Add the leave-one-out ``fp``, ``fn`` and ``error_rate`` of a majority vote within each group.

    Leaving a pair out only decrements its own class count, so no refitting is needed. A tie is a non-match.
    """
    errors = label_counts.selectExpr(
        "*",
        "IF(n_match > n_nonmatch - 1, n_nonmatch, 0) AS fp",
        "IF(n_match - 1 > n_nonmatch, 0, n_match) AS fn",
    )
    return errors.selectExpr("*", "(fp + fn) / (n_match + n_nonmatch) AS error_rate")
