"""Tests for partitioning random forest training data. Each training task shuffles one histogram per tree node."""

from unittest.mock import Mock

import pytest
from pyspark.ml.classification import RandomForestClassifier

from idweave.operators import classifier
from idweave.plans import validation


@pytest.fixture
def training_sets(monkeypatch):
    """Mock RandomForestClassifier.fit and return a callable that lists the DataFrames passed to it."""
    monkeypatch.setattr(
        RandomForestClassifier, "fit", fit_mock := Mock(return_value=None)
    )
    return lambda: [call.args[0] for call in fit_mock.call_args_list]


def test_partitions_scale_with_sqrt_of_row_count_without_dropping_rows(
    spark, training_sets
):
    for n_rows in (200_000, 3_200_000):
        classifier.train(
            spark.range(n_rows).selectExpr(
                "id % 7 / 7 AS score", "int(id % 2) AS is_match"
            ),
            ["score"],
        )
    assert [(df.count(), df.rdd.getNumPartitions()) for df in training_sets()] == [
        (200_000, 8),
        (3_200_000, 32),
    ]


def test_histogram_size_grows_at_most_linearly_with_rows_as_cardinality_increases(
    spark, training_sets
):
    def estimate_histogram_size(n_rows, n_distinct):
        examples_df = spark.range(n_rows).selectExpr(
            f"id % {n_distinct} / {n_distinct} AS x", "int(id % 2) AS is_match"
        )
        classifier.train(examples_df, ["x"])
        training_df = training_sets()[-1]
        duplicate_counts_df = (
            training_df.groupBy(training_df.columns).count().groupBy("count").count()
        )
        assert duplicate_counts_df.collect() == [(n_rows // n_distinct, n_distinct)]
        assert training_df.rdd.getNumPartitions() > classifier.MIN_TRAINING_TASKS
        return training_df.rdd.getNumPartitions() * n_distinct

    assert estimate_histogram_size(800_000, 16_000) <= 4 * estimate_histogram_size(
        200_000, 5000
    )


def test_model_refresh_limits_partition_count_for_every_fit(
    spark, odd_dir, training_sets, monkeypatch
):
    monkeypatch.setattr(classifier, "TRAINING_ROWS_PER_TASK", 1)
    validation.refresh_match_model(spark, odd_dir)
    assert len(training_sets()) == 7
    assert all(
        df.rdd.getNumPartitions() ** 2 <= 8 * df.count() for df in training_sets()
    )
