"""The supervised match model: bagged decision trees (Breiman, 1996) trained on the scores of labelled pairs."""

import hashlib
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod

from idweave.functions.barriers import with_pushdown_barrier
from idweave.runtime import checkpoint

N_TREES = 25
DEFAULT_SEED = 412

# Spark's maximum supported tree depth, used to approximate unpruned trees.
MAX_DEPTH = 30

TRAINING_ROWS_PER_TASK = 25_000
MIN_TRAINING_TASKS = 4

# Above this threshold, the task count scales with the square root of the number of examples.
_PROPORTIONAL_TASKS = 8

# Average copies of each distinct example that a task needs to justify the cost of shuffling its histograms.
_COPIES_PER_TASK = 5


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        expr(f"array({', '.join(f'coalesce(`{name}`, 0D)' for name in features)})")
    )


@dataclass(frozen=True)
class MatchModel:
    """A fitted forest and its ordered feature columns. ``forest`` is None if the training set was empty."""

    features: tuple[str, ...]
    forest: RandomForestClassificationModel | None

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``match_score`` (mean match probability across trees) and ``prediction``; null without a forest."""
        if self.forest is None:
            scored = pairs.withColumn("match_score", lit(None).cast("double"))
        else:
            votes = self.forest.transform(
                pairs.withColumn("_features", _feature_vector(self.features))
            )
            probability = vector_to_array(col("_votes"))[1] / self.forest.getNumTrees
            scored = votes.select(
                *pairs.columns, with_pushdown_barrier(probability).alias("match_score")
            )
        return scored.withColumn("prediction", expr("int(match_score > 0.5)"))

    def importances(self) -> list[float | None]:
        """Return the normalized impurity-based importance of each feature; all None without a forest."""
        return (
            self.forest.featureImportances.toArray().tolist()
            if self.forest
            else [None] * len(self.features)
        )

    def digest(self) -> str:
        """Return a hash of the features and trees that is stable across save and load."""
        # Skip the first line, which contains the model's randomly generated UID.
        trees = self.forest.toDebugString.partition("\n")[2] if self.forest else ""
        return hashlib.sha256(f"{self.features}{trees}".encode()).hexdigest()

    def cut_points(self, feature: str) -> list[float]:
        """Return a feature's distinct split thresholds, sorted. Each split tests ``value <= threshold``."""
        split_pattern = rf"feature {self.features.index(feature)} <= ([^)]+)\)"
        return sorted(
            set(
                map(
                    float,
                    re.findall(
                        split_pattern, self.forest.toDebugString if self.forest else ""
                    ),
                )
            )
        )


def _training_tasks(n_rows: int, n_distinct: int) -> int:
    """Choose a number of training tasks that bounds the histogram shuffle.

    Each task shuffles one histogram per node, and an unpruned tree has up to two nodes per distinct example,
    so tasks times distinct examples is capped at a fixed multiple of the row count.
    The result is independent of cluster size because partitioning determines the bootstrap samples.
    """
    linear_tasks = n_rows // TRAINING_ROWS_PER_TASK
    max_tasks = n_rows // (_COPIES_PER_TASK * n_distinct)
    return max(
        MIN_TRAINING_TASKS,
        min(linear_tasks, math.isqrt(_PROPORTIONAL_TASKS * linear_tasks), max_tasks),
    )


def train(
    examples: DataFrame,
    features: Sequence[str],
    seed: int = DEFAULT_SEED,
    n_trees: int = N_TREES,
) -> MatchModel:
    """Fit a model to pairs with ``is_match`` 0 or 1. Missing scores are treated as 0.

    Each tree bootstraps individual rows from the full training set. Examples are first counted and then
    repartitioned deterministically by value, so the model does not depend on input order or partitioning.
    """
    columns = [*features, "is_match"]
    counts = checkpoint(
        examples.fillna(0, list(features)).groupBy(*columns).agg(count("*").alias("n"))
    )
    n_rows, n_distinct = counts.agg(F.sum("n"), count("*")).first()
    if not n_rows:
        return MatchModel(tuple(features), None)

    n_tasks = _training_tasks(n_rows, n_distinct)
    training_df = (
        counts.withColumn("hand", expr(f"explode(sequence(1, least(n, {n_tasks})))"))
        .repartitionById(
            n_tasks, pmod(F.hash(*columns) + col("hand"), lit(n_tasks)).cast("int")
        )
        .sortWithinPartitions(*columns)
        .withColumn("copy", expr(f"explode(sequence(hand, n, {n_tasks}))"))
        .select(
            _feature_vector(features).alias(
                "_features", metadata={"ml_attr": {"num_attrs": len(features)}}
            ),
            # Declare both classes so the raw prediction has two entries even if the training set has only one class.
            col("is_match").alias(
                "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
            ),
        )
    )
    classifier = RandomForestClassifier(
        featuresCol="_features",
        rawPredictionCol="_votes",
        probabilityCol="",
        predictionCol="",
        numTrees=n_trees,
        featureSubsetStrategy="all",
        maxDepth=MAX_DEPTH,
        cacheNodeIds=True,
        seed=seed,
    )
    return MatchModel(tuple(features), classifier.fit(training_df))
