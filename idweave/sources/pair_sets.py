"""Pair set persistence: labelled pairs stored with the records and field frequencies needed to reuse them."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idweave.runtime import run_concurrently
from idweave.sources import datasets


@dataclass(frozen=True)
class PairSets:
    """Records, scored pairs with labels, and field frequencies; a ``pair_set`` column in each identifies the set."""

    records: DataFrame
    pairs: DataFrame
    frequencies: DataFrame

    def only(self, pair_set: str) -> "PairSets":
        """Filter all tables to a single pair set."""
        return PairSets(
            *(
                getattr(self, name).filter(col("pair_set") == pair_set)
                for name in _TABLE_NAMES
            )
        )

    def record_table(self, record_set: str) -> DataFrame:
        """Return the records from one source, such as one side of a pair set that links two tables."""
        return self.records.filter(col("record_set") == record_set)


_TABLE_NAMES = [field.name for field in fields(PairSets)]


def save_pair_sets(sets: PairSets, path: str) -> None:
    """Save all three tables atomically as one version, so that readers never see a partial write."""
    spark = sets.pairs.sparkSession
    with datasets.new_version(spark, path) as folder:
        run_concurrently(
            spark,
            *(
                partial(getattr(sets, name).write.parquet, f"{folder}/{name}")
                for name in _TABLE_NAMES
            ),
        )


def load_pair_sets(spark: SparkSession, path: str) -> PairSets:
    """Load the latest version without reading the source tables it was built from."""
    folder = datasets.current_version(spark, path)
    return PairSets(*(spark.read.parquet(f"{folder}/{name}") for name in _TABLE_NAMES))
