"""Record history for a stream, organised so that a batch reads little more than its candidate matches.

Most birth dates are read in full from sorted files; hot dates are searched through a ``MatchIndex``. A stream starts
empty, so hot dates are not known in advance. The index is therefore rebuilt whenever the batch count doubles. With
similarly sized batches, a record is indexed at most three times on average, however long the stream runs.
A date that becomes hot between rebuilds is read in full until the next one, which does not affect results.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from idweave.operators.matching import MatchRule, WeightRule
from idweave.runtime import checkpoint
from idweave.sources.layers import LayeredTable
from idweave.sources.match_index import MatchIndex


@dataclass(frozen=True)
class RecordHistory:
    """Stores comparable records with a birth date and a unique ``row_id``, for matching under a fixed ``rule``.

    Only a ``WeightRule`` is indexed. With any other rule, a batch reads all records that share its birth dates.
    """

    path: str
    schema: StructType
    rule: MatchRule

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Save a batch. Batch IDs are consecutive from 0, and a retried batch replaces its earlier attempt."""
        spark = records.sparkSession
        n_batches = batch_id + 1
        self._records.add(records, batch_id)
        if not isinstance(self.rule, WeightRule):
            return
        layer = n_batches - _floor_power_of_two(n_batches)
        if layer == 0:
            records = self._records.entries(spark, n_batches)
            MatchIndex.plan_for_rule(records, self._index_path(n_batches), self.rule)
        self.index(spark, n_batches).add(records.selectExpr("*", "1L AS copies"), layer)

    def partners(self, batch: DataFrame, n_batches: int) -> DataFrame:
        """Return candidate matches for ``batch`` from the first ``n_batches``, including all that the rule accepts."""
        spark = batch.sparkSession
        index = self.index(spark, n_batches)
        candidates = index.candidates(
            batch, self.rule, before=n_batches - _floor_power_of_two(n_batches) + 1
        )
        if candidates is None:
            return checkpoint(self._records.entries(spark, n_batches, matching=batch))
        unindexed = self._records.entries(
            spark, n_batches, matching=batch.filter(~index.holds)
        )
        return checkpoint(
            unindexed.union(
                self._records.entries_within(spark, n_batches, index.holds, candidates)
            )
        )

    def index(self, spark: SparkSession, n_batches: int) -> MatchIndex:
        """Load the index that is active after ``n_batches`` batches."""
        return MatchIndex.load(spark, self._index_path(n_batches))

    @cached_property
    def _records(self) -> LayeredTable:
        return LayeredTable(
            f"{self.path}/records", self.schema, sorted_by="dob", then_by="row_id"
        )

    def _index_path(self, n_batches: int) -> str:
        return f"{self.path}/match_index/after-{_floor_power_of_two(n_batches):09d}"


def _floor_power_of_two(n: int) -> int:
    """Return the largest power of two that does not exceed ``n``, or 0 if ``n`` is 0."""
    return (1 << n.bit_length()) // 2
