"""Blocking index over a store's hot birth dates, so that matching one record does not scan every record of its date.

A placeholder date may account for a third of the store and appear in nearly every batch. Each stored record with a hot
date is therefore indexed under a few narrower blocking keys, at least one of which every acceptable pair shares. Each
entry also stores the record's digest, which filters out most non-matches under a key before their records are fetched.

Weights drift as a store grows. The keys are planned for a lower threshold than the one in use, and their coverage of
the rule is verified before each search. If that fails, the dates are read in full, so the index never misses a link.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr

from idweave.operators.blocking import Blocks, Key, PairPrefilter
from idweave.operators.matching import WeightRule
from idweave.runtime import checkpoint
from idweave.sources import datasets
from idweave.sources.layers import LayeredTable, create_count_table
from idweave.sources.sorted_files import should_push_down_keys
from idweave.tuning import Tuning

log = logging.getLogger(__name__)

# Maximum number of hot dates to index, most frequent first. The rest are read in full, like any other date.
_MAX_DATES = 1000

# Keys are fixed for the life of the store, so plan for more records per date and higher pair weights than at first.
# Doubling a field's cardinality adds about 1 to the weight of a pair that agrees on it.
_GROWTH, _WEIGHT_MARGIN = 10.0, 8.0

_STORED_RECORD_BYTES = 64


def _build_combined_prefilter(rule: WeightRule) -> PairPrefilter | None:
    """Combine two prefilters over ``digest`` and ``sought_digest``, since each false positive costs a page read."""
    if rule.screen() is None:
        return None
    left_digests, right_digests, (condition, _), _ = zip(
        rule.screen(), rule.screen(skipped_bits=32)
    )
    passes_both = f"NOT array_contains(zip_with(sought_digest, digest, (_digest_1, _digest_2) -> {condition}), false)"
    return PairPrefilter(
        f"array({', '.join(left_digests)})",
        f"array({', '.join(right_digests)})",
        passes_both,
    )


@dataclass(frozen=True)
class MatchIndex:
    """Indexes the ``row_id`` of each record with a birth date in ``dates`` by the hash of each of its ``keys``.

    ``n_records`` is the initial record count of those dates, and ``digest`` is the SQL for each entry's digest.
    """

    spark: SparkSession
    path: str
    dates: Sequence[str] = ()
    keys: Sequence[Key] = ()
    n_records: int = 0
    digest: str = ""
    id_type: str = "string"

    @classmethod
    def plan(cls, records: DataFrame, path: str, threshold: float) -> "MatchIndex":
        """Choose hot dates and blocking keys from a store's initial comparable records, and save the plan."""
        return cls._plan(
            records,
            path,
            lambda: WeightRule.from_records(
                records, threshold=threshold - _WEIGHT_MARGIN
            ),
        )

    @classmethod
    def plan_for_rule(
        cls, records: DataFrame, path: str, rule: WeightRule
    ) -> "MatchIndex":
        """Like ``plan``, but for a rule with fixed weights, which needs no threshold margin."""
        return cls._plan(records, path, lambda: rule)

    @classmethod
    def _plan(
        cls, records: DataFrame, path: str, make_rule: Callable[[], WeightRule]
    ) -> "MatchIndex":
        spark = records.sparkSession
        counts = (
            records.dropna(subset="dob").groupBy(expr("string(dob) AS dob")).count()
        )
        hot_dates = counts.filter(col("count") > Tuning.of(spark).worth_indexing)
        hot_counts = dict(
            hot_dates.orderBy(desc("count"), "dob").limit(_MAX_DATES).collect()
        )
        plan = {"id_type": dict(records.dtypes)["row_id"]}
        if hot_counts and (prefilter := _build_combined_prefilter(rule := make_rule())):
            plan |= {
                "dates": sorted(hot_counts),
                "n_records": sum(hot_counts.values()),
                "digest": prefilter.right_digest,
            }
            blocks = Blocks(records.filter(cls(spark, path, **plan).holds))
            plan["keys"] = blocks.narrowed(
                rule.keys_for(blocks, rule.acceptable_patterns(), _GROWTH)
            ).keys
        datasets.save_value(spark, f"{path}/plan", plan)
        return cls(spark, path, **plan)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MatchIndex":
        """Load the index from its saved plan, or return an index with no dates if there is no plan."""
        is_planned = datasets.is_saved(spark, f"{path}/plan")
        return cls(
            spark,
            path,
            **(datasets.load_value(spark, f"{path}/plan") if is_planned else {}),
        )

    @property
    def holds(self) -> Column:
        """Whether a record's birth date is indexed; never null."""
        date_literals = ", ".join(f"DATE '{dob}'" for dob in self.dates)
        return expr(
            f"dob IS NOT NULL AND dob IN ({date_literals})" if self.dates else "false"
        )

    def covers(self, rule: WeightRule) -> bool:
        """Return whether every pair with the same birth date that the rule could accept shares a blocking key."""
        exact_fields = rule.comparison.exact_fields
        prefilter = _build_combined_prefilter(rule)
        if prefilter is None or prefilter.right_digest != self.digest:
            return False
        uncovered = rule.acceptable_patterns()
        for key in self.keys:
            uncovered[
                tuple(1 if name in key else slice(None) for name in exact_fields)
            ] = False
        return not uncovered.take(1, axis=exact_fields.index("dob")).any()

    def add(self, changes: DataFrame, layer: int) -> None:
        """Index a batch of records with signed ``copies``. Entries that net to zero are dropped during compaction."""
        if self.dates:
            self._table.add(self._entries(changes, self.digest), layer)

    def candidates(
        self, batch: DataFrame, rule: WeightRule, before: int
    ) -> DataFrame | None:
        """Return the ``row_id`` of every indexed record the rule could match to the batch, plus a few false positives.

        Return None if the keys do not cover the rule, or the batch has so many that reading the dates in full is cheaper.
        """
        if not self.dates:
            return None
        if not self.covers(rule):
            log.warning(
                "The keys of %s do not cover this rule, so its birth dates are read in full",
                self.path,
            )
            return None
        prefilter = _build_combined_prefilter(rule)
        lookup_keys = checkpoint(
            self._entries(batch, prefilter.left_digest)
            .select("key_hash", "digest")
            .distinct()
        )
        if not should_push_down_keys(
            self.spark, lookup_keys.count(), self.n_records * _STORED_RECORD_BYTES
        ):
            return None
        entries = self._table.entries(self.spark, before, matching=lookup_keys)
        is_candidate = expr(f"key_hash = sought_hash AND {prefilter.condition}")
        candidates = entries.join(
            broadcast(lookup_keys.toDF("sought_hash", "sought_digest")),
            is_candidate,
            "left_semi",
        )
        return checkpoint(candidates.select("row_id"))

    @property
    def _table(self) -> LayeredTable:
        return create_count_table(
            f"{self.path}/entries",
            f"key_hash long, digest array<long>, row_id {self.id_type}",
            "key_hash",
        )

    def _entries(self, records: DataFrame, digest_expr: str) -> DataFrame:
        indexed = records.filter(self.holds).withColumn("digest", expr(digest_expr))
        return (
            Blocks(indexed, keys=self.keys)
            .keyed()
            .withColumnRenamed("_block", "key_hash")
        )
