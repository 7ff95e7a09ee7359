"""Persistent store of prepared results for incremental linkage, so a run's cost scales with its own input.

Records are standardized once, on ingestion. Each batch appends one delta layer to every table, with positive counts
for inserted rows and negative counts for replaced rows, so it writes only its own changes.

The store does not track which batches are committed: the owning job derives that from the last output it saves. It
opens the store at that batch count, so all tables are consistent and an uncommitted batch is simply rewritten.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from idweave.functions.dates import AS_OF_DATE
from idweave.operators.comparison import prepare_for_comparison
from idweave.operators.copies import RecordSet
from idweave.operators.feeds import prepare_existing
from idweave.operators.matching import DEFAULT_THRESHOLD, WeightRule
from idweave.operators.profiling import unpivot_fields
from idweave.operators.resolution import known_people
from idweave.runtime import broadcast_if_small, checkpoint, run_concurrently
from idweave.schema import LINK_FIELDS, schema_of
from idweave.sources import datasets
from idweave.sources.layers import LayeredTable, netted, create_count_table
from idweave.sources.match_index import MatchIndex

_ID_BYTES = 128


def _copies(records: DataFrame) -> str:
    """Return SQL for a row's record count: the ``copies`` column if present (as in stored rows), otherwise 1."""
    return "copies" if "copies" in records.columns else "1L AS copies"


@dataclass(frozen=True)
class RecordStore:
    """Prepared records with a person id as of ``n_batches`` batches, range-partitioned by birth date and indexed by id.

    Records are sorted by id within each birth date, which allows point lookups on skewed dates.
    """

    spark: SparkSession
    path: str
    n_batches: int = 0

    def seed_once(
        self,
        load_records: Callable[[], DataFrame],
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        """Write the initial records and index them for searches at ``threshold``, unless already seeded."""
        if not (
            self._records.n_batches(self.spark) and self._dates.n_batches(self.spark)
        ):
            seed_records = load_records()
            MatchIndex.plan(
                prepare_for_comparison(seed_records), self.index.path, threshold
            )
            self._write(0, seed_records, None)

    @property
    def index(self) -> MatchIndex:
        """The match index for birth dates that were skewed when the store was seeded."""
        return MatchIndex.load(self.spark, f"{self.path}/match_index")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current records, optionally restricted to the birth dates in ``matching``.

        Filtering happens in the scan stage. A shuffle is needed only if the replaced ids are too large to broadcast.
        """
        return self._current(
            self._records.entries(self.spark, self.n_batches + 1, matching)
        )

    def partners(self, records: RecordSet, rule: WeightRule) -> RecordSet:
        """Return ``known_people`` for the records' birth dates, pruning most non-matches on skewed dates."""
        with_dob = records.records.filter("dob IS NOT NULL")
        candidates = self.index.candidates(with_dob, rule, self.n_batches + 1)
        return known_people(
            self.read(with_dob)
            if candidates is None
            else self._current(self._entries(with_dob, candidates))
        )

    def under_ids(self, results: DataFrame) -> DataFrame:
        """Look up the stored records whose ``row_id`` is in ``results``, with their counts in ``copies``."""
        id_dates = checkpoint(
            self._dates.read(self.spark, self.n_batches + 1, matching=results)
        )
        ids = broadcast_if_small(id_dates.select("row_id"), id_dates.count(), _ID_BYTES)
        entries = self._entries(id_dates, id_dates.filter(self.index.holds))
        return checkpoint(netted(entries.join(ids, "row_id", "left_semi")))

    def add(
        self, records: DataFrame, removed: DataFrame | None = None
    ) -> "RecordStore":
        """Write a batch that inserts ``records`` and deletes ``removed`` (from ``under_ids``); return the new store."""
        self._write(self.n_batches + 1, records, removed)
        return replace(self, n_batches=self.n_batches + 1)

    @cached_property
    def _records(self) -> LayeredTable:
        schema_ddl = f"row_id string, neg_pid string, {schema_of(*LINK_FIELDS).toDDL()}, added_in int"
        return create_count_table(
            f"{self.path}/records", schema_ddl, "dob", then_by="row_id"
        )

    @cached_property
    def _dates(self) -> LayeredTable:
        return create_count_table(
            f"{self.path}/birth_dates", "row_id string, dob date", "row_id"
        )

    def _entries(self, dates: DataFrame, ids: DataFrame) -> DataFrame:
        """Read all entries for the non-skewed birth dates in ``dates``, plus skewed-date entries matching ``ids``."""
        index, n_layers = self.index, self.n_batches + 1
        entries = self._records.entries(
            self.spark, n_layers, matching=dates.filter(~index.holds)
        )
        if index.dates:
            entries = entries.union(
                checkpoint(
                    self._records.entries_within(self.spark, n_layers, index.holds, ids)
                )
            )
        return entries

    def _current(self, entries: DataFrame) -> DataFrame:
        replaced = entries.filter("copies < 0").select("row_id", "added_in")
        records = entries.filter("copies > 0")
        if self.n_batches and (n_replaced := replaced.count()):
            records = records.join(
                broadcast_if_small(replaced, n_replaced, _ID_BYTES),
                replaced.columns,
                "left_anti",
            )
        return records

    def _write(self, layer: int, records: DataFrame, removed: DataFrame | None) -> None:
        changes = prepare_for_comparison(
            records, ["row_id", "neg_pid", f"{layer} AS added_in", _copies(records)]
        )
        if removed is not None:
            changes = changes.unionByName(removed.withColumn("copies", -col("copies")))
        # Write the index first so that it is guaranteed to exist once the other tables are seeded.
        self.index.add(changes, layer)
        run_concurrently(
            self.spark,
            *(
                partial(table.add, changes, layer)
                for table in (self._records, self._dates)
            ),
        )


@dataclass(frozen=True)
class ValueDictionary:
    """Stored record counts per link field and value as of ``n_batches`` batches. Null counts as a value.

    A field's distinct count changes only when a value's count moves to or from zero, so only the values in a batch
    are looked up. Lookups use the hash and then compare full values, so hash collisions are harmless.
    """

    spark: SparkSession
    path: str
    n_batches: int = 0

    def seed_once(self, load_records: Callable[[], DataFrame]) -> None:
        """Write the value counts of the initial records, unless already seeded."""
        if not datasets.is_saved(self.spark, self._totals_path(0)):
            self._counts.add(_value_counts(load_records()), 0)
            totals = (
                self._counts.entries(self.spark, before=1)
                .groupBy("field_name")
                .count()
                .collect()
            )
            datasets.save_value(
                self.spark,
                self._totals_path(0),
                dict.fromkeys(LINK_FIELDS, 0) | dict(totals),
            )

    def distinct_counts(self, records: DataFrame) -> dict[str, int]:
        """Return ``distinct_value_counts`` for the union of the stored records and ``records``."""
        return self._totals(checkpoint(_value_counts(records)))[0]

    def add(
        self, records: DataFrame, removed: DataFrame | None = None
    ) -> "ValueDictionary":
        """Add ``records``, subtract ``removed`` (from ``RecordStore.under_ids``) and return the new dictionary."""
        return self.count_and_add(records, removed)[1]

    def count_and_add(
        self, records: DataFrame, removed: DataFrame | None
    ) -> tuple[dict[str, int], "ValueDictionary"]:
        """Run ``distinct_counts`` and ``add`` with one dictionary read, since a large batch requires a full scan."""
        changes = checkpoint(_value_counts(records, removed))
        layer = self.n_batches + 1
        steps = partial(self._totals, changes), partial(
            self._counts.add, changes, layer
        )
        combined_counts, net_counts = run_concurrently(self.spark, *steps)[0]
        datasets.save_value(self.spark, self._totals_path(layer), net_counts)
        return combined_counts, replace(self, n_batches=layer)

    @cached_property
    def _counts(self) -> LayeredTable:
        return create_count_table(
            f"{self.path}/values",
            "value_hash long, field_name string, field_value string",
            "value_hash",
        )

    def _totals_path(self, layer: int) -> str:
        return f"{self.path}/distinct_counts/batch-{layer:09d}"

    def _totals(self, changes: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
        """Return per-field distinct counts after inserts only (minimum 1), and after both inserts and deletes.

        Only stored values can be deleted, so a delete never cancels out a new value.
        """
        existing = self._counts.entries(
            self.spark, self.n_batches + 1, matching=changes
        )
        combined = existing.selectExpr("*", "copies AS held").unionByName(
            changes.selectExpr("*", "0L AS held")
        )
        delta = expr("int(sum(copies) > 0) - int(sum(held) > 0) AS gain")
        deltas = (
            combined.groupBy("field_name", "field_value")
            .agg(delta)
            .groupBy("field_name", "gain")
            .count()
            .collect()
        )
        n_values = Counter({(name, delta): count for name, delta, count in deltas})
        stored_counts = datasets.load_value(
            self.spark, self._totals_path(self.n_batches)
        )
        return (
            {
                name: max(1, stored_counts[name] + n_values[name, 1])
                for name in LINK_FIELDS
            },
            {
                name: stored_counts[name] + n_values[name, 1] - n_values[name, -1]
                for name in LINK_FIELDS
            },
        )


def _value_counts(records: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    changes = prepare_for_comparison(records, [_copies(records)])
    if removed is not None:
        changes = changes.union(prepare_for_comparison(removed, ["-copies"]))
    counts = netted(unpivot_fields(changes, by=["copies"]))
    return counts.withColumn("value_hash", xxhash64("field_name", "field_value"))


class PreparedStore(NamedTuple):
    """Stored records together with their value counts."""

    records: RecordStore
    values: ValueDictionary

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        n_batches: int,
        seed: DataFrame | None = None,
        as_of: date = AS_OF_DATE,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> "PreparedStore":
        """Open the store at ``n_batches`` committed batches. The ``seed`` results are read only to initialize it."""

        @cache
        def load_seed_records() -> DataFrame:
            if seed is None:
                raise FileNotFoundError(f"No prepared store at {path}")
            return linkable_records(seed, as_of)

        return cls._seeded(spark, path, n_batches, load_seed_records, threshold)

    def compacted(
        self, path: str, threshold: float = DEFAULT_THRESHOLD
    ) -> "PreparedStore":
        """Compact the current records into a new store at ``path``, leaving this store unchanged.

        The new store has one layer and no replaced records. Value counts are recomputed and the index is rebuilt for
        the currently skewed dates. Cost scales with the whole store; a restart reuses the completed parts.
        """
        return self._seeded(
            self.records.spark, path, 0, cache(self.records.read), threshold
        )

    @classmethod
    def _seeded(
        cls,
        spark: SparkSession,
        path: str,
        n_batches: int,
        load_records: Callable[[], DataFrame],
        threshold: float,
    ) -> "PreparedStore":
        store = cls(
            RecordStore(spark, path, n_batches), ValueDictionary(spark, path, n_batches)
        )
        store.records.seed_once(load_records, threshold)
        store.values.seed_once(load_records)
        return store

    def add(
        self, records: DataFrame, removed: DataFrame | None = None
    ) -> "PreparedStore":
        """Insert ``records``, delete ``removed`` (from ``RecordStore.under_ids``) and return the new store."""
        steps = (partial(component.add, records, removed) for component in self)
        return PreparedStore(*run_concurrently(records.sparkSession, *steps))


def linkable_records(stored_results: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """Standardize the stored results that have a person id; checkpointed because the store reads them repeatedly."""
    records = prepare_existing(stored_results, as_of=as_of).filter("neg_pid != ''")
    return checkpoint(records.select("row_id", "neg_pid", *LINK_FIELDS))
