"""Log-structured Parquet tables written in numbered batches, at a cost that scales with batch size, not table size.

Each batch is saved as a layer, a separate dataset, so a failure never leaves a partial batch and a retried batch
replaces its earlier attempt. Every eighth layer also compacts the previous seven, every 64th the previous 63,
and so on. Each row is therefore rewritten only a logarithmic number of times, and readers need only a few layers,
which can be derived from the batch ID without a directory listing.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from idweave.runtime import broadcast_if_small, create_small_table
from idweave.sources import datasets, files
from idweave.sources.sorted_files import READ_OPTIONS, LookupKeys, write_sorted

_KEY_BYTES = 128


@dataclass(frozen=True)
class LayeredTable:
    """A table that appends each batch or, given a ``key``, upserts it on that key.

    ``combine`` is an alternative to ``key``: a function that merges rows from several batches, for example by summing
    them. ``sorted_by`` range-partitions each layer so that lookups can skip data; its value must never change for a
    given key. ``then_by`` is a secondary sort column that does the same within a hot value. ``merged_layers`` is the
    number of layers compacted into one; use None for a table that no batch reads. If ``is_seeded`` is set, the first
    batch is a bulk load that is excluded from compaction. None of these settings may change once the table exists.
    """

    path: str
    schema: StructType
    key: Sequence[str] = ()
    sorted_by: str | None = None
    merged_layers: int | None = 8
    combine: Callable[[DataFrame], DataFrame] | None = None
    is_seeded: bool = False
    then_by: str | None = None

    def n_batches(self, spark: SparkSession) -> int:
        """Return the number of saved batches."""
        return len(datasets.current_versions(spark, self.path))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Save a batch. Keys must be unique within the batch, and batch IDs must be consecutive from 0."""
        spark = rows.sparkSession
        to_compact = [
            layer
            for layer in self._live_layers(batch_id)
            if layer > batch_id - self._span(batch_id)
        ]
        rows = rows.select(*self.schema.names)
        if to_compact:
            rows = self._combined(
                [
                    *(
                        self._scan(spark, self._folder(spark, layer))
                        for layer in to_compact
                    ),
                    rows,
                ]
            )
        with datasets.new_version(spark, self._layer_path(batch_id)) as folder:
            if self.sorted_by:
                write_sorted(
                    rows, folder, *filter(None, (self.sorted_by, self.then_by))
                )
            else:
                rows.write.parquet(folder)

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table, optionally limited to batches below ``before`` and ``sorted_by`` values in ``matching``."""
        if self.key and (layers := self._layers(spark, before, matching)):
            return self._combined(layers) if matching is None else self._latest(layers)
        return self._combined([self.entries(spark, before, matching)])

    def entries(
        self,
        spark: SparkSession,
        before: int | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``read``, but return the rows as stored, without deduplicating, combining or shuffling them."""
        if matching is None:
            return self._scan(spark, *self._folders(spark, before))
        return reduce(
            DataFrame.union,
            self._layers(spark, before, matching) or [self._scan(spark)],
        )

    def entries_within(
        self, spark: SparkSession, before: int, is_hot: Column, matching: DataFrame
    ) -> DataFrame:
        """Return the ``entries`` with a hot ``sorted_by`` value and a ``then_by`` value found in ``matching``."""
        return self._seek(
            spark, LookupKeys(matching, self.then_by), self._folders(spark, before)
        ).filter(is_hot)

    def _span(self, layer: int) -> int:
        """Return the number of batches in a layer: its own plus the preceding ones compacted into it."""
        span = 1
        n_mergeable = layer if self.is_seeded else layer + 1
        while (
            self.merged_layers
            and n_mergeable
            and n_mergeable % (span * self.merged_layers) == 0
        ):
            span *= self.merged_layers
        return span

    def _live_layers(self, n_batches: int) -> list[int]:
        """Return the IDs of the layers that cover the first ``n_batches`` batches, oldest first."""
        layers = []
        while n_batches:
            layers.append(n_batches - 1)
            n_batches -= self._span(n_batches - 1)
        return layers[::-1]

    def _layer_path(self, layer: int) -> str:
        return f"{self.path}/batch-{layer:09d}"

    def _folder(self, spark: SparkSession, layer: int) -> str:
        return datasets.current_version(spark, self._layer_path(layer))

    def _folders(self, spark: SparkSession, before: int | None) -> list[str]:
        live_layers = self._live_layers(
            self.n_batches(spark) if before is None else before
        )
        return [self._folder(spark, layer) for layer in live_layers]

    def _scan(self, spark: SparkSession, *folders: str) -> DataFrame:
        if not folders:
            return create_small_table(spark, [], self.schema.toDDL())
        return spark.read.schema(self.schema).options(**READ_OPTIONS).parquet(*folders)

    def _layers(
        self, spark: SparkSession, before: int | None, matching: DataFrame | None
    ) -> list[DataFrame]:
        """Read the live layers, oldest first. Without a key, order is irrelevant, so a lookup uses a single scan."""
        folders = self._folders(spark, before)
        if matching is None or not folders:
            return [self._scan(spark, folder) for folder in folders]
        keys = LookupKeys(matching, self.sorted_by)
        return [
            self._seek(spark, keys, scan_folders)
            for scan_folders in (zip(folders) if self.key else [folders])
        ]

    def _seek(
        self, spark: SparkSession, keys: LookupKeys, folders: Sequence[str]
    ) -> DataFrame:
        return keys.rows_of(
            self._scan(spark, *folders),
            sum(files.total_bytes(spark, folder) for folder in folders),
        )

    def _latest(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row for each key. ``layers`` must be ordered oldest first."""
        numbered_layers = (
            layer.select(*self.schema.names, lit(i).alias("_layer"))
            for i, layer in enumerate(layers)
        )
        rows = reduce(DataFrame.union, numbered_layers)
        if self.key and len(layers) > 1:
            values = struct(
                *(name for name in self.schema.names if name not in self.key)
            )
            rows = (
                rows.groupBy(*self.key)
                .agg(max_by(values, "_layer").alias("row"))
                .select(*self.key, "row.*")
            )
        return rows.select(*self.schema.names)

    def _combined(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge the layers. With a key, the oldest layer is not shuffled as long as the newer ones are small."""
        if self.combine:
            return self.combine(reduce(DataFrame.union, layers)).select(
                *self.schema.names
            )
        oldest, *newer = layers
        if not (self.key and newer):
            return reduce(DataFrame.union, layers)
        upsert_keys = reduce(DataFrame.union, newer).select(
            struct(*self.key).alias("_key")
        )
        upsert_keys = broadcast_if_small(
            upsert_keys, upsert_keys.count(), _KEY_BYTES * len(self.key)
        )
        return oldest.join(
            upsert_keys, struct(*self.key) == col("_key"), "left_anti"
        ).union(self._latest(newer))


def netted(rows: DataFrame) -> DataFrame:
    """Sum the signed ``copies`` of otherwise identical rows and drop those that net to zero."""
    return (
        rows.groupBy(rows.drop("copies").columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )


def create_count_table(
    path: str, columns_ddl: str, sorted_by: str, then_by: str | None = None
) -> LayeredTable:
    """Create a seeded table with the given columns and a signed ``copies`` count. Negative counts retract rows."""
    schema = StructType.fromDDL(f"{columns_ddl}, copies long")
    return LayeredTable(
        path,
        schema,
        sorted_by=sorted_by,
        combine=netted,
        is_seeded=True,
        then_by=then_by,
    )
