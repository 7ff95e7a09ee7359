"""Candidate pair generation: join records on blocking keys while keeping task loads balanced.

A block's cost is quadratic in its size, and adaptive query execution cannot detect this skew because it
looks at input bytes. Block sizes are therefore counted first. They determine the number of tasks, and a block
too large for one task is split into a grid of tiles that are joined independently. No pair is lost.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from idweave.functions.barriers import with_pushdown_barrier
from idweave.functions.comparators import Comparator
from idweave.runtime import broadcast_if_small, checkpoint, fits_broadcast
from idweave.tuning import Tuning

log = logging.getLogger(__name__)

# The fields that must be non-null and equal for two records to be in the same block.
Key = tuple[str, ...]

BIRTH_DATE_KEY: Key = ("dob",)

# Tiles are hash-partitioned across tasks. This many tiles per task is enough to balance the load.
TILES_PER_TASK = 32

# A join buffers all matches of one left row in memory, so limit the number of records bundled into a row.
_RECORDS_PER_BUNDLE = 32

# The only join keys. They must match the partitioning, or Spark adds a second, skewed shuffle.
_ROUTING_COLUMNS = ("_block", "_key")


class Workload(NamedTuple):
    """Size statistics for a blocked join. A block is live if it has records on both sides."""

    n_rows: int
    n_pairs: float
    n_live_rows: int
    n_live_blocks: int
    n_large_blocks: int
    n_crowded_blocks: int
    n_crowded_pairs: float


class PairPrefilter(NamedTuple):
    """A cheap prefilter for pairs: SQL expressions for the left and right ``_digest``, and a condition on both.

    ``extras`` holds the names and SQL of additional columns that the condition reads, the same for both sides.
    """

    left_digest: str
    right_digest: str
    condition: str
    extras: Sequence[tuple[str, str]] = ()

    def digested(self, left: DataFrame, right: DataFrame) -> list[DataFrame]:
        """Add the columns that the condition reads to both tables."""
        digests = (left, self.left_digest), (right, self.right_digest)
        return [
            _with_derived(side, [("_digest", digest), *self.extras])
            for side, digest in digests
        ]


def _with_derived(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    for name, sql in columns:
        df = df.withColumn(name, with_pushdown_barrier(expr(sql)))
    return df


def with_side_suffix(df: DataFrame, side: int) -> DataFrame:
    """Append ``_1`` or ``_2`` to every column name."""
    return df.toDF(*(f"{name}_{side}" for name in df.columns))


def _key_not_null_sql(key: Key) -> str:
    return " AND ".join(f"{field} IS NOT NULL" for field in key) or "true"


def _key_equality_sql(key: Sequence[str]) -> str:
    return " AND ".join(f"{field}_1 = {field}_2" for field in key)


def shares_key(key: Key) -> Column:
    """Return whether every key field is non-null and equal in both records of a pair. The result is never null."""
    return expr(f"coalesce({_key_equality_sql(key)}, false)")


@dataclass(frozen=True)
class Blocks:
    """The candidate pairs, within one table or across two, that share at least one of ``keys``.

    In a self-join, ``id_column`` orders the two records of a pair; records with equal ids are not paired.
    """

    left: DataFrame
    right: DataFrame | None = None
    keys: Sequence[Key] = (BIRTH_DATE_KEY,)
    id_column: str = "row_id"

    @cached_property
    def tuning(self) -> Tuning:
        """The session's tuning settings."""
        return Tuning.of(self.left.sparkSession)

    @property
    def sides(self) -> list[DataFrame]:
        """The input tables: one for a self-join, otherwise two."""
        return [self.left] if self.right is None else [self.left, self.right]

    @property
    def common_fields(self) -> Key:
        """The fields that are part of every key, so that every pair agrees on them."""
        return tuple(
            field for field in self.keys[0] if all(field in key for key in self.keys)
        )

    @property
    def pair_columns(self) -> list[str]:
        """The output columns of ``pairs``."""
        return [f"{name}_1" for name in self.left.columns] + [
            f"{name}_2" for name in self.sides[-1].columns
        ]

    def with_sides(self, sides: Sequence[DataFrame], **changes) -> "Blocks":
        """Return a copy that applies the same blocking to different input tables."""
        return replace(
            self, left=sides[0], right=sides[1] if len(sides) > 1 else None, **changes
        )

    def narrowed(self, extra_keys: Sequence[Key]) -> "Blocks":
        """Return a copy restricted to pairs that also share one of ``extra_keys``."""
        return replace(
            self, keys=[key + extra for key in self.keys for extra in extra_keys]
        )

    def keyed(self) -> DataFrame:
        """Return one row per left record and fully non-null key, with the key's hash as ``_block``."""
        return self._entries[0].drop("_key")

    @cached_property
    def workload(self) -> Workload:
        """Totals over all blocks, computed in one pass over the key columns."""
        totals = self._sizes.selectExpr(
            "sum(n_rows)",
            "sum(n_pairs)",
            "sum(n_rows) FILTER (WHERE is_live)",
            "count_if(is_live)",
            "count_if(is_large)",
            "count_if(is_crowded)",
            "sum(n_pairs) FILTER (WHERE is_crowded)",
        ).first()
        stats = Workload(*(total or 0 for total in totals))
        log.info("Blocking on %s: %s", self.keys, stats)
        return stats

    @property
    def has_crowds(self) -> bool:
        """Whether the crowded blocks (those with many pairs per record) across all keys justify sub-blocking."""
        return self.workload.n_crowded_pairs > self.tuning.worth_narrowing

    @property
    def is_crowded(self) -> bool:
        """Whether to use ``split_crowded``. Blocks of multiple keys overlap, so separate those with ``key_by_key``."""
        return len(self.keys) == 1 and self.has_crowds

    def key_by_key(self) -> Iterator[tuple["Blocks", Column]]:
        """Yield each key's blocks with a condition that excludes pairs sharing an earlier key."""
        is_new = lit(True)
        for key in self.keys:
            yield replace(self, keys=[key]), is_new
            is_new &= ~shares_key(key)

    def split_crowded(self) -> tuple["Blocks", "Blocks"]:
        """Split into regular blocks and crowded blocks."""
        crowded_ids = checkpoint(self._sizes.filter("is_crowded").select("_block"))
        crowded_ids = broadcast_if_small(crowded_ids, self.workload.n_crowded_blocks)

        def filter_blocks(join_type: str) -> "Blocks":
            filtered_sides = [
                entries.join(crowded_ids, "_block", join_type)
                for entries in self._entries
            ]
            return self.with_sides(
                [entries.drop("_key", "_block") for entries in filtered_sides]
            )

        return filter_blocks("left_anti"), filter_blocks("left_semi")

    def partners_by_field(
        self, fields: Sequence[str]
    ) -> tuple[float, dict[str, float]]:
        """Estimate the number of pairs per record, and how many of those agree on each field.

        Both are computed from group sizes, without generating any pairs.
        """
        extra_keys = [(), *((field,) for field in fields)]
        sizes = self.narrowed(extra_keys)._sizes.groupBy(col("_key") % len(extra_keys))
        totals = {
            i: (n_pairs, n_rows)
            for i, n_pairs, n_rows in sizes.sum("n_pairs", "n_rows").collect()
        }
        pairs_per_record = [
            totals[i][0] / totals[0][1] if i in totals else 0.0
            for i in range(len(extra_keys))
        ]
        return pairs_per_record[0], dict(zip(fields, pairs_per_record[1:]))

    def count(self) -> int:
        """Compute the exact number of pairs from the block sizes. Requires a single key."""
        (key,) = self.keys
        sizes = [
            side.dropna(subset=list(key)).groupBy(*key).count() for side in self.sides
        ]
        if self.right is None:
            return sizes[0].selectExpr("sum(count * (count - 1) DIV 2)").first()[0] or 0
        return (
            sizes[0]
            .join(sizes[1].toDF(*key, "other"), list(key))
            .selectExpr("sum(count * other)")
            .first()[0]
            or 0
        )

    def pairs(
        self, with_self: bool = False, screen: PairPrefilter | None = None
    ) -> DataFrame:
        """Return each candidate pair once, with all columns of its records suffixed ``_1`` and ``_2``.

        ``with_self`` also pairs each record with itself in a self-join. Pairs that fail ``screen`` are filtered out.
        """
        left, right = self._routed_entries()
        condition = expr(_key_equality_sql(_ROUTING_COLUMNS))
        if self.right is None:
            condition &= expr(
                f"{self.id_column}_1 {'<=' if with_self else '<'} {self.id_column}_2"
            )
        if screen:
            left, right = screen.digested(left, right)
            condition &= expr(screen.condition)
        joined = self._joined(
            with_side_suffix(left, 1), with_side_suffix(right, 2), condition
        )
        return self._once_each(joined).selectExpr(*self.pair_columns)

    def scored_pairs(self, field: str, comparator: Comparator) -> DataFrame:
        """Return ``pairs`` with a ``cmp_<field>`` score, optimized for expensive comparators.

        Records of the same person usually share a value. In a self-join, a tile's records with the same value are
        bundled, and each pair of bundles is scored once for all its record pairs. This needs no extra shuffle.
        """
        score_name = f"cmp_{field}"
        score = comparator(col(f"{field}_1"), col(f"{field}_2")).cast("double")
        if (
            self.right is not None
            or self.workload.n_pairs
            <= self.tuning.worth_bundling * self.workload.n_rows
        ):
            return self.pairs().withColumn(score_name, score)
        other_columns = [column for column in self.left.columns if column != field]

        def bundle_records(entries: DataFrame) -> DataFrame:
            ids = f"_records.{self.id_column}"
            return (
                entries.groupBy(*_ROUTING_COLUMNS, field)
                .agg(collect_list(struct(*other_columns)).alias("_alike"))
                .selectExpr(
                    "*",
                    f"explode(sequence(1, size(_alike), {_RECORDS_PER_BUNDLE})) AS _start",
                )
                .selectExpr(
                    *_ROUTING_COLUMNS,
                    field,
                    f"slice(_alike, _start, {_RECORDS_PER_BUNDLE}) AS _records",
                )
                .selectExpr(
                    "*", f"array_min({ids}) AS _lowest", f"array_max({ids}) AS _highest"
                )
            )

        left, right = map(bundle_records, self._routed_entries())
        condition = expr(
            f"{_key_equality_sql(_ROUTING_COLUMNS)} AND _lowest_1 < _highest_2"
        )
        pairs = self._joined(
            with_side_suffix(left, 1), with_side_suffix(right, 2), condition
        ).withColumn(score_name, with_pushdown_barrier(score))
        for side in (1, 2):
            pairs = pairs.select(
                "*",
                inline(f"_records_{side}").alias(
                    *(f"{column}_{side}" for column in other_columns)
                ),
            )
        ordered_pairs = pairs.filter(f"{self.id_column}_1 < {self.id_column}_2")
        return self._once_each(ordered_pairs).select(*self.pair_columns, score_name)

    def _routed_entries(self) -> list[DataFrame]:
        return [
            entries.repartition(self._n_tasks, *_ROUTING_COLUMNS)
            for entries in self._tiled_entries()
        ]

    def _joined(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        # Force a sort-merge join: a broadcast join would generate all pairs in the few tasks that scan the other side.
        return left.join(right.hint("merge"), condition)

    def _once_each(self, joined: DataFrame) -> DataFrame:
        """Deduplicate pairs without a shuffle by keeping each only under its first matching key."""
        if len(self.keys) == 1:
            # With a plain equality, the optimizer would turn these fields into additional join keys.
            return joined.filter(
                f"CASE WHEN {_key_equality_sql(self.keys[0])} THEN 0 END = _key_1"
            )
        fields = dict.fromkeys(field for key in self.keys for field in key)
        field_bits = {field: 1 << i for i, field in enumerate(fields)}
        shared_sql = " | ".join(
            f"IF({field}_1 = {field}_2, {field_bits[field]}L, 0L)" for field in fields
        )
        key_masks = (sum(field_bits[field] for field in set(key)) for key in self.keys)
        when_clauses = " ".join(
            f"WHEN _shared & {mask} = {mask} THEN {i}"
            for i, mask in enumerate(key_masks)
        )
        return joined.withColumn(
            "_shared", with_pushdown_barrier(expr(shared_sql))
        ).filter(f"CASE {when_clauses} END = _key_1")

    @cached_property
    def _entries(self) -> list[DataFrame]:
        """Each side exploded to one row per record and non-null key, with key index ``_key`` and key hash ``_block``.

        The hash is only used for routing. Pairs are verified on the actual values, so collisions are harmless.
        """
        hashes = (
            f"IF({_key_not_null_sql(key)}, xxhash64({i}, {', '.join(key)}), NULL)"
            for i, key in enumerate(self.keys)
        )
        routing_sql = f"posexplode(array({', '.join(hashes)})) AS (_key, _block)"
        candidates = (
            side.filter(_key_not_null_sql(self.common_fields)) for side in self.sides
        )
        return [
            side.selectExpr("*", routing_sql).filter("_block IS NOT NULL")
            for side in candidates
        ]

    @cached_property
    def _sizes(self) -> DataFrame:
        """One row per block, with its record count on each side and its approximate pair count."""
        if self.right is None:
            counts = (
                self._entries[0]
                .groupBy("_key", "_block")
                .agg(expr("count(*) AS n_left"))
            )
            counts = counts.selectExpr(
                "*",
                "n_left AS n_right",
                "n_left AS n_rows",
                "n_left / 2 * n_left AS n_pairs",
            )
        else:
            left, right = (
                side.selectExpr("_key", "_block", f"{i} AS side")
                for i, side in enumerate(self._entries)
            )
            side_counts = expr("count_if(side = 0) AS n_left"), expr(
                "count_if(side = 1) AS n_right"
            )
            counts = left.union(right).groupBy("_key", "_block").agg(*side_counts)
            counts = counts.selectExpr(
                "*", "n_left + n_right AS n_rows", "double(n_left) * n_right AS n_pairs"
            )
        return counts.selectExpr(
            "*",
            "n_pairs > 0 AS is_live",
            f"n_rows > {self.tuning.rows_per_task} OR n_pairs > {self.tuning.worth_tiling} AS is_large",
            f"n_pairs / n_rows > {self.tuning.crowded_above} AS is_crowded",
        )

    @property
    def _n_tasks(self) -> int:
        stats, tuning = self.workload, self.tuning
        needed = min(
            max(
                stats.n_pairs / tuning.pairs_per_task,
                stats.n_rows / tuning.rows_per_task,
            ),
            tuning.max_tasks,
        )
        n_cores = self.left.sparkSession.sparkContext.defaultParallelism
        return n_cores * max(1, math.ceil(needed / n_cores))

    def _tiled_entries(self) -> tuple[DataFrame, DataFrame]:
        """Salt ``_block`` by tile on both sides, so that each pair in a block is generated in exactly one tile.

        A block's grid has a row for each slice of the left side and a column for each slice of the right.
        A left record is replicated to all tiles in its row, and a right record to all tiles in its column.
        """
        stats = self.workload
        left = self._entries[0]
        right = self._entries[-1]
        n_unmatched_rows = stats.n_rows - stats.n_live_rows
        if n_unmatched_rows > max(
            stats.n_live_rows, self.tuning.rows_per_task
        ) and fits_broadcast(stats.n_live_blocks):
            # Most records are unmatched (e.g. a small batch joined to a large table), so drop them before the shuffle.
            block_filter, n_blocks, join_type = "is_live", stats.n_live_blocks, "inner"
        elif stats.n_large_blocks:
            block_filter, n_blocks, join_type = "is_large", stats.n_large_blocks, "left"
        else:
            return left, right

        tile_size = max(
            self.tuning.smallest_tile,
            math.isqrt(int(stats.n_pairs / self._n_tasks / TILES_PER_TASK)),
        )
        shape = (
            f"ceil(n_left / {tile_size}) AS _rows",
            f"ceil(n_right / {tile_size}) AS _columns",
        )
        grids = broadcast_if_small(
            checkpoint(self._sizes.filter(block_filter).selectExpr("_block", *shape)),
            n_blocks,
        )

        def assign_tiles(
            entries: DataFrame, salt_dim: str, replication_dim: str, tile_id_sql: str
        ) -> DataFrame:
            # Include the partition id in the hash so that even identical records are spread across tiles.
            row_hash = xxhash64(spark_partition_id(), *entries.columns)
            salt = when(col(salt_dim) > 1, pmod(row_hash, salt_dim)).otherwise(0)
            return (
                entries.join(grids, "_block", join_type)
                .fillna(1, ["_rows", "_columns"])
                .filter(f"{replication_dim} > 0")
                .withColumn("_own", salt)
                .withColumn(
                    "_other", expr(f"explode(sequence(0, {replication_dim} - 1))")
                )
                .withColumn("_block", expr(f"_block ^ ({tile_id_sql})"))
                .select(*entries.columns)
            )

        return (
            assign_tiles(left, "_rows", "_columns", "_own * _columns + _other"),
            assign_tiles(right, "_columns", "_rows", "_other * _columns + _own"),
        )
