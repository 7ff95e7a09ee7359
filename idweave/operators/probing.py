"""Match a batch against a much larger store without shuffling the store.

The batch is sized and broadcast, and each task scanning the store compares its own rows, so only accepted candidates
are shuffled. Hot blocks in the store need no skew handling because they already span many files. For blocks that are
oversized in the batch itself, only hashes of narrower keys are broadcast, and the few stored records that share one
go to the general join. If the batch is too large to broadcast, only its digests are, and the stored records that pass
the prefilter are shuffled to join it. If even the digests are too large, matching falls back to the general join.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, expr, octet_length

from idweave.operators.blocking import Blocks, PairPrefilter, with_side_suffix
from idweave.operators.copies import RecordSet
from idweave.operators.resolution import Resolver, matches_to_candidates
from idweave.runtime import (
    BroadcastBudget,
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    fits_broadcast,
)

# Per-column overhead in a broadcast row: the field slot, padding, and a share of the hash table.
_BYTES_PER_COLUMN = 16


class BroadcastBlocks(Blocks):
    """Blocks over two tables with a small left side. ``pairs`` broadcasts it, so callers must check its size first."""

    def partners(self, n_left: int) -> DataFrame:
        """Return the right records that may share a key with any of the ``n_left`` left records, once per such key."""
        left_entries, right_entries = self._entries
        hashes = broadcast_if_small(
            left_entries.select("_block"), n_left * len(self.keys), row_bytes=32
        )
        return right_entries.join(hashes, "_block", "left_semi").select(
            self.right.columns
        )

    def screened(self, prefilter: PairPrefilter) -> Blocks:
        """Return plain blocks with only the right records that pass ``prefilter`` against some left record.

        Only digests are broadcast. A right record appears once for each key under which it passes.
        """
        left_entries, right_entries = prefilter.digested(*self._entries)
        digests = broadcast(
            with_side_suffix(
                left_entries.drop("_key", *self.left.columns).distinct(), 1
            )
        )
        filtered = with_side_suffix(right_entries, 2).join(
            digests, expr(f"_block_1 = _block_2 AND {prefilter.condition}"), "left_semi"
        )
        right = checkpoint(
            filtered.toDF(*right_entries.columns).select(self.right.columns)
        )
        return Blocks(self.left, right, self.keys, self.id_column)

    def _routed_entries(self) -> list[DataFrame]:
        return self._entries

    def _joined(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        return broadcast(left).join(right, condition)


@dataclass(frozen=True)
class StoreResolver(Resolver):
    """Resolver for a small batch against a very large store. Produces the same links as any other resolver.

    A job with many small batches would send its entire input through the driver, so ``allowance`` sets a shared
    broadcast budget. A batch that exceeds the remaining budget is treated as large and broadcasts at most its digests.
    """

    allowance: BroadcastBudget | None = None

    def offers(self, records: RecordSet, known: RecordSet, counted: bool) -> DataFrame:
        """Return the match candidates, avoiding a shuffle of ``known`` unless ``counted`` is set."""
        return (
            super().offers(records, known, counted)
            if counted
            else self._probed(records, known)
        )

    def _probed(self, records: RecordSet, known: RecordSet) -> DataFrame:
        batch = self._blocks(records)
        prefilter = self.rule.fine_screen()
        n_bytes, workload = run_concurrently(
            batch.left.sparkSession,
            lambda: _estimate_size_bytes(batch.left),
            lambda: batch.workload,
        )
        can_broadcast = (self.allowance or BroadcastBudget()).claim(
            len(batch.keys) * n_bytes
        )
        if not (can_broadcast or (prefilter and fits_broadcast(workload.n_rows))):
            return super().offers(records, known, counted=False)

        def build_broadcast_blocks(left: DataFrame) -> BroadcastBlocks:
            return BroadcastBlocks(left, known.records, batch.keys, batch.id_column)

        def match_regular_blocks(left: DataFrame) -> DataFrame:
            blocks = (
                build_broadcast_blocks(left)
                if can_broadcast
                else build_broadcast_blocks(left).screened(prefilter)
            )
            return matches_to_candidates(self.rule.accept(blocks, with_self=False))

        if not workload.n_crowded_blocks:
            return match_regular_blocks(batch.left)
        if self.more_keys:
            per_key_resolvers = (
                replace(self, block_key=key, more_keys=()) for key in batch.keys
            )
            return reduce(
                DataFrame.union,
                (resolver._probed(records, known) for resolver in per_key_resolvers),
            )

        regular, oversized = batch.split_crowded()
        coarse_blocks = build_broadcast_blocks(oversized.left)
        sub_keys = self.rule.keys_for(oversized, self.rule.acceptable_patterns())
        sub_blocks = coarse_blocks.with_sides(
            [oversized.left, coarse_blocks.partners(workload.n_rows)]
        ).narrowed(sub_keys)
        filtered_known = RecordSet(
            checkpoint(sub_blocks.partners(workload.n_rows)), known.fields
        )
        oversized_candidates = super().offers(
            RecordSet(oversized.left, records.fields), filtered_known, counted=False
        )
        return match_regular_blocks(regular.left).unionByName(oversized_candidates)


def _estimate_size_bytes(records: DataFrame) -> int:
    row_text = concat_ws("", *(col(name).cast("string") for name in records.columns))
    return (
        records.agg(
            F.sum(octet_length(row_text) + _BYTES_PER_COLUMN * len(records.columns))
        ).first()[0]
        or 0
    )
