"""Deduplication of records that are identical in all compared fields.

Resends and repeat tests produce many such duplicates. They all give the same comparison results, so only one
representative row, their profile, is compared. A million duplicates generate no more pairs than a single record.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from idweave.functions.barriers import with_pushdown_barrier
from idweave.operators.blocking import Blocks
from idweave.operators.comparison import prepare_for_comparison
from idweave.runtime import checkpoint, run_concurrently
from idweave.schema import LINK_FIELDS

# Number of record pairs represented by a profile pair, across two tables and within a single table.
PAIRS_ACROSS = "copies_1 * copies_2"
PAIRS_WITHIN = (
    f"IF(profile_1 = profile_2, copies_1 * (copies_1 - 1) DIV 2, {PAIRS_ACROSS})"
)


def with_profile(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``profile``, a 128-bit fingerprint of the fields."""
    return records.withColumn(
        "profile",
        with_pushdown_barrier(
            expr(f"unhex(md5(to_json(struct({', '.join(fields)}))))")
        ),
    )


def collapse_copies(
    records: DataFrame, fields: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate to one row per ``profile``, with its fields, record count (``copies``) and any extra aggregates."""
    profiles = with_profile(records, fields).groupBy("profile", *fields)
    return checkpoint(profiles.agg(count("*").alias("copies"), *aggregates))


def profile_blocks(blocks: Blocks, fields: Sequence[str]) -> Blocks:
    """Apply the same blocking to profiles instead of records. For a single table, pair them using ``with_self``."""
    columns = list(dict.fromkeys([*blocks.common_fields, *fields]))
    jobs = [partial(collapse_copies, side, columns) for side in blocks.sides]
    return blocks.with_sides(
        run_concurrently(blocks.left.sparkSession, *jobs), id_column="profile"
    )


def record_pair_count(blocks: Blocks) -> Column:
    """Return the number of record pairs represented by each pair from ``profile_blocks``."""
    return expr(PAIRS_WITHIN if blocks.right is None else PAIRS_ACROSS)


@dataclass(frozen=True)
class RecordSet:
    """Records prepared for comparison, each belonging to a ``member``: the entity to match, e.g. a result or person."""

    records: DataFrame
    fields: Sequence[str] = LINK_FIELDS
    parts: Sequence["RecordSet"] = ()

    @classmethod
    def of(
        cls,
        records: DataFrame,
        member_expr: str = "row_id",
        fields: Sequence[str] = LINK_FIELDS,
    ) -> "RecordSet":
        """Build a record set. ``member_expr`` is a SQL expression; its value need not be unique and may be a struct."""
        return cls(
            prepare_for_comparison(
                records.selectExpr("*", f"{member_expr} AS member"), ["member"], fields
            ),
            fields,
        )

    def checkpointed(self) -> "RecordSet":
        """Return a checkpointed record set to avoid recomputation, since matching reads the records several times."""
        return RecordSet(checkpoint(self.records), self.fields)

    def plus(self, other: "RecordSet") -> "RecordSet":
        """Union two sets into one to match against. Each keeps its own profiles, so neither is deduplicated again."""
        return RecordSet(
            self.records.unionByName(other.records), self.fields, (self, other)
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """The deduplicated records, each profile with its smallest member as ``first``; computed on first access."""
        if self.parts:
            return reduce(DataFrame.unionByName, (part.profiles for part in self.parts))
        return collapse_copies(
            self.records, self.fields, F.min("member").alias("first")
        )

    @cached_property
    def memberships(self) -> DataFrame:
        """The ``profile`` and ``member`` of each record."""
        return checkpoint(
            with_profile(self.records, self.fields).select("profile", "member")
        )
