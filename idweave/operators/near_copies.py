"""Convert near-duplicate records into exact duplicates without changing any pair's agreement pattern.

A control sample or test patient is submitted repeatedly with the same name and birth date but a new record
number. These records all match without being exact duplicates, so no blocking key can separate them and their
pair count grows quadratically. However, a value that is unique within its block never agrees with another,
just like a null. Once these singleton values are set to null, the records deduplicate to a few profiles.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id, xxhash64

from idweave.operators.blocking import Blocks, Key
from idweave.operators.comparison import Comparison
from idweave.runtime import checkpoint

# Only check for near-duplicates when a very large number of distinct records in a block share this field.
FULL_NAME = "subname"


def mask_singleton_values(
    blocks: Blocks, comparison: Comparison, preserved_fields: Sequence[str] = ()
) -> Blocks:
    """Set values that are unique within their block to null, or return ``blocks`` itself if masking is not needed.

    Only exact-match fields outside ``preserved_fields`` are masked. A score of 0 may become null.
    """
    block_key = blocks.common_fields
    fields = [
        name
        for name in comparison.exact_fields
        if name not in (*block_key, *preserved_fields)
    ]
    if (
        not fields
        or FULL_NAME not in comparison.fields
        or not _has_large_name_blocks(blocks, fields)
    ):
        return blocks

    # Row ids are even on one side and odd on the other. Checkpoint them so they are stable across task retries.
    row_id = 2 * monotonically_increasing_id()
    sides = [
        checkpoint(side.withColumn("serial", row_id + index))
        for index, side in enumerate(blocks.sides)
    ]
    singletons = checkpoint(_find_singleton_fields(sides, block_key, fields))
    mask_exprs = {
        name: expr(f"IF(getbit(lone, {bit}) = 1, NULL, {name})")
        for bit, name in enumerate(fields)
    }
    masked_sides = (
        side.join(singletons, "serial", "left").withColumns(mask_exprs)
        for side in sides
    )
    return blocks.with_sides(
        [checkpoint(side.drop("serial", "lone")) for side in masked_sides]
    )


def _has_large_name_blocks(blocks: Blocks, fields: Sequence[str]) -> bool:
    """Return whether any block is still oversized after deduplicating and sub-blocking by full name."""
    hashes = xxhash64(FULL_NAME).alias("namesake"), xxhash64(*fields).alias("variant")
    key_fields = dict.fromkeys(field for key in blocks.keys for field in key)
    distinct_sides = [
        side.select(*key_fields, *hashes).distinct() for side in blocks.sides
    ]
    return blocks.with_sides(distinct_sides).narrowed([("namesake",)]).has_crowds


def _find_singleton_fields(
    sides: Sequence[DataFrame], block_key: Key, fields: Sequence[str]
) -> DataFrame:
    """Return the ``serial`` of each record with singleton values, and a bitmask of those fields as ``lone``.

    Values are counted by hash. A collision can only leave a singleton unmasked, which is harmless.
    """
    hashes = ", ".join(
        f"nvl2({name}, xxhash64({', '.join([*block_key, name])}), NULL)"
        for name in fields
    )
    per_side = (
        side.selectExpr("serial", f"posexplode(array({hashes})) AS (place, value)")
        for side in sides
    )
    values = reduce(DataFrame.union, per_side).filter("value IS NOT NULL")
    counts = values.groupBy("place", "value").agg(
        count("*").alias("n_holders"), F.min("serial").alias("serial")
    )
    return (
        counts.filter("n_holders = 1")
        .groupBy("serial")
        .agg(expr("bit_or(shiftleft(1L, place)) AS lone"))
    )
