"""Assign global row numbers without shuffling the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from idweave.runtime import broadcast_if_small, checkpoint, create_small_table

# monotonically_increasing_id() stores the row offset in this many low bits and the partition id above them.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> tuple[DataFrame, int]:
    """Add consecutive 1-based row numbers by ``order_by`` as ``output_column``; return the result and its row count.

    After a distributed sort, rows are numbered within each partition and offset by the sizes of earlier partitions.
    Ties are broken by source partition id, so even a heavily skewed value stays spread across partitions.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    # Checkpoint to pin the range partition bounds, which would be resampled on recomputation.
    indexed = checkpoint(
        sorted_df.drop("_origin").withColumn("_slot", monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_partition", shiftright("_slot", _ROW_OFFSET_BITS))

    partition_sizes = dict(sorted(indexed.groupBy("_partition").count().collect()))
    start_rows = accumulate(partition_sizes.values(), initial=1)
    offsets = create_small_table(
        df.sparkSession,
        zip(partition_sizes, start_rows),
        "_partition long, _start long",
    )
    row_number = col("_start") + col("_slot") % (1 << _ROW_OFFSET_BITS)
    with_offsets = indexed.join(
        broadcast_if_small(offsets, len(partition_sizes)), "_partition"
    )
    return with_offsets.select(row_number.alias(output_column), *df.columns), sum(
        partition_sizes.values()
    )
