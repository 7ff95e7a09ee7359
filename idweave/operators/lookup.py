"""A many-to-one join that handles data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)

from idweave.runtime import checkpoint
from idweave.tuning import Tuning

# Cap the number of salted keys to bound the broadcast. Any key beyond the cap has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys. ``how`` must be an inner or left join type.

    ``join_key`` values should be short, and each should occur only once or a few times in ``lookup_df``.
    A hot key's rows are split across several tasks, and its ``lookup_df`` rows are replicated to each of them.
    Adaptive query execution does the same, but not when an aggregation on that key precedes or follows the join.
    If a ``lookup_df`` column holds each key's row count in ``df``, pass it as ``counted_in`` to save a scan of ``df``.
    """
    rows_per_task = Tuning.of(df.sparkSession).rows_per_task
    counts = (
        lookup_df.select(*join_key, col(counted_in).alias("count"))
        if counted_in
        else df.groupBy(*join_key).count()
    )
    hot_keys = counts.select(
        *join_key, ceil(col("count") / rows_per_task).alias("_slices")
    ).filter("_slices > 1")
    if hot_keys.isEmpty():
        return df.join(lookup_df, list(join_key), how)

    top_hot_keys = broadcast(
        checkpoint(hot_keys.orderBy(desc("_slices")).limit(MAX_HOT_KEYS))
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.join(top_hot_keys, list(join_key), "left").fillna(1, ["_slices"])

    # Hashing the values distributes rows from the same partition; hashing the partition id distributes duplicate rows.
    # Unlike a row's position within its partition, both are stable across task retries.
    salt = xxhash64(
        spark_partition_id(),
        *(name for name, dtype in df.dtypes if "map<" not in dtype),
    )
    df = with_salt_count(df).withColumn("_slice", pmod(salt, "_slices")).drop("_slices")
    lookup_df = (
        with_salt_count(lookup_df)
        .withColumn("_slice", expr("explode(sequence(0, _slices - 1))"))
        .drop("_slices")
    )
    return df.join(lookup_df, [*join_key, "_slice"], how).drop("_slice")
