"""Approximate statistics with known error bounds, for cases where exact computation is too expensive."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from idweave.operators.comparison import prepare_for_comparison
from idweave.schema import LINK_FIELDS

# 2 ** 15 HyperLogLog registers give distinct counts a standard error of 0.6%.
HLL_REGISTER_BITS = 15

# A frequent-items sketch of this size has a count error below 0.04% of the total rows.
TRACKED_VALUES = 10_000

# Sketches are merged in two stages, first within this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def _compute_sketches(
    records: DataFrame, fields: Sequence[str], sketch_template: str
) -> DataFrame:
    """Compute a value ``sketch``, ``n_records`` and ``n_values`` per ``field_name`` and merge group."""
    aggregates = [expr("count(*) AS n_records")]
    for name in fields:
        aggregates += [
            expr(f"{sketch_template.format(name)} AS {name}"),
            expr(f"count({name}) AS n_{name}"),
        ]
    wide_df = (
        records.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(*aggregates)
    )
    stack_args = ", ".join(f"'{name}', {name}, n_{name}" for name in fields)
    return wide_df.selectExpr(
        "n_records",
        f"stack({len(fields)}, {stack_args}) AS (field_name, sketch, n_values)",
    )


def estimate_distinct_values(
    records: DataFrame, fields: Sequence[str] = LINK_FIELDS
) -> DataFrame:
    """Return exact ``n_records`` and approximate ``n_distinct`` per ``field_name``. Missing counts as one value."""
    hashed = prepare_for_comparison(records, (), fields).selectExpr(
        *(f"nvl2({name}, xxhash64({name}), NULL) AS {name}" for name in fields)
    )
    sketches = _compute_sketches(
        hashed, fields, f"hll_sketch_agg({{}}, {HLL_REGISTER_BITS})"
    )
    return sketches.groupBy("field_name").agg(
        expr(
            "hll_sketch_estimate(hll_union_agg(sketch)) + int(any(n_values < n_records)) AS n_distinct"
        ),
        expr("sum(n_records) AS n_records"),
    )


def estimate_common_values(
    records: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Return values estimated to occur in at least ``min_share`` of records, with ``n_estimate`` and ``n_records``."""
    sketches = _compute_sketches(
        records, fields, f"approx_top_k_accumulate(string({{}}), {TRACKED_VALUES})"
    )
    merged = sketches.groupBy("field_name").agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES}) AS sketch"),
        expr("sum(n_records) AS n_records"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (field_value, n_estimate)"
    is_common = f"field_value IS NOT NULL AND n_estimate >= n_records * {min_share}"
    return merged.selectExpr("field_name", top_k_expr, "n_records").filter(is_common)


def percentiles(
    weighted_patterns: DataFrame, percents: Sequence[int]
) -> dict[int, float]:
    """Return the nearest-rank percentiles of the pair weights, or an empty dict if there are no pairs.

    The input has a weight and a pair count per pattern, so the number of patterns bounds the rows collected.
    """
    rows = sorted(weighted_patterns.collect())
    cumulative = list(accumulate(n_pairs for _, n_pairs in rows))
    return {
        percent: rows[bisect_left(cumulative, cumulative[-1] * percent / 100)][0]
        for percent in percents
        if rows
    }
