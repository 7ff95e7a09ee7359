"""Evaluation of blocking keys from group sizes alone, without generating candidate pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from idweave.operators.blocking import Key
from idweave.runtime import checkpoint, create_small_table


def _key_entry_sql(key: Key) -> str:
    """Return the SQL ``stack`` arguments for a blocking key: its name and an array of its field values."""
    values = ", ".join(f"string({field})" for field in key)
    return f"'{'+'.join(key)}', CAST(array({values}) AS array<string>)"


def evaluate_blocking_keys(
    records: DataFrame, keys: Sequence[Key], person: str
) -> DataFrame:
    """Return block statistics, candidate and true pair counts, and pair recall for each ``block_key``.

    A true pair is two records with the same non-empty value in the ``person`` column.
    """
    # The empty key puts all records in one block, giving the total number of true pairs (the recall denominator).
    all_keys = [*keys, ()]
    stack_expr = f"stack({len(all_keys)}, {', '.join(map(_key_entry_sql, all_keys))}) AS (block_key, block)"
    entries = records.selectExpr(person, stack_expr).filter(
        "array_size(array_compact(block)) = array_size(block)"
    )

    person_counts = entries.groupBy("block_key", "block", person).agg(
        expr("count(*) AS n")
    )
    block_stats = person_counts.groupBy("block_key", "block").agg(
        expr("sum(n) AS size"),
        expr(f"sum(IF({person} != '', n * (n - 1) DIV 2, 0)) AS n_same_person"),
    )
    totals = block_stats.groupBy("block_key").agg(
        expr("count(*) AS n_blocks"),
        expr("max(size) AS largest_block"),
        expr("sum(size * (size - 1) DIV 2) AS n_pairs"),
        expr("sum(n_same_person) AS n_same_person"),
    )
    totals = checkpoint(totals)

    n_true_pairs = totals.filter("block_key = ''").select("n_same_person").scalar()
    key_names = create_small_table(
        records.sparkSession, [("+".join(key),) for key in keys], "block_key string"
    )
    report = key_names.join(totals, "block_key", "left").fillna(0)
    return report.withColumn("pair_recall", try_divide("n_same_person", n_true_pairs))
