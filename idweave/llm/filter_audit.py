"""Audit overlap between pipeline filters: the documents and cohort members each removes, in every possible order.

Each filter is evaluated once. Failing ids are stored as sorted posting lists, per corpus part and id range. For any
order, the documents removed after a given step are the union of the applied filters' lists, and the remaining
labelled documents are a set difference. Each task therefore merges the lists for its own ranges, only the counts are
aggregated, and the metrics for every order are derived from those totals. Large parts are split into many ranges.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    inline,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
)

from idweave.functions.barriers import with_pushdown_barrier
from idweave.llm.batches import segment_ids, split_by_size
from idweave.llm.cluster import ship_library, stored
from idweave.llm.corpus import null_to_empty, to_valid_utf8, text_digest
from idweave.llm.posting_lists import PostingLists, difference, is_in, union
from idweave.operators.lookup import lookup
from idweave.runtime import checkpoint

# Seven filters have 5,040 permutations, which produce 35,280 rows per part.
MAX_FILTERS = 7

_DOCUMENTS_PER_BATCH = 500_000
_NULL_SENTINEL = np.iinfo(np.int64).min


def text_rules() -> dict[str, Column]:
    """Return four common rules for ``apply_filters``: too short, repetitive, too much uppercase, contains markup."""
    n_words = size("words").cast("long")
    n_uppercase = regexp_count("text", lit("[A-Z]")).cast("long")
    return {
        "A": n_words < 200,
        "B": 100 * size(array_distinct("words")).cast("long") < 50 * n_words,
        "C": 100 * n_uppercase > 2 * length("text").cast("long"),
        "D": col("text").rlike("[#$%&*|]"),
    }


def apply_filters(
    documents: DataFrame,
    rules: Mapping[str, Column],
    copy_filter: str,
    part: Column | str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``part`` and a boolean failure flag per filter for each (``doc_id``, ``text``) row.

    Each rule is a predicate on the full ``text`` and on ``words``, the text split on ASCII whitespace. ``copy_filter``
    names the duplicate filter, which fails a row if a row with a smaller id, in any part, has the same text. Null ids
    are excluded from that comparison. A null text or part is treated as empty, and extra columns are ignored.
    """
    cols = (
        null_to_empty(part).alias("part"),
        text_digest("text").alias("_digest"),
        to_valid_utf8("text").alias("text"),
    )
    words = array_remove(split("text", r"[\x20\x09-\x0D]+"), "")
    texts = documents.select("doc_id", *cols).withColumn(
        "words", with_pushdown_barrier(words)
    )
    flags = stored(
        texts.select(
            "doc_id",
            "part",
            "_digest",
            *(rule.alias(name) for name, rule in rules.items()),
        )
    )

    groups = flags.groupBy("_digest").agg(
        F.min("doc_id").alias("_first"), count("*").alias("_n_rows")
    )
    flags = lookup(
        flags,
        checkpoint(groups.filter("_n_rows > 1")),
        ["_digest"],
        "left",
        counted_in="_n_rows",
    )
    return flags.select(
        "doc_id", "part", *rules, expr("(doc_id > _first) IS TRUE").alias(copy_filter)
    )


def with_cohorts(
    flags: DataFrame, labels: DataFrame, cohorts: Mapping[str, Column]
) -> DataFrame:
    """Add a boolean column per cohort: whether any ``labels`` row with the same ``doc_id`` meets its condition."""
    membership = labels.groupBy("doc_id").agg(
        *(bool_or(cond).alias(name) for name, cond in cohorts.items())
    )
    return lookup(flags, membership, ["doc_id"], "left")


def posting_lists(
    flags: DataFrame, flag_cols: Sequence[str], ids_per_range: int = 8192
) -> DataFrame:
    """Build one row per ``part`` and id range, with ``first_id``, ``n_documents`` and the flagged ids for each column.

    ``flags`` has an integer ``doc_id``, ``part`` and the boolean ``flag_cols``, where null is treated as false. Ranges
    adapt to the ids present, whether dense or sparse. A duplicate id starts a new range, so every row is counted.
    Null ids are encoded as the minimum 64-bit integer.
    """
    ship_library(flags.sparkSession)

    def split_into_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            parts = batch["part"].dictionary_encode().indices.to_numpy()
            is_start = np.arange(len(ids)) % ids_per_range == 0
            is_start[1:] |= (parts[1:] != parts[:-1]) | (ids[1:] == ids[:-1])
            starts = np.flatnonzero(is_start)
            all_docs = PostingLists(ids, np.append(starts, len(ids)))
            columns = {
                "part": batch["part"].take(starts),
                "first_id": ids[starts],
                "n_documents": all_docs.sizes,
            }
            for name in flag_cols:
                flagged = all_docs.only(batch[name].to_numpy(zero_copy_only=False))
                columns[name] = pa.ListArray.from_arrays(flagged.bounds, flagged.ids)
            yield pa.record_batch(columns)

    rows = flags.select(
        null_to_empty("part").alias("part"),
        coalesce(col("doc_id").cast("long"), lit(_NULL_SENTINEL)).alias("doc_id"),
        spark_partition_id().alias("_tie"),
        *(coalesce(name, lit(False)).alias(name) for name in flag_cols),
    )
    sorted_rows = (
        checkpoint(rows)
        .repartitionByRange("part", "doc_id", "_tie")
        .sortWithinPartitions("part", "doc_id")
    )
    lists_ddl = ", ".join(f"`{name}` array<long>" for name in flag_cols)
    return sorted_rows.mapInArrow(
        split_into_ranges, f"part string, first_id long, n_documents long, {lists_ddl}"
    )


def survivor_counts(
    postings: DataFrame, filters: Sequence[str], cohorts: Sequence[str] = ()
) -> DataFrame:
    """Count the documents that pass each subset of filters, per ``part``, in total (``n_documents``) and by cohort.

    Takes the output of ``posting_lists``. ``applied`` is the subset as a bitmask, with bit i for ``filters[i]``.
    """
    metrics = ["n_documents", *cohorts]

    def count_batch(ranges: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        failures, members = (
            [PostingLists.of(ranges[name]) for name in names]
            for names in (filters, cohorts)
        )
        empty = PostingLists(np.empty(0, np.int64), np.zeros(len(ranges) + 1, np.int64))
        for mask in range(1 << len(filters)):
            removed = union(
                [ids for i, ids in enumerate(failures) if mask >> i & 1] or [empty]
            )
            kept = [
                ranges["n_documents"].to_numpy() - removed.sizes,
                *(difference(m, removed).sizes for m in members),
            ]
            yield pa.record_batch(
                [ranges["part"], np.full(len(ranges), mask), *kept],
                ["part", "applied", *metrics],
            )

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ranges in _rebatch_ranges(batches):
            yield from count_batch(ranges)

    ship_library(postings.sparkSession)
    df = postings.mapInArrow(
        count_all,
        f"part string, applied long, {', '.join(f'`{name}` long' for name in metrics)}",
    )
    return df.groupBy("part", "applied").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def find_unique_failures(
    postings: DataFrame, filters: Sequence[str], cohorts: Sequence[str] = ()
) -> DataFrame:
    """Return ``part``, ``doc_id`` and ``filter_name`` for each document that fails exactly one filter.

    Takes the output of ``posting_lists``. These are the documents that the audit counts as ``unique_fails`` and that
    would be kept without that filter. A boolean column per cohort indicates membership. Rows with null or duplicate
    ids are each listed, and the minimum 64-bit integer is decoded as null. Extra columns are ignored, and empty input
    returns no rows.
    """

    def find_for_filter(ranges: pa.RecordBatch, name: str) -> pa.RecordBatch:
        unique, others = PostingLists.of(ranges[name]), [
            PostingLists.of(ranges[f]) for f in {*filters} - {name}
        ]
        unique = difference(unique, union(others)) if others else unique
        columns = {
            "part": ranges["part"].take(segment_ids(unique.bounds)),
            "doc_id": pa.array(unique.ids, mask=unique.ids == _NULL_SENTINEL),
            "filter_name": pa.repeat(name, len(unique.ids)),
        }
        return pa.record_batch(
            columns
            | {
                cohort: is_in(unique, PostingLists.of(ranges[cohort]))
                for cohort in cohorts
            }
        )

    def find_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            find_for_filter(ranges, name)
            for ranges in _rebatch_ranges(batches)
            for name in filters
        )

    ship_library(postings.sparkSession)
    columns = [
        "part string",
        "doc_id long",
        "filter_name string",
        *(f"`{cohort}` boolean" for cohort in cohorts),
    ]
    return postings.select("part", "n_documents", *filters, *cohorts).mapInArrow(
        find_all, ", ".join(columns)
    )


def _rebatch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in split_by_size(
            batch["n_documents"].to_numpy(), _DOCUMENTS_PER_BATCH
        ):
            yield batch.slice(start, end - start)


def audit_filters(
    flags: DataFrame,
    filters: Sequence[str],
    cohorts: Sequence[str] = (),
    ids_per_range: int = 8192,
) -> DataFrame:
    """Compute document counts for each ``part``, ``filter_order`` and 1-based ``step``.

    ``flags`` has the input schema of ``posting_lists``. ``filter_order`` is the filter names concatenated in order.

    - ``kept``: documents remaining after the step.
    - ``removed``: documents removed by the step.
    - ``<cohort>_lost``: removed documents that belong to the cohort.
    - ``redundant``: documents that fail the step's ``filter_name`` but were removed earlier.
    - ``unique_fails``: documents that fail only this filter.
    - ``shapley``: the filter's removals summed over all orders. Divide by the number of orders for its Shapley value.

    Rows with null or duplicate ids are each counted. A null part is treated as empty and a null flag as a pass. Extra
    columns are ignored, and empty input returns no rows. ``ids_per_range`` only affects how the work is partitioned.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"From 1 to {MAX_FILTERS} filters can be audited in all their orders, not {len(filters)}"
        )
    postings = stored(posting_lists(flags, [*filters, *cohorts], ids_per_range))
    counts_by_mask = sort_array(
        collect_list(struct("applied", "n_documents", *cohorts))
    ).alias("by_set")
    part_counts = (
        survivor_counts(postings, filters, cohorts).groupBy("part").agg(counts_by_mask)
    )

    def count_kept(mask: Column | int, cohort: str = "n_documents") -> Column:
        return get("by_set", lit(mask))[cohort]

    prior = col("earlier")
    current = col("own")
    all_filters = (1 << len(filters)) - 1
    removed = count_kept(prior) - count_kept(prior + current)
    return part_counts.select("*", inline(_filter_order_steps(filters))).select(
        "part",
        "filter_order",
        "step",
        count_kept(prior + current).alias("kept"),
        removed.alias("removed"),
        (count_kept(0) - count_kept(current) - removed).alias("redundant"),
        (count_kept(all_filters - current) - count_kept(all_filters)).alias(
            "unique_fails"
        ),
        *(
            (count_kept(prior, name) - count_kept(prior + current, name)).alias(
                f"{name}_lost"
            )
            for name in cohorts
        ),
        F.sum(removed).over(Window.partitionBy("part", "own")).alias("shapley"),
        "filter_name",
    )


def _filter_order_steps(filters: Sequence[str]) -> Column:
    """Build an array of every step in every filter order.

    ``own`` is the bit for the step's filter, and ``earlier`` is the bitmask of the filters that precede it.
    """
    bits = {name: 1 << i for i, name in enumerate(filters)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "filter_name": name,
            "own": bits[name],
            "earlier": sum(map(bits.get, order[:i])),
        }
        for order in permutations(filters)
        for i, name in enumerate(order)
    ]
    fields = (
        "filter_order: string, step: int, filter_name: string, own: int, earlier: int"
    )
    return from_json(lit(json.dumps(steps)), f"array<struct<{fields}>>")
