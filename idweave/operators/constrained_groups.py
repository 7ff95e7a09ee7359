"""Greedy clustering by link strength, subject to cannot-link constraints.

The result is equivalent to applying links strongest first and skipping any that would violate a constraint.
Most links need no ordering: an unconstrained node's strongest link is always accepted, so all such links are
applied in parallel, as in Borůvka's algorithm. Only each group's remaining links are processed sequentially.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    greatest,
    least,
    min_by,
)

from idweave.operators.components import connected_components
from idweave.operators.lookup import lookup
from idweave.runtime import checkpoint
from idweave.tuning import Tuning


def constrained_components(
    nodes: DataFrame, links: DataFrame, cannot_links: DataFrame
) -> DataFrame:
    """Assign each integer ``node`` to a ``component``, identified by one of its nodes.

    ``links`` and ``cannot_links`` have endpoints ``a`` and ``b`` and a ``group_id``; no pair may span two groups.
    Links are applied in ascending ``rank`` order, which must have no ties.
    """
    assignments = nodes.selectExpr("node", "node AS component")
    links = checkpoint(links)
    pinned_nodes = checkpoint(
        cannot_links.selectExpr("explode(array(a, b)) AS node").distinct()
    )
    is_large = col("count") > Tuning.of(nodes.sparkSession).edges_at_a_time
    while not links.groupBy("group_id").count().filter(is_large).isEmpty():
        merges = _merge_unpinned_nodes(links, pinned_nodes)
        if merges.isEmpty():
            break
        assignments = checkpoint(_apply_merges(assignments, merges, ["component"]))
        contracted_links = _apply_merges(links, merges, ["a", "b"]).filter("a != b")
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        links = checkpoint(
            contracted_links.groupBy("group_id", *endpoints).agg(
                F.min("rank").alias("rank")
            )
        )
    return _apply_merges(
        assignments, _merge_sequentially(links, cannot_links), ["component"]
    )


def _merge_unpinned_nodes(links: DataFrame, pinned_nodes: DataFrame) -> DataFrame:
    """Contract each unpinned node's strongest link and return the mapping from ``node`` to ``merged``.

    A node is pinned if it appears in a cannot-link constraint. Each resulting tree has at most one pinned node,
    which becomes its root. At least half of the unpinned nodes are eliminated.
    """
    neighbours = links.selectExpr("rank", "stack(2, a, b, b, a) AS (node, other)")
    strongest = (
        neighbours.groupBy("node")
        .agg(min_by("other", "rank"))
        .join(pinned_nodes, "node", "left_anti")
    )
    trees = connected_components(strongest)
    roots = trees.join(pinned_nodes, "node", "left_semi").toDF("root", "component")
    return checkpoint(
        lookup(trees, roots, ["component"], "left").selectExpr(
            "node", "nvl(root, component) AS merged"
        )
    )


def _apply_merges(
    df: DataFrame, merges: DataFrame, columns: Sequence[str]
) -> DataFrame:
    for name in columns:
        df = lookup(df, merges.toDF(name, "merged"), [name], "left")
        df = df.withColumn(name, coalesce("merged", name)).drop("merged")
    return df


def _merge_sequentially(links: DataFrame, cannot_links: DataFrame) -> DataFrame:
    """Run constrained union-find on each group's links in rank order, returning ``node`` and ``merged``.

    Links are streamed; only per-node state is held in memory.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def merge_group(rows: Iterable[tuple]) -> list[tuple[int, int]]:
        parent, constraints = {}, defaultdict(set)

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for index, (_, is_link, a, b) in enumerate(rows):
            source, target = sorted(
                (find_root(a), find_root(b)), key=lambda node: len(constraints[node])
            )
            if not is_link:
                constraints[a].add(index)
                constraints[b].add(index)
            elif source != target and constraints[source].isdisjoint(
                constraints[target]
            ):
                parent[source] = target
                constraints[target] |= constraints.pop(source)
        return [(node, find_root(node)) for node in parent]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        merges = (
            merge
            for _, group_rows in groupby(rows, itemgetter(0))
            for merge in merge_group(group_rows)
        )
        for chunk in batched(merges, 10_000):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], ["node", "merged"]
            )

    rows = links.unionByName(cannot_links, allowMissingColumns=True).repartition(
        "group_id"
    )
    sorted_rows = rows.sortWithinPartitions("group_id", asc_nulls_first("rank"))
    sorted_rows = sorted_rows.selectExpr(
        "group_id", "rank IS NOT NULL AS is_link", "a", "b"
    )
    return sorted_rows.mapInArrow(process_partition, "node long, merged long")
