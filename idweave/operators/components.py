"""Distributed connected components for graphs of any size or topology.

In each iteration, every task computes local components (the ``piece`` column) over bounded chunks of its edges.
Local components that share a node form the next iteration's much smaller graph. The matching join leaves pairs
grouped by block, so the first iteration resolves nearly all of them without shuffling any edges.

A local component is identified by its node with the smallest hash. As in randomized contraction (Bögeholz,
Brand and Todor, 2020), this removes a constant fraction of the nodes per iteration on average, regardless of
partitioning, so even a long chain converges in O(log n) iterations. No task needs to hold a whole component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from idweave.runtime import checkpoint
from idweave.tuning import Tuning


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every edge endpoint, ignoring self-loops.

    ``edges`` must have two columns of the same type. The component id is an arbitrary node of the component.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    mappings = []
    while True:
        seed = len(mappings)
        components = checkpoint(_local_components(edges, seed))
        # Connect all local components that share a node to the one with the smallest hash.
        targets = components.groupBy("node").agg(
            expr(f"min_by(piece, xxhash64({seed}, piece)) AS b"),
            expr("count(*) AS n_pieces"),
        )
        shared = checkpoint(targets.filter("n_pieces > 1").drop("n_pieces"))
        if shared.isEmpty():
            break
        mappings.append(components.join(shared, "node", "left_anti").union(shared))
        edges = (
            components.join(shared, "node")
            .selectExpr("piece AS a", "b")
            .filter("a != b")
            .hint("rebalance", "b")
        )

    # Propagate component ids back from the last (smallest) mapping, so the largest is joined only once.
    for mapping in reversed(mappings):
        joined = mapping.join(components.toDF("piece", "merged"), "piece", "left")
        components = joined.selectExpr("node", "coalesce(merged, piece) AS piece")
    return (checkpoint(components) if mappings else components).toDF(
        "node", "component"
    )


def _local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its local component (``piece``) per chunk of edges; a node can be in several chunks."""
    chunk_size = Tuning.of(edges.sparkSession).edges_at_a_time

    # Nested functions are pickled by value, so executors do not need this package installed.
    def process_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[name] for name in ("a", "b") for batch in chunk]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[codes] = np.concatenate(
            [batch[name].to_numpy() for name in ("hash_a", "hash_b") for batch in chunk]
        )
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[codes], 2)
        root = np.arange(len(hash_order))
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
            unmerged = root[a] != root[b]
            a, b = root[a[unmerged]], root[b[unmerged]]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch({"node": nodes, "piece": nodes.take(root)})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= chunk_size:
                yield process_chunk(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield process_chunk(chunk)

    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    node_type = hashed.dtypes[0][1]
    return hashed.mapInArrow(process_partition, f"node {node_type}, piece {node_type}")
