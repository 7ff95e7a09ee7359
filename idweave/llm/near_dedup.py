"""Near-duplicate detection: MinHash LSH candidates, pruned by a Bayesian test and verified by exact Jaccard similarity.

Only the connected components are needed, so pairs that are already connected are skipped. This avoids quadratic
cost on large clusters of near duplicates:

1. Collapse exact duplicates into one node. Nodes that share a band fall into the same LSH bucket.
2. Assign each node a leader, the most central node in its buckets. Compare each leader and its nodes in bins of
   bounded size (the ``party`` column), which connects nearly all of a cluster with work linear in its size.
3. Split buckets that still contain multiple groups into tiles (blocks of the pairwise comparison matrix), skipping
   pairs within the largest group. Prune tiles by signature and fetch text only for nodes with a remaining pair.

After step 3 every candidate pair has been checked or is transitively connected. Candidates are never capped, and
distinct texts are never linked by hash alone: even identical signatures are verified.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from idweave.llm.batches import as_list, flatten_bytes, rebatch_by_bytes
from idweave.llm.cluster import ship_library, stored
from idweave.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    keep_one_per_group,
    null_to_empty,
    text_digest,
)
from idweave.llm.minhash import MinHash
from idweave.operators.components import connected_components
from idweave.operators.lookup import lookup
from idweave.runtime import checkpoint

# Approximate text size and node limit for each bin and each side of a tile.
BIN_BYTES = 2 << 20
_BIN_NODES = 512

_BUCKET = ("band", "bucket")
_TILE = (*_BUCKET, "low", "high")


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), party_bytes: int = BIN_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in a connected component of near duplicates, and ``kept`` flags that id's row.
    Texts are compared without truncation. Null texts and texts with no words are never linked. ``component_id`` is null
    only if all ids in the component are null. Rows with duplicate ids are reported as separate documents.
    Other columns are ignored and empty input returns no rows. ``party_bytes`` sets the bin size and does not affect
    the result.
    """
    return _mark_duplicates(documents, minhash, party_bytes).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), party_bytes: int = BIN_BYTES
) -> DataFrame:
    """Keep exactly one row of ``documents``, with all its columns, per ``find_near_duplicates`` component."""
    return keep_one_per_group(
        documents, _mark_duplicates(documents, minhash, party_bytes)
    )


def _assign_groups(
    documents: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``node`` and ``group`` for every node that shares a bucket (steps 2 and 3 in the module docstring)."""
    members = stored(_shared_buckets(nodes, minhash))
    bins = checkpoint(_assign_bins(members, nodes))

    candidate_nodes = nodes.join(bins, "node", "left_semi")
    texts = join_by_row_key(
        documents, candidate_nodes.select(*ROW_KEY, "node"), "inner"
    )
    texts = stored(
        texts.select(
            "node", col("row.text").cast("binary").alias("text")
        ).dropDuplicates(["node"])
    )
    signatures = checkpoint(candidate_nodes.select("node", "signature"))

    bin_nodes = bins.select(
        "party", explode(array("node", "leader")).alias("node")
    ).distinct()
    bin_nodes = (
        bin_nodes.withColumn("group", col("node"))
        .join(signatures, "node")
        .join(texts, "node")
    )
    grouped = checkpoint(
        _merge_groups(
            bins.withColumn("group", col("node")),
            _find_verified_links(bin_nodes, ["party"], minhash),
        )
    )

    tile_candidates = _prune_tiles(
        _build_tiles(members.join(grouped, "node"), signatures), minhash
    )
    tile_links = _find_verified_links(
        tile_candidates.join(signatures, "node").join(texts, "node"), _TILE, minhash
    )
    return (
        grouped if tile_links.isEmpty() else _merge_groups(grouped, tile_links)
    ).select("node", "group")


def _mark_duplicates(
    documents: DataFrame, minhash: MinHash, party_bytes: int
) -> DataFrame:
    """Return the ``find_near_duplicates`` rows with the ``ROW_KEY`` and ``group`` that ``keep_one_per_group`` needs."""
    ship_library(documents.sparkSession)
    sketches = stored(_compute_sketches(documents, minhash))
    nodes = stored(_distinct_texts(sketches, party_bytes))

    grouped = nodes.join(_assign_groups(documents, nodes, minhash), "node", "left")
    grouped = checkpoint(
        grouped.select(
            "text_sha256",
            "first_id",
            "n_rows",
            coalesce("group", "node").alias("group"),
        )
    )
    components = checkpoint(
        grouped.groupBy("group").agg(
            F.min("first_id").alias("component_id"), count("*").alias("n_sets")
        )
    )
    labeled = lookup(grouped, components, ["group"], counted_in="n_sets")
    labeled = checkpoint(
        labeled.select("text_sha256", "group", "component_id", "n_rows")
    )

    rows = sketches.select(*ROW_KEY, "n_shingles")
    empty_docs = rows.filter("n_shingles = 0").withColumn("component_id", col("doc_id"))
    labeled_docs = lookup(
        rows.filter("n_shingles > 0"), labeled, ["text_sha256"], counted_in="n_rows"
    )
    return labeled_docs.unionByName(empty_docs, allowMissingColumns=True).withColumn(
        "kept", expr("doc_id <=> component_id")
    )


def _compute_sketches(documents: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_text(text: bytes) -> tuple[int, bytes | None]:
        shingles = minhash.shingles(text)
        return len(shingles), minhash.signature(shingles) if shingles else None

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingle_counts, signatures = zip(*map(sketch_text, as_list(batch["text"])))
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(shingle_counts, pa.int64()))
                .append_column("signature", pa.array(signatures, batch["text"].type))
            )

    text = null_to_empty("text").cast("binary")
    texts = documents.select(
        "doc_id",
        text_digest("text").alias("text_sha256"),
        length(text).alias("n_bytes"),
        text.alias("text"),
    )
    schema = f"{texts.drop('text').schema.toDDL()}, n_shingles long, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _distinct_texts(sketches: DataFrame, party_bytes: int) -> DataFrame:
    """Return one ``node`` per distinct text, with a representative row and its ``load`` (fraction of bin capacity)."""
    texts = sketches.filter("n_shingles > 0").groupBy("text_sha256")
    texts = texts.agg(
        F.min(struct(*ROW_KEY, "n_bytes", "signature")).alias("example"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("n_rows"),
    )
    load = least(
        greatest(col("example.n_bytes") / party_bytes, lit(1 / _BIN_NODES)), lit(1.0)
    )
    node_id = monotonically_increasing_id()
    return texts.select(
        node_id.alias("node"), "first_id", "n_rows", "example.*", load.alias("load")
    )


def _shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a row for each member of each LSH bucket with multiple nodes, with the bucket size as ``count``."""
    bands = nodes.select(
        "node",
        "signature",
        explode(sequence(lit(0), lit(minhash.n_bands - 1))).alias("band"),
    )
    bucket = xxhash64(
        substring("signature", col("band") * minhash.band_width + 1, minhash.band_width)
    )
    members = bands.select("node", "band", bucket.alias("bucket"))
    shared_buckets = stored(members.groupBy(*_BUCKET).count().filter("count > 1"))
    return lookup(members, shared_buckets, _BUCKET, counted_in="count")


def _split_index(load: Column) -> Column:
    """Hash-partition nodes into ``ceil(load)`` splits and return each node's split index."""
    return pmod(xxhash64("node"), ceil(load))


def _assign_bins(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``load``, ``leader`` and ``party`` (the bin id) for each node that shares a bucket.

    Centrality is the total size of a node's buckets: texts more typical of their cluster fall into larger buckets
    and match more nodes.
    """
    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    buckets = members.join(centrality, "node").groupBy(*_BUCKET, "count")
    buckets = checkpoint(buckets.agg(F.max(struct("centrality", "node")).alias("best")))
    leader_candidates = lookup(
        members.drop("count"), buckets, _BUCKET, counted_in="count"
    )
    assignments = leader_candidates.groupBy("node").agg(
        F.max("best")["node"].alias("leader")
    )
    assignments = checkpoint(assignments.join(nodes.select("node", "load"), "node"))
    leader_loads = checkpoint(
        assignments.groupBy("leader").agg(
            F.sum("load").alias("crowd"), count("*").alias("count")
        )
    )
    bin_id = xxhash64("leader", _split_index(col("crowd"))).alias("party")
    return lookup(assignments, leader_loads, ["leader"], counted_in="count").select(
        "node", "load", "leader", bin_id
    )


def _build_tiles(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Assign each member of an unresolved bucket a ``side`` and replicate it to that side's tiles (``low``, ``high``).

    A bucket is unresolved if it spans multiple groups and bins. Its largest group takes the highest side indices,
    which are never paired with each other.
    """
    groups = members.groupBy(*_BUCKET, "count", "group").agg(
        F.sum("load").alias("load"),
        F.min("party").alias("first_party"),
        F.max("party").alias("last_party"),
    )
    buckets = groups.groupBy(*_BUCKET, "count").agg(
        max_by("group", "load").alias("largest"),
        ceil(F.max("load")).alias("inner_sides"),
        ceil(F.sum("load") - F.max("load")).alias("outer_sides"),
        ((count("*") > 1) & (F.min("first_party") < F.max("last_party"))).alias(
            "unsettled"
        ),
    )
    unresolved = lookup(
        members.drop("count"),
        checkpoint(buckets.filter("unsettled")),
        _BUCKET,
        counted_in="count",
    )

    in_largest_group = col("group") == col("largest")
    n_inner = col("inner_sides")
    n_outer = col("outer_sides")
    side = when(in_largest_group, n_outer + _split_index(n_inner)).otherwise(
        _split_index(n_outer)
    )
    opposite = explode(
        sequence(
            lit(0), when(in_largest_group, n_outer).otherwise(n_outer + n_inner) - 1
        )
    )
    tiles = (
        unresolved.join(signatures, "node")
        .withColumn("side", side)
        .withColumn("opposite", opposite)
    )
    tiles = tiles.withColumns(
        {"low": least("side", "opposite"), "high": greatest("side", "opposite")}
    )
    return tiles.select(*_TILE, "side", "node", "group", "party", "signature")


def _find_candidate_pairs(
    rows: pa.Table, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs in a bin or tile that share a band, are in different groups and pass pruning.

    For tiles, skip pairs already compared in a bin and pairs handled by the bucket of an earlier band.
    """
    signatures = flatten_bytes(rows["signature"].combine_chunks())[0].reshape(
        len(rows), -1
    )
    left = right = np.arange(len(rows))

    def values_differ(column: str) -> np.ndarray:
        values = rows[column].to_numpy()
        return values[left, None] != values[right]

    if "band" not in rows.column_names:
        candidates = np.triu(
            minhash.share_band(signatures, signatures, minhash.n_bands)
        )
    else:
        band, low, high = (
            rows[column][0].as_py() for column in ("band", "low", "high")
        )
        left, right = (
            np.flatnonzero(rows["side"].to_numpy() == side) for side in (low, high)
        )
        candidates = values_differ("party") & ~minhash.share_band(
            signatures[left], signatures[right], band
        )
        candidates = np.triu(candidates) if low == high else candidates
    left_indices, right_indices = np.nonzero(candidates & values_differ("group"))
    return minhash.survivors(signatures, left[left_indices], right[right_indices])


def _prune_tiles(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the rows of each tile that are in a candidate pair after pruning, and drop their signatures."""

    def prune_tile(rows: pa.Table) -> pa.Table:
        n_pairs = np.bincount(
            np.concatenate(_find_candidate_pairs(rows, minhash)), minlength=len(rows)
        )
        return rows.drop_columns("signature").filter(n_pairs > 0)

    return checkpoint(
        tiles.groupBy(*_TILE).applyInArrow(prune_tile, tiles.drop("signature").schema)
    )


def _find_verified_links(
    candidates: DataFrame, key_columns: Sequence[str], minhash: MinHash
) -> DataFrame:
    """Return verified links (``a``, ``b``) between groups, forming a spanning forest within each bin or tile."""

    def verify_pairs(rows: pa.Table) -> pa.Table:
        groups = rows["group"].to_numpy().copy()
        links = []
        get_shingles = cache(
            lambda row_index: minhash.shingles(rows["text"][row_index].as_py())
        )
        for left, right in zip(
            *(indices.tolist() for indices in _find_candidate_pairs(rows, minhash))
        ):
            if groups[left] != groups[right] and minhash.are_near(
                get_shingles(left), get_shingles(right)
            ):
                links.append((groups[left], groups[right]))
                groups[groups == groups[right]] = groups[left]
        return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])

    return checkpoint(
        candidates.groupBy(*key_columns).applyInArrow(verify_pairs, "a long, b long")
    )


def _merge_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel ``nodes`` so that groups connected by ``links`` share one ``group`` id."""
    components = connected_components(links).toDF("group", "merged")
    return (
        lookup(nodes, components, ["group"], "left")
        .withColumn("group", coalesce("merged", "group"))
        .drop("merged")
    )
