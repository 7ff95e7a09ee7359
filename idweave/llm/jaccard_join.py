"""Exact Jaccard self-join on word shingles, using the grouped prefix join of Bouros, Ge and Mamoulis (2012).

With shingles ordered rarest first, two sets that meet the threshold must share a shingle in their prefixes. Hashes
replace shingles only in this prefix filter, where a collision can add a candidate but never drop one.

1. Deduplicate identical texts into one node each. Prune nodes whose prefix holds only singleton shingles (those that
   occur in no other node).
2. Sort the remaining nodes to colocate near-duplicates and split them into bins of bounded size. Within a bin, nodes
   with the same size and prefix, ignoring singletons, form a group. A large cluster therefore spans many groups.
3. Apply length and positional filters (Xiao et al., 2008) to the group pairs that share a prefix shingle.
4. For each pair of bins, one task expands the remaining group pairs to member pairs and verifies them on the full sets.

Unless links are counted or listed, already connected pairs need no verification. In that case each group is first
compared only with the most central node for each of its shingles. This connects most of a cluster with work linear in
its size, and step 3 then skips the pairs within each shingle's largest component. Candidates are never capped.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    floor,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from idweave.llm.batches import as_list, shingle_set, rebatch_by_bytes
from idweave.llm.cluster import ship_library, stored
from idweave.llm.corpus import ROW_KEY, join_by_row_key, null_to_empty, text_digest
from idweave.operators.blocking import Blocks, with_side_suffix
from idweave.operators.components import connected_components
from idweave.operators.lookup import lookup
from idweave.runtime import checkpoint

# Maximum number of nodes and approximate bytes of text per bin.
_BIN_NODES = 256
BIN_BYTES = 1 << 20

# Fraction of shingles sampled for early pruning, as a multiple of the fraction that a prefix covers.
_PROBE_MARGIN = 1.5

_BINS = ("bin_1", "bin_2")


@dataclass(frozen=True)
class Jaccard:
    """Match rule that links two texts if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Each shingle has ``shingle_words`` words. ``shingle_hash`` must return an unsigned 64-bit integer and affects only
    performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    shingle_hash: Callable[[bytes], int] = xxhash.xxh3_64_intdigest

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and a shingle must have a word"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so that all comparisons use integer arithmetic."""
        return Fraction(str(self.threshold)).limit_denominator().as_integer_ratio()

    def links(self, one: set[bytes], other: set[bytes]) -> bool:
        """Return whether two full shingle sets meet the threshold."""
        return self.is_reached(*_intersection_and_union_sizes(one, other))

    def is_reached(self, n_shared: int, n_union: int) -> bool:
        """Return whether the given intersection and union sizes meet the threshold."""
        numerator, denominator = self.ratio
        return n_shared * denominator >= numerator * n_union

    def least_shared(self, size: str) -> Column:
        """Return the minimum overlap that a set of this size needs to meet the threshold."""
        numerator, denominator = self.ratio
        return expr(f"({size} * {numerator} + {denominator - 1}) DIV {denominator}")

    def may_link(self) -> Column:
        """Return the positional filter for two postings of a shingle, assuming it is the first their sets share."""
        numerator, denominator = self.ratio
        return expr(
            f"least(n_left_1, n_left_2) * {numerator + denominator} >= {numerator} * (size_1 + size_2)"
        )


def _intersection_and_union_sizes(
    one: set[bytes], other: set[bytes]
) -> tuple[int, int]:
    n_shared = len(one & other)
    return n_shared, len(one) + len(other) - n_shared


def jaccard_join(
    documents: DataFrame,
    method: Jaccard = Jaccard(),
    count_links: bool = False,
    bin_bytes: int = BIN_BYTES,
) -> DataFrame:
    """Cluster documents by ``text`` similarity and return ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest ID in the row's connected component. ``count_links`` adds ``n_links``, the number
    of other rows that a row links to. Counting does not materialize pairs, but must verify every pair in a cluster.

    Texts are compared in full regardless of length, and the threshold is inclusive. Null texts and texts without words
    have no links. ``component_id`` is null only if the component has no non-null ID. Rows with duplicate IDs are
    separate documents, other columns are ignored, and empty input returns no rows. ``bin_bytes`` affects only how the
    work is partitioned.
    """
    nodes, texts, members = _build_prefix_index(documents, method, bin_bytes)
    edge_dfs = [] if count_links else [_find_leader_links(members, texts, method)]
    components = (
        connected_components(edge_dfs[0].select("node", "root")) if edge_dfs else None
    )
    edge_dfs.append(
        _find_remaining_links(members, components, texts, method, count_links)
    )
    if components is None or not edge_dfs[-1].isEmpty():
        components = connected_components(
            edge_dfs[0].union(edge_dfs[-1]).select("node", "root")
        )

    linked = (
        nodes.where("n_shingles > 0")
        .join(components, "node", "left")
        .where("component IS NOT NULL OR n_rows > 1")
    )
    linked = checkpoint(
        linked.select(
            *ROW_KEY, "node", "n_rows", coalesce("component", "node").alias("component")
        )
    )
    min_ids = checkpoint(
        linked.groupBy("component").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("count")
        )
    )
    labeled = lookup(linked.drop("doc_id"), min_ids, ["component"], counted_in="count")
    output_cols = [coalesce("first_id", "doc_id").alias("component_id")]
    if count_links:
        labeled = labeled.join(
            edge_dfs[0].groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        output_cols.append(
            expr("IF(n_shingles > 0, n_rows - 1 + coalesce(n_links, 0), 0) AS n_links")
        )
    by_text = nodes.select("text_sha256", "n_shingles", "n_rows").join(
        labeled.drop("n_rows"), "text_sha256", "left"
    )
    doc_digests = documents.select("doc_id", text_digest("text").alias("text_sha256"))
    result = lookup(
        doc_digests, checkpoint(by_text), ["text_sha256"], counted_in="n_rows"
    )
    return result.select("doc_id", "n_shingles", *output_cols)


def jaccard_links(
    documents: DataFrame, method: Jaccard = Jaccard(), bin_bytes: int = BIN_BYTES
) -> DataFrame:
    """Return the links that form the components of ``jaccard_join``.

    The output columns are ``id1``, ``id2``, ``n_shared``, ``n_union``, ``similarity`` and ``is_copy``.

    Each distinct text is represented by its smallest ID. Two distinct linked texts produce one row, with the smaller
    representative as ``id1``. Each exact duplicate of a representative is the ``id2`` of one ``is_copy`` row, so output
    is linear rather than quadratic in the number of duplicates. Filter the result to get links at a higher threshold.

    Texts are compared in full regardless of length, and the threshold is inclusive. Null texts and texts without words
    produce no rows. Null IDs sort last. Distinct texts with the same ID link as usual, while a row with the same ID and
    text as a representative adds nothing. Other columns are ignored, and empty input returns no rows.
    """

    def compute_overlaps(group_pairs: pa.Table, rows: pa.Table) -> pa.Table:
        get_shingles = _shingles_by_row(rows, method)
        matches = []
        for i, j in _expand_group_pairs(group_pairs, rows):
            n_shared, n_union = _intersection_and_union_sizes(
                get_shingles(i), get_shingles(j)
            )
            if method.is_reached(n_shared, n_union):
                matches.append((i, j, n_shared, n_union))
        left_idx, right_idx, *sizes = np.array(matches, np.int64).reshape(-1, 4).T
        return pa.table(
            [*map(rows["doc_id"].take, (left_idx, right_idx)), *sizes],
            ["a", "b", "n_shared", "n_union"],
        )

    nodes, texts, members = _build_prefix_index(documents, method, bin_bytes)
    grouped = _assign_groups(members, None)
    id_type = dict(documents.dtypes)["doc_id"]
    cogrouped = _cogroup_by_bin_pair(
        _find_candidate_group_pairs(grouped, method), grouped, grouped, texts
    )
    overlaps = cogrouped.applyInArrow(
        compute_overlaps, f"a {id_type}, b {id_type}, n_shared long, n_union long"
    )
    id_exprs = "least(a, b) AS id1", "IF(least(a, b) = a, b, a) AS id2"
    distinct_text_links = overlaps.selectExpr(
        *id_exprs, "n_shared", "n_union", "false AS is_copy"
    )

    duplicated = (
        nodes.where("n_shingles > 0 AND n_rows > 1")
        .drop("hashes")
        .withColumnRenamed("doc_id", "id1")
    )
    doc_digests = documents.select(
        col("doc_id").alias("id2"), text_digest("text").alias("text_sha256")
    )
    copies = lookup(
        doc_digests, duplicated, ["text_sha256"], counted_in="n_rows"
    ).where("id1 IS DISTINCT FROM id2")
    links = distinct_text_links.union(
        copies.selectExpr("id1", "id2", "n_shingles", "n_shingles", "true")
    )
    return links.selectExpr(
        "id1",
        "id2",
        "n_shared",
        "n_union",
        "n_shared / n_union AS similarity",
        "is_copy",
    )


def _build_prefix_index(
    documents: DataFrame, method: Jaccard, bin_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all nodes, the texts of the nodes left after early pruning, and the binned nodes that have a prefix."""
    ship_library(documents.sparkSession)
    nodes = stored(_distinct_texts(documents, method))
    unpruned = join_by_row_key(
        documents, _filter_candidate_nodes(nodes, method), "inner"
    )
    texts = stored(
        unpruned.selectExpr(
            "node", "doc_id", "n_rows", "binary(row.text) AS text"
        ).dropDuplicates(["node"])
    )
    return (
        nodes,
        texts,
        checkpoint(_assign_bins(stored(_compute_prefixes(texts, method)), bin_bytes)),
    )


def _hash_shingles(
    texts: DataFrame, method: Jaccard, fraction: float = 1.0
) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and the shingle ``hashes`` in the lowest ``fraction`` of the hash space."""
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def hash_text(text: bytes) -> tuple[int, np.ndarray]:
        shingles = shingle_set(text, method.shingle_words)
        hashes = np.fromiter(
            map(method.shingle_hash, shingles), np.uint64, len(shingles)
        )
        return len(shingles), hashes[hashes <= max_hash].view(np.int64)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sizes, hashes = zip(*map(hash_text, as_list(batch["text"])))
            with_sizes = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes, pa.int64())
            )
            yield with_sizes.append_column(
                "hashes", pa.array(hashes, pa.list_(pa.int64()))
            )

    return texts.mapInArrow(
        hash_batches,
        f"{texts.drop('text').schema.toDDL()}, n_shingles long, hashes array<long>",
    )


def _distinct_texts(documents: DataFrame, method: Jaccard) -> DataFrame:
    """Deduplicate documents into one ``node`` per distinct text.

    Each node has the ``ROW_KEY`` of the row with the smallest ID, ``n_rows``, ``n_shingles`` and sampled ``hashes``.
    """
    text = null_to_empty("text").cast("binary").alias("text")
    texts = documents.select("doc_id", text_digest("text").alias("text_sha256"), text)
    hashed = _hash_shingles(
        texts, method, _PROBE_MARGIN * max(1 - method.threshold, 0.05)
    )
    aggs = (first(name).alias(name) for name in ("n_shingles", "hashes"))
    distinct = hashed.groupBy("text_sha256").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"), *aggs
    )
    return distinct.withColumn("node", monotonically_increasing_id())


def _filter_candidate_nodes(nodes: DataFrame, method: Jaccard) -> DataFrame:
    """Drop nodes that provably have too many singleton shingles to meet the threshold.

    Every text samples the same hash range, so a hash found in only one text's sample occurs in no other text.
    """
    by_hash = nodes.select("node", explode("hashes").alias("hash")).groupBy("hash")
    singletons = by_hash.agg(
        F.min("node").alias("node"), F.count("*").alias("count")
    ).where("count = 1")
    with_counts = nodes.join(
        singletons.groupBy("node").agg(F.count("*").alias("n_lone")), "node", "left"
    )
    can_meet_threshold = expr(
        "n_shingles - coalesce(n_lone, 0)"
    ) >= method.least_shared("n_shingles")
    return (
        with_counts.where("n_shingles > 0")
        .where(can_meet_threshold)
        .select(*ROW_KEY, "node", "n_rows")
    )


def _compute_prefixes(texts: DataFrame, method: Jaccard) -> DataFrame:
    """Return ``size``, ``n_bytes``, ``prefix`` (without singletons) and ``family`` for each node that can have a link.

    ``family`` is the node's smallest shared hash, which near-duplicates are likely to have in common.
    """
    hashed = stored(
        _hash_shingles(
            texts.select("node", length("text").alias("n_bytes"), "text"), method
        )
    )
    postings = hashed.select("node", explode("hashes").alias("hash"))
    shared = lookup(
        postings,
        stored(postings.groupBy("hash").count().where("count > 1")),
        ["hash"],
        counted_in="count",
    )
    rarest_first = sort_array(collect_list(struct("count", "hash")))["hash"]
    ordered = (
        shared.groupBy("node")
        .agg(rarest_first.alias("shared"))
        .join(hashed.drop("hashes"), "node")
    )
    prefix_length = (F.size("shared") - method.least_shared("n_shingles") + 1).cast(
        "int"
    )
    return ordered.where(prefix_length > 0).select(
        "node",
        col("n_shingles").alias("size"),
        "n_bytes",
        F.slice("shared", 1, prefix_length).alias("prefix"),
        array_min("shared").alias("family"),
    )


def _assign_bins(prefixes: DataFrame, bin_bytes: int) -> DataFrame:
    """Assign each node to a ``bin`` bounded by node count and text size."""
    sort_keys = "family", "size", xxhash64("prefix"), "node"
    ordered = prefixes.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ordered = checkpoint(ordered.withColumn("place", monotonically_increasing_id()))
    chunk_start = col("place") - col("place") % _BIN_NODES
    capped_bytes = least("n_bytes", lit(bin_bytes))
    byte_offset = (
        F.sum(capped_bytes).over(Window.partitionBy(chunk_start).orderBy("place"))
        - capped_bytes
    )
    return ordered.select(
        "node",
        "size",
        "prefix",
        (chunk_start + floor(byte_offset / bin_bytes)).alias("bin"),
    )


def _assign_groups(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """Add each member's ``component`` (null if unknown) and ``group`` (the smallest node ID in its group)."""
    if components is None:
        members = members.withColumn("component", lit(None).cast("long"))
    else:
        members = members.join(components, "node", "left")
    group_window = Window.partitionBy("bin", "size", "prefix", "component")
    return checkpoint(members.withColumn("group", F.min("node").over(group_window)))


def _build_postings(grouped: DataFrame, method: Jaccard) -> DataFrame:
    """Return one row per ``hash`` in each group's prefix. ``n_left`` counts the shingles from that position onward."""
    entries = grouped.where("node = group").select(
        "*", posexplode("prefix").alias("position", "hash")
    )
    n_remaining = method.least_shared("size") + F.size("prefix") - col("position") - 1
    return entries.select(
        "hash", "bin", "group", "component", "size", n_remaining.alias("n_left")
    )


def _find_leader_links(
    members: DataFrame, texts: DataFrame, method: Jaccard
) -> DataFrame:
    """Find the links to each shingle's leader.

    The leader is the node with the smallest fraction of its set before that shingle, so it differs least from the rest.
    """
    grouped = _assign_groups(members, None)
    postings = _build_postings(grouped, method)
    best = F.max(
        struct(col("n_left") / col("size"), "group", "bin", "size", "n_left")
    ).alias("best")
    leaders = (
        postings.groupBy("hash")
        .agg(best, F.count("*").alias("count"))
        .where("count > 1")
    )
    fields = (f"best.{name} AS {name}_2" for name in ("group", "bin", "size", "n_left"))
    leaders = checkpoint(leaders.selectExpr("hash AS hash_1", "count", *fields))
    pairs = lookup(
        with_side_suffix(postings, 1), leaders, ["hash_1"], counted_in="count"
    ).where(method.may_link())
    self_pairs = grouped.where("node != group").selectExpr(
        "bin", "bin", "group", "group"
    )
    pairs = (
        pairs.where("group_1 != group_2")
        .select(*_BINS, "group_1", "group_2")
        .union(self_pairs)
    )
    return _verified(
        pairs, grouped, grouped.where("node = group"), texts, method, count_links=False
    )


def _find_remaining_links(
    members: DataFrame,
    components: DataFrame | None,
    texts: DataFrame,
    method: Jaccard,
    count_links: bool,
) -> DataFrame:
    """Find the links among all candidate group pairs that are not already connected in ``components``."""
    grouped = _assign_groups(members, components)
    return _verified(
        _find_candidate_group_pairs(grouped, method),
        grouped,
        grouped,
        texts,
        method,
        count_links,
    )


def _find_candidate_group_pairs(grouped: DataFrame, method: Jaccard) -> DataFrame:
    """Return the group pairs, with their bins, that pass the filter and are not in the same component."""
    postings = _build_postings(grouped, method)
    component_counts = postings.groupBy("hash", "component").count()
    hash_stats = component_counts.groupBy("hash").agg(
        expr(
            "max_by(component, count) FILTER (WHERE component IS NOT NULL) AS largest"
        ),
        expr("sum(count) AS count"),
        expr("count(*) > 1 OR (count(component) = 0 AND sum(count) > 1) AS unsettled"),
    )
    postings = lookup(
        postings,
        checkpoint(hash_stats.where("unsettled")),
        ["hash"],
        counted_in="count",
    )
    postings = postings.withColumn("is_inner", expr("(component = largest) IS TRUE"))
    postings = checkpoint(postings.drop("largest", "count", "unsettled"))

    pairs = (
        Blocks(postings.where("NOT is_inner"), postings, keys=[("hash",)])
        .pairs()
        .where(method.may_link())
    )
    pairs = pairs.where(
        "(is_inner_2 OR group_1 < group_2) AND (component_1 = component_2) IS NOT TRUE"
    )
    self_pairs = grouped.where("node != group AND component IS NULL").selectExpr(
        "bin", "bin", "group", "group"
    )
    return pairs.select(*_BINS, "group_1", "group_2").union(self_pairs)


def _verified(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    texts: DataFrame,
    method: Jaccard,
    count_links: bool,
) -> DataFrame:
    """Expand group pairs to member pairs from ``left`` and ``right``, and verify them on their full shingle sets.

    Each bin pair produces one row per linked ``node``, with a ``root`` that it is connected to and its ``n_links``.
    ``n_links`` is only meaningful when ``count_links`` is set.
    """

    def verify(group_pairs: pa.Table, rows: pa.Table) -> pa.Table:
        nodes = as_list(rows["node"])
        row_counts = as_list(rows["n_rows"])
        roots = rows["root"].to_numpy().copy()
        get_shingles = _shingles_by_row(rows, method)
        n_links = Counter()
        for i, j in _expand_group_pairs(group_pairs, rows):
            if (count_links or roots[i] != roots[j]) and method.links(
                get_shingles(i), get_shingles(j)
            ):
                n_links.update({i: row_counts[j], j: row_counts[i]})
                roots[roots == roots[j]] = roots[i]
        linked = [
            (nodes[row_idx], roots[row_idx], count)
            for row_idx, count in n_links.items()
        ]
        return pa.table(
            list(np.array(linked, np.int64).reshape(-1, 3).T),
            ["node", "root", "n_links"],
        )

    return stored(
        _cogroup_by_bin_pair(pairs, left, right, texts).applyInArrow(
            verify, "node long, root long, n_links long"
        )
    )


def _cogroup_by_bin_pair(
    pairs: DataFrame, left: DataFrame, right: DataFrame, texts: DataFrame
) -> PandasCogroupedOps:
    """Cogroup group pairs with their member rows by bin pair, sending each text once per side, not per candidate."""
    pairs = checkpoint(pairs.distinct())

    def select_members(side: int, members: DataFrame) -> DataFrame:
        groups = pairs.select(
            *_BINS, col(f"group_{side}").alias("group"), lit(side).alias("side")
        ).distinct()
        return groups.join(
            members.select(
                "group", "node", coalesce("component", "node").alias("root")
            ),
            "group",
        )

    rows = lookup(
        checkpoint(select_members(1, left).union(select_members(2, right))),
        texts,
        ["node"],
    )
    rows = rows.withColumnsRenamed({"bin_1": "left_bin", "bin_2": "right_bin"})
    return pairs.groupBy(*_BINS).cogroup(rows.groupBy("left_bin", "right_bin"))


def _expand_group_pairs(
    group_pairs: pa.Table, rows: pa.Table
) -> Iterator[tuple[int, int]]:
    """Expand one bin pair's group pairs to member pairs, yielded as indices into ``rows``."""
    members = defaultdict(list)
    for row_idx, side_and_group in enumerate(
        zip(as_list(rows["side"]), as_list(rows["group"]))
    ):
        members[side_and_group].append(row_idx)
    for group_1, group_2 in zip(
        as_list(group_pairs["group_1"]), as_list(group_pairs["group_2"])
    ):
        left_idx = members[1, group_1]
        right_idx = members[2, group_2]
        yield from (
            combinations(left_idx, 2)
            if group_1 == group_2
            else product(left_idx, right_idx)
        )


def _shingles_by_row(rows: pa.Table, method: Jaccard) -> Callable[[int], set[bytes]]:
    return cache(
        lambda row_idx: shingle_set(rows["text"][row_idx].as_py(), method.shingle_words)
    )
