"""Byte-level token alignment between two tokenizers, for model distillation or tokenizer transplantation.

Short texts are aligned without a shuffle. Long texts are split into byte ranges that are distributed across tasks,
and the resulting fragments are merged by tree reduction. Alignments are materialized once, so counting and scoring
their links does not rescan the text.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache, reduce
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from idweave.llm.batches import (
    as_list,
    count_pairs,
    unflatten_bytes,
    flatten_bytes,
    segment_ids,
    split_by_size,
    rebatch_by_bytes,
)
from idweave.llm.cluster import stored
from idweave.llm.corpus import to_valid_utf8
from idweave.llm.fragments import (
    A_ENDS,
    B_ENDS,
    BOTH_END,
    Aligner,
    Fragment,
    Tokens,
    split_into_chunks,
)
from idweave.llm.tokenizer import (
    DEFAULT_PIECES_FILE,
    default_path,
    load,
    broadcast_tokenizer,
)
from idweave.operators.lookup import lookup

_TEXT_BYTES_PER_BATCH = 2 << 20
_LINKS_PER_BATCH = 500_000
_CHUNKS_PER_BATCH = 64
_PARTIAL_COUNTS_PER_MERGE = 16

_TOKENS = pa.struct({"a_ids": pa.binary(), "b_ids": pa.binary(), "steps": pa.binary()})
_FRAGMENT = pa.struct(dict.fromkeys(Fragment._fields, _TOKENS))
_FRAGMENT_DDL = "struct<prefix: {0}, closed: {0}, suffix: {0}>".format(
    "struct<a_ids: binary, b_ids: binary, steps: binary>"
)


class AlignedBatch(NamedTuple):
    """Concatenated alignments of several documents within a task. ``bounds`` holds their offsets into ``steps``."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    steps: np.ndarray
    bounds: np.ndarray

    def links(self) -> pa.DictionaryArray:
        """Return each link's token IDs packed into an int64, with A in the high 32 bits and B in the low 32 bits."""
        a_ended = self.steps != B_ENDS
        b_ended = self.steps != A_ENDS
        a_ids = self.a_ids[np.cumsum(a_ended) - a_ended]
        b_ids = self.b_ids[np.cumsum(b_ended) - b_ended]
        return pa.array(a_ids.astype(np.int64) << 32 | b_ids).dictionary_encode()

    def spelled_groups(self) -> pa.Array:
        """Serialize each document's alignment groups as ``a1,a2|b1;a3|b2,b3``."""
        a_is_last, b_is_last = (
            self.steps[self.steps != other] == BOTH_END for other in (B_ENDS, A_ENDS)
        )
        a_offsets, b_offsets = (
            np.append(0, np.flatnonzero(is_last) + 1)
            for is_last in (a_is_last, b_is_last)
        )
        # An A token follows the B tokens of earlier groups; a B token also follows the A tokens of its own group.
        a_positions = (
            np.arange(len(a_is_last)) + b_offsets[np.cumsum(a_is_last) - a_is_last]
        )
        b_positions = (
            np.arange(len(b_is_last)) + a_offsets[np.cumsum(b_is_last) - b_is_last + 1]
        )
        indices = np.empty(len(a_positions) + len(b_positions), np.int32)
        indices[a_positions] = 3 * self.a_ids.astype(np.int32) + a_is_last
        indices[b_positions] = 3 * self.b_ids.astype(np.int32) + 2 * b_is_last
        text, offsets = flatten_bytes(
            _build_id_strings(int(indices.max(initial=0) // 3).bit_length()).take(
                indices
            )
        )
        n_groups = np.searchsorted(np.flatnonzero(self.steps == BOTH_END), self.bounds)
        return pc.binary_slice(
            unflatten_bytes(
                text,
                offsets[a_offsets[n_groups] + b_offsets[n_groups]],
                pa.large_binary(),
            ),
            0,
            -1,
        )


@lru_cache(maxsize=2)
def _build_id_strings(id_bits: int) -> pa.Array:
    """Format every ID with each delimiter: ``,`` within a side of a group, ``|`` after side A, ``;`` after side B."""
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(1 << id_bits) for sep in ",|;"],
        pa.large_binary(),
    )


@dataclass(frozen=True)
class Alignments:
    """Token alignments. ``table`` has a unique ``row``, ``doc_id``, packed ``a_ids``/``b_ids`` and link ``steps``."""

    table: DataFrame
    id_types: tuple[np.dtype, np.dtype]

    def per_document(
        self, func: Callable[[AlignedBatch], dict], extra_ddl: str
    ) -> DataFrame:
        """Return ``row``, ``doc_id`` and the columns ``func`` computes per batch, whose schema is ``extra_ddl``."""
        id_types = self.id_types

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, aligned in _unpack_batches(batches, id_types):
                yield pa.record_batch(
                    {"row": rows["row"], "doc_id": rows["doc_id"], **func(aligned)}
                )

        return self.table.mapInArrow(
            map_batches,
            f"{self.table.select('row', 'doc_id').schema.toDDL()}, {extra_ddl}",
        )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], id_types: Sequence[np.dtype]
) -> Iterator[tuple[pa.RecordBatch, AlignedBatch]]:
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["steps"]).to_numpy(), _LINKS_PER_BATCH
        ):
            rows = batch.slice(start, end - start)
            ids = (
                flatten_bytes(rows[name])[0].view(dtype)
                for name, dtype in zip(("a_ids", "b_ids"), id_types)
            )
            yield rows, AlignedBatch(*ids, *flatten_bytes(rows["steps"]))


def align_tokens(
    documents: DataFrame,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
    chunk_bytes: int = 32 << 10,
    fan_in: int = 8,
) -> Alignments:
    """Tokenize each ``text``, prefixed with a space, using two tokenizer files and align the tokens.

    Special token strings are treated as plain text. A text yields no tokens if it is null, empty, or does not
    round-trip through both tokenizers. Texts are never truncated. Rows with a null or duplicate ``doc_id`` are separate
    documents, other columns are ignored, and empty input produces no rows. ``chunk_bytes`` sets the chunk size and
    ``fan_in`` the number of fragments merged per tree node; neither affects the result.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError("chunk_bytes must be at least 1 and fan_in at least 2")
    spark = documents.sparkSession
    paths = (tokenizer_a, tokenizer_b or default_path(DEFAULT_PIECES_FILE))
    tokenizers = [
        broadcast_tokenizer(spark, path, special_tokens=False) for path in paths
    ]
    texts = documents.select("doc_id", to_valid_utf8("text").alias("text"))
    end = octet_length("text") + 1

    short_texts = texts.filter(end <= chunk_bytes).withColumns(
        {"start": lit(0), "end": end}
    )
    roots = [_build_fragments(short_texts, tokenizers)]
    chunks = _chunk_texts(texts.filter(end > chunk_bytes), chunk_bytes)
    level = stored(
        _build_fragments(chunks.hint("rebalance", "serial", "place"), tokenizers)
    )
    max_nodes = level.select(F.max("n_places")).first()[0] or 1
    roots.append(level.filter("n_places = 1"))
    while max_nodes > 1:
        level = stored(
            _merge_fragment_level(level.filter("n_places > 1"), tokenizers, fan_in)
        )
        max_nodes = -(-max_nodes // fan_in)
        roots.append(level.filter("n_places = 1"))

    # A text starts and ends on a shared token boundary, so all its tokens are in closed groups.
    closed_cols = [
        coalesce(f"fragment.closed.{name}", lit(b"")).alias(name)
        for name in _TOKENS.names
    ]
    aligned_df = reduce(
        DataFrame.union, (root.select("doc_id", *closed_cols) for root in roots)
    )
    id_types = tuple(load(tokenizer.value).id_type for tokenizer in tokenizers)
    return Alignments(
        stored(aligned_df.withColumn("row", monotonically_increasing_id())), id_types
    )


@lru_cache(maxsize=1)
def _load_aligner(*definitions: str | bytes) -> Aligner:
    return Aligner(*map(load, definitions))


def _chunk_texts(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split texts into chunks with a text key (``serial``), chunk index (``place``) and chunk count (``n_places``)."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"].cast(pa.large_binary())):
                chunks = list(split_into_chunks(text.as_py(), chunk_bytes))
                for indices in batched(range(len(chunks)), _CHUNKS_PER_BATCH):
                    chunk_texts, starts, ends = zip(
                        *(chunks[index] for index in indices)
                    )
                    columns = {
                        name: batch[name].take([row] * len(indices))
                        for name in ("doc_id", "serial")
                    }
                    meta = {
                        "place": indices,
                        "n_places": [len(chunks)] * len(indices),
                        "start": starts,
                        "end": ends,
                    }
                    yield pa.record_batch(
                        columns | meta | {"text": pa.array(chunk_texts, pa.string())}
                    )

    keyed_df = texts.withColumn("serial", monotonically_increasing_id())
    extra_ddl = "place long, n_places long, start long, end long, text string"
    # Materialize so the generated keys stay stable if the downstream shuffle is retried.
    return stored(
        keyed_df.mapInArrow(
            chunk_batches, f"{keyed_df.drop('text').schema.toDDL()}, {extra_ddl}"
        )
    )


def _fragments_to_arrow(fragments: Iterator[Fragment | None]) -> pa.Array:
    rows = [
        fragment and tuple(part and asdict(part) for part in fragment)
        for fragment in fragments
    ]
    return pa.array(rows, _FRAGMENT)


def _build_fragments(chunks: DataFrame, tokenizers: Sequence[Broadcast]) -> DataFrame:
    """Align each chunk, replacing its ``text``, ``start`` and ``end`` columns with a ``fragment``."""
    input_cols = ["text", "start", "end"]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _TEXT_BYTES_PER_BATCH):
            aligner = _load_aligner(*(tokenizer.value for tokenizer in tokenizers))
            fragments = aligner.fragments(
                batch["text"], as_list(batch["start"]), as_list(batch["end"])
            )
            yield batch.drop_columns(input_cols).append_column(
                "fragment", _fragments_to_arrow(fragments)
            )

    return chunks.mapInArrow(
        align_batches,
        f"{chunks.drop(*input_cols).schema.toDDL()}, fragment {_FRAGMENT_DDL}",
    )


def _merge_fragment_level(
    level: DataFrame, tokenizers: Sequence[Broadcast], fan_in: int
) -> DataFrame:
    """Run one level of the tree reduction, merging every ``fan_in`` adjacent fragments of a text into one."""

    def merge_children(children: pa.Table) -> pa.Table:
        rows = children.sort_by("child")["fragment"].to_pylist()
        fragments = (
            row and Fragment(*(part and Tokens(**part) for part in row.values()))
            for row in rows
        )
        parent = reduce(
            _load_aligner(*(tokenizer.value for tokenizer in tokenizers)).compose,
            fragments,
            Fragment(),
        )
        return (
            children.slice(0, 1)
            .drop_columns(["child", "fragment"])
            .append_column("fragment", _fragments_to_arrow([parent]))
        )

    parent_cols = {
        "place": expr(f"place DIV {fan_in}"),
        "n_places": ceil(col("n_places") / fan_in),
    }
    children = level.withColumn("child", col("place")).withColumns(parent_cols)
    return children.groupBy("serial", "place").applyInArrow(
        merge_children, level.schema
    )


def pair_counts(alignments: Alignments) -> DataFrame:
    """Compute the document frequency (``n_documents``) of each linked ``a_id`` and ``b_id`` pair.

    ``is_best`` flags the most frequent pair for each ``a_id``, including ties.
    """
    id_types = alignments.id_types

    def count_batch(aligned: AlignedBatch) -> pa.RecordBatch:
        links = aligned.links()
        _, codes, _ = count_pairs(segment_ids(aligned.bounds), links.indices.to_numpy())
        return pa.record_batch({"pair": links.dictionary, "n": np.bincount(codes)})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_counts in batched(
            (count_batch(aligned) for _, aligned in _unpack_batches(batches, id_types)),
            _PARTIAL_COUNTS_PER_MERGE,
        ):
            summed = (
                pa.Table.from_batches(batch_counts)
                .group_by("pair", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from summed.to_batches()

    partial_counts = alignments.table.mapInArrow(
        count_partition, "pair long, n_sum long"
    )
    ids = expr("shiftright(pair, 32) AS a_id"), expr(f"pair % {1 << 32} AS b_id")
    counts = partial_counts.groupBy(*ids).agg(F.sum("n_sum").alias("n_documents"))
    # Each window partition is bounded by the vocabulary size of tokenizer B.
    return counts.withColumn(
        "is_best",
        col("n_documents") == F.max("n_documents").over(Window.partitionBy("a_id")),
    )


def score_links(
    alignments: Alignments, counts: DataFrame, max_broadcast: int = 2_000_000
) -> DataFrame:
    """Compute ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and link frequency scores per ``row`` and ``doc_id``.

    ``counts`` is the output of ``pair_counts``. ``n_best`` counts the links flagged ``is_best``, and ``count_sum``
    sums ``n_documents`` over all links; missing pairs contribute zero. Up to ``max_broadcast`` of the most frequent
    pairs are broadcast to avoid hot keys. The rest use a shuffle join, which gives the same result.
    """
    pair = expr("shiftleft(a_id, 32) | b_id AS pair")
    counts = stored(counts.select(pair, "n_documents", col("is_best").cast("byte")))
    binned = counts.withColumn("grade", floor(4 * log2("n_documents")))
    histogram = dict(sorted(binned.groupBy("grade").count().collect(), reverse=True))
    hot_bins = [
        bin_id
        for bin_id, total in zip(histogram, accumulate(histogram.values()))
        if total <= max_broadcast
    ]
    hot_pairs = (
        binned.filter(col("grade").isin(hot_bins))
        .drop("grade")
        .toArrow()
        .sort_by("pair")
    )
    hot_pairs_bc = counts.sparkSession.sparkContext.broadcast(
        [np.append(column, -1) for column in hot_pairs.columns]
    )

    size_cols = ["n_a", "n_b", "n_groups", "n_links"]
    metrics_ddl = ", ".join(
        f"{name} long" for name in [*size_cols, "n_best", "count_sum"]
    )
    extra_ddl = f"{metrics_ddl}, rare array<struct<pair: long, frequency: long>>"
    scored = alignments.per_document(
        lambda aligned: _score_batch(aligned, *hot_pairs_bc.value), extra_ddl
    )
    if len(hot_bins) == len(histogram):
        return scored.drop("rare")

    scored = stored(scored)
    rare = lookup(
        scored.select("row", inline("rare")), counts, ["pair"], counted_in="n_documents"
    ).groupBy("row")
    rare = rare.agg(
        expr("sum(frequency * is_best) AS rare_best"),
        expr("sum(frequency * n_documents) AS rare_sum"),
    )
    sum_exprs = (
        "n_best + coalesce(rare_best, 0) AS n_best",
        "count_sum + coalesce(rare_sum, 0) AS count_sum",
    )
    return (
        scored.drop("rare")
        .join(rare, "row", "left")
        .selectExpr("row", "doc_id", *size_cols, *sum_exprs)
    )


def _score_batch(
    aligned: AlignedBatch,
    hot_pairs: np.ndarray,
    n_documents: np.ndarray,
    is_best: np.ndarray,
) -> dict:
    """Compute the ``score_links`` metrics over ``hot_pairs`` and return the remaining links in ``rare``.

    ``hot_pairs`` must be sorted, with a sentinel appended.
    """
    links = aligned.links()
    distinct = links.dictionary.to_numpy()
    rows, codes, frequencies = count_pairs(
        segment_ids(aligned.bounds), links.indices.to_numpy()
    )
    positions = np.searchsorted(hot_pairs[:-1], distinct)
    is_hot = (hot_pairs[positions] == distinct)[codes]
    doc_indices = np.arange(len(aligned.bounds))

    def sum_per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[offsets])

    def sum_over_hot_links(values: np.ndarray) -> np.ndarray:
        return sum_per_document(
            values[positions][codes] * frequencies * is_hot,
            np.searchsorted(rows, doc_indices),
        )

    n_a, n_b = (
        sum_per_document(aligned.steps != other, aligned.bounds)
        for other in (B_ENDS, A_ENDS)
    )
    n_links = np.diff(aligned.bounds)
    rare = pa.StructArray.from_arrays(
        [distinct[codes[~is_hot]], frequencies[~is_hot]], ["pair", "frequency"]
    )
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_a + n_b - n_links,
        "n_links": n_links,
        "n_best": sum_over_hot_links(is_best),
        "count_sum": sum_over_hot_links(n_documents),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(rows[~is_hot], doc_indices), rare
        ),
    }
