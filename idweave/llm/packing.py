"""Sequence packing: concatenate the token ids of all documents and split them into fixed-length training sequences.

Each document's offset in the token stream is a prefix sum, computed in two passes to avoid shuffling token ids. The
first tokenizes each partition and computes local offsets. The second adds the totals of the preceding partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from idweave.llm.batches import rebatch_by_bytes
from idweave.llm.cluster import stored
from idweave.llm.corpus import null_to_empty, to_valid_utf8
from idweave.llm.tokenizer import load, broadcast_tokenizer
from idweave.runtime import broadcast_if_small, create_small_table


@dataclass(frozen=True)
class PackedCorpus:
    """A corpus packed into sequences of ``length`` tokens. Only the last sequence can be shorter.

    ``pieces`` has one row per document segment within a sequence: ``doc_id``, ``start`` (token offset in the
    document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (token offset in the sequence) and
    ``ids`` (the raw bytes of an ``id_type`` array).
    """

    pieces: DataFrame
    length: int
    n_tokens: int
    id_type: np.dtype

    @property
    def n_sequences(self) -> int:
        """The number of sequences. Sequence ids are contiguous and start at 0."""
        return -(-self.n_tokens // self.length)

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and document ``boundaries``.

        The last sequence is padded to full length unless its length is a power of two, which already batches well.
        """
        boundaries = sort_array(
            collect_list(struct("offset", "doc_id", "start", "length"))
        )
        sequences = self.pieces.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"),
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
            boundaries.alias("boundaries"),
        )
        padded = rpad(
            "ids",
            self.length * self.id_type.itemsize,
            lit(np.array(pad_id, self.id_type).tobytes()),
        )
        return sequences.withColumn(
            "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
        )


def pack(
    documents: DataFrame,
    end_id: int,
    length: int = 2048,
    tokenizer_path: str | None = None,
    section: Column | None = None,
) -> PackedCorpus:
    """Tokenize rows of ``doc_id`` and ``text``, append the EOS token ``end_id`` to each, and pack them into sequences.

    Documents are packed in partition order, then row order. For a layout independent of partitioning, sort the input
    first or pass a string column as ``section``. Runs of adjacent rows with the same value, such as file splits, are
    then ordered by that value without a shuffle.

    Long texts span multiple sequences, and a null or empty text produces only ``end_id``. Rows with null or duplicate
    ids are each packed, other columns are ignored, and empty input produces no segments.
    """
    if length < 1:
        raise ValueError("length must be positive")
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    id_type = load(tokenizer.value).id_type
    section = lit("") if section is None else null_to_empty(section)
    texts = documents.select(
        "doc_id", section.alias("section"), to_valid_utf8("text").alias("text")
    )
    # Materialize the first pass, since recomputing it could change the partitioning or ordering.
    encoded = stored(
        _encode_texts(texts, tokenizer, np.array(end_id, id_type).tobytes())
    )

    base_offsets, n_tokens = _compute_base_offsets(encoded)
    with_offsets = encoded.join(base_offsets, "run").withColumn(
        "first", expr("base + before")
    )

    sequence_ids = expr(
        f"explode(sequence(first DIV {length}, (first + doc_tokens - 1) DIV {length}))"
    )
    sequence_start = col("sequence_id") * length - col("first")
    start = greatest(sequence_start, lit(0))
    n_ids = least(sequence_start + length, "doc_tokens") - start
    ids = substring(
        "ids",
        (start * id_type.itemsize + 1).cast("int"),
        (n_ids * id_type.itemsize).cast("int"),
    )
    segments = with_offsets.withColumn("sequence_id", sequence_ids).select(
        "doc_id",
        start.alias("start"),
        n_ids.alias("length"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start).alias("offset"),
        ids.alias("ids"),
    )
    return PackedCorpus(segments, length, n_tokens, id_type)


def _compute_base_offsets(encoded: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``base`` that converts local offsets to global ones for each ``run``, and the total token count."""
    aggs = (
        F.sum("doc_tokens"),
        F.min("before"),
        F.max(col("before") + col("doc_tokens")),
    )
    base_offsets, n_tokens = [], 0
    for section, _, run, run_tokens, start, end in sorted(
        encoded.groupBy("section", "part", "run").agg(*aggs).collect()
    ):
        if end - start != run_tokens:
            raise ValueError(f"The rows of the section {section!r} are not adjacent")
        base_offsets.append((run, n_tokens - start))
        n_tokens += run_tokens
    offsets_df = create_small_table(
        encoded.sparkSession, base_offsets, "run long, base long"
    )
    return broadcast_if_small(offsets_df, len(base_offsets), row_bytes=32), n_tokens


def _encode_texts(
    texts: DataFrame, tokenizer: Broadcast, eos_bytes: bytes
) -> DataFrame:
    """Replace each text with its token ``ids``, token count ``doc_tokens`` and partition-local offset ``before``.

    ``part`` is the partition id, and ``run`` identifies the rows of one section within one partition.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in rebatch_by_bytes(batches):
            ids = pc.binary_join_element_wise(
                load(tokenizer.value).encode(batch["text"]), eos_bytes, b""
            )
            doc_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // len(
                eos_bytes
            )
            ends = offset + np.cumsum(doc_tokens)
            offset = ends[-1]
            passthrough = {name: batch[name] for name in ("doc_id", "section")}
            yield pa.record_batch(
                {
                    **passthrough,
                    "doc_tokens": doc_tokens,
                    "before": ends - doc_tokens,
                    "ids": ids,
                }
            )

    schema = (
        f"{texts.drop('text').schema.toDDL()}, doc_tokens long, before long, ids binary"
    )
    encoded = texts.mapInArrow(encode_batches, schema).withColumn(
        "part", spark_partition_id()
    )
    return encoded.withColumn("run", xxhash64("section", "part"))
