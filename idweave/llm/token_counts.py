"""Count tokens without materializing token ids, by counting pieces once per distinct pre-token in the corpus.

A document's token count is the sum of frequency times piece count over its distinct pre-tokens. The join is split
in two to avoid skew. The most frequent pre-tokens, which would be hot keys, are broadcast and joined map-side.
The rest use a shuffle join, where no key is frequent enough to be hot.
"""

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
    when,
)

from idweave.llm.batches import as_list, count_pairs, segment_ids, rebatch_by_bytes
from idweave.llm.cluster import stored
from idweave.llm.corpus import null_to_empty, to_valid_utf8
from idweave.llm.tokenizer import load, broadcast_tokenizer
from idweave.operators.lookup import lookup

# Longer pre-tokens are never broadcast and use their SHA-256 hash as the shuffle join key.
_SHORT_BYTES = 31


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    max_broadcast: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row of ``doc_id`` and ``text``.

    Texts are counted without truncation or added tokens. A null text is treated as empty and has no tokens.
    Rows with null or duplicate ids are counted separately, other columns are ignored, and empty input produces an
    empty result. At most ``max_broadcast`` short pre-tokens are broadcast; this limit does not affect the result.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    texts = documents.select(
        "doc_id", n_bytes.alias("n_bytes"), to_valid_utf8("text").alias("text")
    )

    vocabulary = stored(_build_vocabulary(texts, tokenizer))
    common_piece_counts = spark.sparkContext.broadcast(
        _most_common_piece_counts(vocabulary, max_broadcast)
    )
    partial_counts = stored(
        _count_pre_tokens(texts, tokenizer, common_piece_counts).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    pre_token = col("pre_token").cast("binary")
    join_key = (
        when(length(pre_token) <= _SHORT_BYTES, pre_token)
        .otherwise(unhex(sha2(pre_token, 256)))
        .alias("key")
    )
    rare_pre_tokens = partial_counts.select("row", inline("rare")).select(
        "row", join_key, "frequency"
    )
    joined = lookup(
        rare_pre_tokens,
        vocabulary.select(join_key, "n_pieces", "n_rows"),
        ["key"],
        counted_in="n_rows",
    )
    rare_counts = joined.groupBy("row").agg(
        F.sum(col("frequency") * col("n_pieces")).alias("rare_tokens")
    )
    n_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return (
        partial_counts.drop("rare")
        .join(rare_counts, "row", "left")
        .select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))
    )


def _build_vocabulary(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its document frequency (``n_rows``) and piece count (``n_pieces``)."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            pre_tokens, offsets = load(tokenizer.value).pre_tokens(batch["text"])
            _, codes, _ = count_pairs(
                segment_ids(offsets), pre_tokens.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.dictionary.cast(pa.string()),
                    "n_rows": np.bincount(codes),
                }
            )

    @arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            map(load(tokenizer.value).n_pieces, as_list(pre_tokens)), pa.int64()
        )

    batch_counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "pre_token string, n_rows long"
    )
    doc_frequencies = batch_counts.groupBy("pre_token").agg(
        F.sum("n_rows").alias("n_rows")
    )
    return doc_frequencies.withColumn("n_pieces", count_pieces("pre_token"))


def _most_common_piece_counts(vocabulary: DataFrame, limit: int) -> dict[str, int]:
    """Return piece counts for up to ``limit`` top short pre-tokens. A histogram sets the cutoff to avoid a sort."""
    short_pre_tokens = vocabulary.filter(octet_length("pre_token") <= _SHORT_BYTES)
    binned = short_pre_tokens.withColumn("grade", floor(4 * log2("n_rows")))
    histogram = dict(sorted(binned.groupBy("grade").count().collect(), reverse=True))
    top_bins = [
        bin_id
        for bin_id, total in zip(histogram, accumulate(histogram.values()))
        if total <= limit
    ]
    most_common = (
        binned.filter(col("grade").isin(top_bins))
        .select("pre_token", "n_pieces")
        .toArrow()
    )
    return dict(
        zip(as_list(most_common["pre_token"]), as_list(most_common["n_pieces"]))
    )


def _count_pre_tokens(
    texts: DataFrame, tokenizer: Broadcast, common_piece_counts: Broadcast
) -> DataFrame:
    """Replace ``text`` with its ``common_tokens`` count and the frequencies of its ``rare`` pre-tokens."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            pre_tokens, offsets = load(tokenizer.value).pre_tokens(batch["text"])
            rows, codes, frequencies = count_pairs(
                segment_ids(offsets), pre_tokens.indices.to_numpy()
            )
            piece_counts = np.fromiter(
                map(
                    common_piece_counts.value.get,
                    as_list(pre_tokens.dictionary),
                    repeat(-1),
                ),
                np.int64,
            )[codes]
            is_rare = piece_counts < 0
            common_totals = np.bincount(
                rows, frequencies * piece_counts.clip(0), batch.num_rows
            ).astype(np.int64)
            rare_pre_tokens = pre_tokens.dictionary.take(codes[is_rare]).cast(
                pa.string()
            )
            entries = pa.StructArray.from_arrays(
                [rare_pre_tokens, frequencies[is_rare]], ["pre_token", "frequency"]
            )
            rare = pa.ListArray.from_arrays(
                np.searchsorted(rows[is_rare], np.arange(batch.num_rows + 1)), entries
            )
            output_batch = batch.drop_columns("text").append_column(
                "common_tokens", pa.array(common_totals)
            )
            yield output_batch.append_column("rare", rare)

    added_columns_ddl = (
        "common_tokens long, rare array<struct<pre_token: string, frequency: long>>"
    )
    return texts.mapInArrow(
        count_partition, f"{texts.drop('text').schema.toDDL()}, {added_columns_ddl}"
    )
