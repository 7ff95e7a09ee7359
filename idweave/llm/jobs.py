"""Jobs that run the text operators on a directory of tables.

The input tables are ``documents`` and, depending on the job, ``labels``, ``benchmark``, ``conversations`` and
``findings``.
"""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    expr,
    isnotnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from idweave.llm.alignment import AlignedBatch, align_tokens, pair_counts, score_links
from idweave.llm.batches import as_list
from idweave.llm.chat import format_conversations
from idweave.llm.corpus import file_split, read_corpus_table, read_documents
from idweave.llm.decontamination import find_leaks, split_questions_and_answers
from idweave.llm.exact_dedup import find_exact_duplicates
from idweave.llm.filter_audit import (
    apply_filters,
    audit_filters,
    posting_lists,
    find_unique_failures,
    text_rules,
    with_cohorts,
)
from idweave.llm.identifiers import DETECTORS
from idweave.llm.jaccard_join import Jaccard, jaccard_join, jaccard_links
from idweave.llm.minhash import MinHash
from idweave.llm.near_dedup import find_near_duplicates
from idweave.llm.packing import PackedCorpus, pack
from idweave.llm.sanitization import TERM_KIND, Policy, sanitize
from idweave.llm.secret_scan import (
    common_words,
    find_candidates,
    scan_secrets,
    train_filter,
)
from idweave.llm.shards import require_reachable, write_shards
from idweave.llm.subwords import SubwordClassifier
from idweave.llm.token_counts import count_tokens
from idweave.llm.token_groups import aligned_groups
from idweave.llm.toxicity import toxicity_measures, train_toxicity
from idweave.runtime import new_scratch_path

END_ID = 1
TOXICITY_THRESHOLD = 0.3


def formatted_conversations(
    spark: SparkSession, data_dir: str, turns_per_part: int = 0
) -> DataFrame:
    """Format each conversation as training text, with the spans that the model is trained to generate.

    Conversations are split only if ``turns_per_part`` is greater than 0.
    """
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"),
        turns_per_part=turns_per_part,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest ID as the one to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep=F.max)


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate group, marking the smallest ID as the one to keep."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words, threshold)
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def _packed(
    spark: SparkSession,
    data_dir: str,
    end_id: int,
    length: int,
    tokenizer_path: str | None,
) -> PackedCorpus:
    """Pack the documents in file order, which does not depend on cluster size."""
    documents = read_documents(spark, data_dir)
    return pack(documents, end_id, length, tokenizer_path, file_split(documents))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    length: int = 2048,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack the documents into sequences and return the position and token ID checksum of each document piece."""
    return with_checksums(
        _packed(spark, data_dir, end_id, length, tokenizer_path)
    ).drop("ids")


def with_checksums(packed: PackedCorpus) -> DataFrame:
    """Add ``ids_crc32`` to the pieces, computed over 32-bit IDs so that it does not depend on the storage type."""
    id_type = packed.id_type

    @arrow_udf("long")
    def checksum(pieces: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(np.frombuffer(ids, id_type).astype("<u4"))
                for ids in as_list(pieces)
            ],
            pa.int64(),
        )

    ids_crc32 = checksum("ids").alias("ids_crc32")
    return packed.pieces.select(
        "doc_id",
        "start",
        "length",
        ids_crc32,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
    length: int = 2048,
    end_id: int = END_ID,
    epoch: int = 0,
) -> DataFrame:
    """Pack the documents, write them under ``shards`` in the shuffle order of ``epoch``, and return the shard index."""
    shards_dir = f"{out_dir or new_scratch_path(spark, 'training')}/shards"
    require_reachable(spark, shards_dir)
    return write_shards(
        _packed(spark, data_dir, end_id, length, tokenizer_path),
        shards_dir,
        key=f"epoch {epoch}",
    )


def secret_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate credentials with their context. Label them with ``is_secret`` to build ``findings``."""
    return find_candidates(read_documents(spark, data_dir))


def secret_verdicts(
    spark: SparkSession,
    data_dir: str,
    max_findings: int = 20_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Locate candidate credentials and classify each with a forest model trained on ``findings``."""
    documents = read_documents(spark, data_dir)
    findings = read_corpus_table(spark, data_dir, "findings")
    return scan_secrets(
        documents,
        train_filter(findings, common_words(documents), max_findings),
        threshold=threshold,
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return split_questions_and_answers(read_corpus_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, listing the leaked items with their question and answer overlap."""
    leak = struct("item_id", "score", "question_overlap", "answer_overlap")
    leaks = find_leaks(
        read_documents(spark, data_dir), benchmark_items(spark, data_dir)
    )
    by_document = (
        leaks.groupBy("doc_id")
        .agg(sort_array(collect_set(leak)).alias("leaks"))
        .toDF("leaking", "leaks")
    )
    doc_ids = read_corpus_table(spark, data_dir, "documents").select("doc_id")
    return doc_ids.join(by_document, expr("doc_id <=> leaking"), "left").select(
        "doc_id",
        isnotnull("leaks").alias("contaminated"),
        coalesce(array_size("leaks"), lit(0)).alias("n_items"),
        coalesce(array_max("leaks.score"), lit(0.0)).alias("best_score"),
        coalesce("leaks", array()).alias("leaks"),
    )


def sanitized_texts(
    spark: SparkSession, data_dir: str, max_disclosure: float = Policy.max_disclosure
) -> DataFrame:
    """Redact PII, and the terms that could disclose it, from each document's text."""
    sanitized = sanitize(
        read_documents(spark, data_dir), Policy(max_disclosure=max_disclosure)
    )
    return sanitized.select("doc_id", col("sanitized").alias("text"))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, with the spans of the PII and of the terms that could disclose it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    kinds = [detector.kind for detector in DETECTORS]
    return sanitize(read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        size(filter_spans(TERM_KIND)).cast("long").alias("n_terms"),
    )


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 25% holdout set used to evaluate the toxicity model."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train the toxicity model on the labeled documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's toxicity probability, predicted label at ``threshold``, and highest window score."""
    measures = toxicity_measures(spark, toxicity_model(spark, data_dir)).alias(
        "measures"
    )
    scored = read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), measures
    )
    predicted = (col("measures.score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "measures.score", predicted, "measures.window_score"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source what five filters remove in every ordering, including counts of good and toxic documents.

    A rejects texts with fewer than 200 words, B those with under 50% distinct words, C those with over 2% uppercase
    letters, D those containing any of ``#$%&*|``, and E exact duplicates of a document with a smaller ID.
    """
    return audit_filters(*_compute_filter_results(spark, data_dir))


def sole_filter_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that fail exactly one of the five audited filters, with their labels.

    These are the documents that removing that filter would recover.
    """
    results, filters, cohorts = _compute_filter_results(spark, data_dir)
    return find_unique_failures(
        posting_lists(results, [*filters, *cohorts]), filters, cohorts
    )


def _compute_filter_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str], list[str]]:
    """Return the per-document filter results and labels, the filter names, and the cohort names."""
    rules = text_rules()
    cohorts = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    results = apply_filters(read_documents(spark, data_dir), rules, copy_filter="E")
    return (
        with_cohorts(results, read_corpus_table(spark, data_dir, "labels"), cohorts),
        [*rules, "E"],
        list(cohorts),
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document and score its links by how common they are in the corpus."""

    def compute_digests(batch: AlignedBatch) -> dict:
        serialized = as_list(batch.spelled_groups())
        return {
            "groups_sha256": [
                hashlib.sha256(groups).hexdigest() if groups else ""
                for groups in serialized
            ]
        }

    alignments = align_tokens(read_documents(spark, data_dir), tokenizer_a, tokenizer_b)
    checksums = alignments.per_document(compute_digests, "groups_sha256 string").drop(
        "doc_id"
    )
    return (
        score_links(alignments, pair_counts(alignments))
        .join(checksums, "row")
        .drop("row")
    )


def token_groups(
    spark: SparkSession,
    data_dir: str,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
) -> DataFrame:
    """Split each document into minimal byte spans that both tokenizers cover with whole tokens, with the token IDs."""
    return aligned_groups(read_documents(spark, data_dir), tokenizer_a, tokenizer_b)


def token_pair_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
) -> DataFrame:
    """Count the documents in which each pair of token IDs, one from each tokenizer, overlaps."""
    return pair_counts(
        align_tokens(read_documents(spark, data_dir), tokenizer_a, tokenizer_b)
    )


def similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's component from the exact Jaccard join on word shingles, which has no false negatives."""
    return jaccard_join(
        read_documents(spark, data_dir), Jaccard(shingle_words, threshold)
    )


def similar_document_counts(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's Jaccard join component and the number of other documents it links to."""
    return jaccard_join(
        read_documents(spark, data_dir),
        Jaccard(shingle_words, threshold),
        count_links=True,
    )


def similar_document_links(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return the Jaccard links between distinct texts and from each text to its duplicates, with exact similarity."""
    return jaccard_links(
        read_documents(spark, data_dir), Jaccard(shingle_words, threshold)
    )


JOBS = (
    formatted_conversations,
    exact_duplicates,
    near_duplicates,
    token_counts,
    packed_pieces,
    training_shards,
    secret_candidates,
    secret_verdicts,
    benchmark_leaks,
    sanitized_texts,
    pii_spans,
    toxicity_scores,
    filter_interactions,
    sole_filter_failures,
    token_alignments,
    token_groups,
    token_pair_counts,
    similar_documents,
    similar_document_counts,
    similar_document_links,
)
