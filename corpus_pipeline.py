"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, which is written to Parquet and read back to avoid recomputation.
All stages except the last filter their input and preserve its columns. Every stage processes texts without
truncation, ignores unused columns, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from idweave.llm import jobs
from idweave.llm.cluster import stored
from idweave.llm.corpus import read_documents
from idweave.llm.decontamination import drop_leaks
from idweave.llm.exact_dedup import drop_exact_duplicates
from idweave.llm.minhash import MinHash
from idweave.llm.near_dedup import drop_near_duplicates
from idweave.llm.packing import pack
from idweave.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null text is scored as empty text.

    The threshold is inclusive. IDs are ignored, so duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ID. Null and empty texts are treated as equal.

    Identical rows collapse to one, different texts that share an ID are all kept, and null IDs sort last.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words are always kept.

    The threshold is inclusive. Rows with null or duplicate IDs are separate documents; one per cluster is kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item of the benchmark in ``sf_dir``. Null and empty texts are kept.

    Each row is checked independently, even if its ID is null or duplicated. The overlap threshold is inclusive.
    """
    return drop_leaks(docs, jobs.benchmark_items(spark, sf_dir))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their IDs.

    A null or empty text yields only the end token, and a long text spans as many sequences as needed.
    Rows with null or duplicate IDs are packed as separate documents.
    """
    return jobs.with_checksums(pack(docs, jobs.END_ID, length=2048))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
