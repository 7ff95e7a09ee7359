"""Helpers for reading corpus tables and applying an operator's keep/drop decisions to a documents table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    struct,
    to_json,
)

from idweave.runtime import broadcast_if_small, checkpoint
from idweave.sources.files import row_group_sizes
from idweave.sources.tables import table_path

# Below this many documents, repartitioning takes longer than processing them in place.
_REPARTITION_THRESHOLD = 2000

# Rows are identified by id and text digest, so null and duplicate ids are handled safely.
ROW_KEY = ("doc_id", "text_sha256")
_ROW_KEY_BYTES = 128


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all the columns in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    A single file with too few row groups to use the available cores is repartitioned, preserving row order.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    row_counts = row_group_sizes(spark, table_path(data_dir, "documents"))
    n_cores = spark.sparkContext.defaultParallelism
    if sum(row_counts) >= _REPARTITION_THRESHOLD and 2 * len(row_counts) <= n_cores:
        row_index = documents.metadataColumn("_metadata")["row_index"]
        repartitioned = documents.repartitionById(
            n_cores, (row_index * n_cores / sum(row_counts)).cast("int")
        )
        return repartitioned.sortWithinPartitions(row_index)
    return documents


def file_split(documents: DataFrame) -> Column:
    """Return a file split identifier that sorts in file order. The rows must be read directly from files."""
    metadata = documents.metadataColumn("_metadata")
    return format_string(
        "%s %020d", metadata["file_path"], metadata["file_block_start"]
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Apply ``null_to_empty`` and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the text as lowercase hex, treating null as empty."""
    return sha2(null_to_empty(text), 256)


def join_by_row_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Pack each document into a ``row`` struct and join it to the narrow table ``keys`` on ``ROW_KEY``.

    ``keys`` is counted and, if small enough, broadcast to avoid shuffling the text.
    """
    keys = checkpoint(keys)
    condition = col("row.doc_id").eqNullSafe(col("doc_id")) & (
        text_digest("row.text") == col("text_sha256")
    )
    rows = documents.select(struct("*").alias("row"))
    return rows.join(
        broadcast_if_small(keys, keys.count(), _ROW_KEY_BYTES), condition, how
    )


def drop_rows(documents: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Drop the documents whose ``ROW_KEY`` appears in ``to_drop``, preserving all columns."""
    return join_by_row_key(
        documents, to_drop.select(*ROW_KEY).distinct(), "left_anti"
    ).select("row.*")


def keep_one_per_group(documents: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``flags``, which has one row per document with ``ROW_KEY`` and ``group``.

    Null or duplicate ids can leave several kept rows in a group. Ties are broken by the smallest digest, then by
    the row's JSON representation. Rows with a null group are always kept.
    """
    flags = checkpoint(
        flags.filter("group IS NOT NULL").select(*ROW_KEY, "group", "kept")
    )
    kept = (
        flags.filter("kept")
        .groupBy("group")
        .agg(F.min(struct(*ROW_KEY)).alias("winner"), count("*").alias("n"))
    )
    ties = checkpoint(kept.filter("n > 1"))
    dropped = flags.filter("NOT kept")
    if ties.isEmpty():
        return drop_rows(documents, dropped)

    without_ties = drop_rows(
        documents,
        dropped.unionByName(flags.filter("kept").join(ties, "group", "left_semi")),
    )
    tie_winners = join_by_row_key(documents, ties.select("winner.*"), "inner").groupBy(
        *ROW_KEY
    )
    return without_ties.union(
        tie_winners.agg(min_by("row", to_json("row")).alias("row")).select("row.*")
    )
