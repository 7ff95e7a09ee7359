"""Exact deduplication: a 128-bit hash proposes the groups and the bytes confirm them. Built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, md5, sha2, unhex

from idweave.llm.corpus import keep_one_per_group, null_to_empty
from idweave.operators.lookup import lookup
from idweave.runtime import broadcast_if_small, checkpoint, fits_broadcast


def md5_bytes(content: Column) -> Column:
    """A 128-bit hash. Collisions of MD5 can be made on purpose, which is one reason to compare the bytes."""
    return unhex(md5(content))


def find_exact_duplicates(
    documents: DataFrame,
    keep: Callable[[str], Column] = F.min,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """For each row of ``doc_id`` and ``text``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    A group is the rows whose whole texts are the same bytes; null counts as empty. ``keep`` is the aggregate that
    picks the id to stay. A null id is picked only if the group has no other. Repeated rows are each counted and
    reported, and are all ``kept`` if their id is. Other columns are ignored, and an empty table gives no rows.

    Copies are combined before the shuffle and a large group's rows are spread, so no task gets a whole group.
    While the hashes that occur twice are few enough to broadcast, the other texts are not shuffled at all.
    """
    content = null_to_empty("text").cast("binary")
    digests = content_hash(content).alias("hash"), sha2(content, 256).alias(
        "text_sha256"
    )
    texts = documents.select("doc_id", content.alias("content"), *digests)
    hashes = checkpoint(texts.drop("content"))
    repeated = checkpoint(
        hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    suspects = (
        texts.join(broadcast(repeated), "hash", "left_semi")
        if fits_broadcast(repeated.count())
        else texts
    )

    def by_bytes(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hash", "content").agg(
            keep("doc_id").alias("keep_id"), count("*").alias("group_size")
        )

    totals = (
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    groups = checkpoint(
        by_bytes(suspects)
        .groupBy("hash")
        .agg(*totals, (count("*") > 1).alias("collided"))
    )
    marks = _mark_duplicates(
        lookup(hashes, groups, ["hash"], "left", counted_in="group_size").filter(
            "collided IS NOT TRUE"
        )
    )

    collisions = groups.filter("collided").select("hash")
    if n_collisions := collisions.count():
        colliding = texts.join(
            broadcast_if_small(collisions, n_collisions), "hash", "left_semi"
        )
        variants = by_bytes(colliding).withColumnRenamed("content", "variant")
        marks = marks.union(
            _mark_duplicates(
                lookup(colliding, variants, ["hash"]).filter("content = variant")
            )
        )
    return marks


def _mark_duplicates(rows: DataFrame) -> DataFrame:
    keep_id = coalesce("keep_id", "doc_id")
    return rows.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: Callable[[str], Column] = F.min
) -> DataFrame:
    """Exactly one row of ``documents``, with all its columns, for each group of ``find_copies``."""
    return keep_one_per_group(
        documents,
        find_exact_duplicates(documents, keep).withColumn("group", col("text_sha256")),
    )
