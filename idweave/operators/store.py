"""Deduplication and change detection for the lab result store, which keeps the latest version of each ``row_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from idweave.runtime import broadcast_if_small, checkpoint


def get_latest_versions(results: DataFrame) -> DataFrame:
    """Return the latest received row per ``row_id``, breaking ties by smallest person id, nulls last."""
    value_cols = [name for name in results.columns if name != "row_id"]
    rank = expr("struct(-unix_micros(received_at), neg_pid IS NULL, neg_pid)")
    # Use an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    latest = results.groupBy("row_id").agg(
        F.min(struct(rank, struct(*value_cols).alias("row"))).alias("winner")
    )
    return latest.select("row_id", "winner.row.*")


def detect_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming rows that are new or newer than the stored row, with ``outcome`` ``inserted`` or ``updated``.

    Both tables must be unique on ``row_id``. Only two columns of the store are read. If the incoming ids are few
    enough to broadcast, only the matching stored rows are shuffled.
    """
    incoming = checkpoint(incoming)
    incoming_ids = broadcast_if_small(
        incoming.select("row_id"), incoming.count(), row_bytes=128
    )
    existing = stored.selectExpr("row_id", "received_at AS held_since").join(
        incoming_ids, "row_id", "left_semi"
    )
    upserts = incoming.join(existing, "row_id", "left").filter(
        "held_since IS NULL OR received_at > held_since"
    )
    return upserts.withColumn(
        "outcome", expr("nvl2(held_since, 'updated', 'inserted')")
    ).drop("held_since")


def include_duplicate_ids(
    changed: DataFrame, versions: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return the changed rows plus the ``latest`` row of every other ``row_id`` that is duplicated in ``versions``."""
    duplicate_ids = (
        versions.groupBy("row_id")
        .count()
        .filter("count > 1")
        .join(changed, "row_id", "left_anti")
    )
    return changed.unionByName(latest.join(duplicate_ids, "row_id", "left_semi"))
