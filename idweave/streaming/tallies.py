"""Streaming aggregations for prepared records, feed quality and pair labels.

The aggregates are kept in Spark's state store, so a micro-batch's cost scales with the keys it updates.
There is no watermark, because late rows must always be counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, unix_micros

from idweave.functions.dates import utc_date
from idweave.operators import feeds, labels, standardize
from idweave.runtime import checkpoint, new_scratch_path
from idweave.schema import LINK_FIELDS, PAIR_IDS
from idweave.sources.layers import LayeredTable
from idweave.streaming.arrivals import replay_table, run_stream

LATE_AFTER_HOURS = 96


def _upsert_aggregates(
    df: DataFrame, key: Sequence[str], out_dir: str, name: str, interval: str | None
) -> DataFrame:
    table = LayeredTable(f"{out_dir}/{name}", df.schema, key)
    run_stream(
        df,
        lambda batch_df, batch_id: table.add(checkpoint(batch_df), batch_id),
        out_dir,
        interval,
    )
    return table.read(df.sparkSession)


def track_prepared_records(
    results: DataFrame, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert into ``prepared_records`` one link record per result version, deduplicating redeliveries."""
    key = ("row_id", *LINK_FIELDS)
    versions = feeds.prepare_new(results, ["received_at"]).groupBy(*key)
    aggregates = versions.agg(
        count("*").alias("n_deliveries"),
        F.min("received_at").alias("first_received_at"),
    )
    return _upsert_aggregates(aggregates, key, out_dir, "prepared_records", interval)


def track_feed_quality(
    results: DataFrame, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert into ``feed_quality`` the row counts and data quality metrics per sender and collection date."""
    standardized = (
        results.transform(standardize.with_names)
        .transform(feeds.with_rejection_reason)
        .transform(standardize.with_birth_date)
        .transform(standardize.with_phone)
        .transform(standardize.with_ssns)
        .fillna({"sending_facility": ""})
        .withColumn("collected_on", utc_date(coalesce("collected_at", "received_at")))
    )
    key = ("sending_facility", "collected_on")
    delay_micros = unix_micros("received_at") - unix_micros("collected_at")
    aggregates = standardized.groupBy(*key).agg(
        count("*").alias("n_rows"),
        count("reason").alias("n_bad_name"),
        expr("count_if(dob IS NULL) AS n_no_dob"),
        expr("count_if(phonenumber IS NULL) AS n_no_phone"),
        expr("count_if(ssn4 IS NULL) AS n_no_ssn"),
        count_if(delay_micros > LATE_AFTER_HOURS * 3600 * 10**6).alias("n_late"),
    )
    return _upsert_aggregates(aggregates, key, out_dir, "feed_quality", interval)


def track_labels(
    reviews: DataFrame, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert into ``pair_labels`` each pair's latest decided verdict, even if reviews arrive out of order."""
    decided = (
        labels.normalize_pair_order(reviews).filter(labels.DECIDED).filter("id1 != id2")
    )
    latest = decided.groupBy(*PAIR_IDS).agg(labels.latest_decision().alias("latest"))
    pair_labels = latest.select(
        *PAIR_IDS, "latest.is_match", "latest.review_id", "latest.reviewed_at"
    )
    return _upsert_aggregates(pair_labels, PAIR_IDS, out_dir, "pair_labels", interval)


def stream_prepare_new_labs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the new results as a stream, keeping one link record for each version of a result."""
    out_dir = out_dir or new_scratch_path(spark, "stream")
    return track_prepared_records(
        replay_table(spark, data_dir, "new_labs", out_dir), out_dir
    )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the new results as a stream, counting missing values, rejected rows and late rows per sender and day."""
    out_dir = out_dir or new_scratch_path(spark, "stream")
    return track_feed_quality(
        replay_table(spark, data_dir, "new_labs", out_dir), out_dir
    )


def stream_review_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the verdicts as a stream, keeping each pair's latest decision."""
    out_dir = out_dir or new_scratch_path(spark, "stream")
    return track_labels(replay_table(spark, data_dir, "pair_reviews", out_dir), out_dir)


JOBS = (stream_prepare_new_labs, stream_feed_quality, stream_review_labels)
