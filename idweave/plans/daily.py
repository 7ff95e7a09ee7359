"""Daily incremental job that links unprocessed results against a persistent store of prepared records."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from idweave.functions.dates import AS_OF_DATE, utc_date, utc_midnight
from idweave.operators import feeds
from idweave.operators.matching import DEFAULT_THRESHOLD
from idweave.operators.resolution import with_person_ids
from idweave.plans.linkage import link_to_store
from idweave.runtime import checkpoint, run_concurrently, new_scratch_path
from idweave.schema import require_columns
from idweave.sources import datasets
from idweave.sources.prepared_store import PreparedStore
from idweave.sources.tables import read_feed

_DELIVERY_COLUMNS = (*feeds.NEW_FEED_COLUMNS, "received_at")

# A completed run has one row per processed delivery.
_RUN_SCHEMA = (
    "run_date date, row_id string, neg_pid string, status string, weight double, n_replaced long, n_values long, "
    "received_at timestamp"
)


def run_daily_linkage(
    new_feed: DataFrame,
    existing_feed: DataFrame,
    out_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    n_days: int = 7,
    as_of: date = AS_OF_DATE,
    compact_every: int = 0,
) -> DataFrame:
    """Run linkage for each of the last ``n_days`` UTC dates on which unprocessed results were received.

    Each run processes all pending results up to the end of its day, so the first clears any backlog. It links them to
    the store and clusters the unmatched ones, with weights computed over the batch and the store combined. The batch
    is then upserted, replacing all stored records with the same ``row_id``. Deliveries are keyed by ``row_id`` and
    ``received_at``; late arrivals for a completed day are processed in the next run.

    ``existing_feed`` is read only to initialize ``store``. A run commits by writing ``runs/<date>`` as its last step;
    after an interruption, the job resumes from the store as of the last completed run. Returns the rows of all runs:
    ``run_date``, ``row_id``, ``neg_pid``, ``status``, the link's ``weight``, ``n_replaced`` (stored records replaced)
    and ``n_values`` (distinct values across all link fields, from which the run's weights are computed).

    If ``compact_every`` is positive, a store that has accumulated that many runs is compacted into
    ``store-<number of runs so far>`` before the next run. Results are unaffected; older stores are never read again.
    """
    spark = new_feed.sparkSession
    new_feed = feeds.conform_columns(new_feed)
    require_columns(new_feed, _DELIVERY_COLUMNS, "The new feed")
    require_columns(
        feeds.conform_columns(existing_feed),
        feeds.EXISTING_FEED_COLUMNS,
        "The existing feed",
    )
    datasets.pin_settings(spark, out_dir, {"threshold": threshold})
    completed_runs = datasets.current_versions(spark, f"{out_dir}/runs")
    pending = _get_unprocessed_deliveries(
        new_feed.select(*_DELIVERY_COLUMNS), completed_runs
    )
    marker_path = f"{out_dir}/compacted_runs"
    n_compacted = (
        datasets.load_value(spark, marker_path)
        if datasets.is_saved(spark, marker_path)
        else 0
    )
    path = _store_path(out_dir, n_compacted)
    store, run_dates = run_concurrently(
        spark,
        lambda: PreparedStore.open(
            spark,
            path,
            len(completed_runs) - n_compacted,
            existing_feed,
            as_of,
            threshold,
        ),
        lambda: _get_latest_run_dates(pending, n_days),
    )
    for day in (
        day for day in run_dates if day.isoformat() > max(completed_runs, default="")
    ):
        if 0 < compact_every <= store.records.n_batches:
            n_compacted += store.records.n_batches
            store = store.compacted(_store_path(out_dir, n_compacted), threshold)
            datasets.save_value(spark, marker_path, n_compacted)
        is_in_batch = col("received_at") < utc_midnight(day + timedelta(days=1))
        batch = checkpoint(
            feeds.prepare_new(pending.filter(is_in_batch), ["received_at"], as_of)
        )
        store, outcomes = _link_and_store(batch, store, threshold)
        datasets.save(
            outcomes.selectExpr(f"DATE '{day}' AS run_date", "*"),
            f"{out_dir}/runs/{day}",
        )
        pending = pending.filter(~is_in_batch)
    run_paths = datasets.current_versions(spark, f"{out_dir}/runs").values()
    return (
        spark.read.schema(_RUN_SCHEMA)
        .parquet(*run_paths)
        .drop("received_at")
        .distinct()
    )


def _store_path(out_dir: str, n_compacted: int) -> str:
    return f"{out_dir}/store-{n_compacted}" if n_compacted else f"{out_dir}/store"


def _get_unprocessed_deliveries(
    feed: DataFrame, completed_runs: Mapping[str, str]
) -> DataFrame:
    """Return the deliveries not processed by any completed run.

    Runs dated before the feed's earliest day cannot contain its deliveries, so they are not read.
    """
    if not completed_runs:
        return feed
    first_day = feed.agg(utc_date(F.min("received_at")).cast("string")).first()[0]
    run_paths = [
        path for day, path in completed_runs.items() if first_day and day >= first_day
    ]
    processed = feed.sparkSession.read.schema(_RUN_SCHEMA).parquet(*run_paths)
    return checkpoint(
        feeds.with_row_id(feed)
        .join(processed, ["row_id", "received_at"], "left_anti")
        .drop("row_id")
    )


def _get_latest_run_dates(feed: DataFrame, n_days: int) -> list[date]:
    """Return the last ``n_days`` dates with valid results, oldest first. Only names are standardized for this."""
    days = (
        feeds.prepare_new(feed, ["received_at"])
        .select(utc_date(col("received_at")).alias("day"))
        .distinct()
    )
    return sorted(day for (day,) in days.orderBy(desc("day")).limit(n_days).collect())


def _link_and_store(
    batch: DataFrame, store: PreparedStore, threshold: float
) -> tuple[PreparedStore, DataFrame]:
    """Link and upsert one batch. Return the updated store and the outcome of each delivery."""
    replaced = store.records.under_ids(batch)
    n_distinct, value_counts = store.values.count_and_add(batch, replaced)
    linked = checkpoint(
        with_person_ids(
            batch,
            checkpoint(link_to_store(batch, store.records, n_distinct, threshold)),
        )
    )
    link_columns = ["row_id", "neg_pid", "status", "weight"]
    deliveries = (
        linked.withColumnRenamed("score", "weight")
        .select(*link_columns, "n_values", "received_at")
        .distinct()
    )
    outcomes = deliveries.join(
        replaced.groupBy("row_id").agg(F.sum("copies").alias("n_replaced")),
        "row_id",
        "left",
    )
    outcomes = outcomes.selectExpr(
        *link_columns,
        "coalesce(n_replaced, 0) AS n_replaced",
        "n_values",
        "received_at",
    )
    return PreparedStore(store.records.add(linked, replaced), value_counts), outcomes


def daily_linkage_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    n_days: int = 7,
    as_of: date = AS_OF_DATE,
    compact_every: int = 0,
) -> DataFrame:
    """Incrementally link unprocessed results, at a cost that scales with the batch rather than the store.

    Run daily with the same ``out_dir``, which holds the prepared store and its value counts. The job catches up on
    the last ``n_days`` days, one run per day, and returns the per-result outcomes of all runs so far.
    If ``compact_every`` is positive, the store is compacted and reindexed after that many runs.
    """
    new_feed = read_feed(spark, data_dir, "new_labs", _DELIVERY_COLUMNS)
    existing_feed = read_feed(
        spark, data_dir, "existing_labs", feeds.EXISTING_FEED_COLUMNS
    )
    out_dir = out_dir or new_scratch_path(spark, "daily")
    return run_daily_linkage(
        new_feed, existing_feed, out_dir, threshold, n_days, as_of, compact_every
    )


JOBS = (daily_linkage_runs,)
