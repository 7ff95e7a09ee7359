"""Incremental linkage of a backlog of new results in weekly batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from idweave.functions.dates import AS_OF_DATE, date_literal, utc_week_start
from idweave.operators.copies import RecordSet
from idweave.operators.feeds import EXISTING_FEED_COLUMNS
from idweave.operators.lookup import lookup
from idweave.operators.matching import DEFAULT_THRESHOLD, WeightRule
from idweave.operators.probing import StoreResolver
from idweave.operators.profiling import distinct_value_counts
from idweave.operators.resolution import with_person_ids
from idweave.operators.weights import AgreementRates
from idweave.plans import inputs
from idweave.runtime import (
    BroadcastBudget,
    checkpoint,
    run_concurrently,
    new_scratch_path,
    stage,
)
from idweave.sources import datasets
from idweave.sources.prepared_store import RecordStore, linkable_records
from idweave.sources.tables import read_feed


def _stage_pending_by_week(records: DataFrame, processed: DataFrame) -> DataFrame:
    """Stage the records whose ``row_id`` is not in ``processed``, partitioned by ``week_start``.

    All records for a result are assigned to the week in which it was first received.
    """
    records = checkpoint(records)
    weeks = records.groupBy("row_id").agg(
        utc_week_start(F.min("received_at")).alias("week_start")
    )
    pending = weeks.join(processed.select("row_id").distinct(), "row_id", "left_anti")
    return stage(lookup(records, pending, ["row_id"]), partition_by="week_start")


def link_weekly_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    until: date | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Link and cluster new results in weekly batches, so each batch can match people from earlier ones.

    Each week's records are appended with their person IDs to ``weeks/<Monday>`` and count as processed once that
    version is committed. Rerunning with the same ``out_dir`` skips processed results. Late-arriving results for a
    processed week are appended as another batch and may link to anyone known by then. Weeks starting after ``until``
    are left for a later run. Existing results are prepared once and saved as ``store``, from which each batch reads
    only the birth dates it contains. Returns the person assignments for all processed results.
    """
    out_dir = out_dir or new_scratch_path(spark, "weekly")
    new_df = inputs.load_new_records(spark, data_dir, keep=["received_at"], as_of=as_of)
    existing_feed = read_feed(spark, data_dir, "existing_labs", EXISTING_FEED_COLUMNS)
    schema = new_df.selectExpr("*", "date(NULL) AS week_start", "'' AS status").schema

    def load_processed() -> DataFrame:
        return spark.read.schema(schema).parquet(
            *datasets.current_versions(spark, f"{out_dir}/weeks").values()
        )

    def get_fixed_rates() -> AgreementRates:
        # Derive weights from the existing results only, so later weeks cannot change an earlier match decision.
        store.seed_once(lambda: linkable_records(existing_feed, as_of), threshold)
        if not datasets.is_saved(spark, f"{out_dir}/distinct_counts"):
            datasets.save_value(
                spark, f"{out_dir}/distinct_counts", distinct_value_counts(store.read())
            )
        return AgreementRates.assumed(
            datasets.load_value(spark, f"{out_dir}/distinct_counts")
        )

    datasets.pin_settings(
        spark, out_dir, {"threshold": threshold, "as_of": as_of.isoformat()}
    )
    # Each version of a weekly dataset corresponds to one committed batch.
    weeks = datasets.current_versions(spark, f"{out_dir}/weeks")
    n_batches = sum(
        len(datasets.list_versions(spark, f"{out_dir}/weeks/{week}")) for week in weeks
    )
    store = RecordStore(spark, f"{out_dir}/store", n_batches)
    records, rates = run_concurrently(
        spark, lambda: _stage_pending_by_week(new_df, load_processed()), get_fixed_rates
    )
    resolver = StoreResolver(WeightRule(rates, threshold), allowance=BroadcastBudget())

    for week in sorted(
        row.week_start for row in records.select("week_start").distinct().collect()
    ):
        if until and week > until:
            break
        path = f"{out_dir}/weeks/{week}"
        batch = records.filter(col("week_start") == date_literal(week))
        assignments = resolver.assign_people(
            RecordSet.of(batch), store.partners(RecordSet.of(batch), resolver.rule)
        )
        added = checkpoint(with_person_ids(batch, assignments).select(schema.names))
        store = store.add(added)
        datasets.save(
            (
                datasets.load(spark, path).unionByName(added)
                if datasets.is_saved(spark, path)
                else added
            ),
            path,
        )

    return (
        load_processed().select("row_id", "week_start", "neg_pid", "status").distinct()
    )


JOBS = (link_weekly_batches,)
