"""Core linkage jobs: assign person ids to new lab results and upsert them into the results store."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from idweave.functions.dates import AS_OF_DATE
from idweave.operators import feeds, store
from idweave.operators.classifier import train
from idweave.operators.comparison import BY_EDIT_SIMILARITY
from idweave.operators.copies import RecordSet
from idweave.operators.matching import DEFAULT_THRESHOLD, MatchRule, WeightRule
from idweave.operators.model_rule import ModelRule
from idweave.operators.probing import StoreResolver
from idweave.operators.resolution import (
    Resolver,
    known_people,
    unlinked_records,
    with_person_ids,
)
from idweave.operators.standardize import with_names
from idweave.operators.weights import AgreementRates, round_weight
from idweave.plans import inputs
from idweave.plans.training import FEATURES, load_lab_examples
from idweave.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    new_scratch_path,
)
from idweave.schema import TABLES, require_columns
from idweave.sources import datasets
from idweave.sources.layers import LayeredTable
from idweave.sources.models import load_model, save_model
from idweave.sources.prepared_store import PreparedStore, RecordStore, linkable_records
from idweave.sources.tables import read_feed


def _build_lab_linkage(
    spark: SparkSession, data_dir: str, threshold: float
) -> tuple[Resolver, RecordSet, RecordSet]:
    """Return a resolver with weights derived from both lab feeds, the new results, and the records of known people."""
    new, known = run_concurrently(
        spark,
        lambda: RecordSet.of(inputs.load_new_records(spark, data_dir)).checkpointed(),
        lambda: known_people(
            inputs.load_existing_records(spark, data_dir)
        ).checkpointed(),
    )
    return (
        Resolver(
            WeightRule.from_records(new.records, known.records, threshold=threshold)
        ),
        new,
        known,
    )


def _read_raw_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_feed(spark, data_dir, "new_labs", feeds.NEW_FEED_COLUMNS),
        read_feed(spark, data_dir, "existing_labs", feeds.EXISTING_FEED_COLUMNS),
    )


def _load_or_prepare_feeds(
    new_feed: DataFrame, existing_feed: DataFrame, out_dir: str, as_of: date
) -> list[DataFrame]:
    """Prepare and save both feeds, or reuse the output of an earlier run for the same reporting period."""
    spark = new_feed.sparkSession
    datasets.pin_settings(spark, out_dir, {"as_of": as_of.isoformat()}, "feed_settings")
    builders = {
        "prepared_new": partial(feeds.prepare_new, new_feed, as_of=as_of),
        "prepared_existing": partial(
            feeds.prepare_existing, existing_feed, as_of=as_of
        ),
    }
    steps = (
        partial(datasets.save_once, spark, f"{out_dir}/{name}", build)
        for name, build in builders.items()
    )
    return run_concurrently(spark, *steps)


def _link_and_group(
    new_feed: DataFrame,
    existing_feed: DataFrame,
    out_dir: str,
    as_of: date,
    settings: dict,
    rule_factory: Callable[..., MatchRule],
) -> DataFrame:
    """Run linkage with the rule that ``rule_factory`` builds from both feeds' records and ``settings`` describes."""
    spark = new_feed.sparkSession
    # Validate both feeds before writing anything, so an invalid feed leaves no partial output.
    require_columns(
        feeds.conform_columns(new_feed), feeds.NEW_FEED_COLUMNS, "The new feed"
    )
    require_columns(
        feeds.conform_columns(existing_feed),
        feeds.EXISTING_FEED_COLUMNS,
        "The existing feed",
    )
    datasets.pin_settings(spark, out_dir, settings)
    new_df, existing_df = _load_or_prepare_feeds(
        new_feed, existing_feed, out_dir, as_of
    )

    def assign_person_ids() -> DataFrame:
        new = RecordSet.of(new_df)
        known = known_people(existing_df)
        return Resolver(rule_factory(new.records, known.records)).assign_people(
            new, known
        )

    assignments = datasets.save_once(spark, f"{out_dir}/assignments", assign_person_ids)
    datasets.save_once(
        spark,
        f"{out_dir}/linked_new",
        lambda: with_person_ids(new_df, assignments).select(new_df.columns),
    )
    return assignments


def run_linkage(
    new_feed: DataFrame,
    existing_feed: DataFrame,
    out_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Link new results to known people, cluster the rest into new people, and return each ``row_id``'s person id.

    Saves ``prepared_new``, ``prepared_existing``, ``assignments`` (the result) and ``linked_new`` (the prepared
    new records with their person id). Rerunning with the same ``out_dir`` resumes after the last completed step.
    ``as_of`` is the end of the reporting period; later birth dates are treated as invalid.
    """
    rule_factory = partial(WeightRule.from_records, threshold=threshold)
    return _link_and_group(
        new_feed, existing_feed, out_dir, as_of, {"threshold": threshold}, rule_factory
    )


def run_linkage_with_model(
    new_feed: DataFrame,
    existing_feed: DataFrame,
    out_dir: str,
    model_path: str,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Like ``run_linkage``, but classify pairs with a saved match model instead of a weight threshold."""
    spark = new_feed.sparkSession
    rule = ModelRule(load_model(spark, model_path), BY_EDIT_SIMILARITY)
    settings = {"model": datasets.current_version(spark, model_path)}
    return _link_and_group(
        new_feed, existing_feed, out_dir, as_of, settings, lambda *_: rule
    )


def link_then_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Run the main linkage job: assign each new result an existing person id if it links, or a new id otherwise."""
    return run_linkage(
        *_read_raw_feeds(spark, data_dir),
        out_dir or new_scratch_path(spark, "link"),
        threshold,
        as_of,
    )


def link_then_dedup_by_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Run the main linkage job with the match model, first training and saving it as ``match_model`` if needed."""
    out_dir = out_dir or new_scratch_path(spark, "link")
    new_feed, existing_feed = _read_raw_feeds(spark, data_dir)
    model_path = f"{out_dir}/match_model"
    if not datasets.is_saved(spark, model_path):
        run_concurrently(
            spark,
            lambda: save_model(
                spark, train(load_lab_examples(spark, data_dir), FEATURES), model_path
            ),
            lambda: _load_or_prepare_feeds(new_feed, existing_feed, out_dir, as_of),
        )
    return run_linkage_with_model(new_feed, existing_feed, out_dir, model_path, as_of)


def link_to_existing(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each new result's best accepted match among existing results and its person id, or null if unmatched."""
    resolver, new, known = _build_lab_linkage(spark, data_dir, threshold)
    return resolver.links(new, known).selectExpr(
        "row_id", "existing_row_id", "neg_pid", "score AS weight"
    )


def dedup_unlinked(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Cluster the unlinked new results and assign each cluster a new person id."""
    resolver, new, known = _build_lab_linkage(spark, data_dir, threshold)
    return resolver.new_people(
        unlinked_records(new, checkpoint(resolver.links(new, known)))
    )


def person_id_merges(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find existing person ids that new results identify as the same person, and map each to the surviving id."""
    resolver, new, known = _build_lab_linkage(spark, data_dir, threshold)
    return resolver.merged_person_ids(new, known)


def contested_links(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return new results that match multiple known people, with the selected link and the runner-up.

    ``rival_pid`` is the runner-up, with ties broken by smallest id. ``margin`` is the link's weight minus the
    runner-up's. At 0 the link was chosen by id order alone, so clerical review should start with the smallest margins.
    """
    resolver, new, known = _build_lab_linkage(spark, data_dir, threshold)
    steps = partial(resolver.links, new, known), partial(
        resolver.leading_people, new, known
    )
    links, top_candidates = run_concurrently(spark, *steps)
    links = links.selectExpr("row_id", "neg_pid", "score AS weight")
    alternatives = links.join(
        top_candidates, expr("row_id = member AND neg_pid != person")
    ).groupBy(links.columns)
    runners_up = alternatives.agg(
        expr("min(struct(-score, person AS rival_pid, score AS rival_weight)) AS best")
    )
    ambiguous_links = runners_up.select(
        *links.columns, "best.rival_pid", "best.rival_weight"
    )
    return ambiguous_links.withColumn(
        "margin", round_weight(col("weight") - col("rival_weight"))
    )


def sender_link_rates(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count each sender's new results that link to a known person, join a new cluster or remain singletons.

    A low ``link_rate`` suggests that a sender's identifiers are too poor to match, so its patients are repeatedly
    counted as new people. A result counts once for each sender that delivered it.
    """
    new_df, known = run_concurrently(
        spark,
        lambda: checkpoint(
            inputs.load_new_records(spark, data_dir, keep=["sending_facility"])
        ),
        lambda: known_people(
            inputs.load_existing_records(spark, data_dir)
        ).checkpointed(),
    )
    new = RecordSet.of(new_df)
    resolver = Resolver(
        WeightRule.from_records(new.records, known.records, threshold=threshold)
    )
    results = new_df.groupBy("sending_facility", "row_id").agg(
        count("dob").alias("n_dated")
    )
    counts = (
        results.join(resolver.assign_people(new, known), "row_id")
        .groupBy("sending_facility")
        .agg(
            count("*").alias("n_results"),
            expr("count_if(n_dated = 0) AS n_without_dob"),
            *(
                expr(f"count_if(status = '{status}') AS n_{status}")
                for status in ("linked", "grouped", "single")
            ),
        )
    )
    return counts.selectExpr("*", "n_linked / n_results AS link_rate")


def results_store(path: str) -> LayeredTable:
    """Return the lab results store at ``path``, keyed by ``row_id`` and with all ``existing_labs`` columns."""
    schema = StructType([StructField("row_id", StringType()), *TABLES["existing_labs"]])
    return LayeredTable(path, schema, ["row_id"], is_seeded=True)


def link_to_store(
    new_df: DataFrame,
    known: RecordStore,
    n_distinct: Mapping[str, int],
    threshold: float,
) -> DataFrame:
    """Link prepared new records to a prepared store and assign person ids with ``Resolver.with_new_people``.

    Weights are derived from ``n_distinct``, each link field's distinct count across both inputs.
    The added ``n_values`` column is the sum of those counts.
    """
    new = RecordSet.of(new_df)
    resolver = StoreResolver(WeightRule(AgreementRates.assumed(n_distinct), threshold))
    assignments = resolver.with_new_people(
        resolver.links(new, known.partners(new, resolver.rule)), new
    )
    return assignments.withColumn(
        "n_values", lit(sum(n_distinct.values())).cast("long")
    )


def merge_into_existing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_path: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Link the new results and upsert them into the store, so that the next run can link to them.

    The store (by default ``results_store`` in ``out_dir``) is seeded from ``existing_labs`` and supersedes that table
    from the first merge onward. Its ``prepared`` directory holds linkage-ready records and their value counts.
    A merge standardizes only the new results and appends only the changed rows as one atomic layer, so an interrupted
    run leaves either the old or the new store. Returns each stored ``row_id`` with its outcome in this merge.
    """
    out_dir = out_dir or new_scratch_path(spark, "merge")
    table = results_store(store_path or f"{out_dir}/results_store")
    n_batches = table.n_batches(spark)
    n_merges = max(0, n_batches - 1)
    new_feed = read_feed(spark, data_dir, "new_labs")
    seed = (
        None
        if n_merges
        else feeds.with_row_id(read_feed(spark, data_dir, "existing_labs"))
    )
    datasets.pin_settings(
        spark, out_dir, {"threshold": threshold, "as_of": as_of.isoformat()}
    )

    def load_or_seed_store() -> DataFrame:
        if not n_batches:
            table.add(store.get_latest_versions(seed), 0)
        return table.read(spark)

    new_df, prepared_store, target_df = run_concurrently(
        spark,
        lambda: datasets.save_once(
            spark,
            f"{out_dir}/prepared_new",
            partial(feeds.prepare_new, new_feed, as_of=as_of),
        ),
        lambda: PreparedStore.open(
            spark, f"{table.path}/prepared", n_merges, seed, as_of, threshold
        ),
        load_or_seed_store,
    )

    def assign_person_ids() -> DataFrame:
        return link_to_store(
            new_df,
            prepared_store.records,
            prepared_store.values.distinct_counts(new_df),
            threshold,
        )

    assignments = datasets.save_once(spark, f"{out_dir}/assignments", assign_person_ids)
    valid_df = feeds.with_row_id(
        feeds.with_rejection_reason(with_names(new_feed)).filter("reason IS NULL")
    )
    incoming_df = store.get_latest_versions(
        with_person_ids(valid_df, assignments).select(target_df.columns)
    )
    changes = checkpoint(store.detect_changes(target_df, incoming_df))

    # The first merge links against every version of a stored result; later merges, like the store, use only the latest.
    upserts = (
        changes
        if n_merges
        else checkpoint(
            store.include_duplicate_ids(changes.drop("outcome"), seed, target_df)
        )
    )
    steps = partial(linkable_records, upserts, as_of), partial(
        prepared_store.records.under_ids, upserts
    )
    prepared_store.add(*run_concurrently(spark, *steps))
    datasets.save_once(
        spark,
        f"{out_dir}/linked_new",
        lambda: with_person_ids(new_df, assignments).select(new_df.columns),
    )
    table.add(changes, n_merges + 1)

    outcomes = broadcast_if_small(
        changes.select("row_id", "outcome"), changes.count(), row_bytes=128
    )
    merged_df = table.read(spark).select("row_id", "neg_pid", "received_at")
    return merged_df.join(outcomes, "row_id", "left").fillna({"outcome": "kept"})


JOBS = (
    link_then_dedup,
    link_then_dedup_by_model,
    link_to_existing,
    dedup_unlinked,
    person_id_merges,
    contested_links,
    sender_link_rates,
    merge_into_existing,
)
