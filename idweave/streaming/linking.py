"""Streaming jobs for candidate pair generation, record linkage and person grouping.

Each micro-batch is matched against the stored history using the batch operators. A stream-stream join would keep
all records for a birth date in one state partition, whereas these operators split a skewed date across many tasks.
The history is sorted by birth date, so a micro-batch skips pages that contain none of its dates. The match rule
must not change across restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, expr, xxhash64
from pyspark.sql.types import StructType

from idweave.operators.blocking import BIRTH_DATE_KEY, Blocks
from idweave.operators.comparison import BY_CONTAINMENT, prepare_for_comparison
from idweave.operators.copies import RecordSet
from idweave.operators.feeds import prepare_new
from idweave.operators.matching import DEFAULT_THRESHOLD, MatchRule, WeightRule
from idweave.operators.probing import StoreResolver
from idweave.operators.resolution import Resolver, known_people
from idweave.plans import inputs
from idweave.runtime import (
    BroadcastBudget,
    checkpoint,
    run_concurrently,
    new_scratch_path,
)
from idweave.schema import LINK_FIELDS
from idweave.sources import datasets
from idweave.sources.group_store import GroupStore
from idweave.sources.history import RecordHistory
from idweave.sources.layers import LayeredTable
from idweave.sources.prepared_store import RecordStore
from idweave.sources.tables import read_table
from idweave.streaming.arrivals import replay_table, run_stream


def track_candidate_pairs(
    records: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Append each pair and its agreement pattern to ``candidate_pairs`` once both records have arrived."""
    records = prepare_for_comparison(records, ["row_id", "received_at"]).dropna(
        subset=list(BIRTH_DATE_KEY)
    )
    history_table = LayeredTable(f"{out_dir}/records", records.schema, sorted_by="dob")
    schema = StructType.fromDDL(
        "id1 bigint, id2 bigint, pattern string, complete_at timestamp"
    )
    pairs_table = LayeredTable(f"{out_dir}/candidate_pairs", schema, merged_layers=None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_df = checkpoint(batch_df)
        intra_batch_pairs, cross_batch_pairs, _ = run_concurrently(
            spark,
            Blocks(new_df).pairs,
            lambda: Blocks(
                new_df, history_table.read(spark, batch_id, matching=new_df)
            ).pairs(),
            lambda: history_table.add(new_df, batch_id),
        )
        pairs = intra_batch_pairs.union(cross_batch_pairs)
        compared_pairs = BY_CONTAINMENT.compare(pairs).selectExpr(
            "least(row_id_1, row_id_2) AS id1",
            "greatest(row_id_1, row_id_2) AS id2",
            "pattern",
            "greatest(received_at_1, received_at_2) AS complete_at",
        )
        pairs_table.add(compared_pairs, batch_id)

    run_stream(records, process_batch, out_dir, trigger_interval)
    return pairs_table.read(records.sparkSession)


def _select_best_links(offers: DataFrame) -> DataFrame:
    best_link = expr(
        "min(nvl2(weight, struct(-weight AS rank, existing_row_id, neg_pid, weight), NULL)) AS best"
    )
    return offers.groupBy("row_id").agg(best_link).select("row_id", "best.*")


def links_table(out_dir: str) -> LayeredTable:
    """Return the ``links`` table written by ``track_links``.

    Micro-batches upsert without reading the table: the highest-weight link for each result takes precedence.
    """
    schema = StructType.fromDDL(
        "row_id string, existing_row_id string, neg_pid string, weight double"
    )
    return LayeredTable(f"{out_dir}/links", schema, combine=_select_best_links)


def track_links(
    results: DataFrame,
    existing: DataFrame,
    out_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert each incoming result's best match among the prepared ``existing`` records into ``links``.

    A correction replaces a result's link only if it is a better match. The existing records are deduplicated and
    stored once as ``known_people``, organized by birth date with an index for skewed dates. A restart fails if the
    existing records have changed.
    """
    spark = results.sparkSession
    # Keep the first record in each set of duplicates, since only it can be a best match.
    profiles = known_people(existing).profiles.select("first.*", *LINK_FIELDS)
    people_store = RecordStore(spark, f"{out_dir}/known_people")
    links = links_table(out_dir)
    rule, checksum = run_concurrently(
        spark,
        lambda: WeightRule.from_records(profiles, threshold=threshold),
        lambda: profiles.agg(bit_xor(xxhash64(*profiles.columns))).first()[0],
    )
    datasets.pin_settings(spark, out_dir, rule.settings() | {"existing": checksum})
    people_store.seed_once(
        lambda: profiles.dropna(subset=list(BIRTH_DATE_KEY)), threshold
    )
    resolver = StoreResolver(rule, allowance=BroadcastBudget())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_records = RecordSet.of(batch_df).checkpointed()
        candidates = RecordStore(batch_df.sparkSession, people_store.path).partners(
            new_records, rule
        )
        links.add(
            resolver.links(new_records, candidates).withColumnRenamed(
                "score", "weight"
            ),
            batch_id,
        )

    run_stream(prepare_new(results), process_batch, out_dir, trigger_interval)
    return links.read(spark)


def _find_new_edges(
    resolver: Resolver, new_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return edges connecting new records to their matches in ``new_df`` and ``history_df``."""
    new_records = RecordSet.of(new_df)
    if not Blocks(new_df).is_crowded:
        return resolver.edges(new_records, RecordSet.of(new_df.unionByName(history_df)))
    # A record on both sides of one join would match itself on every value, so near-duplicates would not be collapsed.
    return resolver.edges(new_records).union(
        resolver.edges(new_records, RecordSet.of(history_df))
    )


def track_person_groups(
    records: DataFrame,
    rule: MatchRule,
    out_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain ``person_groups``, where a record's ``group_id`` is the smallest ``row_id`` in its connected component.

    Only incoming records are compared, and on a skewed birth date only against candidates from an index. A
    late-arriving record that matches two groups merges them. Only the groups of matched records are looked up, and
    only the rows whose group changes are written.
    """
    datasets.pin_settings(records.sparkSession, out_dir, rule.settings())
    records = prepare_for_comparison(records)
    history = RecordHistory(out_dir, records.schema, rule)
    group_store = GroupStore(out_dir, records.schema["row_id"].dataType)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(batch_df)
        with_dob_df = new_df.dropna(subset=list(BIRTH_DATE_KEY))

        def update_groups() -> None:
            group_store.add(
                new_df,
                _find_new_edges(
                    Resolver(rule), with_dob_df, history.partners(with_dob_df, batch_id)
                ),
                batch_id,
            )

        run_concurrently(
            batch_df.sparkSession,
            update_groups,
            lambda: history.add(with_dob_df, batch_id),
        )

    run_stream(records, process_batch, out_dir, trigger_interval)
    return group_store.read(records.sparkSession)


def stream_dedup_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the cleaned labs as a stream, emitting each candidate pair once, when its second record arrives."""
    out_dir = out_dir or new_scratch_path(spark, "stream")
    return track_candidate_pairs(
        replay_table(spark, data_dir, "clean_labs", out_dir), out_dir
    )


def stream_link_to_existing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the new results as a stream, linking each to its best match among the stored results."""
    out_dir = out_dir or new_scratch_path(spark, "stream")
    results_stream = replay_table(spark, data_dir, "new_labs", out_dir)
    return track_links(
        results_stream, inputs.load_existing_records(spark, data_dir), out_dir
    )


def stream_person_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the cleaned labs as a stream, updating person groups using weights estimated from prior records."""
    out_dir = out_dir or new_scratch_path(spark, "stream")
    rule = WeightRule.from_records(read_table(spark, data_dir, "prior_records"))
    return track_person_groups(
        replay_table(spark, data_dir, "clean_labs", out_dir), rule, out_dir
    )


JOBS = (stream_dedup_pairs, stream_link_to_existing, stream_person_groups)
