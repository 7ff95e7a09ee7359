"""Tests for the group stream's state: no matches are lost, and per-batch reads stay bounded as the state grows."""

import random
from itertools import pairwise

from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from idweave.operators.blocking import Blocks
from idweave.operators.comparison import prepare_for_comparison
from idweave.operators.matching import WeightRule
from idweave.runtime import checkpoint, create_small_table
from idweave.sources.group_store import GroupStore
from idweave.sources.history import RecordHistory
from idweave.sources.match_index import MatchIndex
from idweave.streaming import linking, linking_sql
from tests import brute_force, made_up
from tests.support import assert_same_rows, sql_rows, collect_task_metrics
from tests.test_match_index import generate_unrelated_people, create_records_df
from tests.test_restarts import stopped_before_finishing


def test_groups_equal_brute_force_after_every_batch(spark, tmp_path, tune):
    """IDs arrive out of order, so group IDs change repeatedly. The eighth batch triggers layer compaction."""
    tune(bytes_per_lookup=1)
    rng, store, edges = random.Random(5), GroupStore(str(tmp_path), LongType()), []
    ids = rng.sample(range(-50, 500), 160)
    for batch_id, (start, end) in enumerate(
        pairwise([0, 20, 40, 60, 60, 80, 100, 120, 140, 160])
    ):
        new_ids_df = create_small_table(spark, zip(ids[start:end]), "row_id long")
        new_edges = [
            tuple(rng.choices(ids[:end], k=2))
            for _ in range(0 if batch_id == 1 else 12)
        ]
        edges += new_edges
        store.add(
            new_ids_df, create_small_table(spark, new_edges, "a long, b long"), batch_id
        )
        expected = {
            row_id: min(members)
            for row_id, members in brute_force.groups(ids[:end], edges).items()
        }
        assert sorted(store.read(spark).collect()) == sorted(expected.items())


def test_merging_into_large_group_reads_and_writes_few_rows(spark, tmp_path, tune):
    tune(bytes_per_lookup=1)
    store = GroupStore(str(tmp_path), LongType())
    ids_df = spark.range(300_000)
    store.add(
        ids_df.toDF("row_id"),
        ids_df.selectExpr("id AS a", "IF(id < 100000, 0, id - id % 2) AS b"),
        0,
    )

    new_ids_df = create_small_table(spark, [(400_000,)], "row_id long")
    new_edges_df = create_small_table(
        spark, [(400_000, 77), (400_000, 200_001)], "a long, b long"
    )
    metrics = collect_task_metrics(
        spark, lambda: store.add(new_ids_df, new_edges_df, 1)
    )
    assert metrics["written"] == 2 * 3 and metrics["read"] < 2000
    assert store.read(spark).filter("group_id = 0").count() == 100_003


def test_no_matches_are_lost_when_birth_date_becomes_hot_key(spark, tmp_path, tune):
    tune(bytes_per_lookup=1, worth_indexing=100)
    records = made_up.generate_link_records(1000)
    first_df, second_df, third_df, batch_df = (
        prepare_for_comparison(create_records_df(spark, records[start:end])).dropna(
            subset="dob"
        )
        for start, end in [(0, 100), (100, 800), (800, 960), (960, 1000)]
    )
    history_df = first_df.union(second_df).union(third_df)
    placeholder_filter = "dob = DATE '1900-01-01'"
    history = RecordHistory(
        str(tmp_path), first_df.schema, WeightRule.from_records(history_df)
    )
    assert history.partners(batch_df, 0).isEmpty()
    for batch_id, prior_batch_df in enumerate([first_df, second_df, third_df]):
        history.add(prior_batch_df, batch_id)
    assert [list(history.index(spark, n).dates) for n in (1, 2, 3)] == [
        [],
        ["1900-01-01"],
        ["1900-01-01"],
    ]

    candidates_df = history.partners(batch_df, 3)
    assert_same_rows(
        *(
            history.rule.matches(Blocks(batch_df, df))
            for df in (candidates_df, history_df)
        )
    )
    assert (
        0
        < candidates_df.filter(placeholder_filter).count()
        < history_df.filter(placeholder_filter).count() / 3
    )


def test_rows_read_per_batch_stay_bounded_as_block_history_grows_tenfold(
    spark, tmp_path, tune
):
    def build_records(n_people):
        return prepare_for_comparison(
            generate_unrelated_people(spark, n_people).withColumn(
                "row_id", col("row_id").cast("long")
            )
        )

    tune(bytes_per_lookup=1, worth_indexing=1000)
    batch_df = checkpoint(build_records(5))
    rule = WeightRule.from_records(build_records(20_000))
    read_counts = []
    for n_people in (20_000, 200_000):
        history, candidates = (
            RecordHistory(f"{tmp_path}/{n_people}", batch_df.schema, rule),
            [],
        )
        history.add(build_records(n_people), 0)
        read_counts.append(
            collect_task_metrics(
                spark,
                lambda: candidates.extend(history.partners(batch_df, 1).collect()),
            )["read"]
        )
        assert {row.row_id for row in candidates} >= set(range(5))
    assert read_counts[1] < 2 * read_counts[0] < 40_000


def test_group_stream_recovers_from_failures_between_table_writes(
    spark, odd_dir, tmp_path, tune
):
    tune(bytes_per_lookup=1, worth_indexing=30)
    for failure_point in ("after-000000002/entries", "group_members/batch-000000002"):
        with stopped_before_finishing(failure_point):
            linking.stream_person_groups(spark, odd_dir, str(tmp_path))
    groups_df = linking.stream_person_groups(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        groups_df, sql_rows(linking_sql.GROUPS_UNDER_FIXED_WEIGHTS, odd_dir)
    )
    assert (
        "1900-01-01"
        in MatchIndex.load(spark, f"{tmp_path}/match_index/after-000000002").dates
    )
