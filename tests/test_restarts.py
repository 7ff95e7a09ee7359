"""Test that interrupted and restarted jobs produce the same rows as an uninterrupted run."""

from contextlib import contextmanager
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from idweave.operators.resolution import with_person_ids
from idweave.plans import (
    handover,
    handover_sql,
    inputs_sql,
    linkage,
    linkage_sql,
    weekly,
)
from idweave.runtime import create_small_table
from idweave.schema import TABLES, MissingColumnsError
from idweave.sources import datasets, files
from idweave.sources.layers import LayeredTable
from idweave.sources.tables import read_table
from idweave.streaming import linking, tallies
from tests import brute_force, made_up
from tests.expected_sql import EXPECTED
from tests.support import assert_same_rows, rows_of, sql_rows


@contextmanager
def stopped_before_finishing(data_set):
    """Interrupt the job after it writes a dataset's files but before it writes the commit marker."""
    original_write_json = files.write_json

    def write_or_interrupt(spark, path, value):
        if f"/{data_set}/" in path:
            raise InterruptedError("stopped by the test")
        original_write_json(spark, path, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_json", write_or_interrupt)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def test_linkage_resumes_from_saved_feeds(spark, odd_dir, empty_dir, tmp_path):
    with stopped_before_finishing("assignments"):
        linkage.link_then_dedup(spark, odd_dir, str(tmp_path))
    with stopped_before_finishing("linked_new"):
        linkage.link_then_dedup(spark, empty_dir, str(tmp_path))
    expected = sql_rows(linkage_sql.PERSON_ASSIGNMENTS, odd_dir)
    assert_same_rows(linkage.link_then_dedup(spark, empty_dir, str(tmp_path)), expected)

    person_ids = {row["row_id"]: row["neg_pid"] for row in expected}
    linked = [
        record | {"neg_pid": person_ids[record["row_id"]]}
        for record in sql_rows(inputs_sql.NEW_RECORDS, odd_dir)
    ]
    assert_same_rows(datasets.load(spark, f"{tmp_path}/linked_new"), linked)
    with pytest.raises(ValueError, match="another folder"):
        linkage.link_then_dedup(spark, odd_dir, str(tmp_path), threshold=30)
    with pytest.raises(ValueError, match="another folder"):
        linkage.link_then_dedup(spark, odd_dir, str(tmp_path), as_of=date(2022, 1, 1))


def test_raises_when_record_is_missing_from_saved_assignments(spark):
    records_df = create_small_table(
        spark, [("1_1", None), ("2_1", None)], "row_id string, neg_pid string"
    )
    schema = "row_id string, neg_pid string, status string, n_records long"
    assignments_df = create_small_table(spark, [("1_1", "P1", "linked", 1)], schema)
    with pytest.raises(SparkRuntimeException, match="2_1; use another folder"):
        with_person_ids(records_df, assignments_df).collect()


def test_link_stream_rejects_restart_with_different_threshold(spark, odd_dir, tmp_path):
    datasets.pin_settings(spark, str(tmp_path), {"threshold": 30})
    with pytest.raises(ValueError, match="another folder"):
        linking.stream_link_to_existing(spark, odd_dir, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "static"),
    [
        (linking.stream_link_to_existing, "existing_labs"),
        (linking.stream_person_groups, "prior_records"),
    ],
)
def test_stream_rejects_restart_when_weight_source_table_changes(
    spark, tmp_path, job, static
):
    rows = made_up.generate_edge_case_tables()[static]
    job(
        spark,
        made_up.write_tables(tmp_path / "before", {static: rows}),
        f"{tmp_path}/out",
    )
    with pytest.raises(ValueError, match="another folder"):
        job(
            spark,
            made_up.write_tables(tmp_path / "after", {static: rows[:50]}),
            f"{tmp_path}/out",
        )


def test_model_linkage_pins_reporting_period_before_saving_feeds(
    spark, odd_dir, tmp_path
):
    with stopped_before_finishing("match_model"):
        linkage.link_then_dedup_by_model(
            spark, odd_dir, str(tmp_path), as_of=date(1980, 1, 1)
        )
    with pytest.raises(ValueError, match="another folder"):
        linkage.link_then_dedup_by_model(spark, odd_dir, str(tmp_path))


def test_linkage_recovers_from_executor_loss(spark, odd_dir, tune, monkeypatch):
    def simulate_executor_loss():
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss()
        return checkpointed_df

    tune()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    people_df = linkage.dedup_unlinked(spark, odd_dir)
    expected = sql_rows(linkage_sql.NEW_PEOPLE, odd_dir)
    assert_same_rows(people_df, expected)
    simulate_executor_loss()
    assert_same_rows(people_df, expected)


def test_linkage_writes_nothing_when_required_column_is_missing(
    spark, odd_dir, tmp_path
):
    new_df, existing_df = (
        read_table(spark, odd_dir, name) for name in ("new_labs", "existing_labs")
    )
    with pytest.raises(MissingColumnsError, match="neg_pid"):
        linkage.run_linkage(new_df, existing_df.drop("neg_pid"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_merge_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    store = linkage.results_store(f"{tmp_path}/results_store")
    with stopped_before_finishing("results_store/batch-000000001"):
        linkage.merge_into_existing(spark, odd_dir, str(tmp_path))
    existing_rows = sql_rows(
        f"SELECT {inputs_sql.ROW_ID} AS row_id, max(received_at) AS received_at FROM existing_labs GROUP BY 1",
        odd_dir,
    )
    assert_same_rows(store.read(spark).select("row_id", "received_at"), existing_rows)

    expected = sql_rows(linkage_sql.MERGED_STORE, odd_dir)
    assert_same_rows(
        linkage.merge_into_existing(spark, odd_dir, str(tmp_path)), expected
    )
    upserted_df = datasets.load(spark, f"{store.path}/batch-000000001").select("row_id")
    assert_same_rows(
        upserted_df,
        [{"row_id": row["row_id"]} for row in expected if row["outcome"] != "kept"],
    )
    merged_rows = rows_of(store.read(spark))
    assert list(merged_rows[0]) == ["row_id", *TABLES["existing_labs"].names]
    assert {
        row.outcome
        for row in linkage.merge_into_existing(spark, odd_dir, str(tmp_path)).collect()
    } == {"kept"}
    assert_same_rows(store.read(spark), merged_rows)


def test_next_run_links_to_people_inserted_by_previous_merge(spark, odd_dir, tmp_path):
    store_path = f"{tmp_path}/store"
    first_run_df = linkage.merge_into_existing(
        spark, odd_dir, f"{tmp_path}/first", store_path
    ).filter("outcome = 'inserted'")
    new_person_ids = {
        row.neg_pid for row in first_run_df.collect() if row.neg_pid.startswith("L")
    }

    # The second run has new results for the same people and no existing_labs input table.
    retests = [
        row | {"obx_id": 5000 + n}
        for n, row in enumerate(made_up.generate_edge_case_tables()["new_labs"])
    ]
    next_dir = made_up.write_tables(tmp_path / "tables", {"new_labs": retests})
    second_run_df = linkage.merge_into_existing(
        spark, next_dir, f"{tmp_path}/second", store_path
    )
    assert (
        len(
            new_person_ids
            & {
                row.neg_pid
                for row in second_run_df.filter("outcome = 'inserted'").collect()
            }
        )
        > 20
    )


def link_weeks_in_python(data_dir):
    new_records = sql_rows(
        f"FROM ({inputs_sql.RECEIVED_NEW_RECORDS}) ORDER BY received_at DESC", data_dir
    )
    known_records = sql_rows(
        f"FROM ({inputs_sql.EXISTING_RECORDS}) WHERE neg_pid != ''", data_dir
    )
    counts = brute_force.distinct_counts(known_records)
    first_received_dates = {
        record["row_id"]: date(*record["received_at"].utctimetuple()[:3])
        for record in new_records
    }
    week_by_row_id = {
        row_id: day - timedelta(day.weekday())
        for row_id, day in first_received_dates.items()
    }

    def score_pair(a, b):
        weight = round(brute_force.fs_weight(brute_force.pattern(a, b), counts), 6)
        return weight if weight >= 20 else None

    for week in sorted(set(week_by_row_id.values())):
        batch = [
            record for record in new_records if week_by_row_id[record["row_id"]] == week
        ]
        assignments = brute_force.assign_people(batch, known_records, score_pair)
        known_records += [
            record | {"neg_pid": assignments[record["row_id"]][0]} for record in batch
        ]
        for row_id, (person_id, status) in assignments.items():
            yield {
                "row_id": row_id,
                "week_start": week,
                "neg_pid": person_id,
                "status": status,
            }


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_weekly_linkage_skips_completed_weeks(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    expected = list(link_weeks_in_python(data_dir))
    first_week = date(2021, 8, 2)
    first_week_df = weekly.link_weekly_batches(
        spark, data_dir, str(tmp_path), until=first_week
    )
    assert_same_rows(
        first_week_df, [row for row in expected if row["week_start"] == first_week]
    )
    with stopped_before_finishing("weeks/2021-08-16"):
        weekly.link_weekly_batches(spark, data_dir, str(tmp_path))
    assert_same_rows(
        weekly.link_weekly_batches(spark, data_dir, str(tmp_path)), expected
    )
    week_versions = datasets.current_versions(spark, f"{tmp_path}/weeks")
    assert [path[-1] for path in week_versions.values()][:3] == ["1", "1", "2"]


def test_weekly_linkage_processes_remaining_records_of_partial_week(
    spark, odd_dir, tmp_path
):
    tables = made_up.generate_edge_case_tables()
    out_dir = f"{tmp_path}/out"
    tables["new_labs"] = [
        row
        for row in tables["new_labs"]
        if row["received_at"] < made_up.START + timedelta(days=3)
    ]
    initial_rows = weekly.link_weekly_batches(
        spark, made_up.write_tables(tmp_path / "early", tables), out_dir
    ).collect()
    with pytest.raises(ValueError, match="another folder"):
        weekly.link_weekly_batches(spark, odd_dir, out_dir, as_of=date(2022, 1, 1))

    resumed_rows = weekly.link_weekly_batches(spark, odd_dir, out_dir).collect()
    assert set(initial_rows) < set(resumed_rows)
    expected = [
        (row["row_id"], row["week_start"]) for row in link_weeks_in_python(odd_dir)
    ]
    assert sorted(row[:2] for row in resumed_rows) == sorted(expected)


def test_resume_reuses_committed_datasets_and_rewrites_incomplete_ones(
    spark, odd_dir, tmp_path
):
    with stopped_before_finishing("registry"):
        handover.resume_from_saved_inputs(spark, odd_dir, str(tmp_path))
    expected = sql_rows(handover_sql.REGISTRY_LINK_PATTERNS, odd_dir)
    assert_same_rows(
        handover.resume_from_saved_inputs(spark, odd_dir, str(tmp_path)), expected
    )
    assert [
        path[-1] for path in datasets.current_versions(spark, str(tmp_path)).values()
    ] == ["1", "2"]
    assert_same_rows(
        handover.resume_from_saved_inputs(
            spark, f"{tmp_path}/no-tables", str(tmp_path)
        ),
        expected,
    )


STREAMED_TABLES = {
    tallies.stream_prepare_new_labs: "prepared_records",
    tallies.stream_feed_quality: "feed_quality",
    tallies.stream_review_labels: "pair_labels",
    linking.stream_dedup_pairs: "candidate_pairs",
    linking.stream_link_to_existing: "links",
    linking.stream_person_groups: "person_groups",
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_writes_rows_exactly_once_after_mid_batch_failure(
    spark, reordered_odd_dir, tmp_path, job
):
    with stopped_before_finishing(f"{STREAMED_TABLES[job]}/batch-000000001"):
        job(spark, reordered_odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, reordered_odd_dir, str(tmp_path)),
        sql_rows(EXPECTED[job], reordered_odd_dir),
    )
    assert (
        len(datasets.current_versions(spark, f"{tmp_path}/{STREAMED_TABLES[job]}")) >= 3
    )


def test_keyed_table_handles_batch_replay_and_layer_compaction(spark, tmp_path):
    batches = [
        (0, {None: 1, "a": 1}),
        (1, {"a": 2, "x": 2}),
        (1, {"a": None}),
        (2, {"b": 3}),
        (3, {}),
        (4, {None: 5}),
    ]
    table = LayeredTable(
        str(tmp_path),
        create_small_table(spark, [], "key string, n int").schema,
        ["key"],
        merged_layers=2,
    )
    assert table.read(spark).isEmpty()
    for batch_id, upserts in batches:
        table.add(
            create_small_table(spark, upserts.items(), "key string, n int"), batch_id
        )
    assert dict(table.read(spark, before=2).collect()) == {None: 1, "a": None}
    assert sorted(table.read(spark).collect(), key=str) == [
        ("a", None),
        ("b", 3),
        (None, 5),
    ]
    assert {path.split("/")[-3] for path in table.read(spark).inputFiles()} == {
        "batch-000000003",
        "batch-000000004",
    }
