"""Compare the incremental daily job and the prepared store with a full recomputation in Python."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, xxhash64

from idweave import runtime
from idweave.operators.copies import RecordSet
from idweave.operators.fallback import FALLBACK_KEYS
from idweave.operators.matching import WeightRule
from idweave.operators.probing import StoreResolver
from idweave.operators.resolution import Resolver, known_people
from idweave.plans import inputs, inputs_sql, linkage
from idweave.plans.daily import daily_linkage_runs, run_daily_linkage
from idweave.runtime import checkpoint
from idweave.schema import LINK_FIELDS, MissingColumnsError
from idweave.sources import datasets
from idweave.sources.prepared_store import PreparedStore, RecordStore, linkable_records
from idweave.sources.tables import read_table
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    physical_plan,
    rows_of,
    sql_rows,
    collect_task_metrics,
)
from tests.test_restarts import stopped_before_finishing


def get_received_date(record):
    return date(*record["received_at"].utctimetuple()[:3])


def run_in_python(data_dir, batches):
    """Yield the expected rows of each run. ``batches`` maps each run date to its prepared records."""
    store = sql_rows(
        f"FROM ({inputs_sql.EXISTING_RECORDS}) WHERE neg_pid != ''", data_dir
    )
    for run_date, batch in batches.items():
        counts, max_weights = brute_force.distinct_counts(store + batch), {}

        def score_pair(a, b, counts=counts):
            weight = round(brute_force.fs_weight(brute_force.pattern(a, b), counts), 6)
            return weight if weight >= 20 else None

        for a, b in brute_force.candidate_pairs(batch, store):
            max_weights[a["row_id"]] = max(
                max_weights.get(a["row_id"], 0), score_pair(a, b) or 0
            )
        assignments, n_stored = brute_force.assign_people(
            batch, store, score_pair
        ), Counter(row["row_id"] for row in store)
        for row_id, (person_id, status) in assignments.items():
            decision = {
                "run_date": run_date,
                "row_id": row_id,
                "neg_pid": person_id,
                "status": status,
            }
            decision["weight"] = max_weights.get(row_id) or None
            yield decision | {"n_replaced": n_stored[row_id], "n_values": sum(counts)}
        store = [record for record in store if record["row_id"] not in assignments]
        store += [
            record | {"neg_pid": assignments[record["row_id"]][0]} for record in batch
        ]


def group_by_run_date(records, n_days):
    days = sorted({get_received_date(record) for record in records})[-n_days:]
    return {
        day: [
            record
            for record in records
            if max(get_received_date(record), days[0]) == day
        ]
        for day in days
    }


def expected_runs(data_dir, n_days):
    return list(
        run_in_python(
            data_dir,
            group_by_run_date(
                sql_rows(inputs_sql.RECEIVED_NEW_RECORDS, data_dir), n_days
            ),
        )
    )


def test_last_seven_days_of_sample_match_reference(spark, sample_dir):
    runs_df = daily_linkage_runs(spark, sample_dir)
    assert [dtype for _, dtype in runs_df.dtypes] == [
        "date",
        "string",
        "string",
        "string",
        "double",
        "bigint",
        "bigint",
    ]
    assert_same_rows(runs_df, expected_runs(sample_dir, 7))


def test_store_and_counts_stay_consistent_after_interruptions(
    spark, odd_dir, tmp_path, tune
):
    """Cover layer merging (in the eighth of nine runs), key pushdown and indexing of the placeholder birth date."""
    tune(bytes_per_lookup=1, worth_indexing=30)
    seed_steps = "entries/batch-000000000", "distinct_counts/batch-000000000"
    for step in (*seed_steps, "birth_dates/batch-000000002", "runs/2021-08-16"):
        with stopped_before_finishing(step):
            daily_linkage_runs(spark, odd_dir, str(tmp_path), n_days=9)
    expected = expected_runs(odd_dir, 9)
    assert max(Counter(row["row_id"] for row in expected).values()) > 1
    assert max(row["n_replaced"] for row in expected) > 1
    assert_same_rows(
        daily_linkage_runs(spark, odd_dir, str(tmp_path), n_days=9), expected
    )
    assert_same_rows(
        daily_linkage_runs(spark, odd_dir, str(tmp_path), n_days=9), expected
    )
    attempts = [
        int(version_dir[-1])
        for version_dir in datasets.current_versions(spark, f"{tmp_path}/runs").values()
    ]
    assert attempts == [1] * 7 + [2, 1]
    assert "1900-01-01" in RecordStore(spark, f"{tmp_path}/store").index.dates
    with pytest.raises(ValueError, match="another folder"):
        daily_linkage_runs(spark, odd_dir, str(tmp_path), threshold=25)


def test_next_run_processes_late_arriving_records_without_existing_labs(
    spark, odd_dir, tmp_path
):
    def is_early(row):
        return (
            get_received_date(row) < date(2021, 8, 17) and (row["obx_id"] or 0) % 4 > 0
        )

    tables = made_up.generate_edge_case_tables()
    records = sql_rows(inputs_sql.RECEIVED_NEW_RECORDS, odd_dir)
    first_dir = made_up.write_tables(
        tmp_path / "first",
        tables | {"new_labs": list(filter(is_early, tables["new_labs"]))},
    )
    second_dir = made_up.write_tables(
        tmp_path / "second", {"new_labs": tables["new_labs"][::-1]}
    )
    daily_linkage_runs(spark, first_dir, f"{tmp_path}/out", n_days=1)
    batches = group_by_run_date(list(filter(is_early, records)), 1) | group_by_run_date(
        [row for row in records if not is_early(row)], 1
    )
    assert_same_rows(
        daily_linkage_runs(spark, second_dir, f"{tmp_path}/out"),
        list(run_in_python(odd_dir, batches)),
    )


def test_interrupted_compaction_does_not_change_results(spark, odd_dir, tmp_path, tune):
    """The placeholder date only becomes a hot key from the second attempt, so only the compacted store indexes it."""
    with stopped_before_finishing("store-2/birth_dates"):
        daily_linkage_runs(spark, odd_dir, str(tmp_path), n_days=3, compact_every=2)
    tune(bytes_per_lookup=1, worth_indexing=30)
    for step in ("compacted_runs", "store-2/records/batch-000000001"):
        with stopped_before_finishing(step):
            daily_linkage_runs(spark, odd_dir, str(tmp_path), n_days=3, compact_every=2)
    assert_same_rows(
        daily_linkage_runs(spark, odd_dir, str(tmp_path), n_days=3),
        expected_runs(odd_dir, 3),
    )
    assert not RecordStore(spark, f"{tmp_path}/store").index.dates
    assert "1900-01-01" in RecordStore(spark, f"{tmp_path}/store-2").index.dates


def test_compaction_preserves_duplicate_counts(spark, odd_dir, tmp_path):
    records_df = linkable_records(read_table(spark, odd_dir, "existing_labs"))
    empty_store = PreparedStore.open(
        spark,
        f"{tmp_path}/old",
        0,
        read_table(spark, odd_dir, "existing_labs").limit(0),
    )
    store = empty_store.add(
        records_df.groupBy(records_df.columns).agg(count("*").alias("copies"))
    ).compacted(f"{tmp_path}/new")
    stored_df = store.records.under_ids(records_df)
    assert (
        stored_df.count()
        < stored_df.agg(F.sum("copies")).first()[0]
        == records_df.count()
    )
    assert set(
        store.values.add(records_df.limit(0), stored_df)
        .distinct_counts(records_df.limit(0))
        .values()
    ) == {1}


def test_missing_column_raises_before_writing(spark, odd_dir, tmp_path):
    new_df, existing_df = (
        read_table(spark, odd_dir, name) for name in ("new_labs", "existing_labs")
    )
    with pytest.raises(MissingColumnsError, match="received_at"):
        run_daily_linkage(new_df.drop("received_at"), existing_df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_shuffle_and_write_volume_scale_with_batch_size(spark, odd_dir, tmp_path):
    """The store holds 150,000 extra synthetic people who share the few birth dates of the new results."""
    new_df, existing_df = (
        read_table(spark, odd_dir, name) for name in ("new_labs", "existing_labs")
    )
    new_df = new_df.filter(col("received_at") >= made_up.START + timedelta(days=15))
    hashed_columns = {
        name: expr(f"md5(string(xxhash64(copy, obx_id, '{name}')))")
        for name in existing_df.columns[3:-3]
    }
    del hashed_columns["patient_date_of_birth"]
    unrelated_df = (
        existing_df.withColumn("copy", explode(sequence(lit(1), lit(500))))
        .repartition(8)
        .withColumns(hashed_columns)
    )
    store_df = existing_df.union(
        unrelated_df.withColumn("obx_id", xxhash64("copy", "obx_id")).drop("copy")
    )
    PreparedStore.open(spark, f"{tmp_path}/store", 0, store_df)

    metrics = collect_task_metrics(
        spark, lambda: run_daily_linkage(new_df, store_df, str(tmp_path)).collect()
    )
    assert (
        metrics["written"] < 30 * new_df.count() < 1000
        and metrics["shuffled"] < 300 * new_df.count()
    )


def test_second_merge_matches_full_run_on_updated_store(spark, odd_dir, tmp_path):
    results = linkage.results_store(f"{tmp_path}/store")
    linkage.merge_into_existing(spark, odd_dir, f"{tmp_path}/first", results.path)
    rows = made_up.generate_edge_case_tables()["new_labs"]
    next_batch = [
        row | {"obx_id": n, "msh_id": n // 2} for n, row in enumerate(rows[:150])
    ]
    next_dir = made_up.write_tables(tmp_path / "tables", {"new_labs": next_batch})
    expected_df = linkage.run_linkage(
        read_table(spark, next_dir, "new_labs"), results.read(spark), f"{tmp_path}/full"
    )
    linkage.merge_into_existing(spark, next_dir, f"{tmp_path}/second", results.path)
    assert_same_rows(
        datasets.load(spark, f"{tmp_path}/second/assignments").select(
            expected_df.columns
        ),
        expected_df,
    )

    prepared_store = PreparedStore.open(spark, f"{results.path}/prepared", 2)
    recomputed_df = linkable_records(results.read(spark))
    stored_df = prepared_store.records.read()
    assert stored_df.agg(F.max("copies")).first()[0] == 1
    assert_same_rows(
        *(
            RecordSet.of(df, "row_id || neg_pid").records
            for df in (stored_df, recomputed_df)
        )
    )
    counts = prepared_store.values.distinct_counts(recomputed_df.limit(0))
    assert counts == dict(
        zip(LINK_FIELDS, brute_force.distinct_counts(rows_of(recomputed_df)))
    )


@pytest.fixture(scope="module")
def linkage_inputs(spark, odd_dir, tmp_path_factory):
    store = RecordStore(spark, str(tmp_path_factory.mktemp("store")))
    store.seed_once(
        lambda: linkable_records(read_table(spark, odd_dir, "existing_labs"))
    )
    batch = RecordSet.of(checkpoint(inputs.load_new_records(spark, odd_dir)))
    return WeightRule.from_records(batch.records), batch, store


def test_store_is_joined_without_shuffle(linkage_inputs, configure, tune):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    tune(bytes_per_lookup=1)
    rule, batch, store = linkage_inputs
    plan = physical_plan(
        StoreResolver(rule).offers(batch, store.partners(batch, rule), counted=False)
    )
    assert (
        plan.count("Exchange") == plan.count("BroadcastExchange") == 1
        and "In(dob" in plan
    )


@pytest.mark.parametrize(
    ("more_keys", "broadcast_limit"), [((), 10**8), (FALLBACK_KEYS[:1], 10**8), ((), 0)]
)
def test_skewed_or_large_batch_produces_same_links(
    linkage_inputs, tune, monkeypatch, more_keys, broadcast_limit
):
    rule, batch, store = linkage_inputs
    expected = rows_of(
        Resolver(rule, more_keys=more_keys).links(batch, known_people(store.read()))
    )
    tune(crowded_above=12)
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    assert_same_rows(
        StoreResolver(rule, more_keys=more_keys).links(
            batch, known_people(store.read())
        ),
        expected,
    )


def test_batch_split_across_broadcasts_does_not_shuffle_store(
    linkage_inputs, monkeypatch
):
    rule, batch, store = linkage_inputs
    batch = RecordSet(batch.records.filter("dob IS DISTINCT FROM DATE '1900-01-01'"))
    expected = rows_of(Resolver(rule).links(batch, known_people(store.read())))
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 40_000)
    monkeypatch.delattr(Resolver, "offers")
    assert not runtime.fits_broadcast(batch.records.count(), row_bytes=18 * 16)
    assert_same_rows(
        StoreResolver(rule).links(batch, known_people(store.read())), expected
    )


def test_count_and_add_counts_distinct_values_with_and_without_replaced_records(
    spark, odd_dir, tmp_path
):
    store = PreparedStore.open(
        spark, str(tmp_path), 0, read_table(spark, odd_dir, "existing_labs")
    )
    stored_df = store.records.read()
    new_df = checkpoint(inputs.load_new_records(spark, odd_dir))
    is_replaced = expr("pmod(hash(row_id), 2) = 0")
    combined_counts, values = store.values.count_and_add(
        new_df, store.records.under_ids(stored_df.filter(is_replaced))
    )
    remaining_counts = values.distinct_counts(new_df.limit(0))
    assert list(combined_counts.values()) == list(
        brute_force.distinct_counts(rows_of(stored_df) + rows_of(new_df))
    )
    retained_rows = rows_of(stored_df.filter(~is_replaced))
    assert (
        list(remaining_counts.values())
        == list(brute_force.distinct_counts(retained_rows + rows_of(new_df)))
        and remaining_counts != combined_counts
    )
