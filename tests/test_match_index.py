"""Tests that the index on skewed birth dates finds every accepted pair and keeps reads bounded as the store grows."""

from dataclasses import replace

import pytest

from idweave.operators.blocking import Blocks
from idweave.operators.comparison import Comparison
from idweave.operators.copies import RecordSet
from idweave.operators.matching import WeightRule
from idweave.operators.probing import StoreResolver
from idweave.operators.resolution import known_people
from idweave.runtime import checkpoint, create_small_table
from idweave.schema import LINK_FIELDS, schema_of
from idweave.sources.prepared_store import RecordStore
from idweave.streaming import linking, linking_sql
from tests import made_up
from tests.support import assert_same_rows, sql_rows, collect_task_metrics


def create_records_df(spark, records):
    rows = [
        (str(row["row_id"]), f"P{row['row_id']}", *map(row.get, LINK_FIELDS))
        for row in records
    ]
    return checkpoint(
        create_small_table(
            spark,
            rows,
            f"row_id string, neg_pid string, {schema_of(*LINK_FIELDS).toDDL()}",
        )
    )


def collect_accepted_pairs(rule, incoming, existing):
    pairs_df = rule.matches(
        Blocks(incoming.records, existing.records, id_column="member")
    )
    return sorted(pairs_df.select("member_1", "member_2.row_id", "score").collect())


def generate_unrelated_people(spark, n_people):
    """Generate synthetic person records that all have the placeholder birth date."""
    cardinalities = {
        "sex": 2,
        "state": 3,
        "middlename": 20,
        "county": 30,
        "city": 200,
        "zipcode": 500,
        "ssn4": 10**4,
    }
    cardinalities |= {
        "firstname": 900,
        "firstname_sdx": 300,
        "lastname": 5000,
        "lastname_sdx": 1000,
    }
    field_exprs = (
        f"'v' || pmod(xxhash64(id, '{name}'), {cardinalities.get(name, 10**9)}) AS {name}"
        for name in LINK_FIELDS[1:]
    )
    id_exprs = "string(id) AS row_id", "'P' || id AS neg_pid"
    return spark.range(n_people).selectExpr(
        *id_exprs, "DATE '1900-01-01' AS dob", *field_exprs
    )


@pytest.fixture
def indexed(spark, tmp_path, tune):
    """Return an indexed store seeded with 800 of 1,000 edge-case records, its weight rule, and all the records."""
    tune(bytes_per_lookup=1, worth_indexing=150)
    records = made_up.generate_link_records(1000)
    store = RecordStore(spark, str(tmp_path))
    seed_df = create_records_df(spark, records[:800])
    store.seed_once(lambda: seed_df)
    assert store.index.dates == ["1900-01-01"]
    return store, WeightRule.from_records(seed_df), records


def test_index_finds_all_accepted_pairs_after_upsert(spark, indexed):
    store, rule, records = indexed
    updates = [
        new | {"row_id": old["row_id"]} for old, new in zip(records, records[800:860])
    ]
    batch_df = create_records_df(spark, updates + records[860:960])
    replaced_df = store.under_ids(batch_df)
    assert sorted(row.row_id for row in replaced_df.collect()) == sorted(
        str(row["row_id"]) for row in updates
    )
    store = store.add(batch_df, replaced_df)

    incoming = RecordSet.of(create_records_df(spark, records[960:]))
    existing = known_people(store.read())
    candidates = store.partners(incoming, rule)
    placeholder_filter = "dob = DATE '1900-01-01'"
    assert collect_accepted_pairs(rule, incoming, candidates) == collect_accepted_pairs(
        rule, incoming, existing
    )
    assert (
        0
        < candidates.records.filter(placeholder_filter).count()
        < existing.records.filter(placeholder_filter).count() / 3
    )


def test_falls_back_to_full_block_scan_for_unsupported_rule_or_large_batch(
    spark, indexed, tune
):
    store, rule, records = indexed
    incoming = RecordSet.of(create_records_df(spark, records[960:]))
    lenient_rule = replace(rule, threshold=-45)
    assert store.index.covers(replace(rule, threshold=12)) and not store.index.covers(
        lenient_rule
    )
    assert not store.index.covers(replace(rule, comparison=Comparison(LINK_FIELDS[:5])))
    assert collect_accepted_pairs(
        lenient_rule, incoming, store.partners(incoming, lenient_rule)
    ) == collect_accepted_pairs(lenient_rule, incoming, known_people(store.read()))

    assert store.partners(RecordSet(incoming.records.limit(0)), rule).records.isEmpty()
    tune(bytes_per_lookup=10**6)
    assert store.index.candidates(incoming.records, rule, before=1) is None


def test_batch_reads_stay_bounded_as_skewed_block_grows_tenfold(spark, tmp_path, tune):
    tune(bytes_per_lookup=1, worth_indexing=1000)
    batch_df = checkpoint(generate_unrelated_people(spark, 5))
    read_counts = []
    incoming = RecordSet.of(batch_df)
    for n_people in (30_000, 300_000):
        store, links = RecordStore(spark, f"{tmp_path}/{n_people}"), []
        store.seed_once(lambda: generate_unrelated_people(spark, n_people))
        rule = WeightRule.from_records(store.read())

        def link_and_look_up():
            links.extend(
                StoreResolver(rule)
                .links(incoming, store.partners(incoming, rule))
                .collect()
            )
            assert store.under_ids(batch_df).count() == 5

        read_counts.append(collect_task_metrics(spark, link_and_look_up)["read"])
        assert {link.row_id: link.neg_pid for link in links} == {
            str(n): f"P{n}" for n in range(5)
        }
    assert read_counts[1] < 1.5 * read_counts[0] < 45_000


def test_streaming_linkage_uses_index(spark, odd_dir, tmp_path, tune):
    tune(bytes_per_lookup=1, worth_indexing=30)
    links_df = linking.stream_link_to_existing(spark, odd_dir, str(tmp_path))
    assert_same_rows(links_df, sql_rows(linking_sql.LINKS_UNDER_FIXED_WEIGHTS, odd_dir))
    assert "1900-01-01" in RecordStore(spark, f"{tmp_path}/known_people").index.dates
