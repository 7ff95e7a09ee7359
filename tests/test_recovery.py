"""Test linkage across birth dates, person ID rebuilds and grouping of oversized blocks. All data is synthetic."""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from idweave.functions.dates import are_dates_compatible
from idweave.operators.blocking import Blocks
from idweave.operators.comparison import Comparison
from idweave.operators.copies import RecordSet
from idweave.operators.fallback import FALLBACK_KEYS, FallbackRule
from idweave.operators.matching import WeightRule
from idweave.operators.person_ids import carry_over_ids
from idweave.operators.resolution import Resolver, known_people
from idweave.operators.weights import AgreementRates
from idweave.plans import inputs_sql, recovery, recovery_sql
from idweave.runtime import checkpoint, create_small_table
from idweave.schema import LINK_FIELDS
from idweave.sources import datasets
from tests import made_up
from tests.support import assert_same_rows, sql_rows


def test_birth_date_compatibility(spark):
    compatible = [
        "1980-02-03",
        "1981-02-03",
        "1980-12-03",
        "1980-02-29",
        "1980-03-02",
        "1900-01-01",
        None,
    ]
    incompatible = ["1981-03-02", "1980-04-05", "1955-02-04", "1900-01-02"]
    dates_df = create_small_table(spark, zip(compatible + incompatible), "text string")
    a = lit(date(1980, 2, 3))
    b = col("text").cast("date")
    actual = dates_df.select(
        "text", are_dates_compatible(a, b), are_dates_compatible(b, a)
    ).collect()
    assert actual == [
        (text, text in compatible, text in compatible)
        for text in compatible + incompatible
    ]


def test_links_and_saves_records_with_multiple_skewed_blocking_keys(
    spark, odd_dir, tmp_path, tune
):
    tune(crowded_above=1, worth_narrowing=0)
    expected = sql_rows(recovery_sql.PEOPLE_ACROSS_BIRTH_DATES, odd_dir)
    assert {row["status"] for row in expected} == {
        "linked",
        "recovered",
        "grouped",
        "single",
    }
    assert_same_rows(
        recovery.link_across_birth_dates(spark, odd_dir, str(tmp_path)), expected
    )
    person_ids = {row["row_id"]: row["neg_pid"] for row in expected}
    linked = [
        record | {"neg_pid": person_ids[record["row_id"]]}
        for record in sql_rows(inputs_sql.NEW_RECORDS, odd_dir)
    ]
    assert_same_rows(datasets.load(spark, f"{tmp_path}/linked_new"), linked)


def test_fallback_links_mistyped_birth_dates_without_enumerating_hot_key_pairs(spark):
    """All records share a care home phone number and first-name Soundex code, giving ten billion pairs on that key."""
    shared_cols = {"phonenumber": lit("2915550100"), "firstname_sdx": lit("M600")}
    unique_cols = {
        name: expr(f"string(xxhash64(id, '{name}'))") for name in LINK_FIELDS[1:]
    }
    people_df = spark.range(100_000).selectExpr(
        "id", "string(id) AS row_id", "'P' || id AS neg_pid"
    )
    people_df = people_df.withColumns(unique_cols | shared_cols).withColumn(
        "dob", expr("make_date(1920 + id % 80, 1 + id % 12, 9)")
    )
    incoming = RecordSet.of(
        people_df.withColumn(
            "dob", expr("IF(id % 2 = 0, dob + 1, add_months(dob + 1, 13))")
        )
    )
    rule = FallbackRule(
        AgreementRates.assumed(
            dict.fromkeys(LINK_FIELDS, 100_000) | dict.fromkeys(shared_cols, 2)
        ),
        150,
    )
    assert (
        Blocks(incoming.records, incoming.records, FALLBACK_KEYS).workload.n_pairs
        >= 1e10
    )

    links_df = Resolver.on_keys(rule, FALLBACK_KEYS).links(
        incoming.checkpointed(), known_people(people_df).checkpointed()
    )
    outcomes_df = links_df.groupBy(
        expr("row_id % 2 = 0"), expr("neg_pid = 'P' || row_id")
    ).count()
    assert sorted(outcomes_df.collect()) == [
        (False, None, 50_000),
        (True, True, 50_000),
    ]


def test_old_id_goes_to_plurality_group_and_group_keeps_most_frequent_candidate(spark):
    old_ids_by_group = {"g1": "AABC", "g2": "AAAD", "g3": "CE", "g4": "E", "g5": "ba"}
    rows = [
        (group_id, old_id)
        for group_id, old_ids in old_ids_by_group.items()
        for old_id in old_ids
    ]
    actual = carry_over_ids(
        create_small_table(spark, rows, "group_id string, old_pid string")
    ).collect()
    retained_ids = {"g1": "B", "g2": "A", "g3": "E", "g4": None, "g5": "a"}
    outcomes = [
        "moved",
        "moved",
        "kept",
        "moved",
        *["kept"] * 3,
        "moved",
        "moved",
        "kept",
        "fresh",
        "moved",
        "kept",
    ]
    assert sorted(actual) == sorted(
        (*row, retained_ids[row[0]], outcome) for row, outcome in zip(rows, outcomes)
    )


def test_rebuilt_ids_are_unique_per_group_and_new_ids_do_not_collide(spark, tmp_path):
    existing_rows = made_up.generate_edge_case_tables()["existing_labs"]
    # Mix IDs that a previous rebuild could have generated with one ID shared by many people.
    old_ids = [
        f"{'R' * (n % 3)}{row['obx_id']}_{row['msh_id']}" if n % 7 == 0 else "P1"
        for n, row in enumerate(existing_rows)
    ]
    tables = {
        "existing_labs": [
            row | {"neg_pid": person_id}
            for row, person_id in zip(existing_rows, old_ids)
        ]
    }
    data_dir = made_up.write_tables(tmp_path / "tables", tables)
    result_df = recovery.rebuild_person_ids(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(result_df, sql_rows(recovery_sql.REBUILT_PERSON_IDS, data_dir))

    changes = datasets.load(spark, f"{tmp_path}/out/person_id_changes").collect()
    assignments = {(row.group_id, row.new_pid) for row in changes}
    assert (
        len(assignments)
        == len({group_id for group_id, _ in assignments})
        == len({person_id for _, person_id in assignments})
    )
    new_ids = {row.new_pid for row in changes if row.outcome == "fresh"}
    assert (
        new_ids
        and not new_ids & set(old_ids)
        and all(person_id.startswith("RRR") for person_id in new_ids)
    )
    assert all(row.new_pid == row.kept_pid for row in changes if row.outcome != "fresh")


def test_block_connected_by_chance_matches_is_grouped_from_a_fraction_of_accepted_pairs(
    spark, tune
):
    """Records match on any two of three fields. The data has a large and a small cluster, singletons and duplicates."""
    n_accepted = []

    @dataclass(frozen=True)
    class CountingRule(WeightRule):
        def accept(self, blocks, with_self):
            pairs_df = checkpoint(super().accept(blocks, with_self))
            n_accepted[-1] += pairs_df.count()
            return pairs_df

    tune(crowded_above=50, worth_narrowing=0, affordable=20)
    fields = ("dob", "a", "b", "c")
    rule = CountingRule(
        AgreementRates.assumed(dict.fromkeys(fields, 100)), 10, Comparison(fields)
    )
    for n_records in (1500, 6000):
        values = np.random.default_rng(1).integers(20, size=(n_records, 3))
        values[:100], values[100:200] = (
            values[:100] // 3 + 100,
            np.arange(1000, 1300).reshape(100, 3) // 6,
        )
        values[200:202, 1:] = -1
        adjacency = (
            sum(
                (column[:, None] == column) & (column >= 0)
                for column in values.T.astype(np.int16)
            )
            >= 2
        )
        labels = np.arange(n_records, dtype=np.int16)
        while not np.array_equal(
            labels,
            next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1),
        ):
            labels = next_labels

        rows = [
            (n, date(1900, 1, 1), *(None if x < 0 else x for x in row))
            for n, row in enumerate(values.tolist())
        ]
        records = RecordSet(
            create_small_table(
                spark, rows, "member long, dob date, a long, b long, c long"
            ),
            fields,
        )
        n_accepted.append(0)
        groups_df = Resolver(rule).groups(records).select("member", "group_id")
        assert dict(groups_df.collect()) == dict(enumerate(labels.tolist()))
    assert n_accepted[1] < 5 * n_accepted[0] and n_accepted[1] < adjacency.sum() / 2 / 4
