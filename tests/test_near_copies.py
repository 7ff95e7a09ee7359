"""Tests for large groups of near-duplicates: records of one person that differ only in singleton values."""

import math
from collections import Counter
from datetime import date
from functools import partial
from itertools import combinations

import pytest

from idweave.operators import pair_sampling
from idweave.operators.blocking import Blocks
from idweave.operators.comparison import BY_CONTAINMENT, Comparison
from idweave.operators.near_copies import mask_singleton_values
from idweave.plans import inputs, people, weighting
from idweave.runtime import run_concurrently
from idweave.streaming import linking
from tests import made_up
from tests.expected_sql import EXPECTED
from tests.support import assert_same_rows, rows_of, sql_rows

N_CONTROLS = 150


@pytest.fixture(scope="module")
def controls_dir(tmp_path_factory):
    """Write the edge-case tables plus lab and registry rows for a synthetic QC sample with mostly unique identifiers."""
    tables = made_up.generate_edge_case_tables()
    base_lab = {
        "dob": date(1980, 2, 3),
        "firstname": "QC",
        "lastname": "LOT",
        "subname": "QC LOT",
        "city": "TOWN 1",
    }
    base_case = {
        "birth_date": "1980-02-03",
        "first_name": "QC",
        "last_name": "LOT",
        "patient_address_city": "TOWN 1",
    }
    lab_details = {
        "firstname_sdx": "Q000",
        "lastname_sdx": "L300",
        "street": "1 LAB RD",
        "zipcode": "01231",
        "sex": "F",
    }
    case_details = {
        "patient_address_1": "1 Lab Road",
        "patient_address_zip": "01231",
        "patient_administrative_sex": "F",
    }
    for n in range(N_CONTROLS):
        identifiers = {
            "row_id": 10_000 + n,
            "medrec": f"C{n // 2 if n < 20 else n}",
            "phonenumber": f"291777{n % 140:04d}",
        }
        tables["clean_labs"].append(
            {
                **base_lab,
                **(lab_details if n % 3 else {}),
                **identifiers,
                "received_at": made_up.START,
            }
        )
    for n in range(40):
        identifiers = {"case_pk": -n - 1, "medrec": f"C{9 * n}"}
        tables["registry_cases"].append(
            {**base_case, **(case_details if n % 2 else {}), **identifiers}
        )
    return made_up.write_tables(tmp_path_factory.mktemp("controls"), tables)


def test_only_singleton_values_are_masked(spark, controls_dir, tune):
    tune()
    masked_df = mask_singleton_values(
        Blocks(inputs.load_comparable_labs(spark, controls_dir)), BY_CONTAINMENT
    ).left
    medrec_counts = Counter(
        row.medrec for row in masked_df.filter("subname = 'QC LOT'").collect()
    )
    assert medrec_counts == {None: N_CONTROLS - 20, **{f"C{n}": 2 for n in range(10)}}


def test_skewed_block_of_unrelated_records_is_not_masked(spark, odd_dir, tune):
    tune()
    blocks = Blocks(inputs.load_comparable_labs(spark, odd_dir))
    assert blocks.is_crowded and mask_singleton_values(blocks, BY_CONTAINMENT) is blocks


def test_collapsing_near_duplicates_preserves_job_output(spark, controls_dir, tune):
    def assert_expected_output(job):
        assert_same_rows(
            job(spark, controls_dir), sql_rows(EXPECTED[job], controls_dir)
        )

    tune()
    jobs = (
        people.person_group_conflicts,
        people.lab_person_groups,
        people.link_labs_to_registry,
        weighting.weight_histogram,
        linking.stream_person_groups,
    )
    run_concurrently(spark, *(partial(assert_expected_output, job) for job in jobs))


@pytest.fixture
def draw_from_profiles(tune):
    tune(worth_narrowing=0, crowded_above=1, affordable=1)
    comparison = Comparison(["dob", "state"])
    return lambda df, sample_size: rows_of(
        pair_sampling.sample_pairs_per_pattern(
            Blocks(df), comparison, sample_size, seed=1
        )
    )


def test_sampling_covers_all_duplicate_record_pairs_without_replacement(
    spark, draw_from_profiles
):
    state_expr = "CASE WHEN id < 6 THEN 'A' WHEN id < 11 THEN 'B' WHEN id < 12 THEN 'C' END AS state"
    sampled_pairs = draw_from_profiles(
        spark.range(14).selectExpr(
            "id AS row_id", "DATE'1980-02-03' AS dob", state_expr
        ),
        100,
    )
    assert sorted((pair["id1"], pair["id2"]) for pair in sampled_pairs) == list(
        combinations(range(14), 2)
    )


def test_pairs_are_sampled_uniformly_across_duplicate_group_sizes(
    spark, draw_from_profiles
):
    """One group of 300 duplicates yields about as many pairs as 45,000 groups of two."""
    dob_expr = "date_from_unix_date(int(IF(id < 300, 0, id DIV 2))) AS dob"
    sampled_pairs = draw_from_profiles(
        spark.range(90_300).selectExpr("id AS row_id", dob_expr, "'ZV' AS state"), 2000
    )
    assert len({(pair["id1"], pair["id2"]) for pair in sampled_pairs}) == 2000
    large_group_pairs = [pair for pair in sampled_pairs if pair["id1"] < 300]
    assert len(large_group_pairs) == pytest.approx(
        2000 * 44_850 / 89_850, abs=5 * math.sqrt(500)
    )
    assert (
        len({pair[name] for pair in large_group_pairs for name in ("id1", "id2")}) > 280
    )
