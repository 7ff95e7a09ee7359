"""Tests for samples, splits and review sets: size, uniformity and independence from row order."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from idweave.operators import pair_sampling
from idweave.operators.blocking import Blocks
from idweave.operators.comparison import Comparison
from idweave.operators.ordering import with_row_number
from idweave.plans import inputs_sql, preparation, review, review_sql, samples
from idweave.schema import LINK_FIELDS
from idweave.sources import datasets
from tests import brute_force
from tests.support import assert_same_rows, rows_of, sql_rows


def is_within_sampling_error(count, n, probability):
    return abs(count - n * probability) <= 5 * math.sqrt(
        n * probability * (1 - probability)
    )


@pytest.mark.parametrize(
    "job", [*samples.JOBS, review.combined_review_set, review.lab_review_set]
)
def test_sampling_is_independent_of_row_order_and_file_layout(
    spark, odd_dir, reordered_odd_dir, job
):
    original_df = job(spark, odd_dir)
    reordered_df = job(spark, reordered_odd_dir)
    assert original_df.count() == reordered_df.count() > 0
    assert original_df.exceptAll(reordered_df).isEmpty()


def test_row_numbers_are_contiguous_and_skewed_key_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered_df, n_rows = with_row_number(
        spark.range(9000).selectExpr("IF(id % 2 = 0, 0, -id) AS value"),
        ["value"],
        "place",
    )
    rows = sorted(numbered_df.selectExpr("*", "spark_partition_id() AS task").collect())
    assert [row.place for row in rows] == list(range(1, n_rows + 1)) and n_rows == 9000
    assert [row.value for row in rows] == sorted(row.value for row in rows)
    assert len({row.task for row in rows if row.value == 0}) >= 3


def test_sorted_rows_are_written_in_order(spark, odd_dir, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    n_rows = preparation.sort_new_labs(spark, odd_dir, str(tmp_path)).count()
    saved_df = datasets.load(spark, f"{tmp_path}/sorted_new").orderBy(
        "_metadata.file_name", "_metadata.row_index"
    )
    assert [
        row.sort_no for row in saved_df.select("sort_no", "patient_lastname").collect()
    ] == list(range(1, n_rows + 1))


def test_sample_with_replacement(spark, sample_dir):
    cases = {
        case["case_pk"]: case for case in sql_rows("FROM registry_cases", sample_dir)
    }
    draws = rows_of(samples.sample_with_replacement(spark, sample_dir))
    assert sorted(draw.pop("draw_no") for draw in draws) == list(range(1, 100_001))
    assert all(draw == cases[draw["case_pk"]] for draw in draws)

    draws_per_case = Counter(draw["case_pk"] for draw in draws)
    counts = np.array([draws_per_case[key] for key in sorted(cases)])
    assert (
        np.abs(
            counts.cumsum() / len(draws) - np.arange(1, len(cases) + 1) / len(cases)
        ).max()
        < 0.01
    )
    assert counts.var() == pytest.approx(counts.mean(), rel=0.2)


@pytest.mark.parametrize("n_draws", [1000, 500_000])
def test_sample_without_replacement(spark, sample_dir, n_draws):
    records = {
        (row["feed"], row["row_id"]): row
        for row in sql_rows(inputs_sql.COMBINED_RECORDS, sample_dir)
    }
    draws = rows_of(
        samples.sample_without_replacement(spark, sample_dir, n_draws).orderBy(
            "draw_no"
        )
    )
    assert [draw.pop("draw_no") for draw in draws] == list(
        range(1, min(n_draws, len(records)) + 1)
    )
    assert len({(draw["feed"], draw["row_id"]) for draw in draws}) == len(draws)
    assert all(
        draw.items() <= records[draw["feed"], draw["row_id"]].items() for draw in draws
    )

    first_half = draws[: len(draws) // 2]
    lab_fraction = np.mean([feed == "lab" for feed, _ in records])
    assert is_within_sampling_error(
        sum(draw["feed"] == "lab" for draw in first_half), len(first_half), lab_fraction
    )


def test_three_way_split(spark, odd_dir, tmp_path):
    records = sql_rows(inputs_sql.COMBINED_RECORDS, odd_dir)
    assignments = samples.three_way_split(spark, odd_dir, str(tmp_path)).collect()
    # 0.7 * 375 = 262.5, which rounds half to even.
    assert {(row.n_rows, row.planned_train) for row in assignments} == {(375, 262)}

    all_saved_rows = []
    for split_no, (name, fraction) in enumerate(
        {"train": 0.7, "test": 0.15, "validation": 0.15}.items(), start=1
    ):
        saved_rows = rows_of(datasets.load_table(spark, f"{tmp_path}/split", name))
        expected_keys = {
            (row.feed, row.row_id) for row in assignments if row.split_no == split_no
        }
        assert {(row["feed"], row["row_id"]) for row in saved_rows} == expected_keys
        assert is_within_sampling_error(len(saved_rows), len(records), fraction)
        all_saved_rows += saved_rows
    assert_same_rows(all_saved_rows, records)


def test_stratified_split(spark, odd_dir):
    labelled = sql_rows(
        f"SELECT id1, id2, is_match FROM ({review_sql.MERGED_LABELS}) WHERE is_match NOT NULL",
        odd_dir,
    )
    split_df = samples.stratified_split(spark, odd_dir)
    assert_same_rows(split_df.select("id1", "id2", "is_match"), labelled)
    for label, size in Counter(pair["is_match"] for pair in labelled).items():
        n_train = -(-4 * size // 5)
        actual = Counter(
            row[3:] for row in split_df.filter(split_df.is_match == label).collect()
        )
        assert actual == {
            (size, n_train, "train"): n_train,
            (size, n_train, "validation"): size - n_train,
        }


def assert_four_of_each_pattern(sampled_rows, pairs_by_pattern, id_columns):
    rows_by_pattern = defaultdict(list)
    for row in sampled_rows:
        rows_by_pattern[row["pattern"]].append(row)
    assert rows_by_pattern.keys() == pairs_by_pattern.keys()
    for pattern, pairs in pairs_by_pattern.items():
        ids = {
            tuple(row[name] for name in id_columns) for row in rows_by_pattern[pattern]
        }
        assert ids <= pairs and len(ids) == min(4, len(pairs))
        assert sorted(
            (row["pick"], row["pattern_pairs"]) for row in rows_by_pattern[pattern]
        ) == [(i + 1, len(pairs)) for i in range(len(ids))]


@pytest.mark.parametrize("job", [review.combined_review_set, review.lab_review_set])
def test_large_block_optimizations_preserve_review_sets(spark, odd_dir, tune, job):
    expected = rows_of(job(spark, odd_dir))
    tune()
    assert_same_rows(job(spark, odd_dir), expected)


def test_combined_review_set(spark, odd_dir, tmp_path):
    pairs_by_pattern = defaultdict(set)
    for a, b in brute_force.candidate_pairs(
        sql_rows(f"FROM ({inputs_sql.COMBINED_RECORDS}) ORDER BY feed, row_id", odd_dir)
    ):
        pairs_by_pattern[brute_force.pattern(a, b)].add(
            (a["feed"], a["row_id"], b["feed"], b["row_id"])
        )
    sampled_rows = rows_of(review.combined_review_set(spark, odd_dir, str(tmp_path)))
    assert_four_of_each_pattern(
        sampled_rows, pairs_by_pattern, ["feed1", "id1", "feed2", "id2"]
    )

    saved_df = datasets.load(spark, f"{tmp_path}/review_set")
    assert {
        column
        for name in LINK_FIELDS
        for column in (f"cmp_{name}", f"{name}_1", f"{name}_2")
    } < set(saved_df.columns)
    assert saved_df.filter("is_match IS NULL").count() == len(sampled_rows)


def test_lab_review_set(spark, odd_dir):
    labs = sql_rows("FROM clean_labs ORDER BY row_id", odd_dir)
    names = {
        record["row_id"]: brute_force.value(record, "subname") or "null"
        for record in labs
    }
    pairs_by_pattern = defaultdict(set)
    distinct_counts = brute_force.distinct_counts(labs)
    for a, b in brute_force.candidate_pairs(labs):
        same_name = names[a["row_id"]] == names[b["row_id"]]
        pairs_by_pattern[brute_force.pattern(a, b)[:-1] + str(int(same_name))].add(
            (a["row_id"], b["row_id"])
        )

    sampled_rows = rows_of(review.lab_review_set(spark, odd_dir))
    assert_four_of_each_pattern(sampled_rows, pairs_by_pattern, ["id1", "id2"])
    for row in sampled_rows:
        a, b = names[row["id1"]], names[row["id2"]]
        assert row["subname_similarity"] == pytest.approx(
            1 - brute_force.edit_distance(a, b) / max(len(a), len(b))
        )
        assert row["weight"] == pytest.approx(
            brute_force.fs_weight(row["pattern"], distinct_counts)
        )


@pytest.mark.parametrize("small", [2, 6], ids=["by tickets", "by blind draws"])
def test_pair_sampling_is_uniform_across_block_sizes(spark, small):
    """One block of 300 records has about as many pairs as all the small blocks combined."""
    dob_expr = f"date_from_unix_date(int(IF(id < 300, 0, id DIV {small}))) AS dob"
    records_df = spark.range(300 + 90_000 // (small - 1)).selectExpr(
        "id AS row_id", dob_expr, "'ZV' AS state"
    )
    pairs = pair_sampling.sample_pairs_per_pattern(
        Blocks(records_df), Comparison(["dob", "state"]), 2000, seed=1
    ).collect()
    assert len({(pair.id1, pair.id2) for pair in pairs}) == 2000
    assert is_within_sampling_error(
        sum(pair.id1 < 300 for pair in pairs), 2000, 44_850 / 89_850
    )

    offset_counts = Counter(
        (pair.id1 % small, pair.id2 % small) for pair in pairs if pair.id1 >= 300
    )
    assert len(offset_counts) == math.comb(small, 2)
    assert all(
        is_within_sampling_error(count, offset_counts.total(), 1 / len(offset_counts))
        for count in offset_counts.values()
    )
