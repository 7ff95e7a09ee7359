"""Test that edit distances are reused across records with the same full name, and each pair is emitted once."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from idweave.plans.pairing import lab_pairs_edit_similarity
from idweave.schema import LINK_FIELDS
from tests.expected_sql import EXPECTED
from tests.support import assert_same_rows, physical_plan, rows_of, sql_rows


@pytest.mark.parametrize("worth_tiling", [300, 10**6])
def test_grouping_by_name_scores_all_pairs_without_extra_shuffle(
    spark, odd_dir, tune, worth_tiling
):
    tune(worth_bundling=0, worth_tiling=worth_tiling, smallest_tile=16)
    pairs_df = lab_pairs_edit_similarity(spark, odd_dir)
    assert physical_plan(pairs_df).count("Exchange hashpartitioning") == 2
    assert_same_rows(pairs_df, sql_rows(EXPECTED[lab_pairs_edit_similarity], odd_dir))


def test_edit_distances_are_reused_for_duplicate_names(spark, tmp_path, monkeypatch):
    """Count Levenshtein calls on 300 synthetic records with one birth date and three distinct names."""
    field_exprs = (f"'NAME' || id % 3 AS {name}" for name in LINK_FIELDS[1:])
    labs_df = spark.range(300).selectExpr(
        "id AS row_id", "DATE '1980-01-01' AS dob", *field_exprs
    )
    labs_df.write.parquet(f"{tmp_path}/clean_labs.parquet")
    n_distances = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        F, "levenshtein", udf(lambda a, b: n_distances.add(1) or int(a != b), "int")
    )
    pairs = rows_of(
        lab_pairs_edit_similarity(spark, str(tmp_path)).select(
            "id1", "id2", "cmp_subname"
        )
    )
    expected = [
        {"id1": a, "id2": b, "cmp_subname": 0.8 if (b - a) % 3 else 1.0}
        for b in range(300)
        for a in range(b)
    ]
    assert_same_rows(pairs, expected)
    assert 0 < n_distances.value < len(pairs) / 100
