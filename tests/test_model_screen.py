"""Tests that a model's digest prefilter prunes most non-matches before comparison and keeps all predicted matches."""

from unittest.mock import patch

import pytest

from idweave.operators.blocking import Blocks
from idweave.operators.classifier import train
from idweave.operators.comparison import BY_EDIT_SIMILARITY
from idweave.operators.model_rule import ModelRule
from idweave.plans import inputs
from tests.support import assert_same_rows, rows_of
from tests.test_screens import generate_unrelated_people


def train_model_rule(spark, match_condition):
    """Train a model rule on synthetic comparison scores labelled by the SQL predicate ``match_condition``."""
    score_exprs = (
        f"double(pmod(xxhash64(id, '{name}'), 2)) AS cmp_{name}"
        for name in BY_EDIT_SIMILARITY.exact_fields
    )
    examples_df = spark.range(2000).selectExpr(
        *score_exprs, "id % 21 / 20 AS cmp_subname"
    )
    examples_df = examples_df.selectExpr("*", f"int({match_condition}) AS is_match")
    return ModelRule(
        train(examples_df, BY_EDIT_SIMILARITY.score_columns, n_trees=3),
        BY_EDIT_SIMILARITY,
    )


def test_prefilter_skips_string_comparison_for_most_non_matches(spark, tune):
    tune(worth_tabulating=0)
    rule = train_model_rule(spark, "cmp_subname > 0.8 OR cmp_ssn9 = 1")
    with patch.object(
        ModelRule, "_within_reach", autospec=True, side_effect=ModelRule._within_reach
    ) as compare_spy:
        assert rule.matches(generate_unrelated_people(spark)).isEmpty()
    assert compare_spy.call_args.args[1].count() < 79_800 / 10


@pytest.mark.parametrize(
    "is_match",
    [
        "cmp_subname > 0.6 OR cmp_phonenumber = 1",
        "cmp_subname > 0.3",
        "cmp_subname < 0.2 AND cmp_sex = 0",
    ],
)
def test_prefilter_keeps_all_predicted_matches(spark, odd_dir, tune, is_match):
    rule = train_model_rule(spark, is_match)
    blocks = Blocks(inputs.load_comparable_labs(spark, odd_dir))
    id_columns = ["row_id_1", "row_id_2"]
    expected = rows_of(
        rule.classify(blocks)
        .filter("prediction = 1")
        .selectExpr(*id_columns, "match_score AS score")
    )
    tune(worth_tabulating=0, worth_screening=0)
    assert expected
    assert_same_rows(rule.matches(blocks).select(*id_columns, "score"), expected)
