"""Tests that cheap prefilters prune non-matches before string comparison without dropping any match."""

from unittest.mock import Mock

import pytest

from idweave.operators import copies
from idweave.operators.blocking import Blocks
from idweave.operators.comparison import BY_CONTAINMENT, Comparison
from idweave.operators.matching import WeightRule
from idweave.operators.resolution import Resolver, known_people
from idweave.operators.weights import AgreementRates, round_weight
from idweave.plans import inputs
from idweave.schema import LINK_FIELDS
from tests.support import assert_same_rows, rows_of

LENIENT_RULE = WeightRule(
    AgreementRates.assumed(dict.fromkeys(LINK_FIELDS, 10**6)), threshold=10
)


def generate_unrelated_people(spark):
    """Return a block of 400 synthetic records that share only a birth date (79,800 pairs)."""
    field_exprs = (
        f"upper(conv(xxhash64(id, '{name}'), 10, 36)) AS {name}"
        for name in LINK_FIELDS[1:]
    )
    return Blocks(
        spark.range(400).selectExpr(
            "id AS row_id", "DATE '1980-01-01' AS dob", *field_exprs
        )
    )


def test_prefilter_stays_selective_with_high_weights_and_low_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(
        Comparison, "compare", compare_spy := Mock(wraps=BY_CONTAINMENT.compare)
    )
    assert LENIENT_RULE.matches(generate_unrelated_people(spark)).isEmpty()
    assert compare_spy.call_args.args[0].count() < 400


def test_prefilter_keeps_all_pairs_that_meet_threshold(spark, odd_dir):
    blocks = Blocks(inputs.load_comparable_labs(spark, odd_dir))
    id_columns = ["row_id_1", "row_id_2"]
    scored_df = BY_CONTAINMENT.compare(blocks.pairs()).select(
        *id_columns, round_weight(LENIENT_RULE.rates.weight()).alias("score")
    )
    expected = [
        pair for pair in rows_of(scored_df) if pair["score"] >= LENIENT_RULE.threshold
    ]
    assert expected
    assert_same_rows(
        LENIENT_RULE.matches(blocks).select(*id_columns, "score"), expected
    )


def test_deduplicates_only_records_in_large_blocks(spark, odd_dir, tune, monkeypatch):
    new = copies.RecordSet.of(inputs.load_new_records(spark, odd_dir)).checkpointed()
    existing = known_people(inputs.load_existing_records(spark, odd_dir)).checkpointed()
    resolver = Resolver(WeightRule.from_records(new.records, existing.records))
    expected = rows_of(
        resolver.best_matches(new, existing).selectExpr("* EXCEPT (match)", "match.*")
    )
    tune(crowded_above=12, worth_narrowing=0)
    monkeypatch.setattr(
        copies, "collapse_copies", dedup_spy := Mock(wraps=copies.collapse_copies)
    )
    assert_same_rows(
        resolver.best_matches(new, existing).selectExpr("* EXCEPT (match)", "match.*"),
        expected,
    )
    n_large_block_rows = sum(
        side.count()
        for side in Blocks(new.records, existing.records).split_crowded()[1].sides
    )
    assert (
        0
        < sum(call.args[0].count() for call in dedup_spy.call_args_list)
        == n_large_block_rows
    )


@pytest.mark.parametrize("threshold", [-20, 10, 20, 90])
def test_acceptable_patterns_require_a_discriminating_field(threshold):
    rates = AgreementRates.assumed({name: 3**i for i, name in enumerate(LINK_FIELDS)})
    rule = WeightRule(rates, threshold)
    no_agreement_index = tuple(
        0 if name in rule.telling_fields() else slice(None)
        for name in rule.comparison.exact_fields
    )
    assert (
        rule.acceptable_patterns().any()
        and not rule.acceptable_patterns()[no_agreement_index].any()
    )
    assert WeightRule(rates, threshold=-500).telling_fields() == []


def test_prefilter_prunes_most_non_matches_before_summing_weights(spark, monkeypatch):
    monkeypatch.setattr(WeightRule, "_may_reach", lambda *_: "true")
    assert (
        generate_unrelated_people(spark)
        .pairs(screen=LENIENT_RULE.fine_screen())
        .count()
        < 79_800 / 10
    )
