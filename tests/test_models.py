"""Tests for match model accuracy on held-out pairs and for invariants that hold for any training data."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from idweave.operators.blocking import Blocks
from idweave.operators.classifier import train
from idweave.operators.comparison import (
    BY_CONTAINMENT,
    BY_EDIT_SIMILARITY,
    prepare_for_comparison,
)
from idweave.operators.evaluation import predict_out_of_fold
from idweave.operators.model_rule import ModelRule
from idweave.plans import (
    handover_sql,
    inputs,
    inputs_sql,
    linkage,
    linkage_sql,
    pairing_sql,
    refinement,
    samples,
    training,
    validation,
)
from idweave.schema import LINK_FIELDS
from idweave.sources import datasets
from idweave.sources.models import load_model, save_model
from tests import brute_force, made_up
from tests.support import assert_same_rows, rows_of, sql_rows

ALL_PAIRS = f"""
    SELECT {inputs_sql.IDS}, {inputs_sql.EXACT_PATTERN} AS pattern, a.dob, {inputs_sql.WEIGHT} AS weight
    FROM {inputs_sql.LAB_PAIRS}, {inputs_sql.distinct_counts("clean_labs")}"""


@pytest.fixture(scope="module")
def candidates(sample_dir):
    return {
        (row["id1"], row["id2"]): row
        for row in sql_rows(f"FROM {inputs_sql.with_labels(ALL_PAIRS)}", sample_dir)
    }


@pytest.fixture(scope="module")
def labels(candidates):
    return {
        ids: pair["is_match"]
        for ids, pair in candidates.items()
        if pair["is_match"] is not None
    }


@pytest.fixture(scope="module")
def noise(candidates, labels):
    return minority_label_rate(
        [(candidates[ids]["pattern"], label) for ids, label in labels.items()]
    )


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("trained"))
    return training.train_match_model(spark, sample_dir, out_dir).collect(), out_dir


def minority_label_rate(patterns_and_labels):
    counts = Counter(patterns_and_labels)
    return (
        sum(
            min(counts[pattern, 0], counts[pattern, 1])
            for pattern in {key for key, _ in counts}
        )
        / counts.total()
    )


def error_rate(rows, column="prediction"):
    return np.mean([row[column] != row.is_match for row in rows])


def extract_labels(rows):
    return sorted(((row.id1, row.id2), row.is_match) for row in rows)


def test_train_match_model(spark, trained, labels, noise):
    rows, out_dir = trained
    assert extract_labels(rows) == sorted(labels.items())
    assert all(
        0 <= row.match_score <= 1 and row.prediction == (row.match_score > 0.5)
        for row in rows
    )
    assert error_rate(rows) <= noise + 0.02

    model = load_model(spark, f"{out_dir}/match_model")
    assert (
        model.features == tuple(f"cmp_{name}" for name in LINK_FIELDS)
        and model.forest.getNumTrees == 25
    )
    assert datasets.load(spark, f"{out_dir}/labelled_pairs").select(
        *model.features
    ).count() == len(labels)


def test_classify_pairs(spark, sample_dir, trained, candidates):
    rows = {
        (row.id1, row.id2): row
        for row in training.classify_pairs(spark, sample_dir).collect()
    }
    expected = {
        ids: (pair["pattern"], pair["is_match"]) for ids, pair in candidates.items()
    }
    assert {ids: (row.pattern, row.is_match) for ids, row in rows.items()} == expected
    assert all(
        rows[row.id1, row.id2].match_score == row.match_score for row in trained[0]
    )
    assert (
        np.mean(
            [
                row.prediction
                for ids, row in rows.items()
                if candidates[ids]["weight"] >= 20
            ]
        )
        >= 0.93
    )
    assert (
        np.mean(
            [
                row.prediction
                for ids, row in rows.items()
                if candidates[ids]["weight"] < 20
            ]
        )
        <= 0.15
    )


def test_score_with_saved_model(spark, sample_dir):
    scored_df = training.score_with_saved_model(spark, sample_dir)
    expected = sql_rows(
        f"SELECT lab_id, case_pk, pattern FROM ({pairing_sql.LAB_REGISTRY_PAIRS})",
        sample_dir,
    )
    assert_same_rows(scored_df.select("lab_id", "case_pk", "pattern"), expected)

    rows = scored_df.collect()
    weights = {
        row["pattern"]: row["weight"]
        for row in sql_rows(handover_sql.REGISTRY_LINK_PATTERNS, sample_dir)
    }
    assert len({(row.pattern, row.match_score) for row in rows}) == len(weights)
    assert (
        np.mean([row.prediction for row in rows if weights[row.pattern] >= 20]) >= 0.85
    )
    assert (
        np.mean([row.prediction for row in rows if weights[row.pattern] < 20]) <= 0.05
    )


def test_train_names_model(spark, sample_dir):
    rows = training.train_names_model(spark, sample_dir).collect()
    valid_pairs_sql = f"FROM ({handover_sql.PRIOR_PAIRS}) WHERE pair_set = 'names' AND is_match IN (0, 1) AND pattern NOT NULL"
    expected = [
        (p["pair_id"], p["pattern"][1:4] + p["pattern"][-3:], p["is_match"])
        for p in sql_rows(valid_pairs_sql, sample_dir)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert error_rate(rows) <= minority_label_rate([row[1:3] for row in rows]) + 0.03


def test_kfold_validation(spark, sample_dir, tmp_path, candidates, labels, noise):
    rows = validation.kfold_validation(spark, sample_dir, str(tmp_path)).collect()
    assert extract_labels(rows) == sorted(labels.items())
    assert error_rate(rows) <= noise + 0.05
    dates_and_folds = {
        (candidates[row.id1, row.id2]["dob"], row.fold_no) for row in rows
    }
    assert len(dict(dates_and_folds)) == len(dates_and_folds)

    errors = {
        fold_no: error_rate([row for row in rows if row.fold_no == fold_no])
        for fold_no in range(1, 6)
    }
    report = dict(datasets.load(spark, f"{tmp_path}/fold_errors").collect())
    assert report == pytest.approx({**errors, None: np.mean(list(errors.values()))})


def test_validate_and_refresh_agree(spark, sample_dir, tmp_path, labels, noise):
    splits = {
        row.split_name: row
        for row in validation.validate_model(spark, sample_dir).collect()
    }
    counts = {
        name: np.array([row.tp, row.fp, row.fn, row.tn]) for name, row in splits.items()
    }
    assert {row[-2:] for row in splits.values()} == {
        (len(labels), sum(labels.values()))
    }
    assert sum(counts.values()).sum() == len(labels)
    held_out = counts["test"] + counts["validation"]
    assert held_out[1:3].sum() / held_out.sum() <= noise + 0.06

    report = {
        row[:2]: row
        for row in validation.refresh_match_model(
            spark, sample_dir, str(tmp_path)
        ).collect()
    }
    for stage, split in {
        "cross_validation": "train",
        "test": "test",
        "validation": "validation",
    }.items():
        for row in (report["new", stage], report["old", stage]):
            assert (row.n_pairs, row.tp + row.fn) == (
                counts[split].sum(),
                splits[split].tp + splits[split].fn,
            )
            assert (
                row.f1 == pytest.approx(2 * row.tp / (2 * row.tp + row.fp + row.fn))
                and row.f1 > 0.85
            )
    assert list(report["new", "test"][3:7]) == list(counts["test"])
    assert all(
        datasets.is_saved(spark, f"{tmp_path}/{name}")
        for name in ("match_model", "link_model", "model_report")
    )


def test_compare_old_new_models(spark, sample_dir, tmp_path, noise):
    comparison_df = validation.compare_old_new_models(spark, sample_dir, str(tmp_path))
    columns = ["id1", "id2", "split_name"]
    assert_same_rows(
        comparison_df.select(columns),
        samples.stratified_split(spark, sample_dir).select(columns),
    )
    held_out = comparison_df.filter("split_name = 'validation'").collect()
    assert error_rate(held_out, "new_prediction") <= noise + 0.06

    agreement = {
        row[:2]: row.n_pairs
        for row in datasets.load(spark, f"{tmp_path}/model_agreement").collect()
    }
    assert agreement == Counter(
        (row.old_prediction, row.new_prediction) for row in held_out
    )
    for row in datasets.load(spark, f"{tmp_path}/model_quality").collect():
        assert (row.fp + row.fn) / len(held_out) == pytest.approx(
            error_rate(held_out, f"{row.model}_prediction")
        )


def test_field_importance_identifies_predictive_field(spark, tmp_path):
    tables = made_up.generate_edge_case_tables()
    # Derive synthetic labels from a single field: sex for the new model and county for the old one.
    for pairs_table, records_table, field in (
        ("pair_reviews", "clean_labs", "sex"),
        ("prior_pairs", "prior_records", "county"),
    ):
        values = {
            record["row_id"]: brute_force.value(record, field)
            for record in tables[records_table]
        }
        for pair in tables[pairs_table]:
            a = values.get(pair["id1"])
            b = values.get(pair["id2"])
            pair["is_match"] = int(a is not None and a == b)
    rows = validation.compare_field_importance(
        spark, made_up.write_tables(tmp_path, tables)
    ).collect()
    assert [row for row in rows if any(row[1:])] == [
        ("sex", 0, 1, 1),
        ("county", 1, 0, -1),
    ]


def test_review_retrain_cycle(spark, sample_dir, tmp_path, labels):
    cycles = sorted(
        refinement.review_retrain_cycle(
            spark, sample_dir, str(tmp_path), 1.0, max_cycles=2
        ).collect()
    )
    assert [(cycle.cycle_no, cycle.good_enough) for cycle in cycles] == [
        (1, False),
        (2, False),
    ]
    assert cycles[0].n_labelled < cycles[1].n_labelled < len(labels) / 2
    assert cycles[1].f1 > 0.9

    review_pairs_df = spark.read.csv(
        f"{tmp_path}/review_sheet/*", header=True, multiLine=True, escape='"'
    ).select("id1", "id2")
    assert review_pairs_df.distinct().count() == sum(cycle.n_sent for cycle in cycles)
    assert datasets.current_version(spark, f"{tmp_path}/match_model").endswith("2")


def test_review_retrain_cycle_stops_at_target_f1(spark, odd_dir):
    cycles = refinement.review_retrain_cycle(spark, odd_dir, target_f1=0.5).collect()
    assert [cycle.good_enough for cycle in cycles] == [True]


def test_linking_by_model_mostly_agrees_with_linking_by_weight(spark, sample_dir):
    by_model = {
        row.row_id: row
        for row in linkage.link_then_dedup_by_model(spark, sample_dir).collect()
    }
    by_weight = sql_rows(linkage_sql.PERSON_ASSIGNMENTS, sample_dir)
    n_records = {row["row_id"]: row["n_records"] for row in by_weight}
    assert {row_id: row.n_records for row_id, row in by_model.items()} == n_records
    linked_ids = [row["row_id"] for row in by_weight if row["status"] == "linked"]
    assert (
        np.mean([by_model[row_id].status == "linked" for row_id in linked_ids]) >= 0.95
    )
    assert (
        np.mean(
            [by_model[row["row_id"]].neg_pid == row["neg_pid"] for row in by_weight]
        )
        >= 0.85
    )


def test_linking_by_model_matches_brute_force_scoring(spark, odd_dir, tmp_path, tune):
    tune()
    assignments = linkage.link_then_dedup_by_model(
        spark, odd_dir, str(tmp_path)
    ).collect()

    new_df = inputs.load_new_records(spark, odd_dir)
    existing_df = inputs.load_existing_records(spark, odd_dir).filter("neg_pid != ''")
    pairs_df = BY_EDIT_SIMILARITY.compare(
        Blocks(
            prepare_for_comparison(new_df),
            prepare_for_comparison(new_df.union(existing_df)),
        ).pairs()
    )
    scores = defaultdict(lambda: None)
    for pair in rows_of(
        load_model(spark, f"{tmp_path}/match_model")
        .score(pairs_df)
        .filter("prediction = 1")
    ):
        scores[
            tuple(pair[f"{name}_{side}"] for side in (1, 2) for name in LINK_FIELDS)
        ] = pair["match_score"]

    def get_score(*pair):
        return scores[
            tuple(
                brute_force.value(record, name)
                for record in pair
                for name in LINK_FIELDS
            )
        ]

    expected = brute_force.assign_people(
        rows_of(new_df), rows_of(existing_df), get_score
    )
    assert {row.row_id: (row.neg_pid, row.status) for row in assignments} == expected


@pytest.mark.parametrize(
    "comparison",
    [BY_EDIT_SIMILARITY, BY_CONTAINMENT],
    ids=["edit similarity", "containment"],
)
def test_lookup_table_scores_match_direct_model_scores(
    spark, odd_dir, tune, comparison
):
    examples_df = comparison.compare(inputs.load_labelled_lab_pairs(spark, odd_dir))
    rule = ModelRule(train(examples_df, comparison.score_columns), comparison)
    labs_df = inputs.load_comparable_labs(spark, odd_dir)
    columns = ["row_id_1", "row_id_2", "match_score"]
    direct_scores = sorted(rule.classify(Blocks(labs_df)).select(columns).collect())
    tune()
    assert (
        sorted(rule.classify(Blocks(labs_df)).select(columns).collect())
        == direct_scores
    )
    matches_df = rule.matches(Blocks(labs_df)).select("row_id_1", "row_id_2", "score")
    assert sorted(matches_df.collect()) == [
        row for row in direct_scores if row.match_score > 0.5
    ]


def noisy_examples(spark):
    label_expr = "int((id % 7 > 3) != (id % 11 = 0)) AS is_match"
    return spark.range(400).selectExpr(
        "id",
        "id DIV 2 AS block",
        "id % 7 / 7 AS x",
        "nullif(id % 3, 2) / 1 AS y",
        label_expr,
    )


def test_model_is_unchanged_by_row_order_and_save_load_round_trip(spark, tmp_path):
    examples_df = noisy_examples(spark)
    save_model(
        spark,
        train(examples_df.orderBy(desc("id")).repartition(3), ["x", "y"]),
        str(tmp_path),
    )
    assert_same_rows(
        load_model(spark, str(tmp_path)).score(examples_df),
        train(examples_df, ["x", "y"]).score(examples_df),
        0,
    )


@pytest.mark.parametrize("label", [0, 1, None])
def test_single_class_model_predicts_that_class_and_empty_model_predicts_null(
    spark, tmp_path, label
):
    examples_df = noisy_examples(spark)
    save_model(
        spark,
        train(examples_df.filter(col("is_match") == label), ["x", "y"]),
        str(tmp_path),
    )
    scored_df = load_model(spark, str(tmp_path)).score(examples_df)
    assert scored_df.select("match_score", "prediction").distinct().collect() == [
        (label, label)
    ]


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    baseline_df = predict_out_of_fold(
        noisy_examples(spark), ["x", "y"], "block", seed=1, n_folds=2
    )
    flipped_df = baseline_df.selectExpr(
        "id", "block", "x", "y", "IF(fold_no = 1, 1 - is_match, is_match) AS is_match"
    )
    rescored_df = predict_out_of_fold(
        flipped_df, ["x", "y"], "block", seed=1, n_folds=2
    )
    assert_same_rows(
        *(
            df.filter("fold_no = 1").select("id", "match_score")
            for df in (baseline_df, rescored_df)
        ),
        0,
    )


@pytest.mark.parametrize("seed", [412, 1, 2, 3])
def test_model_predicts_narrow_majority_class_for_identical_features(spark, seed):
    examples_df = spark.range(40_000).selectExpr(
        "1D AS x", "int(id < 20200) AS is_match"
    )
    scored_row = train(examples_df, ["x"], seed).score(examples_df).first()
    assert scored_row.prediction == 1 and scored_row.match_score == pytest.approx(
        0.505, abs=0.002
    )


def test_leave_one_out_error_matches_brute_force(
    spark, sample_dir, tmp_path, candidates, labels
):
    labels_by_pattern = defaultdict(list)
    for ids, label in labels.items():
        labels_by_pattern[candidates[ids]["pattern"]].append(label)
    misclassified = [
        (2 * (sum(group) - label) > len(group) - 1) != label
        for group in labels_by_pattern.values()
        for label in group
    ]
    validation.leave_one_out_patterns(spark, sample_dir, str(tmp_path))
    (report,) = datasets.load(spark, f"{tmp_path}/leave_one_out_error").collect()
    assert tuple(report) == pytest.approx(
        (len(misclassified), sum(misclassified), np.mean(misclassified))
    )
