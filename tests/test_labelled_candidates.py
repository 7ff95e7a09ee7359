"""Tests that labels are attached to candidate pairs without shuffling the pairs, regardless of label count."""

from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from idweave import runtime
from idweave.operators import labels
from idweave.operators.blocking import Blocks
from idweave.plans import review, training
from idweave.runtime import create_small_table
from tests import made_up
from tests.support import collect_task_metrics

N_RECORDS = 400
N_PAIRS = N_RECORDS * (N_RECORDS - 1) // 2


@pytest.fixture
def one_block_dir(tmp_path, monkeypatch, configure):
    """Write synthetic records with a single birth date and three labelled pairs, and disable broadcast joins."""
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    lab, pair_review = (
        made_up.generate_edge_case_tables()[name][0]
        for name in ("clean_labs", "pair_reviews")
    )
    labs = [lab | {"row_id": n, "dob": date(1980, 1, 1)} for n in range(N_RECORDS)]
    pair_reviews = [
        pair_review | {"review_id": n, "id1": n + 1, "id2": n, "is_match": 1}
        for n in range(3)
    ]
    return made_up.write_tables(
        tmp_path, {"clean_labs": labs, "pair_reviews": pair_reviews}
    )


def assert_labelled_with_bounded_shuffle(spark, job, data_dir):
    rows = []
    metrics = collect_task_metrics(
        spark, lambda: rows.extend(job(spark, data_dir).collect())
    )
    assert len(rows) == N_PAIRS and sorted(row[:2] for row in rows if row.is_match) == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]
    assert metrics["shuffled"] < 10 * N_RECORDS


def test_classified_pairs_are_not_shuffled(spark, one_block_dir):
    assert_labelled_with_bounded_shuffle(spark, training.classify_pairs, one_block_dir)


def test_pairs_with_merged_labels_are_not_shuffled(spark, one_block_dir):
    assert_labelled_with_bounded_shuffle(
        spark, review.merge_review_labels, one_block_dir
    )


@pytest.mark.parametrize("labels_per_record", [2, 100])
def test_candidates_are_labelled_regardless_of_labels_per_record(
    spark, tune, labels_per_record
):
    tune(labels_per_record=labels_per_record)
    rows = [(n, date(1980, 1, 1 + n // 8)) for n in (*range(12), 3)]
    label_by_pair = {(0, n): n % 2 for n in range(1, 15)} | {
        (1, 3): 1,
        (1, 2): 0,
        (3, 4): None,
        (9, 10): 1,
        (20, 21): 1,
    }
    records_df = create_small_table(
        spark, [*rows, (12, None), (None, date(1980, 1, 1))], "row_id long, dob date"
    )
    labels_df = create_small_table(
        spark,
        [(*ids, label) for ids, label in label_by_pair.items()],
        "id1 long, id2 long, is_match int",
    )
    actual = (
        labels.build_labelled_candidates(labels_df, records_df, Blocks.pairs)
        .select(labels_df.columns)
        .collect()
    )
    pairs = [
        (a, b)
        for (a, dob_a), (b, dob_b) in combinations(sorted(rows), 2)
        if a < b and dob_a == dob_b
    ]
    assert Counter(map(tuple, actual)) == Counter(
        (*ids, label_by_pair.get(ids)) for ids in pairs
    )
