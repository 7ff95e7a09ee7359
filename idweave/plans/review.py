"""Clerical review jobs: sample pairs for manual labelling, then merge and audit the reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from idweave.functions.text import NULL_TEXT
from idweave.operators import labels
from idweave.operators.blocking import BIRTH_DATE_KEY, Blocks
from idweave.operators.census import pattern_counts
from idweave.operators.comparison import (
    BY_CONTAINMENT,
    BY_EDIT_SIMILARITY,
    EXACT,
    Comparison,
)
from idweave.operators.pair_sampling import sample_pairs_per_pattern
from idweave.operators.profiling import distinct_value_counts
from idweave.operators.weights import AgreementRates
from idweave.plans import inputs
from idweave.runtime import checkpoint, run_concurrently, new_scratch_path
from idweave.schema import PAIR_IDS, PAIR_KEY_COLUMNS, SIDE_BY_SIDE_FIELDS
from idweave.sources import datasets
from idweave.sources.review_sheets import save_sheet
from idweave.sources.tables import read_table

EXAMPLES_PER_PATTERN = 4
REVIEW_SEED = 412


def _sample_for_review(
    records: DataFrame, comparison: Comparison, seed: int
) -> DataFrame:
    """Sample candidate pairs from each agreement pattern and join both records to each pair."""
    return labels.with_records(
        sample_pairs_per_pattern(
            Blocks(records), comparison, EXAMPLES_PER_PATTERN, seed
        ),
        records,
    )


def _save_for_review(
    scored_pairs: DataFrame, summary_columns: Sequence[str], out_dir: str
) -> DataFrame:
    """Save sampled pairs with their scores, both records and an empty match status, and export review sheets."""
    review_set = labels.with_empty_status(
        scored_pairs.select(
            *summary_columns, *EXACT.score_columns, *SIDE_BY_SIDE_FIELDS
        )
    )
    saved = datasets.save(review_set, f"{out_dir}/review_set")
    key_columns = [name for name in PAIR_KEY_COLUMNS if name in summary_columns]
    save_sheet(
        saved.select("*", labels.differing_fields()),
        f"{out_dir}/review_sheet",
        key_columns,
    )
    return saved.select(*summary_columns)


def combined_review_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = REVIEW_SEED,
) -> DataFrame:
    """Sample up to four pairs per agreement pattern from the combined lab and registry records.

    Saves them as ``review_set`` and as the CSV dataset ``review_sheet`` for reviewers to complete.
    """
    out_dir = out_dir or new_scratch_path(spark, "review")
    sampled_pairs = _sample_for_review(
        inputs.load_comparable_feeds(spark, data_dir), BY_CONTAINMENT, seed
    )
    scored_pairs = labels.flatten_pair_ids(BY_CONTAINMENT.compare(sampled_pairs))
    return _save_for_review(
        scored_pairs, ["pattern", "pick", "pattern_pairs", *PAIR_KEY_COLUMNS], out_dir
    )


def lab_review_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = REVIEW_SEED,
) -> DataFrame:
    """Sample up to four pairs per agreement pattern from the cleaned labs, with their match weights.

    Saves them as ``review_set`` and as the CSV dataset ``review_sheet`` for reviewers to complete.
    Missing full names are filled with a placeholder here, so that every pair has a name similarity.
    """
    out_dir = out_dir or new_scratch_path(spark, "review")
    labs = inputs.load_comparable_labs(spark, data_dir).fillna({"subname": NULL_TEXT})
    if not labs.filter("subname IS NULL OR subname = ''").isEmpty():
        raise ValueError("Some full names are still missing after the fill")

    sampled_pairs, n_distinct = run_concurrently(
        spark,
        lambda: _sample_for_review(labs, EXACT, seed),
        lambda: distinct_value_counts(labs),
    )
    scored_pairs = BY_EDIT_SIMILARITY.compare(sampled_pairs).withColumns(
        {
            "weight": AgreementRates.assumed(n_distinct).weight(),
            "subname_similarity": col("cmp_subname"),
        }
    )
    summary_columns = [
        "pattern",
        "pick",
        "pattern_pairs",
        "weight",
        *PAIR_IDS,
        "subname_similarity",
    ]
    return _save_for_review(scored_pairs, summary_columns, out_dir)


def review_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save both records of every pair under review side by side as the CSV dataset ``review_sheet``."""
    out_dir = out_dir or new_scratch_path(spark, "review")
    reviews = read_table(spark, data_dir, "pair_reviews", PAIR_IDS)
    distinct_pairs = (
        labels.normalize_pair_order(reviews).filter("id1 != id2").distinct()
    )
    sheet = checkpoint(
        labels.side_by_side(distinct_pairs, read_table(spark, data_dir, "clean_labs"))
    )
    save_sheet(sheet, f"{out_dir}/review_sheet")
    return sheet


def merge_review_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save every candidate pair of the cleaned labs with its latest decided label as ``labelled_candidates``."""
    out_dir = out_dir or new_scratch_path(spark, "review")
    labs = read_table(spark, data_dir, "clean_labs", ("row_id", *BIRTH_DATE_KEY))
    pair_labels = checkpoint(
        labels.resolve_labels(read_table(spark, data_dir, "pair_reviews")).drop(
            "review_id"
        )
    )
    pairs = labels.build_labelled_candidates(pair_labels, labs, Blocks.pairs).select(
        pair_labels.columns
    )
    labelled_candidates = pairs.fillna({"n_reviews": 0, "conflicting": False})
    return datasets.save(labelled_candidates, f"{out_dir}/labelled_candidates")


def review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each review is current, superseded or unusable, and why."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    audited = labels.audit_reviews(reviews, read_table(spark, data_dir, "clean_labs"))
    return audited.select("review_id", "reviewer", "status")


def verdict_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by status for each ``reviewer`` and compute how often a later review overruled them.

    The overrule rate shows whose labels add the most noise to the training data.
    """
    by_reviewer = review_audit(spark, data_dir).groupBy("reviewer")
    status_counts = by_reviewer.agg(
        expr("count(*) AS n_reviews"),
        expr(
            "count_if(status IN ('self_pair', 'unknown_record', 'not_candidate')) AS n_unusable"
        ),
        expr("count_if(status = 'undecided') AS n_undecided"),
        expr("count_if(status = 'current') AS n_current"),
        expr("count_if(status = 'confirmed') AS n_confirmed"),
        expr("count_if(status = 'overruled') AS n_overruled"),
    )
    return status_counts.selectExpr(
        "*", "try_divide(n_overruled, n_confirmed + n_overruled) AS overruled_share"
    )


def pattern_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate lab pairs, existing labels and labels still needed for each agreement pattern."""
    patterns = pattern_counts(
        Blocks(inputs.load_comparable_labs(spark, data_dir)), EXACT
    )
    coverage = labels.with_label_counts(
        patterns, EXACT.compare(inputs.load_labelled_lab_pairs(spark, data_dir)), "bits"
    )
    n_needed_expr = f"int(greatest(0, least(n_pairs, {EXAMPLES_PER_PATTERN}) - n_match - n_nonmatch)) AS n_needed"
    return coverage.selectExpr(
        "pattern", "n_pairs", "n_match", "n_nonmatch", n_needed_expr
    )


JOBS = (
    combined_review_set,
    lab_review_set,
    review_sheet,
    merge_review_labels,
    review_audit,
    verdict_reliability,
    pattern_label_coverage,
)
