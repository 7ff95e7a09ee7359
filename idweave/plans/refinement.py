"""Active learning for the match model through cycles of clerical review and retraining.

Labels are expensive, so each cycle requests them only for the most informative pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, expr, when

from idweave.operators import labels
from idweave.operators.blocking import Blocks
from idweave.operators.classifier import DEFAULT_SEED, MatchModel, train
from idweave.operators.comparison import BY_EDIT_SIMILARITY, EXACT
from idweave.operators.evaluation import (
    confusion_aggregates,
    random_split,
    with_quality,
)
from idweave.operators.pair_sampling import sample_pairs_per_pattern
from idweave.plans import inputs
from idweave.plans.review import EXAMPLES_PER_PATTERN
from idweave.plans.training import FEATURES
from idweave.runtime import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    create_small_table,
)
from idweave.schema import PAIR_IDS
from idweave.sources import datasets
from idweave.sources.models import save_model
from idweave.sources.review_sheets import save_sheet
from idweave.sources.tables import read_table

# Takes a review sheet and returns its review decisions, with the schema of the pair_reviews table.
ReviewCallback = Callable[[DataFrame], DataFrame]

# An agreement pattern is uncertain if the model's mean score on its labelled pairs is in this range.
UNCERTAIN_SCORE_RANGE = (0.1, 0.9)

_PROGRESS_SCHEMA = (
    "cycle_no int, n_sent bigint, n_labelled bigint, n_held_out bigint, "
    "match_precision double, match_recall double, f1 double, good_enough boolean"
)


@dataclass(frozen=True)
class ReviewBudget:
    """Limits on the number of labels requested per agreement pattern.

    Errors on frequent patterns cost the most, so a pattern's quota is the square root of its pair count, clamped
    between ``smallest_quota`` and ``largest_quota``. The first cycle requests that many labels, and each later cycle
    multiplies the cumulative limit by ``growth`` for patterns that still need review.
    """

    smallest_quota: int = EXAMPLES_PER_PATTERN
    largest_quota: int = 64
    growth: int = 4


def _build_training_examples(records: DataFrame, reviews: DataFrame) -> DataFrame:
    compared_pairs = BY_EDIT_SIMILARITY.compare(labels.labelled_pairs(records, reviews))
    return compared_pairs.select(*PAIR_IDS, "is_match", "bits", *FEATURES)


def _build_review_queue(
    records: DataFrame, budget: ReviewBudget, n_cycles: int, seed: int
) -> DataFrame:
    """Sample pairs for all cycles in one pass over the candidates; ``due`` is each pair's review cycle."""
    sampled_pairs = sample_pairs_per_pattern(
        Blocks(records),
        EXACT,
        budget.largest_quota * budget.growth ** (n_cycles - 1),
        seed,
    )
    quota = expr(
        f"least(greatest(sqrt(pattern_pairs), {budget.smallest_quota}), {budget.largest_quota})"
    )
    due_cycle = coalesce(
        *(when(col("pick") <= quota * budget.growth**n, n + 1) for n in range(n_cycles))
    )
    return checkpoint(
        sampled_pairs.select(
            *PAIR_IDS, "bits", quota.alias("quota"), due_cycle.alias("due")
        ).dropna()
    )


def _filter_pairs_needing_review(
    review_queue: DataFrame, model: MatchModel, examples: DataFrame
) -> DataFrame:
    """Return the queued pairs whose pattern is below its label quota or has an uncertain mean score."""
    by_pattern = model.score(examples).groupBy("bits")
    pattern_stats = by_pattern.agg(
        count("*").alias("n_labels"), avg("match_score").alias("mean_score")
    )
    needs_review = expr("coalesce(n_labels, 0) < quota") | col("mean_score").between(
        *UNCERTAIN_SCORE_RANGE
    )
    return (
        review_queue.join(pattern_stats, "bits", "left")
        .filter(needs_review)
        .select(review_queue.columns)
    )


def _save_and_evaluate(model: MatchModel, holdout: DataFrame, path: str) -> Row:
    spark = holdout.sparkSession
    metrics = with_quality(model.score(holdout).agg(*confusion_aggregates()))
    metrics = metrics.selectExpr(
        "tp + fp + fn + tn AS n_held_out", "match_precision", "match_recall", "f1"
    )
    metrics_row, _ = run_concurrently(
        spark, metrics.first, lambda: save_model(spark, model, path)
    )
    return metrics_row


def refine_model(
    records: DataFrame,
    review_callback: ReviewCallback,
    holdout: DataFrame,
    out_dir: str,
    target_f1: float,
    max_cycles: int,
    seed: int = DEFAULT_SEED,
    budget: ReviewBudget = ReviewBudget(),
) -> DataFrame:
    """Label pairs of ``records`` and retrain until F1 on the ``holdout`` set reaches ``target_f1``.

    The first cycle sends a sample of every pattern to ``review_callback``. Later cycles send more pairs from patterns
    that still lack labels or are uncertain. Each cycle saves a version of ``review_sheet``, ``labelled_pairs``
    and ``match_model``. Returns one row of metrics per cycle, also saved as ``progress``.
    """
    if max_cycles < 1:
        raise ValueError("At least one cycle is needed")
    review_queue = _build_review_queue(records, budget, max_cycles, seed)

    progress, reviews = [], None
    for cycle_no in range(1, max_cycles + 1):
        sheet = checkpoint(
            labels.side_by_side(
                review_queue.filter(f"due = {cycle_no}").select(*PAIR_IDS), records
            )
        )
        n_sent = sheet.count()
        if not n_sent:
            break
        save_sheet(sheet, f"{out_dir}/review_sheet")
        reviews = (
            review_callback(sheet)
            if reviews is None
            else reviews.unionByName(review_callback(sheet))
        )
        examples = datasets.save(
            _build_training_examples(records, reviews), f"{out_dir}/labelled_pairs"
        )

        model = train(examples, FEATURES, seed)
        metrics = _save_and_evaluate(model, holdout, f"{out_dir}/match_model")
        target_reached = metrics.f1 is not None and metrics.f1 >= target_f1
        progress.append((cycle_no, n_sent, examples.count(), *metrics, target_reached))
        if target_reached:
            break
        review_queue = _filter_pairs_needing_review(review_queue, model, examples)
    return datasets.save(
        create_small_table(records.sparkSession, progress, _PROGRESS_SCHEMA),
        f"{out_dir}/progress",
    )


def review_retrain_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_f1: float = 0.96,
    max_cycles: int = 3,
    seed: int = DEFAULT_SEED,
    smallest_quota: int = ReviewBudget.smallest_quota,
    largest_quota: int = ReviewBudget.largest_quota,
    growth: int = ReviewBudget.growth,
) -> DataFrame:
    """Run the active learning loop, labelling each review sheet from the recorded reviews.

    Unreviewed pairs remain unlabelled. 30% of birth dates are held out for evaluation.
    The quotas bound the pairs sent per pattern in the first cycle; each later cycle multiplies the limit by ``growth``.
    """
    out_dir = out_dir or new_scratch_path(spark, "refine")
    labs = inputs.load_comparable_labs(spark, data_dir)
    reviews = labels.normalize_pair_order(read_table(spark, data_dir, "pair_reviews"))
    is_train = random_split(seed, "dob") == "train"
    holdout = checkpoint(_build_training_examples(labs.filter(~is_train), reviews))

    def get_recorded_reviews(sheet: DataFrame) -> DataFrame:
        return reviews.join(sheet, list(PAIR_IDS), "left_semi")

    train_records = labs.filter(is_train)
    budget = ReviewBudget(smallest_quota, largest_quota, growth)
    return refine_model(
        train_records,
        get_recorded_reviews,
        holdout,
        out_dir,
        target_f1,
        max_cycles,
        seed,
        budget,
    )


JOBS = (review_retrain_cycle,)
