"""Reproducible record sampling and training/validation splits."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from idweave.operators import sampling
from idweave.operators.evaluation import SPLIT_CHANCES, random_split
from idweave.plans import inputs
from idweave.runtime import new_scratch_path
from idweave.schema import LINK_FIELDS, PAIR_IDS
from idweave.sources import datasets
from idweave.sources.tables import read_table

# Default seeds.
SAMPLE_SEED = 1222
SPLIT_SEED = 412
STRATIFY_SEED = 1230

STRATIFIED_TRAIN_SHARE = Fraction(4, 5)


def sample_with_replacement(
    spark: SparkSession, data_dir: str, n_draws: int = 100_000, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample ``n_draws`` registry cases with replacement."""
    return sampling.draw_with_replacement(
        read_table(spark, data_dir, "registry_cases"), "case_pk", n_draws, seed
    )


def sample_without_replacement(
    spark: SparkSession, data_dir: str, n_draws: int = 500_000, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample ``n_draws`` lab and registry records (all, if there are fewer) without replacement, in random order."""
    records = inputs.load_combined_records(spark, data_dir).select(
        "feed", "row_id", *LINK_FIELDS
    )
    return sampling.draw_without_replacement(records, ["feed", "row_id"], n_draws, seed)


def three_way_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Randomly split the combined records into tables ``train`` (1), ``test`` (2) and ``validation`` (3) of ``split``.

    Returns each record's ``split_no``, along with the total record count and the expected size of ``train``.
    """
    path = f"{out_dir or new_scratch_path(spark, 'split')}/split"
    datasets.save_tables(
        inputs.load_combined_records(spark, data_dir),
        random_split(seed, "feed", "row_id"),
        path,
    )
    splits = (
        datasets.load_table(spark, path, name).select(
            "feed", "row_id", lit(split_no).alias("split_no")
        )
        for split_no, name in enumerate(SPLIT_CHANCES, start=1)
    )
    assignments = reduce(DataFrame.union, splits)
    n_rows = assignments.count()
    expected_train_size = round(n_rows * Fraction(str(SPLIT_CHANCES["train"])))
    return assignments.selectExpr(
        "*", f"{n_rows}L AS n_rows", f"{expected_train_size}L AS planned_train"
    )


def split_by_label(labelled_pairs: DataFrame, seed: int = STRATIFY_SEED) -> DataFrame:
    """Split labelled pairs into training and validation sets, stratified by ``is_match``."""
    return sampling.split_within_classes(
        labelled_pairs, "is_match", PAIR_IDS, STRATIFIED_TRAIN_SHARE, seed
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = STRATIFY_SEED
) -> DataFrame:
    """Split the labelled pairs of the cleaned labs 80/20, stratified by ``is_match``."""
    split = split_by_label(
        inputs.load_labelled_lab_pairs(spark, data_dir).select(*PAIR_IDS, "is_match"),
        seed,
    )
    return split.selectExpr(
        *PAIR_IDS, "is_match", "class_size AS class_pairs", "class_train", "split_name"
    )


JOBS = (
    sample_with_replacement,
    sample_without_replacement,
    three_way_split,
    stratified_split,
)
