"""Approximate statistics over the full lab feeds, each with a stated error bound."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from idweave.functions.dates import date_literal
from idweave.operators import estimates
from idweave.operators.blocking import Blocks
from idweave.operators.census import pattern_counts
from idweave.operators.comparison import BY_CONTAINMENT, prepare_for_comparison
from idweave.operators.pair_sampling import sample_blocks_within_error
from idweave.operators.profiling import distinct_value_counts
from idweave.operators.weights import AgreementRates, round_weight
from idweave.plans import inputs
from idweave.runtime import checkpoint, run_concurrently, create_small_table
from idweave.schema import DEFAULT_BIRTH_DATE

ESTIMATE_SEED = 1222
PERCENTS = (5, 25, 50, 75, 90, 95, 98, 99)
QUANTILE_ERROR = 0.002
PATTERN_SHARE_ERROR = 0.005

# Fields that should be nearly unique per person, and the minimum share of records at which a value is flagged.
IDENTIFYING_FIELDS = (
    "dob",
    "phonenumber",
    "ssn9",
    "ssn4",
    "medrec",
    "street",
    "zipcode",
    "subname",
)
COMMON_SHARE = 0.0015


def _with_surrogate_ids(records: DataFrame) -> DataFrame:
    """Prepare records for comparison with a surrogate ``row_id`` that is unique even across resends.

    The result is checkpointed so that the ids are stable across task retries.
    """
    return checkpoint(
        prepare_for_comparison(records, ()).withColumn(
            "row_id", monotonically_increasing_id()
        )
    )


def approx_field_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each link field's distinct count and u-probability over all lab results."""
    records = inputs.load_new_records(spark, data_dir).unionByName(
        inputs.load_existing_records(spark, data_dir)
    )
    counts = estimates.estimate_distinct_values(records)
    return counts.selectExpr(
        "field_name", "n_records", "n_distinct", "1 / n_distinct AS frequency"
    )


def approx_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent placeholder or shared values in the existing results that skew blocks or cause false agreement."""
    return estimates.estimate_common_values(
        inputs.load_existing_records(spark, data_dir), IDENTIFYING_FIELDS, COMMON_SHARE
    )


def approx_weight_quantiles(
    spark: SparkSession, data_dir: str, seed: int = ESTIMATE_SEED
) -> DataFrame:
    """Estimate match weight percentiles over all new-to-existing candidate pairs, to compare with the threshold."""
    feeds = inputs.load_new_records(spark, data_dir), inputs.load_existing_records(
        spark, data_dir
    ).filter("neg_pid != ''")
    sides = run_concurrently(
        spark, *(partial(_with_surrogate_ids, feed) for feed in feeds)
    )
    blocks = Blocks(*sides)
    n_pairs, n_distinct = run_concurrently(
        spark, blocks.count, lambda: distinct_value_counts(*blocks.sides)
    )

    patterns = pattern_counts(
        sample_blocks_within_error(blocks, n_pairs, QUANTILE_ERROR, seed),
        BY_CONTAINMENT,
    )
    weight_counts = patterns.select(
        round_weight(AgreementRates.assumed(n_distinct).weight()), "n_pairs"
    )
    rows = [
        (percent, n_pairs, weight)
        for percent, weight in estimates.percentiles(weight_counts, PERCENTS).items()
    ]
    return create_small_table(
        spark, rows, "percent_no int, n_pairs bigint, weight double"
    )


def approx_pattern_shares(
    spark: SparkSession, data_dir: str, seed: int = ESTIMATE_SEED
) -> DataFrame:
    """Estimate the agreement pattern distribution of candidate pairs within the existing results.

    Pairs with the default birth date are reported separately.
    """
    records = _with_surrogate_ids(inputs.load_existing_records(spark, data_dir))
    has_default_dob = col("dob") == date_literal(DEFAULT_BIRTH_DATE)

    def count_patterns(default_dob: bool) -> DataFrame:
        blocks = Blocks(records.filter(has_default_dob == default_dob))
        n_pairs = blocks.count()
        patterns = pattern_counts(
            sample_blocks_within_error(blocks, n_pairs, PATTERN_SHARE_ERROR, seed),
            BY_CONTAINMENT,
        )
        return patterns.selectExpr(
            f"{default_dob} AS default_dob",
            "pattern",
            f"{n_pairs}L AS set_pairs",
            "n_pairs",
        )

    default_counts, other_counts = run_concurrently(
        spark, partial(count_patterns, True), partial(count_patterns, False)
    )
    pair_share = col("n_pairs") / F.sum("n_pairs").over(
        Window.partitionBy("default_dob")
    )
    return (
        default_counts.union(other_counts)
        .withColumn("pair_share", pair_share)
        .drop("n_pairs")
    )


JOBS = (
    approx_field_frequencies,
    approx_common_values,
    approx_weight_quantiles,
    approx_pattern_shares,
)
