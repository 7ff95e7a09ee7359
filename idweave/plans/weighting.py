"""Match weights for candidate pairs, and summaries for threshold selection.

The summaries compute weights once per comparison pattern instead of once per pair.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from idweave.operators.blocking import BIRTH_DATE_KEY, Blocks
from idweave.operators.census import pattern_counts
from idweave.operators.comparison import BY_CONTAINMENT
from idweave.operators.evaluation import with_quality
from idweave.operators.labels import with_label_counts
from idweave.operators.matching import DEFAULT_THRESHOLD
from idweave.operators.profiling import distinct_value_counts
from idweave.operators.weights import (
    AgreementRates,
    Mixture,
    bin_number,
    epilink_weight,
    fit_mixture,
    round_weight,
)
from idweave.plans import inputs
from idweave.plans.pairing import compare_block_pairs
from idweave.runtime import checkpoint, run_concurrently, create_small_table
from idweave.schema import LINK_FIELDS, PAIR_IDS

LEARNED_FIELDS = tuple(name for name in LINK_FIELDS if name not in BIRTH_DATE_KEY)
HISTOGRAM_BIN_WIDTH = 5
REPORT_BIN_WIDTHS = {"fs": Decimal(10), "em": Decimal(10), "epi": Decimal("0.1")}
SWEPT_THRESHOLDS = range(-20, 101, 5)
EM_THRESHOLD = 0.5
EPILINK_THRESHOLD = 0.4


def _get_pairs_and_distinct_counts(blocks: Blocks) -> tuple[DataFrame, dict[str, int]]:
    """Return the compared pairs and the distinct value count per field."""
    spark = blocks.left.sparkSession
    return tuple(
        run_concurrently(
            spark,
            lambda: compare_block_pairs(blocks),
            lambda: distinct_value_counts(*blocks.sides),
        )
    )


def _get_patterns_and_distinct_counts(
    blocks: Blocks,
) -> tuple[DataFrame, dict[str, int]]:
    """Return the pattern counts and the distinct value count per field."""
    steps = (
        lambda: checkpoint(pattern_counts(blocks, BY_CONTAINMENT)),
        lambda: distinct_value_counts(*blocks.sides),
    )
    return tuple(run_concurrently(blocks.left.sparkSession, *steps))


def _fit_em_model(patterns: DataFrame, n_distinct: dict[str, int]) -> Mixture:
    return fit_mixture(patterns, AgreementRates.assumed(n_distinct), LEARNED_FIELDS)


def _load_labelled_lab_patterns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, int]]:
    patterns, n_distinct = _get_patterns_and_distinct_counts(
        Blocks(inputs.load_comparable_labs(spark, data_dir))
    )
    labelled = BY_CONTAINMENT.compare(inputs.load_labelled_lab_pairs(spark, data_dir))
    return with_label_counts(patterns, labelled, "bits"), n_distinct


def fs_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Fellegi-Sunter weight for every candidate pair in the cleaned labs."""
    pairs, n_distinct = _get_pairs_and_distinct_counts(
        Blocks(inputs.load_comparable_labs(spark, data_dir))
    )
    return pairs.select(
        *PAIR_IDS,
        "pattern",
        AgreementRates.assumed(n_distinct).weight().alias("weight")
    )


def epi_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EpiLink weight (0 to 1) for every candidate pair in the cleaned labs."""
    pairs, n_distinct = _get_pairs_and_distinct_counts(
        Blocks(inputs.load_comparable_labs(spark, data_dir))
    )
    return pairs.select(*PAIR_IDS, epilink_weight(n_distinct).alias("weight"))


def em_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's agreement rate among matches (``m``) and non-matches (``u``) with unsupervised EM."""
    mixture = _fit_em_model(
        *_get_patterns_and_distinct_counts(
            Blocks(inputs.load_comparable_labs(spark, data_dir))
        )
    )
    fields = LEARNED_FIELDS if mixture.n_pairs else ()
    rows = [
        (name, mixture.rates.m[name], mixture.rates.u[name], mixture.match_share)
        for name in fields
    ]
    return create_small_table(
        spark, rows, "field_name string, m double, u double, match_share double"
    )


def em_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EM-estimated weight and match probability for every candidate pair in the cleaned labs."""
    blocks = Blocks(inputs.load_comparable_labs(spark, data_dir))
    mixture = _fit_em_model(*_get_patterns_and_distinct_counts(blocks))
    weighted = compare_block_pairs(blocks).select(
        *PAIR_IDS, mixture.rates.weight().alias("weight")
    )
    return weighted.withColumn(
        "match_probability", mixture.match_probability(col("weight"))
    )


def weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate lab pairs per Fellegi-Sunter weight bin, broken down by label."""
    patterns, n_distinct = _load_labelled_lab_patterns(spark, data_dir)
    bin_no = bin_number(
        AgreementRates.assumed(n_distinct).weight(), Decimal(HISTOGRAM_BIN_WIDTH)
    )
    bins = patterns.groupBy((bin_no * HISTOGRAM_BIN_WIDTH).alias("bin_start"))
    totals = bins.agg(
        *(F.sum(name).alias(name) for name in ("n_pairs", "n_match", "n_nonmatch"))
    )
    return totals.selectExpr("*", "n_pairs - n_match - n_nonmatch AS n_unknown")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of ``SWEPT_THRESHOLDS``, count accepted pairs and compute precision and recall on labelled pairs."""
    patterns, n_distinct = _load_labelled_lab_patterns(spark, data_dir)
    weighted = patterns.withColumn(
        "weight", round_weight(AgreementRates.assumed(n_distinct).weight())
    )
    counts = (
        weighted.withColumn("threshold", explode(lit(list(SWEPT_THRESHOLDS))))
        .groupBy("threshold")
        .agg(
            expr("sum(n_pairs) FILTER (WHERE weight >= threshold) AS n_accepted"),
            expr("sum(n_match) FILTER (WHERE weight >= threshold) AS tp"),
            expr("sum(n_nonmatch) FILTER (WHERE weight >= threshold) AS fp"),
            expr("sum(n_match) FILTER (WHERE weight < threshold) AS fn"),
            expr("sum(n_nonmatch) FILTER (WHERE weight < threshold) AS tn"),
        )
    )
    thresholds = create_small_table(spark, zip(SWEPT_THRESHOLDS), "threshold int")
    return with_quality(thresholds.join(counts, "threshold", "left").fillna(0))


def compare_weight_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab pairs and their labels for each combination of the three weighting methods' match decisions."""
    patterns, n_distinct = _load_labelled_lab_patterns(spark, data_dir)
    mixture = _fit_em_model(patterns, n_distinct)
    decisions = patterns.groupBy(
        (
            round_weight(AgreementRates.assumed(n_distinct).weight())
            >= DEFAULT_THRESHOLD
        ).alias("fs_accepts"),
        (
            round_weight(mixture.match_probability(mixture.rates.weight()))
            >= EM_THRESHOLD
        ).alias("em_accepts"),
        (round_weight(epilink_weight(n_distinct)) >= EPILINK_THRESHOLD).alias(
            "epi_accepts"
        ),
    )
    return decisions.agg(
        *(F.sum(name).alias(name) for name in ("n_pairs", "n_match", "n_nonmatch"))
    )


def combined_weight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weight histogram per method over all candidate pairs in the combined lab and registry feeds."""
    patterns, n_distinct = _get_patterns_and_distinct_counts(
        Blocks(inputs.load_comparable_feeds(spark, data_dir))
    )
    weights = {
        "fs": AgreementRates.assumed(n_distinct).weight(),
        "em": _fit_em_model(patterns, n_distinct).rates.weight(),
        "epi": epilink_weight(n_distinct),
    }
    weighted = patterns.withColumns(weights).unpivot(
        "n_pairs", list(weights), "method", "weight"
    )
    weight = col("weight")
    bins = (
        when(col("method") == method, bin_number(weight, width))
        for method, width in REPORT_BIN_WIDTHS.items()
    )
    return weighted.groupBy("method", coalesce(*bins).alias("bin_no")).agg(
        F.sum("n_pairs").alias("n_pairs"),
        round_weight(F.min(weight)).alias("min_weight"),
        round_weight(F.max(weight)).alias("max_weight"),
    )


JOBS = (
    fs_weights,
    epi_weights,
    em_parameters,
    em_weights,
    weight_histogram,
    threshold_sweep,
    compare_weight_rules,
    combined_weight_report,
)
