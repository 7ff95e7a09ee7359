"""Candidate pair generation and field comparison. Jobs block on birth date unless stated otherwise."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, split

from idweave.functions.comparators import (
    Comparator,
    edit_similarity,
    set_overlap,
    word_set,
)
from idweave.operators.blocking import BIRTH_DATE_KEY, Blocks, shares_key
from idweave.operators.census import pattern_counts
from idweave.operators.comparison import (
    BY_CONTAINMENT,
    BY_EDIT_SIMILARITY,
    Comparison,
    prepare_for_comparison,
)
from idweave.operators.fallback import FALLBACK_KEYS
from idweave.operators.feeds import union_with_source
from idweave.operators.labels import with_label_counts
from idweave.operators.name_agreement import (
    NAME_FLAGS,
    count_name_flags,
    with_name_flags,
)
from idweave.plans import inputs
from idweave.runtime import run_concurrently
from idweave.schema import PAIR_IDS
from idweave.sources.tables import read_table

# The fallback keys recover pairs that birth date blocking misses when the date is wrong or missing.
BLOCKING_KEYS = dict(
    zip(("by_dob", "by_ssn", "by_phone", "by_name"), (BIRTH_DATE_KEY, *FALLBACK_KEYS))
)


def compare_block_pairs(
    blocks: Blocks,
    comparison: Comparison = BY_CONTAINMENT,
    ids: Sequence[str] = PAIR_IDS,
) -> DataFrame:
    """Compare all candidate pairs in ``blocks``, renaming the two ``row_id`` columns to ``ids``."""
    return comparison.compare(
        blocks.pairs().withColumnsRenamed({"row_id_1": ids[0], "row_id_2": ids[1]})
    )


def _with_agreement_counts(pairs: DataFrame, ids: Sequence[str]) -> DataFrame:
    return pairs.select(
        *ids,
        "pattern",
        bit_count("bits").alias("n_agree"),
        BY_CONTAINMENT.n_missing().alias("n_missing"),
    )


def lab_dedup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all candidate pairs of cleaned labs. Full names agree if one contains the other."""
    pairs = compare_block_pairs(Blocks(inputs.load_comparable_labs(spark, data_dir)))
    return pairs.select(*PAIR_IDS, *BY_CONTAINMENT.score_columns, "pattern")


def lab_pairs_edit_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same pairs with full names scored by edit similarity: the features of the match model."""
    name_scored_pairs = Blocks(
        inputs.load_comparable_labs(spark, data_dir)
    ).scored_pairs("subname", edit_similarity)
    pairs = BY_EDIT_SIMILARITY.compare(name_scored_pairs, given=["subname"])
    pairs = pairs.withColumnsRenamed({"row_id_1": PAIR_IDS[0], "row_id_2": PAIR_IDS[1]})
    return pairs.select(*PAIR_IDS, *BY_EDIT_SIMILARITY.score_columns, "pattern")


def registry_dedup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's candidate pairs with their agreement pattern and counts of agreeing and missing fields."""
    return _with_agreement_counts(
        compare_block_pairs(Blocks(inputs.load_comparable_registry(spark, data_dir))),
        PAIR_IDS,
    )


def lab_registry_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs of cleaned labs and registry cases, with the same metrics as ``registry_dedup_pairs``."""
    ids = ("lab_id", "case_pk")
    blocks = Blocks(
        inputs.load_comparable_labs(spark, data_dir),
        inputs.load_comparable_registry(spark, data_dir),
    )
    return _with_agreement_counts(compare_block_pairs(blocks, ids=ids), ids)


def custom_comparator_pairs(
    spark: SparkSession,
    data_dir: str,
    comparator: Comparator = set_overlap,
    fields: Sequence[str] = ("subname", "street"),
    prepare: Callable[[Column], Column] | None = word_set,
) -> DataFrame:
    """Compare candidate pairs of cleaned labs, scoring ``fields`` with a custom ``comparator``.

    ``prepare``, if given, preprocesses each value for the comparator, once per record rather than per pair.
    The default is word overlap, which tolerates swapped names and extra unit numbers.
    """
    labs = inputs.load_comparable_labs(spark, data_dir)
    if prepare:
        labs = labs.withColumns({name: prepare(col(name)) for name in fields})
    comparison = Comparison(
        comparators={**BY_CONTAINMENT.comparators, **dict.fromkeys(fields, comparator)}
    )
    return compare_block_pairs(Blocks(labs), comparison).select(
        *PAIR_IDS, *(f"cmp_{name}" for name in fields), "pattern"
    )


def multi_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of cleaned labs that share any of ``BLOCKING_KEYS``, with a flag for each key."""
    pairs = compare_block_pairs(
        Blocks(
            inputs.load_comparable_labs(spark, data_dir),
            keys=list(BLOCKING_KEYS.values()),
        )
    )
    return pairs.select(
        *PAIR_IDS,
        *(shares_key(key).alias(flag) for flag, key in BLOCKING_KEYS.items()),
        "pattern",
    )


def pattern_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement pattern distribution for the labs, the registry, their union and prior training records."""
    labs = inputs.load_comparable_labs(spark, data_dir)
    registry = inputs.load_comparable_registry(spark, data_dir)
    prior = prepare_for_comparison(
        read_table(spark, data_dir, "prior_records").filter("record_set = 'link_1'")
    )
    # Build the combined counts from the within-feed and cross-feed counts to avoid comparing any pair twice.
    blocks_by_source = {
        "labs combined": Blocks(labs),
        "registry combined": Blocks(registry),
        "combined": Blocks(labs, registry),
        "link_1": Blocks(prior),
    }
    counts = run_concurrently(
        spark,
        *(
            partial(pattern_counts, blocks, BY_CONTAINMENT)
            for blocks in blocks_by_source.values()
        ),
    )
    return (
        union_with_source(dict(zip(blocks_by_source, counts)), "data_sets")
        .withColumn("data_set", explode(split("data_sets", " ")))
        .groupBy("data_set", "pattern")
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .withColumn(
            "pair_share",
            col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("data_set")),
        )
    )


def name_comparator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate four name comparators over the candidate lab pairs, with label counts for each combination."""
    counts = count_name_flags(Blocks(inputs.load_comparable_labs(spark, data_dir)))
    return with_label_counts(
        counts,
        with_name_flags(inputs.load_labelled_lab_pairs(spark, data_dir)),
        *NAME_FLAGS,
    )


JOBS = (
    lab_dedup_pairs,
    lab_pairs_edit_similarity,
    registry_dedup_pairs,
    lab_registry_pairs,
    custom_comparator_pairs,
    multi_key_pairs,
    pattern_counts_by_source,
    name_comparator_agreement,
)
