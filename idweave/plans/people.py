"""Entity resolution for the cleaned labs: cluster them by person and link them to registry cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from idweave.operators.blocking import with_side_suffix
from idweave.operators.comparison import prepare_for_comparison
from idweave.operators.copies import RecordSet
from idweave.operators.labels import labelled_pairs
from idweave.operators.lookup import lookup
from idweave.operators.matching import DEFAULT_THRESHOLD, WeightRule
from idweave.operators.resolution import Resolver
from idweave.operators.survivorship import build_master_records
from idweave.operators.value_weights import compute_frequency_adjustments
from idweave.operators.weights import round_weight
from idweave.plans import inputs
from idweave.runtime import checkpoint
from idweave.sources.tables import read_table


def _build_registry_linkage(
    spark: SparkSession, data_dir: str, threshold: float
) -> tuple[WeightRule, RecordSet, RecordSet]:
    """Return a match rule with weights derived from both sources, the cleaned labs, and the registry cases."""
    labs = RecordSet.of(read_table(spark, data_dir, "clean_labs"))
    cases = RecordSet.of(inputs.load_registry_records(spark, data_dir)).checkpointed()
    return (
        WeightRule.from_records(labs.records, cases.records, threshold=threshold),
        labs,
        cases,
    )


def link_labs_to_registry(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the best-matching registry case for each cleaned lab result, or null if no match is accepted."""
    rule, labs, cases = _build_registry_linkage(spark, data_dir, threshold)
    best_matches = Resolver(rule).best_matches(labs, cases)
    return best_matches.selectExpr(
        "member AS lab_id", "match AS case_pk", "score AS weight", "n_accepted"
    )


def reweigh_registry_links(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Apply term frequency adjustments to registry link weights to find links that rely on common values.

    A link is ``doubtful`` if its ``value_weight`` falls below the threshold. ``weakest_field`` is the field whose
    agreement weight was most overestimated, such as a phone number shared by a care home's residents.
    """
    rule, labs, cases = _build_registry_linkage(spark, data_dir, threshold)
    best_matches = Resolver(rule).best_matches(labs, cases).filter("match IS NOT NULL")
    links = checkpoint(
        best_matches.selectExpr(
            "member AS member_1", "match AS member_2", "score AS weight"
        )
    )
    pairs = lookup(links, with_side_suffix(cases.records, 2), ["member_2"]).join(
        with_side_suffix(labs.records, 1), "member_1"
    )
    adjustments = compute_frequency_adjustments(
        pairs, labs.plus(cases).records, rule.rates, *links.columns
    )
    adjusted_links = adjustments.selectExpr(
        "member_1 AS lab_id",
        "member_2 AS case_pk",
        "weight",
        "weight + adjustment AS value_weight",
        "weakest_field",
    )
    return adjusted_links.withColumn(
        "doubtful", round_weight(col("value_weight")) < threshold
    )


def lab_person_groups(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Cluster the cleaned labs into person groups: the connected components of the accepted pairs."""
    labs = RecordSet.of(read_table(spark, data_dir, "clean_labs"))
    resolver = Resolver(WeightRule.from_records(labs.records, threshold=threshold))
    return resolver.groups(labs).withColumnRenamed("member", "row_id")


def person_master_records(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Deduplicate the labs into one master record per person group, keeping the most complete and frequent values."""
    labs = prepare_for_comparison(
        read_table(spark, data_dir, "clean_labs"), keep=["row_id", "received_at"]
    )
    return build_master_records(
        labs.join(lab_person_groups(spark, data_dir, threshold), "row_id"),
        "group_id",
        "group_size",
    )


def person_group_conflicts(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find likely false merges: person groups with multiple SSNs or a pair labelled as a non-match."""
    labs = RecordSet.of(read_table(spark, data_dir, "clean_labs"))
    resolver = Resolver(WeightRule.from_records(labs.records, threshold=threshold))
    edges = checkpoint(resolver.edges(labs))
    members = (
        resolver.groups(labs, edges)
        .filter("group_size > 1")
        .join(labs.records, "member")
    )
    members = checkpoint(
        members.selectExpr("member AS row_id", "group_id", "group_size", "ssn9")
    )

    ssn_counts = members.groupBy("group_id", "group_size").agg(
        count_distinct("ssn9").alias("n_ssns")
    )
    reviewed_pairs = labelled_pairs(
        members, read_table(spark, data_dir, "pair_reviews"), block_key=("group_id",)
    )
    nonmatch_counts = (
        reviewed_pairs.filter("is_match = 0")
        .groupBy("group_id_1")
        .count()
        .toDF("group_id", "n_denied_pairs")
    )
    conflicts = (
        ssn_counts.join(nonmatch_counts, "group_id", "left")
        .fillna(0)
        .filter("n_ssns > 1 OR n_denied_pairs > 0")
    )

    # Accepted pairs never span groups, so a group's weak pair count is its total pairs minus its accepted pairs.
    pair_counts = edges.groupBy(col("a").alias("row_id")).agg(
        F.sum("n_pairs").alias("n_pairs")
    )
    accepted_counts = (
        pair_counts.join(members, "row_id")
        .groupBy("group_id")
        .agg(F.sum("n_pairs").alias("n_accepted"))
    )
    weak_pairs_expr = "group_size * (group_size - 1) DIV 2 - n_accepted AS n_weak_pairs"
    return conflicts.join(accepted_counts, "group_id").selectExpr(
        "group_id", "group_size", "n_ssns", weak_pairs_expr, "n_denied_pairs"
    )


JOBS = (
    link_labs_to_registry,
    reweigh_registry_links,
    lab_person_groups,
    person_master_records,
    person_group_conflicts,
)
