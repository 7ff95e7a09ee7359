"""Split person groups that clerical review has shown to contain different people."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idweave.operators.blocking import BIRTH_DATE_KEY, Blocks
from idweave.operators.constrained_groups import constrained_components
from idweave.operators.copies import RecordSet
from idweave.operators.labels import labelled_pairs
from idweave.operators.lookup import lookup
from idweave.operators.matching import DEFAULT_THRESHOLD, MatchRule, WeightRule
from idweave.operators.near_copies import mask_singleton_values
from idweave.operators.resolution import Resolver, label_components
from idweave.runtime import checkpoint
from idweave.schema import LINK_FIELDS
from idweave.sources.tables import read_table

_GROUP_BLOCK_KEY = ("group_id", *BIRTH_DATE_KEY)


def split_groups(
    records: DataFrame, pair_labels: DataFrame, rule: MatchRule
) -> DataFrame:
    """Regroup with non-matches as cannot-link constraints, returning ``member``, ``group_id`` and ``group_size``.

    ``records`` must be prepared for comparison and have ``member`` and ``group_id``. ``pair_labels`` has ``group_id``,
    ``is_match`` and members ``a`` < ``b``. Links are ranked confirmed first, then by descending score, then by member.
    """
    reviewed_members = (
        pair_labels.selectExpr("explode(array(a, b)) AS member")
        .distinct()
        .withColumn("judged", col("member"))
    )
    blocks = Blocks(
        checkpoint(records.join(reviewed_members, "member", "left")),
        keys=[_GROUP_BLOCK_KEY],
        id_column="member",
    )
    if blocks.is_crowded:
        blocks = mask_singleton_values(blocks, rule.comparison)

    # Unreviewed duplicates can be collapsed: they always join the first duplicate's group, as its links rank first.
    record_set = RecordSet(blocks.left, ("group_id", "judged", *LINK_FIELDS))
    matches = rule.matches(
        blocks.with_sides([record_set.profiles], id_column="first")
    ).selectExpr(
        "group_id_1 AS group_id",
        "least(first_1, first_2) AS a",
        "greatest(first_1, first_2) AS b",
        "score",
    )
    ranked_links = matches.join(pair_labels, ["group_id", "a", "b"], "left").selectExpr(
        "group_id",
        "a",
        "b",
        "struct(NOT is_match <=> 1 AS unconfirmed, -score AS weakness, a, b) AS rank",
    )
    cannot_link_pairs = pair_labels.filter("is_match = 0").drop("is_match")
    components = constrained_components(
        record_set.profiles.selectExpr("first AS node"), ranked_links, cannot_link_pairs
    )

    profile_components = checkpoint(
        record_set.profiles.selectExpr("profile", "copies", "first AS node").join(
            components, "node"
        )
    )
    members = lookup(
        record_set.memberships, profile_components, ["profile"], counted_in="copies"
    )
    members = checkpoint(members.selectExpr("member AS node", "component"))
    return label_components(members).withColumnRenamed("node", "member")


def split_denied_groups(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Group the cleaned labs by person and split groups containing a labelled non-match, keeping the strongest links.

    Twins are the typical cause. Groups without a labelled non-match are left unchanged and are not reprocessed.
    """
    labs = RecordSet.of(read_table(spark, data_dir, "clean_labs"))
    rule = WeightRule.from_records(labs.records, threshold=threshold)
    groups = checkpoint(Resolver(rule).groups(labs))
    reviews = read_table(spark, data_dir, "pair_reviews")
    pair_labels = labelled_pairs(
        groups.withColumnRenamed("member", "row_id"), reviews, block_key=("group_id",)
    )
    pair_labels = checkpoint(
        pair_labels.selectExpr(
            "group_id_1 AS group_id", "id1 AS a", "id2 AS b", "is_match"
        )
    )

    conflicting_groups = lookup(
        groups,
        pair_labels.filter("is_match = 0").select("group_id").distinct(),
        ["group_id"],
        "left_semi",
    )
    subgroups = split_groups(
        conflicting_groups.select("member", "group_id").join(labs.records, "member"),
        pair_labels,
        rule,
    )
    return (
        groups.toDF("member", "old_group_id", "old_size")
        .join(subgroups, "member", "left")
        .selectExpr(
            "member AS row_id",
            "coalesce(group_id, old_group_id) AS group_id",
            "coalesce(group_size, old_size) AS group_size",
            "old_group_id",
            "(group_size < old_size) IS TRUE AS was_split",
        )
    )


JOBS = (split_denied_groups,)
