"""Entity resolution: derive best matches, clusters and person ids from accepted pairs."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    format_string,
    raise_error,
    row_number,
)

from idweave.operators.blocking import BIRTH_DATE_KEY, Blocks, Key
from idweave.operators.components import connected_components
from idweave.operators.copies import PAIRS_ACROSS, PAIRS_WITHIN, RecordSet
from idweave.operators.lookup import lookup
from idweave.operators.matching import MatchRule, best_offers, match_candidate
from idweave.operators.near_copies import mask_singleton_values
from idweave.operators.spanning import spanning_edges
from idweave.runtime import checkpoint, run_concurrently

# Prefix for new person ids. It must differ from the prefix that excludes a stored result from linkage.
NEW_PERSON_PREFIX = "L"


def known_people(existing: DataFrame) -> RecordSet:
    """Return the prepared records that have a person id, with (``row_id``, ``neg_pid``) as the member key."""
    return RecordSet.of(existing.filter("neg_pid != ''"), "struct(row_id, neg_pid)")


def unlinked_records(new: RecordSet, links: DataFrame) -> RecordSet:
    """Return the records of results that have no person id in ``links``."""
    unlinked = links.filter("neg_pid IS NULL").selectExpr(
        "row_id AS member", "n_records"
    )
    return RecordSet(
        lookup(new.records, unlinked, ["member"], "left_semi", "n_records"), new.fields
    ).checkpointed()


def with_person_ids(records: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join the ``neg_pid`` and ``status`` from ``assign_people`` to the records on ``row_id``.

    A record without an assignment raises an error, since it means the assignments were saved for another feed.
    """
    joined = lookup(
        records.drop("neg_pid"), assignments, ["row_id"], "left", counted_in="n_records"
    ).drop("n_records")
    error_message = format_string(
        "No person id was assigned to %s; use another folder for another feed", "row_id"
    )
    return joined.withColumn("neg_pid", coalesce("neg_pid", raise_error(error_message)))


def label_components(components: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's smallest node (``group_id``) and ``group_size``."""
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(components, groups, ["component"]).drop("component")


def matches_to_candidates(matches: DataFrame) -> DataFrame:
    """Convert accepted record pairs to the output schema of ``Resolver.offers``."""
    return matches.select(
        col("member_1").alias("member"),
        match_candidate("member").alias("best"),
        expr("1L AS n_accepted"),
    )


def _get_top_two_people(candidates: DataFrame, key: str) -> DataFrame:
    """Return the top two ``person`` values by ``score`` per ``key``. Spark limits hot keys before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(desc("score"), "person"))
    per_person = candidates.groupBy(key, "person").agg(F.max("score").alias("score"))
    return per_person.withColumn("place", rank).filter("place <= 2").drop("place")


@dataclass(frozen=True)
class Resolver:
    """Resolves records to people with a match rule, comparing those that share ``block_key`` or any of ``more_keys``.

    If all blocks are small, records are compared directly. If some are oversized, exact and near duplicates are
    first collapsed into profiles, the profiles are matched, and the results are joined back to the records.
    """

    rule: MatchRule
    block_key: Key = BIRTH_DATE_KEY
    more_keys: Sequence[Key] = ()

    @classmethod
    def on_keys(cls, rule: MatchRule, keys: Sequence[Key]) -> Self:
        """Create a resolver that compares records sharing any of the blocking ``keys``."""
        return cls(rule, keys[0], keys[1:])

    def best_matches(
        self, records: RecordSet, known: RecordSet, counted: bool = True
    ) -> DataFrame:
        """Return one row per ``member`` of ``records``, with its best ``match`` among the members of ``known``.

        Matches are ranked by highest ``score``, then smallest member; both are null if no pair is accepted.
        ``n_records`` counts the member's records and ``n_accepted`` their accepted pairs. If ``counted`` is false,
        ``n_accepted`` is omitted and the rule may prune pairs that cannot be the best match.
        """
        record_counts = records.records.selectExpr("member", "1 AS n_records")
        candidates = self.offers(records, known, counted).unionByName(
            record_counts, allowMissingColumns=True
        )
        count_cols = ["n_accepted", "n_records"] if counted else ["n_records"]
        totals = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols)
        per_member = candidates.groupBy("member").agg(
            F.min("best").alias("best"), *totals
        )
        return per_member.select("member", "best.match", "best.score", *count_cols)

    def offers(self, records: RecordSet, known: RecordSet, counted: bool) -> DataFrame:
        """Return partially aggregated match candidates: ``member``, ``best`` and, if ``counted``, ``n_accepted``."""
        blocks = self._blocks(records, known)
        if not blocks.has_crowds:
            return matches_to_candidates(self.rule.matches(blocks))
        if not blocks.is_crowded:
            return self._collapsed_offers(blocks, records, known, counted)

        # Deduplicate only the oversized blocks, so that one skewed block does not add that cost to all the others.
        regular, oversized = blocks.split_crowded()
        tasks = (
            RecordSet(df, side.fields).checkpointed
            for df, side in zip(oversized.sides, (records, known))
        )
        records, known = run_concurrently(blocks.left.sparkSession, *tasks)
        oversized_candidates = self._collapsed_offers(
            self._blocks(records, known), records, known, counted
        )
        return matches_to_candidates(
            self.rule.accept(regular, with_self=False)
        ).unionByName(oversized_candidates)

    def _collapsed_offers(
        self, blocks: Blocks, records: RecordSet, known: RecordSet, counted: bool
    ) -> DataFrame:
        records, known = self._collapsible(blocks, records, known)
        profiles = self._profiles(blocks, records, known)
        if counted:
            n_accepted = F.sum("copies_2").alias("n_accepted")
            per_profile = best_offers(
                self.rule.matches(profiles), "profile", "first", n_accepted
            )
        else:
            per_profile = self.rule.best_offers(profiles, "first").selectExpr(
                "*", "bigint(NULL) AS n_accepted"
            )
        return lookup(records.memberships, per_profile, ["profile"]).select(
            "member", "best", "n_accepted"
        )

    def edges(self, *sides: RecordSet) -> DataFrame:
        """Return edges ``a``, ``b`` with the same connectivity as the accepted pairs within one set or across two.

        Within each component, ``n_pairs`` sums to the number of accepted record pairs.
        """
        blocks = self._blocks(*sides)
        if not blocks.has_crowds:
            return self.rule.matches(blocks).selectExpr(
                "member_1 AS a", "member_2 AS b", "1L AS n_pairs"
            )

        sides = self._collapsible(blocks, *sides)
        # Connect matched profiles through their first members, then link each member to that representative.
        n_pairs = PAIRS_WITHIN if len(sides) == 1 else PAIRS_ACROSS
        endpoint_cols = [
            f"{name}_{side}"
            for side in (1, 2)
            for name in ("profile", "first", "copies")
        ]
        matches = self.rule.matches(self._profiles(blocks, *sides), with_self=True)
        matches = checkpoint(
            matches.selectExpr(*endpoint_cols, f"{n_pairs} AS n_pairs").filter(
                "n_pairs > 0"
            )
        )
        left = matches.select(endpoint_cols[:3])
        right = matches.select(endpoint_cols[3:])
        edges = matches.selectExpr("first_1 AS a", "first_2 AS b", "n_pairs")
        for side, matched in zip(
            sides, [left.union(right)] if len(sides) == 1 else [left, right]
        ):
            first_members = (
                matched.toDF("profile", "first", "copies")
                .filter("copies > 1")
                .distinct()
            )
            edges = edges.union(
                lookup(side.memberships, first_members, ["profile"]).selectExpr(
                    "member", "first", "0L"
                )
            )
        return edges

    def connections(self, records: RecordSet) -> DataFrame:
        """Return edges within one set, like ``edges`` but without counts, so about one edge per record is enough."""
        blocks = self._blocks(records)
        if not blocks.has_crowds:
            return self.rule.matches(blocks).selectExpr(
                "member_1 AS a", "member_2 AS b"
            )

        (records,) = self._collapsible(blocks, records)
        profiles = self._profiles(blocks, records)
        components = connected_components(spanning_edges(self.rule, profiles)).toDF(
            "profile", "component"
        )
        # Duplicates with no other match are one person only if they have enough populated fields to match each other.
        isolated = checkpoint(
            profiles.left.filter("copies > 1").join(components, "profile", "left_anti")
        )
        self_matches = self.rule.accept(
            profiles.with_sides([isolated]).narrowed([("profile",)]), with_self=True
        )
        matched = components.union(self_matches.select("profile_1", "profile_2"))
        members = checkpoint(
            lookup(records.memberships, matched, ["profile"]).drop("profile")
        )
        first_members = members.groupBy("component").agg(
            F.min("member").alias("first"), count("*").alias("count")
        )
        return lookup(
            members, first_members, ["component"], counted_in="count"
        ).selectExpr("member AS a", "first AS b")

    def groups(self, records: RecordSet, edges: DataFrame | None = None) -> DataFrame:
        """Return every ``member`` with the ``group_id`` and ``group_size`` of its connected component.

        Pass precomputed ``edges`` to avoid matching the records again.
        """
        edges = self.connections(records) if edges is None else edges
        components = label_components(connected_components(edges.select("a", "b")))
        members = (
            records.records.selectExpr("member AS node")
            .distinct()
            .join(components, "node", "left")
        )
        return members.selectExpr(
            "node AS member",
            "coalesce(group_id, node) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )

    def links(self, new: RecordSet, known: RecordSet) -> DataFrame:
        """Link each new ``row_id`` to the ``existing_row_id`` and ``neg_pid`` of its best match in ``known_people``."""
        return self.best_matches(new, known, counted=False).selectExpr(
            "member AS row_id",
            "match.row_id AS existing_row_id",
            "match.neg_pid",
            "score",
            "n_records",
        )

    def leading_people(self, new: RecordSet, known: RecordSet) -> DataFrame:
        """Return up to two rows per new ``member``: a ``person`` in ``known_people`` and their best accepted ``score``.

        Ties are broken by the smaller person id.
        """
        people = RecordSet(
            known.records.withColumn("member", col("member.neg_pid")), known.fields
        )
        blocks = self._blocks(new, people)
        if not blocks.has_crowds:
            candidates = self.rule.matches(blocks).selectExpr(
                "member_1 AS member", "member_2 AS person", "score"
            )
            return _get_top_two_people(candidates, "member")

        new, people = self._collapsible(blocks, new, people)
        matches = self.rule.matches(self._profiles(blocks, new, people))
        matches = checkpoint(
            matches.selectExpr("profile_1 AS profile", "profile_2", "score")
        )
        # People who share a profile have the same score, so only the two smallest ids can rank in the top two.
        profile_people = people.memberships.selectExpr(
            "profile AS profile_2", "member AS person", "0 AS score"
        )
        candidates = lookup(
            matches,
            _get_top_two_people(profile_people, "profile_2").drop("score"),
            ["profile_2"],
        )
        return _get_top_two_people(
            lookup(
                new.memberships, _get_top_two_people(candidates, "profile"), ["profile"]
            ),
            "member",
        )

    def new_people(self, unlinked: RecordSet) -> DataFrame:
        """Cluster the unlinked results and return ``row_id``, a new ``neg_pid`` and ``group_size``."""
        new_id_sql = f"'{NEW_PERSON_PREFIX}' || group_id AS neg_pid"
        return self.groups(unlinked).selectExpr(
            "member AS row_id", new_id_sql, "group_size"
        )

    def with_new_people(self, links: DataFrame, new: RecordSet) -> DataFrame:
        """Fill in ``links`` by giving each unlinked result in ``new`` the ``neg_pid`` of its new group.

        Adds ``status``, which is ``linked``, ``grouped`` or ``single``.
        """
        links = checkpoint(links)
        new_ids = self.new_people(unlinked_records(new, links)).withColumnRenamed(
            "neg_pid", "fresh_pid"
        )
        status = "CASE WHEN fresh_pid IS NULL THEN 'linked' WHEN group_size > 1 THEN 'grouped' ELSE 'single' END"
        assignment_cols = {
            "neg_pid": coalesce("neg_pid", "fresh_pid"),
            "status": expr(status),
        }
        return (
            links.join(new_ids, "row_id", "left")
            .withColumns(assignment_cols)
            .drop("fresh_pid", "group_size")
        )

    def assign_people(self, new: RecordSet, known: RecordSet) -> DataFrame:
        """Assign every new ``row_id`` the ``neg_pid`` of its link or, if unlinked, of its new group.

        ``status`` is ``linked``, ``grouped`` or ``single``, and ``n_records`` counts the result's records.
        """
        return self.with_new_people(self.links(new, known), new).select(
            "row_id", "neg_pid", "status", "n_records"
        )

    def merged_person_ids(self, new: RecordSet, known: RecordSet) -> DataFrame:
        """Return the known person ids connected by new results: ``neg_pid``, ``surviving_pid`` and ``n_pids``."""
        # Results and person ids are nodes in the same graph, distinguished by a one-letter prefix.
        results = RecordSet(
            new.records.withColumn("member", expr("'r' || member")), new.fields
        )
        people = RecordSet(
            known.records.withColumn("member", expr("'p' || member.neg_pid")),
            known.fields,
        )
        nodes = connected_components(self.edges(results, people).select("a", "b"))
        person_ids = nodes.filter("node LIKE 'p%'").withColumn(
            "node", expr("substring(node, 2)")
        )
        return (
            label_components(person_ids)
            .filter("group_size > 1")
            .toDF("neg_pid", "surviving_pid", "n_pids")
        )

    def _blocks(self, *sides: RecordSet) -> Blocks:
        return Blocks(
            *(side.records for side in sides),
            keys=[self.block_key, *self.more_keys],
            id_column="member",
        )

    def _collapsible(self, blocks: Blocks, *sides: RecordSet) -> Sequence[RecordSet]:
        masked = mask_singleton_values(blocks, self.rule.comparison)
        if masked is blocks:
            return sides
        return [
            RecordSet(records, side.fields)
            for records, side in zip(masked.sides, sides)
        ]

    def _profiles(self, blocks: Blocks, *sides: RecordSet) -> Blocks:
        profiles = run_concurrently(
            blocks.left.sparkSession,
            *(lambda side=side: side.profiles for side in sides),
        )
        return blocks.with_sides(profiles, id_column="profile")
