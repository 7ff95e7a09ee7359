"""Record linkage with fallback blocking keys in addition to birth date, for new results and full rebuilds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, equal_null, lit

from idweave.functions.dates import (
    AS_OF_DATE,
    are_dates_compatible,
    date_conflict_type,
    date_literal,
)
from idweave.operators.blocking import BIRTH_DATE_KEY
from idweave.operators.copies import RecordSet
from idweave.operators.fallback import FALLBACK_KEYS, FallbackRule
from idweave.operators.matching import DEFAULT_THRESHOLD, WeightRule
from idweave.operators.person_ids import carry_over_ids, find_unused_prefix
from idweave.operators.probing import StoreResolver
from idweave.operators.resolution import (
    Resolver,
    known_people,
    unlinked_records,
    with_person_ids,
)
from idweave.plans import inputs
from idweave.runtime import checkpoint, run_concurrently, new_scratch_path
from idweave.schema import DEFAULT_BIRTH_DATE
from idweave.sources import datasets
from idweave.sources.tables import read_table


def assign_with_fallback(
    new: RecordSet, existing: RecordSet, rule: WeightRule
) -> DataFrame:
    """Run ``Resolver.links`` on birth date, retry unmatched records on ``FALLBACK_KEYS`` and give the rest new ids.

    Adds ``status``: ``linked``, ``recovered``, ``grouped`` or ``single``. Birth date links always take precedence.
    """
    dob_links = checkpoint(Resolver(rule).links(new, existing))
    fallback_rule = FallbackRule.like(rule)
    unmatched = unlinked_records(new, dob_links)
    fallback_links = StoreResolver.on_keys(fallback_rule, FALLBACK_KEYS).links(
        unmatched, existing
    )
    # Equal birth dates count as compatible, so the fallback rule covers both birth date and fallback pairs.
    fallback_assignments = Resolver.on_keys(
        fallback_rule, [BIRTH_DATE_KEY, *FALLBACK_KEYS]
    ).with_new_people(fallback_links, unmatched)
    dob_assignments = dob_links.filter("neg_pid IS NOT NULL").withColumn(
        "status", lit("linked")
    )
    return dob_assignments.unionByName(
        fallback_assignments.replace("linked", "recovered", ["status"])
    )


def link_across_birth_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Assign a person id to every new result, even if a birth date is mistyped, missing or the placeholder.

    A result with no match on birth date is ``recovered`` by linking it to the best existing record that meets the
    weight threshold, has a compatible birth date and shares a fallback key: last four SSN digits and surname Soundex,
    phone number and first name Soundex, or full name and ZIP code. Such pairs also group the remaining results.
    Saves ``assignments`` and ``linked_new``, the prepared new records with their person id.
    """
    out_dir = out_dir or new_scratch_path(spark, "link")
    records, existing = run_concurrently(
        spark,
        lambda: checkpoint(inputs.load_new_records(spark, data_dir, as_of=as_of)),
        lambda: known_people(
            inputs.load_existing_records(spark, data_dir, as_of=as_of)
        ).checkpointed(),
    )
    new = RecordSet.of(records)
    rule = WeightRule.from_records(new.records, existing.records, threshold=threshold)
    assignments = datasets.save(
        assign_with_fallback(new, existing, rule), f"{out_dir}/assignments"
    )
    person_ids = assignments.select("row_id", "neg_pid", "n_records")
    datasets.save(
        with_person_ids(records, person_ids).select(records.columns),
        f"{out_dir}/linked_new",
    )
    return assignments.selectExpr(
        "row_id", "neg_pid", "status", "existing_row_id", "score AS weight"
    )


def birth_date_conflicts(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Report new results whose best match has a different birth date, for their senders to verify.

    Covers results with no match on birth date, with one row per sender, result and mismatched pair of reported and
    stored dates. ``conflict`` is ``missing``, ``placeholder``, ``year``, ``month``, ``day`` or ``swapped``.
    """
    records, existing = run_concurrently(
        spark,
        lambda: checkpoint(
            inputs.load_new_records(spark, data_dir, keep=["sending_facility"])
        ),
        lambda: known_people(
            inputs.load_existing_records(spark, data_dir)
        ).checkpointed(),
    )
    new = RecordSet.of(records)
    rule = WeightRule.from_records(new.records, existing.records, threshold=threshold)
    unmatched = unlinked_records(new, checkpoint(Resolver(rule).links(new, existing)))
    fallback_links = StoreResolver.on_keys(
        FallbackRule.like(rule), FALLBACK_KEYS
    ).links(unmatched, existing)

    reported_dobs = records.selectExpr(
        "sending_facility", "row_id", "dob AS reported_dob"
    ).distinct()
    stored_dobs = existing.records.selectExpr(
        "member.row_id AS existing_row_id", "dob AS stored_dob"
    ).distinct()
    dob_columns = col("reported_dob"), col("stored_dob")
    pairs = fallback_links.join(reported_dobs, "row_id").join(
        stored_dobs, "existing_row_id"
    )
    conflicts = pairs.filter(
        are_dates_compatible(*dob_columns) & ~equal_null(*dob_columns)
    )
    return conflicts.select(
        *reported_dobs.columns,
        *stored_dobs.columns,
        date_conflict_type(*dob_columns).alias("conflict"),
    )


def regroup(record_set: RecordSet, rule: WeightRule) -> DataFrame:
    """Run ``Resolver.groups`` on birth date and fallback pairs, without blocking on the placeholder birth date."""
    with_valid_dob = RecordSet(
        record_set.records.filter(col("dob") != date_literal(DEFAULT_BIRTH_DATE)),
        record_set.fields,
    )
    dob_edges, fallback_edges = run_concurrently(
        record_set.records.sparkSession,
        lambda: Resolver(rule).connections(with_valid_dob),
        lambda: Resolver.on_keys(FallbackRule.like(rule), FALLBACK_KEYS).connections(
            record_set
        ),
    )
    return Resolver(rule).groups(record_set, dob_edges.union(fallback_edges))


def rebuild_person_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Rerun entity resolution on all existing results and report whether each keeps its person id.

    Grouping ignores existing ids, so a person with multiple ids is merged and people who share an id are split.
    Each existing id is then assigned to at most one group. Saves every result's ``old_pid`` and ``new_pid`` to
    ``person_id_changes``, where a group that inherits no id gets a new one that no existing result uses.
    """
    out_dir = out_dir or new_scratch_path(spark, "rebuild")
    existing, id_prefix = run_concurrently(
        spark,
        lambda: known_people(inputs.load_existing_records(spark, data_dir, as_of=as_of))
        .checkpointed()
        .records,
        lambda: find_unused_prefix(
            read_table(spark, data_dir, "existing_labs", ["neg_pid"])
        ),
    )
    record_set = RecordSet(existing.withColumn("member", col("member.row_id")))
    groups = regroup(record_set, WeightRule.from_records(existing, threshold=threshold))
    old_ids = (
        existing.select("member.*")
        .groupBy("row_id")
        .agg(F.min("neg_pid").alias("old_pid"))
    )
    id_mapping = carry_over_ids(
        groups.selectExpr("member AS row_id", "group_id").join(old_ids, "row_id")
    )
    changes = id_mapping.withColumn(
        "new_pid", coalesce("kept_pid", concat(lit(id_prefix), "group_id"))
    )
    return datasets.save(changes, f"{out_dir}/person_id_changes").drop("new_pid")


JOBS = (link_across_birth_dates, birth_date_conflicts, rebuild_person_ids)
