"""Backtest the link rule on existing results with known person ids."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, unix_micros

from idweave.operators.copies import RecordSet
from idweave.operators.lookup import lookup
from idweave.operators.matching import WeightRule
from idweave.operators.resolution import Resolver, known_people
from idweave.plans import inputs
from idweave.runtime import checkpoint, create_small_table

THRESHOLDS = (10, 20, 30, 40, 50, 60)


def _find_best_links(recent: RecordSet, historical: RecordSet) -> DataFrame:
    """Find each recent result's best link at the lowest threshold and flag whether its person is in ``historical``."""
    rule = WeightRule.from_records(
        recent.records, historical.records, threshold=min(THRESHOLDS)
    )
    matches = Resolver(rule).best_matches(recent, historical)
    links = checkpoint(
        matches.selectExpr(
            "member.neg_pid", "match.neg_pid = member.neg_pid AS is_right", "score"
        )
    )
    known_person_ids = historical.records.selectExpr(
        "member.neg_pid", "true AS is_returning"
    ).distinct()
    return lookup(links, known_person_ids, ["neg_pid"], "left")


def backtest_linkage(spark: SparkSession, data_dir: str, n_days: int = 28) -> DataFrame:
    """Relink the last ``n_days`` of existing results to earlier ones and report precision and recall.

    This evaluates the rule on a realistic mix of records, whereas reviewed pairs are biased towards hard cases.
    Returns one row per threshold: ``n_returning`` counts results of a previously seen person, ``n_linked`` those
    that are linked, and ``n_right`` those linked to the correct person id. The stored ids also contain errors,
    so both metrics tend to be underestimated.
    """
    records = checkpoint(
        inputs.load_existing_records(spark, data_dir, keep=["received_at"]).filter(
            "neg_pid != ''"
        )
    )
    received_micros = unix_micros("received_at")
    latest_micros = records.agg(F.max(received_micros)).first()[0] or 0
    is_recent = received_micros > latest_micros - timedelta(days=n_days) // timedelta(
        microseconds=1
    )

    # A result's best link is the same at every threshold it meets, so one join covers all thresholds.
    links = _find_best_links(
        known_people(records.filter(is_recent)),
        known_people(records.filter(~is_recent)),
    )
    links_by_threshold = links.withColumn("threshold", explode(lit(list(THRESHOLDS))))
    counts = links_by_threshold.groupBy("threshold").agg(
        expr("count(*) AS n_results"),
        expr("count_if(is_returning) AS n_returning"),
        expr("count_if(score >= threshold) AS n_linked"),
        expr("count_if(score >= threshold AND is_right) AS n_right"),
    )
    thresholds = create_small_table(
        spark, [(threshold,) for threshold in THRESHOLDS], "threshold int"
    )
    report = thresholds.join(counts, "threshold", "left").fillna(0)
    return report.selectExpr(
        "*",
        "try_divide(n_right, n_linked) AS link_precision",
        "try_divide(n_right, n_returning) AS link_recall",
    )


JOBS = (backtest_linkage,)
