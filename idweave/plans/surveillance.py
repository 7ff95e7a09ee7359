"""Surveillance metrics that use resolved person IDs to count distinct people tested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, lit, min_by, struct

from idweave.functions.dates import utc_week_start
from idweave.operators.copies import RecordSet
from idweave.operators.matching import DEFAULT_THRESHOLD, WeightRule
from idweave.operators.resolution import Resolver, known_people, with_person_ids
from idweave.plans import inputs
from idweave.runtime import checkpoint, run_concurrently

_TIMESTAMP_COLUMNS = ("collected_at", "received_at")


def count_people(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute ``n_people``, ``n_results`` and ``n_first_time`` per ``week_start`` and ``county``.

    Both inputs must have person IDs. Each result is deduplicated to its latest received record, preferring new
    records on ties. Each person is counted once per week, in the county of their earliest result that week. Both
    steps are aggregations, so skewed keys (such as a test patient with millions of results) are partially aggregated
    before each shuffle, and the final window sees only one row per person per week.
    """
    value_columns = ("neg_pid", "county", "collected_at")
    records = new_df.selectExpr(
        "row_id", *value_columns, "received_at", "0 AS age"
    ).union(existing_df.selectExpr("row_id", *value_columns, "received_at", "1"))
    nulls_last = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in value_columns
    )
    latest = expr(
        f"min(struct(-unix_micros(received_at), age, {nulls_last})) AS latest"
    )
    results = records.groupBy("row_id").agg(
        latest, F.max("received_at").alias("received_at")
    )

    tested_at = coalesce("latest.collected_at", "received_at")
    person_weeks = results.groupBy(
        "latest.neg_pid", utc_week_start(tested_at).alias("week_start")
    ).agg(
        min_by(coalesce("latest.county", lit("")), struct(tested_at, "row_id")).alias(
            "county"
        ),
        count("*").alias("n_results"),
    )
    flagged = person_weeks.selectExpr(
        "*", "week_start = min(week_start) OVER (PARTITION BY neg_pid) AS is_first"
    )
    return flagged.groupBy("week_start", "county").agg(
        count("*").alias("n_people"),
        F.sum("n_results").alias("n_results"),
        count_if("is_first").alias("n_first_time"),
    )


def people_tested_by_week(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count people tested, results and first tests per week and county, across existing and newly linked results."""
    new_df, existing_df = run_concurrently(
        spark,
        lambda: checkpoint(
            inputs.load_new_records(spark, data_dir, _TIMESTAMP_COLUMNS)
        ),
        lambda: checkpoint(
            inputs.load_existing_records(spark, data_dir, _TIMESTAMP_COLUMNS).filter(
                "neg_pid != ''"
            )
        ),
    )
    results = RecordSet.of(new_df)
    known = known_people(existing_df)
    resolver = Resolver(
        WeightRule.from_records(results.records, known.records, threshold=threshold)
    )
    return count_people(
        with_person_ids(new_df, resolver.assign_people(results, known)), existing_df
    )


JOBS = (people_tested_by_week,)
