"""Data quality checks to run before linkage or training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, try_divide

from idweave.functions.dates import date_literal
from idweave.operators import feeds, profiling
from idweave.operators.comparison import prepare_for_comparison
from idweave.operators.copies import with_profile
from idweave.operators.key_trials import evaluate_blocking_keys
from idweave.operators.standardize import with_birth_date, with_names
from idweave.plans import inputs
from idweave.runtime import checkpoint, create_small_table
from idweave.schema import ATTRIBUTES, DEFAULT_BIRTH_DATE
from idweave.sources.tables import read_feed, read_table, table_path

CANDIDATE_BLOCKING_KEYS = (
    ("dob",),
    ("dob", "lastname_sdx"),
    ("birth_year", "firstname_sdx", "lastname_sdx"),
    ("phonenumber", "firstname_sdx"),
)

LINK_MODEL_SIDES = ("link_1", "link_2")


def _count_attrition(df: DataFrame, keep_condition: Column) -> DataFrame:
    is_default = col("dob") == date_literal(DEFAULT_BIRTH_DATE)
    return df.select(
        keep_condition.alias("kept"), is_default.alias("is_default")
    ).selectExpr(
        "count(*) AS n_read",
        "count_if(kept IS NOT TRUE) AS n_dropped",
        "count_if(kept AND is_default IS NULL) AS n_without_dob",
        "count_if(kept AND is_default) AS n_default_dob",
        "count_if(kept AND NOT is_default) AS n_other_dob",
    )


def feed_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's rows by outcome: filtered out, or kept with a missing, default or real birth date."""
    new = with_birth_date(
        feeds.with_rejection_reason(with_names(read_feed(spark, data_dir, "new_labs")))
    )
    existing = with_birth_date(read_feed(spark, data_dir, "existing_labs"))
    counts_by_feed = {
        "new": _count_attrition(new, col("reason").isNull()),
        "existing": _count_attrition(existing, feeds.has_linkable_person()),
        "registry": _count_attrition(
            inputs.load_registry_records(spark, data_dir), lit(True)
        ),
    }
    return feeds.union_with_source(counts_by_feed, "feed")


def repeated_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate result ids. A single version of the attributes indicates resends; several indicate corrections."""
    raw = {
        "new": read_feed(spark, data_dir, "new_labs"),
        "existing": read_feed(spark, data_dir, "existing_labs"),
    }
    # Group by a fingerprint of the attributes to avoid shuffling wide rows.
    results = with_profile(
        feeds.with_row_id(feeds.union_with_source(raw, "feed")), ATTRIBUTES
    )
    versions = results.groupBy("row_id", "profile").agg(
        count_if(col("feed") == "new").alias("n_new"),
        count_if(col("feed") == "existing").alias("n_existing"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    id_stats = versions.groupBy("row_id").agg(
        F.sum("n_new").alias("n_new"),
        F.sum("n_existing").alias("n_existing"),
        count("*").alias("n_versions"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )
    return id_stats.filter("n_new + n_existing > 1")


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each link field's missing values by representation in the cleaned labs and prior training records."""
    labs = read_table(spark, data_dir, "clean_labs").withColumn("data_set", lit("labs"))
    prior = read_table(spark, data_dir, "prior_records").withColumnRenamed(
        "record_set", "data_set"
    )
    prior = prior.filter(col("data_set").isin(*inputs.PRIOR_RECORD_SETS))
    return profiling.count_missing_values(
        labs.unionByName(prior, allowMissingColumns=True), by=["data_set"]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the existing results: data type, completeness, distinct count and range."""
    return profiling.describe_columns(read_feed(spark, data_dir, "existing_labs"))


def field_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link field's average value frequency (the default u-probability) per dataset."""
    tables = {
        "labs": read_table(spark, data_dir, "clean_labs"),
        "registry": inputs.load_registry_records(spark, data_dir),
    }
    values = profiling.unpivot_fields(
        prepare_for_comparison(feeds.union_with_source(tables, "feed"), keep=["feed"]),
        by=["feed"],
    )
    # Flag the sources of each value so that all three distinct counts share one shuffle of the values.
    occurrences = values.groupBy("field_name", "field_value").agg(
        bool_or(col("feed") == "labs").alias("in_labs"),
        bool_or(col("feed") == "registry").alias("in_registry"),
    )
    counts = occurrences.groupBy("field_name").agg(
        count_if("in_labs").alias("labs"),
        count_if("in_registry").alias("registry"),
        count("*").alias("combined"),
    )
    return (
        counts.unpivot(
            "field_name", ["labs", "registry", "combined"], "data_set", "n_distinct"
        )
        .filter("n_distinct > 0")
        .selectExpr(
            "data_set", "field_name", "n_distinct", "1 / n_distinct AS frequency"
        )
    )


def audit_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema and fill rate drift between the cleaned labs and each side of the prior link model."""
    # Read without a declared schema to see which columns the files actually contain.
    new = spark.read.parquet(table_path(data_dir, "clean_labs")).drop("record_set")
    prior = spark.read.parquet(table_path(data_dir, "prior_records")).filter(
        col("record_set").isin(*LINK_MODEL_SIDES)
    )
    prior_columns = prior.drop("record_set").columns

    presence = [
        (side, name, name in new.columns, name in prior_columns)
        for side in LINK_MODEL_SIDES
        for name in dict.fromkeys(new.columns + prior_columns)
    ]
    columns = create_small_table(
        spark,
        presence,
        "record_set string, column_name string, in_new boolean, in_prior boolean",
    )
    new_fill = profiling.fill_rates(new, new.columns)
    prior_fill = profiling.fill_rates(prior, prior_columns, by=["record_set"])
    return (
        columns.join(new_fill.toDF("column_name", "new_fill"), "column_name", "left")
        .join(
            prior_fill.toDF("record_set", "column_name", "prior_fill"),
            ["record_set", "column_name"],
            "left",
        )
        .selectExpr(
            *columns.columns,
            "new_fill",
            "prior_fill",
            "new_fill - prior_fill AS fill_change"
        )
    )


def block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a linkage run's candidate pairs per birth date to identify oversized blocks."""
    tables = {
        "new": inputs.load_new_records(spark, data_dir),
        "existing": inputs.load_existing_records(spark, data_dir),
    }
    records = feeds.union_with_source(tables, "feed")
    counts = records.groupBy("dob").agg(
        count_if(col("feed") == "new").alias("n_new"),
        count_if(col("feed") == "existing").alias("n_existing"),
    )
    blocks = (
        checkpoint(counts)
        .filter("dob IS NOT NULL")
        .selectExpr(
            "*",
            "n_new * n_existing AS link_pairs",
            "n_new * (n_new - 1) DIV 2 AS dedup_pairs",
        )
    )
    n_pairs = expr("double(link_pairs) + dedup_pairs")
    return blocks.withColumn(
        "pair_share", try_divide(n_pairs, blocks.agg(F.sum(n_pairs)).scalar())
    )


def blocking_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pair count and pair recall of each candidate blocking key on the existing results."""
    return evaluate_blocking_keys(
        inputs.load_existing_records(spark, data_dir),
        CANDIDATE_BLOCKING_KEYS,
        person="neg_pid",
    )


JOBS = (
    feed_attrition,
    repeated_row_ids,
    missing_value_counts,
    column_profile,
    field_frequencies,
    audit_model_inputs,
    block_sizes,
    blocking_key_report,
)
