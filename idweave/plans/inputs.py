"""Load the input DataFrames shared by the jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idweave.functions.dates import AS_OF_DATE
from idweave.operators import feeds
from idweave.operators.comparison import prepare_for_comparison
from idweave.operators.labels import labelled_pairs
from idweave.operators.standardize import with_birth_parts
from idweave.runtime import checkpoint
from idweave.schema import BIRTH_PARTS, LINK_FIELDS, RESULT_IDS
from idweave.sources.tables import read_feed, read_table

PRIOR_RECORD_SETS = ("link_1", "link_2", "names")


def load_new_records(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = (),
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Load and prepare the new lab results."""
    feed = read_feed(spark, data_dir, "new_labs", (*feeds.NEW_FEED_COLUMNS, *keep))
    return feeds.prepare_new(feed, keep, as_of)


def load_existing_records(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = (),
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Load and prepare the existing lab results."""
    feed = read_feed(
        spark, data_dir, "existing_labs", (*feeds.EXISTING_FEED_COLUMNS, *keep)
    )
    return feeds.prepare_existing(feed, keep, as_of)


def load_registry_records(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Load and prepare the registry cases."""
    cases = read_feed(spark, data_dir, "registry_cases")
    return feeds.prepare_cases(
        cases, read_table(spark, data_dir, "county_codes"), as_of
    )


def load_combined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned labs and prepared registry cases, keyed by ``feed`` and ``row_id``."""
    labs = with_birth_parts(read_table(spark, data_dir, "clean_labs"))
    combined = feeds.union_with_source(
        {"lab": labs, "registry": load_registry_records(spark, data_dir)}, "feed"
    )
    return combined.select(
        "feed", "row_id", *RESULT_IDS, *LINK_FIELDS, *BIRTH_PARTS, "received_at"
    )


def load_comparable_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned labs and prepare them for pairwise comparison."""
    return prepare_for_comparison(
        read_table(spark, data_dir, "clean_labs", ("row_id", *LINK_FIELDS))
    )


def load_comparable_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry for pairwise comparison, checkpointed because pair generation reads it several times."""
    return checkpoint(prepare_for_comparison(load_registry_records(spark, data_dir)))


def load_comparable_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labs and registry for pairwise comparison. ``row_id`` is a (feed, id) struct, so labs sort first."""
    sources = {
        "lab": load_comparable_labs(spark, data_dir),
        "registry": load_comparable_registry(spark, data_dir),
    }
    return feeds.union_with_source(sources, "feed").selectExpr(
        "struct(feed, row_id AS id) AS row_id", *LINK_FIELDS
    )


def load_labelled_lab_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candidate pairs of cleaned labs labelled by clerical review, with the fields of both records."""
    return labelled_pairs(
        load_comparable_labs(spark, data_dir),
        read_table(spark, data_dir, "pair_reviews"),
    )
