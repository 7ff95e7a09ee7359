"""Jobs that ingest delivered files and prepare raw feeds for record linkage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, when

from idweave.functions.barriers import with_pushdown_barrier
from idweave.functions.dates import AS_OF_DATE
from idweave.operators.ordering import with_row_number
from idweave.plans import inputs
from idweave.runtime import new_scratch_path
from idweave.schema import LINK_FIELDS
from idweave.sources import datasets, lab_files
from idweave.sources.tables import read_table


def ingest_lab_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the delivered CSV files into a typed table with one row and ``status`` per line.

    The files are restored from their archived lines to ``delivered``. In the ``lab_lines`` dataset, valid lines are
    written to ``lab_results``; the rest go to ``quarantine`` with their raw text so the sender can correct them.
    """
    out_dir = out_dir or new_scratch_path(spark, "ingest")
    lines = read_table(spark, data_dir, "lab_file_lines")
    with datasets.new_version(spark, f"{out_dir}/delivered") as delivered_dir:
        lab_files.write_lab_files(lines, delivered_dir)

    is_valid = col("status") == "ok"
    parsed = lab_files.read_restored_files(spark, delivered_dir).select(
        "file_name",
        "status",
        *lab_files.RESULT_SCHEMA.names,
        when(~is_valid, col("line_text")).alias("line_text"),
    )
    target_table = when(is_valid, "lab_results").otherwise("quarantine")
    return datasets.save_tables(parsed, target_table, f"{out_dir}/lab_lines").drop(
        "line_text"
    )


def prepare_new_labs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Save linkage records for new results as ``prepared_new``, excluding those with missing or placeholder names."""
    out_dir = out_dir or new_scratch_path(spark, "prepare")
    return datasets.save(
        inputs.load_new_records(spark, data_dir, as_of=as_of), f"{out_dir}/prepared_new"
    )


def prepare_existing_labs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Save linkage records for the existing results eligible for linking as ``prepared_existing``."""
    out_dir = out_dir or new_scratch_path(spark, "prepare")
    return datasets.save(
        inputs.load_existing_records(spark, data_dir, as_of=as_of),
        f"{out_dir}/prepared_existing",
    )


def prepare_registry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Save linkage records for all registry cases as ``prepared_registry``."""
    out_dir = out_dir or new_scratch_path(spark, "prepare")
    return datasets.save(
        inputs.load_registry_records(spark, data_dir, as_of=as_of),
        f"{out_dir}/prepared_registry",
    )


def drop_missing_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry records with a usable birth date, which blocking requires."""
    records = inputs.load_registry_records(spark, data_dir).withColumn(
        "dob", with_pushdown_barrier(col("dob"))
    )
    return records.filter("dob IS NOT NULL").select("row_id", *LINK_FIELDS)


def stack_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned labs and the prepared registry; columns missing from a feed are null."""
    return inputs.load_combined_records(spark, data_dir)


def sort_new_labs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sort new results by message and result id, save them as ``sorted_new`` and return their row numbers."""
    out_dir = out_dir or new_scratch_path(spark, "sort")
    sort_keys = [asc_nulls_last("msh_id"), asc_nulls_last("obx_id")]
    sorted_labs, _ = with_row_number(
        read_table(spark, data_dir, "new_labs"), sort_keys, "sort_no"
    )
    return datasets.save(sorted_labs, f"{out_dir}/sorted_new").select(
        "sort_no", "msh_id", "obx_id"
    )


JOBS = (
    ingest_lab_files,
    prepare_new_labs,
    prepare_existing_labs,
    prepare_registry,
    drop_missing_birth_dates,
    stack_feeds,
    sort_new_labs,
)
