"""Versioned datasets with crash-safe writes.

A dataset is a directory of numbered versions. Each write creates a new version and commits it by writing a marker
file last; readers use the latest committed version. Partial writes are never visible, nothing is overwritten or
deleted, and no rename is needed (renames are not atomic on object stores). Only one writer at a time is supported
per dataset.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from idweave.sources import files

log = logging.getLogger(__name__)

_VERSION_GLOB = "v" + "[0-9]" * 6
_COMPLETE = "_COMPLETE"

# Multiline CSV files are not splittable, so cap their size. This is also just under the spreadsheet row limit.
_CSV_ROWS_PER_FILE = 1_000_000

# Write null as an empty field and the empty string as "", so no null sentinel can collide with a real value.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the directory for the next version, and commit it if no exception is raised."""
    existing_versions = files.find(spark, path, _VERSION_GLOB)
    version = int(existing_versions[-1][1:]) + 1 if existing_versions else 1
    version_dir = f"{path}/v{version:06d}"
    yield version_dir
    files.write_json(spark, f"{version_dir}/{_COMPLETE}", {"version": version})
    log.info("Saved %s", version_dir)


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the directories of the dataset's committed versions, oldest first."""
    markers = files.find(spark, path, f"{_VERSION_GLOB}/{_COMPLETE}")
    return [f"{path}/{marker.removesuffix(f'/{_COMPLETE}')}" for marker in markers]


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether the dataset has a committed version."""
    return bool(list_versions(spark, path))


def current_version(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version."""
    versions = list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"No completely written data set at {path}")
    return versions[-1]


def current_versions(spark: SparkSession, parent: str) -> dict[str, str]:
    """Map the name of each saved dataset directly under ``parent`` to its ``current_version``, in sorted order."""
    markers = (
        marker.split("/")
        for marker in files.find(spark, parent, f"*/{_VERSION_GLOB}/{_COMPLETE}")
    )
    return {name: f"{parent}/{name}/{version}" for name, version, _ in markers}


def save(table: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet version and return a DataFrame backed by the written files."""
    spark = table.sparkSession
    with new_version(spark, path) as version_dir:
        table.write.parquet(version_dir)
    return spark.read.schema(table.schema).parquet(version_dir)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a Parquet dataset."""
    return spark.read.parquet(current_version(spark, path))


def save_tables(df: DataFrame, table_name: Column, path: str) -> DataFrame:
    """Write multiple tables in one pass as a single version partitioned by ``table_name``, and read all rows back."""
    spark = df.sparkSession
    tagged_df = df.withColumn("table", table_name)
    with new_version(spark, path) as version_dir:
        tagged_df.write.partitionBy("table").parquet(version_dir)
        files.write_json(
            spark, f"{version_dir}/_schema.json", tagged_df.schema.jsonValue()
        )
    return spark.read.schema(tagged_df.schema).parquet(version_dir).drop("table")


def load_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table written by ``save_tables``, scanning only its partition. A missing partition reads as empty."""
    version_dir = current_version(spark, path)
    schema = StructType.fromJson(files.read_json(spark, f"{version_dir}/_schema.json"))
    return (
        spark.read.schema(schema)
        .parquet(version_dir)
        .filter(col("table") == name)
        .drop("table")
    )


def save_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the dataset if it has a committed version; otherwise build and save it."""
    if is_saved(spark, path):
        log.info("Reusing %s", path)
        return load(spark, path)
    return save(build(), path)


def save_csv(table: DataFrame, path: str) -> None:
    """Write a new version as CSV with a header row. Values round-trip losslessly through ``load_csv``."""
    with new_version(table.sparkSession, path) as version_dir:
        table.write.options(maxRecordsPerFile=_CSV_ROWS_PER_FILE, **_CSV_DIALECT).csv(
            version_dir, lineSep="\n"
        )


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current version of a CSV dataset, failing if it does not match ``schema``."""
    # Spark reads "" as null unless nullValue is set to a string that never occurs in the data.
    reader = spark.read.schema(schema).options(
        nullValue=uuid.uuid4().hex, **_CSV_DIALECT
    )
    return reader.csv(
        current_version(spark, path),
        lineSep="\n",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def save_value(spark: SparkSession, path: str, value: Any, name: str = "value") -> None:
    """Write a new version containing a single small value as JSON."""
    with new_version(spark, path) as version_dir:
        files.write_json(spark, f"{version_dir}/{name}.json", value)


def load_value(spark: SparkSession, path: str, name: str = "value") -> Any:
    """Read the current version of a value written by ``save_value``."""
    return files.read_json(spark, f"{current_version(spark, path)}/{name}.json")


def pin_settings(
    spark: SparkSession, out_dir: str, settings: Mapping, name: str = "settings"
) -> None:
    """Persist the settings of a resumable run or named step, and raise ``ValueError`` if they differ on resume."""
    path = f"{out_dir}/{name}"
    if not is_saved(spark, path):
        save_value(spark, path, settings, "settings")
        return
    pinned = load_value(spark, path, "settings")
    if pinned != settings:
        raise ValueError(
            f"{out_dir} holds a run with {pinned}; use another folder for {settings}"
        )
