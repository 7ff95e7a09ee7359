"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from idweave.schema import TABLES, require_columns
from idweave.sources.files import row_group_sizes

# Below this row count, repartitioning costs more than it saves.
_REPARTITION_MIN_ROWS = 5000


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema, optionally selecting only ``columns``.

    The Parquet footer schema is validated first, because Spark would silently fill missing columns with nulls.
    """
    declared_schema = TABLES[name]
    schema = StructType(
        [declared_schema[column] for column in columns or declared_schema.names]
    )
    path = table_path(data_dir, name)
    require_columns(spark.read.parquet(path), schema.names, name)
    return spark.read.schema(schema).parquet(path)


def read_feed(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a table like ``read_table``, with enough parallelism for expensive per-row processing.

    Each row group is read by one task, so a single file with few row groups is repartitioned. Nothing else is shuffled.
    """
    feed = read_table(spark, data_dir, name, columns)
    row_groups = row_group_sizes(spark, table_path(data_dir, name))
    n_cores = spark.sparkContext.defaultParallelism
    if sum(row_groups) >= _REPARTITION_MIN_ROWS and 2 * len(row_groups) <= n_cores:
        return feed.repartition(n_cores)
    return feed
