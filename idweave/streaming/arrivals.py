"""File stream sources and helpers for running streaming queries."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from idweave.schema import TABLES
from idweave.sources import datasets, files
from idweave.sources.tables import read_feed, table_path

REPLAY_BATCHES = 3

# There is no watermark, so state is unbounded. Spark's default state store would keep all of it on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Queries start one at a time because each temporarily changes the session config during startup.
_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` unordered micro-batches, for a backfill.

    A table with enough files is streamed in place. Otherwise its rows are first hash-partitioned, unchanged,
    into files under ``arrivals``, which are reused on restart.
    """
    df = read_feed(spark, data_dir, table)
    folder = table_path(data_dir, table)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        folder = _write_replay_files(df, f"{out_dir}/arrivals", n_batches)
        n_files = len(files.find(spark, folder, "*/*.parquet"))
    return read_parquet_stream(spark, folder, table, math.ceil(n_files / n_batches))


def _write_replay_files(df: DataFrame, path: str, n_partitions: int) -> str:
    spark = df.sparkSession
    if not datasets.is_saved(spark, path):
        partitioned_df = df.withColumn(
            "delivery", pmod(xxhash64(*df.columns), lit(n_partitions))
        )
        with datasets.new_version(spark, path) as folder:
            partitioned_df.write.partitionBy("delivery").parquet(folder)
    return datasets.current_version(spark, path)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    interval: str | None = None,
) -> None:
    """Pass each micro-batch of new or updated rows to ``process_batch``, resuming from the last checkpoint.

    Returns once all available files are processed. With a trigger ``interval`` such as ``"1 minute"``, keeps running.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{out_dir}/progress"
    )
    with _QUERY_START_LOCK, _default_state_store_settings(stream.sparkSession):
        query = writer.trigger(**trigger).foreachBatch(process_batch).start()
    query.awaitTermination()


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` not set on the session, for queries started within the context."""
    defaults = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)
