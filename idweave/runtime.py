"""Spark runtime utilities: shared scratch space, checkpointing, size-checked broadcasts and concurrent steps."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="idweave-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/idweave/{label}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to the shared directory so that it survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def stage(table: DataFrame, partition_by: str) -> DataFrame:
    """Materialize ``table`` as partitioned Parquet. Use instead of ``checkpoint`` to read one partition at a time."""
    staging_dir = new_scratch_path(table.sparkSession, "stage")
    table.write.partitionBy(partition_by).parquet(staging_dir)
    return table.sparkSession.read.schema(table.schema).parquet(staging_dir)


def fits_broadcast(n_rows: int, row_bytes: int = 64) -> bool:
    """Return whether a table fits the broadcast limit, given upper bounds on its row count and row size."""
    return n_rows * row_bytes <= BROADCAST_LIMIT_BYTES


class BroadcastBudget:
    """Caps the cumulative size of a series of broadcasts at the limit for a single broadcast."""

    def __init__(self) -> None:
        self._spent = 0

    def claim(self, n_bytes: int) -> bool:
        """Reserve ``n_bytes`` if the remaining budget allows it, and return whether the reservation succeeded."""
        within_budget = fits_broadcast(1, self._spent + n_bytes)
        if within_budget:
            self._spent += n_bytes
        return within_budget


def broadcast_if_small(table: DataFrame, n_rows: int, row_bytes: int = 64) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` rows fit the broadcast limit, and a sort-merge join otherwise."""
    return (
        broadcast(table) if fits_broadcast(n_rows, row_bytes) else table.hint("merge")
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small parameter DataFrame, using Arrow so that the plan needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently to keep executors busy, and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(1, min(len(steps), 8))) as pool:
        futures = [pool.submit(wrap_target(step)) for step in steps]
        return [future.result() for future in futures]
