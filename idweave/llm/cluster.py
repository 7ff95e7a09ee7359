"""Cluster utilities for the text operators: shipping code to executors and materializing tables durably."""

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from idweave.runtime import new_scratch_path
from idweave.sources.files import qualify_path, write_bytes

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors. No-op when run from an archive, already shipped by ``--py-files``."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a write finishes, instead of waiting for garbage collection.

    The setting is session-wide, so a concurrent job from another thread may have to recompute a stage.
    Only the caller that enabled it disables it, so overlapping uses never leave it enabled.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, so downstream reads can prune columns."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stored")
    with freeing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
