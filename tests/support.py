"""Test helpers for running SQL on DuckDB and comparing tables."""

import math
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from idweave.schema import TABLES


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def sql_rows(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
):
    """Assert that both inputs have the same columns and rows, including duplicates and ignoring row order."""
    actual, expected = (
        rows_of(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        return [
            (row[name] is None, row[name])
            for name in sorted(row, key=lambda name: name in float_columns)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        within_tolerance = {
            name: expected_row[name]
            for name in float_columns
            if None not in (actual_row[name], expected_row[name])
            and math.isclose(actual_row[name], expected_row[name], abs_tol=tolerance)
        }
        assert {**actual_row, **within_tolerance} == expected_row


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and return the number of rows read, written and shuffled, from Spark's task metrics."""

    def get_finished_stages() -> list:
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(None, False, False, no_quantiles, [])
        return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages))

    context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    last_stage_id = max(
        (stage.stageId() for stage in get_finished_stages()), default=-1
    )
    action()
    totals = Counter()
    for stage in get_finished_stages():
        if stage.stageId() > last_stage_id:
            totals.update(read=stage.inputRecords(), written=stage.outputRecords())
            totals.update(shuffled=stage.shuffleWriteRecords())
    return totals
