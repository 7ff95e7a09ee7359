"""Column profiling: null counts, fill rates, cardinality and control totals."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, timestamp_micros, when

from idweave.functions.dates import format_utc_timestamp
from idweave.functions.text import NULL_TEXT
from idweave.operators.comparison import prepare_for_comparison
from idweave.runtime import create_small_table
from idweave.schema import LINK_FIELDS


def unpivot_fields(
    records: DataFrame, fields: Sequence[str] = LINK_FIELDS, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per record and field: the ``by`` columns, ``field_name`` and a string ``field_value``."""
    stack_args = ", ".join(f"'{name}', string(`{name}`)" for name in fields)
    return records.selectExpr(
        *by, f"stack({len(fields)}, {stack_args}) AS (field_name, field_value)"
    )


def distinct_value_counts(
    *dfs: DataFrame, fields: Sequence[str] = LINK_FIELDS
) -> dict[str, int]:
    """Count distinct values per field across all inputs. Missing counts as one value; empty input returns 1."""
    records = reduce(
        DataFrame.union, (prepare_for_comparison(df, (), fields) for df in dfs)
    )
    values = records.selectExpr(
        f"posexplode(array({', '.join(f'string({name})' for name in fields)}))"
    )
    counts = dict(values.distinct().groupBy("pos").count().collect())
    return {name: counts.get(position, 1) for position, name in enumerate(fields)}


def count_missing_values(
    records: DataFrame, fields: Sequence[str] = LINK_FIELDS, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_null``, ``n_empty``, ``n_null_text`` and ``n_present`` per group and ``field_name``."""
    return (
        unpivot_fields(records, fields, by)
        .groupBy(*by, "field_name")
        .agg(
            expr("count_if(field_value IS NULL) AS n_null"),
            expr("count_if(field_value = '') AS n_empty"),
            expr(f"count_if(field_value = '{NULL_TEXT}') AS n_null_text"),
            expr(f"count_if(field_value NOT IN ('', '{NULL_TEXT}')) AS n_present"),
        )
    )


def fill_rates(
    records: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``fill``, the fraction of non-missing values, per group and ``field_name``."""
    fill_rate_sql = "n_present / (n_null + n_empty + n_null_text + n_present) AS fill"
    return count_missing_values(records, fields, by).selectExpr(
        *by, "field_name", fill_rate_sql
    )


def compute_control_totals(
    records: DataFrame, fields: Sequence[str] = LINK_FIELDS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute control totals per group and ``field_name`` to detect lost or altered values in a copy of the table."""
    values = (
        unpivot_fields(records, fields, by)
        .groupBy(*by, "field_name", "field_value")
        .agg(count("*").alias("n"))
    )
    return values.groupBy(*by, "field_name").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(IF(field_value IS NULL, n, 0)) AS n_null"),
        expr("sum(IF(field_value = '', n, 0)) AS n_empty"),
        expr("count(field_value) AS n_distinct"),
        expr("sum(n * coalesce(length(field_value), 0)) AS n_chars"),
    )


def _typed_value_sql(name: str, data_type: str) -> str:
    """Build SQL for a column's name and value: a number for integers and timestamps, otherwise a string."""
    if data_type == "timestamp":
        return f"'{name}', unix_micros(`{name}`), string(NULL)"
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return f"'{name}', bigint(`{name}`), string(NULL)"
    return f"'{name}', bigint(NULL), string(`{name}`)"


def _format_min_max(stat: str) -> Column:
    timestamp = when(
        col("data_type") == "timestamp",
        format_utc_timestamp(timestamp_micros(f"{stat}_number")),
    )
    return coalesce(
        timestamp, col(f"{stat}_number").cast("string"), f"{stat}_text"
    ).alias(f"{stat}_value")


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile every column in one scan: its type, null, non-null and distinct counts, and min and max as strings.

    Integers and timestamps are ordered by value, all other types by their string representation.
    """
    stack_args = ", ".join(
        _typed_value_sql(name, data_type) for name, data_type in df.dtypes
    )
    values = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, number, text)"
    )
    value_counts = values.groupBy("column_name", "number", "text").agg(
        count("*").alias("n")
    )
    value_counts = value_counts.withColumn(
        "filled", expr("number IS NOT NULL OR text IS NOT NULL")
    )
    summary = value_counts.groupBy("column_name").agg(
        expr("sum(IF(filled, 0, n)) AS n_null"),
        expr("sum(IF(filled, n, 0)) AS n_filled"),
        expr("count_if(filled) AS n_distinct"),
        *(
            expr(f"{stat}({kind}) AS {stat}_{kind}")
            for stat in ("min", "max")
            for kind in ("number", "text")
        ),
    )
    count_cols = ["n_null", "n_filled", "n_distinct"]
    schema_df = create_small_table(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    column_stats = schema_df.join(summary, "column_name", "left").fillna(0, count_cols)
    return column_stats.select(
        *schema_df.columns, *count_cols, _format_min_max("min"), _format_min_max("max")
    )
