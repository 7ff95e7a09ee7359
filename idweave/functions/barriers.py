"""Optimization barriers for Catalyst query plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so downstream filters read the projected column instead of recomputing it.

    Catalyst pushes a filter through a projection by inlining the projected expression into each predicate.
    That repeats the work per row and, for an expression over many columns, makes constraint inference take
    exponential time. Catalyst does not inline through generators, so the value is wrapped in one.
    """
    return explode(array(value))


def in_new_method(table: DataFrame) -> DataFrame:
    """Return the same rows, forcing downstream operators into a separate generated method.

    Whole-stage codegen fuses consecutive projections into one Java method, and the JVM does not JIT-compile methods
    over 8,000 bytes. A generator over a constant starts a new method without blocking pruning or pushdown.
    """
    return table.withColumn("_cut", with_pushdown_barrier(lit(0))).drop("_cut")
