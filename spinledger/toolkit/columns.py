"""Add expensive columns so that they are evaluated only once per row.

Catalyst pushes a filter below a projection by inlining the projected expression, so a parse that
is both filtered on and selected would run more than once. A predicate cannot be pushed below the
generator that produces its input, and exploding a single-element array is the cheapest generator.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def with_computed(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add or replace a column, preventing downstream filters from re-evaluating its expression."""
    return df.withColumn(col_name, expr).withColumn(col_name, explode(array(col_name)))


def with_computed_non_null(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Apply `with_computed` and drop rows where the result is null."""
    return with_computed(df, col_name, expr).filter(col(col_name).isNotNull())
