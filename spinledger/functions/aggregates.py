"""Aggregates that support map-side partial aggregation, unlike a filter and join or a window."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when


def sum_where(value_col: str, condition: Column) -> Column:
    """Sum `value_col` over the rows matching `condition`, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))


def first_by(value_col: str, *order_by: str | Column) -> Column:
    """Return `value_col` from the first row when sorted ascending by `order_by`."""
    return min_by(value_col, struct(*order_by))
