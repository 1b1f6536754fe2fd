"""Running aggregates and exact quantiles over groups of any size.

A window function processes a whole group in one task. This module instead splits each group into
*blocks*, contiguous ranges of the sort key. It computes one subtotal per block, accumulates the
subtotals, and then processes each block independently, seeded with the preceding blocks' aggregate.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, signum, sqrt, when

BLOCK = "block"
_BLOCKS_PER_TASK = 4


def with_quantile_blocks(
    df: DataFrame, order_col: str, num_blocks: int | None = None
) -> DataFrame:
    """Add `block` by bucketing the numeric `order_col` into ranges with similar row counts.

    The boundaries are quantiles computed in one pass over the column, so gaps and dense ranges do
    not unbalance the blocks. Defaults to a few blocks per shuffle partition.
    """
    if num_blocks is None:
        num_blocks = _BLOCKS_PER_TASK * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    boundaries = (
        sorted(set(df.approxQuantile(order_col, probabilities, 0.1 / num_blocks)))
        if probabilities
        else []
    )
    if not boundaries:
        return df.withColumn(BLOCK, lit(0))
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol=BLOCK
    ).transform(df)
    return bucketed_df.select(
        *df.columns, col(BLOCK).cast("int").alias(BLOCK, metadata={})
    )


def magnitude_block(value: Column) -> Column:
    """Return an integer's signed square root as its block ID, which requires no data scan.

    Values up to v fall into sqrt(v) blocks of about 2 * sqrt(v) distinct values each.
    """
    return (signum(value) * sqrt(F.abs(value.cast("double")))).cast("bigint")


def with_running_aggregate(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value_col: str,
    order_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative (`running`) and whole-group (`overall`) aggregates of `value_col`.

    `agg_func` must be `F.sum`, `F.min` or `F.max`. `order_col` must be non-null and unique within
    each group, and the `block` column must be non-decreasing in `order_col`.
    """
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_blocks = preceding_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = (
        df.groupBy(*keys, BLOCK)
        .agg(agg_func(value_col).alias("subtotal"))
        .select(
            *keys,
            BLOCK,
            agg_func("subtotal").over(preceding_blocks).alias(value_col),
            agg_func("subtotal").over(all_blocks).alias("overall"),
        )
    )
    # A seed row has a null `order_col`, so it sorts first in its block.
    running_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                "running": agg_func(value_col).over(running_window),
                "overall": F.max("overall").over(running_window),
            }
        )
        .filter(col(order_col).isNotNull())
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value whose cumulative count reaches `percent` of its group.

    Expects rows where `with_running_aggregate` has summed the counts of the distinct values.
    """
    reaches_percentile = (col("running") > 0) & (
        col("running") * 100 >= col("overall") * percent
    )
    return F.min(when(reaches_percentile, col(value_col)))
