"""Top-k selection and global row numbering without sorting all rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from spinledger.toolkit.scratch import materialize

Order = Sequence[Column | str]

# Larger limits use range-partitioned row numbering, since a top-k finishes in a single task.
_MAX_TOP_K = 10_000


def top_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first `limit` rows with a 1-based `pos`. As in a slice, -k drops the last k."""
    if 0 <= limit <= _MAX_TOP_K:
        position = row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return df.orderBy(*order_by).limit(limit).withColumn("pos", position)
    ranked_df = with_row_numbers(df, order_by)
    max_position = limit if limit > 0 else ranked_df.select(count("*")).scalar() + limit
    return ranked_df.filter(col("pos") <= max_position)


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group with a 1-based `pos`.

    Spark also applies the limit in each task before the shuffle, so a large group shuffles at
    most `limit` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn("pos", position).filter(col("pos") <= limit)
    return top_df.withColumn("pos", col("pos").cast("bigint"))


def with_row_numbers(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a global 1-based row number, `pos`, using an offset for each sorted range partition."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"range_no": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum(count("*")).over(Window.orderBy("range_no"))
    offsets = sorted_df.groupBy("range_no").agg(
        (cumulative_count - F.max("serial")).alias("shift")
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    joined_df = sorted_df.join(broadcast(offsets), "range_no")
    return joined_df.select(*df.columns, (col("serial") + col("shift")).alias("pos"))
