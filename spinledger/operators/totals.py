"""Partial aggregates (`plays`, `total_ms` and `first_seq`) that can be merged in any order.

Map-side aggregation prevents skew from popular artists, and a streaming job can merge each batch's
totals into its stored totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, grouping, lit

from spinledger.toolkit.ranking import top_rows_per_group


def to_partial_totals(events: DataFrame, *keys: str | Column) -> DataFrame:
    """Convert each event to a partial total with a play count of 1, its duration and its `seq`."""
    return events.select(
        *keys,
        lit(1).cast("bigint").alias("plays"),
        col("duration_ms").alias("total_ms"),
        col("seq").alias("first_seq"),
    )


def merge_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Combine partial totals into one row per key."""
    return totals.groupBy(*keys).agg(*_merge_aggregates())


def totals_by(events: DataFrame, *keys: str) -> DataFrame:
    """Aggregate events into totals per key. Null and empty keys each form their own group."""
    return merge_totals(to_partial_totals(events, *keys), *keys)


def with_group_totals(
    totals: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Merge totals per group member and add a subtotal row per group, flagged by `is_total`.

    A single aggregation computes both, so it supports streaming and shares need no join.
    """
    grouped = totals.groupingSets([[*keys, member_col], [*keys]], *keys, member_col)
    return grouped.agg(
        (grouping(member_col) == 1).alias("is_total"), *_merge_aggregates()
    )


def most_played_order() -> list[Column]:
    """Return the sort order for all charts: plays descending, then earliest `first_seq`."""
    return [desc("plays"), asc("first_seq")]


def top_members_with_total(
    totals: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the most played members from `with_group_totals`, with `pos` and the group `total`."""
    top_rows = top_rows_per_group(
        totals, keys, [desc("is_total"), *most_played_order()], limit + 1
    )
    return (
        top_rows.withColumn("total", F.max("plays").over(Window.partitionBy(*keys)))
        .filter(~col("is_total"))
        .withColumn("pos", col("pos") - 1)
        .drop("is_total")
    )


def _merge_aggregates() -> list[Column]:
    return [
        F.sum("plays").alias("plays"),
        F.sum("total_ms").alias("total_ms"),
        F.min("first_seq").alias("first_seq"),
    ]
