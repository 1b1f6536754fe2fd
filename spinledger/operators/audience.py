"""Audience size estimates from HyperLogLog sketches, which can be stored by month and merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    trunc,
)

# 2**14 registers give a standard error of 0.8%. Estimates for small audiences are nearly exact.
SKETCH_BITS = 14


def build_monthly_sketches(plays: DataFrame) -> DataFrame:
    """Return the play count and a distinct-listener sketch per artist and `month` (YYYY-MM)."""
    month_start = trunc(col("played_at").cast("date"), "month")
    return (
        plays.groupBy("artist_name", month_start.alias("month"))
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("listener_id", SKETCH_BITS).alias("listeners"),
        )
        .withColumn("month", substring(col("month").cast("string"), 1, 7))
    )


def estimate_audience_between(
    sketches: DataFrame, first_month: str = "0001-01", last_month: str = "9999-12"
) -> DataFrame:
    """Return each artist's plays and estimated listeners over an inclusive range of months."""
    return (
        sketches.filter(col("month").between(first_month, last_month))
        .groupBy("artist_name")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias(
                "estimated_listeners"
            ),
        )
    )


def audience_by_period(sketches: DataFrame) -> DataFrame:
    """Return each artist's plays and estimated listeners per month and overall (period `all`)."""
    monthly = sketches.select(
        "artist_name",
        col("month").alias("period_key"),
        "plays",
        hll_sketch_estimate("listeners").alias("estimated_listeners"),
    )
    return monthly.unionByName(
        estimate_audience_between(sketches).withColumn("period_key", lit("all"))
    )
