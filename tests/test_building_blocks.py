"""Test that skew-resistant primitives match their single-task equivalents."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from spinledger.toolkit import joins, ordered, ranking
from tests.support import get_executed_plan, collect_sorted_rows, settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def values(spark):
    """Return rows with a null key, a hot key, and a sort column with dense and sparse ranges."""
    rng = random.Random(3)
    positions = [
        *range(1000),
        *(sign * 3**power for sign in (-1, 1) for power in range(8, 39)),
    ]
    keys = [None, "a", "b", "b"]
    rows = [
        (rng.choice(keys), pos, rng.choice([None, -5, pos % 97])) for pos in positions
    ]
    return spark.createDataFrame(rows, "key STRING, at BIGINT, value BIGINT")


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
@pytest.mark.parametrize("blocks", ["equal", "magnitude"])
def test_running_aggregate_matches_window_function(values, aggregate, blocks):
    if blocks == "equal":
        blocked_df = ordered.with_quantile_blocks(values, "at")
    else:
        blocked_df = values.withColumn(
            ordered.BLOCK, ordered.magnitude_block(col("at"))
        )
    window = Window.partitionBy("key")
    expected = values.select(
        "at",
        aggregate("value").over(window.orderBy("at")),
        aggregate("value").over(window),
    )
    actual = ordered.with_running_aggregate(
        blocked_df, aggregate, "value", "at", ["key"]
    )
    assert collect_sorted_rows(
        actual, "at", "running", "overall"
    ) == collect_sorted_rows(expected)


def test_quantile_blocks_are_balanced_on_skewed_values(values):
    sizes = (
        ordered.with_quantile_blocks(values, "at", 10)
        .groupBy(ordered.BLOCK)
        .count()
        .collect()
    )
    assert len(sizes) == 10 and max(row["count"] for row in sizes) < 135


def test_row_numbers_are_consecutive_across_partitions(spark, values):
    with settings(spark, NO_COALESCING):
        actual = collect_sorted_rows(
            ranking.with_row_numbers(values, [desc("at")]), "pos", "at"
        )
    assert actual == list(
        enumerate(sorted((value for _, value in actual), reverse=True), start=1)
    )
    assert len(actual) == values.count()


def test_tiled_self_join_emits_each_pair_once(spark):
    groups = {"large": range(23), "small": [1, 2], "single": [5]}
    rows = [(key, member) for key, members in groups.items() for member in members]
    df = spark.createDataFrame(rows, "key STRING, member INT")
    pairs_df = joins.matches_within(df, "key", "member", tile_size=4)
    expected = [
        pair
        for members in groups.values()
        for pair in itertools.combinations(members, 2)
    ]
    assert sorted((row.a.member, row.b.member) for row in pairs_df.collect()) == sorted(
        expected
    )


def test_lookup_join_is_null_safe_and_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, skew_join_conf):
        df = spark.range(60_000, numPartitions=8).selectExpr(
            "id", "if(id % 3 = 0, NULL, id) key"
        )
        joined_df = joins.lookup_join(df, df.groupBy("key").count(), "key")
        assert {row["count"] for row in joined_df.collect()} == {1, 20_000}
    assert "skew=true" in get_executed_plan(joined_df)
