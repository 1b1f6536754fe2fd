"""Joins that stay parallel when the join key is heavily skewed."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from spinledger.toolkit.scratch import materialize_and_measure, release

# Each group is hashed into tiles (salt buckets) of about this many rows.
TILE_SIZE = 500
BROADCAST_BYTES = 32 << 20
# In `repeated_lookup`, a key with more rows than this is salted into tiles of about this size.
HUB_ROWS = 200_000
_LEAST_ROWS_PER_TASK = 25_000


def broadcast_if_small(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise the join shuffles."""
    return broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Enrich `rows` with the columns of `lookup_df` using a null-safe join on `keys`.

    Adaptive query execution (AQE) splits a hot key across tasks only when both join sides come
    directly from a shuffle, which is not true of a table just aggregated by that key. Null-safe
    keys force a new shuffle, so this join can always be split. As a left join, it also never
    broadcasts `rows` when `lookup_df` has no size estimate.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"{key}_looked_up" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that left-joins `rows` to a lookup table. `key` must be non-null.

    `rows` is shuffled, sorted and cached once, so each join shuffles only the lookup table.
    Partitions on a lost executor are recomputed. Only hot keys are salted, and only their lookup
    rows are replicated. Inputs that fit in a single tile are not worth caching.
    """
    if (row_count := rows.count()) <= HUB_ROWS:
        yield lambda lookup_df: lookup_join(rows, lookup_df, key)
        return
    members = col("members")
    key_counts, metrics = materialize_and_measure(
        rows.groupBy(key).agg(count("*").alias("members")),
        hubs=count_if(members > HUB_ROWS),
    )
    join_keys = [key, "salt"] if metrics["hubs"] else [key]

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        if not metrics["hubs"]:
            return df
        with_counts = lookup_join(
            df, key_counts.filter(members > HUB_ROWS), key
        ).fillna({"members": 1})
        return with_counts.withColumn("salt", salt).drop("members")

    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark does not treat a single partition as hash-partitioned by the join keys.
    num_partitions = max(
        min(math.ceil(row_count / _LEAST_ROWS_PER_TASK), max_partitions), 2
    )
    cached_df = (
        add_salt(rows, tile_id(struct(*rows.columns), members, HUB_ROWS))
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(join_keys)
        .persist()
    )
    try:
        # Populate the cache, since later query plans cannot see its partitioning until then.
        cached_df.count()
        yield lambda lookup_df: cached_df.join(
            add_salt(lookup_df, explode_tiles(members, HUB_ROWS)), join_keys, "left"
        )
    finally:
        cached_df.unpersist()
        release(key_counts)


def tile_id(member: Column, members: Column, tile_size: int = TILE_SIZE) -> Column:
    """Hash `member` to a tile ID within a group of size `members`."""
    return pmod(xxhash64(member), ceil(members / tile_size))


def explode_tiles(members: Column, tile_size: int = TILE_SIZE) -> Column:
    """Generate one row per tile ID for a group of size `members`."""
    return explode(sequence(lit(0).cast("bigint"), ceil(members / tile_size) - 1))


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Join many-to-many, returning `key` and each side's other columns as structs `a` and `b`.

    The output can be far larger than the input, and AQE considers only input size. Each key's
    work is therefore distributed across the cluster in blocks of `tile_size` by `tile_size` rows.
    """
    key_counts = left.groupBy(key).agg(count("*").alias("members"))

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        payload = struct(*[name for name in rows.columns if name != key])
        members = col("members")
        return lookup_join(rows, key_counts, key, "inner").select(
            key,
            payload.alias(side),
            tile_id(payload, members, tile_size).alias(f"tile_{side}"),
            explode_tiles(members, tile_size).alias(f"tile_{other_side}"),
        )

    join_keys = [key, "tile_a", "tile_b"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_tiles = assign_tiles(left, "a", "b").repartition(num_partitions, *join_keys)
    right_tiles = assign_tiles(right, "b", "a")
    return left_tiles.join(right_tiles.hint("merge"), join_keys).select(key, "a", "b")


def matches_within(
    rows: DataFrame, key: str, member: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Self-join on `key`, returning each pair as structs `a` and `b` with the lower `member` first.

    Intended for groups that the caller has kept small, but stays parallel if a group is large.
    """
    is_ordered_pair = col(f"a.{member}") < col(f"b.{member}")
    return tiled_join(rows, rows, key, tile_size).filter(is_ordered_pair).drop(key)
