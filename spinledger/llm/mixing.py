"""Mix sources by target weight into shuffled shards, using only built-in Spark functions.

Each source's documents are randomly ordered, repeated until the source reaches its target, and
split into blocks of equal word count. A binary tree then distributes each source's block quota
across the shards. Every node bisects its shard range and samples the left half's blocks from a
multivariate hypergeometric distribution. Shard composition thus matches a global shuffle of all
blocks, although the tree only moves counts (Sanders et al., "Efficient Parallel Random Sampling",
2018). Each shard takes its own range of every source's permuted blocks and shuffles them locally.

All randomness comes from hashing the seed and the data, so reruns and task retries are
deterministic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from spinledger.llm.corpus import packed, word_count
from spinledger.toolkit.joins import lookup_join
from spinledger.toolkit.ordered import BLOCK, with_running_aggregate
from spinledger.toolkit.scratch import materialize, materialize_and_measure

# The recipe has one row per source. This limit lets it be ranked in a single task and broadcast.
MAX_SOURCES = 100_000
# A prime larger than any quota, so multiplying by it modulo the quota permutes the block numbers.
_STRIDE = 2_654_435_761
_LEVELS_PER_STAGE = 8
_SAMPLING_KEYS = ["source", "draw"]


@dataclass(frozen=True)
class Mix:
    """A mixing plan. `draw` is a hash of a row's id and text, and its sort key within its source.

    - `sizes`: `(doc_id, source, draw, size)` for every input row.
    - `recipe`: `(source, source_size, target, ...)`, measured in words.
    - `placements`: `(source, draw, shard, position)` for every sampled copy of a row.
    """

    docs: DataFrame
    seed: int
    sizes: DataFrame
    recipe: DataFrame
    placements: DataFrame

    def report(self) -> DataFrame:
        """Return each row's size, source size and target, words sampled (`taken`) and locations."""
        location = concat_ws(":", "shard", "position")
        sample_stats = self.placements.groupBy(*_SAMPLING_KEYS).agg(
            count("*").alias("copies"),
            sort_array(collect_list(location)).alias("places"),
        )
        joined = lookup_join(
            lookup_join(self.sizes, sample_stats, _SAMPLING_KEYS),
            broadcast(self.recipe),
            "source",
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * coalesce("copies", lit(0))).alias("taken"),
            "source",
            concat_ws(",", "places").alias("places"),
        )

    def shards(self) -> DataFrame:
        """Return the mixed corpus as `(shard, position, row)`, sorted and evenly partitioned."""
        rows = packed(self.docs, source=col("source"), draw=_sampling_hash(self.seed))
        sharded = lookup_join(rows, self.placements, _SAMPLING_KEYS, "inner").select(
            "shard", "position", "row"
        )
        return sharded.orderBy("shard", "position")


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign `plan_mix` weights round-robin to sources, sorted by code point with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[rank % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    words_per_shard: int = 1 << 22,
    min_shards: int = 16,
    blocks_per_shard: int = 256,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `share` times the total word count, sampling sources according to `weight`.

    `weight` is an expression over `source` and `source_size`. Each target is capped at `max_epochs`
    times the source's size, and the excess is redistributed to the other sources by weight. A
    source's sampled word count is within half a document of its target, and the number of copies
    of its documents differs by at most one.

    A null source is treated like any other source. Rows without words are never sampled. Duplicate
    rows (same source, id and text) are all counted, and are sampled together as one document.
    """
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _sampling_hash(seed).alias("draw"),
            word_count().alias("size"),
        )
    )
    recipe, metrics = materialize_and_measure(
        _compute_source_targets(sizes, weight, share, max_epochs),
        sources=count("*"),
        words=F.sum("target"),
    )
    if metrics["sources"] > MAX_SOURCES:
        raise ValueError(
            f"a mix takes up to {MAX_SOURCES} sources, not {metrics['sources']}"
        )
    total_words = round(metrics["words"] or 0)
    num_shards = max(min_shards, math.ceil(total_words / words_per_shard))
    words_per_block = max(1, math.ceil(total_words / (num_shards * blocks_per_shard)))
    recipe = recipe.withColumn("quota", ceil(col("target") / words_per_block))

    blocks = _permute_blocks(split_quotas(recipe, num_shards, seed), recipe, seed)
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(*_SAMPLING_KEYS, "epoch"), *_SAMPLING_KEYS, "epoch"
    )
    placements = (
        _select_samples(sizes, recipe, words_per_block, max_epochs)
        .join(blocks, ["source_no", "block_no"])
        .select(
            *_SAMPLING_KEYS,
            "shard",
            (row_number().over(shuffle_window) - 1).alias("position"),
        )
    )
    return Mix(docs, seed, sizes, recipe, materialize(placements))


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Split `(source_no, quota)` into per-shard block ranges `(shard, source_no, first, blocks)`.

    A source's ranges cover its quota without gaps or overlaps. Shard totals differ by at most one.
    """
    full_range = _range_struct(
        col("source_no"), lit(0).cast("bigint"), col("quota").cast("bigint")
    )
    nodes = quotas.filter(col("quota") > 0).select(
        lit(0).alias("shard"),
        lit(num_shards).alias("width"),
        sort_array(collect_list(full_range)).alias("ranges"),
    )
    num_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _bisect_shard_ranges(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(num_partitions, "shard")
    return nodes.select("shard", inline("ranges"))


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of `successes` are among `draws` items from `total`, seeded by hashing `key`.

    Each outcome's log-probability is computed from the previous one. The Gumbel-max trick (argmax
    after adding Gumbel noise) then gives the correct distribution without normalisation. Outcomes
    over ten standard deviations from the mean are negligible at double precision.
    """
    mean = successes.cast("double") * draws / total
    margin = 10 * sqrt(mean) + 20
    lower_bound = greatest(lit(0), draws - (total - successes), floor(mean - margin))
    upper_bound = least(successes, draws, ceil(mean + margin))

    def add_gumbel_noise(log_weight: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, outcome), 12) + 0.5) / 2.0**52
        score = log_weight - log(-log(uniform))
        return struct(score.alias("noisy"), outcome.alias("outcome"))

    def update_state(state: Column, outcome: Column) -> Column:
        numerator = (successes - outcome) / (outcome + 1) * (draws - outcome)
        next_log_weight = state.log_weight + log(
            numerator / (total - successes - draws + outcome + 1)
        )
        best = greatest(state.best, add_gumbel_noise(state.log_weight, outcome))
        return struct(next_log_weight.alias("log_weight"), best.alias("best"))

    initial_state = struct(
        lit(0.0).alias("log_weight"),
        add_gumbel_noise(lit(0.0), lower_bound).alias("best"),
    )
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_state,
        lambda state: state.best.outcome,
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _range_struct(source_no: Column, first: Column, num_blocks: Column) -> Column:
    return struct(
        source_no.alias("source_no"), first.alias("first"), num_blocks.alias("blocks")
    )


def _compute_source_targets(
    sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: `min(cap, level * weight)` at a common level.

    Sources reach their caps in order of cap / weight. Assuming that exactly the preceding sources
    are capped gives each source a candidate level. No candidate exceeds the true level, and one
    equals it, so the maximum is used.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    cap = col("source_size") * max_epochs
    weight = col("weight")
    cap_level = try_divide(cap, weight)
    cap_window = Window.orderBy(cap_level.asc_nulls_last(), "source")
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    # Spark recomputes an unbounded-following frame for every row, so sum in reverse order instead.
    reverse_window = Window.orderBy(cap_level.desc_nulls_first(), desc("source"))
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = share * F.sum("source_size").over(full_window) - coalesce(
        F.sum(cap).over(preceding_window), lit(0)
    )
    levels = sources.withColumn(
        "level", try_divide(remaining_words, F.sum(weight).over(reverse_window))
    )
    return levels.select(
        "source",
        row_number().over(cap_window).alias("source_no"),
        "source_size",
        least(cap, weight * coalesce(F.max("level").over(full_window), lit(0))).alias(
            "target"
        ),
    )


def _select_samples(
    sizes: DataFrame, recipe: DataFrame, words_per_block: int, max_epochs: int
) -> DataFrame:
    """Select document copies whose midpoint is within the source target, with its block number."""
    sampling_units = (
        sizes.filter(col("size") > 0)
        .groupBy(*_SAMPLING_KEYS)
        .agg(F.sum("size").alias("size"))
    )
    # The leading bits of `draw` split a source of any size into ranges that are summed separately.
    prefix_bits = (
        int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
        + 1
    )
    bucketed = sampling_units.withColumn(BLOCK, shiftright("draw", 64 - prefix_bits))
    running_totals = with_running_aggregate(bucketed, F.sum, "size", "draw", ["source"])
    midpoint = col("epoch") * col("source_size") + col("running") - col("size") / 2
    return (
        lookup_join(running_totals, broadcast(recipe), "source")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(midpoint < col("target"))
        .select(
            *_SAMPLING_KEYS,
            "epoch",
            "source_no",
            floor(midpoint / words_per_block).alias("block_no"),
        )
    )


def _bisect_shard_ranges(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node's block ranges between the two halves of its shards, one source at a time."""
    shard = col("shard")
    width = col("width")
    ranges = col("ranges")
    left_width = shiftright(width, 1)
    total_blocks = aggregate(
        ranges, lit(0).cast("bigint"), lambda acc, r: acc + r.blocks
    )

    def build_state(total: Column, draws: Column, drawn: Column) -> Column:
        return struct(total.alias("total"), draws.alias("draws"), drawn.alias("drawn"))

    def sample_source(state: Column, block_range: Column) -> Column:
        key = xxhash64(lit(seed), shard, width, block_range.source_no)
        # Bind the sample to a lambda variable via a one-element array so it is evaluated only once.
        return transform(
            array(
                sample_hypergeometric(block_range.blocks, state.total, state.draws, key)
            ),
            lambda n: build_state(
                state.total - block_range.blocks,
                state.draws - n,
                array_append(state.drawn, n),
            ),
        )[0]

    def build_child(first_shard: Column, num_shards: Column, split_fn) -> Column:
        child_ranges = F.filter(
            zip_with(ranges, "drawn", split_fn), lambda r: r.blocks > 0
        )
        return struct(
            first_shard.alias("shard"),
            num_shards.alias("width"),
            child_ranges.alias("ranges"),
        )

    initial_state = build_state(
        total_blocks,
        floor(total_blocks * left_width / width),
        array().cast("ARRAY<BIGINT>"),
    )
    left = build_child(
        shard, left_width, lambda r, n: _range_struct(r.source_no, r.first, n)
    )
    right = build_child(
        shard + left_width,
        width - left_width,
        lambda r, n: _range_struct(r.source_no, r.first + n, r.blocks - n),
    )
    sampled = nodes.withColumn(
        "drawn", aggregate(ranges, initial_state, sample_source).drawn
    )
    return sampled.select(inline(array(left, right))).filter(size(ranges) > 0)


def _permute_blocks(ranges: DataFrame, recipe: DataFrame, seed: int) -> DataFrame:
    """Explode each range into its permuted block numbers, as `(shard, source_no, block_no)`."""
    first, quota = col("first"), col("quota")
    offset = pmod(xxhash64(lit(seed), "source_no"), quota)
    return (
        ranges.join(broadcast(recipe), "source_no")
        .withColumn("slot", explode(sequence(first, first + col("blocks") - 1)))
        .select(
            "shard",
            "source_no",
            ((col("slot") * _STRIDE + offset) % quota).alias("block_no"),
        )
    )
