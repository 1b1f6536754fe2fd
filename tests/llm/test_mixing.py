"""Tests for mixing sources according to target weights."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from spinledger.llm import queries, queries_sql
from spinledger.llm.mixing import (
    cycling_weights,
    sample_hypergeometric,
    plan_mix,
    split_quotas,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, run_sql
from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / uncapped_weight
        targets = {
            source: size_per_weight * weight for source, weight in weights.items()
        } | capped
        if not (
            over_cap := [
                source for source in sizes if targets[source] > 3 * sizes[source]
            ]
        ):
            return targets
        capped |= {source: 3 * sizes[source] for source in over_cap}


def assert_matches_targets(report):
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row["source"]].append(row)
    targets = compute_redistributed_targets(
        {s: sum(row["size"] for row in rows) for s, rows in rows_by_source.items()}
    )
    for source, rows in rows_by_source.items():
        assert [row["target"] for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        max_doc_size = max(row["size"] for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source]) <= max_doc_size / 2
        )
        copy_counts = {row["taken"] / row["size"] for row in rows if row["size"]} or {0}
        assert copy_counts <= {0, 1, 2, 3} and max(copy_counts) - min(copy_counts) <= 1


def test_sample_mix_matches_targets(spark, corpus_dir):
    report = queries.source_mix(spark, str(corpus_dir)).toArrow()
    assert_tables_equal(
        report.select(range(3)), run_sql(queries_sql.SOURCE_SIZES, corpus_dir)
    )
    assert_matches_targets(report.to_pylist())


def test_small_sources_are_capped_and_shards_match_report(spark):
    sources = ["hot"] * 300 + ["Z", "～", "🌙", None] * 2 + ["mid"] * 25
    rows = [
        (n, generate_text(n, 5 + n % 30), source) for n, source in enumerate(sources)
    ]
    docs = documents(spark, [*rows, (-1, None, "wordless")])
    mix = plan_mix(docs, cycling_weights([1, 2, 3]), min_shards=5)
    report = mix.report().collect()
    assert_matches_targets(report)
    assert {row.source for row in report if row.target < 3 * row.source_size} == {"hot"}

    assignments = collect_sorted_rows(mix.shards(), "shard", "position", "row.doc_id")
    copy_counts = {row.doc_id: row.taken // row.size for row in report if row.taken}
    assert Counter(doc_id for _, _, doc_id in assignments) == copy_counts
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    assert [row[:2] for row in assignments] == [
        (s, p) for s in range(5) for p in range(shard_sizes[s])
    ]
    assert mix.shards().select("row.*").columns == docs.columns
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_mix = plan_mix(
            docs.repartition(2), cycling_weights([1, 2, 3]), min_shards=5
        )
    assert (
        collect_sorted_rows(
            repartitioned_mix.shards(), "shard", "position", "row.doc_id"
        )
        == assignments
    )


def test_handles_empty_input_null_ids_and_duplicates(spark):
    assert plan_mix(documents(spark, []), lit(1)).report().collect() == []
    rows = [(None, text, "only") for _, text, _ in EDGE_CASE_ROWS] * 2
    mix = plan_mix(documents(spark, rows), lit(1), share=2)
    assert [
        sampled_size - 2 * size
        for size, sampled_size in collect_sorted_rows(mix.report(), "size", "taken")
    ] == [0] * 20
    assert mix.shards().count() == 2 * 14


def test_samples_follow_hypergeometric_distribution(spark):
    successes = 7
    population = 20
    draws = 16
    trials = 20_000
    args = [lit(value).cast("bigint") for value in (successes, population, draws)]
    histogram = (
        spark.range(trials)
        .groupBy(sample_hypergeometric(*args, col("id")).alias("n"))
        .count()
    )
    combinations = {
        n: math.comb(successes, n) * math.comb(population - successes, draws - n)
        for n in range(3, 8)
    }
    expected = {
        n: count / math.comb(population, draws) for n, count in combinations.items()
    }
    assert {
        n: count / trials for n, count in collect_sorted_rows(histogram)
    } == pytest.approx(expected, abs=0.012)


def test_split_quotas_assigns_each_block_once_with_random_shuffle_variance(spark):
    quotas = {1: 9000, 2: 1, 3: 0, 4: 3006}
    num_shards = 300
    allocations = split_quotas(
        spark.createDataFrame(quotas.items(), "source_no INT, quota BIGINT"), num_shards
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(allocations))
    blocks_by_source = defaultdict(list)
    shard_sizes = Counter()
    first_source_counts = Counter()
    for shard, source_no, first_block, num_blocks in collect_sorted_rows(allocations):
        blocks_by_source[source_no] += range(first_block, first_block + num_blocks)
        shard_sizes[shard] += num_blocks
        first_source_counts[shard] += num_blocks * (source_no == 1)
    assert blocks_by_source == {
        source_no: list(range(quota)) for source_no, quota in quotas.items() if quota
    }
    assert sorted(shard_sizes) == list(range(num_shards)) and set(
        shard_sizes.values()
    ) == {40, 41}
    variance = (
        sum((count - 30) ** 2 for count in first_source_counts.values()) / num_shards
    )
    assert variance == pytest.approx(40 * 0.75 * 0.25, rel=0.25)
