"""Test graph algorithms against in-memory reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spinledger.plans import discovery
from spinledger.plans.listeners_sql import ARTIST_TRANSITIONS
from spinledger.toolkit import graphs
from spinledger.toolkit.communities import communities
from tests.support import records, collect_sorted_rows, run_sql

EDGES_SCHEMA = "source BIGINT, target BIGINT, weight BIGINT"


def transitions(data_dir):
    rows = records(run_sql(ARTIST_TRANSITIONS, data_dir))
    return [(row["from_artist"], row["to_artist"], row["transitions"]) for row in rows]


def compute_exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def modularity(edges, membership):
    total_volume = 2 * sum(weight for *_, weight in edges)
    internal_weight, volumes = 0, Counter()
    for source, target, weight in edges:
        internal_weight += 2 * weight * (membership[source] == membership[target])
        volumes[membership[source]] += weight
        volumes[membership[target]] += weight
    return internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def run_reference_louvain(edges):
    """Run the standard sequential Louvain algorithm and return each node's community."""
    adjacency = defaultdict(Counter)
    for source, target, weight in edges:
        adjacency[source][target] += weight
        adjacency[target][source] += weight
    volumes = {node: neighbors.total() for node, neighbors in adjacency.items()}
    total_volume = sum(volumes.values())
    membership = {node: node for node in adjacency}
    changed = True
    while changed:
        changed = False
        for node, neighbors in adjacency.items():
            current, strength = membership[node], neighbors.total()
            weights = Counter({current: 0})
            for neighbor in neighbors.keys() - {node}:
                weights[membership[neighbor]] += neighbors[neighbor]
            volumes[current] -= strength
            gains = [
                (weights[c] * total_volume - strength * volumes[c], c == current, c)
                for c in weights
            ]
            *_, best = max(gains)
            volumes[best] += strength
            membership[node], changed = best, changed or best != current
    if len(set(membership.values())) == len(membership):
        return membership
    merged = run_reference_louvain(
        [(membership[a], membership[b], weight) for a, b, weight in edges]
    )
    return {node: merged[current] for node, current in membership.items()}


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(100, 300), 200)
    star = [(50, leaf) for leaf in range(-5, 40)]
    edges = [*itertools.pairwise(chain), *star, (50, 7), (999, 999)]
    actual = graphs.connected_components(
        spark.createDataFrame(edges, "source INT, target INT")
    )
    expected = dict.fromkeys(range(101, 300), 100) | dict.fromkeys(
        [*range(-4, 40), 50], -5
    )
    assert collect_sorted_rows(actual) == sorted(expected.items())


def test_page_rank_handles_dangling_node_and_closed_cycle(spark):
    edges = [(1, 2, 5), (1, 3, 1), (2, 4, 1), (4, 5, 1), (5, 4, 1)]
    edges += [(source, 1, 1) for source in range(6, 30)]
    scores = dict(
        collect_sorted_rows(
            graphs.page_rank(spark.createDataFrame(edges, EDGES_SCHEMA))
        )
    )
    assert scores == pytest.approx(compute_exact_page_rank(edges), rel=0.001)


def test_flow_rank_matches_exact_page_rank_on_edge_case_tables(spark, awkward_dir):
    edges = transitions(awkward_dir)
    rows = discovery.artist_flow_rank(spark, str(awkward_dir)).collect()
    scores = {row.artist_name: row.score for row in rows}
    assert scores == pytest.approx(compute_exact_page_rank(edges), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
    for row in rows:
        assert row.incoming == sum(
            n for _, target, n in edges if target == row.artist_name
        )
        assert row.outgoing == sum(
            n for source, _, n in edges if source == row.artist_name
        )


def test_communities_split_path_graph_into_optimal_pairs(spark):
    edges_df = spark.createDataFrame([(0, 1, 1), (1, 2, 1), (2, 3, 1)], EDGES_SCHEMA)
    membership = dict(collect_sorted_rows(communities(edges_df)))
    assert membership[0] == membership[1] != membership[2] == membership[3]


def test_detects_dense_cliques_despite_low_initial_modularity_gain(spark):
    cliques = [range(start, start + 150) for start in (0, 150, 300)]
    edges = [
        (*pair, 1) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges += [(0, 150, 1), (150, 300, 1)]
    membership = dict(
        collect_sorted_rows(communities(spark.createDataFrame(edges, EDGES_SCHEMA)))
    )
    assert modularity(edges, membership) > 0.6


def test_artist_community_modularity_is_close_to_reference_louvain(spark, test_data):
    edges = transitions(test_data / "sf0.01")
    rows = discovery.artist_communities(spark, str(test_data / "sf0.01")).collect()
    membership = {row.artist_name: row.community for row in rows}
    assert len(membership) == len(rows)
    assert (
        modularity(edges, membership)
        >= modularity(edges, run_reference_louvain(edges)) - 0.05
    )
    for row in rows:
        assert row.community == min(
            name for name, community in membership.items() if community == row.community
        )
        assert row.strength == sum(
            n for *endpoints, n in edges if row.artist_name in endpoints
        )
