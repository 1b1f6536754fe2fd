"""Modularity-based community detection for weighted graphs.

Implements a parallel variant of the Louvain method (Blondel et al., "Fast unfolding of communities
in large networks", 2008). In each *sweep*, nodes move to the neighbouring community with the highest
modularity gain. Once sweeps converge, communities become the nodes of the next, coarser *level*.
"""

import itertools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from spinledger.toolkit.graphs import to_undirected
from spinledger.toolkit.joins import lookup_join, repeated_lookup
from spinledger.toolkit.scratch import materialize, materialize_and_measure, release

log = logging.getLogger(__name__)

TOLERANCE = 0.05

# Move only a fraction of nodes per sweep, or neighbours would keep swapping communities.
_MOVE_FRACTION = 0.7
# If a node's best move is disallowed, it only moves for at least this fraction of the best gain.
_NEAR_BEST_RATIO = 0.9
_MAX_STALLED_SWEEPS = 3
_GAIN_EPSILON = 1e-9


def communities(
    edges: DataFrame, tolerance: float = TOLERANCE, levels: int | None = None
) -> DataFrame:
    """Return `(node, community)` for `(source, target, weight)` edges, treated as undirected.

    Sweeps and levels continue while the relative modularity gain exceeds `tolerance`. The threshold
    is relative because gains in a dense graph start out tiny and only grow later.
    Limiting the number of `levels` produces smaller communities.
    """
    edges = to_undirected(edges)
    membership = None
    stale_dfs = ()
    for level in itertools.count(1):
        graph, nodes, total_weight = _init_level(edges)
        release(*stale_dfs)
        with repeated_lookup(graph, "target") as join_on_target:
            optimized, has_improved = _optimize_modularity(
                join_on_target, nodes, total_weight, tolerance
            )
        assignments = merged = optimized.select("node", "community")
        if membership is not None:
            merged = lookup_join(
                membership.toDF("member", "node"), assignments, "node"
            ).drop("node")
        previous_membership, membership = membership, materialize(
            merged.toDF("node", "community")
        )
        stale_dfs = [
            df for df in (graph, optimized, previous_membership) if df is not None
        ]
        if not has_improved or level == levels:
            break
        edges = graph
        for endpoint in ("source", "target"):
            edges = lookup_join(
                edges, assignments.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("community", endpoint)
    release(*stale_dfs)
    return membership


def _init_level(edges: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return aggregated edges with source `strength`, singleton communities and the total weight.

    Each node gets a zero-weight self-loop so that its own community is always a candidate.
    """
    edge_weights = materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    strengths, metrics = materialize_and_measure(
        edge_weights.groupBy("source").agg(F.sum("weight").alias("strength")),
        weight=F.sum("strength"),
    )
    self_loops = strengths.withColumns({"target": col("source"), "weight": lit(0)})
    graph = materialize(
        lookup_join(edge_weights, strengths, "source").unionByName(
            self_loops.withColumn("is_node", lit(True)), allowMissingColumns=True
        )
    )
    release(edge_weights, strengths)
    nodes = graph.filter("is_node").selectExpr(
        "source AS node", "strength", "source AS community"
    )
    return graph, nodes, metrics["weight"] or 1


def _optimize_modularity(
    join_on_target: Callable, nodes: DataFrame, total_weight: int, tolerance: float
) -> tuple[DataFrame, bool]:
    """Return the best community assignment found, and whether its gain justifies another level."""
    best, modularities, stalled_sweeps = nodes, [], 0
    for sweep in itertools.count():
        updated_nodes, metrics = materialize_and_measure(
            _run_sweep(join_on_target, nodes, total_weight, sweep),
            modularity=coalesce(F.sum("modularity"), lit(0.0)),
            prospect=coalesce(F.sum("prospect"), lit(0.0)),
        )
        log.debug("Before sweep %d: %s", sweep, metrics)
        gain = metrics["modularity"] - max(modularities, default=float("-inf"))
        modularities.append(metrics["modularity"])
        best, superseded = (nodes, best) if gain > 0 else (best, nodes)
        release(superseded)
        threshold = tolerance * abs(max(modularities)) + _GAIN_EPSILON
        stalled_sweeps = stalled_sweeps + 1 if gain < threshold else 0
        # Try a level's first sweep for any potential gain, since it merges leftover small communities.
        if (
            metrics["prospect"] < (threshold if sweep else _GAIN_EPSILON)
            or stalled_sweeps == _MAX_STALLED_SWEEPS
        ):
            break
        nodes = updated_nodes
    release(updated_nodes)
    return best, max(modularities) - modularities[0] >= threshold


def _run_sweep(
    join_on_target: Callable, nodes: DataFrame, total_weight: int, sweep: int
) -> DataFrame:
    """Run one round of local moves and return the new community assignments.

    Each row also includes the node's contribution to `modularity` before the move, and `prospect`,
    the modularity gain of its best move assuming no other node moves.
    """
    volumes = nodes.groupBy("community").agg(
        F.sum("strength").alias("volume"), (count("*") == 1).alias("is_single")
    )
    target_communities = lookup_join(
        nodes.selectExpr("node AS target", "community"), volumes, "community"
    )
    community_edges = (
        join_on_target(target_communities)
        .groupBy("source", "strength", "community", "volume", "is_single")
        .agg(
            expr("sum(if(source = target, 0, weight)) AS weight"),
            expr("sum(weight) AS with_loop"),
            expr("bool_or(source = target) AS is_own"),
            expr(f"max(hash(target, 'sweep {sweep}')) AS luck"),
        )
    )
    candidate_moves = community_edges.selectExpr(
        "*",
        f"hash(source, 'sweep {sweep}') AS own_luck",
        f"with_loop - strength / {total_weight} * volume AS surplus",
        f"weight - strength / {total_weight} * (volume - if(is_own, strength, 0)) AS gain",
    ).selectExpr(
        "*",
        # Break ties in favour of the current community, then by hash.
        "gain + if(is_own, 1e-6, luck * 1e-16) AS preference",
        # Between two singletons, only the node with the lower strength may join the other.
        "is_own OR NOT is_single OR (volume, luck) > (strength, own_luck) AS takes_singles",
    )
    return candidate_moves.groupBy(col("source").alias("node"), "strength").agg(
        expr(f"""CASE
                WHEN bool_or(is_own AND is_single) THEN if(
                    max(if(takes_singles, gain, NULL)) >= {_NEAR_BEST_RATIO} * max(gain),
                    max_by(community, if(takes_singles, preference, NULL)),
                    max_by(community, is_own))
                WHEN max(own_luck) / pow(2, 32) + 0.5 < {_MOVE_FRACTION}
                    THEN max_by(community, preference)
                ELSE max_by(community, is_own) END AS community"""),
        expr(f"max_by(surplus, is_own) / {total_weight} AS modularity"),
        expr(f"2 * (max(gain) - max_by(gain, is_own)) / {total_weight} AS prospect"),
    )
