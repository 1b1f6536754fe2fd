"""Graph algorithms implemented as joins and aggregations over edges `(source, target, weight)`.

Adjacency lists are never collected, so high-degree nodes need no special handling. Each pass is
materialized to the shared folder, which truncates the lineage and survives executor loss.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from spinledger.toolkit.joins import lookup_join, repeated_lookup
from spinledger.toolkit.scratch import materialize, materialize_and_measure, release

log = logging.getLogger(__name__)

_RANK_STEPS_PER_PASS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each non-root node; `component` is the root (minimum) node ID.

    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014) shorten paths geometrically, so even long chains converge in few passes.
    """
    source, target = col("source"), col("target")
    edges = edges.select(source, target).filter(source != target)
    previous_tables = ()
    while True:
        edges = materialize(edges.distinct())
        release(*previous_tables)
        undirected_edges = to_undirected(edges)
        min_neighbors, metrics = materialize_and_measure(
            undirected_edges.groupBy(source).agg(
                least(source, F.min(target)).alias("least"), count("*").alias("degree")
            ),
            unsettled=count_if((col("least") < source) & (col("degree") > 1)),
        )
        previous_tables = (edges, min_neighbors)
        if not metrics["unsettled"]:
            release(edges)
            return min_neighbors.filter(col("least") < source).select(
                source.alias("node"), col("least").alias("component")
            )
        large_star = lookup_join(
            undirected_edges.filter(target > source), min_neighbors, "source"
        ).select(target.alias("source"), col("least").alias("target"))
        min_targets = large_star.groupBy(source).agg(F.min(target).alias("least"))
        edges = (
            lookup_join(large_star, min_targets, "source")
            .select(explode(array(source, target)).alias("node"), "least")
            .toDF("source", "target")
            .filter(source != target)
        )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(inline(array(forward, backward)), *other_cols)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return weighted PageRank as `(node, score)`, summing to 1 and accurate to `tolerance`.

    If a step changes every score by between a and b times the per-node teleport score, then every
    relative error also lies between a and b. Iteration continues until b - a is small enough.
    """
    transitions = _transition_probabilities(edges, damping)
    score = col("score")
    is_self = col("is_self")
    delta = score - col("former")

    def update_scores(scores: DataFrame, teleport_score: float) -> DataFrame:
        contributions = join_transitions(scores.select("source", score))
        return contributions.groupBy(col("target").alias("source")).agg(
            (
                teleport_score
                + F.sum(when(is_self, 0.0).otherwise(col("share") * score))
            ).alias("score"),
            F.sum(when(is_self, score)).alias("former"),
            F.sum(when(is_self, col("share"))).alias("jumping"),
        )

    scores, teleport_score = (
        transitions.filter(is_self).withColumn("score", lit(1.0)),
        1 - damping,
    )
    with repeated_lookup(transitions, "source") as join_transitions:
        while True:
            previous_scores = scores
            for _ in range(_RANK_STEPS_PER_PASS):
                scores = update_scores(scores, teleport_score)
            scores, metrics = materialize_and_measure(
                scores,
                spread=F.max(delta) - F.min(delta),
                total=F.sum(score),
                jump=avg(score * col("jumping")),
            )
            release(previous_scores)
            log.debug("After a pass: %s", metrics)
            if (
                metrics["total"] is None
                or metrics["spread"] <= teleport_score * tolerance * 0.9
            ):
                break
            teleport_score = metrics["jump"]
    release(transitions)
    normalized = score / lit(metrics["total"]).cast("double")
    return scores.select(col("source").alias("node"), normalized.alias("score"))


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Return the probability (`share`) of following each edge or, in `is_self` rows, teleporting."""
    out_weights = (
        edges.select(
            posexplode(array("target", "source")).alias("leaves", "source"), "weight"
        )
        .groupBy("source")
        .agg(F.sum(col("weight") * col("leaves")).alias("leaving"))
    )
    edge_probs = lookup_join(edges, out_weights, "source").select(
        "source", "target", col("weight") * damping / col("leaving"), lit(False)
    )
    teleport_probs = out_weights.select(
        "source",
        "source",
        when(col("leaving") > 0, 1 - damping).otherwise(1.0),
        lit(True),
    )
    return materialize(
        edge_probs.union(teleport_probs).toDF("source", "target", "share", "is_self")
    )
