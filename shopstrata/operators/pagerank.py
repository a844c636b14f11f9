"""Weighted PageRank by power iteration over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopstrata.functions.measures import sum_counts
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.runtime import CODEGEN_REUSE_SETTINGS, checkpointed, session_settings

ITERATIONS_PER_CHECKPOINT = 8
MAX_CHECKPOINTS = 100

# If any node's out-degree exceeds this, iterations need a join that can split skewed keys.
MAX_EDGES_PER_TASK = 1_000_000

_SUMMARY_AGGREGATES = (
    "count(*) AS nodes",
    "max(out_edges) AS most_edges",
    "sum(score) AS score",
    "sum(IF(out_edges = 0, score, 0)) AS stranded",
    "sum(abs(score - before)) / sum(score) AS change",
)


def _checkpoint_scores(scores: DataFrame) -> tuple[DataFrame, dict]:
    """Checkpoint the scores and collect summary metrics in the same pass."""
    observation = Observation()
    return (
        checkpointed(scores.observe(observation, *map(F.expr, _SUMMARY_AGGREGATES))),
        observation.get,
    )


def _run_iterations(
    scores: DataFrame, transitions: DataFrame, base_score: float, is_skewed: bool
) -> DataFrame:
    """Iterate up to the next checkpoint, with scores scaled so the uniform ``base_score`` is 1.

    Without skew, the edges are shuffled once for all iterations and each join reuses the previous
    aggregation's partitioning, so each iteration needs only one shuffle.
    """
    scores = scores.withColumn("score", F.col("score") / base_score)
    inflows = scores.selectExpr("node", "score - 1 AS inflow")
    score = F.expr("coalesce(inflow, 0) + 1")
    target = F.col("target").alias("node")
    inflow = F.sum(score * F.col("share")).alias("inflow")
    for _ in range(ITERATIONS_PER_CHECKPOINT):
        if is_skewed:
            contributions = lookup_join(transitions, inflows, "node")
        else:
            contributions = transitions.join(
                inflows.hint("shuffle_hash"), "node", "left"
            )
        inflows = contributions.groupBy(target).agg(inflow)
    joined = scores.join(inflows.hint("shuffle_hash"), "node", "left")
    return joined.withColumns({"score": score, "before": F.col("score")}).drop("inflow")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return ``node``, ``in_weight``, ``out_weight`` and ``score`` for a weighted, directed graph.

    ``nodes`` has one column. ``edges`` has source, target and a positive weight, and is read more
    than once. Dangling nodes (no outgoing edges) distribute their score uniformly; scores sum to 1.

    The base score that every node receives from teleportation and dangling nodes requires a global
    aggregate. It is held constant between checkpoints, which leaves the fixed point unchanged and
    lets the iterations in between run as one job. Iteration stops when the relative L1 change in
    scores between consecutive checkpoints is below ``tolerance``.
    """
    edges = edges.toDF("node", "target", "weight")
    degree_inputs = [
        nodes.toDF("node"),
        edges.selectExpr("target AS node", "weight AS inward"),
        edges.selectExpr("node", "weight AS outward"),
    ]
    degrees = (
        union_all(degree_inputs)
        .groupBy("node")
        .agg(
            sum_counts("inward").alias("in_weight"),
            sum_counts("outward").alias("out_weight"),
            F.count("outward").alias("out_edges"),
        )
    )
    # Warm start from observed traffic, which is already close to the stationary distribution.
    initial_scores = degrees.withColumns(
        {"score": F.col("in_weight") + 1.0, "before": F.lit(0.0)}
    )
    if nodes.isEmpty():
        return initial_scores.drop("out_edges", "before")
    scores, metrics = _checkpoint_scores(initial_scores)
    damped_weight = (damping * F.col("weight") / F.col("out_weight")).alias("share")
    transitions = checkpointed(
        lookup_join(edges, scores, "node", "inner").select(
            "node", "target", damped_weight
        )
    )
    is_skewed = metrics["most_edges"] > MAX_EDGES_PER_TASK

    with session_settings(nodes.sparkSession, CODEGEN_REUSE_SETTINGS):
        for _ in range(MAX_CHECKPOINTS):
            teleport_mass = (1 - damping) * metrics["score"] + damping * metrics[
                "stranded"
            ]
            scores, metrics = _checkpoint_scores(
                _run_iterations(
                    scores, transitions, teleport_mass / metrics["nodes"], is_skewed
                )
            )
            if metrics["change"] < tolerance:
                normalized = scores.withColumn(
                    "score", F.col("score") / metrics["score"]
                )
                return normalized.drop("out_edges", "before")
    raise RuntimeError(f"PageRank did not converge to {tolerance}")
