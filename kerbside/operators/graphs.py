"""Iterative graph algorithms on DataFrames. Iterations are checkpointed to shared storage to truncate lineage."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import Checkpoint, pin
from kerbside.cluster.skew import join_lookup

_STEPS_PER_CHECK = 8


def _relabel(df: DataFrame, column: str, merges: Checkpoint) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into."""
    joined = join_lookup(
        df,
        merges.frame.withColumnRenamed("node", column),
        [column],
        merges.size_bytes,
        "left",
    )
    return joined.withColumn(column, F.coalesce("merged_into", column)).drop(
        "merged_into"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge ``a``-``b`` to a different node.

    Each component is labelled with one of its nodes. The graph is contracted until no edges remain: each node
    merges into the node with the lowest hash within two hops. Reseeding the hash on every iteration shrinks
    even long paths by a constant factor, so the iteration count is logarithmic (Lacki, Mirrokni and
    Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    graph = pin(_symmetrize_edges(edges), "links")
    merge_history: list[Checkpoint] = []
    while graph.rows:
        merges = pin(_choose_merges(graph, seed=len(merge_history)), "merges")
        merge_history.append(merges)
        contracted = _relabel(_relabel(graph.frame, "a", merges), "b", merges)
        graph = pin(_symmetrize_edges(contracted), "links")
    if not merge_history:
        return graph.frame.toDF("node", "component")
    # Resolve merges in reverse so each iteration's nodes are processed once. Relabelling preserves table size.
    resolved = merge_history.pop()
    for merges in reversed(merge_history):
        composed = _relabel(merges.frame.toDF("origin", "target"), "target", resolved)
        resolved = merges._replace(
            frame=composed.selectExpr("origin AS node", "target AS merged_into")
        )
    return resolved.frame.toDF("node", "component")


def _choose_merges(graph: Checkpoint, seed: int) -> DataFrame:
    """Return ``node, merged_into``. Both hops use partial aggregation to avoid skew on high-degree nodes."""
    hashed_nodes = (
        F.expr(f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)")
        for endpoint in "ab"
    )
    one_hop = graph.frame.groupBy("b").agg(
        F.min(F.least(*hashed_nodes)).alias("ticket")
    )
    # Size bound: one_hop has at most one row per edge, each less than twice the size of an edge.
    two_hops = join_lookup(graph.frame, one_hop, ["b"], 2 * graph.size_bytes)
    return two_hops.groupBy(F.col("a").alias("node")).agg(
        F.min("ticket").node.alias("merged_into")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank as ``node, out_weight, score`` from ``source, target, weight`` edges, one row per pair.

    The scores are the stationary distribution of a random walk that follows an edge with probability
    ``damping`` and otherwise, or at a dangling node, teleports. Teleportation is uniform, so the scores are
    proportional to the solution of ``ranks = 1 + damping * inflow(ranks)``, which can be iterated without a
    global sum. The L1 error of the scores is at most about ``tolerance``.
    """
    edges = pin(edges, "flows").frame
    endpoints = edges.selectExpr("source AS node", "weight").union(
        edges.selectExpr("target", "0")
    )
    nodes = pin(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight")), "nodes"
    )
    sources = nodes.frame.withColumnRenamed("node", "source")
    transitions = join_lookup(edges, sources, ["source"], nodes.size_bytes).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("chance"),
    )
    # Zero-probability self-loops keep nodes with no incoming edges from dropping out of the iteration.
    self_loops = nodes.frame.selectExpr(
        "node AS source", "node AS target", "0D AS chance"
    )
    transitions = pin(transitions.unionByName(self_loops), "moves").frame
    scores = _iterate_until_converged(
        nodes.frame.selectExpr("node", "1D AS v0"), transitions, damping, tolerance
    )
    return nodes.frame.join(scores, "node")


def _iterate_until_converged(
    ranks: DataFrame, transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run batches of power iterations until the ranks converge, and return ``node, score``."""
    last_col = f"v{_STEPS_PER_CHECK}"
    deltas = [f"(v{step + 1} - v{step})" for step in range(_STEPS_PER_CHECK)]
    dot_products = ", ".join(f"sum({a} * {b})" for a in deltas for b in deltas)
    metric_exprs = {
        "total": f"sum({last_col})",
        "change": f"sum(abs{deltas[-1]})",
        "gram": f"array({dot_products})",
    }
    previous_residual, extrapolate = math.inf, True
    while True:
        iterates, node_count, _, metrics = pin(
            _run_power_iterations(ranks, transitions), "visits", **metric_exprs
        )
        total, residual, gram = map(metrics.get, metric_exprs)
        if not node_count or residual * damping / (1 - damping) <= tolerance * total:
            return iterates.select("node", (F.col(last_col) / total).alias("score"))
        # Fall back to plain power iteration, which always converges, once extrapolation stops helping.
        extrapolate = extrapolate and residual < damping * previous_residual
        previous_residual = residual
        weights = (
            _extrapolation_weights(gram) if extrapolate else {_STEPS_PER_CHECK: 1.0}
        )
        ranks = iterates.select(
            "node",
            sum(F.col(f"v{step}") * w for step, w in weights.items()).alias("v0"),
        )


def _run_power_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Starting from the ranks in ``v0``, add the result of each iteration as ``v1``, ``v2`` and so on.

    The transitions are shuffled once and reused; each aggregation leaves the ranks partitioned for the next join.
    Skew is bounded because a node has at most one transition to each other node, regardless of its traffic.
    """
    for step in range(_STEPS_PER_CHECK):
        previous_rank_exprs = (
            f"max(v{i}) FILTER (WHERE source = target) AS v{i}" for i in range(step + 1)
        )
        ranks = (
            transitions.join(ranks.hint("shuffle_hash"), F.expr("source = node"))
            .groupBy(F.col("target").alias("node"))
            .agg(
                *map(F.expr, previous_rank_exprs),
                F.expr(f"1 + sum(chance * v{step}) AS v{step + 1}"),
            )
        )
    return ranks


def _extrapolation_weights(gram: list[float]) -> dict[int, float]:
    """Return per-iteration weights that sum to 1 and minimise the residual (reduced rank extrapolation).

    Without extrapolation, nearly isolated subgraphs, such as an island, take over a hundred iterations to converge.
    """
    gram_matrix = np.reshape(gram, (_STEPS_PER_CHECK, _STEPS_PER_CHECK))
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    regularized = gram_matrix * np.outer(scale, scale) + 1e-14 * np.eye(
        _STEPS_PER_CHECK
    )
    weights = scale * np.linalg.solve(regularized, scale)
    return dict(enumerate((weights / weights.sum()).tolist(), start=1))
