"""Iterative graph algorithms over DataFrames of nodes and edges.

Each iteration is a join of the current values with the edges and a
grouped sum or minimum (partial aggregation handles high-degree nodes).
The values are checkpointed every iteration so lineage stays short and a
lost executor only repeats the current step. The driver gets the dangling
mass, the convergence measure and, for graphs of bounded size, the scores that
it broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.joins import DEFAULT_BROADCAST_ROWS
from tunestar.session import checkpoint_dir


def step_shares(edges: DataFrame) -> DataFrame:
    """Stored ``(src, dst, p)``: the share ``p`` of each edge in the weight that leaves its source.

    Edges to one node lie in one partition, so sums per ``dst`` are complete before they are shuffled.
    """
    checkpoint_dir(edges.sparkSession)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    shares = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    return shares.repartition("dst").checkpoint(eager=True)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 200) -> DataFrame:
    """Weighted PageRank: ``nodes(id)``, ``edges(src, dst, weight)`` -> ``(id, score)``.

    A step follows an out-edge with probability proportional to its weight;
    a node without out-edges jumps uniformly to any node. Scores sum to 1.
    """
    checkpoint_dir(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("score"))
    norm = step_shares(edges)
    has_out = norm.select(F.col("src").alias("id"), F.lit(True).alias("_out")).distinct()
    ranks = nodes.select("id", F.lit(1.0 / n).alias("score")).join(has_out, "id", "left").select(
        "id", "score", F.coalesce("_out", F.lit(False)).alias("_out")
    ).checkpoint(eager=True)
    for _ in range(max_iter):
        dangling = ranks.where(~F.col("_out")).agg(F.sum("score")).first()[0] or 0.0
        # Up to this many scores are broadcast, so the edges stay where they are.
        known = F.broadcast(ranks) if n <= DEFAULT_BROADCAST_ROWS else ranks
        contrib = norm.join(known, F.col("src") == F.col("id")).drop("id").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("score") * F.col("p")).alias("_c")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.join(contrib, "id", "left")
            .select("id", (F.lit(base) + F.lit(damping) * F.coalesce("_c", F.lit(0.0))).alias("score"), "_out",
                    F.col("score").alias("_old"))
            .checkpoint(eager=True)
        )
        delta = new.agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0]
        ranks = new.drop("_old")
        if delta < tol:
            return ranks.select("id", "score")
    raise RuntimeError(f"PageRank did not settle within {max_iter} steps")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component: ``nodes(id)``, ``edges(src, dst)``
    (undirected) -> ``(id, component)``.
    """
    stars = component_links(edges).select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return nodes.join(stars, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def component_links(edges: DataFrame) -> DataFrame:
    """One row ``(src, dst)`` for each node that is not the smallest of its
    component; ``dst`` is that smallest node. Ids may be of any ordered type.

    Alternates two steps until the edges stop changing. The large-star step ties a
    node's larger neighbours to the smallest node around it, the small-star step
    ties the smaller ones to it. Each pair of steps shortens long paths by a
    constant factor, so rounds grow with the logarithm of the longest path.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        F.col("src") != F.col("dst")
    ).distinct().checkpoint(eager=True)
    seen = _fingerprint(current)
    while seen[0]:
        turned = current.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        around = current.unionByName(turned)
        smallest = around.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_least"))
        larger = turned.join(smallest, "src").select(F.col("dst").alias("src"), F.col("_least").alias("dst")).distinct()
        least = larger.groupBy("src").agg(F.min("dst").alias("_least"))
        smaller = larger.join(least, "src").where(F.col("dst") != F.col("_least")).select(
            F.col("dst").alias("src"), F.col("_least").alias("dst")
        )
        current = smaller.unionByName(least.select("src", F.col("_least").alias("dst"))).distinct().checkpoint(eager=True)
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    return current


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of edges and an order-free sum of their hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())
