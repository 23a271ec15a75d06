"""Iterative graph operators on DataFrames: PageRank and connected components.

Both iterate joins and aggregates until convergence, with one action per round that
carries the convergence test. Lineage is cut with ``checkpoint()``, which writes the
state to the cluster's checkpoint folder: plans stay small and a lost executor
recomputes at most a few rounds. PageRank reads the previous round's ranks exactly once
per round (a self-edge per node carries the old value through the same join as the
neighbours' contributions), so its plan grows linearly and it can persist between
checkpoints; the component steps read their input twice and checkpoint every round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 5


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, relative_error: float = 1e-5,
             max_iter: int = 300) -> DataFrame:
    """Stationary scores on ``nodes`` (column ``node``) over weighted ``edges``
    (``src``, ``dst``, ``weight``).

    Each node passes ``damping`` of its score to its targets in proportion to edge
    weight; nodes without out-edges spread theirs evenly; every node also receives
    ``(1 - damping) / N``. Scores sum to 1. Stops when the L1 change of a round is below
    ``relative_error`` of an even share; raises if ``max_iter`` rounds don't get there."""
    # Rounds run on numbers, as every edge moves in each of them.
    numbers = nodes.select("node").distinct().withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    n = numbers.count()
    if n == 0:
        return numbers.select("node", F.lit(None).cast("double").alias("rank"))
    nodes = numbers.select(F.col("_id").alias("node"))
    edges = (edges.join(numbers.select(F.col("node").alias("src"), F.col("_id").alias("_src")), "src")
             .join(numbers.select(F.col("node").alias("dst"), F.col("_id").alias("_dst")), "dst")
             .select(F.col("_src").alias("src"), F.col("_dst").alias("dst"), "weight"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"),
                                          F.lit(False).alias("self"))
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"),
                          F.lit(True).alias("self"))
    paths = moves.unionByName(selves).checkpoint()
    dangling_nodes = nodes.join(out.withColumnRenamed("src", "node"), "node", "left_anti")
    dangling = float(dangling_nodes.count()) / n
    ranks = (nodes.join(dangling_nodes.withColumn("_dangling", F.lit(True)), "node", "left")
             .select("node", F.coalesce("_dangling", F.lit(False)).alias("_dangling"),
                     F.lit(1.0 / n).alias("rank")).checkpoint())
    for i in range(1, max_iter + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        # A broadcast would send all ranks through the driver in every round.
        flows = paths.join(ranks.withColumnRenamed("node", "src").hint("shuffle_hash"), "src")
        new = (flows.groupBy(F.col("dst").alias("node"))
               .agg(F.max(F.when(F.col("self"), F.col("_dangling"))).alias("_dangling"),
                    F.max(F.when(F.col("self"), F.col("rank"))).alias("_old"),
                    F.sum(F.col("rank") * F.col("p")).alias("_in"))
               .select("node", "_dangling", "_old", (F.lit(base) + F.lit(damping) * F.col("_in")).alias("rank")))
        new = _keep(new, i)
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("_dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling")).first()
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < relative_error / n:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds")
    return ranks.join(numbers, ranks["node"] == numbers["_id"]).select(numbers["node"], "rank")


def _symmetric(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its neighbourhood."""
    both = _symmetric(edges)
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(least, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).filter(F.col("a") != F.col("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    both = _symmetric(edges).filter(F.col("v") <= F.col("u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(least, "u").select(F.col("v").alias("a"), "m")
    selves = least.select(F.col("u").alias("a"), "m")
    return (linked.unionByName(selves).filter(F.col("a") != F.col("m"))
            .select("a", F.col("m").alias("b")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (column ``node``) with the smallest node id reachable from it
    over undirected ``edges`` (``a``, ``b``). Returns ``node``, ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which keep
    the edge count from growing and turn every component into a star around its
    smallest node in O(log^2 n) rounds, independent of the graph's diameter. Per-node
    minima are partially aggregated ``groupBy``s, so a hub costs one small buffer per
    task. The loop ends when the edges form stars: every child has one parent, and no
    parent is itself a child."""
    current = (edges.filter(F.col("a") != F.col("b"))
               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint())
    while True:
        # Each star step reads its input twice, so every round is checkpointed; there
        # are only O(log^2 n) rounds.
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        roles = (current.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
                 .unionByName(current.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
                 .groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")))
        if roles.filter(F.col("up") + F.col("down") > 1).isEmpty():
            break
    star = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (nodes.select("node").distinct().join(star, "node", "left")
            .select("node", F.coalesce("component", F.col("node")).alias("component")))
