"""Graph analyses over the zone-to-zone trip graph, as iterated DataFrame joins.

Trips are first aggregated to weighted edges (one row per zone pair, partial aggregation in
every task), so the graph's size is bounded by the number of zone pairs, not by the number of
trips.  Each algorithm then iterates joins over the edge table.  Intermediate results are
persisted and their lineage is cut with ``checkpoint()`` (written to the session's shared
checkpoint folder) every few rounds, so plans stay small and a lost executor only costs the
rounds since the last checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.session import shared_dir

# Rounds between lineage cuts in iterative algorithms.
CHECKPOINT_EVERY = 8
# Nodes per partition of the per-round state; the partition count follows the graph's size
# (never more than the session's shuffle partitions), so a small graph is not spread over
# hundreds of near-empty tasks in every round.
NODES_PER_PARTITION = 64


def _partitions(spark, nodes: int) -> int:
    session = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(session, -(-nodes // NODES_PER_PARTITION)))


def weighted_edges(trips: DataFrame, src: str = "pulocationid",
                   dst: str = "dolocationid") -> DataFrame:
    """``src, dst, w``: trips per directed zone pair, both ends non-null, self-loops kept."""
    return (trips.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
            .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def _nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("node"))
            .union(edges.select(F.col("dst").alias("node"))).distinct())


class _Iteration:
    """The current state of an iterative algorithm: persisted, materialised once per round,
    with its lineage cut by a checkpoint every few rounds."""

    def __init__(self, df: DataFrame, checkpoint_every: int = CHECKPOINT_EVERY):
        shared_dir(df.sparkSession)
        self.round = 0
        self.every = checkpoint_every
        self.df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.rows = self.df.count()

    def advance(self, new: DataFrame, keep_old: bool = False) -> DataFrame:
        """Make ``new`` the current state; release the previous one unless ``keep_old``."""
        self.round += 1
        if self.round % self.every == 0:
            new = new.checkpoint(eager=True)
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        self.rows = new.count()
        old, self.df = self.df, new
        if not keep_old:
            old.unpersist()
        return new


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_rounds: int = 1000, rounds_per_check: int = 4) -> DataFrame:
    """``node, rank``: weighted PageRank; nodes without out-edges spread their rank evenly.

    The ranks solve r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v)/out(u) + D/N), D being the rank
    held by nodes without out-edges.  As D/N is the same for every node, the solution is in
    proportion to that of x(v) = 1/N + d * sum_u x(u) w(u,v)/out(u), which needs no sum over all
    nodes: a round joins the current values with the edges and adds them up per target.  Dividing
    by the total at the end gives the ranks.

    The edges are hash-partitioned by source once; each round's values come out partitioned by
    node, so the join needs no exchange.  Every ``rounds_per_check`` rounds the state is
    checkpointed (cutting lineage) and the L1 change of the values, relative to their total, is
    compared with ``tol``.
    """
    spark = edges.sparkSession
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    nodes = _nodes(edges)
    n = nodes.count()
    if n == 0:
        edges.unpersist()
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    parts = _partitions(spark, n)
    nodes = nodes.repartition(parts, "node").persist(StorageLevel.MEMORY_AND_DISK)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    links = edges.join(out, "src").select(
        "src", "dst", (F.lit(damping) * F.col("w") / F.col("out")).alias("a")) \
        .repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)

    def step(x: DataFrame) -> DataFrame:
        received = (links.join(x.withColumnRenamed("node", "src"), "src")
                    .select(F.col("dst").alias("node"), (F.col("x") * F.col("a")).alias("c"))
                    .repartition(parts, "node")
                    .groupBy("node").agg(F.sum("c").alias("c")))
        return nodes.join(received, "node", "left").select(
            "node", (F.lit(1.0 / n) + F.coalesce("c", F.lit(0.0))).alias("x"))

    state = _Iteration(nodes.select("node", F.lit(1.0 / n).alias("x")), checkpoint_every=1)
    done = 0
    while done < max_rounds:
        previous = state.df
        x = previous
        for _ in range(min(rounds_per_check, max_rounds - done)):
            x = step(x)
        done += rounds_per_check
        x = state.advance(x, keep_old=True)
        total, moved = (x.join(previous.withColumnRenamed("x", "old"), "node")
                        .agg(F.sum("x"), F.sum(F.abs(F.col("x") - F.col("old")))).first())
        change = moved / total
        previous.unpersist()
        if change <= tol:
            break
    else:
        raise RuntimeError(f"ranks still move by {change:.1e} after {max_rounds} rounds")
    for held in (edges, nodes, links):
        held.unpersist()
    return state.df.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``node, component``: the smallest node id of each node's component (edges undirected).

    Min-label propagation: every round each node takes the smallest label among itself and its
    neighbours; it stops when no label changes, after at most the graph's diameter rounds.
    """
    spark = edges.sparkSession
    nodes = _nodes(edges).persist(StorageLevel.MEMORY_AND_DISK)
    parts = _partitions(spark, nodes.count())
    pairs = edges.select("src", "dst")
    undirected = (pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                  .where(F.col("src") != F.col("dst")).distinct()
                  .repartition(parts, "src")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    state = _Iteration(nodes.select("node", F.col("node").alias("component"))
                       .repartition(parts, "node"))
    for _ in range(max_rounds):
        labels = state.df
        # Labels and edges share their partitioning by node, so the joins need no exchange;
        # offers are routed once to their target's partition and reduced there.
        offered = (undirected.join(labels.withColumnRenamed("node", "src"), "src")
                   .select(F.col("dst").alias("node"), "component")
                   .repartition(parts, "node")
                   .groupBy("node").agg(F.min("component").alias("offered")))
        new = (labels.join(offered, "node", "left")
               .select("node", F.least("component", F.coalesce("offered", "component"))
                       .alias("component")))
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        changed = (new.join(labels.withColumnRenamed("component", "old"), "node")
                   .where(F.col("component") != F.col("old")).count())
        state.advance(new)
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    return state.df


def reachability_hops(edges: DataFrame, start: int, max_rounds: int = 100_000) -> DataFrame:
    """``node, hops``: fewest directed edges from ``start`` to every reachable node.

    Breadth-first search: each round joins the frontier with the edges and keeps the targets
    not reached before; it ends when the frontier is empty.
    """
    spark = edges.sparkSession
    parts = _partitions(spark, _nodes(edges).count())
    links = (edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
             .repartition(parts, "src")
             .persist(StorageLevel.MEMORY_AND_DISK))
    reached = _Iteration(spark.createDataFrame([(start, 0)], "node bigint, hops int"))
    for hop in range(1, max_rounds + 1):
        frontier = reached.df.where(F.col("hops") == hop - 1).select(F.col("node").alias("src"))
        nxt = (links.join(frontier, "src").select(F.col("dst").alias("node")).distinct()
               .join(reached.df.select("node"), "node", "left_anti")
               .select("node", F.lit(hop).alias("hops")))
        before = reached.rows
        reached.advance(reached.df.union(nxt))
        if reached.rows == before:
            break
    else:
        raise RuntimeError(f"new nodes are still reached after {max_rounds} hops")
    return reached.df
