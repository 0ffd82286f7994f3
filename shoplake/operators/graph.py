"""Graph algorithms as iterated DataFrame joins and aggregates.

Each round is a join of the edge list with the current labels or ranks
and a grouped aggregate with a map-side partial step, so a node with very
many edges is reduced before the shuffle.  Lineage is cut every round with
``DataFrame.checkpoint`` into the session's checkpoint folder, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph.

    Returns ``node`` and ``component``, the least node it is connected with,
    for every node that has an edge to another one.  Nodes may be of any
    type with an order.

    Two steps alternate: every node links its larger neighbours to its least
    one, then its smaller neighbours and itself.  Paths halve each time, so
    the rounds grow with the logarithm of the longest path.  A node with very
    many edges is a skewed join key only, which adaptive execution splits.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    links = (edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .where("u != v").distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        links = (smaller.unionByName(least.select("u", F.col("m").alias("v")))
                 .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint())
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == seen:
            break
        seen = state
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph given as (left, right) edges.

    Returns one row per left node with ``component`` = least left id in its
    component, and one row per right node likewise; columns ``side``
    ('left' or 'right'), ``node`` (as text), ``component``.
    """
    null = lambda c: F.lit(None).cast(edges.schema[c].dataType)
    node = lambda side, l, r: F.struct(F.lit(side).alias("side"), l.alias("l"), r.alias("r"))
    pairs = (edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
             .select(node(0, F.col(left), null(right)).alias("src"), node(1, null(left), F.col(right)).alias("dst")))
    found = connected_components(pairs)
    return found.select(F.when(F.col("node.side") == 0, "left").otherwise("right").alias("side"),
                        F.coalesce(F.col("node.l").cast("string"), F.col("node.r").cast("string")).alias("node"),
                        F.col("component.l").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, *, rounds: int = 20, damping: float = 0.85,
             checkpoint_every: int = 5) -> DataFrame:
    """Weighted PageRank on an undirected graph.

    ``nodes``: column ``node``.  ``edges``: ``src``, ``dst``, ``w`` with each
    undirected edge listed once in each direction.  Rank mass of nodes
    without edges is spread evenly over all nodes.  Returns ``node``, ``rank``.
    Each round is one join of the normalised edges with the ranks and one
    grouped sum; the mass of edgeless nodes is a one-number aggregate.
    Rounds are cached and every ``checkpoint_every``-th is checkpointed, so
    lineage stays short and a lost executor recomputes a few rounds at most.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    flagged = (nodes.select("node").distinct()
               .join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("_d")), "node", "left")
               .select("node", F.coalesce(F.col("_d"), F.lit(True)).alias("_d")).checkpoint())
    n = flagged.count()
    norm = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
            .checkpoint())
    ranks = flagged.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    previous = []
    for i in range(rounds):
        dangling = ranks.where(F.col("_d")).agg(F.sum("rank")).first()[0] or 0.0
        contrib = (norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        ranks = (flagged.join(contrib, "node", "left")
                 .select("node", "_d", (F.lit((1 - damping) / n)
                                        + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0))
                                                            + F.lit(dangling / n))).alias("rank")))
        ranks = ranks.checkpoint() if (i + 1) % checkpoint_every == 0 else ranks.cache()
        previous.append(ranks)
        if len(previous) > 2:
            previous.pop(0).unpersist()
    return ranks.select("node", "rank")
