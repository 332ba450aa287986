"""Graph algorithms implemented as joins and aggregations on (``src``, ``dst``) edge tables.

No step collects a node's adjacency list: sums and minima are partially aggregated before each
shuffle, and adaptive query execution splits skewed join partitions. Lineage is truncated by
materializing tables in the shared directory.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import aggregate_by_key, materialize

_STEPS_PER_MATERIALIZATION = 2
_ROWS_PER_TASK = 200_000


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute the ``rank`` of each node within ``steps`` hops of the seeds by power iteration.

    Multiple graphs are ranked at once, identified by the ``graph`` column of both inputs. Edges
    must be distinct, and each seed is a ``node``. Ranks are scaled so that each seed contributes 1,
    which makes thresholds independent of graph size. Divide by their sum to get probabilities.
    """
    edges = materialize(edges.select("graph", F.col("src").alias("node"), "dst"))
    seeds = materialize(seeds.select("graph", "node", F.lit(1.0).alias("rank")))
    # The session's partition count is sized for the corpus. A graph may be far smaller, and excess
    # partitions add overhead to every iteration.
    n_partitions = math.ceil((1 + edges.count() + seeds.count()) / _ROWS_PER_TASK)
    out_weights = aggregate_by_key(
        edges, ["graph", "node"], share=damping / F.count("*")
    )
    weighted_edges = materialize(
        edges.join(out_weights, ["graph", "node"]).coalesce(n_partitions)
    )
    ranks = seed_ranks = materialize(seeds.coalesce(n_partitions))
    for step in range(1, steps + 1):
        contributions = weighted_edges.join(ranks, ["graph", "node"]).select(
            "graph",
            F.col("dst").alias("node"),
            (F.col("rank") * F.col("share")).alias("rank"),
        )
        ranks = (
            contributions.union(seed_ranks)
            .groupBy("graph", "node")
            .agg(F.sum("rank").alias("rank"))
        )
        if step % _STEPS_PER_MATERIALIZATION == 0:
            ranks = materialize(ranks.coalesce(n_partitions))
    return ranks


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Large-star and small-star steps alternate until only stars remain. In practice, the number of
    iterations is logarithmic in the component size (Kiveris et al., 2014).
    """
    high = F.greatest("src", "dst").alias("high")
    low = F.least("src", "dst").alias("low")
    pairs = materialize(
        edges.filter(F.col("src") != F.col("dst")).select(high, low).distinct()
    )
    while not _is_star_forest(pairs):
        pairs = materialize(_small_star(materialize(_large_star(pairs))))
    return pairs.toDF("node", "root")


def _min_neighbours(pairs: DataFrame) -> DataFrame:
    return aggregate_by_key(pairs, ["high"], lowest=F.min("low"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = pairs.join(_min_neighbours(pairs).toDF("low", "lowest"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = pairs.join(_min_neighbours(pairs), "high")
    return joined.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = pairs.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).count() == 0
