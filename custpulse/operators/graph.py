"""Connected components of a large undirected graph with DataFrame joins.

Implements the alternating Large-Star / Small-Star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014). Each round is a pair of
aggregations and joins over the edge list, so no vertex's neighbourhood is ever
collected into one row or one task; the number of rounds grows with log^2 of the
number of vertices, not with the graph's diameter. Every round's edges are
checkpointed to shared storage to keep the plan short and survive lost executors.
On convergence every vertex points to the smallest vertex of its component.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from custpulse.operators.joins import left_join_dimension
from custpulse.session import reliable_checkpoint

LOG = logging.getLogger(__name__)


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_low(edges: DataFrame, low: DataFrame) -> DataFrame:
    """The edges with ``m`` of their u; a vertex with very many edges is split over tasks."""
    return left_join_dimension(edges, low.withColumnRenamed("u", "_vertex"), F.col("u"), "_vertex")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest vertex of u's
    closed neighbourhood."""
    d = _both_directions(edges)
    low = d.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (_with_low(d.where(F.col("v") > F.col("u")), low)
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Orient edges towards the smaller vertex; connect u and its smaller neighbours to
    the smallest of them."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = _with_low(oriented, low)
    moved = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).distinct()


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")), F.lit(0)).alias("h")).first()
    return int(row["n"]), int(row["h"])


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(vertex, component) for every vertex of the edge list (u, v), where component
    is the smallest vertex of its connected component. Self-loops are allowed."""
    edges = reliable_checkpoint(
        edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    current = edges.where(F.col("u") != F.col("v"))
    previous = _signature(current)
    for round_no in range(max_rounds):
        current = reliable_checkpoint(_small_star(_large_star(current)))
        signature = _signature(current)
        if signature == previous:
            LOG.info("connected components converged after %d rounds", round_no + 1)
            break
        previous = signature
    else:
        raise RuntimeError("connected components did not converge")
    # Now every edge joins a vertex to its component's smallest vertex.
    pointed = current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    with_roots = pointed.unionByName(roots)
    vertices = edges.select(F.col("u").alias("vertex")).unionByName(edges.select(F.col("v").alias("vertex")))
    all_vertices = vertices.distinct()
    return (all_vertices.join(with_roots, "vertex", "left")
            .groupBy("vertex").agg(F.min(F.coalesce("component", "vertex")).alias("component")))
