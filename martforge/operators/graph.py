"""Connected components of an undirected graph held as an edge table.

Two steps alternate until the edges no longer change. In the first, every
vertex links its larger neighbours to its smallest neighbour; in the second,
every vertex links its smaller neighbours, and itself, to the smallest of
them. Both keep components whole, and together they turn each component into a
star around its smallest vertex in a number of rounds that grows with the
logarithm of the longest path. Edges are written to the session's checkpoint
folder after each round, so neither the plan nor the work lost with an
executor grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import checkpoint_root, release_shuffles


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each vertex to the smallest in its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them. Edges point from larger to smaller."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per vertex on an edge: (vertex, component), component being the
    smallest vertex id reachable from it. Edges with a null end are ignored."""
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    loops = ends.where("a = b").select(F.col("a").alias("vertex"), F.col("a").alias("component")).distinct()
    links = ends.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = None
    while True:
        links = _link_smaller(_link_larger(links)).checkpoint()
        release_shuffles(edges.sparkSession)
        # Equal counts and sums of edge hashes: the round has changed nothing.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    joined = stars.unionByName(roots)
    return joined.unionByName(loops.join(joined.select("vertex"), "vertex", "left_anti"))


def component_table(edges: DataFrame, src: str, dst: str, vertex_name: str) -> DataFrame:
    """Each vertex with its component id and the component's size."""
    comp = connected_components(edges, src, dst)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias(vertex_name), F.col("component").alias("component_id"), "component_size"
    )
