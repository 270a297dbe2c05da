"""Connected components of an undirected graph held as DataFrames.

Alternating star contraction: every edge list is rewritten so that vertices
point at ever smaller neighbours, until each component is one star around its
smallest vertex. A chain of n links needs about log(n) rounds, where passing
labels along the links would need n. A vertex with very many neighbours is
handled by a partial aggregate and a join that adaptive execution can split.
Each round's edges are written once, so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.operators.materialize import materialize


def star_edges(memberships: DataFrame, vertex: str, group: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest
    member. This connects the group with one edge per member instead of
    one per pair."""
    hub = memberships.groupBy(group).agg(F.min(vertex).alias("_hub"))
    return (memberships.join(hub, group)
            .filter(F.col(vertex) != F.col("_hub"))
            .select(F.col(vertex).alias("src"), F.col("_hub").alias("dst")))


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every vertex's larger neighbours to its smallest neighbour (or to
    itself, if it is smaller than all of them)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = (both.groupBy("src").agg(F.min("dst").alias("_m"))
             .select("src", F.least("src", "_m").alias("_m")))
    return (both.filter(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct())


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them.
    Expects edges that point from the larger to the smaller vertex."""
    least = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = (edges.join(least, "src").filter(F.col("dst") != F.col("_m"))
             .select(F.col("dst").alias("src"), F.col("_m").alias("dst")))
    return moved.unionByName(least.withColumnRenamed("_m", "dst")).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
    return tuple(row)


def component_stars(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex that an edge joins to a
    smaller one; each component's smallest vertex has no row. ``edges`` has
    ``src`` and ``dst``; direction, repeats and loops do not matter."""
    stars = materialize(edges.filter(F.col("src") != F.col("dst"))
                        .select(F.greatest("src", "dst").alias("src"),
                                F.least("src", "dst").alias("dst")).distinct(), "graph_edges")
    before = _state(stars)
    while before[0]:
        stars = materialize(_smaller_to_smallest(_larger_to_smallest(stars)), "graph_edges")
        now = _state(stars)
        if now == before:
            break
        before = now
    return stars.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` where ``component`` is the smallest vertex id
    of its component. ``vertices`` has one column ``vertex``; ``edges`` has
    ``src`` and ``dst`` (direction is ignored)."""
    return (vertices.join(component_stars(edges), "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))
