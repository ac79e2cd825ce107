"""Connected components of an undirected graph by alternating star
operations, with lineage cut at every round."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from auditlake.sources.lake import checkpoint_root


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """Label every vertex that has an edge with the smallest vertex of its
    component; returns (vertex, component).

    Each round hooks every vertex's larger neighbours to its smallest one
    (large star), then every vertex and its smaller neighbours to the
    smallest of them (small star). Both keep the components, and the edges
    turn into one star per component in a number of rounds that grows with
    the logarithm of the longest chain, so no limit on rounds is needed.
    Every step is an aggregate that combines map-side and a join with its
    one-row-per-vertex result, so a vertex with very many edges can be split
    over tasks. Edges with a NULL end are ignored; an edge from a vertex to
    itself gives a component of its own. Each round's edges are checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    given = (edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
             .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct().checkpoint())
    alone = given.where("u = v").select("u", "v")
    stars, before = given.where("u > v"), _fingerprint(given.where("u > v"))
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return (stars.unionByName(stars.select(F.col("v").alias("u"), "v")).unionByName(alone)
            .groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("component")))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Edges from every vertex's larger neighbours to its smallest neighbour
    or itself, whichever is smaller."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Edges from every vertex and its smaller neighbours to the smallest."""
    low = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = pairs.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    """Count and order-free hash of the edges, to see whether a round changed any."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
