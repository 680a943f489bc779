"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.llm.joins import lookup_join
from rackledger.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a (``node``, ``other``) edge list with the smallest node in its component, as ``root``.

    The number of iterations is logarithmic in component size, the edge count never increases, and a node's neighbours
    never need to be collected in a single task. Self-loops are ignored.
    """
    edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    while True:
        edges = staged(edges.where(F.col("node") != F.col("other")).distinct())
        reversed_edges = edges.select(
            F.col("other").alias("node"), F.col("node").alias("other")
        )
        min_neighbours = _find_min_neighbours(edges.union(reversed_edges))
        root = F.least("node", "lowest")
        # Converged: every component is a star once no node has both a smaller neighbour and more than one edge.
        if min_neighbours.where(
            (F.col("lowest") < F.col("node")) & (F.col("count") > 1)
        ).isEmpty():
            return min_neighbours.select("node", root.alias("root"))
        large_stars = _join_min_neighbours(reversed_edges, min_neighbours).select(
            F.col("other").alias("node"), root.alias("other")
        )
        min_neighbours = _find_min_neighbours(large_stars)
        small_stars = _join_min_neighbours(large_stars, min_neighbours).select(
            "other", "lowest"
        )
        edges = small_stars.union(min_neighbours.select("node", "lowest")).toDF(
            "node", "other"
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return staged(
        edges.groupBy("node").agg(
            F.min("other").alias("lowest"), F.count("*").alias("count")
        )
    )


def _join_min_neighbours(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    return lookup_join(
        edges, min_neighbours, ["node"], spread="other", counts=min_neighbours
    )
