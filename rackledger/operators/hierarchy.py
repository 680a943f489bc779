"""Traverse parent-child hierarchies of any depth, tolerating missing parents and cycles."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.operators.skew import choose_join_strategy
from rackledger.session import checkpointed


def with_ancestor_path(
    df: DataFrame, start_col: str, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Add ``trail``: the ``landmark`` values on the path from the node in ``start_col`` to the root, nearest first.

    ``edges`` has one row per ``scope`` and ``node``, with its ``parent`` and a ``landmark`` label that identifies the
    node, or is null to omit the node from paths. Traversal stops at a null or unknown parent, or on revisiting a node.
    ``trail`` is empty if the path has no labeled nodes.
    """
    required_nodes = (
        df.select(*scope, F.col(start_col).alias("node"))
        .union(edges.select(*scope, "parent"))
        .distinct()
    )
    # Prune unreferenced leaves: most nodes are leaves, and no path passes through them.
    paths = _compute_ancestor_paths(
        edges.join(required_nodes, [*scope, "node"], "left_semi"),
        scope,
        choose_join_strategy(edges, "node"),
    )
    # The join key can be skewed, since one parent may have most of the children.
    join_func = choose_join_strategy(edges, F.struct(*df.columns))
    joined = join_func(
        df, paths.withColumnRenamed("node", start_col), [*scope, start_col], "left"
    )
    return joined.select(*df.columns, F.coalesce("trail", F.array()).alias("trail"))


def _compute_ancestor_paths(
    edges: DataFrame, scope: Sequence[str], join_func: Callable[..., DataFrame]
) -> DataFrame:
    """Compute the ancestor path of every node using pointer jumping.

    Each iteration appends the path of a node's ``next`` node to its own, doubling the distance covered, so depth d
    takes log2(d) joins. While any path still lacks a labeled ancestor, at least one path grows per iteration, so the
    loop can stop as soon as none does. This also guarantees termination on cycles.
    """
    initial_path = F.when(
        F.col("landmark").isNotNull(), F.array(F.struct("node", "landmark"))
    ).otherwise(F.array())
    paths = checkpointed(
        edges.select(
            *scope, "node", F.col("parent").alias("next"), initial_path.alias("trail")
        )
    )
    finished = paths.where("next IS NULL")
    active = paths.where("next IS NOT NULL")
    combined_path = F.concat("trail", F.coalesce("ahead.trail", F.array()))
    # Truncate at the first repeated node: everything after it repeats the cycle.
    extended_path = F.slice(
        combined_path, 1, F.size(F.array_distinct(combined_path["node"]))
    )
    while True:
        next_paths = finished.union(active).select(
            *scope,
            F.col("node").alias("next"),
            F.struct("next", "trail").alias("ahead")
        )
        paths = checkpointed(
            join_func(active, next_paths, [*scope, "next"], "left").select(
                *scope,
                "node",
                "ahead.next",
                extended_path.alias("trail"),
                (F.size(extended_path) > F.size("trail")).alias("grew")
            )
        )
        finished = finished.union(paths.where("next IS NULL").drop("grew"))
        active = paths.where("next IS NOT NULL").drop("grew")
        if paths.where("grew").isEmpty():
            return finished.union(active).select(
                *scope, "node", F.col("trail.landmark").alias("trail")
            )
