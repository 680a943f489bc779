"""Trust and distrust propagation over the host link graph with personalized PageRank, using only Spark expressions.

Trust propagates along outgoing links from trusted hosts (Gyongyi, Garcia-Molina and Pedersen, 2004). Distrust
propagates in reverse, to the hosts that link to blocked ones (Krishnan and Raj, 2006).
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.llm.joins import lookup_join
from rackledger.llm.staging import staged
from rackledger.session import cached

SIGNALS = ("trust", "distrust")
# Each host's adjacency list is split into buckets (the ``fan`` column) of about this size, so a hub spans many rows.
FAN_SIZE = 1000

# Both signals propagate in the same pass, each over its own copy of the graph.
_NODE_KEY = ["signal", "host"]
_ADJACENCY_KEY = [*_NODE_KEY, "fan"]


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Propagate ``trust`` and ``distrust`` from ``seeds`` and return each ``host`` with a nonzero score.

    ``links`` has ``source`` and ``target`` host columns. Links are deduplicated, and self-links and links with a null
    endpoint are dropped. Weights of duplicate seeds are summed, and null weights count as 0. If there are no links,
    the seeds keep their weights.

    A host's score is its seed weight plus ``damping`` times the sum of its in-neighbors' scores, each divided by that
    neighbor's out-degree. This is unnormalized personalized PageRank. Each iteration propagates only the previous
    iteration's deltas, until none remain or damping has reduced a seed's weight by a factor of ``tolerance`` (43
    iterations by default). A host's score is therefore independent of any hosts it is not connected to.

    The links are partitioned once, so each iteration shuffles only scores. A hub's links are spread across many tasks.
    Every iteration is staged, so losing an executor only requires recomputing its share of the current iteration.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("the damping must be below 1, and the tolerance above 0")
    edges = staged(_build_edges(links))
    edge_counts = staged(
        edges.groupBy(_NODE_KEY)
        .count()
        .withColumn("fans", F.ceil(F.col("count") / FAN_SIZE))
    )
    degrees = _partition_and_sort(edge_counts, _NODE_KEY)
    adjacency = _partition_and_sort(
        staged(_build_adjacency_lists(edges, edge_counts)), _ADJACENCY_KEY
    )
    weights = seeds.select(
        "host", *(F.col(signal).cast("double") for signal in SIGNALS)
    ).dropna(subset="host")
    deltas = [
        staged(
            _sum_scores(
                weights.unpivot("host", SIGNALS, "signal", "score").where("score > 0")
            )
        )
    ]
    max_iterations = math.ceil(math.log(tolerance, damping)) if damping else 0
    with cached(degrees, adjacency):
        while len(deltas) <= max_iterations and not deltas[-1].isEmpty():
            deltas.append(
                staged(_propagate_scores(deltas[-1], degrees, adjacency, damping))
            )
    scores = (
        F.sum(F.when(F.col("signal") == name, F.col("score")).otherwise(0.0)).alias(
            name
        )
        for name in SIGNALS
    )
    return reduce(DataFrame.union, deltas).groupBy("host").agg(*scores)


def _build_edges(links: DataFrame) -> DataFrame:
    def make_edge(signal: str, host_col: str, receiver_col: str) -> Column:
        return F.struct(
            F.lit(signal).alias("signal"),
            F.col(host_col).alias("host"),
            F.col(receiver_col).alias("receiver"),
        )

    distinct_links = (
        links.select("source", "target").where("source != target").distinct()
    )
    return distinct_links.select(
        F.inline(
            F.array(
                make_edge("trust", "source", "target"),
                make_edge("distrust", "target", "source"),
            )
        )
    )


def _build_adjacency_lists(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Collect each node's ``receivers`` into one list per hash bucket (``fan``)."""
    edges_with_degree = lookup_join(
        edges, degrees, _NODE_KEY, spread="receiver", counts=degrees
    )
    bucket = F.pmod(F.xxhash64("host", "receiver"), "fans").alias("fan")
    return edges_with_degree.groupBy(*_NODE_KEY, bucket).agg(
        F.collect_list("receiver").alias("receivers")
    )


def _partition_and_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort by ``keys`` so that, once cached, joins on them need no shuffle or sort on this side."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def _propagate_scores(
    deltas: DataFrame, degrees: DataFrame, adjacency: DataFrame, damping: float
) -> DataFrame:
    """Compute each node's score delta for the next iteration."""
    bucket = F.explode(F.sequence(F.lit(0), F.col("fans") - 1)).alias("fan")
    contributions = deltas.join(degrees, _NODE_KEY).select(
        *_NODE_KEY, bucket, (damping * F.expr("score / count")).alias("score")
    )
    return _sum_scores(
        adjacency.join(contributions, _ADJACENCY_KEY).select(
            "signal", F.explode("receivers").alias("host"), "score"
        )
    )


def _sum_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy(_NODE_KEY).agg(F.sum("score").alias("score"))
