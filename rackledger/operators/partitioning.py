"""Repartition by row count, so that partition size stays constant as a table grows.

Spark sizes partitions by compressed bytes. Telemetry compresses so well that one partition can hold millions of rows,
which take gigabytes of memory when hashed or sorted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rackledger.operators.lookup import is_obviously_small

# Tuned for rows of a few hundred bytes, such as counter series.
ROWS_PER_TASK = 300_000
# Increase the partition count by up to this factor to use cores that would otherwise be idle.
_MAX_SPLIT_FACTOR = 16
# Up to this many partitions, Spark writes shuffle output directly. Above it, each map task sorts its input first.
_BYPASS_MERGE_THRESHOLD = 200
# The map-side sort holds one copy of each row, whereas post-shuffle aggregates hold several.
_SHUFFLE_TASKS_PER_SCAN_TASK = 4
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def choose_partition_count(spark: SparkSession, full_partitions: float) -> int:
    """Return the partition count for data that would fill ``full_partitions``, splitting further to use idle cores."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, full_partitions * _MAX_SPLIT_FACTOR
    )
    return math.ceil(max(1, full_partitions, target_parallelism))


def estimate_partition_count(df: DataFrame, row_weight: float = 1) -> int:
    """Count the rows eagerly and return a partition count; see ``choose_partition_count``.

    ``row_weight`` is the memory footprint of one row relative to a typical row.
    """
    return choose_partition_count(
        df.sparkSession, df.count() * row_weight / ROWS_PER_TASK
    )


def spread(df: DataFrame, keys: Sequence[str], row_weight: float = 1) -> DataFrame:
    """Hash-partition by ``keys`` into ``estimate_partition_count`` partitions. Small tables skip the row count.

    Very large tables also need more scan partitions, so ``spark.sql.files.minPartitionNum`` is raised for them. Spark
    reads that setting only at execution time, so the change stays in effect for the session.
    """
    if is_obviously_small(df):
        return df.repartition(*keys)
    num_partitions = estimate_partition_count(df, row_weight)
    if num_partitions > _BYPASS_MERGE_THRESHOLD:
        _ensure_min_scan_partitions(
            df.sparkSession, math.ceil(num_partitions / _SHUFFLE_TASKS_PER_SCAN_TASK)
        )
    return df.repartition(num_partitions, *keys)


def repartition_by_key_range(
    df: DataFrame, keys: Sequence[str], row_weight: float = 1
) -> DataFrame:
    """Range-partition by ``keys`` into ``estimate_partition_count`` partitions.

    Sampling the range boundaries costs an extra scan, but co-locates adjacent keys, so each partition covers only a few
    days or groups.
    """
    return df.repartitionByRange(estimate_partition_count(df, row_weight), *keys)


def _ensure_min_scan_partitions(spark: SparkSession, num_partitions: int) -> None:
    default_partitions = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    if num_partitions > int(
        spark.conf.get(_MIN_SCAN_PARTITIONS_KEY, None) or default_partitions
    ):
        spark.conf.set(_MIN_SCAN_PARTITIONS_KEY, num_partitions)
