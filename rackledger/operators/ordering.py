"""Order-dependent operators that avoid unbounded window partitions.

A plain window function sends all rows of a group to one task. These operators split the sort order into ranges,
process each range independently, and propagate one summary row per range to the ranges that follow.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackledger.functions import ColumnOrName
from rackledger.functions.times import utc_date
from rackledger.session import checkpointed


def top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, ranked from 1. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_rows.withColumn(
        rank_col, (F.monotonically_increasing_id() + 1).cast("int")
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers from 1, per group or across the whole table. ``order`` must break all ties."""
    sorted_df = df.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    slice_key = F.struct(
        F.struct(*groups).alias("group"), F.spark_partition_id().alias("partition_no")
    )
    # Range boundaries are sampled, so checkpoint to ensure the counts and the rows come from the same partitioning.
    partitioned = checkpointed(
        sorted_df.withColumns(
            {"_slice": slice_key, "_position": F.monotonically_increasing_id()}
        )
    )
    slice_stats = partitioned.groupBy("_slice").agg(
        F.count("*").alias("size"), F.min("_position").alias("start")
    )
    # This window is small: each group has at most one row per range partition.
    cumulative_window = Window.partitionBy("_slice.group").orderBy(
        "_slice.partition_no"
    )
    first_row_number = F.sum("size").over(cumulative_window) - F.col("size") + 1
    offsets = slice_stats.select(
        "_slice", (first_row_number - F.col("start")).alias("_shift")
    )
    with_offsets = partitioned.join(
        offsets if groups else F.broadcast(offsets), "_slice"
    )
    return with_offsets.select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def get_quantile_rows(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], quantile: Fraction
) -> DataFrame:
    """Return each group's ``count`` n and the ``order`` columns of its k-th row, where k = ceil(``quantile`` * n).

    Equal rows are pre-aggregated before the shuffle. The counts are then range-partitioned, and for each group only the
    partition containing its k-th row is sorted.
    """
    value_counts = df.groupBy(F.struct(*groups).alias("_group"), *order).agg(
        F.count("*").alias("_rows")
    )
    # Range boundaries are sampled, so checkpoint to ensure the sizes and the rows come from the same partitioning.
    partitioned = checkpointed(
        value_counts.repartitionByRange("_group", *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    def find_rank_bucket(
        buckets: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        """Return the bucket containing ``_rank``, with the rank made relative to the start of that bucket."""
        preceding_count = F.sum("_rows").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col("_rows")
        return buckets.withColumn("_rank", F.col("_rank") - preceding_count).where(
            "_rank BETWEEN 1 AND _rows"
        )

    rank = F.expr(
        f"(count * {quantile.numerator} + {quantile.denominator - 1}) DIV {quantile.denominator}"
    )
    slice_stats = partitioned.groupBy("_group", "_slice").agg(
        F.sum("_rows").alias("_rows")
    )
    slice_stats = slice_stats.withColumn(
        "count", F.sum("_rows").over(Window.partitionBy("_group"))
    ).withColumn("_rank", rank)
    candidates = partitioned.join(
        find_rank_bucket(slice_stats, ["_group"], ["_slice"]).drop("_rows"),
        ["_group", "_slice"],
    )
    return find_rank_bucket(candidates, ["_group", "_slice"], order).select(
        "_group.*", "count", *order
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value_col`` over the preceding rows of each key, or null for the key's first row.

    ``order`` must start with a timestamp and break all ties, and keys must be non-null. The window is partitioned by
    day, so no window partition holds more than one day of a key's rows.
    """
    dated = df.withColumn("_day", utc_date(order[0]))
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_max = dated.groupBy(*keys, "_day").agg(
        F.max(F.max(value_col)).over(prior_days_window).alias("_carried")
    )
    return (
        dated.withColumn("_today", F.max(value_col).over(intraday_window))
        .join(prior_days_max, [*keys, "_day"])
        .select(*df.columns, F.greatest("_today", "_carried").alias(output_col))
    )
