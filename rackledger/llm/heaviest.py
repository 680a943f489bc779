"""Top-k selection by weight from a table of counts."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_DOUBLING = 8


def top_k_by_weight(
    df: DataFrame, weight: Column, limit: int, *tie_breakers: str
) -> pa.Table:
    """Collect the top ``limit`` rows of a staged DataFrame by positive ``weight``, in descending order.

    A naive top-k sends ``limit`` rows from every partition to a single task. To avoid this, a log-scale histogram of a
    few hundred buckets first finds a weight threshold below which rows can be pruned.
    """
    bucket = F.floor(F.log2(weight) * _BUCKETS_PER_DOUBLING)
    histogram = dict(sorted(df.groupBy(bucket).count().collect(), reverse=True))
    min_bucket = next(
        (
            bucket_id
            for bucket_id, cumulative_count in zip(
                histogram, accumulate(histogram.values())
            )
            if cumulative_count >= limit
        ),
        None,
    )
    candidates_df = df if min_bucket is None else df.where(bucket >= min_bucket)
    return candidates_df.orderBy(weight.desc(), *tie_breakers).limit(limit).toArrow()
