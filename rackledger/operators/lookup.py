"""Helpers for broadcasting lookup tables and filtering by selected values."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions import ColumnOrName, as_column
from rackledger.session import checkpointed

MAX_BROADCAST_BYTES = 128 * 2**20
# The planner's estimate is based on compressed file sizes, so only trust it well below the broadcast limit.
_SMALL_TABLE_BYTES = 10 * 2**20


def is_obviously_small(df: DataFrame) -> bool:
    """Return whether the planner's size estimate alone shows that a DataFrame is safe to broadcast."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= min(MAX_BROADCAST_BYTES, _SMALL_TABLE_BYTES)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Measure a lookup table and add a broadcast hint if it fits; otherwise fall back to a shuffle join.

    The planner estimates a lookup derived from a large history table to be as large as that table, and would shuffle
    the fact table before runtime statistics correct the estimate. Materializing the lookup first avoids shuffling the
    facts and their hot keys. It also helps the shuffle join: AQE splits skewed partitions only if both sides read
    directly from a shuffle, which is not the case for a lookup that ends in an aggregate.
    """
    if is_obviously_small(lookup):
        return F.broadcast(lookup)
    lookup = checkpointed(lookup)
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(lookup) if size_bytes <= MAX_BROADCAST_BYTES else lookup


def matches_selection(value: ColumnOrName, selection: Collection[str]) -> Column:
    """Return whether ``value`` is in ``selection``. As in a dashboard filter, an empty selection matches everything."""
    return as_column(value).isin(list(selection)) if selection else F.lit(True)
