"""Join cumulative counter readings to their values from the previous poll."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.ordering import with_preceding_max


def with_previous_poll_time(
    polls: DataFrame, source_keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return one row per source and poll time, with the time of the source's previous poll as ``previous_time``."""
    return with_preceding_max(
        polls.select(*source_keys, time_col).distinct(),
        source_keys,
        [time_col],
        time_col,
        "previous_time",
    )


def with_previous_counters(
    readings: DataFrame,
    source_keys: Sequence[str],
    item_col: str,
    time_col: str,
    counter_cols: Sequence[str],
    polls: DataFrame,
) -> DataFrame:
    """Add ``previous_time`` and a ``previous`` struct with the item's counters from the immediately preceding poll.

    ``previous`` is null if the item was missing from that poll, even if it appeared in an earlier one. Readings must be
    unique by source, item and time. ``polls`` holds the source and time of every poll, including polls with no readings.

    Only the distinct poll times are sorted. The readings are self-joined on their full key, so a high-volume source is
    distributed across the cluster.
    """
    poll_times = broadcast_if_small(
        with_previous_poll_time(polls, source_keys, time_col)
    )
    previous = readings.select(
        *source_keys,
        item_col,
        F.col(time_col).alias("previous_time"),
        F.struct(*counter_cols).alias("previous")
    )
    return readings.join(poll_times, [*source_keys, time_col]).join(
        previous, [*source_keys, item_col, "previous_time"], "left"
    )
