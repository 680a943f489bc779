"""Deduplicate rows by key and select the latest snapshot per source."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INLINED_MOMENTS = 20_000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order``."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order``."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Use an aggregate instead of a window so that each task reduces a hot key to one row before the shuffle.
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    )
    return deduplicated.select(
        *(name if name in keys else f"_winner.{name}" for name in rows.columns)
    )


def null_key_discriminator(keys: Sequence[str], origin: Sequence[str]) -> Column:
    """Return an extra key column that keeps rows with a null in their key distinct, as a SQL unique constraint does."""
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    return F.when(has_null_key, F.struct(*origin))


def drop_later_arrivals(
    rows: DataFrame, keys: Sequence[str], arrival: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the earliest arrival. Rows with a null in any key column are all retained."""
    with_discriminator = rows.withColumn(
        "_origin", null_key_discriminator(keys, arrival)
    )
    return first_per_key(with_discriminator, [*keys, "_origin"], arrival).drop(
        "_origin"
    )


def filter_at_timestamps(
    rows: DataFrame, timestamps: DataFrame, time: str = "collection_timestamp"
) -> DataFrame:
    """Return the history rows that match a row of ``timestamps`` on all its columns.

    ``timestamps`` must be distinct and include the ``time`` column. If it has at most ``MAX_INLINED_MOMENTS`` rows, the
    times are inlined as filter literals, which enables file skipping and avoids shuffling the history.
    """
    limited = (
        timestamps.withColumn(time, F.unix_micros(time))
        .dropna(subset=time)
        .limit(MAX_INLINED_MOMENTS + 1)
    )
    collected = limited.toArrow()
    if collected.num_rows == 0:
        return rows.limit(0)
    if collected.num_rows <= MAX_INLINED_MOMENTS:
        literals = ", ".join(
            f"timestamp_micros({micros})"
            for micros in sorted(set(collected[time].to_pylist()))
        )
        rows = rows.where(f"`{time}` IN ({literals})")
        timestamps = F.broadcast(
            rows.sparkSession.createDataFrame(collected, limited.schema)
        )
        timestamps = timestamps.withColumn(time, F.timestamp_micros(time))
    # A semi join would return the same rows but prevent nested schema pruning in the scan.
    return rows.join(timestamps, timestamps.columns).select(rows.columns)


def get_latest_snapshot(
    rows: DataFrame, scope: Sequence[str], time: str = "collection_timestamp"
) -> DataFrame:
    """Return the rows at the latest ``time`` for each ``scope``, or for the whole table if ``scope`` is empty."""
    return filter_at_timestamps(
        rows, rows.groupBy(*scope).agg(F.max(time).alias(time)), time
    )
