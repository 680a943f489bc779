"""Streaming aggregation of counter samples over tumbling windows."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import total
from rackledger.functions.times import (
    QUARTER_HOUR,
    floor_time,
    to_microseconds,
    shift_time,
)
from rackledger.jobs import job
from rackledger.operators.partitioning import spread
from rackledger.plans.virtualization.counters import AGGREGATE_INSTANCE, explode_samples
from rackledger.sinks.days import DATE_COLUMN
from rackledger.sinks.parts import PartitionedTable, Parts
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.streaming.runner import run_stream

WINDOW_KEY = ["vcenter_uuid", "entity_moid", "counter_id", "instance", "interval_start"]

PERF_WINDOWS = SeriesTable("perf_windows", WINDOW_KEY, "interval_start")
# Stream state: the samples of windows that have not been written yet, partitioned by window start. A table is used
# instead of Spark's watermarked state because that watermark tracks a single time column, so one future-dated sample
# would close every window.
OPEN_WINDOWS = PartitionedTable("perf_open_windows")

# The event-time and arrival-time watermarks stored with the state, each mapped to the column whose maximum it tracks.
_WATERMARK_COLUMNS = {
    "newest_sample": "sample.sample_timestamp",
    "newest_arrival": "landed_at",
}
# Initial watermark value, in microseconds, before any sample has been seen.
_MIN_TIMESTAMP_MICROS = -(2**62)
# Size of a sample row relative to a series row: a task can hold several samples in place of one series.
_SAMPLE_SIZE_RATIO = 1 / 3


def get_on_time_samples(
    series_df: DataFrame, size: timedelta, lateness: timedelta
) -> DataFrame:
    """Return the window key, ``landed_at`` and ``sample`` for samples that landed by window end plus ``lateness``."""
    sample = F.struct(
        "sample_timestamp", "collection_timestamp", "series_no", "sample_no", "value"
    )
    return (
        explode_samples(series_df)
        .fillna(AGGREGATE_INSTANCE, "instance")
        .withColumn("interval_start", floor_time("sample_timestamp", size))
        .where(F.col("landed_at") <= shift_time("interval_start", size + lateness))
        .select(*WINDOW_KEY, "landed_at", sample.alias("sample"))
    )


def window_stats(samples: DataFrame) -> DataFrame:
    """Compute raw statistics over the distinct samples in each window."""
    # Repartition first so that scan tasks do not sort all the samples in their files, which would spill to disk.
    repartitioned_df = spread(
        samples.select(*WINDOW_KEY, "sample"),
        ["vcenter_uuid", "entity_moid", "interval_start"],
        _SAMPLE_SIZE_RATIO,
    )
    # collect_set deduplicates the samples. Each set is bounded by one counter of one device in one window.
    windows_df = repartitioned_df.groupBy(WINDOW_KEY).agg(
        F.sort_array(F.collect_set("sample")).alias("samples")
    )
    values = F.col("samples.value")
    return windows_df.select(
        *WINDOW_KEY,
        F.size(values).cast("bigint").alias("sample_count"),
        (total(values) / F.size(values)).alias("value_avg"),
        F.array_min(values).alias("value_min"),
        F.array_max(values).alias("value_max"),
        F.element_at(values, 1).alias("value_first"),
        F.element_at(values, -1).alias("value_last"),
    )


def load_samples(warehouse: Warehouse, samples: DataFrame, lifetime: timedelta) -> None:
    """Append the windows closed by a batch, and only then evict them from state and save the remaining samples.

    A window closes ``lifetime`` after its start, according to both watermarks: event time must reach that point, which
    completes the window, and arrival time must pass it, so that no further sample can be on time. A buffered sample is
    written once and read once, when its window closes. The cost of a batch therefore depends on its own rows and the
    closing windows, not on the number of open windows.
    """
    state = OPEN_WINDOWS.current(warehouse)
    window_start = F.unix_micros("interval_start")
    previous_watermarks = {
        name: F.lit(state.facts.get(name, _MIN_TIMESTAMP_MICROS))
        for name in _WATERMARK_COLUMNS
    }
    watermarks = samples.agg(
        *(
            F.greatest(
                F.max(F.unix_micros(_WATERMARK_COLUMNS[name])),
                previous_watermarks[name],
            ).alias(name)
            for name in previous_watermarks
        )
    )
    watermarks = watermarks.first()
    cutoff_micros = min(
        watermarks.newest_sample, watermarks.newest_arrival - 1
    ) - to_microseconds(lifetime)
    closed_df = samples.where(window_start <= cutoff_micros)
    closing_partitions = _get_windows_started_by(state, cutoff_micros)
    warehouse.store(
        PERF_WINDOWS,
        window_stats(
            closed_df.union(state.read(closing_partitions))
            if closing_partitions
            else closed_df
        ),
    )
    state.publish(
        samples.where(window_start > cutoff_micros),
        window_start,
        dropped=closing_partitions,
        **watermarks.asDict(),
    )


def _get_windows_started_by(state: Parts, cutoff_micros: int) -> set[str]:
    return {
        window_start
        for window_start in state.holders
        if int(window_start) <= cutoff_micros
    }


@job
def stream_perf_windows(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    size: timedelta = QUARTER_HOUR,
    lateness: timedelta = timedelta(hours=1),
    max_files_per_batch: int | None = None,
    poll_interval: timedelta | None = None,
) -> DataFrame:
    """Aggregate incoming counter samples into 15-minute windows, appending each window once when it is complete.

    A window is complete once an accepted sample at least ``lateness`` past its end has been seen. If that sample's
    timestamp is later than its arrival time, on-time samples may still follow, so the window is returned but not yet
    written.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lifetime = size + lateness
    samples_df = get_on_time_samples(
        Landing(spark, landing_dir).stream("perf_series", max_files_per_batch),
        size,
        lateness,
    )
    run_stream(
        samples_df,
        warehouse,
        PERF_WINDOWS.name,
        partial(load_samples, lifetime=lifetime),
        poll_interval,
    )
    state = OPEN_WINDOWS.current(warehouse)
    complete_df = window_stats(
        state.read(
            _get_windows_started_by(
                state, state.facts["newest_sample"] - to_microseconds(lifetime)
            )
        )
    )
    return PERF_WINDOWS.read(warehouse).drop(DATE_COLUMN).unionByName(complete_df)
