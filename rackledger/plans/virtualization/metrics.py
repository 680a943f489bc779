"""Pivot performance counters into wide tables with one row per VM or host per poll."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.units import KB
from rackledger.jobs import job
from rackledger.plans.virtualization.counters import (
    ALL_DEVICES,
    CPU_USAGE,
    CPU_UTILIZATION,
    DEVICE_LATENCY,
    DISK_READ,
    DISK_WRITE,
    KERNEL_LATENCY,
    MEMORY_USAGE,
    NET_USAGE,
    AGGREGATE_INSTANCE,
    CounterSeries,
    busiest,
    pivot_by_entity,
    combined_statistic,
)
from rackledger.sources.landing import Landing


class Metric(NamedTuple):
    """A metric column: a ``statistic`` of raw samples, summed across ``counters`` and divided by a unit ``divisor``."""

    counters: tuple[str, ...]
    statistic: str
    divisor: int


def _build_metrics(
    name_template: str, *counters: str, statistics: str = "avg", divisor: int = 1
) -> dict[str, Metric]:
    return {
        name_template.format(statistic): Metric(counters, statistic, divisor)
        for statistic in statistics.split()
    }


_KBPS_PER_MBIT = KB // 8

# CPU usage and host memory usage are left in hundredths of a percent.
VM_METRICS = {
    **_build_metrics("cpu_usage_{}", CPU_USAGE, statistics="avg min max"),
    **_build_metrics("cpu_{}_mhz", "cpu.usagemhz.average", statistics="avg min max"),
    **_build_metrics("cpu_ready_{}_ms", "cpu.ready.average", statistics="avg max"),
    **_build_metrics(
        "mem_usage_{}_percent", MEMORY_USAGE, statistics="avg min max", divisor=100
    ),
    **_build_metrics(
        "mem_consumed_{}_mb", "mem.consumed.average", statistics="avg max", divisor=KB
    ),
    **_build_metrics("mem_active_{}_mb", "mem.active.average", divisor=KB),
    **_build_metrics("mem_swapped_{}_mb", "mem.swapped.average", divisor=KB),
    **_build_metrics("mem_balloon_{}_mb", "mem.vmmemctl.average", divisor=KB),
    **_build_metrics("disk_usage_{}_kbps", "disk.usage.average", statistics="avg max"),
    **_build_metrics("disk_read_{}_kbps", DISK_READ),
    **_build_metrics("disk_write_{}_kbps", DISK_WRITE),
    **_build_metrics("disk_total_{}_mbps", DISK_READ, DISK_WRITE, divisor=KB),
    **_build_metrics(
        "disk_read_latency_{}_ms", "disk.totalReadLatency.average", statistics="avg max"
    ),
    **_build_metrics(
        "disk_write_latency_{}_ms",
        "disk.totalWriteLatency.average",
        statistics="avg max",
    ),
    **_build_metrics("net_usage_{}_kbps", NET_USAGE),
    **_build_metrics("net_tx_{}_kbps", "net.transmitted.average"),
    **_build_metrics("net_rx_{}_kbps", "net.received.average"),
    **_build_metrics(
        "net_total_{}_mbps",
        "net.transmitted.average",
        "net.received.average",
        divisor=KB,
    ),
    **_build_metrics("net_packets_tx_{}", "net.packetsTx.average"),
    **_build_metrics("net_packets_rx_{}", "net.packetsRx.average"),
    **_build_metrics("datastore_read_{}_kbps", "datastore.read.average"),
    **_build_metrics("datastore_write_{}_kbps", "datastore.write.average"),
    **_build_metrics("datastore_read_iops_{}", "datastore.numberReadAveraged.average"),
    **_build_metrics(
        "datastore_write_iops_{}", "datastore.numberWriteAveraged.average"
    ),
}
HOST_METRICS = {
    **_build_metrics("cpu_usage_{}", CPU_USAGE, statistics="avg min max"),
    **_build_metrics("cpu_{}_mhz", "cpu.usagemhz.average"),
    **_build_metrics("cpu_utilization_{}", CPU_UTILIZATION),
    **_build_metrics("cpu_core_utilization_{}", "cpu.coreUtilization.average"),
    **_build_metrics("cpu_ready_{}_ms", "cpu.ready.summation"),
    **_build_metrics("cpu_costop_{}_ms", "cpu.costop.summation"),
    **_build_metrics("mem_usage_{}", MEMORY_USAGE, statistics="avg min max"),
    **_build_metrics(
        "mem_consumed_{}_mb", "mem.consumed.average", statistics="avg max", divisor=KB
    ),
    **_build_metrics("mem_active_{}_mb", "mem.active.average", divisor=KB),
    **_build_metrics("mem_swap_used_{}_mb", "mem.swapused.average", divisor=KB),
    **_build_metrics("mem_state_{}", "mem.state.latest", statistics="last"),
    **_build_metrics(
        "disk_usage_{}_mbps", "disk.usage.average", statistics="avg max", divisor=KB
    ),
    **_build_metrics("disk_read_{}_mbps", DISK_READ, divisor=KB),
    **_build_metrics("disk_write_{}_mbps", DISK_WRITE, divisor=KB),
    **_build_metrics("disk_reads_{}", "disk.numberRead.summation"),
    **_build_metrics("disk_writes_{}", "disk.numberWrite.summation"),
    **_build_metrics("disk_device_latency_{}_ms", DEVICE_LATENCY),
    **_build_metrics("disk_kernel_latency_{}_ms", KERNEL_LATENCY),
    **_build_metrics("disk_total_latency_{}_ms", DEVICE_LATENCY, KERNEL_LATENCY),
    **_build_metrics(
        "net_usage_{}_mbps", NET_USAGE, statistics="avg max", divisor=_KBPS_PER_MBIT
    ),
    **_build_metrics(
        "net_tx_{}_mbps", "net.transmitted.average", divisor=_KBPS_PER_MBIT
    ),
    **_build_metrics("net_rx_{}_mbps", "net.received.average", divisor=_KBPS_PER_MBIT),
    **_build_metrics("net_packets_tx_{}", "net.packetsTx.summation"),
    **_build_metrics("net_packets_rx_{}", "net.packetsRx.summation"),
    **_build_metrics("net_dropped_tx_{}", "net.droppedTx.summation"),
    **_build_metrics("net_dropped_rx_{}", "net.droppedRx.summation"),
    **_build_metrics(
        "datastore_read_latency_{}_ms", "datastore.totalReadLatency.average"
    ),
    **_build_metrics(
        "datastore_write_latency_{}_ms", "datastore.totalWriteLatency.average"
    ),
}

# Maximum sample count across all (counter, instance) pairs. Can be requested like any other VM metric.
MAX_SAMPLE_COUNT = "max_sample_count"

DEFAULT_VM_METRICS = (
    MAX_SAMPLE_COUNT,
    "cpu_usage_avg",
    "cpu_usage_min",
    "cpu_usage_max",
    "cpu_ready_avg_ms",
    "mem_usage_avg_percent",
    "mem_usage_max_percent",
    "mem_consumed_avg_mb",
    "net_usage_avg_kbps",
    "disk_total_avg_mbps",
    "net_total_avg_mbps",
    "datastore_read_avg_kbps",
)
DEFAULT_HOST_METRICS = (
    "cpu_usage_avg",
    "cpu_usage_min",
    "cpu_usage_max",
    "cpu_utilization_avg",
    "mem_usage_avg",
    "mem_consumed_avg_mb",
    "disk_read_avg_mbps",
    "disk_write_avg_mbps",
    "net_usage_avg_mbps",
    "net_usage_max_mbps",
    "disk_total_latency_avg_ms",
)


def compute_vm_metrics(
    series: CounterSeries, metrics: Sequence[str] = DEFAULT_VM_METRICS
) -> DataFrame:
    """Compute the requested ``VM_METRICS`` for each VM and poll with at least one VM-level (not per-device) sample."""

    def vm_level_statistic(counter: str, statistic: str) -> Column:
        return combined_statistic(
            counter,
            statistic,
            ALL_DEVICES if counter.startswith("datastore.") else AGGREGATE_INSTANCE,
        )

    vm_level_series = series.of("vm").where(
        F.col("instance").isin(AGGREGATE_INSTANCE, ALL_DEVICES)
    )
    # Only the sample count requires pre-aggregating the series per instance.
    stats = (
        vm_level_series.window_stats()
        if MAX_SAMPLE_COUNT in metrics
        else vm_level_series.summaries()
    )
    agg_exprs = {
        name: (
            F.max("sample_count")
            if name == MAX_SAMPLE_COUNT
            else _aggregate(VM_METRICS[name], vm_level_statistic)
        )
        for name in metrics
    }
    return pivot_by_entity(stats, "vm", agg_exprs)


def compute_host_metrics(
    series: CounterSeries, metrics: Sequence[str] = DEFAULT_HOST_METRICS
) -> DataFrame:
    """Compute the requested ``HOST_METRICS`` for each host and poll with samples, taking the max across instances."""
    agg_exprs = {name: _aggregate(HOST_METRICS[name], busiest) for name in metrics}
    return pivot_by_entity(series.of("host").instance_stats(), "host", agg_exprs)


def _aggregate(
    metric: Metric, aggregate_counter: Callable[[str, str], Column]
) -> Column:
    value = reduce(
        add,
        (aggregate_counter(counter, metric.statistic) for counter in metric.counters),
    )
    return value if metric.divisor == 1 else value / metric.divisor


@job
def vm_metrics_wide(
    spark: SparkSession,
    landing_dir: str,
    *,
    metrics: Sequence[str] = DEFAULT_VM_METRICS
) -> DataFrame:
    """Pivot VM counters into one wide row per VM and poll."""
    return compute_vm_metrics(
        CounterSeries.landed(Landing(spark, landing_dir)), metrics
    )


@job
def host_metrics_wide(
    spark: SparkSession,
    landing_dir: str,
    *,
    metrics: Sequence[str] = DEFAULT_HOST_METRICS
) -> DataFrame:
    """Pivot host counters into one wide row per host and poll, taking the max across each counter's instances."""
    return compute_host_metrics(
        CounterSeries.landed(Landing(spark, landing_dir)), metrics
    )
