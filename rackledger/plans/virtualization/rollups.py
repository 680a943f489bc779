"""Capacity and usage of clusters and datacenters per poll, rolled up from their hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.units import GB, MHZ_PER_GHZ
from rackledger.jobs import job
from rackledger.plans.virtualization.counters import (
    CPU_USAGE,
    DISK_READ,
    DISK_WRITE,
    MEMORY_USAGE,
    NET_USAGE,
    CounterSeries,
    last_series_statistic,
    pivot_by_entity,
)
from rackledger.plans.virtualization.names import with_names
from rackledger.plans.virtualization.polls import (
    HOST_POLL_KEY,
    flatten_host_polls,
    flatten_vm_polls,
)
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

CLUSTER_POLL_KEY = ["vcenter_uuid", "cluster_moid", "collection_timestamp"]
DATACENTER_POLL_KEY = ["vcenter_uuid", "datacenter_moid", "collection_timestamp"]

CLUSTER_METRICS = SeriesTable(
    "cluster_metrics", CLUSTER_POLL_KEY, "collection_timestamp"
)
DATACENTER_METRICS = SeriesTable(
    "datacenter_metrics", DATACENTER_POLL_KEY, "collection_timestamp"
)

USAGE_COUNTERS = {
    "cpu": CPU_USAGE,
    "mem": MEMORY_USAGE,
    "read": DISK_READ,
    "write": DISK_WRITE,
    "net": NET_USAGE,
}
STAT_FUNCTIONS = {"avg": F.avg, "min": F.min, "max": F.max}


def with_vm_counts(hosts: DataFrame, vm_polls: DataFrame) -> DataFrame:
    """Add the ``vm_count`` from the same poll to flattened host rows. It is null for hosts without VMs."""
    vm_counts = (
        flatten_vm_polls(vm_polls)
        .groupBy(HOST_POLL_KEY)
        .agg(F.count("*").alias("vm_count"))
    )
    return hosts.join(vm_counts, HOST_POLL_KEY, "left")


def aggregate_datastore_totals(
    host_polls: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Aggregate storage capacity and usage per group of hosts.

    A shared datastore is reported by every host that mounts it, sometimes with different values. Datastores are
    deduplicated within each group by taking the maximum capacity and the maximum free space.
    """
    datastores = (
        host_polls.select(*group_keys, F.inline("datastores"))
        .where("moid IS NOT NULL")
        .groupBy(*group_keys, "moid")
        .agg(
            *(
                F.zeroifnull(F.max(name)).alias(name)
                for name in ("capacity", "free_space")
            )
        )
    )
    return datastores.groupBy(group_keys).agg(
        F.sum("capacity").alias("storage_bytes_capacity"),
        F.sum(F.col("capacity") - F.col("free_space")).alias("storage_bytes_used"),
    )


def compute_host_usage(
    series: CounterSeries, counters: dict[str, str] = USAGE_COUNTERS
) -> DataFrame:
    """Compute the scaled ``<prefix>_avg``, ``_min`` and ``_max`` of each counter's last series per host and poll."""
    agg_exprs = {
        f"{prefix}_{statistic}": last_series_statistic(counter, statistic)
        for prefix, counter in counters.items()
        for statistic in STAT_FUNCTIONS
    }
    return pivot_by_entity(
        series.of("host", *counters.values()).summaries(scaled=True), "host", agg_exprs
    )


def rollup_hosts(
    host_polls: DataFrame, vm_polls: DataFrame, series: CounterSeries, level: str
) -> DataFrame:
    """Aggregate counts, capacity, usage and counter statistics per poll and ``cluster`` or ``datacenter``.

    Percentages are the mean of the host means, the min of the minimums and the max of the maximums; throughput is
    summed. Both ignore hosts without samples and are null if no host has any. Each input is reduced to one row per
    host or group before joining to avoid join fan-out.
    """
    group_keys = ["vcenter_uuid", f"{level}_moid", "collection_timestamp"]
    assigned_polls = host_polls.where(F.col(f"{level}_moid").isNotNull())
    hosts = with_vm_counts(flatten_host_polls(assigned_polls), vm_polls).join(
        compute_host_usage(series), HOST_POLL_KEY, "left"
    )

    sum_cols = {
        "vm_count": "vm_count",
        "cpu_cores": "num_cpu_cores",
        "cpu_threads": "num_cpu_threads",
        "cpu_mhz_capacity": "cpu_capacity_mhz",
        "cpu_mhz_used": "cpu_usage_mhz",
        "memory_bytes_capacity": "memory_size",
        "memory_bytes_used": "memory_used_bytes",
    }
    agg_exprs = {
        "host_count": F.count("*"),
        **{name: F.sum(source_col) for name, source_col in sum_cols.items()},
    }
    if level != "cluster":
        agg_exprs["cluster_count"] = F.count_distinct("cluster_moid")
    for statistic, agg_func in STAT_FUNCTIONS.items():
        read = F.col(f"read_{statistic}")
        write = F.col(f"write_{statistic}")
        agg_exprs |= {
            f"cpu_{statistic}_percent": agg_func(f"cpu_{statistic}"),
            f"mem_{statistic}_percent": agg_func(f"mem_{statistic}"),
            f"disk_{statistic}_kbps": F.sum(F.coalesce(read + write, read, write)),
            f"net_{statistic}_kbps": F.sum(f"net_{statistic}"),
        }
    return (
        hosts.groupBy(group_keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(
            aggregate_datastore_totals(assigned_polls, group_keys), group_keys, "left"
        )
        .fillna(0, [*sum_cols, "storage_bytes_capacity", "storage_bytes_used"])
        .withColumns(
            {
                **{
                    f"cpu_ghz_{kind}": F.col(f"cpu_mhz_{kind}") / MHZ_PER_GHZ
                    for kind in ("capacity", "used")
                },
                **{
                    f"memory_gb_{kind}": F.col(f"memory_bytes_{kind}") / GB
                    for kind in ("capacity", "used")
                },
            }
        )
    )


def datacenter_metrics(
    host_polls: DataFrame, vm_polls: DataFrame, series: CounterSeries
) -> DataFrame:
    """Compute the datacenter rollup. Unlike in the cluster rollup, statistics without samples are filled with 0."""
    rollup = rollup_hosts(host_polls, vm_polls, series, "datacenter")
    return rollup.fillna(
        0, [name for name in rollup.columns if name.endswith(("_percent", "_kbps"))]
    )


@job
def cluster_metrics_rollup(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up hosts, VMs, datastores and counters per cluster and poll, and append to the history table."""
    landing = Landing(spark, landing_dir)
    series = CounterSeries.landed(landing)
    rollup = rollup_hosts(
        landing.table("host_polls"), landing.table("vm_polls"), series, "cluster"
    )
    stored_df = Warehouse(spark, warehouse_dir).write(CLUSTER_METRICS, rollup)
    return stored_df.select(
        *CLUSTER_POLL_KEY,
        "host_count",
        "vm_count",
        "cpu_mhz_capacity",
        "cpu_mhz_used",
        "memory_bytes_capacity",
        "memory_bytes_used",
        "storage_bytes_capacity",
        "storage_bytes_used",
        "cpu_avg_percent",
        "cpu_min_percent",
        "cpu_max_percent",
        "mem_avg_percent",
        "disk_avg_kbps",
        "net_max_kbps",
    )


@job
def datacenter_metrics_rollup(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up hosts, VMs, datastores and counters per datacenter and poll, and append to the history table."""
    landing = Landing(spark, landing_dir)
    rollup = datacenter_metrics(
        landing.table("host_polls"),
        landing.table("vm_polls"),
        CounterSeries.landed(landing),
    )
    enriched_df = with_names(rollup, landing.table("inventory_scans"), "datacenter")
    stored_df = Warehouse(spark, warehouse_dir).write(DATACENTER_METRICS, enriched_df)
    return stored_df.select(
        *DATACENTER_POLL_KEY,
        "datacenter_name",
        "cluster_count",
        "host_count",
        "vm_count",
        "cpu_ghz_capacity",
        "cpu_ghz_used",
        "memory_gb_capacity",
        "memory_gb_used",
        "storage_bytes_capacity",
        "storage_bytes_used",
        "cpu_avg_percent",
        "cpu_min_percent",
        "cpu_max_percent",
        "net_avg_kbps",
    )
