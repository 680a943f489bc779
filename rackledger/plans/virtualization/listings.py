"""Dashboard tables of the current datacenters, clusters, hosts and VMs. An empty name filter matches all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.units import GB, MHZ_PER_GHZ, rounded_ratio
from rackledger.jobs import job
from rackledger.operators.lookup import matches_selection
from rackledger.operators.ordering import with_row_number
from rackledger.plans.virtualization.counters import (
    CPU_UTILIZATION,
    MEMORY_USAGE,
    CounterSeries,
)
from rackledger.plans.virtualization.inventory import build_vm_inventory
from rackledger.plans.virtualization.metrics import compute_host_metrics
from rackledger.plans.virtualization.names import (
    get_current_objects,
    get_polled_clusters,
    with_names,
)
from rackledger.plans.virtualization.polls import HOST_KEY, flatten_host_polls
from rackledger.plans.virtualization.rollups import rollup_hosts
from rackledger.plans.virtualization.summaries import (
    CLUSTER_KEY,
    DATACENTER_KEY,
    summarize_datacenters,
)
from rackledger.session import checkpointed
from rackledger.sources.landing import Landing


def number_rows_by_name(
    rows: DataFrame, key: list[str], names: list[str], details: list[str]
) -> DataFrame:
    """Select the given columns and add a ``row_no`` ordered by ``names`` and then ``key``, with nulls last."""
    order_by = [F.asc_nulls_last(name) for name in (*names, *key)]
    return with_row_number(
        rows.select(*key, *names, *details), order_by, "row_no"
    ).select(*key, "row_no", *names, *details)


@job
def vm_fleet_listing(
    spark: SparkSession, landing_dir: str, *, vm_names: Sequence[str] = ()
) -> DataFrame:
    """List the current VMs, optionally filtered by name, in hierarchy-name order.

    ``in_newest_poll`` is false for VMs whose vCenter was not the most recently polled.
    """
    landing = Landing(spark, landing_dir)
    polls = landing.newest("vm_polls")
    latest_timestamp = polls.agg(F.max("collection_timestamp")).scalar()
    vms = (
        build_vm_inventory(polls, landing.table("inventory_scans"))
        .where(matches_selection("vm_name", vm_names))
        .withColumn("in_newest_poll", F.col("collection_timestamp") == latest_timestamp)
    )
    return number_rows_by_name(
        vms,
        key=["vcenter_uuid", "vm_moid"],
        names=[
            "vcenter_name",
            "datacenter_name",
            "cluster_name",
            "host_name",
            "vm_name",
        ],
        details=[
            "power_state",
            "num_cpu",
            "memory_size_mb",
            "cpu_usage_mhz",
            "in_newest_poll",
        ],
    )


@job
def host_fleet_listing(
    spark: SparkSession, landing_dir: str, *, host_names: Sequence[str] = ()
) -> DataFrame:
    """List the current hosts, optionally filtered by name, in hierarchy-name order with their latest counters."""
    landing = Landing(spark, landing_dir)
    series = CounterSeries.newest(landing).of("host", CPU_UTILIZATION, MEMORY_USAGE)
    metrics = ["cpu_utilization_avg", "mem_usage_avg"]
    hosts = (
        flatten_host_polls(landing.newest("host_polls"))
        .where(matches_selection("host_name", host_names))
        .join(compute_host_metrics(series, metrics), HOST_KEY, "left")
    )
    return number_rows_by_name(
        with_names(
            hosts, landing.table("inventory_scans"), "vcenter", "datacenter", "cluster"
        ),
        key=HOST_KEY,
        names=["vcenter_name", "datacenter_name", "cluster_name", "host_name"],
        details=[
            "connection_state",
            "in_maintenance_mode",
            "model",
            "num_cpu_cores",
            "memory_size",
            *metrics,
        ],
    )


@job
def cluster_fleet_listing(
    spark: SparkSession, landing_dir: str, *, cluster_names: Sequence[str] = ()
) -> DataFrame:
    """List the polled clusters, optionally filtered by name, in hierarchy-name order with their size and mean usage.

    VMs and counters come from the same poll as the hosts. The polled cluster name falls back to the scanned name.
    """
    landing = Landing(spark, landing_dir)
    host_polls = landing.newest("host_polls")
    poll_keys = host_polls.select("vcenter_uuid", "collection_timestamp").distinct()
    series = CounterSeries.from_tables(
        landing.at("perf_series", poll_keys), landing.table("perf_counters")
    )
    clusters = (
        rollup_hosts(host_polls, landing.at("vm_polls", poll_keys), series, "cluster")
        .join(
            get_polled_clusters(host_polls, landing.table("inventory_scans")),
            CLUSTER_KEY,
        )
        .where(matches_selection("cluster_name", cluster_names))
        .withColumn("total_cpu_ghz", rounded_ratio("cpu_mhz_capacity", MHZ_PER_GHZ))
        .withColumn("total_memory_gb", rounded_ratio("memory_bytes_capacity", GB))
    )
    names = ["vcenter_name", "datacenter_name", "cluster_name"]
    details = [
        "host_count",
        "vm_count",
        "total_cpu_ghz",
        "total_memory_gb",
        "cpu_avg_percent",
        "mem_avg_percent",
    ]
    return number_rows_by_name(
        checkpointed(clusters.select(*CLUSTER_KEY, *names, *details)),
        CLUSTER_KEY,
        names,
        details,
    )


@job
def datacenter_fleet_listing(
    spark: SparkSession, landing_dir: str, *, datacenter_names: Sequence[str] = ()
) -> DataFrame:
    """List the discovered datacenters, optionally filtered by name, in name order, and rank them by memory usage."""
    landing = Landing(spark, landing_dir)
    scans = landing.table("inventory_scans")
    objects = checkpointed(
        get_current_objects(scans, "object_type", "object_name", "parent_moid")
    )
    summary = summarize_datacenters(
        objects, flatten_host_polls(landing.newest("host_polls"))
    )
    datacenters = (
        with_names(
            summary.where(matches_selection("datacenter_name", datacenter_names)),
            scans,
            "vcenter",
        )
        .withColumn("total_cpu_ghz", rounded_ratio("total_cpu_mhz", MHZ_PER_GHZ))
        .withColumn("total_memory_gb", rounded_ratio("total_memory_bytes", GB))
    )
    names = ["vcenter_name", "datacenter_name"]
    count_columns = [
        "total_clusters",
        "total_hosts",
        "connected_hosts",
        "maintenance_hosts",
    ]
    details = [
        *count_columns,
        "total_cpu_ghz",
        "total_memory_gb",
        "cpu_percent",
        "memory_percent",
    ]
    numbered = number_rows_by_name(datacenters, DATACENTER_KEY, names, details)
    ranked = with_row_number(
        numbered,
        [F.zeroifnull("memory_percent").desc(), *DATACENTER_KEY],
        "memory_rank",
    )
    return ranked.select(*DATACENTER_KEY, "row_no", "memory_rank", *names, *details)
