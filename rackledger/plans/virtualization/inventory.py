"""Inventory history: every poll or scan of a host, VM, cluster or datacenter, enriched with current names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import extract_site_prefix
from rackledger.functions.times import DAY
from rackledger.functions.units import (
    GB,
    MHZ_PER_GHZ,
    positive_or_null,
    percent,
    rounded_ratio,
)
from rackledger.jobs import job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.plans.virtualization.names import get_latest_name, with_names
from rackledger.plans.virtualization.polls import (
    HOST_POLL_KEY,
    VM_POLL_KEY,
    flatten_host_polls,
    flatten_vm_polls,
)
from rackledger.sources.landing import Landing


def build_host_inventory(
    host_polls: DataFrame, scans: DataFrame, name_history: DataFrame | None = None
) -> DataFrame:
    """Return flattened host rows with hierarchy names, usage percentages and uptime.

    A cluster missing from the discovery scans falls back to its latest polled name. If ``host_polls`` is only a
    subset of all polls, pass ``name_history`` with the cluster key, timestamp and ``cluster_name`` of every poll.
    """
    cluster_key = ["vcenter_uuid", "cluster_moid"]
    name_history = host_polls if name_history is None else name_history
    polled_names = get_latest_name(
        name_history, cluster_key, "collection_timestamp", "cluster_name"
    )
    cluster_name = F.coalesce("cluster_name", "fallback_name")
    return (
        with_names(
            flatten_host_polls(host_polls), scans, "vcenter", "datacenter", "cluster"
        )
        .join(
            broadcast_if_small(
                polled_names.withColumnRenamed("cluster_name", "fallback_name")
            ),
            cluster_key,
            "left",
        )
        .withColumns(
            {
                "cluster_name": cluster_name,
                "location": extract_site_prefix(cluster_name),
                "cpu_percent": percent("cpu_usage_mhz", "cpu_capacity_mhz"),
                "memory_percent": percent("memory_used_bytes", "memory_size"),
                "storage_percent": percent("storage_used_bytes", "storage_bytes"),
                "cpu_free_mhz": F.col("cpu_capacity_mhz") - F.col("cpu_usage_mhz"),
                "memory_bytes": F.col("memory_size"),
                "memory_free_bytes": F.col("memory_size") - F.col("memory_used_bytes"),
                "uptime_days": rounded_ratio(
                    positive_or_null("uptime_seconds"),
                    int(DAY.total_seconds()),
                    places=1,
                ),
            }
        )
        .drop("fallback_name", "polled_cluster_name", "memory_size", "datastores")
    )


def build_vm_inventory(vm_polls: DataFrame, scans: DataFrame) -> DataFrame:
    """Return flattened VM rows with hierarchy names, usage percentages and provisioned storage."""
    return (
        with_names(
            flatten_vm_polls(vm_polls),
            scans,
            "vcenter",
            "datacenter",
            "cluster",
            "host",
        )
        .withColumns(
            {
                "cpu_percent": percent("cpu_usage_mhz", "max_cpu_usage"),
                "memory_percent": percent("guest_memory_mb", "memory_size_mb"),
                "committed_bytes": F.col("committed"),
                "provisioned_bytes": F.col("committed") + F.col("uncommitted"),
            }
        )
        .drop("committed", "uncommitted", "datastores")
    )


def _get_scanned_objects(
    scans: DataFrame, object_type: str, *columns: str
) -> DataFrame:
    """Return the distinct scan rows for one object type, with the current object and vCenter names."""
    objects = scans.where(F.col("object_type") == object_type).select(
        "vcenter_uuid",
        F.col("moid").alias(f"{object_type}_moid"),
        "scanned_at",
        F.col("object_name").alias("scanned_name"),
        *columns,
    )
    return with_names(objects.distinct(), scans, "vcenter", object_type)


@job
def host_inventory_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List every host poll with hierarchy names, usage, uptime and datastore totals."""
    landing = Landing(spark, landing_dir)
    return build_host_inventory(
        landing.table("host_polls"), landing.table("inventory_scans")
    ).select(
        *HOST_POLL_KEY,
        "host_name",
        "vcenter_name",
        "datacenter_name",
        "cluster_name",
        "location",
        "cpu_percent",
        "memory_percent",
        "uptime_days",
        "datastore_count",
        "storage_bytes",
        "datastore_names",
    )


@job
def vm_inventory_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List every VM poll with hierarchy names, usage and provisioned storage."""
    landing = Landing(spark, landing_dir)
    return build_vm_inventory(
        landing.table("vm_polls"), landing.table("inventory_scans")
    ).select(
        *VM_POLL_KEY,
        "vm_name",
        "power_state",
        "datacenter_name",
        "cluster_name",
        "host_name",
        "location",
        "cpu_percent",
        "memory_percent",
        "committed_bytes",
        "provisioned_bytes",
        "datastore_count",
        "datastore_names",
    )


@job
def cluster_config_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each cluster's size and availability settings over time, with current names."""
    return _get_scanned_objects(
        Landing(spark, landing_dir).table("inventory_scans"),
        "cluster",
        "cluster_config.*",
    ).select(
        "vcenter_uuid",
        "cluster_moid",
        "scanned_at",
        "scanned_name",
        "cluster_name",
        "vcenter_name",
        "location",
        "num_hosts",
        "ha_enabled",
        "drs_enabled",
        "drs_behavior",
        "dpm_enabled",
        rounded_ratio(positive_or_null("total_cpu_mhz"), MHZ_PER_GHZ).alias(
            "total_cpu_ghz"
        ),
        rounded_ratio(positive_or_null("total_memory"), GB).alias("total_memory_gb"),
    )


@job
def datacenter_config_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each datacenter's name and overall state at every scan, with current names."""
    return _get_scanned_objects(
        Landing(spark, landing_dir).table("inventory_scans"),
        "datacenter",
        "object_state",
    ).select(
        "vcenter_uuid",
        "datacenter_moid",
        "scanned_at",
        "scanned_name",
        "datacenter_name",
        "vcenter_name",
        F.col("object_state").alias("overall_status"),
    )
