"""Host totals from the latest poll for every discovered cluster and datacenter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import extract_site_prefix
from rackledger.functions.units import MB, to_exact_numeric, percent
from rackledger.jobs import job
from rackledger.operators.ordering import with_row_number
from rackledger.plans.virtualization.discovery import nearest_ancestor, with_ancestors
from rackledger.plans.virtualization.names import get_current_objects
from rackledger.plans.virtualization.polls import VCENTER_KEY, flatten_host_polls
from rackledger.session import checkpointed
from rackledger.sources.landing import Landing

CLUSTER_KEY = ["vcenter_uuid", "cluster_moid"]
DATACENTER_KEY = ["vcenter_uuid", "datacenter_moid"]

_HOST_COUNT_COLUMNS = [
    "total_hosts",
    "connected_hosts",
    "disconnected_hosts",
    "maintenance_hosts",
]
_HOST_SUM_COLUMNS = {
    "total_cpu_sockets": "num_cpu_pkgs",
    "total_cpu_cores": "num_cpu_cores",
    "total_cpu_mhz": "cpu_capacity_mhz",
    "used_cpu_mhz": "cpu_usage_mhz",
    "total_memory_bytes": "memory_size",
    "used_memory_mb": "memory_usage_mb",
}


def summarize_clusters(objects_df: DataFrame, hosts_df: DataFrame) -> DataFrame:
    """Return one row per current cluster in ``objects_df``, with totals over its flattened host rows from one poll."""
    totals_df = hosts_df.groupBy(CLUSTER_KEY).agg(
        F.count("*").alias("total_hosts"),
        F.count_if(F.col("connection_state") == "connected").alias("connected_hosts"),
        F.count_if(F.col("connection_state") != "connected").alias(
            "disconnected_hosts"
        ),
        F.count_if("in_maintenance_mode").alias("maintenance_hosts"),
        *(F.sum(source).alias(name) for name, source in _HOST_SUM_COLUMNS.items()),
        F.max("collection_timestamp").alias("collection_timestamp"),
    )
    clusters_df = _filter_by_type(objects_df, "cluster").withColumn(
        "location", extract_site_prefix("cluster_name")
    )
    return _with_headroom(clusters_df.join(totals_df, CLUSTER_KEY, "left"))


def summarize_datacenters(objects_df: DataFrame, hosts_df: DataFrame) -> DataFrame:
    """Return one row per current datacenter in ``objects_df``, with totals over its descendant clusters."""
    ancestry_df = with_ancestors(
        objects_df.where("object_type = 'cluster'"),
        objects_df,
        VCENTER_KEY,
        ["datacenter"],
    )
    clusters_df = summarize_clusters(
        ancestry_df.withColumn("datacenter_moid", nearest_ancestor("datacenter").moid),
        hosts_df,
    )
    totals_df = clusters_df.groupBy(DATACENTER_KEY).agg(
        F.count("*").alias("total_clusters"),
        F.sort_array(F.collect_set("location")).alias("locations"),
        *(
            F.sum(name).alias(name)
            for name in (*_HOST_COUNT_COLUMNS, *_HOST_SUM_COLUMNS)
        ),
        F.max("collection_timestamp").alias("collection_timestamp"),
    )
    return _with_headroom(
        _filter_by_type(objects_df, "datacenter")
        .join(totals_df, DATACENTER_KEY, "left")
        .fillna(0, "total_clusters")
    )


def _filter_by_type(objects_df: DataFrame, object_type: str) -> DataFrame:
    filtered_df = objects_df.where(F.col("object_type") == object_type).drop(
        "object_type", "parent_moid"
    )
    return filtered_df.withColumnsRenamed(
        {"moid": f"{object_type}_moid", "object_name": f"{object_type}_name"}
    )


def _with_headroom(totals_df: DataFrame) -> DataFrame:
    """Add free capacity and utilization. Percentages are ratios of sums, so hosts are weighted by capacity."""
    return totals_df.fillna(0, _HOST_COUNT_COLUMNS).withColumns(
        {
            "free_cpu_mhz": F.col("total_cpu_mhz") - F.col("used_cpu_mhz"),
            "free_memory_bytes": F.col("total_memory_bytes")
            - F.col("used_memory_mb") * MB,
            "cpu_percent": percent("used_cpu_mhz", "total_cpu_mhz"),
            "memory_percent": percent(
                to_exact_numeric("used_memory_mb") * MB, "total_memory_bytes"
            ),
        }
    )


@job
def cluster_latest_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize hosts, capacity and utilization of every discovered cluster at its vCenter's latest poll."""
    landing = Landing(spark, landing_dir)
    objects_df = get_current_objects(
        landing.table("inventory_scans"), "object_type", "object_name"
    )
    return summarize_clusters(
        objects_df, flatten_host_polls(landing.newest("host_polls"))
    ).select(
        *CLUSTER_KEY,
        "cluster_name",
        "location",
        *_HOST_COUNT_COLUMNS,
        "total_cpu_mhz",
        "used_cpu_mhz",
        "free_cpu_mhz",
        "total_memory_bytes",
        "used_memory_mb",
        "cpu_percent",
        "memory_percent",
        "collection_timestamp",
    )


@job
def datacenter_latest_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize every discovered datacenter at its vCenter's latest poll, ranked globally by CPU utilization."""
    landing = Landing(spark, landing_dir)
    objects_df = get_current_objects(
        landing.table("inventory_scans"), "object_type", "object_name", "parent_moid"
    )
    summary_df = summarize_datacenters(
        checkpointed(objects_df), flatten_host_polls(landing.newest("host_polls"))
    ).select(
        *DATACENTER_KEY,
        "datacenter_name",
        "total_clusters",
        "locations",
        "total_hosts",
        "connected_hosts",
        "maintenance_hosts",
        "total_cpu_mhz",
        "total_memory_bytes",
        "cpu_percent",
        "memory_percent",
    )
    return with_row_number(
        summary_df, [F.zeroifnull("cpu_percent").desc(), *DATACENTER_KEY], "cpu_rank"
    )
