"""N+1 failover capacity: whether a cluster could sustain its load after losing its largest host."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.times import utc_date
from rackledger.jobs import job
from rackledger.plans.virtualization.polls import flatten_host_polls
from rackledger.sources.landing import Landing

_CLUSTER_KEY = ["vcenter_uuid", "cluster_moid"]
_TIME_COLUMN = "collection_timestamp"
_HOST_AVAILABLE_CONDITION = "connection_state = 'connected' AND power_state = 'poweredOn' AND in_maintenance_mode IS NOT TRUE"


def compute_failover_headroom(hosts: DataFrame) -> DataFrame:
    """Compute the CPU and memory headroom per cluster and poll after losing the largest host for each resource.

    Only hosts available to run VMs contribute capacity, but all hosts contribute load. A null capacity or load counts
    as 0. ``is_exposed`` is true if either headroom is negative or the cluster has no host to fail over to.
    """

    def headroom(capacity_column: str, load_column: str) -> Column:
        available_capacity = F.zeroifnull(
            F.when(F.expr(_HOST_AVAILABLE_CONDITION), F.col(capacity_column))
        )
        return (
            F.sum(available_capacity)
            - F.max(available_capacity)
            - F.sum(F.zeroifnull(load_column))
        )

    return (
        hosts.where("cluster_moid IS NOT NULL")
        .groupBy(*_CLUSTER_KEY, _TIME_COLUMN)
        .agg(
            F.count_if(F.expr(_HOST_AVAILABLE_CONDITION)).alias("available_hosts"),
            headroom("cpu_capacity_mhz", "cpu_usage_mhz").alias("cpu_headroom_mhz"),
            headroom("memory_size", "memory_used_bytes").alias("memory_headroom_bytes"),
        )
        .withColumn(
            "is_exposed",
            F.expr(
                "available_hosts < 2 OR cpu_headroom_mhz < 0 OR memory_headroom_bytes < 0"
            ),
        )
    )


@job
def cluster_failover_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize, per cluster and UTC day, the polls with insufficient failover capacity and the minimum headroom.

    See ``compute_failover_headroom``. Standalone hosts are excluded.
    """
    exposed_at = F.when(F.col("is_exposed"), F.col(_TIME_COLUMN))
    headroom_columns = ["available_hosts", "cpu_headroom_mhz", "memory_headroom_bytes"]
    return (
        compute_failover_headroom(
            flatten_host_polls(Landing(spark, landing_dir).table("host_polls"))
        )
        .groupBy(*_CLUSTER_KEY, utc_date(_TIME_COLUMN).alias("collection_date"))
        .agg(
            F.count("*").alias("poll_count"),
            F.count_if("is_exposed").alias("exposed_polls"),
            F.min(exposed_at).alias("first_exposed_at"),
            F.max(exposed_at).alias("last_exposed_at"),
            *(F.min(name).alias(f"min_{name}") for name in headroom_columns),
        )
    )
