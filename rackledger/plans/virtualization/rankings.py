"""Dashboard rankings and KPIs for the latest poll.

Each name filter applies only to its own level. An empty filter matches all names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.jobs import job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.ordering import with_row_number, top_k
from rackledger.operators.reshape import union_all, union_with_tag
from rackledger.plans.virtualization.counters import (
    CPU_USAGE,
    CPU_UTILIZATION,
    CounterSeries,
)
from rackledger.plans.virtualization.metrics import (
    compute_host_metrics,
    compute_vm_metrics,
)
from rackledger.plans.virtualization.names import (
    OBJECT_KEY,
    get_current_objects,
    with_names,
)
from rackledger.plans.virtualization.polls import (
    HOST_KEY,
    VM_POLL_KEY,
    flatten_host_polls,
    vm_placements,
)
from rackledger.plans.virtualization.rollups import compute_host_usage, rollup_hosts
from rackledger.session import checkpointed
from rackledger.sources.landing import Landing

# Level -> (source table, name column), for levels whose names appear in poll data.
_POLLED_NAME_SOURCES = {
    "cluster": ("host_polls", "cluster_name"),
    "host": ("host_polls", "host_name"),
    "vm": ("vm_polls", "config.name"),
}


def filter_by_names(
    df: DataFrame, landing: Landing, level: str, names: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``<level>_moid`` resolves to one of ``names`` in its latest scan or in the latest poll."""
    if not names:
        return df
    join_keys = ["vcenter_uuid", f"{level}_moid"]
    current_objects = get_current_objects(
        landing.table("inventory_scans"), "object_name"
    )
    matched_keys = (
        current_objects.where(F.col("object_name").isin(*names))
        .select(OBJECT_KEY)
        .toDF(*join_keys)
    )
    if level in _POLLED_NAME_SOURCES:
        table, name_col = _POLLED_NAME_SOURCES[level]
        matched_keys = matched_keys.union(
            landing.newest(table).where(F.col(name_col).isin(*names)).select(join_keys)
        )
    return df.join(broadcast_if_small(matched_keys.distinct()), join_keys, "left_semi")


def desc_rounded(mean_col: str) -> Column:
    """Sort descending, nulls last, rounding first so that floating-point error from summation order can't break ties."""
    return F.round(mean_col, 10).desc_nulls_last()


@job
def top_vms_by_memory(
    spark: SparkSession,
    landing_dir: str,
    *,
    top: int = 20,
    vm_names: Sequence[str] = (),
) -> DataFrame:
    """Return the VMs with the highest memory usage in the latest poll, with their names and placement."""
    landing = Landing(spark, landing_dir)
    usage = compute_vm_metrics(
        CounterSeries.newest(landing), ["mem_usage_avg_percent"]
    ).select(
        *VM_POLL_KEY, F.zeroifnull("mem_usage_avg_percent").alias("memory_percent")
    )
    usage = filter_by_names(usage, landing, "vm", vm_names)
    top_vms = checkpointed(
        top_k(usage, [F.desc("memory_percent"), "vcenter_uuid", "vm_moid"], top)
    )
    top_vm_polls = landing.at("vm_polls", top_vms.select(VM_POLL_KEY))
    enriched_df = top_vms.join(vm_placements(top_vm_polls), VM_POLL_KEY, "left")
    return with_names(
        enriched_df, landing.table("inventory_scans"), "cluster", "host"
    ).select(
        "vcenter_uuid",
        "vm_moid",
        "rank_no",
        "memory_percent",
        "vm_name",
        "cluster_name",
        "host_name",
    )


@job
def top_cpu_consumers(
    spark: SparkSession,
    landing_dir: str,
    *,
    top_hosts: int = 20,
    top_vms: int = 50,
    top_clusters: int = 15,
    host_names: Sequence[str] = (),
    vm_names: Sequence[str] = (),
    cluster_names: Sequence[str] = (),
) -> DataFrame:
    """Rank the top hosts, VMs and clusters by CPU usage in the latest poll.

    Hosts and clusters without CPU samples default to 0; VMs without CPU samples sort last.
    """
    landing = Landing(spark, landing_dir)
    series = CounterSeries.newest(landing)
    hosts = flatten_host_polls(landing.newest("host_polls"))
    utilization = compute_host_metrics(
        series.of("host", CPU_UTILIZATION), ["cpu_utilization_avg"]
    )
    # Decimal sums are order-independent, so clusters with equal usage get identical means and the tiebreaker applies.
    exact_mean = F.sum(F.col("cpu_avg").try_cast("decimal(38, 20)")).cast(
        "double"
    ) / F.nullifzero(F.count("cpu_avg"))
    cluster_cpu = (
        hosts.where("cluster_moid IS NOT NULL")
        .join(compute_host_usage(series, {"cpu": CPU_USAGE}), HOST_KEY, "left")
        .groupBy("vcenter_uuid", "cluster_moid")
        .agg(F.zeroifnull(exact_mean))
    )
    host_cpu = hosts.join(utilization, HOST_KEY, "left").select(
        *HOST_KEY, F.zeroifnull("cpu_utilization_avg")
    )
    vm_cpu = compute_vm_metrics(series, ["cpu_usage_avg"]).select(
        "vcenter_uuid", "vm_moid", "cpu_usage_avg"
    )

    def rank_by_cpu(candidates: DataFrame, limit: int) -> DataFrame:
        columns = ["vcenter_uuid", "moid", "cpu_value"]
        order_by = [F.desc_nulls_last("cpu_value"), "vcenter_uuid", "moid"]
        return top_k(candidates.toDF(*columns), order_by, limit).select(
            "rank_no", *columns
        )

    rankings = {
        "host": rank_by_cpu(
            filter_by_names(host_cpu, landing, "host", host_names), top_hosts
        ),
        "vm": rank_by_cpu(filter_by_names(vm_cpu, landing, "vm", vm_names), top_vms),
        "cluster": rank_by_cpu(
            filter_by_names(cluster_cpu, landing, "cluster", cluster_names),
            top_clusters,
        ),
    }
    return union_with_tag(rankings, "level")


@job
def cluster_usage_ranking(
    spark: SparkSession, landing_dir: str, *, cluster_names: Sequence[str] = ()
) -> DataFrame:
    """Rank clusters by mean CPU and by mean memory usage in the latest poll, with their names and host/VM counts."""
    landing = Landing(spark, landing_dir)
    rollup = rollup_hosts(
        landing.newest("host_polls"),
        landing.newest("vm_polls"),
        CounterSeries.newest(landing),
        "cluster",
    )
    rollup = filter_by_names(rollup, landing, "cluster", cluster_names)
    clusters = with_names(
        rollup, landing.table("inventory_scans"), "vcenter", "cluster"
    ).select(
        "vcenter_uuid",
        "cluster_moid",
        "vcenter_name",
        "location",
        "cluster_name",
        "host_count",
        "vm_count",
        "cpu_avg_percent",
        "mem_avg_percent",
    )
    for rank_col, metric_col in {
        "cpu_rank": "cpu_avg_percent",
        "memory_rank": "mem_avg_percent",
    }.items():
        clusters = with_row_number(
            clusters,
            [desc_rounded(metric_col), "vcenter_uuid", "cluster_moid"],
            rank_col,
        )
    return clusters


@job
def fleet_kpis(
    spark: SparkSession,
    landing_dir: str,
    *,
    datacenter_names: Sequence[str] = (),
    cluster_names: Sequence[str] = (),
    host_names: Sequence[str] = (),
    vm_names: Sequence[str] = (),
) -> DataFrame:
    """Count datacenters, clusters, hosts and VMs for the dashboard tiles, per vCenter and overall (``ALL``)."""
    landing = Landing(spark, landing_dir)
    objects = get_current_objects(landing.table("inventory_scans"), "object_type")
    objects = objects.withColumnRenamed("moid", "datacenter_moid")
    datacenters = filter_by_names(objects, landing, "datacenter", datacenter_names)
    host_polls = landing.newest("host_polls")
    clusters = filter_by_names(
        host_polls.select("vcenter_uuid", "cluster_moid").distinct(),
        landing,
        "cluster",
        cluster_names,
    )
    hosts = filter_by_names(flatten_host_polls(host_polls), landing, "host", host_names)
    # Keep templates until the aggregation so that a vCenter with only templates still gets a row.
    vms = landing.newest("vm_polls").selectExpr(
        "vcenter_uuid",
        "vm_moid",
        "config.template IS NOT TRUE AS vms",
        "runtime.power_state = 'poweredOn' AS is_on",
    )
    # One row per entity, with a boolean flag per KPI indicating whether the entity counts toward it.
    entity_flags = union_all(
        [
            datacenters.selectExpr(
                "vcenter_uuid", "object_type = 'datacenter' AS datacenters"
            ),
            clusters.selectExpr("vcenter_uuid", "cluster_moid IS NOT NULL AS clusters"),
            hosts.selectExpr(
                "vcenter_uuid",
                "true AS hosts",
                "connection_state = 'connected' AS connected_hosts",
                "in_maintenance_mode AS maintenance_hosts",
            ),
            filter_by_names(vms.distinct(), landing, "vm", vm_names).selectExpr(
                "vcenter_uuid", "vms", "vms AND is_on AS powered_on_vms"
            ),
        ]
    )
    kpi_cols = entity_flags.columns[1:]
    per_vcenter = entity_flags.groupBy(F.col("vcenter_uuid").alias("scope")).agg(
        *(F.count_if(c).alias(c) for c in kpi_cols)
    )
    per_vcenter = checkpointed(per_vcenter)
    return per_vcenter.union(
        per_vcenter.select(F.lit("ALL"), *(F.zeroifnull(F.sum(c)) for c in kpi_cols))
    )
