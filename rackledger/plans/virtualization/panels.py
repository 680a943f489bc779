"""Time series for dashboard panels and options for cascading dashboard filters.

An empty selection always matches all values.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import extract_site_prefix
from rackledger.jobs import DEFAULT_AS_OF, Example, job
from rackledger.operators.lookup import matches_selection
from rackledger.operators.ordering import with_row_number
from rackledger.operators.reshape import union_all
from rackledger.plans.virtualization.counters import (
    CPU_USAGE,
    CPU_UTILIZATION,
    MEMORY_USAGE,
    CounterSeries,
)
from rackledger.plans.virtualization.discovery import nearest_ancestor, with_ancestors
from rackledger.plans.virtualization.metrics import (
    compute_host_metrics,
    compute_vm_metrics,
)
from rackledger.plans.virtualization.names import get_current_objects, with_names
from rackledger.plans.virtualization.polls import VCENTER_KEY, VM_POLL_KEY
from rackledger.plans.virtualization.rollups import datacenter_metrics, rollup_hosts
from rackledger.session import checkpointed
from rackledger.sources.landing import Landing

# Default time range and filter selections for the dashboards.
DEFAULT_START = DEFAULT_AS_OF - timedelta(hours=12)
DEFAULT_END = DEFAULT_AS_OF - timedelta(minutes=30)
DEFAULT_DATACENTERS = Example(["QX1 Hall A", "QX1 Hall B", "VORN Hall A"])
DEFAULT_LOCATIONS = Example(["QX1", "VORN"])


def unpivot_panel_points(
    wide_df: DataFrame,
    level: str,
    panel_columns: Mapping[str, str],
    names: Sequence[str],
) -> DataFrame:
    """Filter a level's wide rows by ``names`` and unpivot to one row per panel, entity and poll. Gaps are not filled.

    ``panel_columns`` maps each panel to the column it plots.
    """
    panel_df = wide_df.where(matches_selection(f"{level}_name", names)).select(
        "vcenter_uuid",
        F.col(f"{level}_moid").alias("entity_moid"),
        "collection_timestamp",
        F.col(f"{level}_name").alias("entity_name"),
        *(
            F.col(column).cast("double").alias(f"{level}_{panel}")
            for panel, column in panel_columns.items()
        ),
    )
    id_cols = panel_df.columns[:4]
    return (
        panel_df.unpivot(id_cols, None, "panel", "value")
        .dropna(subset="value")
        .select("panel", *id_cols, "value")
    )


def get_filter_options(
    objects: DataFrame, selections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the distinct ``choice`` values per ``level`` in the current ``objects``, filtered by parent selections."""

    def filter_by_type(df: DataFrame, *object_types: str) -> DataFrame:
        return df.where(F.col("object_type").isin(*object_types))

    def filter_selected(options: DataFrame, level: str) -> DataFrame:
        return options.where(matches_selection("object_name", selections[level]))

    def filter_by_ancestor(
        df: DataFrame, ancestor_options: DataFrame, level: str
    ) -> DataFrame:
        ancestors = filter_selected(ancestor_options, level).selectExpr(
            "vcenter_uuid", "moid AS ancestor"
        )
        return df.withColumn("ancestor", nearest_ancestor(level).moid).join(
            ancestors, ancestors.columns, "left_semi"
        )

    vcenters = filter_by_type(objects, "vcenter")
    if selections["vcenter"]:
        objects = objects.join(
            filter_selected(vcenters, "vcenter"), VCENTER_KEY, "left_semi"
        )
    datacenters = filter_by_type(objects, "datacenter")
    descendants = filter_by_type(objects, "cluster", "host", "vm")
    hierarchy = checkpointed(
        with_ancestors(
            descendants, objects, VCENTER_KEY, ["datacenter", "cluster", "host"]
        )
    )

    candidate_clusters = filter_by_type(hierarchy, "cluster")
    if selections["datacenter"]:
        candidate_clusters = filter_by_ancestor(
            candidate_clusters, datacenters, "datacenter"
        )
    locations = candidate_clusters.select(
        F.lit("location").alias("object_type"),
        extract_site_prefix("object_name").alias("object_name"),
    )
    clusters = candidate_clusters.where(
        matches_selection(extract_site_prefix("object_name"), selections["location"])
    )
    hosts = filter_by_ancestor(filter_by_type(hierarchy, "host"), clusters, "cluster")
    vms = filter_by_ancestor(
        filter_by_type(hierarchy, "vm").where("is_template IS NOT TRUE"),
        clusters,
        "cluster",
    )
    if selections["host"]:
        vms = filter_by_ancestor(vms, hosts, "host")

    option_dfs = [vcenters, datacenters, locations, clusters, hosts, vms]
    return union_all(
        df.selectExpr("object_type AS level", "object_name AS choice")
        for df in option_dfs
    ).distinct()


@job
def dashboard_metric_series(
    spark: SparkSession,
    landing_dir: str,
    *,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
    names: Sequence[str] = (),
) -> DataFrame:
    """Build CPU and memory time series for the selected VMs and hosts from ``start`` to ``end``, inclusive.

    VMs use their name as of each poll; hosts use their current name. Points with no matching VM poll record or
    current host name, respectively, are dropped.
    """
    landing = Landing(spark, landing_dir)
    in_range = F.col("collection_timestamp").between(start, end)
    series = CounterSeries.landed(landing).where(in_range)

    vm_panels = {"cpu": "cpu_usage_avg", "memory": "mem_usage_avg_percent"}
    vm_names = (
        landing.table("vm_polls")
        .where(in_range)
        .select(*VM_POLL_KEY, F.col("config.name").alias("vm_name"))
    )
    vms = compute_vm_metrics(
        series.of("vm", CPU_USAGE, MEMORY_USAGE), list(vm_panels.values())
    )
    vms = vms.join(vm_names.dropDuplicates(VM_POLL_KEY), VM_POLL_KEY)

    host_panels = {"cpu": "cpu_utilization_avg", "memory": "mem_usage_avg"}
    hosts = compute_host_metrics(
        series.of("host", CPU_UTILIZATION, MEMORY_USAGE), list(host_panels.values())
    )
    hosts = with_names(hosts, landing.table("inventory_scans"), "host").where(
        "host_name IS NOT NULL"
    )

    return unpivot_panel_points(vms, "vm", vm_panels, names).union(
        unpivot_panel_points(hosts, "host", host_panels, names)
    )


@job
def dashboard_rollup_series(
    spark: SparkSession,
    landing_dir: str,
    *,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
    names: Sequence[str] = (),
) -> DataFrame:
    """Build CPU, memory, disk and network time series for the selected clusters and datacenters over a time range."""
    landing = Landing(spark, landing_dir)
    in_range = F.col("collection_timestamp").between(start, end)
    host_polls = landing.table("host_polls").where(in_range)
    vm_polls = landing.table("vm_polls").where(in_range)
    series = CounterSeries.landed(landing).where(in_range)
    rollups = {
        "cluster": rollup_hosts(host_polls, vm_polls, series, "cluster"),
        "datacenter": datacenter_metrics(host_polls, vm_polls, series),
    }
    panels = {
        "cpu": "cpu_avg_percent",
        "memory": "mem_avg_percent",
        "disk": "disk_avg_kbps",
        "network": "net_avg_kbps",
    }
    return union_all(
        unpivot_panel_points(
            with_names(rollup, landing.table("inventory_scans"), level),
            level,
            panels,
            names,
        )
        for level, rollup in rollups.items()
    )


@job
def dashboard_filter_options(
    spark: SparkSession,
    landing_dir: str,
    *,
    vcenters: Sequence[str] = (),
    datacenters: Sequence[str] = DEFAULT_DATACENTERS,
    locations: Sequence[str] = DEFAULT_LOCATIONS,
    clusters: Sequence[str] = (),
    hosts: Sequence[str] = (),
) -> DataFrame:
    """List the sorted options for each cascading dashboard filter, restricted by its parent filters' selections."""
    scans = Landing(spark, landing_dir).table("inventory_scans")
    objects = checkpointed(
        get_current_objects(
            scans, "object_type", "object_name", "parent_moid", "is_template"
        )
    )
    selections = {
        "vcenter": vcenters,
        "datacenter": datacenters,
        "location": locations,
        "cluster": clusters,
        "host": hosts,
    }
    return with_row_number(
        get_filter_options(objects, selections),
        ["choice"],
        "choice_no",
        groups=["level"],
    )
