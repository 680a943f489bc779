"""Dashboard tiles, rankings and listings, queried only from the published views.

Each panel covers one inventory level: VMs, hosts, clusters or datacenters. A selection filters by object name at that
level and is applied before aggregation or ranking. An empty selection matches all objects.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.jobs import DEFAULT_AS_OF, Example, job
from rackledger.operators.lookup import matches_selection
from rackledger.operators.ordering import with_row_number, top_k
from rackledger.operators.reshape import union_all, union_with_tag
from rackledger.plans.virtualization.latest_views import (
    LatestViews,
    PublishedViews,
    refresh_views,
)
from rackledger.plans.virtualization.listings import number_rows_by_name
from rackledger.plans.virtualization.polls import HOST_KEY
from rackledger.plans.virtualization.rankings import desc_rounded
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

LEVELS = ["vcenter", "datacenter", "cluster", "host", "vm"]


@dataclass(frozen=True)
class Subject:
    """A panel's data source: one row per object at the given ``level``, read from the views."""

    level: str
    rows: Callable[[PublishedViews], DataFrame]

    @property
    def key(self) -> list[str]:
        return ["vcenter_uuid", f"{self.level}_moid"]

    @property
    def name(self) -> str:
        return f"{self.level}_name"


@dataclass(frozen=True)
class Tile:
    """A single-row panel showing the SQL aggregate ``value``, or 0 if no rows match the selection."""

    subject: Subject
    value: str

    def of(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("1 AS row_no", f"double(nvl({self.value}, 0)) AS value")


@dataclass(frozen=True)
class Ranking:
    """A panel ranking all objects, or the ``top`` N, by the SQL ``value``: descending, nulls last, ties broken by key."""

    subject: Subject
    value: str
    top: int | None = None
    details: Sequence[str] = ()

    def of(self, df: DataFrame) -> DataFrame:
        display_columns = [
            *self.subject.key,
            "collection_timestamp",
            self.subject.name,
            *self.details,
        ]
        values_df = df.selectExpr(f"{self.value} AS value", *display_columns)
        order = [desc_rounded("value"), *self.subject.key]
        ranked_df = (
            with_row_number(values_df, order, "row_no")
            if self.top is None
            else top_k(values_df, order, self.top, "row_no")
        )
        return ranked_df.select(F.col("row_no").cast("int"), *values_df.columns)


@dataclass(frozen=True)
class Listing:
    """A panel listing all objects with their ``details``, numbered in name order from the vCenter down to the object."""

    subject: Subject
    details: Sequence[str]

    def of(self, df: DataFrame) -> DataFrame:
        name_columns = [
            f"{level}_name" for level in LEVELS[: LEVELS.index(self.subject.level) + 1]
        ]
        return number_rows_by_name(
            df, self.subject.key, name_columns, list(self.details)
        )


_HOST_COUNTERS = ["cpu_utilization_avg", "mem_usage_avg"]
_LOCATION_COLUMNS = ["cluster_name", "host_name"]


def _join_host_counters(views: PublishedViews) -> DataFrame:
    return views["host_latest"].join(
        views["host_metrics_latest"].select(*HOST_KEY, *_HOST_COUNTERS),
        HOST_KEY,
        "left",
    )


_VMS = Subject("vm", itemgetter("vm_latest"))
_SAMPLED_VMS = Subject("vm", itemgetter("vm_metrics_latest"))
_HOSTS = Subject("host", itemgetter("host_latest"))
_SAMPLED_HOSTS = Subject("host", _join_host_counters)
_CLUSTERS = Subject("cluster", itemgetter("cluster_metrics_latest"))
_DATACENTERS = Subject("datacenter", itemgetter("datacenter_latest"))

PANELS = {
    "vms": Tile(_VMS, "count(*)"),
    "powered_on": Tile(_VMS, "count_if(power_state = 'poweredOn')"),
    "top_memory": Ranking(
        _SAMPLED_VMS, "nvl(mem_usage_avg_percent, 0)", top=20, details=_LOCATION_COLUMNS
    ),
    "top_cpu": Ranking(
        _SAMPLED_VMS, "cpu_usage_avg", top=50, details=_LOCATION_COLUMNS
    ),
    "vm_listing": Listing(
        _VMS, ["power_state", "num_cpu", "memory_size_mb", "cpu_usage_mhz"]
    ),
    "hosts": Tile(_HOSTS, "count(*)"),
    "connected_hosts": Tile(_HOSTS, "count_if(connection_state = 'connected')"),
    "maintenance_hosts": Tile(_HOSTS, "count_if(in_maintenance_mode)"),
    "top_host_cpu": Ranking(
        _SAMPLED_HOSTS, "nvl(cpu_utilization_avg, 0)", top=20, details=["cluster_name"]
    ),
    "host_listing": Listing(
        _SAMPLED_HOSTS,
        [
            "connection_state",
            "in_maintenance_mode",
            "model",
            "num_cpu_cores",
            "memory_bytes",
            *_HOST_COUNTERS,
        ],
    ),
    "clusters": Tile(_CLUSTERS, "count(*)"),
    "cluster_hosts": Tile(_CLUSTERS, "sum(host_count)"),
    "cluster_vms": Tile(_CLUSTERS, "sum(vm_count)"),
    "top_cluster_cpu": Ranking(_CLUSTERS, "nvl(cpu_avg_percent, 0)", top=15),
    "cluster_cpu": Ranking(_CLUSTERS, "nvl(cpu_avg_percent, 0)"),
    "cluster_memory": Ranking(_CLUSTERS, "nvl(mem_avg_percent, 0)"),
    "cluster_listing": Listing(
        _CLUSTERS,
        [
            "host_count",
            "vm_count",
            "cpu_ghz_capacity",
            "memory_gb_capacity",
            "cpu_avg_percent",
            "mem_avg_percent",
        ],
    ),
    "datacenters": Tile(_DATACENTERS, "count(*)"),
    "datacenter_clusters": Tile(_DATACENTERS, "sum(total_clusters)"),
    "datacenter_hosts": Tile(_DATACENTERS, "sum(total_hosts)"),
    "datacenter_connected_hosts": Tile(_DATACENTERS, "sum(connected_hosts)"),
    "datacenter_cpu": Ranking(_DATACENTERS, "nvl(cpu_percent, 0)"),
    "datacenter_memory": Ranking(_DATACENTERS, "nvl(memory_percent, 0)"),
    "datacenter_listing": Listing(
        _DATACENTERS,
        [
            *("total_clusters", "total_hosts", "connected_hosts", "maintenance_hosts"),
            *("total_cpu_ghz", "total_memory_gb", "cpu_percent", "memory_percent"),
        ],
    ),
}
VM_OVERVIEW_PANELS = ("vms", "powered_on", "top_memory", "top_cpu")


def query_panel(
    views: PublishedViews, panel: str, names: Sequence[str] = ()
) -> DataFrame:
    """Query one of the ``PANELS``, filtered to the objects with the given ``names``."""
    subject = PANELS[panel].subject
    return PANELS[panel].of(
        subject.rows(views).where(matches_selection(subject.name, names))
    )


@job
def dashboard_serving_cycle(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    cuts: Sequence[datetime] = Example([DEFAULT_AS_OF - timedelta(minutes=30)]),
    panels: Sequence[str] = VM_OVERVIEW_PANELS,
    names: Sequence[str] = (),
) -> DataFrame:
    """Refresh the latest-state views and query dashboard panels from the published versions.

    Runs one refresh per cutoff in ``cuts`` from the rows that landed before it, then a final one from all rows. Unlike
    ``latest_views_refresh``, it keeps no state from earlier runs, so the input must be the full history, such as a
    warehouse of all deliveries. Returns the rows of the selected ``panels`` after each refresh, with nulls in columns
    that do not apply to a panel.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    results = []
    for refresh_no, delivery in enumerate(
        Landing(spark, landing_dir).deliveries(cuts), 1
    ):
        state = LatestViews(replace(delivery, landed_from=None), Warehouse(spark))
        refresh_views(warehouse, state.views())
        views = PublishedViews(warehouse)
        panels_df = union_with_tag(
            {panel: query_panel(views, panel, names) for panel in panels}, "panel"
        )
        results.append(panels_df.select(F.lit(refresh_no).alias("refresh_no"), "*"))
    return union_all(results)
