"""Legacy 15-minute reports that downstream systems still consume.

They intentionally differ from the newer outputs: all instances of a counter are aggregated together, missing values
are written as 0, and group averages include hosts that reported no samples.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import null_if_empty, fill_null
from rackledger.functions.times import (
    QUARTER_HOUR,
    floor_time,
    shift_time,
    format_local_time,
)
from rackledger.functions.units import GB, KB, MB, MHZ_PER_GHZ, rounded_ratio
from rackledger.jobs import job
from rackledger.plans.virtualization.counters import (
    POWER,
    CounterSeries,
    pivot_by_entity,
    combined_statistic,
)
from rackledger.plans.virtualization.names import with_names
from rackledger.plans.virtualization.polls import (
    HOST_POLL_KEY,
    VM_POLL_KEY,
    flatten_host_polls,
    flatten_vm_polls,
)
from rackledger.plans.virtualization.rollups import (
    STAT_FUNCTIONS,
    USAGE_COUNTERS,
    aggregate_datastore_totals,
    with_vm_counts,
)
from rackledger.sinks.exports import BlockExport, JsonExport
from rackledger.sinks.tables import SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

# Time zone of the timestamps in text reports, which do not include an offset.
REPORT_ZONE = "+03:00"
HOST_UUID_LABEL = "ESXi System UUID"


def _build_stat_labels(label_template: str, prefix: str) -> dict[str, str]:
    return {
        label_template.format(statistic.title()): f"{prefix}_{statistic}"
        for statistic in STAT_FUNCTIONS
    }


# Layout of the two text reports: each label that consumers expect, mapped to its source column.
VM_LABELS = {
    "Datacenter": "printed_datacenter",
    "Cluster": "printed_cluster",
    "VMHost": "printed_host",
    "VMName": "vm_name",
    "Timestamp": "printed_time",
    "Number of CPUs": "num_cpu",
    HOST_UUID_LABEL: "host_system_uuid",
    "Total CPU Capacity Mhz": "max_cpu_usage",
    "Total Memory Capacity GB": "memory_gb_capacity",
    **_build_stat_labels("CPU Usage {} Mhz", "cpu"),
    **_build_stat_labels("Memory Usage {} perc", "mem"),
    **_build_stat_labels("Disk Usage {} KBps", "disk"),
    "Guest OS": "guest_full_name",
    "Datastore": "datastore_list",
    "Used Space GB": "used_space_gb",
    "Provisioned Space GB": "provisioned_space_gb",
    "Folder": "folder",
    "UUID": "legacy_uuid",
    "BootTime": "printed_boot_time",
}
HOST_LABELS = {
    "Datacenter": "printed_datacenter",
    "Cluster": "polled_cluster_name",
    "VMHost": "host_name",
    "Timestamp": "printed_time",
    HOST_UUID_LABEL: "uuid",
    **{
        f"CPU GHz {kind.title()}": f"cpu_ghz_{kind}"
        for kind in ("capacity", "used", "free")
    },
    **{
        f"Memory {kind.title()} GB": f"memory_gb_{kind}"
        for kind in ("capacity", "used", "free")
    },
    **_build_stat_labels("Disk Usage {} KBps", "disk"),
    **_build_stat_labels("Network Usage {} KBps", "net"),
    **_build_stat_labels("Memory Usage {} perc", "mem"),
    **_build_stat_labels("CPU Usage {} perc", "cpu"),
    "Total CapacityGB": "storage_gb_capacity",
    "Total FreeSpaceGB": "storage_gb_free",
    "Power Usage": "power_avg",
    "Uptime": "uptime_seconds",
}


def _build_decimal_places(labels: dict[str, str], *units: str) -> dict[str, int]:
    return {
        column: 2
        for label, column in labels.items()
        if any(unit in label for unit in units)
    }


VM_REPORT = BlockExport(
    "legacy_vm_report", VM_LABELS, _build_decimal_places(VM_LABELS, "GB")
)
HOST_REPORT = BlockExport(
    "legacy_host_report",
    HOST_LABELS,
    _build_decimal_places(HOST_LABELS, "GHz", "GB", "KBps"),
)
GROUP_REPORT = JsonExport("legacy_group_report")


def legacy_uuid() -> Column:
    """Build the legacy report identifier for a flattened VM row; null if the VM has no instance UUID."""
    return F.concat(
        F.lit("VirtualMachine-"), "vm_moid", F.lit(":"), null_if_empty("instance_uuid")
    )


def interval_start() -> Column:
    """Return the start of a poll's reporting interval: the last complete quarter hour before the poll."""
    return shift_time(floor_time("collection_timestamp", QUARTER_HOUR), -QUARTER_HOUR)


def with_polled_host(vms: DataFrame, host_polls: DataFrame) -> DataFrame:
    """Enrich flattened VM rows with their host's system UUID, name and cluster name from the same poll."""
    name_exprs = [
        "host_name AS polled_host_name",
        "cluster_name AS polled_cluster_name",
    ]
    hosts = host_polls.selectExpr(
        *HOST_POLL_KEY, "hardware.uuid AS host_system_uuid", *name_exprs
    )
    return vms.join(hosts.dropDuplicates(HOST_POLL_KEY), HOST_POLL_KEY, "left")


def _aggregate_usage(
    series: CounterSeries, entity_type: str, counters: dict[str, str]
) -> DataFrame:
    columns = {
        f"{prefix}_{statistic}": combined_statistic(counter, statistic)
        for prefix, counter in counters.items()
        for statistic in STAT_FUNCTIONS
    }
    return pivot_by_entity(
        series.of(entity_type, *counters.values()).summaries(scaled=True),
        entity_type,
        columns,
    )


def _build_disk_usage_columns() -> dict[str, Column]:
    """Build the disk usage columns as read plus write; null if either is null."""
    return {
        f"disk_{statistic}": F.col(f"read_{statistic}") + F.col(f"write_{statistic}")
        for statistic in STAT_FUNCTIONS
    }


def build_vm_intervals(vms: DataFrame, series: CounterSeries) -> DataFrame:
    """Add the report metrics to flattened VM rows. Disk usage requires both the read and the write counter."""
    counters = {
        prefix: USAGE_COUNTERS[prefix] for prefix in ("cpu", "mem", "read", "write")
    }
    return (
        vms.join(_aggregate_usage(series, "vm", counters), VM_POLL_KEY, "left")
        .withColumns(_build_disk_usage_columns())
        .fillna(0)
        .withColumns(
            {
                "interval_start": interval_start(),
                "memory_gb_capacity": F.col("memory_size_mb") / KB,
                "used_space_gb": rounded_ratio("committed", GB),
                "provisioned_space_gb": rounded_ratio(
                    F.col("committed") + F.col("uncommitted"), GB
                ),
                "datastore_list": F.concat_ws(",", "datastores.name"),
                # The path format is "[datastore] folder/file.vmx".
                "folder": fill_null(
                    F.trim(F.regexp_extract("vm_path_name", r"(?s)^[^\]]*\](.*)/", 1)),
                    "",
                ),
                "legacy_uuid": fill_null(legacy_uuid(), ""),
            }
        )
    )


def build_host_intervals(hosts: DataFrame, series: CounterSeries) -> DataFrame:
    """Add the report metrics to flattened host rows. Disk usage requires only one of the read and write counters."""
    cpu_capacity = F.col("cpu_capacity_mhz")
    cpu_used = F.col("cpu_usage_mhz")
    memory_capacity = F.col("memory_size")
    memory_used = F.col("memory_used_bytes")
    return (
        hosts.join(
            _aggregate_usage(series, "host", {**USAGE_COUNTERS, "power": POWER}),
            HOST_POLL_KEY,
            "left",
        )
        .fillna(0)
        .withColumns(
            {
                "interval_start": interval_start(),
                "cpu_ghz_capacity": cpu_capacity / MHZ_PER_GHZ,
                "cpu_ghz_used": cpu_used / MHZ_PER_GHZ,
                "cpu_ghz_free": (cpu_capacity - cpu_used) / MHZ_PER_GHZ,
                "memory_gb_capacity": memory_capacity / GB,
                "memory_gb_used": memory_used / GB,
                "memory_gb_free": (memory_capacity - memory_used) / GB,
                "storage_gb_capacity": F.col("storage_bytes") / GB,
                "storage_gb_free": F.col("storage_free_bytes") / GB,
                **_build_disk_usage_columns(),
            }
        )
    )


def build_group_intervals(
    host_polls: DataFrame, vm_polls: DataFrame, series: CounterSeries
) -> DataFrame:
    """Aggregate each poll into one row per cluster, plus a vCenter-wide row with an empty ``cluster_moid``."""
    group_key = ["level", "vcenter_uuid", "cluster_moid", "collection_timestamp"]
    hosts = (
        with_vm_counts(flatten_host_polls(host_polls), vm_polls)
        .join(_aggregate_usage(series, "host", USAGE_COUNTERS), HOST_POLL_KEY, "left")
        .withColumns(_build_disk_usage_columns())
    )
    hosts_by_level = _explode_group_levels(hosts)
    totals = hosts_by_level.groupBy(group_key).agg(
        F.count("*").alias("host_count"),
        *(
            F.sum(name).alias(name)
            for name in ("vm_count", "disk_avg", "net_avg", "net_max")
        ),
        *(
            (F.sum(name) / F.count("*")).alias(name)
            for name in ("cpu_avg", "cpu_min", "cpu_max", "mem_avg")
        ),
    )
    net_max = F.col("net_max")
    return (
        totals.join(
            aggregate_datastore_totals(_explode_group_levels(host_polls), group_key),
            group_key,
            "left",
        )
        .fillna(0)
        .select(
            *group_key,
            interval_start().alias("interval_start"),
            "host_count",
            "vm_count",
            F.expr(f"storage_bytes_capacity DIV {MB}").alias("storage_capacity_mb"),
            "cpu_avg",
            "cpu_min",
            "cpu_max",
            "mem_avg",
            "disk_avg",
            "net_avg",
            F.when(F.col("level") == "cluster", net_max - net_max % 1)
            .otherwise(net_max)
            .alias("net_max"),
        )
    )


def _explode_group_levels(hosts: DataFrame) -> DataFrame:
    exploded = hosts.withColumn("level", F.explode(F.lit(["cluster", "vcenter"])))
    cluster_moid = F.when(F.col("level") == "vcenter", "").otherwise(
        F.col("cluster_moid")
    )
    return exploded.withColumn("cluster_moid", cluster_moid).where(
        "cluster_moid IS NOT NULL"
    )


def _with_location_labels(
    df: DataFrame, scans: DataFrame | None, *levels: str
) -> DataFrame:
    """Add a display label for each level: its current name from ``scans`` if available, otherwise its moid."""
    if scans is None:
        return df.withColumns(
            {f"printed_{level}": F.col(f"{level}_moid") for level in levels}
        )
    label_columns = {
        f"printed_{level}": F.coalesce(f"{level}_name", f"{level}_moid")
        for level in levels
    }
    return with_names(df, scans, *levels).withColumns(label_columns)


def _publish(
    warehouse: Warehouse,
    report: BlockExport,
    df: DataFrame,
    columns: list[str],
    zone: str,
) -> DataFrame:
    """Store a report's unrounded metrics, export the stored rows as text blocks, and return their ``columns``."""
    time_columns = {
        "printed_time": format_local_time("interval_start", zone),
        "printed_boot_time": format_local_time("boot_time", zone),
    }
    metrics = df.withColumns(time_columns).select(
        *dict.fromkeys([*columns, *report.labels.values()])
    )
    stored = warehouse.write(SnapshotTable(f"{report.name}_figures"), metrics)
    warehouse.store(report, stored)
    return stored.select(columns)


@job
def legacy_vm_interval_report(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    zone: str = REPORT_ZONE,
    scanned_names: bool = False,
) -> DataFrame:
    """Export the legacy 15-minute VM report as labelled text blocks, and return its metrics.

    Polls reference parent objects by moid only; set ``scanned_names`` to use their names from the discovery scans.
    """
    landing = Landing(spark, landing_dir)
    intervals = build_vm_intervals(
        flatten_vm_polls(landing.table("vm_polls")), CounterSeries.landed(landing)
    )
    scans = landing.table("inventory_scans") if scanned_names else None
    intervals = _with_location_labels(
        with_polled_host(intervals, landing.table("host_polls")),
        scans,
        "datacenter",
        "cluster",
        "host",
    )
    columns = [
        *VM_POLL_KEY,
        "interval_start",
        "cpu_avg",
        "cpu_min",
        "cpu_max",
        "mem_avg",
        "disk_avg",
        "disk_max",
        "used_space_gb",
        "provisioned_space_gb",
        "datastore_list",
        "folder",
        "legacy_uuid",
    ]
    return _publish(
        Warehouse(spark, warehouse_dir), VM_REPORT, intervals, columns, zone
    )


@job
def legacy_host_interval_report(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    zone: str = REPORT_ZONE,
    scanned_names: bool = False,
) -> DataFrame:
    """Export the legacy 15-minute host report as labelled text blocks, and return its metrics.

    Polls reference parent objects by moid only; set ``scanned_names`` to use their names from the discovery scans.
    """
    landing = Landing(spark, landing_dir)
    intervals = build_host_intervals(
        flatten_host_polls(landing.table("host_polls")), CounterSeries.landed(landing)
    )
    scans = landing.table("inventory_scans") if scanned_names else None
    intervals = _with_location_labels(intervals, scans, "datacenter")
    columns = [
        *HOST_POLL_KEY,
        "interval_start",
        "cpu_ghz_capacity",
        "cpu_ghz_free",
        "memory_gb_capacity",
        "memory_gb_free",
        "storage_gb_capacity",
        "storage_gb_free",
        "cpu_avg",
        "cpu_min",
        "cpu_max",
        "mem_avg",
        "net_avg",
        "power_avg",
        "disk_avg",
        "disk_max",
    ]
    return _publish(
        Warehouse(spark, warehouse_dir), HOST_REPORT, intervals, columns, zone
    )


@job
def legacy_interval_rollup(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the legacy 15-minute cluster and vCenter rollups as tagged JSON records."""
    landing = Landing(spark, landing_dir)
    intervals = build_group_intervals(
        landing.table("host_polls"),
        landing.table("vm_polls"),
        CounterSeries.landed(landing),
    )
    tagged = intervals.select(
        F.format_string("legacy_%s_metrics", "level").alias("data_type"), "*"
    )
    return Warehouse(spark, warehouse_dir).write(GROUP_REPORT, tagged).drop("data_type")
