"""Capacity and health statuses of hosts and their datastores.

Thresholds are applied to unrounded values: 79.999 percent is below 80 even though it is displayed as 80.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import fill_null
from rackledger.functions.units import (
    to_exact_numeric,
    positive_or_null,
    percent,
    percent_band,
    meets_percent_threshold,
)
from rackledger.jobs import job
from rackledger.plans.virtualization.counters import (
    CPU_UTILIZATION,
    DEVICE_LATENCY,
    KERNEL_LATENCY,
    CounterSeries,
    max_instance_mean_fraction,
    pivot_by_entity,
)
from rackledger.plans.virtualization.names import with_names
from rackledger.plans.virtualization.polls import (
    HOST_POLL_KEY,
    explode_datastores,
    flatten_host_polls,
)
from rackledger.sources.landing import Landing

# Inclusive lower bound of each status. Capacity planning needs earlier warning than operations.
PLANNING_PERCENT_THRESHOLDS = {90: "CRITICAL", 80: "WARNING"}
HEALTH_PERCENT_THRESHOLDS = {95: "CRITICAL", 85: "WARNING"}
CPU_UTILIZATION_THRESHOLDS = {90: "CRITICAL", 75: "WARNING"}
LATENCY_MS_THRESHOLDS = {50: "CRITICAL", 20: "WARNING"}
DATASTORE_USAGE_THRESHOLDS = {
    95: "CRITICAL_FULL",
    85: "WARNING_HIGH",
    75: "WARNING_MEDIUM",
}

# The (usage, capacity) columns of each resource in flattened host polls.
_RESOURCE_COLUMNS = {
    "cpu": ("cpu_usage_mhz", "cpu_capacity_mhz"),
    "memory": ("memory_used_bytes", "memory_size"),
    "storage": ("storage_used_bytes", "storage_bytes"),
}


def _classify_resources(thresholds: Mapping[int, str]) -> dict[str, Column]:
    """Build a status column per resource: ``UNKNOWN`` without a positive capacity, but ``OK`` if only usage is null."""
    return {
        f"{resource}_status": F.when(
            F.col(capacity) > 0,
            fill_null(percent_band(usage, capacity, thresholds), "OK"),
        ).otherwise("UNKNOWN")
        for resource, (usage, capacity) in _RESOURCE_COLUMNS.items()
    }


def _any_has_status(status_columns: Mapping[str, Column], status: str) -> Column:
    return F.array_contains(F.array(*status_columns), status)


def with_host_capacity(hosts: DataFrame) -> DataFrame:
    """Add CPU, memory and storage headroom to flattened host polls, with a status for each and the worst status overall."""
    statuses = _classify_resources(PLANNING_PERCENT_THRESHOLDS)
    return hosts.withColumns(
        {
            **{
                f"{resource}_percent": percent(usage, capacity)
                for resource, (usage, capacity) in _RESOURCE_COLUMNS.items()
            },
            "cpu_free_mhz": positive_or_null("cpu_capacity_mhz")
            - F.col("cpu_usage_mhz"),
            "memory_free_bytes": positive_or_null("memory_size")
            - F.col("memory_used_bytes"),
            **statuses,
        }
    ).withColumn(
        "overall_status",
        F.when(_any_has_status(statuses, "CRITICAL"), "CRITICAL")
        .when(_any_has_status(statuses, "WARNING"), "WARNING")
        .otherwise("OK"),
    )


def with_host_health(hosts: DataFrame, series: CounterSeries) -> DataFrame:
    """Add state, resource, counter and uptime statuses and a ``summary_status`` to flattened host polls."""
    counters = {
        "cpu": CPU_UTILIZATION,
        "device": DEVICE_LATENCY,
        "kernel": KERNEL_LATENCY,
    }
    means = pivot_by_entity(
        series.of("host", *counters.values()).instance_stats(),
        "host",
        {
            name: max_instance_mean_fraction(counter)
            for name, counter in counters.items()
        },
    )
    cpu = F.col("cpu")
    device = F.col("device")
    kernel = F.col("kernel")
    latency_numerator = (
        to_exact_numeric(device.total) * kernel.samples
        + to_exact_numeric(kernel.total) * device.samples
    )
    statuses = {
        **_classify_resources(HEALTH_PERCENT_THRESHOLDS),
        "cpu_perf_status": _classify_mean(
            cpu.total, cpu.samples, CPU_UTILIZATION_THRESHOLDS
        ),
        "latency_status": _classify_mean(
            latency_numerator, device.samples * kernel.samples, LATENCY_MS_THRESHOLDS
        ),
    }
    uptime = F.col("uptime_seconds")
    uptime_status = (
        F.when(uptime < 3600, "RECENTLY_REBOOTED")
        .when(uptime < 86400, "UPTIME_LOW")
        .otherwise("UPTIME_OK")
    )
    connection = F.col("connection_state")
    power = F.col("power_state")
    summary_status = (
        F.when(
            (connection != "connected")
            | (power == "poweredOff")
            | _any_has_status(statuses, "CRITICAL"),
            "CRITICAL",
        )
        .when(
            F.col("in_maintenance_mode") | _any_has_status(statuses, "WARNING"),
            "WARNING",
        )
        .when((connection == "connected") & (power == "poweredOn"), "OK")
        .otherwise("UNKNOWN")
    )
    return (
        hosts.join(means, HOST_POLL_KEY, "left")
        .withColumns(
            {
                "state_status": _classify_host_state(),
                **statuses,
                "uptime_status": uptime_status,
            }
        )
        .withColumn("summary_status", summary_status)
        .drop(*counters)
    )


def _classify_mean(
    total: Column, sample_count: Column, thresholds: Mapping[int, str]
) -> Column:
    status = F.when(total.isNull(), "NO_DATA")
    for threshold in sorted(thresholds, reverse=True):
        status = status.when(total >= sample_count * threshold, thresholds[threshold])
    return status.otherwise("OK")


def _classify_host_state() -> Column:
    # The sensor summary is free text. Colours are matched as substrings, even inside another word.
    sensor_summary = F.col("health_info")
    return (
        F.when(F.col("connection_state") != "connected", "CRITICAL")
        .when(F.col("power_state") != "poweredOn", "WARNING")
        .when(F.col("in_maintenance_mode"), "MAINTENANCE")
        .when(F.col("in_quarantine_mode"), "QUARANTINE")
        .when(sensor_summary.contains("red"), "CRITICAL")
        .when(sensor_summary.contains("yellow"), "WARNING")
        .when(sensor_summary.contains("green"), "OK")
        .otherwise("UNKNOWN")
    )


def with_datastore_health(datastores: DataFrame) -> DataFrame:
    """Add space usage, health and free-space statuses, and an SSD flag to per-host datastore rows."""
    used_bytes = F.col("capacity") - F.col("free_space")
    return datastores.withColumns(
        {
            "used_bytes": used_bytes,
            "used_percent": percent(used_bytes, "capacity"),
            "health_status": F.when(
                ~F.col("accessible"), "CRITICAL_INACCESSIBLE"
            ).otherwise(
                fill_null(
                    percent_band(used_bytes, "capacity", DATASTORE_USAGE_THRESHOLDS),
                    "OK",
                )
            ),
            "free_band": F.when(
                ~meets_percent_threshold("free_space", "capacity", 5),
                "CRITICAL_5%_FREE",
            )
            .when(
                ~meets_percent_threshold("free_space", "capacity", 10),
                "WARNING_10%_FREE",
            )
            .when(
                ~meets_percent_threshold("free_space", "capacity", 15),
                "WARNING_15%_FREE",
            )
            .otherwise("OK"),
            "is_ssd": fill_null(
                F.col("kind").isin("vsan", "VSAN")
                | F.col("datastore_name").rlike("SSD|ssd"),
                False,
            ),
        }
    )


@job
def host_capacity_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Classify the CPU, memory and storage headroom of every host poll for capacity planning."""
    return with_host_capacity(
        flatten_host_polls(Landing(spark, landing_dir).table("host_polls"))
    ).select(
        *HOST_POLL_KEY,
        "cpu_percent",
        "memory_percent",
        "storage_percent",
        "cpu_free_mhz",
        "memory_free_bytes",
        "storage_free_bytes",
        "cpu_status",
        "memory_status",
        "storage_status",
        "overall_status",
    )


@job
def host_health_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Classify the state, resources and counters of every host poll, and combine them into a summary status."""
    landing = Landing(spark, landing_dir)
    return with_host_health(
        flatten_host_polls(landing.table("host_polls")), CounterSeries.landed(landing)
    ).select(
        *HOST_POLL_KEY,
        "state_status",
        "cpu_status",
        "memory_status",
        "storage_status",
        "cpu_perf_status",
        "latency_status",
        "uptime_status",
        "summary_status",
    )


@job
def datastore_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Classify the space usage of every datastore as reported by each host."""
    landing = Landing(spark, landing_dir)
    hosts = with_names(
        flatten_host_polls(landing.table("host_polls")),
        landing.table("inventory_scans"),
        "cluster",
    )
    return with_datastore_health(
        explode_datastores(hosts, [*HOST_POLL_KEY, "cluster_name"])
    ).select(
        *HOST_POLL_KEY,
        "datastore_no",
        "datastore_moid",
        "datastore_name",
        "cluster_name",
        "used_bytes",
        "used_percent",
        "health_status",
        "free_band",
        "is_ssd",
    )
