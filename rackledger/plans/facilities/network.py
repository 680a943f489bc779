"""Network device and interface metrics parsed from monitoring polls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import last_element
from rackledger.functions.payload import DOUBLE, LONG, with_pushdown_barrier
from rackledger.functions.text import null_if_empty, fill_null, strip_whitespace
from rackledger.functions.times import from_epoch_seconds
from rackledger.jobs import job
from rackledger.plans.facilities.monitoring import (
    MONITOR_POLL_KEY,
    explode_monitor_items,
)
from rackledger.sinks.days import DATE_COLUMN
from rackledger.sinks.exports import BlockExport
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

# Monitoring groups for network devices are named with this prefix followed by the vendor.
GROUP_PREFIX = "dl-"
NOT_AVAILABLE = "N/A"

# Interface items are named "Interface <name>(<alias>): <metric>"; the alias is optional.
INTERFACE_ITEM_PATTERN = r"^Interface\s+([^(]+)(?:\(([^)]+)\))?:\s+(.*)"
INTERFACE_METRICS = [
    "bits_received",
    "bits_sent",
    "speed",
    "operational_status",
    "duplex_status",
    "inbound_packets_with_errors",
]
# Duplex or operational status codes that mark a port as active.
ACTIVE_STATES = [1, 3]

# Maps substrings of non-interface item names to device metrics. The first match takes precedence.
DEVICE_METRICS = {
    "icmp ping": "icmp_status",
    "ping status": "icmp_status",
    "icmp loss": "icmp_loss_pct",
    "icmp response time": "icmp_response_time_ms",
    "cpu utilization": "cpu_pct",
    "memory utilization": "memory_pct",
    "swap utilization": "swap_pct",
    "uptime": "uptime_seconds",
    "system name": "system_name",
    "system description": "system_description",
}
_TEXT_METRICS = ("system_name", "system_description")

DEVICES = SeriesTable("network_devices", MONITOR_POLL_KEY, "collection_timestamp")
INTERFACES = SeriesTable(
    "network_interfaces", [*MONITOR_POLL_KEY, "interface_name"], "collection_timestamp"
)
ACTIVE_ITEMS = BlockExport(
    "active_monitor_items",
    labels={
        "vendorname": "vendor",
        "groupname": "group_name",
        "hostname": "host_name",
        "name": "item_name",
        "lastvalue": "lastvalue",
        "timestamp unix utc": "lastclock",
        "itemid": "itemid",
        "hostid": "hostid",
        "units": "units",
    },
)


def get_network_items(polls: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode network device polls and parse interface item names into ``interface_name``, ``alias`` and ``label``."""
    device_polls = polls.where(F.col("group_name").startswith(GROUP_PREFIX))
    capture_groups = F.array(
        *(
            F.regexp_extract("name", INTERFACE_ITEM_PATTERN, group)
            for group in (1, 2, 3)
        )
    )
    interface, alias, label = (
        null_if_empty(F.col("groups")[position]) for position in range(3)
    )
    return (
        explode_monitor_items(device_polls, *extra_columns)
        # Null the names of items without a value instead of filtering them out, which could drop the entire poll.
        .withColumn("name", F.when(F.col("lastvalue") != "", F.col("name")))
        .withColumn("groups", with_pushdown_barrier(capture_groups))
        .withColumns(
            {
                "interface_name": strip_whitespace(interface),
                "alias": strip_whitespace(alias),
                "label": F.lower(label),
            }
        )
    )


def get_interface_items(polls: DataFrame) -> DataFrame:
    """Return the interface items with a normalized ``metric`` name."""
    items = get_network_items(polls, "host_name").where("interface_name IS NOT NULL")
    return items.withColumn("metric", F.translate("label", " -", "__"))


def _last_value(condition: Column, value: Column | str = "lastvalue") -> Column:
    return F.max_by(value, F.when(condition, F.col("item_no")))


def build_interface_rows(polls: DataFrame) -> DataFrame:
    """Pivot interface items into one row per poll and interface, keeping the last value of each metric."""
    return (
        get_interface_items(polls)
        .withColumn("value", LONG.of("lastvalue"))
        .groupBy(*INTERFACES.keys, "host_name")
        .agg(
            fill_null(F.min_by("alias", "item_no"), NOT_AVAILABLE).alias(
                "interface_alias"
            ),
            *(
                _last_value(F.col("metric") == metric, "value").alias(metric)
                for metric in INTERFACE_METRICS
            ),
        )
    )


def _get_tag_value(*tag_names: str) -> Column:
    tag = last_element(
        F.filter("host_tags", lambda host_tag: F.lower(host_tag.tag).isin(*tag_names))
    )
    return F.when(tag.isNull(), NOT_AVAILABLE).otherwise(tag.value)


def build_device_rows(polls: DataFrame) -> DataFrame:
    """Return one row per network device poll, with its tags, port counts and the last value of each metric."""
    tags = {
        "location": _get_tag_value("location", "city"),
        "inventory_id": _get_tag_value("inventory_id"),
    }
    device_keys = [*MONITOR_POLL_KEY, "host_name", *tags]
    metric_names = list(dict.fromkeys(DEVICE_METRICS.values()))

    metric = F.when(F.col("interface_name").isNotNull(), None)
    for substring, name in DEVICE_METRICS.items():
        metric = metric.when(F.lower("name").contains(substring), name)
    is_in_seconds = (F.col("metric") == "icmp_response_time_ms") & (
        F.col("units") == "s"
    )
    items = (
        get_network_items(
            polls, "host_name", *(value.alias(name) for name, value in tags.items())
        )
        .withColumn("metric", metric)
        .withColumn("factor", F.when(is_in_seconds, 1000).otherwise(1))
    )
    port_states = (
        _last_value(F.col("label") == label)
        for label in ("duplex status", "operational status")
    )
    # One row per interface, plus one with a null interface_name for the device-level items.
    interface_aggregates = items.groupBy(*device_keys, "interface_name").agg(
        F.coalesce(*port_states).alias("state"),
        _last_value(F.col("metric") == "icmp_response_time_ms", "factor").alias(
            "response_time_factor"
        ),
        *(_last_value(F.col("metric") == name).alias(name) for name in metric_names),
    )

    def parse_metric(name: str) -> Column:
        if name in _TEXT_METRICS:
            return F.col(name)
        factor = F.col("response_time_factor") if name == "icmp_response_time_ms" else 1
        return F.round(DOUBLE.of(name) * factor, 4)

    return interface_aggregates.groupBy(device_keys).agg(
        F.count("interface_name").cast("int").alias("total_ports"),
        F.count_if(DOUBLE.of("state").isin(ACTIVE_STATES))
        .cast("int")
        .alias("active_ports"),
        *(F.max(parse_metric(name)).alias(name) for name in metric_names),
    )


def get_active_items(polls: DataFrame) -> DataFrame:
    """Return the enabled, supported items of enabled network hosts, with their ``vendor``."""
    enabled_host_polls = polls.where(
        F.col("group_name").like(f"{GROUP_PREFIX}_%") & (F.col("host_status") == 0)
    )
    vendor = F.substr("group_name", F.lit(len(GROUP_PREFIX) + 1))
    return (
        explode_monitor_items(
            enabled_host_polls, "group_name", vendor.alias("vendor"), "host_name"
        )
        .where("status = 0 AND state = 0")
        .withColumnRenamed("name", "item_name")
    )


@job
def network_device_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the monitored items of network devices into one row per device and poll, with port counts."""
    rows = build_device_rows(Landing(spark, landing_dir).table("monitor_polls"))
    return (
        Warehouse(spark, warehouse_dir)
        .write(DEVICES, rows)
        .drop("host_name", DATE_COLUMN)
    )


@job
def network_interface_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Pivot the interface items of network devices into one row per interface and poll."""
    rows = build_interface_rows(Landing(spark, landing_dir).table("monitor_polls"))
    return Warehouse(spark, warehouse_dir).write(INTERFACES, rows).drop(DATE_COLUMN)


@job
def active_monitor_item_export(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the enabled, supported items of monitored network hosts as labelled text blocks."""
    items = get_active_items(Landing(spark, landing_dir).table("monitor_polls"))
    Warehouse(spark, warehouse_dir).store(ACTIVE_ITEMS, items)
    return items.select(
        *MONITOR_POLL_KEY,
        "item_no",
        "vendor",
        "host_name",
        "itemid",
        "item_name",
        "lastvalue",
        "units",
        from_epoch_seconds("lastclock").alias("last_clock"),
    )
