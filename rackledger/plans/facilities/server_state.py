"""Current server state. Documents may omit any section, so each section comes from the latest document that has it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions import ColumnOrName
from rackledger.functions.payload import DOUBLE
from rackledger.functions.text import snake_case
from rackledger.jobs import job
from rackledger.operators.latest import last_per_key
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.reshape import explode_with_position
from rackledger.plans.facilities.server_hardware import (
    DOCUMENT_ORDER,
    disk_capacity_bytes,
    is_working_supply,
    parse_server_documents,
)
from rackledger.session import checkpointed
from rackledger.sources.endpoints.redfish import SERVERS
from rackledger.sources.landing import Landing

BIOS_SETTINGS = [snake_case(key) for key in SERVERS.fields["Bios"]]


def get_current_servers(pages: DataFrame) -> DataFrame:
    """Return the latest system, usage and BIOS sections per server, each with its fetch timestamp.

    Servers that never reported a system section are excluded.
    """

    def get_latest_section(
        section: str, timestamp_alias: str, *columns: ColumnOrName
    ) -> Column:
        sort_key = F.when(F.col(section).isNotNull(), F.struct(*DOCUMENT_ORDER))
        return F.max_by(
            F.struct(F.col("fetched_at").alias(timestamp_alias), *columns), sort_key
        ).alias(section)

    system_columns = ["chassis.model", "system.host_name", "system.power_state"]
    processor_count = F.col("system.processor_summary.count").alias("processor_count")
    return (
        parse_server_documents(pages, "System", "SystemUsage", "Bios")
        .groupBy("serial")
        .agg(
            get_latest_section(
                "system", "inventory_at", *system_columns, processor_count
            ),
            get_latest_section(
                "system_usage",
                "usage_at",
                DOUBLE.of("system_usage.CPUUtil").alias("cpu_util"),
            ),
            get_latest_section("bios", "bios_at", "bios.*"),
        )
        .where("system IS NOT NULL")
        .select("serial", "system.*", "system_usage.*", "bios.*")
    )


def _component_struct(
    component: Column,
    description: Column,
    size: Column | None = None,
    power_on_hours: Column | None = None,
    temperature: Column | None = None,
) -> Column:
    return F.struct(
        component.component_id.alias("component_id"),
        description.alias("description"),
        F.lit(size).cast("bigint").alias("size_value"),
        component.status.health.alias("health"),
        F.col("fetched_at").alias("collected_at"),
        F.lit(power_on_hours).cast("bigint").alias("power_on_hours"),
        F.lit(temperature).cast("bigint").alias("temperature"),
    )


def _disk_struct(drive: Column) -> Column:
    return _component_struct(
        drive,
        drive.model,
        disk_capacity_bytes(drive.capacity_mib),
        drive.power_on_hours,
        drive.temperature,
    )


def get_current_components(pages: DataFrame) -> DataFrame:
    """Return each server's components of each type from the latest document that lists any of that type.

    Components that appear only in earlier documents are treated as removed.
    """

    def build_component_group(
        component_type: str,
        array_column: ColumnOrName,
        to_struct: Callable[[Column], Column],
    ) -> Column:
        components = F.transform(
            F.filter(
                array_column, lambda component: component.component_id.isNotNull()
            ),
            to_struct,
        )
        return F.struct(
            F.lit(component_type).alias("component_type"),
            components.alias("components"),
        )

    component_groups = F.array(
        build_component_group(
            "cpu",
            "processors",
            lambda cpu: _component_struct(cpu, cpu.model, cpu.total_cores),
        ),
        build_component_group(
            "memory",
            "memory",
            lambda module: _component_struct(module, module.model, module.capacity_mib),
        ),
        build_component_group("disk", "drives", _disk_struct),
        build_component_group(
            "nic",
            "ethernet_interfaces",
            lambda nic: _component_struct(nic, nic["name"], nic.speed_mbps),
        ),
        build_component_group(
            "psu",
            F.filter("power_supplies", is_working_supply),
            lambda supply: _component_struct(supply, supply.model),
        ),
        build_component_group(
            "firmware",
            "firmware",
            lambda firmware: _component_struct(firmware, firmware.version),
        ),
    )
    group_keys = ["serial", "component_type"]
    polls = (
        parse_server_documents(pages)
        .select("serial", *DOCUMENT_ORDER, F.inline(component_groups))
        .where(F.size("components") > 0)
    )
    exploded = explode_with_position(
        last_per_key(polls, group_keys, DOCUMENT_ORDER), group_keys, "components"
    )
    components = exploded.select(*group_keys, "member_no", "member.*")
    return last_per_key(components, [*group_keys, "component_id"], ["member_no"]).drop(
        "member_no"
    )


def find_bios_outliers(servers: DataFrame) -> DataFrame:
    """Return the BIOS settings that differ from the model's most common value, breaking ties by the lowest value."""
    settings = servers.unpivot(
        ["serial", "host_name", "model"], BIOS_SETTINGS, "setting", "value"
    )
    non_null_settings = checkpointed(settings.dropna(subset=["model", "value"]))
    most_common_values = (
        non_null_settings.groupBy("model", "setting", "value")
        .count()
        .groupBy("model", "setting")
        .agg(
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("usual_value"),
            F.max("count").alias("servers_with_usual"),
            F.sum("count").alias("servers_compared"),
        )
    )
    outliers = non_null_settings.join(
        broadcast_if_small(most_common_values), ["model", "setting"]
    ).where("value != usual_value")
    return outliers.select(
        *non_null_settings.columns,
        "usual_value",
        "servers_with_usual",
        "servers_compared"
    )


@job
def server_current_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the latest inventory, usage and BIOS settings of every server, for status dashboards and audits."""
    return get_current_servers(Landing(spark, landing_dir).table("api_pages"))


@job
def server_component_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the current components of every server in a common schema, including disk metrics from the same poll."""
    return get_current_components(Landing(spark, landing_dir).table("api_pages"))


@job
def server_bios_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find current BIOS settings that differ from the most common value among servers of the same model."""
    return find_bios_outliers(
        get_current_servers(Landing(spark, landing_dir).table("api_pages"))
    )
