"""Fabric switch ports, logged-in devices and device-to-LPAR mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.jobs import job
from rackledger.operators.latest import first_per_key
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.reshape import union_with_tag
from rackledger.operators.skew import choose_join_strategy
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.sinks.exports import JsonExport
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import (
    RECORD_ORDER,
    RUN_KEY,
    records,
    deduplicate_per_run,
)
from rackledger.sources.endpoints import hmc
from rackledger.sources.endpoints.storage import FABRIC_DEVICES, SWITCH_PORTS, SWITCHES
from rackledger.sources.landing import Landing

PORT_STATUS = SeriesTable("san_port_status", [*RUN_KEY, "port_name"], "fetched_at")
DEVICES = SeriesTable("san_fabric_devices", [*RUN_KEY, "device_wwpn"], "fetched_at")
LPAR_PORTS = JsonExport("san_lpar_ports")


def with_switch_name(df: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``switch_host``: the switch name reported in the same run, falling back to the polled address."""
    switch_names = first_per_key(
        records(pages, SWITCHES), RUN_KEY, RECORD_ORDER
    ).select(*RUN_KEY, "user_friendly_name")
    joined = df.join(broadcast_if_small(switch_names), RUN_KEY, "left")
    return joined.withColumn(
        "switch_host", F.coalesce("user_friendly_name", "source_host")
    ).drop("user_friendly_name")


def get_lpar_wwpns(pages: DataFrame) -> DataFrame:
    """Return every world-wide port name (WWPN) ever reported by each LPAR's virtual adapters."""
    adapters_path = "storage.virtualFiberChannelAdapters"
    endpoint = hmc.LPARS.only(
        "lparsUtil.name",
        f"lparsUtil.{adapters_path}.wwpn",
        f"lparsUtil.{adapters_path}.wwpn2",
    )
    return (
        records(pages, endpoint)
        .select("server_name", F.explode("lparsUtil").alias("lpar"))
        .select(
            "server_name",
            F.col("lpar.name").alias("lpar_name"),
            F.explode(
                F.concat(f"lpar.{adapters_path}.wwpn", f"lpar.{adapters_path}.wwpn2")
            ).alias("address"),
        )
        .where("address IS NOT NULL")
        .distinct()
    )


def match_lpar_ports(pages: DataFrame) -> DataFrame:
    """Join each run's fabric devices to LPAR adapters on WWPN, and add the switch port each is logged in to."""
    port_key = [*RUN_KEY, "port_index"]
    ports = first_per_key(
        records(pages, SWITCH_PORTS.only("default-index")), port_key, RECORD_ORDER
    )
    # Normalize the join key: the fabric reports WWPNs with colons, the HMC without.
    devices = deduplicate_per_run(pages, FABRIC_DEVICES.only("port-index")).withColumn(
        "address", F.translate("device_wwpn", ":", "")
    )
    join = choose_join_strategy(pages, F.struct(*RUN_KEY))
    matches = join(devices, get_lpar_wwpns(pages), ["address"]).join(
        ports, port_key, "left"
    )
    return with_switch_name(matches, pages).select(
        *RUN_KEY, "device_wwpn", "server_name", "lpar_name", "switch_host", "port_name"
    )


@job
def san_fabric_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the port status and the name-server devices of each fabric switch."""
    pages = Landing(spark, landing_dir).table("api_pages")
    ports = deduplicate_per_run(pages, SWITCH_PORTS).withColumn(
        "neighbor_wwns", F.array_join("neighbor.wwn", ",")
    )
    stored = Warehouse(spark, warehouse_dir).load(
        {
            PORT_STATUS: with_switch_name(ports.drop("neighbor"), pages),
            DEVICES: with_switch_name(
                deduplicate_per_run(pages, FABRIC_DEVICES), pages
            ),
            **build_quarantine_entry(
                "san_fabric", pages, SWITCHES, SWITCH_PORTS, FABRIC_DEVICES
            ),
        }
    )
    return union_with_tag(
        {"port_status": stored[PORT_STATUS], "fabric_device_entry": stored[DEVICES]}
    ).select(
        *RUN_KEY,
        "data_type",
        F.coalesce("port_name", "device_wwpn").alias("entry_name"),
        "switch_host",
        "port_index",
        "operational_status",
        "speed",
        "is_enabled_state",
        "neighbor_wwns",
        "device_wwnn",
        "port_id",
    )


@job
def san_lpar_port_match(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match LPARs to switch ports by world-wide port name and export the matches."""
    return Warehouse(spark, warehouse_dir).write(
        LPAR_PORTS, match_lpar_ports(Landing(spark, landing_dir).table("api_pages"))
    )
