"""Per-poll server hardware inventory and metrics from management controller documents, keyed by serial number."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions import ColumnOrName
from rackledger.functions.payload import LONG
from rackledger.functions.text import changed_column_names, snake_case
from rackledger.functions.units import MB
from rackledger.jobs import job
from rackledger.operators.latest import last_per_key
from rackledger.operators.ordering import with_preceding_max
from rackledger.operators.reshape import explode_with_position, union_with_tag
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.session import checkpointed
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import records
from rackledger.sources.endpoints.redfish import SERVERS
from rackledger.sources.landing import Landing

SERVER_POLL_KEY = ["serial", "fetched_at"]
DOCUMENT_ORDER = ["fetched_at", "page_id"]
# The reported processor count is unbounded, so indexes are generated in chunks of this size and spread across tasks.
PROCESSORS_AT_ONCE = 2**15

# Maps each kind of row extracted from a document to its primary metric column, or None if it has none.
PRIMARY_METRICS = {
    "inventory": "processor_count",
    "inventory_bios": None,
    "inventory_processor": "total_cores",
    "inventory_memory": "capacity_mib",
    "inventory_disk": "capacity_bytes",
    "inventory_psu": None,
    "inventory_nic": "speed_mbps",
    "inventory_firmware": None,
    "metric_system": "cpu_util",
    "metric_cpu": "watts",
    "metric_disk": "power_on_hours",
    "metric_temperature": "reading_celsius",
    "metric_fan": "reading",
    "metric_power": "watts",
}
HARDWARE_TABLES = {
    kind: SeriesTable(f"server_{kind}", [*SERVER_POLL_KEY, "member_no"], "fetched_at")
    for kind in PRIMARY_METRICS
}


def parse_server_documents(pages: DataFrame, *sections: str) -> DataFrame:
    """Parse the given ``sections`` of server documents (all by default), dropping documents without a ``serial``."""
    endpoint = SERVERS.only("Chassis", *sections) if sections else SERVERS
    return (
        records(pages, endpoint)
        .withColumn("serial", F.col("chassis.serial"))
        .where("serial IS NOT NULL")
    )


def is_working_supply(supply: Column) -> Column:
    """Check that a power supply is enabled and has a numeric ID, which excludes batteries in the same list."""
    return (supply.status.state == "Enabled") & supply.component_id.rlike(
        r"^\s*[+-]?\d+(\.0*)?\s*$"
    )


def disk_capacity_bytes(capacity_mib: ColumnOrName) -> Column:
    """Convert a disk capacity from MiB to bytes, returning null on overflow."""
    return F.try_multiply(capacity_mib, F.lit(MB))


def _explode_components(documents: DataFrame, components: ColumnOrName) -> DataFrame:
    rows = explode_with_position(documents, SERVER_POLL_KEY, components)
    return rows.select(
        *SERVER_POLL_KEY, "member_no", "member.*", "member.status.*"
    ).drop("status")


def _build_disk_rows(documents: DataFrame) -> DataFrame:
    disks = _explode_components(documents, "drives").withColumn(
        "capacity_mib", disk_capacity_bytes("capacity_mib")
    )
    return disks.withColumnRenamed("capacity_mib", "capacity_bytes")


def _select_server_section(
    documents: DataFrame, section: str, *columns: ColumnOrName
) -> DataFrame:
    id_columns = [
        *SERVER_POLL_KEY,
        F.lit(0).alias("member_no"),
        F.lit("").alias("component_id"),
    ]
    return documents.where(F.col(section).isNotNull()).select(*id_columns, *columns)


def _system_columns() -> list[ColumnOrName]:
    processor_count = F.col("system.processor_summary.count").alias("processor_count")
    return ["chassis.model", "system.host_name", "system.power_state", processor_count]


def _build_processor_usage_rows(documents: DataFrame) -> DataFrame:
    """Return one usage row per poll and processor.

    The controller's processor indexes are zero-based in usage keys and one-based everywhere else.
    """
    processor_count = F.col("system.processor_summary.count")
    chunk_start = F.col("first_no")
    chunk_size = F.lit(PROCESSORS_AT_ONCE)
    return (
        documents.where(F.col("system_usage").isNotNull() & (processor_count > 0))
        .withColumn(
            "first_no", F.explode(F.sequence(F.lit(0), processor_count - 1, chunk_size))
        )
        .select(*SERVER_POLL_KEY, "system", "system_usage", "first_no")
        .repartition(
            documents.sparkSession.sparkContext.defaultParallelism,
            *SERVER_POLL_KEY,
            "first_no",
        )
        .withColumn(
            "member_no",
            F.explode(
                F.sequence(
                    chunk_start,
                    chunk_start
                    + F.least(processor_count - chunk_start, chunk_size)
                    - 1,
                )
            ),
        )
        .select(
            *SERVER_POLL_KEY,
            "member_no",
            (F.col("member_no") + 1).cast("string").alias("component_id"),
            LONG.of("system_usage['CPU' || member_no || 'Power']").alias("watts"),
            LONG.of("system_usage['AvgCPU' || member_no || 'Freq']").alias(
                "frequency_mhz"
            ),
        )
    )


def build_hardware_rows(documents: DataFrame) -> dict[str, DataFrame]:
    """Split server documents into one DataFrame per kind of row.

    Expects one document per server and poll. Sensors, fans and power supplies are included only when enabled.
    """
    usage_columns = [
        LONG.of(f"system_usage.{key}").alias(snake_case(key))
        for key in ("CPUUtil", "MemoryBusUtil", "IOBusUtil")
    ]
    disks = _build_disk_rows(documents)
    power_supplies = _explode_components(
        documents, F.filter("power_supplies", is_working_supply)
    )
    return {
        "inventory": _select_server_section(documents, "system", *_system_columns()),
        "inventory_bios": _select_server_section(documents, "bios", "bios.*"),
        "inventory_processor": _explode_components(documents, "processors"),
        "inventory_memory": _explode_components(documents, "memory"),
        "inventory_disk": disks.drop("power_on_hours", "temperature"),
        "inventory_psu": power_supplies.drop("watts"),
        "inventory_nic": _explode_components(documents, "ethernet_interfaces"),
        "inventory_firmware": _explode_components(documents, "firmware"),
        "metric_system": _select_server_section(
            documents, "system_usage", *usage_columns
        ),
        "metric_cpu": _build_processor_usage_rows(documents),
        "metric_disk": disks.drop("model", "capacity_bytes"),
        "metric_temperature": _explode_components(documents, "temperatures").where(
            "state = 'Enabled'"
        ),
        "metric_fan": _explode_components(documents, "fans").where("state = 'Enabled'"),
        "metric_power": power_supplies.drop("model").where("watts IS NOT NULL"),
    }


@job
def server_hardware_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load server documents into eight inventory and six metric tables, and return each stored row's primary metric."""
    pages = Landing(spark, landing_dir).table("api_pages")
    documents = checkpointed(
        last_per_key(parse_server_documents(pages), SERVER_POLL_KEY, DOCUMENT_ORDER)
    )
    batches = {
        HARDWARE_TABLES[kind]: rows
        for kind, rows in build_hardware_rows(documents).items()
    }
    stored = Warehouse(spark, warehouse_dir).load(
        {**batches, **build_quarantine_entry("server", pages, SERVERS)}
    )
    readings = {
        kind: (
            stored[table].withColumn("reading", F.col(PRIMARY_METRICS[kind]))
            if PRIMARY_METRICS[kind]
            else stored[table]
        )
        for kind, table in HARDWARE_TABLES.items()
    }
    return union_with_tag(readings).select(
        *SERVER_POLL_KEY, "data_type", "component_id", "reading", "health"
    )


@job
def server_disk_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per server poll and disk, with its inventory attributes, power-on hours and temperature."""
    documents = parse_server_documents(
        Landing(spark, landing_dir).table("api_pages"), "Drives"
    )
    disks = _build_disk_rows(
        last_per_key(documents, SERVER_POLL_KEY, DOCUMENT_ORDER)
    ).withColumnRenamed("component_id", "disk_id")
    return last_per_key(
        disks.dropna(subset="disk_id"), [*SERVER_POLL_KEY, "disk_id"], ["member_no"]
    ).drop("member_no")


@job
def server_bios_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each server poll's inventory and BIOS settings, and list the settings changed since the previous poll.

    A poll is included only if its latest document has both the system and BIOS sections. A server's first poll has
    no baseline to compare against.
    """
    documents = parse_server_documents(
        Landing(spark, landing_dir).table("api_pages"), "System", "Bios"
    )
    setting_columns = documents.select("bios.*").columns
    polls = checkpointed(
        last_per_key(documents, SERVER_POLL_KEY, DOCUMENT_ORDER)
        .where("system IS NOT NULL AND bios IS NOT NULL")
        .select(*SERVER_POLL_KEY, *_system_columns(), "bios.*")
    )
    bios_states = polls.withColumn("state", F.struct("fetched_at", *setting_columns))
    return with_preceding_max(
        bios_states, ["serial"], ["fetched_at"], "state", "previous"
    ).select(
        *polls.columns,
        F.col("previous.fetched_at").alias("previous_at"),
        changed_column_names("previous", setting_columns).alias("changed_settings"),
    )
