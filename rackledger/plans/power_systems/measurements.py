"""Convert nested utilization documents to tagged measurements for time series databases."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import concat_arrays
from rackledger.functions.payload import DOUBLE
from rackledger.jobs import job
from rackledger.plans.power_systems.reports import samples
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.session import checkpointed
from rackledger.sinks.exports import JsonExport
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.endpoints import hmc
from rackledger.sources.landing import Landing

MEASUREMENT_LINES = JsonExport("hmc_measurements")

# Not emitted as fields: transmittedBytes is the sum of two other metrics, and bridgedAdapters is a list of names.
REDUNDANT_KEYS = ("transmittedBytes", "bridgedAdapters")
# Few servers report these measurements. They are exported as lines but excluded from the returned DataFrame.
EXPORT_ONLY_MEASUREMENTS = (
    "server_physicalProcessorPool",
    "server_sharedMemoryPool",
    "server_sriov",
    "server_HEAport",
)


def _server_measurements() -> dict[str, Column]:
    """Map each server-level measurement name to the array of its objects in a sample."""
    server = F.col("serverUtil")
    return {
        "server_details": F.array("systemFirmwareUtil"),
        "server_processor": F.array(server.processor),
        "server_memory": F.array(server.memory),
        "server_physicalProcessorPool": F.array(server.physicalProcessorPool),
        "server_sharedProcessorPool": server.sharedProcessorPool,
        "server_sharedMemoryPool": server.sharedMemoryPool,
        "server_sriov": F.flatten(
            F.array_compact(server.network.sriovAdapters.physicalPorts)
        ),
        "server_HEAport": F.flatten(
            F.array_compact(server.network.HEAdapters.physicalPorts)
        ),
    }


def _partition_measurements(prefix: str, unit: Column) -> dict[str, Column]:
    keys = ["id", "name", "state"]
    details = F.map_from_arrays(
        F.lit(keys), F.array(*(unit[key].cast("string") for key in keys))
    )
    return {
        f"{prefix}_details": F.array(details),
        f"{prefix}_memory": F.array(unit.memory),
        f"{prefix}_processor": F.array(unit.processor),
    }


def _vios_measurements(vios: Column) -> dict[str, Column]:
    def count_clients(clients: Column) -> Column:
        count_map = F.create_map(F.lit("clientlpars"), F.size(clients).cast("string"))
        return F.when(clients.isNotNull(), F.array(count_map))

    network, storage = vios.network, vios.storage
    return {
        **_partition_measurements("vios", vios),
        "vios_network_lpars": count_clients(network.clientLpars),
        "vios_network_generic": network.genericAdapters,
        "vios_network_shared": network.sharedAdapters,
        "vios_network_virtual": network.virtualEthernetAdapters,
        "vios_network_sriov": network.sriovLogicalPorts,
        "vios_storage_lpars": count_clients(storage.clientLpars),
        "vios_storage_virtual": storage.genericVirtualAdapters,
        "vios_storage_physical": storage.genericPhysicalAdapters,
        "vios_storage_FC": storage.fiberChannelAdapters,
        "vios_storage_SSP": storage.sharedStoragePools,
    }


def _lpar_measurements(lpar: Column) -> dict[str, Column]:
    adapters = {
        "lpar_net_virtual": lpar.network.virtualEthernetAdapters,
        "lpar_network_sriov": lpar.network.sriovLogicalPorts,
        "lpar_storage_virtual": lpar.storage.genericVirtualAdapters,
        "lpar_storage_vFC": lpar.storage.virtualFiberChannelAdapters,
    }
    is_activated = ~lpar.state.eqNullSafe("Not Activated")
    return {
        **_partition_measurements("lpar", lpar),
        **{name: F.when(is_activated, objects) for name, objects in adapters.items()},
    }


def _tag_measurements(
    objects_by_measurement: dict[str, Column], unit_name: Column
) -> Column:
    """Concatenate all objects into one array, tagging each with its ``measurement`` and ``unit_name``."""

    def add_tags(measurement: str, objects: Column) -> Column:
        tags = (F.lit(measurement).alias("measurement"), unit_name.alias("unit_name"))
        return F.transform(
            objects, lambda content: F.struct(*tags, content.alias("content"))
        )

    return concat_arrays(
        *(
            add_tags(measurement, objects)
            for measurement, objects in objects_by_measurement.items()
        )
    )


def measurements(pages: DataFrame) -> DataFrame:
    """Return one row per object and sample, regardless of status, with numeric ``metrics`` and string ``details``."""

    def build_unit_measurements(
        units_field: str, get_measurements: Callable[[Column], dict[str, Column]]
    ) -> Column:
        return F.flatten(
            F.transform(
                F.array_compact(units_field),
                lambda unit: _tag_measurements(get_measurements(unit), unit["name"]),
            )
        )

    sample_columns = ["page_id", "sample_time", "server_name"]
    server_objects = concat_arrays(
        _tag_measurements(_server_measurements(), F.lit(None).cast("string")),
        build_unit_measurements("viosUtil", _vios_measurements),
    )
    servers = samples(pages, hmc.DYNAMIC_SERVERS).select(
        *sample_columns, F.inline(server_objects)
    )
    lpars = samples(pages, hmc.DYNAMIC_LPARS).select(
        *sample_columns,
        F.inline(build_unit_measurements("lparsUtil", _lpar_measurements)),
    )

    # Values are JSON strings at this point: arrays become metrics and scalars become details.
    metric_arrays = F.map_filter(
        "content", lambda key, text: text.startswith("[") & ~key.isin(*REDUNDANT_KEYS)
    )
    first_elements = F.transform_values(
        metric_arrays, lambda _, text: F.regexp_extract(text, r'^\["?([^",\]]*)', 1)
    )
    details = F.map_filter("content", lambda _, text: text.rlike(r"^[^\[{]"))
    return (
        servers.union(lpars)
        .where("content IS NOT NULL")
        .withColumns({"metrics": first_elements, "details": details})
        .withColumn(
            "metrics",
            F.expr(f"transform_values(metrics, (key, text) -> {DOUBLE.sql('text')})"),
        )
        .drop("content")
    )


def to_measurement_lines(measurements_df: DataFrame) -> DataFrame:
    """Convert measurements to the ``{measurement, time, tags, fields}`` schema read by ``hmc_wide_table_load``."""

    def drop_null_values(entries: Column) -> Column:
        return F.map_filter(entries, lambda _, value: value.isNotNull())

    measurement = F.col("measurement")
    details = F.col("details")
    is_pool = measurement == "server_sharedProcessorPool"
    tags = F.struct(
        F.col("server_name").alias("servername"),
        F.when(measurement.startswith("vios_"), F.col("unit_name")).alias("viosname"),
        F.when(measurement.startswith("lpar_"), F.col("unit_name")).alias("lparname"),
        details["physicalLocation"].alias("location"),
        F.when(is_pool, details["id"]).alias("pool"),
        F.when(is_pool, details["name"]).alias("poolname"),
    )
    fields = F.map_concat(
        *(
            drop_null_values(F.col(name)).cast("map<string, variant>")
            for name in ("details", "metrics")
        )
    )
    return measurements_df.select("measurement", "sample_time", tags, fields).toDF(
        "measurement", "time", "tags", "fields"
    )


@job
def hmc_measurement_extract(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export server and LPAR utilization documents as tagged measurement lines and return one row per metric value."""
    pages = Landing(spark, landing_dir).table("api_pages")
    measurements_df = checkpointed(measurements(pages))
    Warehouse(spark, warehouse_dir).load(
        {
            MEASUREMENT_LINES: to_measurement_lines(measurements_df),
            **build_quarantine_entry(
                MEASUREMENT_LINES.name, pages, hmc.SERVERS, hmc.LPARS
            ),
        }
    )
    filtered = measurements_df.where(
        ~F.col("measurement").isin(*EXPORT_ONLY_MEASUREMENTS)
    )
    return filtered.select(
        "page_id",
        "sample_time",
        "measurement",
        F.col("server_name").alias("servername"),
        "unit_name",
        F.col("details")["physicalLocation"].alias("location"),
        F.explode("metrics").alias("field", "value"),
    ).where("value IS NOT NULL")
