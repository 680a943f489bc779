"""Flatten the nested VIOS and LPAR objects in utilization documents."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import size_or_zero, total
from rackledger.functions.payload import drop_shape_keys
from rackledger.jobs import job
from rackledger.operators.reshape import explode_with_position, flatten, union_with_tag
from rackledger.plans.power_systems.reports import SAMPLE_KEY, samples
from rackledger.sinks.exports import JsonExport
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import Endpoint
from rackledger.sources.endpoints import hmc
from rackledger.sources.landing import Landing

FLAT_METRICS = JsonExport("hmc_flat_metrics")


def flatten_units(
    pages: DataFrame, endpoint: Endpoint, units_field: str, drop_keys: Sequence[str]
) -> DataFrame:
    """Explode each sample's ``units_field`` array to one row per VIOS or LPAR, with a lowercase column per nested key."""
    schema = drop_shape_keys(endpoint.fields[units_field], drop_keys)
    pruned_endpoint = replace(
        endpoint,
        fields={"sampleInfo": endpoint.fields["sampleInfo"], units_field: schema},
    )
    adapter_paths = [
        f"member.{adapter_type}.{name}"
        for adapter_type in ("network", "storage")
        for name in schema[0].get(adapter_type, ())
    ]
    adapter_count = total(
        F.array(F.lit(0), *(size_or_zero(path) for path in adapter_paths)), "int"
    )
    exploded = explode_with_position(
        samples(pages, pruned_endpoint),
        [*SAMPLE_KEY, "sample_time"],
        units_field,
        "unit_no",
    )
    flattened = flatten(
        exploded.select(
            *SAMPLE_KEY,
            "unit_no",
            F.col("sample_time").alias("collection_timestamp"),
            "member.*",
            adapter_count.alias("adapter_count"),
        )
    )
    return flattened.toDF(*(name.lower() for name in flattened.columns))


@job
def hmc_flat_metrics_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    drop_keys: Sequence[str] = (),
) -> DataFrame:
    """Flatten each sample's VIOS and LPAR objects into tagged JSON records, naming each key after its nested path.

    Payload keys in ``drop_keys`` are dropped at any depth. Returns the records without their IDs and adapter arrays.
    """
    pages = Landing(spark, landing_dir).table("api_pages")
    units_by_type = {
        "metric_vios": flatten_units(pages, hmc.SERVERS, "viosUtil", drop_keys),
        "metric_lpar": flatten_units(pages, hmc.LPARS, "lparsUtil", drop_keys),
    }
    exported = Warehouse(spark, warehouse_dir).write(
        FLAT_METRICS, union_with_tag(units_by_type)
    )
    output_columns = [
        *SAMPLE_KEY,
        "data_type",
        "unit_no",
        "collection_timestamp",
        "name",
        "state",
        "processor_mode",
        "processor_entitledprocunits",
        "processor_utilizedprocunits",
        "memory_assignedmem",
        "memory_utilizedmem",
        "memory_logicalmem",
        "adapter_count",
    ]
    return exported.select(
        [name for name in output_columns if name in exported.columns]
    )
