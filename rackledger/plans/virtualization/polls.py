"""Flatten host and VM polls into tables with one row per entity and poll."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.arrays import join_strings, size_or_zero, total
from rackledger.functions.times import null_if_epoch_date
from rackledger.functions.units import MB
from rackledger.operators.latest import get_latest_snapshot
from rackledger.operators.reshape import explode_with_position

VCENTER_KEY = ["vcenter_uuid"]
HOST_KEY = ["vcenter_uuid", "host_moid"]
HOST_POLL_KEY = ["vcenter_uuid", "host_moid", "collection_timestamp"]
VM_POLL_KEY = ["vcenter_uuid", "vm_moid", "collection_timestamp"]


def newest_poll(df: DataFrame, per_vcenter: bool = True) -> DataFrame:
    """Return the rows from each vCenter's latest poll, or from the latest poll overall if ``per_vcenter`` is false.

    Each vCenter is polled on its own schedule, so the latest poll overall usually covers only one vCenter.
    """
    return get_latest_snapshot(df, VCENTER_KEY if per_vcenter else [])


def flatten_host_polls(host_polls: DataFrame) -> DataFrame:
    """Flatten host properties to one row per host and poll, adding CPU, memory and storage capacity and usage."""
    flat_df = host_polls.select(
        *HOST_POLL_KEY,
        "datacenter_moid",
        "cluster_moid",
        F.col("cluster_name").alias("polled_cluster_name"),
        "host_name",
        "hardware.*",
        "runtime.*",
        "quick_stats.*",
        "datastores",
    )
    derived_cols = {
        "boot_time": null_if_epoch_date("boot_time"),
        "cpu_capacity_mhz": F.col("num_cpu_cores").cast("bigint") * F.col("cpu_mhz"),
        "memory_used_bytes": F.col("memory_usage_mb").cast("bigint") * MB,
        "storage_bytes": total("datastores.capacity"),
        "storage_free_bytes": total("datastores.free_space"),
        "storage_used_bytes": total(
            F.transform("datastores", lambda ds: ds.capacity - ds.free_space)
        ),
        **_build_datastore_summary(),
    }
    # Deduplicate last so that only the columns used downstream are shuffled.
    return flat_df.withColumns(derived_cols).dropDuplicates(HOST_POLL_KEY)


def flatten_vm_polls(vm_polls: DataFrame) -> DataFrame:
    """Flatten VM properties to one row per VM and poll, excluding templates."""
    flat_df = vm_polls.where("config.template IS NOT TRUE").select(
        *VM_POLL_KEY,
        "datacenter_moid",
        "cluster_moid",
        "host_moid",
        "config.*",
        "runtime.*",
        "quick_stats.*",
        "disk_usage.*",
        "datastores",
    )
    derived_cols = {
        "boot_time": null_if_epoch_date("boot_time"),
        **_build_datastore_summary(),
    }
    return (
        flat_df.withColumnRenamed("name", "vm_name")
        .withColumns(derived_cols)
        .drop("template")
        .dropDuplicates(VM_POLL_KEY)
    )


def vm_placements(vm_polls: DataFrame) -> DataFrame:
    """Return each VM's name and placement per poll. Templates are included because they may also have counters."""
    placement_cols = ["datacenter_moid", "cluster_moid", "host_moid"]
    return vm_polls.selectExpr(
        *VM_POLL_KEY, "config.name AS vm_name", *placement_cols
    ).dropDuplicates(VM_POLL_KEY)


def host_placements(host_polls: DataFrame) -> DataFrame:
    """Return each host's datacenter and cluster per poll."""
    return host_polls.select(
        *HOST_POLL_KEY, "datacenter_moid", "cluster_moid"
    ).dropDuplicates(HOST_POLL_KEY)


def _build_datastore_summary() -> dict[str, Column]:
    return {
        "datastore_count": size_or_zero(F.array_distinct("datastores.moid")),
        "datastore_names": join_strings(
            F.sort_array(F.array_distinct("datastores.name")), ", "
        ),
    }


def explode_datastores(entities: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Explode flattened host or VM rows to one row per datastore, with its position (``datastore_no``) and fields."""
    exploded_df = explode_with_position(
        entities, keep_cols, "datastores", "datastore_no"
    ).select(*keep_cols, "datastore_no", "member.*")
    return exploded_df.withColumnsRenamed(
        {"moid": "datastore_moid", "name": "datastore_name"}
    )
