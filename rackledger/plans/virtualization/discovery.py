"""The inventory hierarchy built from discovery scans: components, their ancestors, and VM folder paths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.jobs import job
from rackledger.operators.hierarchy import with_ancestor_path
from rackledger.operators.lookup import broadcast_if_small
from rackledger.plans.virtualization.names import OBJECT_KEY, get_current_objects
from rackledger.session import checkpointed
from rackledger.sinks.tables import InventoryTable, SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

SCAN_KEY = ["vcenter_uuid", "scanned_at"]
COMPONENT_TYPES = ["vcenter", "datacenter", "cluster", "host", "vm"]
# Folders that vCenter creates automatically and hides in its console.
SYSTEM_FOLDERS = ["vm", "Datacenters", "host", "network", "datastore"]

# Each object type has its own partition under a version's directory. They are published atomically, so readers never
# see a VM whose host has not been written yet.
INVENTORY = InventoryTable(
    "virtual_inventory",
    OBJECT_KEY,
    version=["scanned_at"],
    partition_by=["object_type"],
)
# The scans already merged into the inventory, each with a digest of its rows.
MERGED_SCANS = SeriesTable(
    "virtual_inventory_scans", [*SCAN_KEY, "digest"], "scanned_at"
)


def with_ancestors(
    df: DataFrame, objects: DataFrame, scope_keys: list[str], ancestor_types: list[str]
) -> DataFrame:
    """Add ``trail``: the moid and type of each ancestor of the given types, from ``parent_moid`` upwards."""
    path_entry = F.when(
        F.col("object_type").isin(ancestor_types), F.struct("moid", "object_type")
    )
    edges = objects.select(*scope_keys, "moid", "parent_moid", path_entry).toDF(
        *scope_keys, "node", "parent", "landmark"
    )
    return with_ancestor_path(df, "parent_moid", edges, scope_keys)


def nearest_ancestor(object_type: str) -> Column:
    """Return the nearest ancestor of the given type in ``trail``, or null if there is none."""
    return F.get(
        F.filter("trail", lambda ancestor: ancestor.object_type == object_type), 0
    )


def extract_components(scans: DataFrame) -> DataFrame:
    """Return the scanned vCenters and their descendant components, each with its nearest ancestor component."""
    objects = scans.select(*SCAN_KEY, "moid", "parent_moid", "object_type").distinct()
    components = (
        scans.where(
            F.col("object_type").isin(COMPONENT_TYPES)
            & F.expr("is_template IS NOT TRUE")
        )
        .select(
            *objects.columns,
            "object_name",
            "object_uuid",
            "object_state",
            "in_maintenance",
        )
        .distinct()
    )
    is_root = F.col("object_type") == "vcenter"
    return (
        with_ancestors(components, objects, SCAN_KEY, COMPONENT_TYPES)
        .where(is_root | nearest_ancestor("vcenter").isNotNull())
        .select(
            *OBJECT_KEY,
            "scanned_at",
            "object_type",
            "object_name",
            F.lower("object_uuid").alias("object_uuid"),
            F.when(~is_root, F.get("trail", 0).moid).alias("parent_component_moid"),
            F.when(_is_active(), "active").otherwise("passive").alias("status"),
            F.concat_ws(
                ", ", "object_state", F.when(F.col("in_maintenance"), "in maintenance")
            ).alias("status_detail"),
        )
    )


def _is_active() -> Column:
    object_type = F.col("object_type")
    state = F.col("object_state")
    return (
        (object_type == "datacenter")
        | (object_type == "vcenter") & (state == "reachable")
        | (object_type == "cluster") & state.isin("green", "gray")
        | (object_type == "host")
        & (state == "connected")
        & F.expr("in_maintenance IS NOT TRUE")
        | (object_type == "vm") & (state == "poweredOn")
    )


def compute_scan_digests(scans: DataFrame) -> DataFrame:
    """Return one row per scan, with a ``digest`` that is independent of row order and arrival time."""
    row_hash = F.xxhash64(
        F.to_json(F.struct(*scans.drop(*SCAN_KEY, "landed_at").columns))
    )
    return scans.groupBy(SCAN_KEY).agg(
        F.sum(row_hash.cast("decimal(38, 0)")).alias("digest")
    )


def find_unmerged_scans(warehouse: Warehouse, scans: DataFrame) -> DataFrame:
    """Return the rows of scans that are new or have changed since they were merged into the inventory."""
    if MERGED_SCANS.schema(warehouse) is None:
        return scans
    pending_scans = MERGED_SCANS.without_stored(
        warehouse, compute_scan_digests(scans), MERGED_SCANS.keys
    )
    join_key = F.struct(*SCAN_KEY)
    return scans.join(
        broadcast_if_small(pending_scans.select(join_key.alias("scan"))),
        join_key == F.col("scan"),
        "left_semi",
    )


def build_folder_paths(objects: DataFrame) -> DataFrame:
    """Build the folder path below the datacenter for each VM in the current ``objects``, outermost folder first."""
    is_datacenter = F.col("object_type") == "datacenter"
    is_visible_folder = (F.col("object_type") == "folder") & ~F.col("object_name").isin(
        SYSTEM_FOLDERS
    )
    edges = objects.select(
        "vcenter_uuid",
        F.col("moid").alias("node"),
        F.when(~is_datacenter, F.col("parent_moid")).alias("parent"),
        F.when(
            is_datacenter | is_visible_folder,
            F.struct("moid", "object_type", "object_name"),
        ).alias("landmark"),
    )
    vms = objects.where("object_type = 'vm' AND is_template IS NOT TRUE")
    folder_names = F.filter(
        "trail", lambda ancestor: ancestor.object_type == "folder"
    ).object_name
    return with_ancestor_path(vms, "folder_moid", edges, ["vcenter_uuid"]).select(
        "vcenter_uuid",
        F.col("moid").alias("vm_moid"),
        F.col("object_name").alias("vm_name"),
        F.array_join(F.reverse(folder_names), "/").alias("folder_path"),
        F.size(folder_names).alias("depth"),
        nearest_ancestor("datacenter").isNotNull().alias("reached_datacenter"),
    )


@job
def inventory_discovery_upsert(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve discovery scans into the vCenter-to-VM hierarchy, and upsert it as the current inventory.

    Objects with a broken or cyclic parent chain are skipped; objects missing from later scans keep their last recorded
    state. A scan merged by an earlier run is reprocessed only if its rows have changed.
    """
    scans = Landing(spark, landing_dir).table("inventory_scans")
    warehouse = Warehouse(spark, warehouse_dir)
    scans = find_unmerged_scans(warehouse, scans)
    inventory = warehouse.write(INVENTORY, extract_components(scans))
    # Mark scans as merged last, so that after a failure between the two writes they are merged again rather than lost.
    warehouse.store(MERGED_SCANS, compute_scan_digests(scans))
    return inventory.drop("scanned_at", "status_detail")


@job
def vm_folder_paths(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build each VM's folder path below its datacenter."""
    scans = Landing(spark, landing_dir).table("inventory_scans")
    objects = get_current_objects(
        scans, "object_type", "object_name", "parent_moid", "folder_moid", "is_template"
    )
    return build_folder_paths(checkpointed(objects))
