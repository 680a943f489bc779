"""Inventory, statistics and host-to-pool mappings for block-storage arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.units import parse_bytes, percent
from rackledger.jobs import job
from rackledger.operators.latest import last_per_key
from rackledger.operators.reshape import (
    explode_with_position,
    union_all,
    union_with_tag,
)
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import (
    RECORD_ORDER,
    RUN_KEY,
    Endpoint,
    records,
    deduplicate_per_run,
)
from rackledger.sources.endpoints import storage
from rackledger.sources.landing import Landing

OBJECT_KEY = [*RUN_KEY, "object_id"]
UNIT_KEY = [*RUN_KEY, "unit_id"]

OBJECT_TABLES = {
    storage.POOLS: SeriesTable("block_pools", OBJECT_KEY, "fetched_at"),
    storage.BLOCK_HOSTS: SeriesTable("block_hosts", OBJECT_KEY, "fetched_at"),
    storage.VOLUMES: SeriesTable("block_volumes", OBJECT_KEY, "fetched_at"),
    storage.MANAGED_DISKS: SeriesTable("block_managed_disks", OBJECT_KEY, "fetched_at"),
    storage.ARRAY_PORTS: SeriesTable("block_ports", OBJECT_KEY, "fetched_at"),
}
POOL_TIERS = SeriesTable("block_pool_tiers", [*OBJECT_KEY, "child_no"], "fetched_at")
HOST_NODES = SeriesTable("block_host_nodes", [*OBJECT_KEY, "child_no"], "fetched_at")
HOST_VOLUME_MAPS = SeriesTable(
    "block_host_volume_maps", [*RUN_KEY, "vdisk_name", "host_name"], "fetched_at"
)

STATS_LEVELS = {
    "system": storage.SYSTEM_STATS,
    "node": storage.NODE_STATS,
    "enclosure": storage.ENCLOSURE_STATS,
}
STATS_TABLES = {
    level: SeriesTable(f"block_{level}_stats", UNIT_KEY, "fetched_at")
    for level in STATS_LEVELS
}
DEFAULT_STATISTICS = (
    "cpu_pc",
    "fc_mb",
    "vdisk_io",
    "vdisk_ms",
    "mdisk_io",
    "total_cache_pc",
    "power_w",
    "temp_c",
)


def get_host_volume_maps(pages: DataFrame) -> DataFrame:
    """Return the distinct volume-to-host mappings in each run."""
    return (
        records(pages, storage.HOST_MAPS)
        .select(HOST_VOLUME_MAPS.keys)
        .dropna()
        .distinct()
    )


def get_volume_pools(pages: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Return the ``pool_name`` from the latest record for each ``vdisk_name`` within ``partition_cols``."""
    volumes = records(
        pages, storage.VOLUMES.only("name", "mdisk_grp_name")
    ).withColumnRenamed("name", "vdisk_name")
    return last_per_key(volumes, [*partition_cols, "vdisk_name"], RECORD_ORDER).select(
        *partition_cols, "vdisk_name", "pool_name"
    )


def pivot_unit_statistics(
    pages: DataFrame, endpoint: Endpoint, statistics: Sequence[str]
) -> DataFrame:
    """Pivot ``statistics`` to one row per run and unit, keeping the latest values. Systems get an empty ``unit_id``."""
    stats = records(pages, endpoint).where("stat_name IS NOT NULL")
    unit_stats = (
        stats.where("unit_id IS NOT NULL")
        if "unit_id" in stats.columns
        else stats.withColumn("unit_id", F.lit(""))
    )
    order = F.struct(*RECORD_ORDER)
    agg_exprs = [
        F.max_by("stat_current", F.when(F.col("stat_name") == name, order)).alias(name)
        for name in statistics
    ]
    if "node_name" in unit_stats.columns:
        agg_exprs.append(F.max_by("node_name", order).alias("node_name"))
    return unit_stats.groupBy(UNIT_KEY).agg(*agg_exprs)


def _explode_children(objects: DataFrame, array_col: str) -> DataFrame:
    return explode_with_position(objects, OBJECT_KEY, array_col, "child_no").select(
        *OBJECT_KEY, "child_no", "member.*"
    )


@job
def block_storage_inventory_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten pools, hosts, volumes, managed disks and ports into inventory tables. Capacities remain strings.

    Returns one row per stored object with ``child_no`` -1, plus one row per pool tier and per host node.
    """
    pages = Landing(spark, landing_dir).table("api_pages")
    objects = {
        endpoint: deduplicate_per_run(pages, endpoint) for endpoint in OBJECT_TABLES
    }
    stored = Warehouse(spark, warehouse_dir).load(
        {
            **{
                table: objects[endpoint].drop("tiers", "nodes")
                for endpoint, table in OBJECT_TABLES.items()
            },
            POOL_TIERS: _explode_children(objects[storage.POOLS], "tiers"),
            HOST_NODES: _explode_children(objects[storage.BLOCK_HOSTS], "nodes"),
            HOST_VOLUME_MAPS: get_host_volume_maps(pages),
            **build_quarantine_entry(
                "block_inventory", pages, *OBJECT_TABLES, storage.HOST_MAPS
            ),
        }
    )

    parents = {
        endpoint.resource: stored[table] for endpoint, table in OBJECT_TABLES.items()
    }
    children = {
        storage.POOLS.resource: stored[POOL_TIERS].selectExpr(
            *POOL_TIERS.keys, "tier AS child_name", "tier_capacity AS child_capacity"
        ),
        storage.BLOCK_HOSTS.resource: stored[HOST_NODES].selectExpr(
            *HOST_NODES.keys, "wwpn AS child_name"
        ),
    }
    parent_rows = union_with_tag(parents, "command").withColumn("child_no", F.lit(-1))
    child_rows = {
        command: parents[command].join(df, OBJECT_KEY)
        for command, df in children.items()
    }
    return union_all([parent_rows, union_with_tag(child_rows, "command")]).select(
        *RUN_KEY,
        "command",
        "object_id",
        "child_no",
        "name",
        "status",
        "capacity",
        "pool_name",
        "child_name",
        "child_capacity",
    )


@job
def block_storage_stats_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    statistics: Sequence[str] = DEFAULT_STATISTICS,
) -> DataFrame:
    """Pivot the name-value statistics of storage systems, nodes and enclosures into wide tables."""
    pages = Landing(spark, landing_dir).table("api_pages")
    stored = Warehouse(spark, warehouse_dir).load(
        {
            **{
                table: pivot_unit_statistics(pages, STATS_LEVELS[level], statistics)
                for level, table in STATS_TABLES.items()
            },
            **build_quarantine_entry("block_stats", pages, *STATS_LEVELS.values()),
        }
    )
    all_stats = union_with_tag(
        {level: stored[table] for level, table in STATS_TABLES.items()}, "level"
    )
    return all_stats.select(*RUN_KEY, "level", "unit_id", "node_name", *statistics)


@job
def host_volume_pools(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the storage pool of each volume mapped to a host, per array and run."""
    pages = Landing(spark, landing_dir).table("api_pages")
    return get_host_volume_maps(pages).join(
        get_volume_pools(pages, RUN_KEY), [*RUN_KEY, "vdisk_name"]
    )


@job
def block_pool_allocation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare each pool's capacity with the total capacity of its volumes per run, to identify overcommitted pools.

    ``unsized_volumes`` counts the volumes excluded from the total because their capacity is missing or unparseable.
    """
    pages = Landing(spark, landing_dir).table("api_pages")
    size_bytes = parse_bytes("capacity")
    allocations = (
        deduplicate_per_run(pages, storage.VOLUMES.only("capacity", "mdisk_grp_name"))
        .groupBy(*RUN_KEY, "pool_name")
        .agg(
            F.count("*").alias("volume_count"),
            F.count_if(size_bytes.isNull()).alias("unsized_volumes"),
            F.sum(size_bytes).alias("allocated_bytes"),
        )
    )
    pools = deduplicate_per_run(pages, storage.POOLS.only("name", "capacity")).select(
        *RUN_KEY,
        F.col("name").alias("pool_name"),
        F.col("object_id").alias("pool_id"),
        size_bytes.alias("capacity_bytes"),
    )
    return (
        pools.join(allocations, [*RUN_KEY, "pool_name"], "left")
        .fillna(0, ["volume_count", "unsized_volumes", "allocated_bytes"])
        .withColumn("allocated_percent", percent("allocated_bytes", "capacity_bytes"))
    )
