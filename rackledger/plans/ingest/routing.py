"""Route collector batch records to their target tables and quarantine invalid or unrouted records.

A route maps a ``data_type`` to a table of the same name, loaded in ``series`` or ``inventory`` mode. To ingest a new
record type, add a route and replay the quarantine.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.jobs import job
from rackledger.operators.latest import first_per_key
from rackledger.operators.reshape import union_all, union_with_tag
from rackledger.session import cached, checkpointed
from rackledger.sinks.tables import InventoryTable, SeriesTable, SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.batches import (
    ARRIVAL_ORDER,
    ORIGIN_COLUMNS,
    WHOLE_FILE_RECORD_NO,
    parse_batch_records,
    reparse_records,
)
from rackledger.sources.landing import Landing

Routes = Mapping[str, str]

DEFAULT_ROUTES = MappingProxyType(
    {
        "zerto_vpg_metrics": "series",
        "zerto_site_metrics": "series",
        "nutanix_inventory_vm": "inventory",
        "nutanix_inventory_host": "inventory",
    }
)
DEFAULT_ADDED_ROUTES = MappingProxyType({"zerto_vra_metrics": "series"})

READING_KEY = ["record_id", "collection_timestamp"]

# The full history of rejected records, and the subset that the latest replay also rejected.
QUARANTINE = SeriesTable("collector_quarantine", ARRIVAL_ORDER, "landed_at")
STILL_REJECTED = SnapshotTable("collector_still_rejected")


def get_route_table(data_type: str, mode: str) -> SeriesTable | InventoryTable:
    """Return the target table for a route.

    A series table keeps the first arrival per ID and timestamp. An inventory table keeps the latest record per ID;
    timestamp ties go to the last arrival, which is treated as a correction.
    """
    if mode == "series":
        return SeriesTable(
            data_type, READING_KEY, "collection_timestamp", arrival=ARRIVAL_ORDER
        )
    if mode == "inventory":
        return InventoryTable(
            data_type, ["record_id"], version=["collection_timestamp", *ARRIVAL_ORDER]
        )
    raise ValueError(
        f"the route of {data_type} must be 'series' or 'inventory', not {mode!r}"
    )


def validate_records(records: DataFrame, routes: Routes) -> DataFrame:
    """Add ``reason``: the first failed validation check, or null. Keep ``raw_text`` only for rejected records."""
    reason = (
        F.when(F.col("record_no") == WHOLE_FILE_RECORD_NO, "bad_file")
        .when(F.col("data_type").isNull(), "no_data_type")
        .when(~F.col("data_type").isin(list(routes)), "no_route")
        .when(F.col("record_id").isNull(), "no_id")
        .when(F.col("collection_timestamp").isNull(), "no_time")
    )
    text_if_rejected = F.when(F.col("reason").isNotNull(), F.col("raw_text"))
    return records.withColumn("reason", reason).withColumn("raw_text", text_if_rejected)


def route_records(
    validated: DataFrame, routes: Routes
) -> dict[SeriesTable | InventoryTable, DataFrame]:
    """Map each route's target table to its valid records, deduplicating those for series tables."""
    batches = {}
    for data_type, mode in routes.items():
        valid_records = validated.where(
            F.col("reason").isNull() & (F.col("data_type") == data_type)
        )
        df = valid_records.drop("data_type", "reason", "raw_text")
        batches[get_route_table(data_type, mode)] = (
            first_per_key(df, READING_KEY, ARRIVAL_ORDER) if mode == "series" else df
        )
    return batches


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return rejected files and records with the columns needed to replay them."""
    return validated.where("reason IS NOT NULL").select(
        *ORIGIN_COLUMNS, "data_type", "record_id", "reason", "raw_text"
    )


def load_batches(warehouse: Warehouse, files: DataFrame, routes: Routes) -> None:
    """Load batch files into their target tables and quarantine rejected files and records."""
    validated = validate_records(parse_batch_records(files), routes)
    with cached(validated):
        warehouse.load(
            {
                **route_records(validated, routes),
                QUARANTINE: get_rejected_records(validated),
            }
        )


def replay_quarantine(warehouse: Warehouse, routes: Routes) -> DataFrame:
    """Load the quarantined records that ``routes`` now accept, without rereading the landed files.

    Returns every quarantined item with its ``outcome``: ``loaded``, ``duplicate`` if the target table holds another
    arrival of the same record, or ``rejected``.
    """
    quarantined = QUARANTINE.read(warehouse)
    validated = checkpointed(validate_records(reparse_records(quarantined), routes))
    # Collects at most one row per route to the driver.
    pending_types = (
        validated.where("reason IS NULL").select("data_type").distinct().collect()
    )
    batches = route_records(
        validated, {row.data_type: routes[row.data_type] for row in pending_types}
    )
    stored = warehouse.load(
        {**batches, STILL_REJECTED: get_rejected_records(validated)}
    )
    outcomes = union_all(
        df.select(
            *ARRIVAL_ORDER,
            F.lit("rejected" if table is STILL_REJECTED else "loaded").alias("outcome"),
        )
        for table, df in stored.items()
    )
    return quarantined.join(outcomes, ARRIVAL_ORDER, "left").fillna(
        "duplicate", "outcome"
    )


@job
def collector_batch_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    routes: Routes = DEFAULT_ROUTES,
) -> DataFrame:
    """Route landed collector batch records to their target tables and quarantine those that fail validation.

    Returns the main columns of the stored rows for all routes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_batches(warehouse, Landing(spark, landing_dir).files("batch"), routes)
    tables = {
        data_type: get_route_table(data_type, mode).read(warehouse)
        for data_type, mode in routes.items()
    }
    null_first_observed = F.lit(None).cast("timestamp").alias("first_observed")
    columns = [*READING_KEY, "name", "status", "used_storage_mb", "memory_mb"]
    return union_with_tag(
        {
            data_type: df.select(
                *columns,
                (
                    "first_observed"
                    if routes[data_type] == "inventory"
                    else null_first_observed
                ),
            )
            for data_type, df in tables.items()
        }
    )


@job
def rejected_record_replay(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    routes: Routes = DEFAULT_ROUTES,
    added_routes: Routes = DEFAULT_ADDED_ROUTES,
) -> DataFrame:
    """Load the landed batches, replay the quarantine with the added routes, and return each replayed item's outcome."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_batches(warehouse, Landing(spark, landing_dir).files("batch"), routes)
    outcomes = replay_quarantine(warehouse, {**routes, **added_routes})
    return outcomes.select(
        "file_id", "record_no", "data_type", "record_id", "reason", "outcome"
    )
