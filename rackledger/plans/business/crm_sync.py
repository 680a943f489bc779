"""Jobs that sync CRM master data and sales orders to the warehouse."""

import logging
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.times import DAY, since, utc_date
from rackledger.jobs import job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.reshape import explode_with_position, union_with_tag
from rackledger.plans.business.crm_records import is_active, is_realized
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.session import cached
from rackledger.sinks.exports import JsonExport
from rackledger.sinks.tables import InventoryTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import RECORD_ORDER, RUN_KEY, Endpoint, records
from rackledger.sources.endpoints import crm
from rackledger.sources.landing import Landing

log = logging.getLogger(__name__)

MASTER_TABLES = {
    endpoint: InventoryTable(
        f"crm_{endpoint.resource}", [endpoint.id_column], version=RECORD_ORDER
    )
    for endpoint in (crm.ACCOUNTS, crm.PRODUCTS, crm.PRICE_LISTS, crm.PRICES)
}
# Includes retired products, because the price catalog still needs their names.
PRODUCT_NAMES = InventoryTable("crm_product_names", ["productid"], version=RECORD_ORDER)
MASTER_RECORDS = JsonExport("crm_master_records")

ORDERS = InventoryTable("crm_salesorders", ["salesorderid"], version=RECORD_ORDER)
ORDER_LINES = InventoryTable(
    "crm_salesorderdetails", ["salesorderdetailid"], version=[*RECORD_ORDER, "line_no"]
)
# first_observed identifies the run that was loaded as each source's initial full snapshot.
ORDER_SOURCES = InventoryTable(
    "crm_salesorder_sources", ["source_host"], version=["fetched_at"]
)

# Per-entity column renames that map master records to the common output schema.
_COMMON_COLUMNS = {
    crm.ACCOUNTS: {
        "accountnumber": "record_number",
        "ownerid": "lookup_id",
        "ownerid_name": "lookup_name",
    },
    crm.PRODUCTS: {
        "productnumber": "record_number",
        "defaultuomid": "lookup_id",
        "defaultuomid_name": "lookup_name",
    },
    crm.PRICE_LISTS: {
        "exchangerate": "amount",
        "transactioncurrencyid": "lookup_id",
        "transactioncurrencyid_name": "lookup_name",
    },
    crm.PRICES: {"productid": "lookup_id", "productid_name": "lookup_name"},
}


def parse_master_records(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse an endpoint's records, flagging as ``emitted`` those with an ID (and, for accounts and products, active)."""
    should_emit = F.col(endpoint.id_column).isNotNull()
    if endpoint in (crm.ACCOUNTS, crm.PRODUCTS):
        should_emit &= is_active()
    return records(pages, endpoint).drop("landed_at").withColumn("emitted", should_emit)


def build_master_tables(
    fetched: Mapping[Endpoint, DataFrame],
) -> dict[InventoryTable, DataFrame]:
    """Build the upsert batch for each master table from the ``parse_master_records`` output of each endpoint."""
    batches = {
        MASTER_TABLES[endpoint]: df.where("emitted").drop("emitted")
        for endpoint, df in fetched.items()
    }
    product_names = (
        fetched[crm.PRODUCTS]
        .select("productid", "name", *RECORD_ORDER)
        .dropna(subset="productid")
    )
    return batches | {PRODUCT_NAMES: product_names}


def build_order_tables(orders: DataFrame) -> dict[InventoryTable, DataFrame]:
    """Split order records into headers and lines. Lines with a null ``salesorderid`` inherit their parent order's."""
    lines = (
        explode_with_position(
            orders,
            [*RECORD_ORDER, F.col("salesorderid").alias("parent_id")],
            "order_details",
            "line_no",
        )
        .select(*ORDER_LINES.version, "parent_id", "member.*")
        .withColumn("salesorderid", F.coalesce("salesorderid", "parent_id"))
    )
    return {
        ORDERS: orders.drop("order_details").where("salesorderid IS NOT NULL"),
        ORDER_LINES: lines.where("salesorderdetailid IS NOT NULL"),
    }


@job
def crm_master_data_sync(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalize CRM accounts, products, price lists and prices, upsert them, and emit them as tagged JSON.

    Deactivated accounts and products keep their last active version.
    """
    pages = Landing(spark, landing_dir).table("api_pages")
    fetched = {
        endpoint: parse_master_records(pages, endpoint) for endpoint in MASTER_TABLES
    }
    batches = build_master_tables(fetched)
    export_df = union_with_tag(
        {table.name: batches[table] for table in MASTER_TABLES.values()}
    )
    with cached(*fetched.values()):
        stored = Warehouse(spark, warehouse_dir).load(
            {
                **batches,
                MASTER_RECORDS: export_df,
                **build_quarantine_entry("crm_master", pages, *MASTER_TABLES),
            }
        )
        counts = {
            endpoint.name: df.agg(F.count("*"), F.count_if("emitted"))
            for endpoint, df in fetched.items()
        }
        for endpoint_counts in union_with_tag(counts).collect():
            log.info("%s: %d records fetched, %d emitted", *endpoint_counts)

    dfs_by_entity = {
        endpoint.resource: stored[table].withColumnsRenamed(
            {endpoint.id_column: "record_id", **_COMMON_COLUMNS[endpoint]}
        )
        for endpoint, table in MASTER_TABLES.items()
    }
    return union_with_tag(dfs_by_entity, "entity").select(
        "entity",
        "record_id",
        "name",
        "record_number",
        "statecode",
        "state_text",
        "lookup_id",
        "lookup_name",
        "amount",
        "modified_on",
        F.col("fetched_at").alias("collection_time"),
    )


@job
def crm_sales_order_sync(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    lookback: timedelta = DAY,
    full_snapshot: bool = False,
    include_active: bool = False,
) -> DataFrame:
    """Upsert fulfilled and invoiced sales orders and their lines, or orders in any state if ``include_active`` is set.

    Each source's first run is a full load. Later runs are incremental and load only orders modified within
    ``lookback``, unless ``full_snapshot`` is set. Loading runs individually or in one batch gives the same result.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    pages = (
        Landing(spark, landing_dir)
        .table("api_pages")
        .where(F.col("endpoint") == crm.ORDERS.name)
    )
    first_runs = warehouse.write(ORDER_SOURCES, pages.select(RUN_KEY)).select(
        "source_host", "first_observed"
    )

    orders = records(pages, crm.ORDERS).drop("landed_at")
    if not include_active:
        orders = orders.where(is_realized())
    if not full_snapshot:
        should_load = (F.col("fetched_at") == F.col("first_observed")) | since(
            "modified_on", "fetched_at", lookback
        )
        orders = (
            orders.join(broadcast_if_small(first_runs), "source_host")
            .where(should_load)
            .drop("first_observed")
        )
    with cached(orders):
        stored = warehouse.load(
            {
                **build_order_tables(orders),
                **build_quarantine_entry(ORDERS.name, pages, crm.ORDERS),
            }
        )

    headers = stored[ORDERS].withColumns(
        {"record_id": F.col("salesorderid"), "fulfill_date": utc_date("fulfilldate")}
    )
    dfs_by_record_type = {
        "order": headers.withColumnRenamed("totalamount", "amount"),
        "line": stored[ORDER_LINES].withColumnsRenamed(
            {"salesorderdetailid": "record_id", "extendedamount": "amount"}
        ),
    }
    return union_with_tag(dfs_by_record_type, "record_type").select(
        "record_type",
        "record_id",
        "salesorderid",
        "customerid",
        "statecode",
        "fulfill_date",
        "productid",
        "quantity",
        "amount",
        F.col("fetched_at").alias("collection_time"),
    )
