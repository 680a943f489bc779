"""Incremental CRM load and valuation of each customer's purchases at catalog prices."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import fill_null
from rackledger.jobs import job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.skew import choose_join_strategy
from rackledger.plans.business import DEFAULT_BATCH_CUTOFFS
from rackledger.plans.business.crm_records import is_active, is_realized, sale_date
from rackledger.plans.business.crm_sync import (
    MASTER_TABLES,
    ORDER_LINES,
    ORDERS,
    parse_master_records,
    build_master_tables,
    build_order_tables,
)
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.session import cached
from rackledger.sinks.tables import SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import records
from rackledger.sources.endpoints import crm
from rackledger.sources.landing import Landing

VALUATION = SnapshotTable("crm_sales_valuation")

_CURRENCY_EXPR = "transactioncurrencyid_name AS currency"
# SQL expressions evaluated per order line and summed by customer, currency and year.
_LINE_METRIC_EXPRS = {
    "line_count": "1",
    "revenue": "extendedamount",
    "priced_lines": "int(price IS NOT NULL)",
    "priced_revenue": "nvl2(price, extendedamount, 0)",
    "catalog_value": "quantity * price",
}


def load_crm_batch(warehouse: Warehouse, pages: DataFrame) -> None:
    """Upsert one batch of master data and realized orders, then rebuild the valuation from the warehouse tables.

    The load is idempotent: batches may arrive out of order and may be replayed, even after a partial failure.
    """
    master_records = {
        endpoint: parse_master_records(pages, endpoint) for endpoint in MASTER_TABLES
    }
    orders = records(pages, crm.ORDERS).drop("landed_at").where(is_realized())
    quarantine_entries = build_quarantine_entry(
        "crm_master", pages, *MASTER_TABLES
    ) | build_quarantine_entry(ORDERS.name, pages, crm.ORDERS)
    with cached(orders, master_records[crm.PRODUCTS]):
        warehouse.load(
            build_order_tables(orders)
            | build_master_tables(master_records)
            | quarantine_entries
        )
    warehouse.store(VALUATION, compute_sales_valuation(warehouse))


def get_lowest_product_prices(warehouse: Warehouse) -> DataFrame:
    """Return the lowest positive ``price`` per product and ``currency`` across the active price lists."""
    price_lists = (
        MASTER_TABLES[crm.PRICE_LISTS]
        .read(warehouse)
        .where(is_active())
        .selectExpr("pricelevelid", _CURRENCY_EXPR)
    )
    prices = MASTER_TABLES[crm.PRICES].read(warehouse).where("amount > 0")
    active_prices = prices.join(broadcast_if_small(price_lists), "pricelevelid")
    return active_prices.groupBy("productid", "currency").agg(
        F.min("amount").alias("price")
    )


def compute_sales_valuation(warehouse: Warehouse) -> DataFrame:
    """Aggregate revenue and the catalog value of priced order lines by customer, currency and year."""
    year = F.zeroifnull(F.year(sale_date())).alias("sale_year")
    orders = (
        ORDERS.read(warehouse)
        .where(is_realized())
        .select("salesorderid", "customerid", F.expr(_CURRENCY_EXPR), year)
    )
    order_lines = ORDER_LINES.read(warehouse)
    account_names = (
        MASTER_TABLES[crm.ACCOUNTS]
        .read(warehouse)
        .selectExpr("accountid AS customerid", "name AS account_name")
    )
    return (
        choose_join_strategy(order_lines, "salesorderdetailid")(
            order_lines, orders, ["salesorderid"]
        )
        .join(
            broadcast_if_small(get_lowest_product_prices(warehouse)),
            ["productid", "currency"],
            "left",
        )
        .groupBy(
            *(fill_null(name, "").alias(name) for name in ("customerid", "currency")),
            "sale_year",
        )
        .agg(
            *(
                F.expr(f"nvl(sum({expr}), 0) AS {name}")
                for name, expr in _LINE_METRIC_EXPRS.items()
            )
        )
        .join(account_names, "customerid", "left")
        .select(
            "customerid", "currency", "sale_year", "account_name", *_LINE_METRIC_EXPRS
        )
    )


@job
def sales_valuation_cycle(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    cuts: Sequence[datetime] = DEFAULT_BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert CRM master data and orders, and value each customer's yearly purchases from the warehouse tables.

    ``cuts`` splits the landing data by ``landed_at`` into batches, which are loaded and published sequentially.
    Order lines are retained even if a later version of the order omits them. Sales without a valid date get year 0.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in Landing(spark, landing_dir).deliveries(cuts):
        load_crm_batch(warehouse, batch.table("api_pages"))
    return VALUATION.read(warehouse)
