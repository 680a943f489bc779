"""CRM readers for reports, backed by either landed API pages or synced warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.plans.business import crm_records
from rackledger.plans.business.crm_sync import (
    MASTER_TABLES,
    ORDER_LINES,
    ORDERS,
    PRODUCT_NAMES,
)
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import RECORD_ORDER, Endpoint, get_current_records
from rackledger.sources.endpoints import crm
from rackledger.sources.landing import Landing


@dataclass(frozen=True)
class LandingCrmReader:
    """Reads CRM views from landed API pages."""

    pages: DataFrame

    def accounts(self) -> DataFrame:
        """Return ``accountid`` and ``account_name`` for active accounts."""
        return crm_records.get_active_accounts(self.pages)

    def products(self) -> DataFrame:
        """Return ``productid`` and ``product_name`` for active products."""
        return crm_records.get_active_products(self.pages)

    def sales(self) -> DataFrame:
        """Return realized orders with their lines."""
        return crm_records.get_realized_orders(self.pages)

    def catalog(self, endpoint: Endpoint, *keys: str) -> DataFrame:
        """Return the latest record per product, price list or price in any state, with at least its ID and ``keys``."""
        return get_current_records(self.pages, endpoint.only(*keys))


@dataclass(frozen=True)
class WarehouseCrmReader:
    """Reads the same CRM views from warehouse tables, covering all synced batches without parsing API pages."""

    warehouse: Warehouse

    def accounts(self) -> DataFrame:
        """Return ``accountid`` and ``account_name`` for active accounts."""
        return (
            MASTER_TABLES[crm.ACCOUNTS]
            .read(self.warehouse)
            .selectExpr("accountid", "name AS account_name")
        )

    def products(self) -> DataFrame:
        """Return ``productid`` and ``product_name`` for active products."""
        return (
            MASTER_TABLES[crm.PRODUCTS]
            .read(self.warehouse)
            .selectExpr("productid", "name AS product_name")
        )

    def sales(self) -> DataFrame:
        """Return realized orders with the lines of their stored version, excluding lines removed from the order."""
        line_struct = F.struct(
            "salesorderdetailid", "productid", "quantity", "extendedamount"
        )
        lines = (
            ORDER_LINES.read(self.warehouse)
            .groupBy(F.col("parent_id").alias("salesorderid"), *RECORD_ORDER)
            .agg(F.collect_list(line_struct).alias("order_details"))
        )
        orders = ORDERS.read(self.warehouse).where(crm_records.is_realized())
        return crm_records.orders_to_sales(
            orders.join(lines, ["salesorderid", *RECORD_ORDER], "left")
        )

    def catalog(self, endpoint: Endpoint, *keys: str) -> DataFrame:
        """Return the latest record per product, price list or price in any state, with at least its ID and ``keys``."""
        return (
            PRODUCT_NAMES if endpoint is crm.PRODUCTS else MASTER_TABLES[endpoint]
        ).read(self.warehouse)


def create_crm_reader(
    landing: Landing, crm_warehouse: str | None
) -> LandingCrmReader | WarehouseCrmReader:
    """Create a reader for the ``crm_warehouse`` directory if set, otherwise for the landed API pages."""
    if crm_warehouse:
        return WarehouseCrmReader(Warehouse(landing.spark, crm_warehouse))
    return LandingCrmReader(landing.table("api_pages"))
