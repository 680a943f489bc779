"""Shared CRM views for reports: active accounts, active products and realized sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.times import utc_date
from rackledger.sources.api_pages import get_current_records
from rackledger.sources.endpoints import crm

STATE_ACTIVE = 0
STATE_FULFILLED = 3
STATE_INVOICED = 4


def is_active() -> Column:
    """Return a predicate that matches active accounts or products."""
    return F.col("statecode") == STATE_ACTIVE


def is_realized() -> Column:
    """Return a predicate that matches fulfilled or invoiced orders, which count as sales."""
    return F.col("statecode").isin(STATE_FULFILLED, STATE_INVOICED)


def sale_date() -> Column:
    """Return the order's UTC fulfillment date, falling back to its submission date, then its last modified date."""
    return utc_date(F.coalesce("fulfilldate", "submitdate", "modified_on"))


def get_active_accounts(pages: DataFrame) -> DataFrame:
    """Return ``accountid`` and ``account_name`` from the latest active record of each account."""
    accounts = get_current_records(
        pages, crm.ACCOUNTS.only("name", "statecode"), is_active()
    )
    return accounts.select("accountid", F.col("name").alias("account_name"))


def get_active_products(pages: DataFrame) -> DataFrame:
    """Return ``productid`` and ``product_name`` from the latest active record of each product."""
    products = get_current_records(
        pages, crm.PRODUCTS.only("name", "statecode"), is_active()
    )
    return products.select("productid", F.col("name").alias("product_name"))


def get_realized_orders(pages: DataFrame) -> DataFrame:
    """Return the latest realized record of each order, converted with ``orders_to_sales``."""
    currency_label = crm.get_lookup_key("transactioncurrencyid") + crm.LABEL_SUFFIX
    line_keys = [
        "salesorderdetailid",
        crm.get_lookup_key("productid"),
        "quantity",
        "extendedamount",
    ]
    endpoint = crm.ORDERS.only(
        *(
            "statecode",
            crm.get_lookup_key("customerid"),
            currency_label,
            "fulfilldate",
            "submitdate",
            "modifiedon",
        ),
        *(f"order_details.{key}" for key in line_keys),
    )
    return orders_to_sales(get_current_records(pages, endpoint, is_realized()))


def orders_to_sales(orders: DataFrame) -> DataFrame:
    """Convert orders to sales with ``sale_date``, ``currency`` and ``lines``, dropping lines with a null ID."""
    return orders.select(
        "salesorderid",
        "customerid",
        sale_date().alias("sale_date"),
        F.col("transactioncurrencyid_name").alias("currency"),
        F.filter(
            "order_details", lambda line: line.salesorderdetailid.isNotNull()
        ).alias("lines"),
    )


def explode_sale_lines(sales: DataFrame) -> DataFrame:
    """Explode sales into one row per order line, keeping the order-level columns."""
    return sales.select("*", F.inline("lines")).drop("lines")
