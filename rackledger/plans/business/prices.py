"""Price catalog export and data quality checks on its CRM source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.payload import TEXT_MAP
from rackledger.functions.text import fill_null
from rackledger.jobs import job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.reconcile import (
    check_referential_integrity,
    compute_key_coverage,
)
from rackledger.plans.business.crm_state import (
    LandingCrmReader,
    WarehouseCrmReader,
    create_crm_reader,
)
from rackledger.session import checkpointed
from rackledger.sinks.exports import CsvExport
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import RUN_KEY, Endpoint, parse_records, records
from rackledger.sources.endpoints import crm
from rackledger.sources.landing import Landing

CATALOG = CsvExport("price_catalog", separator=";")

# Catalog placeholders for a missing price list name, product name or unit.
UNKNOWN_PRICE_LIST = "Bilinmeyen Liste"
UNKNOWN_PRODUCT = "Bilinmeyen Ürün"
UNKNOWN_UNIT = "Birim Yok"

# Maps each price table column to its source payload key. Label columns use "key@*" to match any annotation of the key.
PRICE_COLUMN_KEYS = {
    **{
        name: name
        for name in ("productpricelevelid", "amount", "pricingmethodcode", "modifiedon")
    },
    **{
        name: crm.get_lookup_key(name)
        for name in (
            "pricelevelid",
            "productid",
            "uomid",
            "discounttypeid",
            "transactioncurrencyid",
        )
    },
    "pricelevel_name": "_pricelevelid_value@*",
    "product_name": "_productid_value@*",
    "uomid_name": "_uomid_value@*",
    "transactioncurrency_text": "_transactioncurrencyid_value@*",
    "pricingmethodcode_text": "pricingmethodcode@*",
}


def price_catalog(crm_reader: LandingCrmReader | WarehouseCrmReader) -> DataFrame:
    """Return current prices with their price list and product names, falling back to the ID if there is no match."""

    def build_name_lookup(
        endpoint: Endpoint, name_column: str, default_name: str
    ) -> DataFrame:
        current_df = crm_reader.catalog(endpoint, "name")
        return broadcast_if_small(
            current_df.select(
                endpoint.id_column, fill_null("name", default_name).alias(name_column)
            )
        )

    list_key = crm.get_lookup_key("pricelevelid")
    product_key = crm.get_lookup_key("productid")
    return (
        crm_reader.catalog(
            crm.PRICES,
            "amount",
            list_key,
            product_key,
            crm.get_lookup_key("uomid") + crm.LABEL_SUFFIX,
        )
        .join(
            build_name_lookup(crm.PRICE_LISTS, "list_name", UNKNOWN_PRICE_LIST),
            "pricelevelid",
            "left",
        )
        .join(
            build_name_lookup(crm.PRODUCTS, "product_name", UNKNOWN_PRODUCT),
            "productid",
            "left",
        )
        .select(
            "productpricelevelid",
            F.coalesce("list_name", "pricelevelid").alias("list_name"),
            F.coalesce("product_name", "productid").alias("product_name"),
            fill_null("uomid_name", UNKNOWN_UNIT).alias("unit"),
            F.zeroifnull("amount").alias("amount"),
        )
    )


@job
def price_catalog_export(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    crm_warehouse: str | None = None
) -> DataFrame:
    """Export the price catalog with price list and product names as a semicolon-separated file.

    If ``crm_warehouse`` is set, the catalog is built from that warehouse's CRM tables, which cover all synced batches.
    """
    catalog = checkpointed(
        price_catalog(create_crm_reader(Landing(spark, landing_dir), crm_warehouse))
    )
    return Warehouse(spark, warehouse_dir).write(CATALOG, catalog)


@job
def price_list_cross_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check referential integrity per run, reporting orphaned price rows and unreferenced price lists."""
    pages = Landing(spark, landing_dir).table("api_pages")
    findings = check_referential_integrity(
        parents=records(pages, crm.PRICE_LISTS.only()),
        children=records(pages, crm.PRICES.only(crm.get_lookup_key("pricelevelid"))),
        scope=RUN_KEY,
        key="pricelevelid",
        child_id="productpricelevelid",
    )
    return findings.withColumnsRenamed(
        {
            "children": "price_rows",
            "declared_keys": "declared_lists",
            "referenced_keys": "referenced_lists",
        }
    )


@job
def price_field_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check which price table columns have their source key present in the CRM payloads."""
    prices = parse_records(
        Landing(spark, landing_dir).table("api_pages"), crm.PRICES, TEXT_MAP
    )
    return compute_key_coverage(
        prices.select(F.map_keys("member").alias("keys")), PRICE_COLUMN_KEYS
    )
