"""Product-to-service-category mappings and sales reports by category.

Mappings are layered: ``yaml`` is the base layer, ``override`` takes precedence, and ``legacy`` rows are pending
migration. A category is a ``page_key`` in the service page registry. If ``crm_warehouse`` is set, the reports read
products and orders from the synced CRM tables in that warehouse instead of the landed API pages.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import null_if_empty, fill_null
from rackledger.jobs import DEFAULT_AS_OF, job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.plans.business.crm_records import (
    get_active_products,
    explode_sale_lines,
)
from rackledger.plans.business.crm_state import create_crm_reader
from rackledger.sinks.tables import SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

DEFAULT_CATEGORY = "other"
# Turkish for "pieces"; used when a category has no resource unit.
DEFAULT_UNIT = "Adet"


class ReclassificationRule(NamedTuple):
    """Rule that moves a base mapping to another category if the product name contains a phrase (case-insensitive)."""

    source: str
    phrase: str
    target: str


RECLASSIFICATION_RULES = (
    ReclassificationRule("virt_classic", "veeam replication", "backup_veeam"),
    ReclassificationRule("virt_classic", "zerto replication", "backup_zerto"),
)

# The base and override layers are partitions of the same snapshot version, so they are published atomically.
MIGRATED_MAPPINGS = SnapshotTable("product_mappings", partition_by=["layer"])


def with_category(df: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add ``category_code`` and ``mapping_source`` from the highest-precedence mapping layer for each ``productid``."""
    layer = F.col("layer")
    effective_mappings = (
        mappings.where(layer.isin("override", "yaml"))
        .groupBy("productid")
        .agg(
            F.coalesce(
                *(
                    F.max(F.when(layer == name, F.col("page_key")))
                    for name in ("override", "yaml")
                )
            ).alias("category_code"),
            F.when(F.bool_or(layer == "override"), "override")
            .otherwise("yaml")
            .alias("mapping_source"),
        )
    )
    mapped_df = df.join(broadcast_if_small(effective_mappings), "productid", "left")
    return mapped_df.fillna(
        {"category_code": DEFAULT_CATEGORY, "mapping_source": "default"}
    )


def migrate_mappings(
    mappings: DataFrame,
    products: DataFrame,
    service_pages: DataFrame,
    rules: Sequence[ReclassificationRule],
) -> DataFrame:
    """Return the base and override layers after applying the first matching rule and importing manual legacy rows."""
    layer = F.col("layer")
    page_key = F.col("page_key")

    def select_result(
        df: DataFrame, new_layer: str, new_key: Column, action: Column | str
    ) -> DataFrame:
        return df.select(
            "productid",
            F.lit(new_layer).alias("layer"),
            new_key.alias("page_key"),
            page_key.alias("previous_page_key"),
            F.lit(action).alias("action"),
            "entered_by",
        )

    target = F.coalesce(
        *(
            F.when(
                (page_key == rule.source)
                & F.lower("product_name").contains(rule.phrase.lower()),
                rule.target,
            )
            for rule in rules
        ),
        F.lit(None).cast("string"),
    )
    base = mappings.where(layer == "yaml").join(products, "productid", "left")
    overrides = mappings.where(layer == "override")
    legacy_imports = (
        mappings.where((layer == "legacy") & (F.col("entered_by") == "manual"))
        .join(overrides, "productid", "left_anti")
        .join(
            broadcast_if_small(
                service_pages.select("page_key", page_key.alias("known_key"))
            ),
            "page_key",
            "left",
        )
    )
    return (
        select_result(
            base,
            "yaml",
            F.coalesce(target, page_key),
            F.when(target.isNull(), "kept").otherwise("moved"),
        )
        .union(select_result(overrides, "override", page_key, "kept"))
        .union(
            select_result(
                legacy_imports,
                "override",
                fill_null("known_key", DEFAULT_CATEGORY),
                "imported",
            )
        )
    )


@job
def product_category_mapping(
    spark: SparkSession, landing_dir: str, *, crm_warehouse: str | None = None
) -> DataFrame:
    """Resolve the effective service category of each active product and the mapping layer it came from.

    Products whose category is not in the registry are excluded.
    """
    landing = Landing(spark, landing_dir)
    registry = landing.table("service_pages").withColumnRenamed(
        "page_key", "category_code"
    )
    products = with_category(
        create_crm_reader(landing, crm_warehouse).products(),
        landing.table("product_mappings"),
    )
    return products.join(broadcast_if_small(registry), "category_code").select(
        "productid",
        "product_name",
        "category_code",
        "mapping_source",
        "category_label",
        "gui_tab_binding",
        fill_null(null_if_empty(F.trim("resource_unit")), DEFAULT_UNIT).alias(
            "resource_unit"
        ),
    )


@job
def product_mapping_migration(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reclassify base product mappings by name and import manual legacy mappings as overrides."""
    landing = Landing(spark, landing_dir)
    migrated = migrate_mappings(
        landing.table("product_mappings"),
        get_active_products(landing.table("api_pages")),
        landing.table("service_pages"),
        RECLASSIFICATION_RULES,
    )
    return (
        Warehouse(spark, warehouse_dir)
        .write(MIGRATED_MAPPINGS, migrated)
        .drop("entered_by")
    )


@job
def unmapped_sold_products(
    spark: SparkSession,
    landing_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12,
    crm_warehouse: str | None = None,
) -> DataFrame:
    """Find active products sold in the last ``months`` months that are still in the default category."""
    landing = Landing(spark, landing_dir)
    crm_reader = create_crm_reader(landing, crm_warehouse)
    recent_sales = (
        explode_sale_lines(crm_reader.sales())
        .where(
            F.col("sale_date")
            >= F.add_months(F.lit(as_of.astimezone(UTC).date()), -months)
        )
        .groupBy("productid")
        .agg(
            F.count_distinct("salesorderid").alias("recent_orders"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )
    return (
        with_category(crm_reader.products(), landing.table("product_mappings"))
        .where(F.col("category_code") == DEFAULT_CATEGORY)
        .join(recent_sales, "productid")
        .withColumn("mapped", F.col("mapping_source") != "default")
        .drop("category_code", "mapping_source")
    )


@job
def revenue_by_category(
    spark: SparkSession, landing_dir: str, *, crm_warehouse: str | None = None
) -> DataFrame:
    """Aggregate realized revenue and quantity sold by month, service category and currency.

    Line amounts are rounded to two decimal places, then summed as exact decimals. No currency conversion is applied.
    """
    landing = Landing(spark, landing_dir)
    lines = explode_sale_lines(create_crm_reader(landing, crm_warehouse).sales()).where(
        "sale_date IS NOT NULL"
    )
    money_type = "decimal(18, 2)"
    return (
        with_category(lines, landing.table("product_mappings"))
        .fillna("", "currency")
        .groupBy(
            F.trunc("sale_date", "month").alias("sale_month"),
            "category_code",
            "currency",
        )
        .agg(
            F.count_distinct("salesorderid").alias("order_count"),
            F.count("*").alias("line_count"),
            F.count_distinct("customerid").alias("customer_count"),
            F.sum(F.zeroifnull("quantity")).alias("quantity"),
            F.sum(F.zeroifnull("extendedamount").cast(money_type))
            .cast(money_type)
            .alias("revenue"),
        )
    )
