"""Potential revenue from each datacenter's unallocated capacity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import fill_null
from rackledger.functions.units import GB, KB
from rackledger.jobs import job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.plans.business.crm_records import is_active
from rackledger.plans.virtualization.polls import flatten_host_polls, flatten_vm_polls
from rackledger.plans.virtualization.summaries import DATACENTER_KEY
from rackledger.sources.api_pages import get_current_records
from rackledger.sources.endpoints import crm
from rackledger.sources.landing import Landing

# Maps each price catalog unit to a pair of SQL aggregates: (host capacity, VM allocation).
CAPACITY_EXPRS_BY_UNIT = {
    "vCPU": ("sum(num_cpu_threads)", "sum(num_cpu)"),
    "GB": (f"sum(memory_size) / {GB}", f"sum(memory_size_mb) / {KB}"),
}


def get_lowest_unit_prices(pages: DataFrame) -> DataFrame:
    """Return the lowest positive ``unit_price`` per ``unit`` and ``currency`` across active price lists and products."""
    list_key = crm.get_lookup_key("pricelevelid")
    product_key = crm.get_lookup_key("productid")
    unit_key, currency_key = (
        crm.get_lookup_key(name) + crm.LABEL_SUFFIX
        for name in ("uomid", "transactioncurrencyid")
    )
    price_lists = get_current_records(
        pages, crm.PRICE_LISTS.only("statecode", currency_key)
    ).where(is_active())
    products = get_current_records(pages, crm.PRODUCTS.only("statecode")).where(
        is_active()
    )
    return (
        get_current_records(
            pages, crm.PRICES.only("amount", list_key, product_key, unit_key)
        )
        .where(
            (F.col("amount") > 0)
            & F.col("uomid_name").isin(list(CAPACITY_EXPRS_BY_UNIT))
        )
        .join(broadcast_if_small(price_lists), "pricelevelid")
        .join(broadcast_if_small(products), "productid", "left_semi")
        .groupBy(
            F.col("uomid_name").alias("unit"),
            fill_null("transactioncurrencyid_name", "").alias("currency"),
        )
        .agg(F.min("amount").alias("unit_price"))
    )


def compute_free_capacity(hosts: DataFrame, vms: DataFrame) -> DataFrame:
    """Compute ``capacity``, ``allocated`` and ``free`` per ``unit`` for each datacenter in the flattened ``hosts``."""

    def aggregate_by_unit(
        df: DataFrame, expr_index: int, value_column: str
    ) -> DataFrame:
        sums = (
            F.zeroifnull(F.expr(exprs[expr_index])).cast("double").alias(unit)
            for unit, exprs in CAPACITY_EXPRS_BY_UNIT.items()
        )
        return (
            df.groupBy(DATACENTER_KEY)
            .agg(*sums)
            .unpivot(DATACENTER_KEY, list(CAPACITY_EXPRS_BY_UNIT), "unit", value_column)
        )

    return (
        aggregate_by_unit(hosts.where("datacenter_moid IS NOT NULL"), 0, "capacity")
        .join(aggregate_by_unit(vms, 1, "allocated"), [*DATACENTER_KEY, "unit"], "left")
        .fillna(0, "allocated")
        .withColumn(
            "free", F.greatest(F.col("capacity") - F.col("allocated"), F.lit(0.0))
        )
    )


@job
def datacenter_sales_potential(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Value each datacenter's unallocated CPU and memory at the lowest catalog price in each currency.

    Stopped VMs still count as allocated. A unit without a price produces one row with an empty currency.
    """
    landing = Landing(spark, landing_dir)
    hosts = flatten_host_polls(landing.newest("host_polls"))
    vms = flatten_vm_polls(landing.newest("vm_polls"))
    prices = broadcast_if_small(get_lowest_unit_prices(landing.table("api_pages")))
    return (
        compute_free_capacity(hosts, vms)
        .join(prices, "unit", "left")
        .fillna("", "currency")
        .select(
            *DATACENTER_KEY,
            "unit",
            "currency",
            "capacity",
            "allocated",
            "free",
            "unit_price",
        )
        .withColumn("potential", F.col("free") * F.col("unit_price"))
    )
