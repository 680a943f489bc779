"""Customer matching between CRM accounts and the manually entered customer labels on VMs in the asset register."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import total
from rackledger.functions.text import normalize_name
from rackledger.jobs import DEFAULT_AS_OF, job
from rackledger.operators.latest import last_per_key
from rackledger.operators.lookup import broadcast_if_small
from rackledger.plans.business.crm_records import get_active_accounts
from rackledger.plans.business.crm_state import create_crm_reader
from rackledger.plans.virtualization.polls import flatten_vm_polls
from rackledger.sinks.exports import CsvExport
from rackledger.sinks.tables import SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import get_current_records
from rackledger.sources.endpoints import assets
from rackledger.sources.landing import Landing

ALIASES = SnapshotTable("customer_aliases")
UNMATCHED_ALIASES = CsvExport("customer_aliases_unmatched")


def get_labelled_vms(pages: DataFrame) -> DataFrame:
    """Return the current registered VMs that have a ``customer_label``, with the normalized join key ``label_key``."""
    endpoint = assets.VMS.only(
        "vcpus", "custom_fields.musteri", "custom_fields.config_instance_uuid"
    )
    vms = get_current_records(pages, endpoint).select("vcpus", "custom_fields.*")
    return vms.where("customer_label IS NOT NULL").withColumn(
        "label_key", normalize_name("customer_label")
    )


def merge_aliases(
    aliases: DataFrame, accounts: DataFrame, vms: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the automatic alias of each account that has a name, leaving all other rows unchanged."""
    labels_by_key = vms.groupBy("label_key").agg(
        F.min("customer_label").alias("customer_label")
    )
    matches = (
        accounts.where("account_name IS NOT NULL")
        .withColumn("label_key", normalize_name("account_name"))
        .join(broadcast_if_small(labels_by_key), "label_key", "left")
        .withColumnRenamed("accountid", "crm_accountid")
    )
    should_upsert = F.col("account_name").isNotNull() & (
        F.coalesce("alias_source", F.lit("auto")) == "auto"
    )
    updates = {
        "crm_account_name": F.col("account_name"),
        "canonical_customer_key": F.col("account_name"),
        "vm_customer_label": F.col("customer_label"),
        "alias_source": F.lit("auto"),
        "created_at": F.coalesce("created_at", F.lit(as_of)),
        "updated_at": F.lit(as_of),
    }
    return (
        aliases.join(matches, "crm_accountid", "full")
        .withColumns(
            {
                name: F.when(should_upsert, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .select(aliases.columns)
    )


def _combine_alias_sources(
    operator_aliases: DataFrame, stored_aliases: DataFrame | None
) -> DataFrame:
    """Union operator and stored aliases and deduplicate by account, preferring manual operator rows, then the latest."""
    if stored_aliases is None:
        return operator_aliases
    combined = operator_aliases.withColumn(
        "pinned", F.col("alias_source") != "auto"
    ).unionByName(stored_aliases.withColumn("pinned", F.lit(False)))
    return last_per_key(combined, ["crm_accountid"], ["pinned", "updated_at"]).drop(
        "pinned"
    )


def compute_customer_footprint(
    accounts: DataFrame,
    aliases: DataFrame,
    registered_vms: DataFrame,
    running_vms: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Aggregate registered VMs, the running subset of those VMs, and orders per account.

    The label from a manual alias overrides the account name as the join key. VMs are aggregated by label before the
    join to accounts, which avoids fan-out when accounts share a label.
    """
    usage = running_vms.groupBy("instance_uuid").agg(
        F.count("*").alias("running"), F.sum("cpu_usage_mhz").alias("mhz")
    )
    footprints = (
        registered_vms.groupBy("label_key", "instance_uuid")
        .agg(F.count("*").alias("registered"), F.sum("vcpus").alias("vcpus"))
        .join(usage, "instance_uuid", "left")
        .groupBy("label_key")
        .agg(
            F.sum("registered").alias("registered_vms"),
            F.sum("vcpus").alias("registered_vcpus"),
            F.sum("running").alias("running_vms"),
            F.sum("mhz").alias("cpu_usage_mhz"),
        )
    )
    sales = orders.groupBy(F.col("customerid").alias("accountid")).agg(
        F.count("*").alias("order_count"),
        F.sum(total("lines.quantity", "double")).alias("sold_quantity"),
    )
    manual_aliases = aliases.where("alias_source = 'manual'").withColumnRenamed(
        "crm_accountid", "accountid"
    )
    label = F.when(
        F.col("alias_source").isNotNull(), F.col("vm_customer_label")
    ).otherwise(F.col("account_name"))
    return (
        accounts.join(manual_aliases, "accountid", "left")
        .select("accountid", "account_name", normalize_name(label).alias("label_key"))
        .join(broadcast_if_small(footprints), "label_key", "left")
        .join(sales, "accountid", "left")
        .drop("label_key")
        .fillna(0)
    )


@job
def customer_alias_merge(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Match CRM accounts to VM customer labels and upsert automatic aliases, leaving manual aliases unchanged.

    Automatic aliases without a label are flagged as ``unmatched`` and exported for operator review.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    pages = landing.table("api_pages")
    existing = _combine_alias_sources(
        landing.table("customer_aliases"), ALIASES.read_if_present(warehouse)
    )
    merged = warehouse.write(
        ALIASES,
        merge_aliases(
            existing, get_active_accounts(pages), get_labelled_vms(pages), as_of
        ),
    )
    is_unmatched = F.expr("alias_source = 'auto' AND vm_customer_label IS NULL")
    warehouse.store(
        UNMATCHED_ALIASES,
        merged.where(is_unmatched).orderBy("crm_account_name", "crm_accountid"),
    )
    return merged.withColumn("unmatched", is_unmatched)


@job
def customer_footprint_vs_sales(
    spark: SparkSession, landing_dir: str, *, crm_warehouse: str | None = None
) -> DataFrame:
    """Compare each customer's registered and running VMs with their purchases.

    If ``crm_warehouse`` is set, accounts and orders are read from the synced CRM tables in that warehouse.
    """
    landing = Landing(spark, landing_dir)
    crm_reader = create_crm_reader(landing, crm_warehouse)
    registered_vms = get_labelled_vms(landing.table("api_pages"))
    running_vms = flatten_vm_polls(landing.newest("vm_polls")).where(
        "power_state = 'poweredOn'"
    )
    return compute_customer_footprint(
        crm_reader.accounts(),
        landing.table("customer_aliases"),
        registered_vms,
        running_vms,
        crm_reader.sales(),
    )
