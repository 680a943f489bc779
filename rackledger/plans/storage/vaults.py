"""Object-storage vaults and their backing storage pools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import join_strings
from rackledger.jobs import job
from rackledger.operators.reshape import explode_with_position
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.session import checkpointed
from rackledger.sinks.days import DATE_COLUMN
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import RUN_KEY, deduplicate_per_run
from rackledger.sources.endpoints.storage import VAULTS
from rackledger.sources.landing import Landing

VAULT_KEY = [*RUN_KEY, "vault_id"]

VAULT_INVENTORY = SeriesTable("vault_inventory", VAULT_KEY, "fetched_at")
VAULT_METRICS = SeriesTable("vault_metrics", VAULT_KEY, "fetched_at")
POOL_METRICS = SeriesTable("vault_pool_metrics", [*VAULT_KEY, "pool_no"], "fetched_at")


def split_vaults(vaults: DataFrame) -> dict[SeriesTable, DataFrame]:
    """Split each vault into an inventory row, a metrics row and one row per pool, dropping all-null pools."""
    exploded = explode_with_position(
        vaults, VAULT_KEY, "storage_pools.storage_pool", "pool_no"
    )
    pools = exploded.select(*VAULT_KEY, "pool_no", "member.*")
    return {
        VAULT_INVENTORY: vaults.select(*VAULT_KEY, "vault_name", "hard_quota_bytes"),
        VAULT_METRICS: vaults.select(
            *VAULT_KEY, "usable_size_bytes", "used_logical_size_bytes"
        ),
        POOL_METRICS: pools.dropna(
            how="all", subset=pools.drop(*POOL_METRICS.keys).columns
        ),
    }


def join_vault_tables(
    inventory: DataFrame, metrics: DataFrame, pools: DataFrame
) -> DataFrame:
    """Join each vault's inventory with its metrics and pool totals from the same run."""
    pool_totals = pools.groupBy(VAULT_KEY).agg(
        F.count("*").alias("pool_count"),
        F.try_sum("used_logical_size_bytes").alias("pool_used_bytes"),
        # The collected list is bounded by the size of the pool array in the vault's source record.
        join_strings(
            F.sort_array(F.collect_list(F.struct("pool_no", "pool_name"))).pool_name,
            ",",
        ).alias("pool_names"),
    )
    joined = inventory.drop(DATE_COLUMN).join(metrics.drop(DATE_COLUMN), VAULT_KEY)
    return joined.join(pool_totals, VAULT_KEY, "left").fillna(0, "pool_count")


@job
def object_vault_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split vault listings into inventory, metric and pool tables, and return them joined on vault and run."""
    pages = Landing(spark, landing_dir).table("api_pages")
    vaults = checkpointed(deduplicate_per_run(pages, VAULTS))
    stored = Warehouse(spark, warehouse_dir).load(
        {**split_vaults(vaults), **build_quarantine_entry("vault", pages, VAULTS)}
    )
    return join_vault_tables(
        stored[VAULT_INVENTORY], stored[VAULT_METRICS], stored[POOL_METRICS]
    )
