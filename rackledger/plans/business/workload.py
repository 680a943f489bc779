"""Incremental service desk load and each requester's workload across all loaded batches."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import fill_null
from rackledger.functions.times import DAY
from rackledger.jobs import job
from rackledger.operators.reshape import union_with_tag
from rackledger.plans.business import DEFAULT_BATCH_CUTOFFS
from rackledger.plans.business.service_desk import TABLES, build_service_desk_tables
from rackledger.plans.ingest.archive import PAGE_ARCHIVE, with_body_metadata
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.session import cached
from rackledger.sinks.tables import SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import get_records_with_id
from rackledger.sources.endpoints import itsm
from rackledger.sources.landing import Landing

WORKLOAD = SnapshotTable("itsm_requester_workload")


def load_service_desk_batch(
    warehouse: Warehouse, pages: DataFrame, lookback: timedelta = DAY
) -> None:
    """Archive and upsert one batch of service desk pages, then rebuild the workload from the warehouse tables.

    The load is idempotent: batches may arrive out of order and may be replayed, even after a partial failure.
    """
    itsm_pages = pages.where(
        F.col("endpoint").isin([endpoint.name for endpoint in TABLES])
    )
    records = {
        endpoint: get_records_with_id(itsm_pages, endpoint) for endpoint in TABLES
    }
    with cached(records[itsm.INCIDENTS]):
        archive_and_quarantine = {
            PAGE_ARCHIVE: with_body_metadata(itsm_pages),
            **build_quarantine_entry("itsm", itsm_pages, *TABLES),
        }
        warehouse.load(
            build_service_desk_tables(records, lookback) | archive_and_quarantine
        )
    warehouse.store(WORKLOAD, compute_requester_workload(warehouse))


def compute_requester_workload(warehouse: Warehouse) -> DataFrame:
    """Aggregate ticket counts and activity per requester.

    Returns one row per stored user or requester referenced by a stored ticket, plus one for tickets with no requester.
    """
    dfs_by_resource = {
        endpoint.resource: table.read(warehouse) for endpoint, table in TABLES.items()
    }
    kind = F.col("kind")
    is_open = (kind != "users") & F.expr("is_active IS NOT FALSE")
    opened_at = F.when(kind == "incidents", F.col("created")).otherwise(
        F.col("event_time")
    )
    # Union users and tickets instead of joining them, to avoid skew when one requester has most of the tickets.
    return (
        union_with_tag(dfs_by_resource, "kind")
        .groupBy(fill_null(F.col("user_id").cast("string"), "").alias("user_key"))
        .agg(
            F.bool_or(kind == "users").alias("user_found"),
            *(
                F.max(F.when(kind == "users", F.col(name))).alias(name)
                for name in ("full_name", "email", "is_enabled")
            ),
            *(
                F.count_if(kind == name).alias(name)
                for name in ("incidents", "requests")
            ),
            F.count_if(is_open).alias("open_tickets"),
            F.min(F.when(is_open, opened_at)).alias("oldest_open_at"),
            F.max("event_time").alias("last_activity_at"),
        )
    )


@job
def service_desk_delivery_cycle(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    cuts: Sequence[datetime] = DEFAULT_BATCH_CUTOFFS,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Archive service desk pages, upsert tickets and users, and publish each requester's workload from the warehouse.

    ``cuts`` splits the landing data by ``landed_at`` into batches, which are loaded and published sequentially.
    A ticket counts as open unless ``is_active`` is explicitly false.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in Landing(spark, landing_dir).deliveries(cuts):
        load_service_desk_batch(warehouse, batch.table("api_pages"), lookback)
    return WORKLOAD.read(warehouse)
