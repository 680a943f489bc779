"""Streaming deduplication of incident versions that are redelivered by overlapping lookback windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rackledger.functions.times import DAY, since
from rackledger.jobs import job
from rackledger.operators.latest import first_per_key
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import get_records_with_id
from rackledger.sources.endpoints import itsm
from rackledger.sources.landing import Landing
from rackledger.streaming.runner import run_stream

VERSION_KEY = ["ticket_id", "last_updated"]
COLUMNS = [*VERSION_KEY, "status_name", "priority_name", "subject"]
ARRIVAL_ORDER = ["landed_at", "page_id", "record_no"]

# The output table doubles as the deduplication state. Unlike watermarked state it never expires, so arbitrarily late
# data is handled, and each batch reads only the date partitions it touches.
TICKET_VERSIONS = SeriesTable(
    "itsm_incident_versions", VERSION_KEY, "last_updated", arrival=ARRIVAL_ORDER
)


def load_versions(warehouse: Warehouse, incidents: DataFrame) -> None:
    """Append the first arrival of each version, unless it is already stored from the same or an earlier arrival."""
    warehouse.store(
        TICKET_VERSIONS,
        first_per_key(
            incidents.select(*COLUMNS, *ARRIVAL_ORDER), VERSION_KEY, ARRIVAL_ORDER
        ),
    )


@job
def stream_ticket_versions(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    lookback: timedelta = DAY,
    max_files_per_batch: int | None = None,
    poll_interval: timedelta | None = None,
) -> DataFrame:
    """Append each incident version exactly once, regardless of duplicate or late deliveries."""
    warehouse = Warehouse(spark, warehouse_dir)
    pages_df = Landing(spark, landing_dir).stream("api_pages", max_files_per_batch)
    endpoint = itsm.INCIDENTS.only(
        "LastUpdatedDate", "StatusName", "PriorityName", "TicketSubject"
    )
    incidents_df = get_records_with_id(pages_df, endpoint).where(
        since("last_updated", "fetched_at", lookback)
    )
    run_stream(
        incidents_df, warehouse, TICKET_VERSIONS.name, load_versions, poll_interval
    )
    return TICKET_VERSIONS.read(warehouse).select(COLUMNS)
