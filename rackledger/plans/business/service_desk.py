"""Sync and reporting jobs for service desk incidents, requests and users."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.times import DAY, since
from rackledger.jobs import job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.reshape import union_with_tag
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.session import cached
from rackledger.sinks.exports import JsonExport
from rackledger.sinks.tables import InventoryTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import (
    RECORD_ORDER,
    Endpoint,
    get_current_records,
    get_records_with_id,
)
from rackledger.sources.endpoints import itsm
from rackledger.sources.landing import Landing

TABLES = {
    endpoint: InventoryTable(
        f"itsm_{endpoint.resource}", [endpoint.id_column], version=RECORD_ORDER
    )
    for endpoint in itsm.ENDPOINTS
}
# History of every timestamped incident version, regardless of lookback, with the columns the backlog report needs.
INCIDENT_STATES = InventoryTable(
    "itsm_incident_states", ["ticket_id", "last_updated"], version=RECORD_ORDER
)
EMITTED_RECORDS = JsonExport("itsm_records")

# Event time column used by the lookback filter for each ticket type.
_EVENT_TIME_COLUMNS = {itsm.INCIDENTS: "last_updated", itsm.REQUESTS: "requested"}


def build_service_desk_tables(
    records: Mapping[Endpoint, DataFrame], lookback: timedelta
) -> dict[InventoryTable, DataFrame]:
    """Build the upsert batch for each table from the incident, request and user records that have an ID."""
    return {
        **{
            TABLES[endpoint]: filter_recent_tickets(
                records[endpoint], endpoint, lookback
            )
            for endpoint in _EVENT_TIME_COLUMNS
        },
        TABLES[itsm.USERS]: records[itsm.USERS],
        INCIDENT_STATES: get_incident_states(records[itsm.INCIDENTS]),
    }


def get_incident_states(incidents: DataFrame) -> DataFrame:
    """Select the state columns, without free text, of incidents that have ``last_updated``. Expects non-null IDs."""
    timestamped_df = incidents.where("last_updated IS NOT NULL")
    return timestamped_df.select(
        *INCIDENT_STATES.keys, "created", "priority_name", "is_active", *RECORD_ORDER
    )


def filter_recent_tickets(
    records: DataFrame, endpoint: Endpoint, lookback: timedelta
) -> DataFrame:
    """Return the incident or request records whose ``event_time`` is at most ``lookback`` before ``fetched_at``."""
    tickets = records.withColumns(
        {
            "event_time": F.col(_EVENT_TIME_COLUMNS[endpoint]),
            "origin": F.coalesce("origin_from_name", "ticket_origin_from.name"),
        }
    )
    if endpoint is itsm.REQUESTS:
        tickets = tickets.withColumn(
            "subject", F.coalesce("subject", "service_request_name")
        )
    return tickets.where(since("event_time", "fetched_at", lookback)).drop(
        "origin_from_name", "ticket_origin_from"
    )


@job
def itsm_ticket_sync(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    lookback: timedelta = DAY,
    skip_users: bool = False,
) -> DataFrame:
    """Upsert recently changed incidents and requests and the user directory, and emit them as tagged JSON."""
    pages = Landing(spark, landing_dir).table("api_pages")
    if skip_users:
        pages = pages.where(F.col("endpoint") != itsm.USERS.name)
    records = {endpoint: get_records_with_id(pages, endpoint) for endpoint in TABLES}
    batches = build_service_desk_tables(records, lookback)
    export_df = union_with_tag(
        {table.name: batches[table] for table in TABLES.values()}
    )
    with cached(*records.values()):
        stored = Warehouse(spark, warehouse_dir).load(
            {
                **batches,
                EMITTED_RECORDS: export_df,
                **build_quarantine_entry("itsm", pages, *TABLES),
            }
        )
    dfs_by_entity = {
        endpoint.resource: stored[table].withColumnRenamed(
            endpoint.id_column, "record_id"
        )
        for endpoint, table in TABLES.items()
    }
    return union_with_tag(dfs_by_entity, "entity").select(
        "entity",
        "record_id",
        "subject",
        "user_id",
        "origin",
        "status_name",
        "priority_name",
        "is_active",
        "event_time",
        "attachments",
        "email",
        "full_name",
        "is_enabled",
        F.col("fetched_at").alias("collection_time"),
    )


@job
def tickets_with_users(
    spark: SparkSession, landing_dir: str, *, desk_warehouse: str | None = None
) -> DataFrame:
    """Left-join all incidents and service requests to the user directory, including disabled and deleted users.

    If ``desk_warehouse`` is set, tickets and users are read from its tables, which cover all synced batches.
    """

    def read_current_records(endpoint: Endpoint, *keys: str) -> DataFrame:
        if desk_warehouse:
            return TABLES[endpoint].read(Warehouse(spark, desk_warehouse))
        return get_current_records(
            Landing(spark, landing_dir).table("api_pages"), endpoint.only(*keys)
        )

    tickets_by_type = {
        "incident": read_current_records(
            itsm.INCIDENTS, "StatusName", "PriorityName", "OrgUserId"
        ),
        "request": read_current_records(
            itsm.REQUESTS, "StatusName", "PriorityName", "RequesterId"
        ),
    }
    users = read_current_records(
        itsm.USERS, "Email", "FullName", "JobTitle", "IsEnabled"
    )
    users = users.selectExpr(
        "user_id", "true AS user_found", "email", "full_name", "job_title", "is_enabled"
    )
    return (
        union_with_tag(tickets_by_type, "ticket_type")
        .join(broadcast_if_small(users), "user_id", "left")
        .fillna(False, "user_found")
        .select(
            "ticket_type",
            "ticket_id",
            "status_name",
            "priority_name",
            "user_id",
            "user_found",
            "email",
            "full_name",
            "job_title",
            "is_enabled",
        )
    )
