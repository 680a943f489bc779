"""Daily opened, closed and backlog counts for the service desk, reconstructed from incident version history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackledger.functions.text import fill_null
from rackledger.functions.times import minutes_between, utc_date
from rackledger.jobs import job
from rackledger.operators.latest import last_per_key
from rackledger.operators.reshape import union_all
from rackledger.plans.business.service_desk import INCIDENT_STATES, get_incident_states
from rackledger.session import checkpointed
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import RECORD_ORDER, get_records_with_id
from rackledger.sources.endpoints import itsm
from rackledger.sources.landing import Landing


def get_incident_versions(pages: DataFrame) -> DataFrame:
    """Return the latest record for each incident version."""
    endpoint = itsm.INCIDENTS.only(
        "LastUpdatedDate", "CreatedDate", "PriorityName", "IsActive"
    )
    states = get_incident_states(get_records_with_id(pages, endpoint))
    return checkpointed(
        last_per_key(states, INCIDENT_STATES.keys, RECORD_ORDER).drop(*RECORD_ORDER)
    )


def build_incident_lifecycles(versions: DataFrame) -> DataFrame:
    """Return each incident's ``priority``, ``opened_at``, ``updated_at`` and ``closed_at``.

    ``closed_at`` is null unless the latest version is inactive. It is the time of the first inactive version after the
    last open one (``is_active`` true or null), and is never earlier than ``opened_at``.
    """
    tickets = versions.groupBy("ticket_id").agg(
        fill_null(F.max_by("priority_name", "last_updated"), "").alias("priority"),
        F.coalesce(F.max_by("created", "last_updated"), F.min("last_updated")).alias(
            "opened_at"
        ),
        F.max("last_updated").alias("updated_at"),
        F.max(F.when(F.expr("is_active IS NOT FALSE"), F.col("last_updated"))).alias(
            "last_open_at"
        ),
    )
    close_times = (
        versions.where("NOT is_active")
        .join(tickets, "ticket_id")
        .where("(last_updated <= last_open_at) IS NOT TRUE")
        .groupBy("ticket_id")
        .agg(F.min(F.greatest("last_updated", "opened_at")).alias("closed_at"))
    )
    return tickets.join(close_times, "ticket_id", "left").drop("last_open_at")


@job
def incident_backlog_daily(
    spark: SparkSession, landing_dir: str, *, desk_warehouse: str | None = None
) -> DataFrame:
    """Report opened and closed incident counts, backlog and time to close by priority and UTC day.

    Every day from the first opened incident to the last activity has a row, including days with no events. If
    ``desk_warehouse`` is set, incident versions are read from that warehouse and so cover all loaded batches.
    """
    if desk_warehouse:
        versions = INCIDENT_STATES.read(Warehouse(spark, desk_warehouse))
    else:
        versions = get_incident_versions(Landing(spark, landing_dir).table("api_pages"))
    lifecycles = checkpointed(build_incident_lifecycles(versions))
    date_range = lifecycles.agg(
        utc_date(F.min("opened_at")),
        utc_date(F.max(F.greatest("opened_at", "updated_at"))),
    ).first()
    date_spine = F.explode(
        F.sequence(*(F.lit(day).cast("date") for day in date_range))
    ).alias("report_date")
    hours_to_close = (minutes_between("opened_at", "closed_at") / 60).alias("hours")
    events = [
        lifecycles.select("priority").distinct().select("priority", date_spine),
        lifecycles.select(
            "priority", utc_date("opened_at").alias("report_date"), "opened_at"
        ),
        lifecycles.where("closed_at IS NOT NULL").select(
            "priority", utc_date("closed_at").alias("report_date"), hours_to_close
        ),
    ]
    # This window is small: after aggregation, each priority has one row per day.
    cumulative_window = Window.partitionBy("priority").orderBy("report_date")
    return (
        union_all(events)
        .groupBy("priority", "report_date")
        .agg(
            F.count("opened_at").alias("opened"),
            F.count("hours").alias("closed"),
            F.sum(F.count("opened_at") - F.count("hours"))
            .over(cumulative_window)
            .alias("backlog"),
            F.avg("hours").alias("avg_hours_to_close"),
            F.max("hours").alias("max_hours_to_close"),
        )
    )
