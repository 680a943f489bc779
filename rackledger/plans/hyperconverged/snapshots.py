"""Data protection snapshots and the schedules of their protection domains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import first_element
from rackledger.functions.text import fill_null
from rackledger.functions.times import EPOCH
from rackledger.jobs import job
from rackledger.operators.latest import drop_later_arrivals, last_per_key
from rackledger.operators.skew import choose_join_strategy
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.sinks.days import DATE_COLUMN
from rackledger.sinks.indexed import KeyedSeries
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import (
    RECORD_ORDER,
    RUN_KEY,
    get_records_with_id,
    deduplicate_per_run,
)
from rackledger.sources.endpoints import hci
from rackledger.sources.landing import Landing

SNAPSHOT_SCHEDULE_KEY = [
    "source_host",
    "protection_domain_name",
    "snapshot_id",
    "schedule_id",
]

SNAPSHOT_SCHEDULES = KeyedSeries(
    "hci_snapshot_schedules", SNAPSHOT_SCHEDULE_KEY, "fetched_at", origin=["fetched_at"]
)


def join_snapshot_schedules(pages: DataFrame) -> DataFrame:
    """Left join snapshots to schedules on run and protection domain. A snapshot with no schedule produces one row.

    The cluster reports unset timestamps and counts as 0.
    """
    join_keys = [*RUN_KEY, "protection_domain_name"]
    snapshots = last_per_key(
        get_records_with_id(pages, hci.SNAPSHOTS),
        [*join_keys, "snapshot_id"],
        RECORD_ORDER,
    )
    join = choose_join_strategy(pages, "snapshot_id")
    return join(
        snapshots, deduplicate_per_run(pages, hci.SCHEDULES), join_keys, "left"
    ).select(
        *join_keys,
        "snapshot_id",
        "schedule_id",
        "state",
        F.zeroifnull("size_in_bytes").alias("size_in_bytes"),
        F.nullif("created_at", F.lit(EPOCH)).alias("created_at"),
        F.concat_ws(", ", "vms.vm_name").alias("vm_names"),
        "schedule_type",
        F.nullifzero("every_nth").alias("every_nth"),
        "suspended",
        F.nullif(first_element("start_times_in_usecs"), F.lit(EPOCH)).alias(
            "first_start_at"
        ),
        F.nullifzero("retention_policy.local_max_snapshots").alias(
            "local_max_snapshots"
        ),
        fill_null("retention_policy.remote_max_snapshots", "{}").alias(
            "remote_max_snapshots"
        ),
    )


@job
def hci_snapshot_schedule_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join snapshots to their domain's schedules and insert new snapshot-schedule pairs.

    Each pair keeps the values from the first run it appeared in. A snapshot with no domain or no schedule is stored
    once per run.
    """
    pages = Landing(spark, landing_dir).table("api_pages")
    stored = Warehouse(spark, warehouse_dir).load(
        {
            SNAPSHOT_SCHEDULES: drop_later_arrivals(
                join_snapshot_schedules(pages), SNAPSHOT_SCHEDULE_KEY, ["fetched_at"]
            ),
            **build_quarantine_entry(
                SNAPSHOT_SCHEDULES.name, pages, hci.SNAPSHOTS, hci.SCHEDULES
            ),
        }
    )
    return stored[SNAPSHOT_SCHEDULES].drop("suspended", DATE_COLUMN)
