"""Audit snapshot coverage and active protection schedules for hyperconverged VMs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.payload import TEXT, Fields
from rackledger.functions.times import EPOCH
from rackledger.jobs import job
from rackledger.operators.latest import last_per_key
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.skew import choose_join_strategy
from rackledger.sources.api_pages import (
    RECORD_ORDER,
    Endpoint,
    get_records_with_id,
    get_latest_successful_run,
    deduplicate_per_run,
)
from rackledger.sources.endpoints import hci
from rackledger.sources.landing import Landing

DOMAIN_KEY = ["source_host", "protection_domain_name"]
VM_NAME_KEY = ["source_host", "vm_name"]


def _with_raw_name_fields(
    endpoint: Endpoint, retained_field: str, name_fields: Fields
) -> Endpoint:
    """Restrict the endpoint to ``retained_field`` and the raw ``name_fields``.

    Names must match exactly, so a VM named "None" must not be treated as having a null name.
    """
    return replace(
        endpoint,
        fields={retained_field: endpoint.fields[retained_field], **name_fields},
    )


_SNAPSHOTS = _with_raw_name_fields(
    hci.SNAPSHOTS,
    "snapshot_create_time_usecs",
    {
        "snapshot_id": TEXT,
        "protection_domain_name": TEXT,
        "state": TEXT,
        "vms": [{"vm_name": TEXT}],
    },
)
_SCHEDULES = _with_raw_name_fields(
    hci.SCHEDULES, "suspended", {"id": TEXT, "pd_name": TEXT.named(DOMAIN_KEY[1])}
)


def summarize_protection_by_vm_name(pages: DataFrame) -> DataFrame:
    """Aggregate available snapshots and their domains' active schedules by source and VM name."""
    snapshots = get_records_with_id(
        get_latest_successful_run(pages, _SNAPSHOTS), _SNAPSHOTS
    )
    schedules = deduplicate_per_run(
        get_latest_successful_run(pages, _SCHEDULES), _SCHEDULES
    ).where("suspended IS NOT TRUE")
    # Each schedule belongs to one domain, so per-domain counts are additive and no snapshot-to-schedule join is needed.
    return (
        last_per_key(snapshots, [*DOMAIN_KEY, "snapshot_id"], RECORD_ORDER)
        .where("state = 'AVAILABLE'")
        .select(
            *DOMAIN_KEY,
            "created_at",
            F.explode(F.array_distinct("vms.vm_name")).alias("vm_name"),
        )
        .groupBy(*DOMAIN_KEY, "vm_name")
        .agg(
            F.count("*").alias("snapshots"),
            F.max(F.nullif("created_at", F.lit(EPOCH))).alias("newest"),
        )
        .join(
            broadcast_if_small(schedules.groupBy(DOMAIN_KEY).count()),
            DOMAIN_KEY,
            "left",
        )
        .groupBy(VM_NAME_KEY)
        .agg(
            F.sum("snapshots").alias("snapshot_count"),
            F.sum("count").alias("active_schedules"),
            F.max("newest").alias("newest_snapshot_at"),
        )
    )


@job
def hci_vm_protection_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report which hyperconverged VMs have an available snapshot and an active schedule, and the latest snapshot's age.

    VMs, snapshots and schedules are each read from the source's latest successful run for that endpoint. Snapshots
    reference VMs by name only, so VMs with the same name match the same snapshots.
    """
    pages = Landing(spark, landing_dir).table("api_pages")
    vms = deduplicate_per_run(
        get_latest_successful_run(pages, hci.VMS), hci.VMS.only("vmName")
    )
    count_columns = ["snapshot_count", "active_schedules"]
    age_seconds = (
        F.unix_micros("fetched_at") - F.unix_micros("newest_snapshot_at")
    ) / 1_000_000
    finding = F.when(F.col("snapshot_count") == 0, "unprotected").when(
        F.col("active_schedules") == 0, "unscheduled"
    )
    return (
        choose_join_strategy(pages, "vm_uuid")(
            vms, summarize_protection_by_vm_name(pages), VM_NAME_KEY, "left"
        )
        .fillna(0, count_columns)
        .select(
            "source_host",
            "vm_uuid",
            "vm_name",
            "fetched_at",
            *count_columns,
            "newest_snapshot_at",
        )
        .withColumns(
            {"age_seconds": age_seconds, "finding": finding.otherwise("protected")}
        )
    )
