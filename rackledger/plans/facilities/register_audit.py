"""Reconciliation of the asset register's VMs against the polled VM inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import null_if_empty
from rackledger.jobs import job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.reshape import union_all
from rackledger.plans.virtualization.polls import flatten_vm_polls
from rackledger.session import checkpointed
from rackledger.sources.api_pages import get_current_records
from rackledger.sources.endpoints import assets
from rackledger.sources.landing import Landing

# Maps each compared attribute to its (register column, poll column).
COMPARED_COLUMNS = {
    "name": ("registered_name", "vm_name"),
    "vcpus": ("registered_vcpus", "num_cpu"),
    "memory": ("registered_memory_mb", "memory_size_mb"),
}


def match_by_uuid(entries: DataFrame) -> DataFrame:
    """Merge the ``registered`` and ``polled`` entries of each ``instance_uuid`` that occurs at most once per side.

    Entries with a null or duplicate UUID stay in separate rows, which avoids join fan-out when clones share a UUID.
    """
    entries_by_uuid = entries.where("instance_uuid IS NOT NULL").groupBy(
        "instance_uuid"
    )
    entries_by_uuid = entries_by_uuid.agg(
        (F.greatest(F.count("registered"), F.count("polled")) > 1).alias(
            "is_ambiguous"
        ),
        *(F.max(side).alias(side) for side in ("registered", "polled")),
    )
    ambiguous_uuids = broadcast_if_small(
        entries_by_uuid.where("is_ambiguous").select("instance_uuid", "is_ambiguous")
    )
    unmatched_dfs = [
        entries.where("instance_uuid IS NULL"),
        entries.join(ambiguous_uuids, "instance_uuid"),
    ]
    return union_all([entries_by_uuid.where("NOT is_ambiguous"), *unmatched_dfs])


@job
def vm_register_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reconcile the asset register with the polled VMs to find unregistered VMs, stale entries and attribute drift.

    Every VM from either source appears in exactly one row. Attributes that are null on either side are not compared.
    """
    landing = Landing(spark, landing_dir)
    fields = [
        "name",
        "vcpus",
        "memory",
        "custom_fields.musteri",
        "custom_fields.config_instance_uuid",
    ]
    registered = get_current_records(
        landing.table("api_pages"), assets.VMS.only(*fields)
    ).selectExpr(
        "custom_fields.instance_uuid",
        """struct(
            vm_id AS register_id, name AS registered_name, vcpus AS registered_vcpus,
            memory_mb AS registered_memory_mb, custom_fields.customer_label
        ) AS registered""",
    )
    polled = flatten_vm_polls(landing.newest("vm_polls")).select(
        "instance_uuid",
        F.struct(
            "vcenter_uuid", "vm_moid", "vm_name", "num_cpu", "memory_size_mb"
        ).alias("polled"),
    )
    normalized_uuid = null_if_empty(F.lower(F.trim("instance_uuid")))
    entries = checkpointed(
        union_all([registered, polled]).withColumn("instance_uuid", normalized_uuid)
    )

    mismatches = (
        F.when(F.expr(f"registered.{register_col} != polled.{poll_col}"), name)
        for name, (register_col, poll_col) in COMPARED_COLUMNS.items()
    )
    differences = F.when(
        F.expr("registered IS NOT NULL AND polled IS NOT NULL"),
        F.concat_ws(",", *mismatches),
    )
    finding = (
        F.when(F.isnull("instance_uuid"), "no_uuid")
        .when(F.col("is_ambiguous"), "ambiguous")
        .when(F.isnull("registered"), "unregistered")
        .when(F.isnull("polled"), "not_polled")
        .when(differences != "", "drift")
        .otherwise("in_sync")
    )
    return match_by_uuid(entries).select(
        "instance_uuid",
        finding.alias("finding"),
        differences.alias("differences"),
        "registered.*",
        "polled.*",
    )
