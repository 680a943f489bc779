"""Ingest the text reports that legacy collectors still send, and reconcile their VMs with the polled VMs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.payload import DOUBLE, INT, TEXT, Leaf, local_time_leaf
from rackledger.jobs import job
from rackledger.operators.latest import drop_later_arrivals
from rackledger.plans.virtualization.legacy_reports import REPORT_ZONE, legacy_uuid
from rackledger.plans.virtualization.polls import flatten_vm_polls
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.sources.text_blocks import parse_text_blocks

BLOCK_KEY = ["file_id", "block_no"]
NATURAL_KEY = [
    "datacenter",
    "cluster_name",
    "vm_host",
    "legacy_uuid",
    "collection_time",
]

LEGACY_VM_METRICS = SeriesTable(
    "legacy_vm_metrics", NATURAL_KEY, "collection_time", origin=BLOCK_KEY
)
REJECTED_BLOCKS = SeriesTable(
    "legacy_rejected_blocks", ["landed_at", *BLOCK_KEY], "landed_at"
)


def get_report_fields(zone: str) -> dict[str, Leaf]:
    """Map each label loaded from a VM report to its type and column name."""
    return {
        "Datacenter": TEXT.named("datacenter"),
        "Cluster": TEXT.named("cluster_name"),
        "VMHost": TEXT.named("vm_host"),
        "VMName": TEXT.named("vm_name"),
        "UUID": TEXT.named("legacy_uuid"),
        "Timestamp": local_time_leaf(zone).named("collection_time"),
        "Number of CPUs": INT.named("num_cpus"),
        "CPU Usage Avg Mhz": DOUBLE.named("cpu_usage_avg"),
        "Memory Usage Avg perc": DOUBLE.named("memory_usage_avg"),
        "Guest OS": TEXT.named("guest_os"),
        "Used Space GB": DOUBLE.named("used_space_gb"),
    }


def link_vms(vms: DataFrame, blocks: DataFrame) -> DataFrame:
    """Match flattened VM rows to report blocks: one row per legacy identifier, with match status and last-seen times."""
    latest_first = F.struct(-F.unix_micros("collection_timestamp"), "vcenter_uuid")
    poll_stats = vms.groupBy(legacy_uuid().alias("legacy_uuid")).agg(
        F.count("*").alias("new_polls"),
        F.min_by(F.struct("vcenter_uuid", "vm_name"), latest_first).alias("newest"),
        F.max("collection_timestamp").alias("last_poll"),
    )
    report_stats = blocks.groupBy("legacy_uuid").agg(
        F.count_distinct("collection_time").alias("legacy_intervals"),
        F.max("collection_time").alias("last_legacy_time"),
    )
    match_status = (
        F.when(F.col("new_polls").isNull(), "legacy_only")
        .when(F.col("legacy_intervals").isNull(), "new_only")
        .otherwise("both")
    )
    return (
        poll_stats.dropna(subset="legacy_uuid")
        .join(report_stats.dropna(subset="legacy_uuid"), "legacy_uuid", "full")
        .select(
            "legacy_uuid",
            match_status.alias("link"),
            F.zeroifnull("new_polls").alias("new_polls"),
            "newest.*",
            "last_poll",
            F.zeroifnull("legacy_intervals").alias("legacy_intervals"),
            "last_legacy_time",
        )
    )


@job
def legacy_report_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    zone: str = REPORT_ZONE
) -> DataFrame:
    """Parse labelled VM reports into a typed table, deduplicated to the first arrival per VM and interval.

    Blocks without a VM name, such as warnings, are written to the rejected blocks table.
    """
    files = Landing(spark, landing_dir).files("vm_report")
    fields = get_report_fields(zone)
    columns = [*BLOCK_KEY, *(field.name for field in fields.values())]
    accepted = (
        parse_text_blocks(files, fields)
        .where("vm_name IS NOT NULL")
        .select("landed_at", *columns)
    )
    rejected = (
        parse_text_blocks(files, {"VMName": fields["VMName"]})
        .where("vm_name IS NULL")
        .drop("vm_name")
    )
    stored = Warehouse(spark, warehouse_dir).load(
        {
            LEGACY_VM_METRICS: drop_later_arrivals(
                accepted, NATURAL_KEY, ["landed_at", *BLOCK_KEY]
            ),
            REJECTED_BLOCKS: rejected.withColumn("reason", F.lit("no_vm_name")),
        }
    )
    return stored[LEGACY_VM_METRICS].select(columns)


@job
def legacy_vm_link(
    spark: SparkSession, landing_dir: str, *, zone: str = REPORT_ZONE
) -> DataFrame:
    """Reconcile the VMs in the legacy text reports with the polled VMs by their composite identifier."""
    landing = Landing(spark, landing_dir)
    fields = get_report_fields(zone)
    blocks = parse_text_blocks(
        landing.files("vm_report"),
        {label: fields[label] for label in ("UUID", "Timestamp")},
    )
    return link_vms(flatten_vm_polls(landing.table("vm_polls")), blocks)
