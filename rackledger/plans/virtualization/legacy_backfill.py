"""A single VM table spanning the collector migration: legacy text reports, with gaps backfilled from polls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.times import format_local_time
from rackledger.functions.units import GB, rounded_ratio
from rackledger.jobs import job
from rackledger.operators.reshape import union_with_tag
from rackledger.plans.virtualization.counters import (
    CPU_USAGE,
    MEMORY_USAGE,
    CounterSeries,
    pivot_by_entity,
    combined_statistic,
)
from rackledger.plans.virtualization.legacy_intake import BLOCK_KEY, get_report_fields
from rackledger.plans.virtualization.legacy_reports import (
    HOST_UUID_LABEL,
    REPORT_ZONE,
    interval_start,
    legacy_uuid,
    with_polled_host,
)
from rackledger.plans.virtualization.polls import VM_POLL_KEY, flatten_vm_polls
from rackledger.session import checkpointed
from rackledger.sinks.days import Span
from rackledger.sinks.exports import BlockExport
from rackledger.sinks.merged import MergedSeries
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.sources.text_blocks import parse_text_blocks

INTERVAL_KEY = ["legacy_uuid", "interval_start"]

_COLUMNS_BY_LABEL = {
    label: leaf.name for label, leaf in get_report_fields(REPORT_ZONE).items()
}
_METRIC_COLUMNS = [
    name
    for label, name in _COLUMNS_BY_LABEL.items()
    if label not in ("UUID", "Timestamp")
]
# Precedence among one source's records for an interval. If a poll is reloaded, the more complete record wins.
_PRECEDENCE_ORDER = ["seen_at", "vcenter_uuid", *BLOCK_KEY, "thinness"]


def _with_derived_columns(intervals: DataFrame) -> DataFrame:
    """Add the columns derived from the ``accounts`` array, in which the report record precedes the poll record."""
    first = F.element_at("accounts", 1)
    last = F.element_at("accounts", -1)
    origin = F.when(F.size("accounts") > 1, "both").otherwise(first.origin)
    metadata_columns = {"origin": origin, "host_system_uuid": last.host_system_uuid}
    return intervals.withColumns(
        metadata_columns | {name: first[name] for name in _METRIC_COLUMNS}
    )


LEGACY_VMS = MergedSeries(
    "legacy_vm_intervals",
    INTERVAL_KEY,
    "interval_start",
    pieces="accounts",
    finish=_with_derived_columns,
    first_wins=True,
)
LEGACY_VM_BLOCKS = BlockExport(
    "legacy_vm_interval_blocks",
    {
        **_COLUMNS_BY_LABEL,
        "Timestamp": "printed_time",
        HOST_UUID_LABEL: "host_system_uuid",
    },
)


def parse_report_intervals(files: DataFrame, zone: str) -> DataFrame:
    """Parse report blocks, keeping those with a VM name, an identifier and a valid timestamp."""
    blocks = parse_text_blocks(files, get_report_fields(zone)).dropna(
        subset=["vm_name", "legacy_uuid", "collection_time"]
    )
    time_exprs = ["collection_time AS interval_start", "landed_at AS seen_at"]
    return blocks.selectExpr("legacy_uuid", *time_exprs, *BLOCK_KEY, *_METRIC_COLUMNS)


def build_polled_intervals(
    vm_polls: DataFrame, host_polls: DataFrame, series: CounterSeries
) -> DataFrame:
    """Convert polls of VMs that have an instance UUID to the report schema, and add the host's system UUID."""
    avg_exprs = {
        "cpu_usage_avg": combined_statistic(CPU_USAGE, "avg"),
        "memory_usage_avg": combined_statistic(MEMORY_USAGE, "avg"),
    }
    summaries = series.of("vm", CPU_USAGE, MEMORY_USAGE).summaries(scaled=True)
    usage = pivot_by_entity(
        summaries, "vm", {**avg_exprs, "samples": F.sum("sample_count")}
    )
    vms = (
        flatten_vm_polls(vm_polls)
        .where(legacy_uuid().isNotNull())
        .join(usage, VM_POLL_KEY, "left")
    )
    return with_polled_host(
        vms.fillna(0, [*avg_exprs, "samples", "committed"]), host_polls
    ).select(
        legacy_uuid().alias("legacy_uuid"),
        interval_start().alias("interval_start"),
        F.col("collection_timestamp").alias("seen_at"),
        "vcenter_uuid",
        F.struct(
            F.isnull("host_system_uuid").alias("lacks_host"),
            (-F.col("samples")).alias("gaps"),
        ).alias("thinness"),
        "host_system_uuid",
        F.col("datacenter_moid").alias("datacenter"),
        F.col("polled_cluster_name").alias("cluster_name"),
        F.col("polled_host_name").alias("vm_host"),
        "vm_name",
        F.col("num_cpu").alias("num_cpus"),
        *avg_exprs,
        F.col("guest_full_name").alias("guest_os"),
        rounded_ratio("committed", GB).alias("used_space_gb"),
    )


def select_first_per_source(
    report_intervals: DataFrame, polled_intervals: DataFrame
) -> DataFrame:
    """Return one row per VM and interval, with the first report record and the first poll record in ``accounts``."""
    sources = {"report": report_intervals, "poll": polled_intervals}
    record = F.struct(
        "origin", *_PRECEDENCE_ORDER, "host_system_uuid", *_METRIC_COLUMNS
    )

    def get_first_record(source: str) -> Column:
        return F.min(F.when(F.col("origin") == source, record))

    first_records = F.array_compact(F.array(*map(get_first_record, sources)))
    return (
        union_with_tag(sources, "origin")
        .groupBy(INTERVAL_KEY)
        .agg(first_records.alias("accounts"))
    )


@job
def legacy_vm_table_backfill(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    zone: str = REPORT_ZONE
) -> DataFrame:
    """Backfill the legacy VM table from polls where reports are missing, and add each host's system UUID.

    Report values take precedence over poll values regardless of load order. Stored rows for the batch's intervals are
    exported as labelled text blocks, and returned with their ``origin``: ``report``, ``poll`` or ``both``.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    polled_intervals = build_polled_intervals(
        landing.table("vm_polls"),
        landing.table("host_polls"),
        CounterSeries.landed(landing),
    )
    batch = checkpointed(
        select_first_per_source(
            parse_report_intervals(landing.files("vm_report"), zone), polled_intervals
        )
    )
    warehouse.store(LEGACY_VMS, batch)
    stored = LEGACY_VMS.read(warehouse, days=Span.of(batch, LEGACY_VMS.time).days)
    stored = stored.join(batch, INTERVAL_KEY, "left_semi")
    warehouse.store(
        LEGACY_VM_BLOCKS,
        stored.withColumn("printed_time", format_local_time("interval_start", zone)),
    )
    return stored.select(
        *INTERVAL_KEY,
        "origin",
        "host_system_uuid",
        "vm_name",
        "vm_host",
        "num_cpus",
        "cpu_usage_avg",
    )
