"""VM change history (SCD Type 2): each version is a span of polls with the same name, size, placement and power state."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackledger.functions.text import changed_column_names
from rackledger.functions.times import utc_date
from rackledger.jobs import job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.plans.virtualization.polls import VM_POLL_KEY, flatten_vm_polls
from rackledger.session import checkpointed
from rackledger.sinks.days import DATE_COLUMN, Span, pending_days
from rackledger.sinks.tables import SeriesTable, SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

VM = ["vcenter_uuid", "vm_moid"]
TRACKED_COLUMNS = [
    "vm_name",
    "num_cpu",
    "memory_size_mb",
    "cluster_moid",
    "host_moid",
    "power_state",
]
SPAN = [*VM, "valid_from", "last_seen", "poll_count", *TRACKED_COLUMNS]

# The tracked values of every poll. They are re-read only when a late-arriving poll falls within a stored version.
OBSERVATIONS = SeriesTable("vm_observations", VM_POLL_KEY, "collection_timestamp")
VERSIONS = SnapshotTable("vm_versions")


def merge_adjacent_spans(spans: DataFrame, *partition_cols: Column) -> DataFrame:
    """Forward-fill nulls and merge adjacent spans with equal values, per VM and ``partition_cols``."""
    spans = spans.select(*SPAN, F.struct(*partition_cols).alias("bounds"))
    window = Window.partitionBy(*VM, "bounds").orderBy("valid_from")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    return (
        spans.withColumns(
            {
                name: F.last(name, ignorenulls=True).over(window)
                for name in TRACKED_COLUMNS
            }
        )
        .withColumn(
            "is_new", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .withColumn("number", F.count_if("is_new").over(window))
        .groupBy(*VM, "bounds", "number", *TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("poll_count").alias("poll_count"),
        )
        .select(SPAN)
    )


def build_daily_spans(observations: DataFrame) -> DataFrame:
    """Merge polls into spans per day, so that no task has to sort more than one day of a VM's polls."""
    poll_time = F.col("collection_timestamp")
    spans = observations.withColumns(
        {"valid_from": poll_time, "last_seen": poll_time, "poll_count": F.lit(1)}
    )
    return merge_adjacent_spans(spans, utc_date("valid_from"))


def build_version_history(spans: DataFrame) -> DataFrame:
    """Merge each VM's spans into versions and add ``version_no``, ``valid_to`` and ``changed_columns``."""
    window = Window.partitionBy(VM).orderBy("valid_from")
    versions = merge_adjacent_spans(spans).withColumn(
        "previous", F.lag(F.struct(*TRACKED_COLUMNS)).over(window)
    )
    return versions.select(
        *VM,
        F.row_number().over(window).alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        "last_seen",
        "poll_count",
        *TRACKED_COLUMNS,
        F.coalesce(changed_column_names("previous", TRACKED_COLUMNS), F.lit("")).alias(
            "changed_columns"
        ),
    )


def build_incremental_spans(
    versions: DataFrame, observations: DataFrame, incoming_polls: DataFrame
) -> DataFrame:
    """Keep stored versions that end before each VM's first incoming poll, and rebuild later spans from observations."""
    earliest_incoming = incoming_polls.groupBy(VM).agg(
        F.min("collection_timestamp").alias("since")
    )
    flagged_versions = versions.join(earliest_incoming, VM, "left").withColumn(
        "is_reopened", F.expr("(last_seen >= since) IS TRUE")
    )
    rebuild_starts = earliest_incoming.union(
        flagged_versions.where("is_reopened").select(*VM, "valid_from")
    )
    rebuild_starts = checkpointed(
        rebuild_starts.groupBy(VM).agg(F.min("since").alias("since"))
    )
    first_day = rebuild_starts.agg(F.min(utc_date("since"))).first()[0]
    recent_observations = (
        observations.where(F.col(DATE_COLUMN) >= first_day)
        .join(rebuild_starts, VM)
        .where("collection_timestamp >= since")
    )
    return (
        flagged_versions.where("NOT is_reopened")
        .select(SPAN)
        .union(build_daily_spans(recent_observations))
    )


@job
def vm_change_history(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge VM polls into a stored version history of renames, resizes, migrations and power state changes.

    A null means "not reported" and keeps the previous value. Polls may be loaded late, out of order or more than once,
    and those stored by an interrupted run are merged by the next run. ``is_current`` marks the versions seen in their
    vCenter's latest poll.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    incoming_polls = flatten_vm_polls(
        Landing(spark, landing_dir).table("vm_polls")
    ).select(*VM_POLL_KEY, *TRACKED_COLUMNS)
    with pending_days(
        warehouse, VERSIONS.name, Span.of(incoming_polls, OBSERVATIONS.time).days
    ) as unprocessed_days:
        observations = warehouse.write(OBSERVATIONS, incoming_polls)
        stored_versions = VERSIONS.read_if_present(warehouse)
        unmerged_polls = incoming_polls.select(VM_POLL_KEY).union(
            OBSERVATIONS.read(warehouse, days=unprocessed_days).select(VM_POLL_KEY)
        )
        spans = (
            build_daily_spans(observations)
            if stored_versions is None
            else build_incremental_spans(stored_versions, observations, unmerged_polls)
        )
        versions = warehouse.write(VERSIONS, build_version_history(spans))
    latest_polls = broadcast_if_small(
        versions.groupBy("vcenter_uuid").agg(F.max("last_seen").alias("newest_poll"))
    )
    return versions.join(latest_polls, "vcenter_uuid").selectExpr(
        *versions.columns, "last_seen = newest_poll AS is_current"
    )
