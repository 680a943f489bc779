"""Incremental warehouse loads: store each new batch, then publish using only the stored tables.

The tables have the same names as the inputs and include all their columns. A warehouse can therefore be used in place
of a landing folder, and every virtualization report can run on all batches loaded so far.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.jobs import DEFAULT_AS_OF, Example, job
from rackledger.operators.latest import get_latest_snapshot
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.partitioning import repartition_by_key_range
from rackledger.operators.reshape import union_all, union_with_tag
from rackledger.plans.virtualization.counters import (
    CPU_USAGE,
    MEMORY_USAGE,
    SERIES_KEY,
    AGGREGATE_INSTANCE,
    CounterSeries,
    combined_statistic,
    with_sample_summary,
    with_window_bounds,
)
from rackledger.plans.virtualization.names import (
    OBJECT_KEY,
    get_latest_name,
    with_names,
)
from rackledger.plans.virtualization.polls import (
    HOST_POLL_KEY,
    VCENTER_KEY,
    VM_POLL_KEY,
)
from rackledger.plans.virtualization.summaries import CLUSTER_KEY
from rackledger.session import checkpointed
from rackledger.sinks.days import Span, pending_days
from rackledger.sinks.indexed import PolledSeries
from rackledger.sinks.tables import InventoryTable, SeriesTable, SnapshotTable
from rackledger.sinks.totals import RunningTotals
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

_TIME_COLUMN = "collection_timestamp"
ENTITY_KEY = ["vcenter_uuid", "entity_type", "entity_moid"]

HOST_POLLS = PolledSeries("host_polls", HOST_POLL_KEY, _TIME_COLUMN, source=VCENTER_KEY)
VM_POLLS = PolledSeries("vm_polls", VM_POLL_KEY, _TIME_COLUMN, source=VCENTER_KEY)
# Statistics are stored per series, alongside the samples, so they stay correct when a poll is split across batches.
SERIES_STATISTICS = PolledSeries(
    "perf_series", SERIES_KEY, _TIME_COLUMN, source=VCENTER_KEY
)
SCANS = SeriesTable("inventory_scans", [*OBJECT_KEY, "scanned_at"], "scanned_at")
POLL_TABLES = [HOST_POLLS, VM_POLLS, SERIES_STATISTICS]

COUNTER_CATALOG = SnapshotTable("perf_counters", replace_by=["counter_id"])
OBJECTS = InventoryTable("scanned_objects", OBJECT_KEY, version=["scanned_at"])
CLUSTER_NAMES = InventoryTable(
    "cluster_name_spans", [*CLUSTER_KEY, "cluster_name"], version=[_TIME_COLUMN]
)
ENTITY_TOTALS = RunningTotals(
    "entity_totals", ENTITY_KEY, _TIME_COLUMN, sums=["stored_polls", "stored_samples"]
)
CURRENT_ENTITIES = SnapshotTable("current_entities")

# A poll row, with its notes and datastores, uses as much memory as several series rows.
_ROW_MEMORY_WEIGHTS = {HOST_POLLS: 4, VM_POLLS: 4}

DEFAULT_BATCH_CUTOFFS = Example(
    [DEFAULT_AS_OF - timedelta(hours=2), DEFAULT_AS_OF - timedelta(minutes=30)]
)


def load_batch(warehouse: Warehouse, batch: Landing) -> None:
    """Store one batch, update the running totals for its polls, and publish the current hosts and VMs.

    Batches may arrive out of order, may split a poll, and may be reloaded, even after a failure at any point. Only the
    batch's own polls are read from the stored history, plus the days left pending by an interrupted load.
    """
    batch_dfs = {
        table: _deduplicate_batch(batch, table) for table in [*POLL_TABLES, SCANS]
    }
    summarized = with_window_bounds(with_sample_summary(batch_dfs[SERIES_STATISTICS]))
    batch_dfs[SERIES_STATISTICS] = summarized.withColumn(
        "value_avg", F.try_divide("value_sum", "sample_count")
    )
    poll_keys = checkpointed(
        union_all(
            batch.table(table.name).select(*VCENTER_KEY, _TIME_COLUMN)
            for table in POLL_TABLES
        ).distinct()
    )
    days = Span.of(poll_keys, _TIME_COLUMN).days
    has_totals = ENTITY_TOTALS.exists(warehouse)

    with pending_days(warehouse, ENTITY_TOTALS.name, days) as incomplete_days:
        warehouse.load(
            {
                **batch_dfs,
                COUNTER_CATALOG: batch.table(COUNTER_CATALOG.name),
                OBJECTS: batch.table(SCANS.name),
            }
        )
        if has_totals and not incomplete_days:
            changed_dfs = {
                table: table.at(warehouse, poll_keys) for table in POLL_TABLES
            }
        else:
            changed_dfs = {
                table: table.read(
                    warehouse, days=days | incomplete_days if has_totals else None
                )
                for table in POLL_TABLES
            }
        series = CounterSeries.from_tables(
            changed_dfs[SERIES_STATISTICS], COUNTER_CATALOG.read(warehouse)
        )
        warehouse.load(
            {
                ENTITY_TOTALS: summarize_entity_polls(
                    changed_dfs[HOST_POLLS], changed_dfs[VM_POLLS], series
                ),
                CLUSTER_NAMES: changed_dfs[HOST_POLLS]
                .select(*CLUSTER_NAMES.keys, _TIME_COLUMN)
                .dropna(),
            }
        )
    warehouse.store(CURRENT_ENTITIES, current_entities(warehouse))


def _deduplicate_batch(batch: Landing, table: SeriesTable) -> DataFrame:
    """Deduplicate a batch on the table's key, range-partitioned by time so each task writes to few date partitions."""
    keys = list(dict.fromkeys([table.time, *table.keys]))
    return repartition_by_key_range(
        batch.table(table.name), keys, _ROW_MEMORY_WEIGHTS.get(table, 1)
    ).dropDuplicates(keys)


def summarize_entity_polls(
    host_polls: DataFrame, vm_polls: DataFrame, series: CounterSeries
) -> DataFrame:
    """Return one row per host or VM poll, with its cluster and the usage and sample count of its stored series."""
    polls_by_type = {
        "host": host_polls,
        "vm": vm_polls.where("config.template IS NOT TRUE"),
    }
    normalized = {
        entity_type: df.withColumn("entity_moid", F.col(f"{entity_type}_moid"))
        for entity_type, df in polls_by_type.items()
    }
    columns = [
        "vcenter_uuid",
        "entity_moid",
        _TIME_COLUMN,
        "cluster_moid",
        F.lit(True).alias("is_poll"),
    ]
    polls = union_with_tag(
        {entity_type: df.select(columns) for entity_type, df in normalized.items()},
        "entity_type",
    )
    statistics = series.rows.where("sample_count > 0").join(
        series.catalog, "counter_id", "left"
    )
    usage_aggs = {
        "window_start": F.min("window_start"),
        "window_end": F.min("window_end"),
        "cpu_usage_avg": combined_statistic(CPU_USAGE, "avg", AGGREGATE_INSTANCE),
        "mem_usage_avg": combined_statistic(MEMORY_USAGE, "avg", AGGREGATE_INSTANCE),
    }
    # Aggregate the series separately, because including a string column would force a sort-based aggregation of them all.
    usage_per_poll = statistics.groupBy(*ENTITY_KEY, _TIME_COLUMN).agg(
        *(agg.alias(name) for name, agg in usage_aggs.items()),
        F.sum("sample_count").alias("sample_count"),
    )
    return (
        union_all([polls, usage_per_poll])
        .groupBy(*ENTITY_KEY, _TIME_COLUMN)
        .agg(
            F.max("cluster_moid").alias("cluster_moid"),
            *(F.max(name).alias(name) for name in usage_aggs),
            F.count("is_poll").alias("stored_polls"),
            F.zeroifnull(F.sum("sample_count")).alias("stored_samples"),
        )
        .where("stored_polls > 0")
    )


def current_entities(warehouse: Warehouse) -> DataFrame:
    """Return the hosts and VMs in each vCenter's latest stored poll, with names, usage and stored poll and sample counts."""
    latest_totals = get_latest_snapshot(
        ENTITY_TOTALS.read(warehouse), ["vcenter_uuid", "entity_type"]
    )
    objects = OBJECTS.read(warehouse)
    polled_names = get_latest_name(
        CLUSTER_NAMES.read(warehouse), CLUSTER_KEY, _TIME_COLUMN, "cluster_name"
    )
    entity_names = objects.selectExpr(
        "vcenter_uuid", "moid AS entity_moid", "object_name AS entity_name"
    )
    usage_columns = ["window_start", "window_end", "cpu_usage_avg", "mem_usage_avg"]
    return (
        with_names(latest_totals, objects, "cluster")
        .join(
            broadcast_if_small(polled_names.toDF(*CLUSTER_KEY, "polled_name")),
            CLUSTER_KEY,
            "left",
        )
        .withColumn("cluster_name", F.coalesce("cluster_name", "polled_name"))
        .join(entity_names, ["vcenter_uuid", "entity_moid"], "left")
        .select(
            *ENTITY_KEY,
            _TIME_COLUMN,
            "entity_name",
            "cluster_name",
            *usage_columns,
            *ENTITY_TOTALS.sums,
        )
    )


@job
def warehouse_delivery_cycle(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    cuts: Sequence[datetime] = DEFAULT_BATCH_CUTOFFS,
) -> DataFrame:
    """Store each batch's polls, series statistics and scans, and publish the current hosts and VMs from the warehouse.

    ``cuts`` splits the landing folder by ``landed_at`` into batches, which are loaded and published sequentially.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in Landing(spark, landing_dir).deliveries(cuts):
        load_batch(warehouse, batch)
    return CURRENT_ENTITIES.read(warehouse)
