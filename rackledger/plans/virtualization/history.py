"""Raw poll history, partitioned by day and compacted once a day is closed."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import total
from rackledger.functions.times import utc_date
from rackledger.jobs import DEFAULT_AS_OF, job
from rackledger.operators.partitioning import repartition_by_key_range
from rackledger.operators.reshape import union_with_tag
from rackledger.plans.virtualization.counters import SERIES_KEY
from rackledger.plans.virtualization.deliveries import DEFAULT_BATCH_CUTOFFS
from rackledger.plans.virtualization.polls import HOST_POLL_KEY, VM_POLL_KEY
from rackledger.session import run_concurrently
from rackledger.sinks.compaction import compact
from rackledger.sinks.days import DATE_COLUMN, Span
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

_TIME_COLUMN = "collection_timestamp"
_DAY_KEY = ["vcenter_uuid", DATE_COLUMN]

# History tables by input name. Each table's keys form its natural key, and the second key column is the moid.
RAW_HISTORIES = {
    name: SeriesTable(f"{name}_as_landed", keys, _TIME_COLUMN, keeps_repeats=True)
    for name, keys in {
        "perf_series": SERIES_KEY,
        "vm_polls": VM_POLL_KEY,
        "host_polls": HOST_POLL_KEY,
    }.items()
}


def reconcile_daily_counts(
    landed_df: DataFrame, stored_df: DataFrame, moid: str
) -> DataFrame:
    """Compare landed and stored row counts per vCenter and day, with control totals to detect loss of stored data."""
    control_value = (
        total("sample_values")
        if "sample_values" in stored_df.columns
        else F.col("quick_stats.cpu_usage_mhz")
    )
    landed_counts = (
        landed_df.withColumn(DATE_COLUMN, utc_date(_TIME_COLUMN))
        .groupBy(_DAY_KEY)
        .agg(F.count("*").alias("landed_rows"))
    )
    stored_counts = stored_df.groupBy(_DAY_KEY).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct(moid).alias("entity_count"),
        F.count_distinct(_TIME_COLUMN).alias("poll_count"),
        F.sum(control_value).alias("value_sum"),
    )
    count_exprs = [
        "landed_rows",
        "stored_rows",
        "landed_rows - stored_rows AS removed_rows",
        "entity_count",
        "poll_count",
    ]
    return landed_counts.join(stored_counts, _DAY_KEY).selectExpr(
        *_DAY_KEY, *count_exprs, "value_sum"
    )


def _get_batch_input(batch: Landing, name: str) -> DataFrame:
    """Read one input of a batch. Series are range-partitioned by time, as a file holds more than a task can sort by day."""
    df = batch.table(name)
    return (
        repartition_by_key_range(df, [_TIME_COLUMN, "vcenter_uuid", "entity_moid"])
        if "sample_values" in df.columns
        else df
    )


@job
def series_history_compaction(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    cuts: Sequence[datetime] = DEFAULT_BATCH_CUTOFFS,
) -> DataFrame:
    """Store raw series and polls, then deduplicate each closed day's partition and compact it into a few files.

    A day is closed if it is before the UTC date of ``as_of``. ``cuts`` splits the landing folder by ``landed_at`` into
    batches, and compaction runs after each batch is stored. Returns a reconciliation of landed and stored rows for each
    table, vCenter and day in the landing folder.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    first_open_day = as_of.astimezone(UTC).date()

    def load_and_compact(name: str) -> DataFrame:
        table = RAW_HISTORIES[name]
        for batch in landing.deliveries(cuts):
            warehouse.store(table, _get_batch_input(batch, name))
            compact(warehouse, table, table.keys, first_open_day)
        landed_df = landing.table(name)
        return reconcile_daily_counts(
            landed_df,
            table.read(warehouse, days=Span.of(landed_df, _TIME_COLUMN).days),
            moid=table.keys[1],
        )

    reconciliation = union_with_tag(
        dict(
            zip(RAW_HISTORIES, run_concurrently(spark, load_and_compact, RAW_HISTORIES))
        ),
        "table_name",
    )
    is_closed = (F.col(DATE_COLUMN) < first_open_day).alias("is_closed")
    return reconciliation.select(
        "table_name",
        *_DAY_KEY,
        is_closed,
        *reconciliation.drop("table_name", *_DAY_KEY).columns,
    )
