"""Audit the completeness and freshness of collector data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import fill_null
from rackledger.functions.times import minutes_between
from rackledger.jobs import DEFAULT_AS_OF, job
from rackledger.operators.ordering import with_preceding_max
from rackledger.operators.reshape import union_all
from rackledger.plans.ingest.routing import DEFAULT_ROUTES
from rackledger.session import checkpointed
from rackledger.sources.api_pages import classify_pages
from rackledger.sources.batches import WHOLE_FILE_RECORD_NO, parse_batch_records
from rackledger.sources.endpoints import ALL_ENDPOINTS
from rackledger.sources.landing import Landing

# Maps each landing table to SQL expressions for (feed name, source, run time).
_FEEDS = {
    "perf_series": ("'perf_series'", "vcenter_uuid", "collection_timestamp"),
    "host_polls": ("'host_polls'", "vcenter_uuid", "collection_timestamp"),
    "vm_polls": ("'vm_polls'", "vcenter_uuid", "collection_timestamp"),
    "inventory_scans": ("'inventory_scans'", "vcenter_uuid", "scanned_at"),
    "san_port_counters": ("'san_port_counters'", "switch_host", "collection_timestamp"),
    "monitor_polls": ("'monitor_polls'", "string(hostid)", "collection_timestamp"),
    "api_pages": ("endpoint", "source_host", "fetched_at"),
    "landed_files": ("'files/' || file_kind", "source_host", "produced_at"),
}
# SQL predicates that identify successful rows in tables that also record failures.
_VALIDITY_CONDITIONS = {
    "api_pages": "problem IS NULL",
    "landed_files": "file_text != ''",
}


@job
def api_page_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count pages, failures and records per source and endpoint."""
    problem = F.col("problem")
    return (
        classify_pages(Landing(spark, landing_dir).table("api_pages"), *ALL_ENDPOINTS)
        .groupBy("endpoint", "source_host")
        .agg(
            F.count("*").alias("pages"),
            F.count_distinct("fetched_at").alias("runs"),
            F.count_if(problem == "failed").alias("failed_pages"),
            F.count_if(problem == "unreadable").alias("unreadable_pages"),
            F.count_if(problem.isNull()).alias("good_pages"),
            F.zeroifnull(F.sum("record_count")).alias("records"),
            F.max(F.when(problem.isNull(), F.col("fetched_at"))).alias("last_good_run"),
        )
    )


@job
def batch_type_histogram(
    spark: SparkSession,
    landing_dir: str,
    *,
    expected_types: Sequence[str] = tuple(DEFAULT_ROUTES)
) -> DataFrame:
    """Count records by type in each collector batch, reporting zero for missing expected types.

    ``fetched`` counts all records; ``emitted`` counts those with an ID.
    """
    files = Landing(spark, landing_dir).files("batch")
    parsed_records = (
        parse_batch_records(files, fields={})
        .where(F.col("record_no") != WHOLE_FILE_RECORD_NO)
        .select(
            "file_id",
            fill_null("data_type", "missing_data_type").alias("data_type"),
            "record_no",
            "record_id",
        )
    )
    placeholders = files.select(
        "file_id", F.explode(F.lit(list(expected_types))).alias("data_type")
    )
    return (
        union_all([parsed_records, placeholders])
        .groupBy(
            "file_id",
            "data_type",
            F.col("data_type").isin(list(expected_types)).alias("expected"),
        )
        .agg(
            F.count("record_no").alias("fetched"), F.count("record_id").alias("emitted")
        )
    )


@job
def collector_freshness(
    spark: SparkSession, landing_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report staleness, the longest gap between runs and ingestion delay per feed and source.

    A run's landing time is that of its last row. A run is successful unless all its pages failed or all its files are
    empty. Staleness is measured from the last successful run, so a source that sends only errors does not appear
    fresh. If no run succeeded, it is measured from the first run. Runs after ``as_of`` are excluded.
    """
    landing = Landing(spark, landing_dir)
    feed_keys = ["feed", "source"]
    tables = {table: landing.table(table) for table in _FEEDS}
    tables["api_pages"] = classify_pages(tables["api_pages"], *ALL_ENDPOINTS)
    columns = [*feed_keys, "run_time", "landed_at", "is_good"]
    landed_rows = union_all(
        df.selectExpr(
            *_FEEDS[table], "landed_at", _VALIDITY_CONDITIONS.get(table, "true")
        ).toDF(*columns)
        for table, df in tables.items()
    )
    runs = checkpointed(
        landed_rows.where(F.col("run_time") <= as_of)
        .groupBy(*feed_keys, "run_time")
        .agg(
            F.max("landed_at").alias("landed_at"), F.bool_or("is_good").alias("is_good")
        )
    )
    last_good_run = F.max(F.when(F.col("is_good"), F.col("run_time")))
    delay_minutes = minutes_between("run_time", "landed_at")
    return (
        with_preceding_max(runs, feed_keys, ["run_time"], "run_time", "previous_run")
        .groupBy(feed_keys)
        .agg(
            F.count("*").alias("runs"),
            F.max("run_time").alias("last_run"),
            last_good_run.alias("last_good_run"),
            minutes_between(
                F.coalesce(last_good_run, F.min("run_time")), F.lit(as_of)
            ).alias("silent_minutes"),
            F.max(minutes_between("previous_run", "run_time")).alias(
                "longest_gap_minutes"
            ),
            F.avg(delay_minutes).alias("avg_delay_minutes"),
            F.max(delay_minutes).alias("max_delay_minutes"),
        )
    )
