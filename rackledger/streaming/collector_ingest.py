"""Streaming ingestion that routes collector batches to their target tables."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.jobs import job
from rackledger.operators.reshape import union_with_tag
from rackledger.plans.ingest.routing import (
    DEFAULT_ROUTES,
    Routes,
    load_batches,
    get_route_table,
)
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.streaming.runner import run_stream


def summarize_stored_records(warehouse: Warehouse, routes: Routes) -> DataFrame:
    """Return the row count, first and last observation times, and latest name for each route and record id."""
    tables = {
        data_type: get_route_table(data_type, mode)
        .read(warehouse)
        .withColumn(
            "since",
            F.col("first_observed" if mode == "inventory" else "collection_timestamp"),
        )
        for data_type, mode in routes.items()
    }
    return (
        union_with_tag(tables)
        .groupBy("data_type", "record_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("since").alias("first_observed"),
            F.max("collection_timestamp").alias("last_observed"),
            F.max_by("name", "collection_timestamp").alias("name"),
        )
    )


@job
def collector_stream_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    routes: Routes = DEFAULT_ROUTES,
    max_files_per_batch: int = 1000,
    poll_interval: timedelta | None = None,
) -> DataFrame:
    """Route incoming collector batches to their tables, with no data loss after an outage.

    A backlog is processed ``max_files_per_batch`` files at a time. Late files are never dropped, and the resulting
    tables do not depend on how the files are batched or ordered.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    files_df = (
        Landing(spark, landing_dir)
        .stream("landed_files", max_files_per_batch)
        .where("file_kind = 'batch'")
    )
    run_stream(
        files_df,
        warehouse,
        "collector_batches",
        partial(load_batches, routes=routes),
        poll_interval,
    )
    return summarize_stored_records(warehouse, routes)
