"""Load the data reported by the backup servers in each collection run."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import first_element
from rackledger.functions.text import fill_null, snake_case
from rackledger.functions.times import floor_time, shift_time, since
from rackledger.jobs import job
from rackledger.operators.reshape import flatten, union_with_tag
from rackledger.plans.quarantine import build_quarantine_entry
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.api_pages import RUN_KEY, Endpoint, deduplicate_per_run
from rackledger.sources.endpoints import backup
from rackledger.sources.landing import Landing

OBJECT_KEY = [*RUN_KEY, "object_id"]

BACKUP_JOBS = SeriesTable("backup_jobs", OBJECT_KEY, "fetched_at")
DISK_POOLS = SeriesTable("backup_disk_pools", OBJECT_KEY, "fetched_at")
SESSION_TABLES = {
    endpoint: SeriesTable(f"backup_{endpoint.resource}", OBJECT_KEY, "fetched_at")
    for endpoint in (
        backup.SESSIONS,
        backup.JOB_STATES,
        backup.REPOSITORIES,
        backup.PROXIES,
    )
}
# Event-time column used by the lookback filter. Endpoints not listed here are loaded in full.
_EVENT_TIME_COLUMNS = {backup.SESSIONS: "creation_time", backup.JOB_STATES: "last_run"}


def _build_timestamp_columns(time_col: str) -> dict[str, Column]:
    """Return ``time_col`` truncated to the second, both as is and with a microsecond offset hashed from the object ID.

    Objects updated in the same second therefore get different timestamps that are stable across runs.
    """
    base_time = floor_time(time_col, timedelta(seconds=1))
    return {
        "base_time": base_time,
        "collection_timestamp": F.timestamp_micros(
            F.unix_micros(base_time) + _stable_hash("object_id") % 1_000_000
        ),
    }


def _stable_hash(col_name: str) -> Column:
    return F.conv(F.md5(col_name).substr(1, 8), 16, 10).cast("bigint")


def backup_jobs(pages: DataFrame, lookback: timedelta | None) -> DataFrame:
    """Return one row per run and job updated within ``lookback`` of the run, or all jobs if ``lookback`` is None."""
    jobs = deduplicate_per_run(pages, backup.JOBS).select(*OBJECT_KEY, "attributes.*")
    if lookback is not None:
        jobs = jobs.where(
            F.col("last_update_time") > shift_time("fetched_at", -lookback)
        )
    flags = {
        name: fill_null(F.col(name) != 0, False)
        for name in map(snake_case, backup.JOB_FLAGS)
    }
    return jobs.withColumns({**flags, **_build_timestamp_columns("last_update_time")})


def disk_pools(pages: DataFrame) -> DataFrame:
    """Return one row per run and disk pool, with the name and free space of its first volume."""
    volume = first_element("disk_volumes")
    derived_cols = {
        "read_only": fill_null("read_only", False),
        "volume_name": volume["name"],
        "volume_free_bytes": volume.free_size_bytes,
        **_build_timestamp_columns("fetched_at"),
    }
    pools = deduplicate_per_run(pages, backup.DISK_POOLS).select(
        *OBJECT_KEY, "attributes.*"
    )
    return pools.withColumns(derived_cols).drop("disk_volumes")


def build_session_rows(
    pages: DataFrame, endpoint: Endpoint, lookback: timedelta
) -> DataFrame:
    """Return one flattened row per run and record of a session endpoint, with timestamps truncated to milliseconds."""
    df = flatten(deduplicate_per_run(pages, endpoint))
    if endpoint in _EVENT_TIME_COLUMNS:
        df = df.where(since(_EVENT_TIME_COLUMNS[endpoint], "fetched_at", lookback))
    timestamp_cols = [
        name
        for name, column_type in df.dtypes
        if column_type == "timestamp" and name not in RUN_KEY
    ]
    return df.withColumns(
        {name: floor_time(name, timedelta(milliseconds=1)) for name in timestamp_cols}
    )


@job
def backup_job_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    lookback: timedelta = timedelta(minutes=30),
    full: bool = False,
) -> DataFrame:
    """Load recently updated backup jobs (all jobs if ``full`` is set) and disk pool state."""
    pages = Landing(spark, landing_dir).table("api_pages")
    stored = Warehouse(spark, warehouse_dir).load(
        {
            BACKUP_JOBS: backup_jobs(pages, None if full else lookback),
            DISK_POOLS: disk_pools(pages),
            **build_quarantine_entry(
                "backup_jobs", pages, backup.JOBS, backup.DISK_POOLS
            ),
        }
    )
    return union_with_tag(
        {
            "netbackup_job": stored[BACKUP_JOBS],
            "netbackup_disk_pool": stored[DISK_POOLS],
        }
    ).select(
        *RUN_KEY,
        "data_type",
        "object_id",
        "name",
        "client_name",
        "state",
        "status",
        "kilobytes_transferred",
        "restartable",
        "used_capacity_bytes",
        "read_only",
        "volume_name",
        "base_time",
        "collection_timestamp",
    )


@job
def backup_session_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Load recent backup sessions and job states, and all repositories and proxies, as flat tables.

    Each failed API page is quarantined as an error row with its source and run time.
    """
    pages = Landing(spark, landing_dir).table("api_pages")
    batches = {
        table: build_session_rows(pages, endpoint, lookback)
        for endpoint, table in SESSION_TABLES.items()
    }
    stored = Warehouse(spark, warehouse_dir).load(
        {**batches, **build_quarantine_entry("backup_sessions", pages, *SESSION_TABLES)}
    )
    return union_with_tag(
        {endpoint.resource: stored[table] for endpoint, table in SESSION_TABLES.items()}
    ).select(
        *RUN_KEY,
        "data_type",
        "object_id",
        "name",
        "job_id",
        "creation_time",
        "end_time",
        "last_run",
        "next_run",
        "last_result",
        "free_gb",
        "result_result",
        "result_message",
        "result_is_canceled",
        "server_max_task_count",
    )
