"""Streaming computation of switch-port counter deltas."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.jobs import job
from rackledger.operators.latest import get_latest_snapshot
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.ordering import with_preceding_max
from rackledger.plans.storage.port_counters import (
    DELTA_COLUMNS,
    PORT_POLL_KEY,
    PORT_STATISTICS,
    READING_COLUMNS,
    SWITCH_KEY,
    SWITCH_POLL_KEY,
    append_readings,
    compute_port_deltas,
)
from rackledger.session import checkpointed
from rackledger.sinks.tables import SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.streaming.runner import run_stream

PORT_CHANGES = replace(PORT_STATISTICS, name="san_port_changes")
# Stream state: the last accepted poll of each switch. A table of port rows is used instead of keyed streaming state,
# which would send all rows of a switch through a single task.
LAST_POLLS = SnapshotTable("san_port_last_polls")


def drop_stale_readings(readings: DataFrame, state_df: DataFrame) -> DataFrame:
    """Deduplicate readings and keep only polls that are newer than all previous polls of the same switch.

    A poll's arrival time is that of its first row. Polls that arrive together are processed oldest first.
    """
    polls_df = readings.groupBy(SWITCH_POLL_KEY).agg(
        F.min("landed_at").alias("landed_at")
    )
    arrival_order = ["landed_at", "collection_timestamp"]
    last_accepted_df = state_df.groupBy(SWITCH_KEY).agg(
        F.max("collection_timestamp").alias("last_accepted")
    )
    previous_max_timestamp = F.greatest("newest_in_batch", "last_accepted")
    accepted_df = (
        with_preceding_max(
            polls_df,
            SWITCH_KEY,
            arrival_order,
            "collection_timestamp",
            "newest_in_batch",
        )
        .join(last_accepted_df, SWITCH_KEY, "left")
        .where(
            previous_max_timestamp.isNull()
            | (previous_max_timestamp < F.col("collection_timestamp"))
        )
    )
    deduplicated_df = readings.select(READING_COLUMNS).dropDuplicates(PORT_POLL_KEY)
    return deduplicated_df.join(
        broadcast_if_small(accepted_df.select(SWITCH_POLL_KEY)),
        SWITCH_POLL_KEY,
        "left_semi",
    )


def backfill_accepted_polls(warehouse: Warehouse, readings: DataFrame) -> None:
    """Append late-arriving port readings for polls that were accepted in an earlier batch."""
    stored_keys_df = PORT_CHANGES.at(
        warehouse, readings.select(SWITCH_POLL_KEY).distinct()
    ).select(PORT_POLL_KEY)
    accepted_df = stored_keys_df.select(SWITCH_POLL_KEY).distinct()
    late_df = (
        readings.select(READING_COLUMNS)
        .join(accepted_df, SWITCH_POLL_KEY, "left_semi")
        .join(stored_keys_df, PORT_POLL_KEY, "left_anti")
    )
    late_df = checkpointed(late_df)
    if not late_df.isEmpty():
        append_readings(warehouse, PORT_CHANGES, late_df)


def load_polls(warehouse: Warehouse, readings: DataFrame) -> None:
    """Append the deltas for one batch, and only then update the state with its latest polls.

    This order makes the load idempotent. A batch replayed before the state update produces the same rows, which the
    table already contains. If it is replayed after the update, none of its polls are accepted.
    """
    state_df = LAST_POLLS.read_if_present(warehouse)
    if state_df is None:
        state_df = readings.select(READING_COLUMNS).limit(0)
    else:
        backfill_accepted_polls(warehouse, readings)
        matching_readings_df = readings.join(
            state_df.select(SWITCH_POLL_KEY).distinct(), SWITCH_POLL_KEY, "left_semi"
        )
        state_df = state_df.unionByName(
            matching_readings_df.select(READING_COLUMNS)
        ).dropDuplicates(PORT_POLL_KEY)
    polls_df = checkpointed(
        drop_stale_readings(readings, state_df).unionByName(state_df)
    )
    deltas_df = compute_port_deltas(polls_df).join(state_df, PORT_POLL_KEY, "left_anti")
    warehouse.store(PORT_CHANGES, deltas_df)
    warehouse.store(LAST_POLLS, get_latest_snapshot(polls_df, SWITCH_KEY))


@job
def stream_port_deltas(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_files_per_batch: int | None = None,
    poll_interval: timedelta | None = None,
) -> DataFrame:
    """Compute switch-port counter deltas as polls arrive, keeping each switch's previous poll as state.

    A poll is dropped if its first row arrives after a newer poll of the same switch. A poll may span multiple files.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    readings_df = Landing(spark, landing_dir).stream(
        "san_port_counters", max_files_per_batch
    )
    run_stream(readings_df, warehouse, PORT_CHANGES.name, load_polls, poll_interval)
    return PORT_CHANGES.read(warehouse).select(DELTA_COLUMNS)
