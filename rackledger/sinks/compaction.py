"""Compaction of a series table's closed date partitions: deduplicate rows and merge small files."""

import logging
import math
from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.folders import size_in_bytes
from rackledger.functions.times import DAY
from rackledger.operators.latest import drop_later_arrivals
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.partitioning import repartition_by_key_range
from rackledger.operators.reshape import create_empty_df, union_with_tag
from rackledger.sinks.days import DATE_COLUMN
from rackledger.sinks.exports import JsonExport
from rackledger.sinks.tables import SeriesTable, is_on_or_before
from rackledger.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

# A previously sorted partition of at least this size is copied rather than re-sorted when it receives new rows.
LARGE_DAY_BYTES = 2 * 2**20
# Approximate Parquet output size of one sorted 64 MB task.
TARGET_FILE_BYTES = 16 * 2**20
# Key columns are narrower than the full row, and both sides of a comparison share the same key.
_KEY_SIZE_RATIO = 0.25


class MissingKeysError(RuntimeError):
    """Raised when a rewritten partition is missing keys from the original, which is left in place."""


def get_compaction_log(table: SeriesTable) -> JsonExport:
    """Return the export that records the statistics of each compaction of ``table``."""
    return JsonExport(f"{table.name}_compaction_log")


def compact(
    warehouse: Warehouse,
    table: SeriesTable,
    natural_key: Sequence[str],
    first_open_day: date,
) -> list[dict]:
    """Compact each unexpired partition before ``first_open_day`` that has new rows since its last compaction.

    Each partition keeps one unmodified row per ``natural_key``: the first visible row, ordered by the table's keys. Rows
    with a null in the natural key are deduplicated only against their own copies. The new files are read back and checked
    for missing keys before all partitions are swapped atomically. A run that fails before the swap has no effect.

    Returns and logs each partition's row and file counts, before and after.
    """
    partitions = table.folders(warehouse)
    horizon = table.horizon(warehouse)
    closed_paths = {
        day: path
        for day, path in partitions.current().items()
        if is_on_or_before(day, first_open_day - DAY)
    }
    file_counts = {
        day: len(partitions.file_names(closed_paths[day]))
        for day in closed_paths
        if not (horizon and horizon.is_past(day))
    }
    compacted_file_counts = {
        day: rewrite.files for day, rewrite in partitions.rewrites().items()
    }
    if not (
        days_to_compact := sorted(
            day
            for day in file_counts
            if file_counts[day] > compacted_file_counts.get(day, 0)
        )
    ):
        return []

    sort_columns = list(dict.fromkeys([DATE_COLUMN, table.time, *natural_key]))
    key = [name for name in sort_columns if name in (DATE_COLUMN, *natural_key)]
    sizes = {
        day: size_in_bytes(warehouse.spark, closed_paths[day])
        for day in days_to_compact
        if day in compacted_file_counts
    }
    large_partitions = {
        day: _compact_partition(warehouse, table, key, day, size)
        for day, size in sizes.items()
        if size >= LARGE_DAY_BYTES
    }
    # A single shuffle co-locates duplicates and yields evenly sized files. Sorting enables data skipping by time.
    repartitioned_df = table.settled(
        warehouse, [day for day in days_to_compact if day not in large_partitions]
    ).repartitionByRange(*key)
    deduplicated_df = drop_later_arrivals(
        repartitioned_df, key, [*table.keys, *table.origin]
    )
    with partitions.rewrite(
        deduplicated_df.sortWithinPartitions(*sort_columns),
        days_to_compact,
        large_partitions,
    ) as staged_df:
        row_counts = _validate_and_count_rows(
            table.on_disk(warehouse, days_to_compact).select(key), staged_df.select(key)
        )
    _clear_key_conflicts(warehouse, table, days_to_compact)

    rewrites = partitions.rewrites()
    entries = [
        {
            "day": day,
            **row_counts[day],
            "files_before": file_counts[day],
            "files_after": rewrites[day].files,
        }
        for day in days_to_compact
    ]
    for entry in entries:
        log.info(
            "%s on %s: %d rows are now %d, and %d files are now %d",
            table.name,
            *entry.values(),
        )
    warehouse.store(
        get_compaction_log(table),
        warehouse.spark.createDataFrame(pa.Table.from_pylist(entries)).coalesce(1),
    )
    return entries


def _compact_partition(
    warehouse: Warehouse, table: SeriesTable, key: Sequence[str], day: str, size: int
) -> DataFrame:
    """Deduplicate one partition and coalesce it according to its ``size``. Only keys and duplicate rows are shuffled."""
    df = table.settled(warehouse, [day])
    key_struct = F.struct(*key)
    key_counts_df = (
        repartition_by_key_range(df.select(*key), key, 2 * _KEY_SIZE_RATIO)
        .groupBy(*key)
        .count()
    )
    duplicate_keys_df = broadcast_if_small(
        key_counts_df.where("count > 1").select(key_struct.alias("_key"))
    )
    unique_df, duplicates_df = (
        df.join(duplicate_keys_df, key_struct == F.col("_key"), how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated_df = unique_df.unionByName(
        drop_later_arrivals(duplicates_df, key, [*table.keys, *table.origin])
    )
    return deduplicated_df.coalesce(math.ceil(size / TARGET_FILE_BYTES))


def _validate_and_count_rows(
    before: DataFrame, after: DataFrame
) -> dict[str, dict[str, int]]:
    """Return both sides' row counts per day, raising ``MissingKeysError`` if ``after`` lacks a key from ``before``."""
    sides = {"rows_before": before, "rows_after": after}
    daily_counts = (
        repartition_by_key_range(
            union_with_tag(sides, "_side"), before.columns, _KEY_SIZE_RATIO
        )
        .groupBy(before.columns)
        .agg(*(F.count_if(F.col("_side") == side).alias(side) for side in sides))
        .groupBy(F.col(DATE_COLUMN).cast("string").alias("day"))
        .agg(
            *(F.sum(side).alias(side) for side in sides),
            F.count_if(F.col("rows_after") == 0).alias("lost"),
        )
        .collect()
    )
    if missing_key_counts := {row.day: row.lost for row in daily_counts if row.lost}:
        raise MissingKeysError(f"keys missing by day: {missing_key_counts}")
    return {row.day: {side: row[side] for side in sides} for row in daily_counts}


def _clear_key_conflicts(
    warehouse: Warehouse, table: SeriesTable, days: Sequence[str]
) -> None:
    """Clear the key conflicts of compacted partitions, which have one row per key and need no deduplication on read."""
    conflicts_table = table.contested_keys
    if table.time in table.keys and (
        resolved_partitions := conflicts_table.folders(warehouse).current(days)
    ):
        with conflicts_table.folders(warehouse).rewrite(
            create_empty_df(warehouse.spark, conflicts_table.schema(warehouse)),
            resolved_partitions,
        ):
            pass
