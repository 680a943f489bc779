"""The three warehouse table types: append-only series, upserted inventories and overwritten snapshots."""

import json
import zlib
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rackledger.folders import list_children, exists, read_text_file, write_text_atomic
from rackledger.functions.times import DAY, utc_date
from rackledger.operators.latest import first_per_key, filter_at_timestamps
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.merge import (
    find_missing_duplicates,
    find_new_rows,
    apply_changes,
    upsert,
)
from rackledger.session import cached
from rackledger.sinks.days import DATE_COLUMN, DatePartitions, Span, to_partition_date
from rackledger.sinks.parts import (
    PART_COLUMN,
    PartitionedTable,
    Parts,
    TableNotFoundError,
    merge_schemas,
)
from rackledger.sinks.warehouse import Warehouse

# Orders the revisions of a key in tables whose rows get revised. Counts down from 0 and is hidden from readers.
REVISION_COLUMN = "_revision"

INITIAL_BUCKET_COUNT = 8
MAX_BUCKET_BYTES = 128 * 2**20
# A batch is appended to the inventory table's backlog if the buckets it affects exceed this total size.
MAX_REWRITE_BYTES = 4 * MAX_BUCKET_BYTES
# The backlog is merged into the buckets once it reaches this fraction of their size, or this many batches.
BACKLOG_SHARE, BACKLOG_BATCHES = 0.1, 100

_BACKLOG_PART = "backlog"
_SCHEMA_MARKER_PREFIX = "_schema_"
_CUTOFF_MARKER_PREFIX = "_kept_from_"
_CUTOFF_FORMAT = "%Y%m%dT%H%M%S.%fZ"
_ARCHIVED_MARKER_PREFIX = "_has_all_of_"


def _read_table_metadata(warehouse: Warehouse, name: str) -> dict | None:
    """Read the most recently stored definition and schema of a series table, or return None if there are none."""
    markers = list_children(
        warehouse.spark, warehouse.path(name), f"{_SCHEMA_MARKER_PREFIX}*"
    )
    return (
        json.loads(
            read_text_file(warehouse.spark, warehouse.path(f"{name}/{markers[-1]}"))
        )
        if markers
        else None
    )


class RetentionCutoff(NamedTuple):
    """The timestamp before which a series table's rows have expired, and the name of their archive, if any."""

    cutoff: datetime
    archive: str

    def is_past(self, day: str) -> bool:
        """Return whether the entire day has expired."""
        return is_on_or_before(day, self.cutoff.date() - DAY)


@dataclass(frozen=True, eq=False)
class SeriesTable:
    """An append-only table partitioned by UTC date. Existing rows take precedence, so loads are idempotent.

    Supports schema evolution: a batch's new columns are added to the table schema and read as null for older rows.

    Attributes:
        keys: The columns that identify a row. If they include ``time``, only the batch's time range is scanned for
            existing keys. Otherwise the whole table is scanned; use ``KeyedSeries`` to avoid that.
        time: The timestamp column that determines a row's partition.
        origin: Fallback deduplication columns for rows with a null key column; see ``find_new_rows``.
        arrival: Arrival-order columns for batches that may be loaded out of order. A row that arrived before the
            stored one is also appended and supersedes it on read. These conflicting keys are tracked in a side table,
            so reads only need to deduplicate their rows.
        keeps_repeats: Whether to retain duplicates, which must be exact copies. Until a partition is compacted, it
            stores the highest number of copies seen in any single batch. If false, keys must be unique within a batch.
        file_format: ``parquet`` or ``json``.
    """

    name: str
    keys: Sequence[str]
    time: str
    origin: Sequence[str] = ()
    arrival: Sequence[str] = ()
    keeps_repeats: bool = False
    file_format: str = "parquet"

    def write(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Append the rows that are not stored yet."""
        batch = rows.withColumn(DATE_COLUMN, utc_date(self.time))
        if self._admit_columns(warehouse, batch):
            self.folders(warehouse).append(batch)
            return
        with cached(batch):
            self._add(warehouse, batch, Span.of(batch, self.time))

    def read(
        self,
        warehouse: Warehouse,
        include_expired: bool = False,
        days: Collection[str] | None = None,
    ) -> DataFrame:
        """Read all or the given ``days`` with their ``collection_date``, optionally including expired rows on disk."""
        df = self.settled(warehouse, days).drop(REVISION_COLUMN)
        if include_expired or not (retention := self.horizon(warehouse)):
            return df
        date_col = F.col(DATE_COLUMN)
        time_col = F.col(self.time)
        return df.where(
            (date_col >= retention.cutoff.date()) | date_col.isNull()
        ).where((time_col >= retention.cutoff) | time_col.isNull())

    def at(self, warehouse: Warehouse, timestamps_df: DataFrame) -> DataFrame:
        """Read the rows at the given distinct timestamps, listing only their partitions; see ``filter_at_timestamps``."""
        return filter_at_timestamps(
            self.read(warehouse, days=Span.of(timestamps_df, self.time).days),
            timestamps_df,
            self.time,
        )

    def on_disk(
        self, warehouse: Warehouse, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read every stored row for all or the given ``days``, including expired and superseded rows."""
        if (schema := self.schema(warehouse)) is None:
            raise TableNotFoundError(warehouse.path(self.name))
        return self.folders(warehouse).scan(schema, days)

    def settled(
        self, warehouse: Warehouse, days: Collection[str] | None = None
    ) -> DataFrame:
        """Return the ``on_disk`` rows, excluding those that have been superseded."""
        df = self.on_disk(warehouse, days)
        conflict_days = days if self.time in self.keys else None
        if not self.arrival or not self.contested_keys.folders(warehouse).current(
            conflict_days
        ):
            return df
        key = F.struct(*self.keys)
        conflict_keys_df = broadcast_if_small(
            self.contested_keys.on_disk(warehouse, conflict_days).select(
                key.alias("_key")
            )
        )
        resolved_df = first_per_key(
            df.join(conflict_keys_df, key == F.col("_key"), "left_semi"),
            self.keys,
            self.arrival,
        )
        return df.join(conflict_keys_df, key == F.col("_key"), "left_anti").unionByName(
            resolved_df
        )

    def without_stored(
        self, warehouse: Warehouse, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Anti-join ``rows`` against the table on ``keys``, a subset of the table's keys that must include ``time``."""
        if self.schema(warehouse) is None:
            return rows
        existing_df = self._within(warehouse, Span.of(rows, self.time))
        return rows.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")

    def unarchived_days(
        self, warehouse: Warehouse, archive_name: str, until: date
    ) -> dict[str, str]:
        """Map each day up to ``until`` that may not be fully archived to the marker path to write once it is.

        The marker path includes a checksum of the day's file names, so appending rows invalidates the marker.
        """
        partitions, markers = self.folders(warehouse), {}
        for day, path in partitions.current().items():
            if is_on_or_before(day, until):
                markers[day] = (
                    f"{_ARCHIVED_MARKER_PREFIX}{day}_{zlib.crc32(' '.join(partitions.file_names(path)).encode())}"
                )
        existing_markers = set(
            list_children(
                warehouse.spark,
                warehouse.path(archive_name),
                f"{_ARCHIVED_MARKER_PREFIX}*",
            )
        )
        return {
            day: warehouse.path(f"{archive_name}/{marker}")
            for day, marker in markers.items()
            if marker not in existing_markers
        }

    def schema(self, warehouse: Warehouse) -> StructType | None:
        """Return the merged schema of all loads, or None before the first. Storing it avoids merging file footers."""
        metadata = _read_table_metadata(warehouse, self.name)
        return StructType.fromJson(metadata["schema"]) if metadata else None

    def folders(self, warehouse: Warehouse) -> DatePartitions:
        """Return the table's date partitions."""
        return DatePartitions(
            warehouse.spark, warehouse.path(self.name), self.file_format
        )

    def keep_from(
        self, warehouse: Warehouse, cutoff: datetime, archive_name: str = ""
    ) -> None:
        """Atomically expire the rows before ``cutoff`` without rewriting the retained data.

        If ``archive_name`` is given, an expired partition is eligible for deletion only while it is fully archived.
        """
        marker_path = f"{warehouse.path(self.name)}/{_CUTOFF_MARKER_PREFIX}{cutoff.astimezone(UTC):{_CUTOFF_FORMAT}}"
        if not exists(warehouse.spark, marker_path):
            write_text_atomic(warehouse.spark, marker_path, archive_name)

    def horizon(self, warehouse: Warehouse) -> RetentionCutoff | None:
        """Return the table's latest retention cutoff, if any."""
        if not (
            markers := list_children(
                warehouse.spark, warehouse.path(self.name), f"{_CUTOFF_MARKER_PREFIX}*"
            )
        ):
            return None
        cutoff = datetime.strptime(
            markers[-1], _CUTOFF_MARKER_PREFIX + _CUTOFF_FORMAT
        ).replace(tzinfo=UTC)
        return RetentionCutoff(
            cutoff,
            read_text_file(
                warehouse.spark, warehouse.path(f"{self.name}/{markers[-1]}")
            ),
        )

    @property
    def contested_keys(self) -> "SeriesTable":
        """The side table of keys that may have conflicting rows. Written first, so a failed load exposes no duplicates."""
        return SeriesTable(f"{self.name}_contested_keys", self.keys, self.time)

    def _admit_columns(self, warehouse: Warehouse, batch: DataFrame) -> bool:
        """Add the batch's new columns to the stored schema and return whether the table is new."""
        existing_schema = self.schema(warehouse)
        schema = merge_schemas(self.name, existing_schema, batch.schema)
        if schema != existing_schema:
            table_definition = {
                field.name: getattr(self, field.name) for field in fields(SeriesTable)
            }
            metadata_json = json.dumps(
                {"table": table_definition, "schema": schema.jsonValue()}
            )
            write_text_atomic(
                warehouse.spark,
                warehouse.path(f"{self.name}/{_SCHEMA_MARKER_PREFIX}{len(schema):05d}"),
                metadata_json,
            )
        return existing_schema is None

    def _add(self, warehouse: Warehouse, batch: DataFrame, span: Span) -> None:
        # Compacted partitions are stored separately and need their own write. Each write scans only its own days.
        partitions = self.folders(warehouse)
        compacted_days = span.days.intersection(partitions.rewrites())
        for days in filter(None, (compacted_days, span.days - compacted_days)):
            df = (
                batch
                if days == span.days
                else batch.where(to_partition_date(self.time).isin(sorted(days)))
            )
            partitions.append(
                self._unseen(warehouse, df, span._replace(days=days)), days
            )

    def _unseen(self, warehouse: Warehouse, batch: DataFrame, span: Span) -> DataFrame:
        existing_df = (
            self._within(warehouse, span)
            if self.time in self.keys
            else self.on_disk(warehouse)
        )
        if self.arrival:
            key = F.struct(*self.keys)
            arrival = F.struct(*self.arrival)
            existing_arrivals_df = existing_df.select(
                key.alias("_key"), arrival.alias("_arrival")
            )
            is_earlier = (key == F.col("_key")) & (arrival < F.col("_arrival"))
            self._list_as_contested(
                warehouse, batch.join(existing_arrivals_df, is_earlier, "left_semi")
            )
        if not self.keeps_repeats:
            return find_new_rows(
                batch, existing_df, self.keys, self.origin, self.arrival
            )
        if span.days.issubset(self.folders(warehouse).rewrites()):
            return find_new_rows(batch, existing_df, self.keys)
        return find_missing_duplicates(batch, existing_df, self.keys)

    def _within(self, warehouse: Warehouse, span: Span) -> DataFrame:
        return self.on_disk(warehouse, span.days).where(span.covers(self.time))

    def _list_as_contested(self, warehouse: Warehouse, rows: DataFrame) -> None:
        keys_df = rows.select(*dict.fromkeys([*self.keys, self.time]))
        if not keys_df.isEmpty():
            warehouse.store(self.contested_keys, keys_df)


@dataclass(frozen=True, eq=False)
class SnapshotTable:
    """A table that each write atomically overwrites with a new version. Readers never see a mix of old and new rows.

    Attributes:
        replace_by: If set, overwrite only the groups whose keys appear in the batch and retain all others.
        partition_by: Partition columns within a version. All partitions are published together.
    """

    name: str
    replace_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def write(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Publish a new version."""
        if (
            self.replace_by
            and (existing_df := self.read_if_present(warehouse)) is not None
        ):
            with cached(rows):
                retained_df = existing_df.join(
                    rows.select(*self.replace_by).distinct(),
                    list(self.replace_by),
                    "left_anti",
                )
                self._publish(warehouse, rows.unionByName(retained_df))
        else:
            self._publish(warehouse, rows)

    def read(self, warehouse: Warehouse, version: str | None = None) -> DataFrame:
        """Read the current version, or the version at the given path."""
        df = self.read_if_present(warehouse, version)
        if df is None:
            raise TableNotFoundError(warehouse.path(self.name))
        return df

    def read_if_present(
        self, warehouse: Warehouse, version: str | None = None
    ) -> DataFrame | None:
        """Like ``read``, but return None if the table has not been written yet."""
        versions = warehouse.versions(self.name)
        version = version or versions.current()
        metadata = json.loads(version and versions.note(version) or "{}")
        if "fields" not in metadata:
            return None
        schema = StructType.fromJson(metadata)
        return (
            warehouse.spark.read.schema(schema)
            .parquet(version)
            .selectExpr(*schema.names)
        )

    def _publish(self, warehouse: Warehouse, rows: DataFrame) -> None:
        with warehouse.versions(self.name).publish(
            note=rows.schema.json()
        ) as version_path:
            rows.write.partitionBy(*self.partition_by).parquet(version_path)


@dataclass(frozen=True, eq=False)
class InventoryTable(PartitionedTable):
    """A current-state table with one row per key, into which each batch is merged; see ``upsert``.

    Rows are hash-bucketed by key. A write reads and rewrites only the affected buckets and commits them atomically.
    Once the buckets outgrow ``MAX_BUCKET_BYTES``, the next write redistributes the whole table across more buckets.

    Even a few thousand tickets affect every bucket of a table with billions of rows. To limit write amplification,
    such a batch is appended to a *backlog* that is applied on top of the buckets at read time (merge-on-read). A later
    write merges many batches into the buckets at once, which never changes query results.

    Attributes:
        version: Ordering columns that determine the latest row for a key. The first is the observation timestamp.
        partition_by: Columns to subpartition each bucket by.
    """

    keys: Sequence[str]
    version: Sequence[str]
    partition_by: Sequence[str] = ()

    def write(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Upsert the batch and publish a new version, unless there is nothing to merge."""
        snapshot = self.current(warehouse)
        bucket_count = _compute_bucket_count(snapshot)
        metadata = {"buckets": bucket_count, "keys": self.keys, "version": self.version}

        def upsert_and_publish(
            existing_df: DataFrame | None,
            partition_expr: Column,
            replaced: Collection[str],
        ) -> None:
            snapshot.publish(
                upsert(existing_df, rows, self.keys, self.version),
                partition_expr,
                replaced,
                self.partition_by,
                **metadata,
            )

        if bucket_count != snapshot.facts.get("buckets") or _should_merge_backlog(
            snapshot
        ):
            upsert_and_publish(
                open_table(warehouse, self.name),
                self._bucket(bucket_count),
                snapshot.holders,
            )
            return
        with cached(rows):
            affected_buckets = self._buckets_of(snapshot, rows)
            if (
                len(affected_buckets) * _estimate_bucket_bytes(snapshot)
                > MAX_REWRITE_BYTES
            ):
                upsert_and_publish(None, F.lit(_BACKLOG_PART), ())
            elif affected_buckets:
                upsert_and_publish(
                    snapshot.read(affected_buckets),
                    self._bucket(bucket_count),
                    affected_buckets,
                )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current row for each key."""
        snapshot = self.current(warehouse)
        return self._with_backlog(
            snapshot,
            snapshot.read(snapshot.holders.keys() - {_BACKLOG_PART}),
            F.lit(True),
        )

    def near(self, warehouse: Warehouse, rows: DataFrame) -> DataFrame:
        """Return the current rows of the buckets that the keys of ``rows`` hash to, which include all possible matches."""
        snapshot = self.current(warehouse)
        matching_buckets = self._buckets_of(snapshot, rows)
        bucket_filter = self._bucket(snapshot.facts["buckets"]).isin(
            [int(bucket) for bucket in matching_buckets]
        )
        return self._with_backlog(
            snapshot, snapshot.read(matching_buckets), bucket_filter
        )

    def _with_backlog(
        self, snapshot: Parts, base_df: DataFrame, backlog_filter: Column
    ) -> DataFrame:
        if _BACKLOG_PART not in snapshot.holders:
            return base_df
        return apply_changes(
            base_df,
            snapshot.read([_BACKLOG_PART]).where(backlog_filter),
            self.keys,
            self.version,
        )

    def _buckets_of(self, snapshot: Parts, rows: DataFrame) -> set[str]:
        # Validate the key types, since the same value hashes differently under a different type.
        merge_schemas(self.name, snapshot.schema, rows.select(*self.keys).schema)
        return {
            str(bucket)
            for (bucket,) in rows.select(self._bucket(snapshot.facts["buckets"]))
            .distinct()
            .collect()
        }

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets))


def _estimate_bucket_bytes(snapshot: Parts) -> int:
    """Estimate the bucket size in bytes from a single bucket, assuming all are similar in size."""
    return snapshot.size(
        [partition for partition in snapshot.holders if partition != _BACKLOG_PART][:1]
    )


def _compute_bucket_count(snapshot: Parts) -> int:
    """Return the current bucket count, doubled until the estimated bucket size is below ``MAX_BUCKET_BYTES``."""
    return (
        snapshot.facts.get("buckets", INITIAL_BUCKET_COUNT)
        << (_estimate_bucket_bytes(snapshot) // MAX_BUCKET_BYTES).bit_length()
    )


def _should_merge_backlog(snapshot: Parts) -> bool:
    if _BACKLOG_PART not in snapshot.holders:
        return False
    table_bytes = snapshot.facts["buckets"] * _estimate_bucket_bytes(snapshot)
    return (
        len(snapshot.holders[_BACKLOG_PART]) >= BACKLOG_BATCHES
        or snapshot.size([_BACKLOG_PART]) >= BACKLOG_SHARE * table_bytes
    )


def is_on_or_before(day: str, end_date: date) -> bool:
    """Return whether the partition value ``day`` is a calendar date on or before ``end_date``."""
    return str(date.min) <= day <= str(end_date)


def find_series_table(warehouse: Warehouse, name: str) -> SeriesTable | None:
    """Rebuild a series table from its metadata, which suffices for reads and compaction. Return None if not found."""
    metadata = _read_table_metadata(warehouse, name)
    return metadata and SeriesTable(**metadata["table"])


def open_table(warehouse: Warehouse, name: str) -> DataFrame | None:
    """Read the current rows of a table of any type by name, or return None if no such table exists."""
    if series_table := find_series_table(warehouse, name):
        return series_table.read(warehouse)
    snapshot = PartitionedTable(name).current(warehouse)
    if _BACKLOG_PART in snapshot.holders:
        return InventoryTable(
            name, snapshot.facts["keys"], snapshot.facts["version"]
        ).read(warehouse)
    return (
        SnapshotTable(name).read_if_present(warehouse)
        if snapshot.schema is None
        else snapshot.read()
    )


def disposable_folders(warehouse: Warehouse) -> Iterator[str]:
    """Yield the directories that are safe to delete: expired or rewritten partitions, and replaced versions and buckets.

    Data replaced by a table's latest change is retained for in-flight readers. Expired partitions with unarchived
    late-arriving rows are retained too. Exports are never included, since any version may not have been consumed yet.
    """
    for name in list_children(warehouse.spark, warehouse.root):
        if series_table := find_series_table(warehouse, name):
            yield from _find_obsolete_partitions(warehouse, series_table)
        yield from _find_obsolete_versions(warehouse, name)


def _find_obsolete_partitions(
    warehouse: Warehouse, table: SeriesTable
) -> Iterator[str]:
    partitions = table.folders(warehouse)
    retention = table.horizon(warehouse)
    unarchived_days = ()
    if retention and retention.archive:
        unarchived_days = table.unarchived_days(
            warehouse, retention.archive, retention.cutoff.date()
        )
    replaced_paths = partitions.replaced()
    for path, day in partitions.on_disk().items():
        if path in replaced_paths or (
            retention and retention.is_past(day) and day not in unarchived_days
        ):
            yield path


def _find_obsolete_versions(warehouse: Warehouse, name: str) -> Iterator[str]:
    versions = warehouse.versions(name)
    versions_desc = versions.committed()
    referenced_paths = {
        path
        for version in islice(versions_desc, 2)
        for path in Parts.of(versions, version).folders()
    }
    # Only table versions are committed with metadata, so this filter skips exports.
    for version in filter(versions.note, versions_desc):
        partition_paths = {
            f"{version}/{partition_dir}"
            for partition_dir in list_children(
                warehouse.spark, version, f"{PART_COLUMN}=*"
            )
        }
        yield from (
            sorted(partition_paths - referenced_paths)
            if partition_paths & referenced_paths
            else [version]
        )
