"""Date partitions of a series table: those a batch affects, their file layout, and those pending after a failed load.

A partition is identified by its UTC date string, such as ``2025-07-01``.
"""

import json
import secrets
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rackledger.folders import list_children, exists, read_text_file, write_text_atomic
from rackledger.functions.text import fill_null
from rackledger.functions.times import utc_date
from rackledger.operators.reshape import create_empty_df, union_all
from rackledger.sinks.formats import JSON_COMPRESSION, JSON_OPTIONS
from rackledger.sinks.warehouse import Warehouse

DATE_COLUMN = "collection_date"
# Spark's partition value for rows with a null timestamp.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_REWRITE_COLUMN = "_rewrite"
_REWRITE_MARKER_PREFIX = "_days_"
_FINISHED_MARKER = "_FINISHED"


def to_partition_date(time_column: str) -> Column:
    """Convert a timestamp column to its date partition value."""
    return fill_null(utc_date(time_column).cast("string"), NULL_PARTITION)


class Span(NamedTuple):
    """The partition dates of a DataFrame, and its minimum and maximum timestamps in microseconds."""

    days: frozenset[str]
    earliest: int | None
    latest: int | None

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> "Span":
        """Compute the span of ``df``. Collects one row per day to the driver."""
        bounds_df = df.groupBy(utc_date(time_column)).agg(
            F.min(time_column).alias("first"), F.max(time_column).alias("last")
        )
        daily_bounds = bounds_df.select(
            to_partition_date("first"), F.unix_micros("first"), F.unix_micros("last")
        ).collect()
        timestamps = [
            micros
            for _, *bounds in daily_bounds
            for micros in bounds
            if micros is not None
        ]
        return cls(
            frozenset(day for day, _, _ in daily_bounds),
            min(timestamps, default=None),
            max(timestamps, default=None),
        )

    def covers(self, time_column: str) -> Column:
        """Return a predicate matching timestamps that are within the span or null. Scans use it for data skipping."""
        bounds = (
            F.timestamp_micros(F.lit(micros).cast("bigint"))
            for micros in (self.earliest, self.latest)
        )
        return F.col(time_column).between(*bounds) | F.col(time_column).isNull()


@contextmanager
def pending_days(
    warehouse: Warehouse, name: str, days: Collection[str] = ()
) -> Iterator[frozenset[str]]:
    """Track pending partitions for a block that appends rows to ``days`` and then updates the derived table ``name``.

    The days are recorded up front and cleared on success. Yields the days left pending by earlier failures; the block
    must recompute what it needs from their stored rows. An interrupted delivery therefore never has to be reloaded.
    """
    pending_log = warehouse.versions(f"_pending_{name}")
    latest_version = pending_log.current()
    is_finished = latest_version is None or exists(
        warehouse.spark, f"{latest_version}/{_FINISHED_MARKER}"
    )
    unfinished_days = frozenset(
        () if is_finished else json.loads(pending_log.note(latest_version))["days"]
    )
    if not unfinished_days.issuperset(days):
        latest_version = pending_log.upcoming()
        pending_log.commit(
            latest_version, json.dumps({"days": sorted({*unfinished_days, *days})})
        )
    yield unfinished_days
    if unfinished_days or days:
        write_text_atomic(warehouse.spark, f"{latest_version}/{_FINISHED_MARKER}")


class Rewrite(NamedTuple):
    """The sequence number and output file count of a partition's latest rewrite."""

    number: int
    files: int


@dataclass(frozen=True)
class DatePartitions:
    """The partition directories of a series table, one per day.

    Files are never deleted, so a rewritten partition moves to a new directory under ``_rewritten``, which also receives
    later appends. A manifest identifies the active directories and switches all partitions of a rewrite atomically.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def current(self, days: Collection[str] | None = None) -> dict[str, str]:
        """Map each existing partition's date to its active directory, optionally restricted to ``days``."""
        if days is not None and not days:
            return {}
        rewrite_numbers = {
            day: rewrite.number for day, rewrite in self.rewrites().items()
        }
        day_by_path = self.on_disk("*" if days is None else f"{{{','.join(days)}}}")
        return {
            day: path
            for path, day in day_by_path.items()
            if self._number(path) == rewrite_numbers.get(day, 0)
        }

    def on_disk(self, pattern: str = "*") -> dict[str, str]:
        """Map each partition directory, active or not, to its date."""
        globs = f"{DATE_COLUMN}={pattern}", f"_rewritten/*/{DATE_COLUMN}={pattern}"
        names = (
            name
            for glob in globs
            for name in list_children(self.spark, self.path, glob)
        )
        return {f"{self.path}/{name}": name.rpartition("=")[2] for name in names}

    def replaced(self) -> set[str]:
        """Return the directories that were already superseded before the latest rewrite."""
        rewrite_numbers = {
            day: rewrite.number
            for day, rewrite in self.rewrites(before_last=True).items()
        }
        return {
            path
            for path, day in self.on_disk().items()
            if self._number(path) < rewrite_numbers.get(day, 0)
        }

    def file_names(self, partition_path: str) -> list[str]:
        """List the data files in a partition directory."""
        return list_children(self.spark, partition_path, "part-*")

    def rewrites(self, before_last: bool = False) -> dict[str, Rewrite]:
        """Return the rewritten partitions from the latest manifest, or from the previous one if ``before_last``."""
        manifest_names = list_children(
            self.spark, self._rewritten, f"{_REWRITE_MARKER_PREFIX}*"
        )[: -1 if before_last else None]
        manifest = (
            json.loads(
                read_text_file(self.spark, f"{self._rewritten}/{manifest_names[-1]}")
            )
            if manifest_names
            else {}
        )
        return {day: Rewrite(*rewrite) for day, rewrite in manifest.items()}

    def scan(
        self, schema: StructType, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the partitions for ``days``, or all by default. Other partitions are pruned before file listing."""
        if days is None and not self.rewrites():
            return self._read(schema, self.path, [self.path])
        paths_by_base = {}
        for path in self.current(days).values():
            paths_by_base.setdefault(
                self._rewritten if self._number(path) else self.path, []
            ).append(path)
        scans = [
            self._read(schema, base_path, paths).drop(_REWRITE_COLUMN)
            for base_path, paths in paths_by_base.items()
        ]
        return union_all(scans) if scans else create_empty_df(self.spark, schema)

    def append(self, df: DataFrame, days: Collection[str] = ()) -> None:
        """Append ``df``, which must have ``DATE_COLUMN``. ``days`` must list all its dates if any may be rewritten."""
        if rewritten_days := [
            (day, rewrite.number)
            for day, rewrite in self.rewrites().items()
            if day in days
        ]:
            rewrite_numbers = F.create_map(
                *(F.lit(value) for pair in rewritten_days for value in pair)
            )
            rewrite_number = rewrite_numbers[F.col(DATE_COLUMN).cast("string")]
            self._write(
                df.withColumn(_REWRITE_COLUMN, rewrite_number).dropna(
                    subset=_REWRITE_COLUMN
                ),
                self._rewritten,
                _REWRITE_COLUMN,
            )
            if len(rewritten_days) == len(days):
                return
            df = df.where(rewrite_number.isNull())
        self._write(df, self.path)

    @contextmanager
    def rewrite(
        self,
        df: DataFrame,
        days: Collection[str],
        partition_dfs: Mapping[str, DataFrame] | None = None,
    ) -> Iterator[DataFrame]:
        """Stage ``df`` and yield the staged rows as read back. They replace the ``days`` if the block succeeds.

        ``partition_dfs`` holds additional DataFrames by date. Each is written directly to its partition directory,
        avoiding the sort of a partitioned write.
        """
        existing_rewrites = list_children(
            self.spark, self._rewritten, f"{_REWRITE_COLUMN}=*"
        )
        rewrite_number = (
            max((int(name.rpartition("=")[2]) for name in existing_rewrites), default=0)
            + 1
        )
        target_path = f"{self._rewritten}/{_REWRITE_COLUMN}={rewrite_number}"
        self._write(df, target_path)
        for day, partition_df in (partition_dfs or {}).items():
            partition_df.drop(DATE_COLUMN).write.save(
                f"{target_path}/{DATE_COLUMN}={day}", self.file_format, **self._options
            )
        yield self._read(df.schema, target_path, [target_path])
        file_counts = {
            day: len(self.file_names(f"{target_path}/{DATE_COLUMN}={day}"))
            for day in days
        }
        manifest = self.rewrites() | {
            day: Rewrite(rewrite_number, file_counts[day]) for day in days
        }
        write_text_atomic(
            self.spark,
            f"{self._rewritten}/{_REWRITE_MARKER_PREFIX}{rewrite_number:08d}",
            json.dumps(manifest),
        )

    @property
    def _rewritten(self) -> str:
        return f"{self.path}/_rewritten"

    @property
    def _options(self) -> dict[str, str]:
        if self.file_format == "json":
            return {**JSON_OPTIONS, "compression": JSON_COMPRESSION}
        return {"compression": "zstd"}

    def _number(self, partition_path: str) -> int:
        """Return the number of the rewrite that created a partition directory, or 0 for the original directory."""
        parent = partition_path.rpartition("/")[0]
        return 0 if parent == self.path else int(parent.rpartition("=")[2])

    def _read(self, schema: StructType, base_path: str, paths: list[str]) -> DataFrame:
        return self.spark.read.load(
            paths, self.file_format, schema, basePath=base_path, **self._options
        )

    def _write(self, df: DataFrame, path: str, *outer_partition_columns: str) -> None:
        # A unique attempt ID prevents this write from committing leftover task output from a killed write.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        df.write.save(
            path,
            self.file_format,
            "append",
            [*outer_partition_columns, DATE_COLUMN],
            **self._options,
            **attempt_options,
        )
