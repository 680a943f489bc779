"""Series tables that maintain a small secondary index, so lookups avoid scanning the full history.

The index is updated after the data is written, so it never references missing rows. If a load fails between the two
writes, the next load indexes the affected days first.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.operators.deltas import with_previous_poll_time
from rackledger.operators.merge import find_new_rows
from rackledger.sinks.days import Span, to_partition_date, pending_days
from rackledger.sinks.parts import PartitionedTable
from rackledger.sinks.tables import InventoryTable, SeriesTable
from rackledger.sinks.warehouse import Warehouse


class IndexedSeries(SeriesTable, ABC):
    """Base class for series tables that maintain an ``index``."""

    @property
    @abstractmethod
    def index(self) -> PartitionedTable:
        """The index table. Writes to it must be idempotent."""

    def write(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Append the rows that are not stored yet and update the index."""
        if self.schema(warehouse) is not None:
            self.catch_up(warehouse)
        super().write(warehouse, rows)
        self.catch_up(warehouse)

    def catch_up(self, warehouse: Warehouse) -> None:
        """Backfill the index for the days of an interrupted load, or for the whole table if no index exists yet."""
        if not self.index.exists(warehouse):
            self._index(warehouse, self.on_disk(warehouse))
        with pending_days(warehouse, self.index.name) as unindexed_days:
            if unindexed_days:
                self._index(warehouse, self.on_disk(warehouse, unindexed_days))

    def _add(self, warehouse: Warehouse, batch: DataFrame, span: Span) -> None:
        with pending_days(warehouse, self.index.name, span.days):
            super()._add(warehouse, batch, span)
            self._index(warehouse, batch)

    def _index(self, warehouse: Warehouse, rows: DataFrame) -> None:
        warehouse.store(self.index, rows)


@dataclass(frozen=True, eq=False)
class PollIndex(PartitionedTable):
    """An index of poll timestamps with one row per ``source`` and ``day``, partitioned by month.

    Each row holds the day's sorted ``polls`` array plus separate ``first_poll`` and ``last_poll`` columns. Only those
    two bounds are read for days outside the queried range.
    """

    source: Sequence[str]
    time: str

    def write(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Merge the poll timestamps of ``rows`` into the index, rewriting only the affected months."""
        snapshot = self.current(warehouse)
        polls_df = rows.select(*self.source, self.time).dropna()
        months = ()
        if snapshot.schema is not None:
            if not (months := _get_months(Span.of(polls_df, self.time).days)):
                return
            polls_df = polls_df.union(
                snapshot.read(months).select(*self.source, F.explode("polls"))
            )
        polls_by_day = polls_df.distinct().groupBy(
            *self.source, to_partition_date(self.time).alias("day")
        )
        aggregations = {
            "first_poll": F.min,
            "last_poll": F.max,
            "polls": lambda col: F.sort_array(F.collect_list(col)),
        }
        index_df = polls_by_day.agg(
            *(
                agg_func(self.time).alias(name)
                for name, agg_func in aggregations.items()
            )
        )
        snapshot.publish(index_df, F.expr("left(day, length(day) - 3)"), dropped=months)

    def polls(self, warehouse: Warehouse) -> DataFrame:
        """Return one row per source and poll timestamp."""
        return self.read(warehouse).select(
            *self.source, F.explode("polls").alias(self.time)
        )

    def newest(self, warehouse: Warehouse, scope: Sequence[str]) -> DataFrame:
        """Return the latest poll timestamp grouped by ``scope``, which may be all, some or none of the source columns."""
        return (
            self.read(warehouse)
            .groupBy(*scope)
            .agg(F.max("last_poll").alias(self.time))
        )

    def around(self, warehouse: Warehouse, polls_df: DataFrame) -> DataFrame:
        """Return the given distinct polls, stored or not, along with each one's previous and next poll for its source."""
        snapshot = self.current(warehouse)
        poll_keys = [*self.source, self.time]
        days = Span.of(polls_df, self.time).days
        same_day_df = snapshot.read(_get_months(days)).where(
            F.col("day").isin(sorted(days))
        )
        bounds_df = snapshot.read().select(
            *self.source, F.explode(F.array("first_poll", "last_poll"))
        )
        candidates_df = (
            polls_df.select(poll_keys)
            .union(same_day_df.select(*self.source, F.explode("polls")))
            .union(bounds_df)
        )
        lagged_df = with_previous_poll_time(
            candidates_df.join(polls_df, list(self.source), "left_semi"),
            self.source,
            self.time,
        )
        pair = F.array("previous_time", self.time)
        pairs_df = lagged_df.select(
            *self.source, pair.alias("pair"), F.explode(pair).alias(self.time)
        )
        return (
            pairs_df.join(polls_df, poll_keys)
            .select(*self.source, F.explode("pair").alias(self.time))
            .dropna()
            .distinct()
        )


def _get_months(days: Collection[str]) -> set[str]:
    return {day[:-3] for day in days}


@dataclass(frozen=True, eq=False, kw_only=True)
class PolledSeries(IndexedSeries):
    """A series table that indexes poll timestamps per ``source`` for looking up the latest or adjacent polls."""

    source: Sequence[str]

    @property
    def index(self) -> PollIndex:
        return get_poll_index(self.name, self.source, self.time)


def get_poll_index(
    table_name: str, source_columns: Sequence[str], time_column: str
) -> PollIndex:
    """Return the poll index of the named table, which is expected to be a ``PolledSeries``."""
    return PollIndex(f"{table_name}_poll_index", source_columns, time_column)


class KeyedSeries(IndexedSeries):
    """A series table with a bucketed key index, for keys that exclude the timestamp and so may be in any partition.

    A load checks for existing keys by reading the matching index buckets instead of the table itself. Rows with a null
    key column are deduplicated by ``origin``, which must include the timestamp.
    """

    @property
    def index(self) -> InventoryTable:
        return InventoryTable(f"{self.name}_keys", self.keys, version=[self.time])

    def _unseen(self, warehouse: Warehouse, batch: DataFrame, span: Span) -> DataFrame:
        has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in self.keys))
        existing_df = self._within(warehouse, span).where(has_null_key)
        new_null_key_df = find_new_rows(
            batch.where(has_null_key), existing_df, self.keys, self.origin
        )
        return new_null_key_df.union(self._with_new_key(warehouse, batch))

    def _index(self, warehouse: Warehouse, rows: DataFrame) -> None:
        super()._index(
            warehouse, self._with_new_key(warehouse, rows.select(*self.keys, self.time))
        )

    def _with_new_key(self, warehouse: Warehouse, rows: DataFrame) -> DataFrame:
        keyed_df = rows.dropna(subset=list(self.keys))
        return (
            find_new_rows(keyed_df, self.index.near(warehouse, keyed_df), self.keys)
            if self.index.exists(warehouse)
            else keyed_df
        )
