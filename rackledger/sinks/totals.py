"""Running totals that are updated incrementally, without scanning the full history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.session import checkpointed
from rackledger.sinks.days import Span, to_partition_date
from rackledger.sinks.parts import PartitionedTable
from rackledger.sinks.warehouse import Warehouse

_PERIOD, _TOTAL = "period", "total"


@dataclass(frozen=True, eq=False)
class RunningTotals(PartitionedTable):
    """Per-key totals of the ``sums`` columns, with ``time`` and all other columns taken from the key's latest entry.

    An entry holds the values for one key and timestamp, and replaces any existing entry for that pair. Entries are
    partitioned by day, and the totals are stored in a separate partition. A write applies the delta for the affected
    days to the totals and commits both atomically, so it is idempotent and reads no other days. Keys and timestamps
    must not be null.
    """

    keys: Sequence[str]
    time: str
    sums: Sequence[str]

    def write(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Upsert entries, which must be unique per key and timestamp, and update the totals."""
        snapshot = self.current(warehouse)
        entries_df = checkpointed(rows)
        join_keys = [*self.keys, self.time]
        days = ()
        contributions_df = entries_df.withColumn("_is_new", F.lit(True))
        if snapshot.schema is not None:
            days = Span.of(entries_df, self.time).days
            existing_df = snapshot.read(days).drop(_PERIOD)
            retractions_df = existing_df.join(
                entries_df, join_keys, "left_semi"
            ).withColumns({name: -F.col(name) for name in self.sums})
            baseline_df = (
                snapshot.read([_TOTAL]).drop(_PERIOD).unionByName(retractions_df)
            )
            contributions_df = contributions_df.unionByName(
                baseline_df.withColumn("_is_new", F.lit(False))
            )
            entries_df = entries_df.unionByName(
                existing_df.join(entries_df, join_keys, "left_anti")
            )
        attributes = F.struct(
            *(name for name in rows.columns if name not in (*self.keys, *self.sums))
        )
        latest_attributes = F.max_by(attributes, F.struct(self.time, "_is_new")).alias(
            "_newest"
        )
        totals_df = contributions_df.groupBy(*self.keys).agg(
            latest_attributes, *(F.sum(name).alias(name) for name in self.sums)
        )
        totals_df = totals_df.select(
            *self.keys, "_newest.*", *self.sums, F.lit(_TOTAL).alias(_PERIOD)
        )
        entries_df = entries_df.withColumn(_PERIOD, to_partition_date(self.time))
        snapshot.publish(
            entries_df.unionByName(totals_df), F.col(_PERIOD), dropped={*days, _TOTAL}
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current totals for each key."""
        return self.current(warehouse).read([_TOTAL]).drop(_PERIOD)
