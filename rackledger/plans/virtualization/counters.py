"""Performance counter series: their samples, and statistics per series and per instance.

A series is the values of one counter of one host or VM in one poll. Its *instance* is a device, ``*`` for all
devices, or ``''`` for the entity as a whole. Its *samples* are its non-null values. A *scaled* value is in the
counter's natural unit; raw percentages, for example, arrive in hundredths.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import total
from rackledger.functions.text import fill_null
from rackledger.functions.times import QUARTER_HOUR, shift_time
from rackledger.jobs import job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.operators.partitioning import spread, repartition_by_key_range
from rackledger.session import checkpointed
from rackledger.sources.landing import Landing

ENTITY_POLL_KEY = ["vcenter_uuid", "entity_moid", "collection_timestamp"]
SERIES_KEY = [*ENTITY_POLL_KEY, "series_no"]
STATISTIC_COLUMNS = [
    "sample_count",
    "value_avg",
    "value_min",
    "value_max",
    "value_first",
    "value_last",
]
WINDOW_COLUMNS = ["window_start", "window_end", "window_seconds"]

AGGREGATE_INSTANCE = ""
ALL_DEVICES = "*"
DEFAULT_INTERVAL_SECONDS = 300
# The time window for which each poll requests samples.
POLL_WINDOW = QUARTER_HOUR

CPU_USAGE = "cpu.usage.average"
CPU_UTILIZATION = "cpu.utilization.average"
MEMORY_USAGE = "mem.usage.average"
DISK_READ = "disk.read.average"
DISK_WRITE = "disk.write.average"
DEVICE_LATENCY = "disk.deviceLatency.average"
KERNEL_LATENCY = "disk.kernelLatency.average"
NET_USAGE = "net.usage.average"
POWER = "power.power.average"
POWER_CAP = "power.powerCap.average"
ENERGY = "power.energy.summation"


@dataclass(frozen=True)
class CounterSeries:
    """Raw series together with the catalog of counter names and scale factors."""

    rows: DataFrame
    catalog: DataFrame
    has_repeats: bool = True

    @classmethod
    def from_tables(
        cls, perf_series: DataFrame, perf_counters: DataFrame
    ) -> "CounterSeries":
        """Create an instance from the series and counter landing tables."""
        percent_divisor = F.when(F.col("unit_key") == "percent", 100.0).otherwise(1.0)
        catalog = perf_counters.select(
            "counter_id",
            F.concat_ws(".", "counter_group", "short_name", "rollup_type").alias(
                "counter_name"
            ),
            "counter_group",
            "unit_key",
            (fill_null(F.nullifzero("unit_scale"), 1) * percent_divisor).alias(
                "divisor"
            ),
        )
        return cls(
            perf_series.fillna(AGGREGATE_INSTANCE, "instance").drop("landed_at"),
            broadcast_if_small(catalog),
        )

    @classmethod
    def landed(cls, landing: Landing) -> "CounterSeries":
        """Read all series in the landing area."""
        return cls.from_tables(
            landing.table("perf_series"), landing.table("perf_counters")
        )

    @classmethod
    def newest(cls, landing: Landing) -> "CounterSeries":
        """Read the series from each vCenter's latest poll."""
        return cls.from_tables(
            landing.newest("perf_series"), landing.table("perf_counters")
        )

    def where(self, condition: Column) -> "CounterSeries":
        """Filter the series by a condition on their own columns."""
        return replace(self, rows=self.rows.where(condition))

    def where_counter(self, condition: Column) -> "CounterSeries":
        """Filter the series by a condition on the counter catalog."""
        return replace(
            self,
            rows=self.rows.join(
                self.catalog.where(condition), "counter_id", "left_semi"
            ),
        )

    def of(self, entity_type: str, *counter_names: str) -> "CounterSeries":
        """Filter the series by entity type (host or VM) and, optionally, by counter name."""
        filtered = self.where(F.col("entity_type") == entity_type)
        return (
            filtered.where_counter(F.col("counter_name").isin(*counter_names))
            if counter_names
            else filtered
        )

    def split_by_poll(
        self, entities: DataFrame, entity_type: str
    ) -> tuple["CounterSeries", "CounterSeries"]:
        """Eagerly deduplicate host or VM series and split them into those with and without a poll in ``entities``."""
        poll_keys = (
            entities.withColumnRenamed(f"{entity_type}_moid", "entity_moid")
            .select(ENTITY_POLL_KEY)
            .distinct()
        )
        # Deduplication and the join share one shuffle.
        deduped = spread(self.of(entity_type).rows, ENTITY_POLL_KEY).distinct()
        flagged = checkpointed(
            deduped.join(
                poll_keys.withColumn("is_polled", F.lit(True)), ENTITY_POLL_KEY, "left"
            )
        )
        splits = (
            flagged.where(condition).drop("is_polled")
            for condition in ("is_polled", "is_polled IS NULL")
        )
        return tuple(replace(self, rows=df, has_repeats=False) for df in splits)

    def by_poll(self) -> "CounterSeries":
        """Repartition the series by entity and poll into partitions of bounded size."""
        return replace(self, rows=spread(self.rows, ENTITY_POLL_KEY))

    def by_counter(self) -> "CounterSeries":
        """Range-partition and deduplicate the series, so each task holds sketches for few vCenters, counters and days."""
        range_keys = [
            "vcenter_uuid",
            "counter_id",
            "collection_timestamp",
            "entity_moid",
        ]
        return replace(
            self,
            rows=repartition_by_key_range(self.rows, range_keys).distinct(),
            has_repeats=False,
        )

    def samples(self) -> DataFrame:
        """Return one row per sample, with its timestamp and its counter's catalog entry."""
        # Shuffle first so that a scan task does not hold every series from its files in memory to deduplicate them.
        deduped = (
            spread(self.rows, ENTITY_POLL_KEY).distinct()
            if self.has_repeats
            else self.rows
        )
        return explode_samples(self._named(deduped))

    def summaries(self, scaled: bool = False) -> DataFrame:
        """Return one row of statistics per non-empty series."""
        summaries = self._named(self._per_series())
        if scaled:
            value_columns = [
                "value_sum",
                "value_min",
                "value_max",
                "value_first",
                "value_last",
            ]
            summaries = summaries.withColumns(
                {name: F.col(name) / F.col("divisor") for name in value_columns}
            )
        return _with_mean(summaries)

    def window_stats(self) -> DataFrame:
        """Return one row of unscaled statistics per entity, poll, counter id and instance that has samples."""
        return self._named(_aggregate_series(self._per_series(), "counter_id"))

    def window_partials(self) -> DataFrame:
        """Return the groups of ``window_stats`` with their per-series statistics left unmerged in ``partials``."""
        partial = F.struct(
            "series_no",
            "window_start",
            "sample_count",
            "value_sum",
            *STATISTIC_COLUMNS[2:],
        )
        grouped = self._per_series().groupBy(*ENTITY_POLL_KEY, "counter_id", "instance")
        return self._named(grouped.agg(F.collect_list(partial).alias("partials")))

    def instance_stats(self) -> DataFrame:
        """Like ``window_stats``, but grouped by counter name, which may map to several ids."""
        return _aggregate_series(self.summaries(), "counter_name")

    def _per_series(self) -> DataFrame:
        non_empty = self.rows.where(F.array_max("sample_values").isNotNull())
        series = non_empty.select(
            *SERIES_KEY, "counter_id", "instance", "window_start", "sample_values"
        )
        # Deduplication, series aggregation and the pivot to one row per entity share one shuffle. A typical sample array
        # is no larger than its summary, so it is summarized after the shuffle, across all tasks and without duplicates.
        deduped = (
            spread(series, ENTITY_POLL_KEY).distinct() if self.has_repeats else series
        )
        return with_sample_summary(deduped).drop("sample_values")

    def _named(self, df: DataFrame) -> DataFrame:
        fallbacks = {
            "counter_name": F.coalesce(
                "counter_name", F.concat(F.lit("counter_"), "counter_id")
            ),
            "unit_key": fill_null("unit_key", "unknown"),
        }
        return df.join(self.catalog, "counter_id", "left").withColumns(fallbacks)


def with_sample_summary(series: DataFrame) -> DataFrame:
    """Add each series' ``sample_count`` and the sum, min, max, first and last of its samples."""
    summary = {
        "sample_count": F.zeroifnull(F.array_size("samples")).cast("bigint"),
        "value_sum": total("samples"),
        "value_min": F.array_min("samples"),
        "value_max": F.array_max("samples"),
        "value_first": F.get("samples", 0),
        "value_last": F.try_element_at("samples", F.lit(-1)),
    }
    return (
        series.withColumn("samples", F.array_compact("sample_values"))
        .withColumns(summary)
        .drop("samples")
    )


def with_window_bounds(stats: DataFrame) -> DataFrame:
    """Add ``window_end`` and ``window_seconds`` for the poll window beginning at ``window_start``."""
    seconds = F.lit(int(POLL_WINDOW.total_seconds()))
    return stats.withColumns(
        {
            "window_end": shift_time("window_start", POLL_WINDOW),
            "window_seconds": seconds,
        }
    )


def merge_partial_aggregates(windows: DataFrame) -> DataFrame:
    """Compute the window bounds and ``STATISTIC_COLUMNS`` from ``partials``, which must be in series order."""
    statistics = {
        "window_start": F.array_min("partials.window_start"),
        "sample_count": total("partials.sample_count"),
        "value_sum": total("partials.value_sum"),
        "value_min": F.array_min("partials.value_min"),
        "value_max": F.array_max("partials.value_max"),
        "value_first": F.element_at("partials.value_first", 1),
        "value_last": F.element_at("partials.value_last", -1),
    }
    return with_window_bounds(_with_mean(windows.withColumns(statistics)))


def explode_samples(series: DataFrame) -> DataFrame:
    """Explode ``sample_values`` into one row per sample, with ``sample_no``, ``value`` and ``sample_timestamp``."""
    interval_micros = (
        fill_null("interval_seconds", DEFAULT_INTERVAL_SECONDS).cast("bigint")
        * 1_000_000
    )
    sample_timestamp = F.timestamp_micros(
        F.unix_micros("window_start") + F.col("sample_no") * interval_micros
    )
    return (
        series.select("*", F.posexplode("sample_values").alias("sample_no", "value"))
        .where("value IS NOT NULL")
        .withColumn("sample_timestamp", sample_timestamp)
        .drop("sample_values")
    )


def _aggregate_series(summaries: DataFrame, counter_column: str) -> DataFrame:
    aggregated = summaries.groupBy(*ENTITY_POLL_KEY, counter_column, "instance").agg(
        F.min("window_start").alias("window_start"),
        F.sum("sample_count").alias("sample_count"),
        F.sum("value_sum").alias("value_sum"),
        F.min("value_min").alias("value_min"),
        F.max("value_max").alias("value_max"),
        F.min_by("value_first", "series_no").alias("value_first"),
        F.max_by("value_last", "series_no").alias("value_last"),
    )
    return _with_mean(aggregated)


def _with_mean(stats: DataFrame) -> DataFrame:
    return stats.withColumn("value_avg", F.col("value_sum") / F.col("sample_count"))


def pivot_by_entity(
    stats: DataFrame, entity_type: str, columns: dict[str, Column]
) -> DataFrame:
    """Pivot statistics to one row per poll and ``<entity_type>_moid``, using the given aggregate expressions."""
    pivoted = stats.groupBy(ENTITY_POLL_KEY).agg(
        *(column.alias(name) for name, column in columns.items())
    )
    return pivoted.withColumnRenamed("entity_moid", f"{entity_type}_moid")


# The three ways reports aggregate a counter's series into a single ``avg``, ``min`` or ``max``.


def combined_statistic(
    counter_name: str, statistic: str, instance: str | None = None
) -> Column:
    """Aggregate the statistic over all of the counter's samples, optionally restricted to one instance."""
    predicate = f"counter_name = '{counter_name}'" + (
        "" if instance is None else f" AND instance = '{instance}'"
    )
    if statistic == "avg":
        return F.expr(
            f"sum(IF({predicate}, value_sum, NULL)) / sum(IF({predicate}, sample_count, NULL))"
        )
    return F.expr(f"{statistic}(IF({predicate}, value_{statistic}, NULL))")


def busiest(counter_name: str, statistic: str) -> Column:
    """Aggregate instance statistics to the maximum of the statistic across the counter's instances."""
    return F.expr(f"max(IF(counter_name = '{counter_name}', value_{statistic}, NULL))")


def last_series_statistic(counter_name: str, statistic: str) -> Column:
    """Aggregate series summaries to the statistic of the counter's last series in the response."""
    return F.expr(
        f"max_by(value_{statistic}, IF(counter_name = '{counter_name}', series_no, NULL))"
    )


def max_instance_mean_fraction(counter_name: str) -> Column:
    """Aggregate to the highest instance mean, as the integers ``total`` and ``samples`` to allow exact comparisons."""
    mean = F.when(F.col("counter_name") == counter_name, F.col("value_avg"))
    return F.struct(
        F.max_by("value_sum", mean).alias("total"),
        F.max_by("sample_count", mean).alias("samples"),
    )


@job
def perf_sample_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Explode counter series into timestamped samples with their counter names."""
    samples = CounterSeries.landed(Landing(spark, landing_dir)).samples()
    return samples.select(
        *SERIES_KEY,
        "sample_no",
        "sample_timestamp",
        "counter_name",
        "unit_key",
        "instance",
        "value",
    )


@job
def perf_window_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize each poll's samples per entity, counter and instance."""
    stats = CounterSeries.landed(Landing(spark, landing_dir)).window_stats()
    return stats.select(
        *ENTITY_POLL_KEY, "counter_id", "instance", "counter_name", *STATISTIC_COLUMNS
    )
