"""Convert cumulative switch-port counters to deltas between consecutive polls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import size_or_zero
from rackledger.functions.text import fill_null
from rackledger.functions.times import utc_date
from rackledger.functions.units import rounded_ratio
from rackledger.jobs import job
from rackledger.operators.deltas import with_previous_counters
from rackledger.session import checkpointed
from rackledger.sinks.indexed import PolledSeries
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import SAN_COUNTERS, Landing

SWITCH_KEY = ["switch_host"]
SWITCH_POLL_KEY = ["switch_host", "collection_timestamp"]
PORT_POLL_KEY = ["switch_host", "port_name", "collection_timestamp"]
READING_COLUMNS = [*PORT_POLL_KEY, *SAN_COUNTERS]
DELTA_COLUMNS = [
    *PORT_POLL_KEY,
    "time_difference_seconds",
    *(f"{counter}_delta" for counter in SAN_COUNTERS),
]

# Deduplication order for a reading: prefer the row with the closer previous poll, then the one whose port was in it.
PAIRING_COLUMNS = ["poll_gap_micros", "is_unpaired"]

PORT_STATISTICS = PolledSeries(
    "san_port_statistics",
    PORT_POLL_KEY,
    "collection_timestamp",
    arrival=PAIRING_COLUMNS,
    source=SWITCH_KEY,
)

_NO_PREVIOUS_POLL_GAP = 2**63 - 1


def pair_with_previous_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add the port's counters from the switch's ``previous`` poll and the elapsed time."""
    deduplicated = readings.select(READING_COLUMNS).dropDuplicates(PORT_POLL_KEY)
    paired = with_previous_counters(
        deduplicated,
        SWITCH_KEY,
        "port_name",
        "collection_timestamp",
        SAN_COUNTERS,
        polls=readings,
    )
    elapsed_micros = F.unix_micros("collection_timestamp") - F.unix_micros(
        "previous_time"
    )
    is_unpaired = F.isnull("previous")
    return paired.withColumns(
        {
            "time_difference_seconds": F.when(is_unpaired, 0.0).otherwise(
                rounded_ratio(elapsed_micros, 1_000_000)
            ),
            "poll_gap_micros": fill_null(elapsed_micros, _NO_PREVIOUS_POLL_GAP),
            "is_unpaired": is_unpaired,
        }
    )


def compute_port_deltas(readings: DataFrame) -> DataFrame:
    """Add the counter deltas and elapsed time since the switch's previous poll to each distinct reading.

    Null counters are treated as 0. A counter that decreased was reset and gets a delta of 0, as do all counters of a
    port that was absent from the previous poll.
    """
    return pair_with_previous_readings(readings).selectExpr(
        *READING_COLUMNS,
        *PAIRING_COLUMNS,
        "time_difference_seconds",
        *(f"{_counter_delta_expr(name)} AS {name}_delta" for name in SAN_COUNTERS),
    )


def _counter_delta_expr(counter: str) -> str:
    delta = f"try_subtract(coalesce({counter}, 0), coalesce(previous.{counter}, 0))"
    return f"IF(previous IS NULL, 0, greatest({delta}, 0))"


def append_readings(
    warehouse: Warehouse, table: PolledSeries, readings: DataFrame
) -> None:
    """Store readings with their deltas. Full and partial polls may arrive in any order.

    A late-arriving reading gives the next stored reading a closer predecessor, so that reading's recomputed row
    supersedes its old one. The table's index is used to read only the adjacent polls.
    """
    readings = readings.select(READING_COLUMNS)
    if table.schema(warehouse) is not None:
        table.catch_up(warehouse)
        adjacent_polls = table.index.around(
            warehouse, checkpointed(readings.select(SWITCH_POLL_KEY).distinct())
        )
        readings = readings.union(
            table.at(warehouse, checkpointed(adjacent_polls)).select(READING_COLUMNS)
        )
    warehouse.store(table, compute_port_deltas(readings))


@job
def san_port_deltas(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append switch-port counters with their deltas, continuing from the last stored poll of each switch."""
    warehouse = Warehouse(spark, warehouse_dir)
    append_readings(
        warehouse,
        PORT_STATISTICS,
        Landing(spark, landing_dir).table("san_port_counters"),
    )
    return PORT_STATISTICS.read(warehouse).select(DELTA_COLUMNS)


@job
def san_port_health_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate traffic and link errors per switch port and UTC day to identify failing links.

    A delta is attributed to the day of the later poll. It is valid only if both polls reported the counter and it did
    not decrease; otherwise the interval is excluded from that counter's total and rate, and is counted as incomplete.
    The peak is the highest mean rate between two polls.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left + right, left, right)

    def compute_rate(numerator: Column, denominator: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(denominator.isNotNull(), numerator)),
            F.sum(F.when(numerator.isNotNull(), denominator)),
        )

    seconds = F.col("time_difference_seconds")
    deltas = {
        c: F.expr(f"IF({c} >= previous.{c}, try_subtract({c}, previous.{c}), NULL)")
        for c in SAN_COUNTERS
    }
    bytes_received = deltas["in_octets"].cast("double")
    bytes_sent = deltas["out_octets"].cast("double")
    frames = deltas["in_frames"].cast("double") + deltas["out_frames"]
    error_counters = [
        name for name in SAN_COUNTERS if not name.endswith(("_octets", "_frames"))
    ]
    return (
        pair_with_previous_readings(
            Landing(spark, landing_dir).table("san_port_counters")
        )
        .where(seconds > 0)
        .groupBy(
            "switch_host",
            "port_name",
            utc_date("collection_timestamp").alias("usage_date"),
        )
        .agg(
            F.count("*").alias("intervals"),
            F.count_if(size_or_zero(F.array(*deltas.values())) < len(deltas)).alias(
                "incomplete_intervals"
            ),
            null_safe_add(
                compute_rate(bytes_received, seconds), compute_rate(bytes_sent, seconds)
            ).alias("avg_bytes_per_second"),
            F.max(null_safe_add(bytes_received, bytes_sent) / seconds).alias(
                "peak_bytes_per_second"
            ),
            *(F.zeroifnull(F.sum(deltas[name])).alias(name) for name in error_counters),
            compute_rate(deltas["crc_errors"] * 1e6, frames).alias(
                "crc_errors_per_million_frames"
            ),
        )
    )
