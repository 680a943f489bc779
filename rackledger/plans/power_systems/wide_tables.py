"""Load measurement lines into wide server, VIOS and LPAR tables, with separate tables for adapters."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import concat_arrays
from rackledger.functions.payload import BOOLEAN, DOUBLE, TEXT
from rackledger.functions.times import QUARTER_HOUR, is_within_lookback
from rackledger.jobs import job
from rackledger.operators.reshape import union_with_tag
from rackledger.session import cached, checkpointed
from rackledger.sinks.tables import SeriesTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sinks.wide_tables import WideTables, collect_metrics, build_metric_map
from rackledger.sources.landing import Landing
from rackledger.sources.measurements import parse_measurement_lines

UNIT_SAMPLE_KEY = ["servername", "unit_name", "sample_time"]
LINE_KEY = ["file_id", "line_no"]

# These measurements have multiple lines per VIOS or LPAR and timestamp, one per adapter.
ADAPTER_MEASUREMENTS = [
    "vios_network_virtual",
    "vios_network_generic",
    "vios_storage_physical",
    "vios_storage_FC",
    "vios_storage_virtual",
    "lpar_storage_vFC",
    "lpar_net_virtual",
]

UNIT_TABLES = WideTables(
    "hmc_wide", ["server", "vios", "lpar"], UNIT_SAMPLE_KEY, "sample_time"
)
ADAPTER_TABLES = WideTables(
    "hmc",
    ADAPTER_MEASUREMENTS,
    ["sample_time", *LINE_KEY],
    "sample_time",
    details=["servername", "unit_name"],
)
REJECTED_LINES = SeriesTable(
    "hmc_rejected_lines", ["landed_at", *LINE_KEY], "landed_at"
)


def filter_recent_lines(lines: DataFrame, lookback: timedelta) -> DataFrame:
    """Return normalized lines with a server name and a whole-minute timestamp within ``lookback`` of the file time."""
    is_recent = is_within_lookback("time", "produced_at", lookback) & (
        F.unix_seconds("time") % 60 == 0
    )
    return normalize_lines(lines.where(is_recent)).where("servername IS NOT NULL")


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Return all parseable lines with their ``level`` and lowercase ``servername`` and ``unit_name``."""
    server, vios, lpar = (
        F.lower(TEXT.of(f"tags['{tag}']"))
        for tag in ("servername", "viosname", "lparname")
    )
    return lines.where("readable").select(
        "produced_at",
        *LINE_KEY,
        "measurement",
        F.when(vios.isNotNull(), "vios")
        .when(lpar.isNotNull(), "lpar")
        .otherwise("server")
        .alias("level"),
        server.alias("servername"),
        F.coalesce(vios, lpar, F.lit("")).alias("unit_name"),
        F.col("time").alias("sample_time"),
        # Fields come after tags, so they take precedence on duplicate keys.
        concat_arrays(F.map_entries("tags"), F.map_entries("fields")).alias("entries"),
    )


def build_unit_rows(normalized_lines: DataFrame) -> DataFrame:
    """Build one row per server, VIOS or LPAR and timestamp, with the latest value of each ``<measurement>_<key>``."""
    metrics = (
        normalized_lines.where(~F.col("measurement").isin(ADAPTER_MEASUREMENTS))
        .select(
            "*",
            F.col("level").alias("kind"),
            F.posexplode("entries").alias("entry_no", "entry"),
        )
        .withColumns(
            {
                "metric": F.concat_ws("_", "measurement", F.lower("entry.key")),
                "value": F.col("entry.value"),
            }
        )
    )
    return collect_metrics(
        metrics,
        ["kind", *UNIT_SAMPLE_KEY],
        order=["produced_at", *LINE_KEY, "entry_no"],
    )


def build_adapter_rows(normalized_lines: DataFrame) -> DataFrame:
    """Build one row per adapter line, with its tags and fields under lowercase keys."""
    metrics = (
        normalized_lines.where(F.col("measurement").isin(ADAPTER_MEASUREMENTS))
        .select(
            "*",
            F.col("measurement").alias("kind"),
            F.posexplode("entries").alias("entry_no", "entry"),
        )
        .withColumns({"metric": F.lower("entry.key"), "value": F.col("entry.value")})
        .where(~F.col("metric").isin("servername", "viosname", "lparname"))
    )
    return collect_metrics(
        metrics, ["kind", *UNIT_SAMPLE_KEY, *LINE_KEY], order=["entry_no"]
    )


@job
def hmc_wide_table_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    lookback: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Parse measurement lines and merge the recent ones into wide server, VIOS and LPAR tables.

    Files overlap in time and may be loaded in any order: each metric takes its value from the latest line. Unparseable
    lines are quarantined. Returns the stored rows with their metric count and main metrics.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines = parse_measurement_lines(Landing(spark, landing_dir).files("measurements"))
    recent_lines = filter_recent_lines(lines, lookback)
    with cached(lines):
        units = checkpointed(build_unit_rows(recent_lines))
        adapters = checkpointed(build_adapter_rows(recent_lines))
        warehouse.load(
            {
                **UNIT_TABLES.batches(warehouse, units),
                **ADAPTER_TABLES.batches(warehouse, adapters),
                REJECTED_LINES: lines.where("NOT readable").select(
                    "landed_at", *LINE_KEY, "file_name", "line_text"
                ),
            }
        )
    stored = {
        level: UNIT_TABLES.table(level)
        .read(warehouse)
        .select(*UNIT_SAMPLE_KEY, build_metric_map().alias("metrics"))
        for level in UNIT_TABLES.kinds
    }
    return union_with_tag(stored, "level").select(
        "level",
        *UNIT_SAMPLE_KEY,
        F.size("metrics").alias("cell_count"),
        TEXT.of("metrics[level || '_details_state']").alias("state"),
        DOUBLE.of("metrics[level || '_processor_utilizedprocunits']").alias(
            "utilized_proc_units"
        ),
        TEXT.of("metrics['server_sharedProcessorPool_poolname']").alias("pool_name"),
        BOOLEAN.of("metrics['lpar_processor_capped']").alias("capped"),
    )
