"""Load sources with dynamic metric names into wide tables and report their schema evolution."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import normalize_metric_name
from rackledger.jobs import job
from rackledger.operators.reshape import union_all
from rackledger.plans.facilities.network import INTERFACES, get_interface_items
from rackledger.plans.facilities.power_strips import PDU_TABLES, build_pdu_components
from rackledger.plans.power_systems.wide_tables import (
    ADAPTER_TABLES,
    UNIT_TABLES,
    build_adapter_rows,
    normalize_lines,
    build_unit_rows,
)
from rackledger.session import cached, checkpointed, run_concurrently
from rackledger.sinks.warehouse import Warehouse
from rackledger.sinks.wide_tables import WideTables, collect_metrics
from rackledger.sources.landing import Landing
from rackledger.sources.measurements import parse_measurement_lines

NETWORK_TABLES = WideTables(
    "network_wide", ["interface"], INTERFACES.keys, INTERFACES.time
)
# These hold all parseable measurement lines regardless of age; UNIT_TABLES and ADAPTER_TABLES load only recent ones.
UNIT_HISTORY = replace(UNIT_TABLES, name="hmc_history")
ADAPTER_HISTORY = replace(ADAPTER_TABLES, name="hmc_history")


def build_interface_metrics(polls: DataFrame) -> DataFrame:
    """Return one row per poll and network interface with all its metrics, including undeclared ones."""
    items = (
        get_interface_items(polls)
        .where("label IS NOT NULL")
        .withColumnRenamed("lastvalue", "value")
    )
    normalized = items.withColumns(
        {"kind": F.lit("interface"), "metric": normalize_metric_name("metric")}
    )
    return collect_metrics(normalized, ["kind", *INTERFACES.keys], order=["item_no"])


@job
def metric_table_schema_evolution(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append PDU, network interface and logical partition metrics to wide tables, adding a column per new metric.

    Existing files are never rewritten, so their rows read as null in columns added later. Returns one row per table
    and metric column with its type, the timestamps of its first and last values, and its non-null and null counts.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    polls = landing.table("monitor_polls")
    lines = normalize_lines(parse_measurement_lines(landing.files("measurements")))
    metrics_by_sink = {
        PDU_TABLES: build_pdu_components(polls),
        NETWORK_TABLES: build_interface_metrics(polls),
        UNIT_HISTORY: build_unit_rows(lines),
        ADAPTER_HISTORY: build_adapter_rows(lines),
    }

    def load_and_report(sink: WideTables) -> DataFrame:
        warehouse.load(sink.batches(warehouse, checkpointed(metrics_by_sink[sink])))
        return sink.column_report(warehouse)

    with cached(lines):
        return union_all(run_concurrently(spark, load_and_report, metrics_by_sink))
