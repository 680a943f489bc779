"""Power distribution unit (PDU) metrics parsed from monitoring polls."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.arrays import last_element, size_or_zero
from rackledger.functions.payload import DOUBLE, TEXT, with_pushdown_barrier
from rackledger.functions.text import normalize_metric_name
from rackledger.functions.times import DAY, to_microseconds, utc_date
from rackledger.jobs import DEFAULT_AS_OF, job
from rackledger.operators.latest import last_per_key
from rackledger.operators.ordering import with_row_number, with_preceding_max
from rackledger.operators.reshape import union_all
from rackledger.plans.facilities.monitoring import (
    MONITOR_POLL_KEY,
    explode_monitor_items,
)
from rackledger.session import checkpointed
from rackledger.sinks.warehouse import Warehouse
from rackledger.sinks.wide_tables import WideTables, collect_metrics, build_metric_map
from rackledger.sources.landing import Landing

PDU_COLUMNS = ["pdu_name", "location", "rack_id", "pdu_index"]

# Exact item names that the reports depend on.
MODEL_ITEM = "Device Model"
POWER_ITEMS = ("Input Power Watts", "Input Power (Watts)")
ENERGY_METER_ITEM = "Input Total Energy"
BREAKER_LOAD_ITEM = "Group (Breaker) %s Current Percent Load"

# For each kind of numbered component: (item name regex, component replacement template, label replacement template).
COMPONENT_ITEM_PATTERNS = {
    "breaker": (r"Group \(Breaker\)\s+([\d.]+)\s+(.*)", "$1", "$2"),
    "phase": (r"Input Phase\s+([\d.]+)\s+(.*)", "$1", "$2"),
    "outlet": (r"Outlet:?\s*(?:OUTLET)?\s*(\d+)\s*(.*)", "OUTLET$1", "$2"),
    "sensor": (
        r"(Temperature|Humidity|Door|Dry|Rope|Spot)\s*(?:Probe)?\s*([\d.]+)\s+(.*)",
        "$1_$2",
        "$3",
    ),
    "hid": (r"HID\s+([\d.]+)\s+(.*)", "$1", "$2"),
}

PDU_TABLES = WideTables(
    "pdu",
    kinds=[*COMPONENT_ITEM_PATTERNS, "inventory", "input", "powershare", "global"],
    keys=[*MONITOR_POLL_KEY, "component"],
    time="collection_timestamp",
    details=PDU_COLUMNS,
    text_kinds=["inventory"],
)


def _classify_item(name: Column) -> Column:
    """Return a struct of the item's ``kind``, ``component`` and ``label`` from the first rule that matches its name."""

    def build_item_struct(
        kind: str, label: Column, component: Column | None = None
    ) -> Column:
        component = F.lit("") if component is None else component
        return F.struct(
            F.lit(kind).alias("kind"),
            component.alias("component"),
            label.alias("label"),
        )

    rules = []
    for kind, (
        pattern,
        component_template,
        label_template,
    ) in COMPONENT_ITEM_PATTERNS.items():
        full_pattern = rf"^{pattern}(?s:.*)"
        parsed_fields = (
            F.regexp_replace(name, full_pattern, template)
            for template in (label_template, component_template)
        )
        rules.append(
            F.when(name.rlike(full_pattern), build_item_struct(kind, *parsed_fields))
        )
    return F.coalesce(
        *rules,
        F.when(
            normalize_metric_name(name).rlike(
                "^(device_model|system_name)$|_(version|count)$"
            ),
            build_item_struct("inventory", name),
        ),
        F.when(
            name.ilike("input%"),
            build_item_struct("input", F.replace(name, F.lit("Input "))),
        ),
        F.when(
            name.ilike("%powershare%"),
            build_item_struct("powershare", F.replace(name, F.lit("Powershare "))),
        ),
        build_item_struct("global", name),
    )


def get_pdu_polls(polls: DataFrame) -> DataFrame:
    """Filter to PDU polls and add the ``PDU_COLUMNS``.

    ``pdu_name`` is the reported system name, falling back to ``host_name``. It is parsed as
    ``<location>-<rack>-<index>``; for any other format, the full name is the index and location and rack are null.
    """
    system_name_items = F.filter(
        "host_items",
        lambda item: item["name"].ilike("%system name%") & (item.lastvalue != ""),
    )
    name_parts = F.split("pdu_name", "-", 3)
    location, rack_id, index = (
        F.when(F.size(name_parts) == 3, name_parts[position]) for position in range(3)
    )
    return (
        polls.where("group_name = 'pdu'")
        .withColumn(
            "pdu_name",
            F.coalesce(last_element(system_name_items).lastvalue, "host_name"),
        )
        .withColumns(
            {
                "location": location,
                "rack_id": rack_id,
                "pdu_index": F.coalesce(index, "pdu_name"),
            }
        )
    )


def last_item_value(*names: str | Column) -> Column:
    """Return the value of the poll's last item whose name exactly matches one of ``names``."""
    return last_element(
        F.filter("host_items", lambda item: item["name"].isin(*names))
    ).lastvalue


def build_pdu_components(polls: DataFrame) -> DataFrame:
    """Return one row per PDU poll, item ``kind`` and ``component``, collecting the last value of each metric."""
    metrics = (
        explode_monitor_items(get_pdu_polls(polls), *PDU_COLUMNS)
        .where("name != ''")
        .select(
            "*", with_pushdown_barrier(_classify_item(F.col("name"))).alias("meaning")
        )
        .select("*", "meaning.*")
        .withColumns(
            {"metric": normalize_metric_name("label"), "value": F.col("lastvalue")}
        )
    )
    return collect_metrics(
        metrics,
        [*MONITOR_POLL_KEY, "kind", "component", *PDU_COLUMNS],
        order=["item_no"],
    )


def compute_pdu_loads(polls: DataFrame) -> DataFrame:
    """Compute the mean input power and peak breaker load of each PDU that has a location, a model and breakers.

    The mean is weighted by the number of breakers in each poll.
    """
    breaker_indexes = F.transform(
        "host_items.name",
        lambda name: F.regexp_extract(name, r"^Group \(Breaker\) ([\d.]+) ", 1),
    )
    breaker_loads = F.transform(
        "indexes",
        lambda index: last_item_value(F.format_string(BREAKER_LOAD_ITEM, index)),
    )
    polls = (
        get_pdu_polls(polls)
        .withColumn(
            "indexes",
            F.array_compact(F.array_remove(F.array_distinct(breaker_indexes), "")),
        )
        .withColumns(
            {
                "model": last_item_value(MODEL_ITEM),
                "power": last_item_value(*POWER_ITEMS),
                "loads": breaker_loads,
            }
        )
        .select(
            *MONITOR_POLL_KEY,
            "location",
            "pdu_name",
            TEXT.of("model").alias("device_model"),
            DOUBLE.of("power").alias("watts"),
            F.expr(f"array_max(transform(loads, text -> {DOUBLE.sql('text')}))").alias(
                "breaker_load"
            ),
            size_or_zero("indexes").alias("breakers"),
        )
        .dropDuplicates(MONITOR_POLL_KEY)
    )
    weight = F.when(F.col("watts").isNotNull(), F.col("breakers"))
    return (
        polls.where(
            "location IS NOT NULL AND device_model IS NOT NULL AND breakers > 0"
        )
        .groupBy("location", "device_model", "pdu_name")
        .agg(
            (F.sum(F.col("watts") * weight) / F.sum(weight)).alias("avg_watts"),
            F.max("breaker_load").alias("max_breaker_load"),
        )
    )


def prorate_energy_by_day(readings: DataFrame) -> DataFrame:
    """Split each interval between consecutive ``meter`` readings into ``seconds`` and ``watt_hours`` per UTC day.

    Consumption is assumed to be uniform within an interval. Intervals in which the meter decreased are excluded.
    """
    valid_readings = readings.where("meter IS NOT NULL").select(
        *MONITOR_POLL_KEY,
        F.struct(F.unix_micros("collection_timestamp").alias("time"), "meter").alias(
            "now"
        ),
    )
    start = F.col("before.time")
    end = F.col("now.time")
    micros_per_day = to_microseconds(DAY)
    day_start = F.explode(
        F.sequence(
            start - F.pmod(start, F.lit(micros_per_day)), end - 1, F.lit(micros_per_day)
        )
    )
    overlap_micros = F.least(end, F.col("day_start") + micros_per_day) - F.greatest(
        start, "day_start"
    )
    return (
        with_preceding_max(
            valid_readings, ["hostid"], ["collection_timestamp"], "now", "before"
        )
        .where("now.meter >= before.meter")
        .withColumn("day_start", day_start)
        .select(
            "hostid",
            utc_date(F.timestamp_micros("day_start")).alias("usage_date"),
            (overlap_micros / 1_000_000).alias("seconds"),
            (
                F.expr("now.meter - before.meter") * (overlap_micros / (end - start))
            ).alias("watt_hours"),
        )
    )


@job
def pdu_metrics_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify PDU items by component and load them into one wide table per section.

    Returns the loaded metrics in long format, one row per raw value.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    components = checkpointed(
        build_pdu_components(Landing(spark, landing_dir).table("monitor_polls"))
    )
    warehouse.load(PDU_TABLES.batches(warehouse, components))
    exploded_metrics = F.explode(build_metric_map()).alias("metric", "value")
    return components.select(
        *MONITOR_POLL_KEY,
        F.col("kind").alias("section"),
        "component",
        exploded_metrics,
        *PDU_COLUMNS,
    ).drop("pdu_index")


@job
def pdu_load_ranking(
    spark: SparkSession,
    landing_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Rank PDUs by mean power within each location and model, and report their peak breaker load.

    PDUs without a valid power reading rank first.
    """
    polls = (
        Landing(spark, landing_dir)
        .table("monitor_polls")
        .where(F.col("collection_timestamp") >= as_of - lookback)
    )
    order_by = [F.desc_nulls_first("avg_watts"), "pdu_name"]
    ranked = with_row_number(
        compute_pdu_loads(polls),
        order_by,
        "rank_no",
        groups=["location", "device_model"],
    )
    return ranked.withColumn("rank_no", F.col("rank_no").cast("int"))


@job
def pdu_energy_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute energy consumption per PDU and UTC day from cumulative meter readings, using each PDU's latest name."""
    polls = get_pdu_polls(
        Landing(spark, landing_dir).table("monitor_polls")
    ).withColumn("meter", last_item_value(ENERGY_METER_ITEM))
    readings = polls.select(
        *MONITOR_POLL_KEY, *PDU_COLUMNS, DOUBLE.of("meter").alias("meter")
    )
    readings = checkpointed(readings.dropDuplicates(MONITOR_POLL_KEY))
    poll_dates = readings.select(
        *MONITOR_POLL_KEY, utc_date("collection_timestamp").alias("usage_date")
    )
    daily_usage = (
        union_all([poll_dates, prorate_energy_by_day(readings)])
        .groupBy("hostid", "usage_date")
        .agg(
            F.count("collection_timestamp").alias("polls"),
            F.zeroifnull(F.sum("seconds")).alias("metered_seconds"),
            (F.sum("watt_hours") / 1000).alias("energy_kwh"),
            (F.sum("watt_hours") * 3600 / F.sum("seconds")).alias("avg_watts"),
        )
    )
    latest_names = last_per_key(readings, ["hostid"], ["collection_timestamp"]).select(
        "hostid", *PDU_COLUMNS
    )
    return daily_usage.join(latest_names, "hostid").select(
        *daily_usage.columns[:2], *PDU_COLUMNS, *daily_usage.columns[2:]
    )
