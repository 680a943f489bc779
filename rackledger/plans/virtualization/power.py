"""Power draw and energy cost of hosts and datacenters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.text import fill_null
from rackledger.functions.times import utc_date
from rackledger.functions.units import (
    JOULES_PER_KWH,
    MHZ_PER_GHZ,
    to_exact_numeric,
    positive_or_null,
    percent_band,
)
from rackledger.jobs import job
from rackledger.plans.virtualization.counters import (
    ENERGY,
    POWER,
    POWER_CAP,
    CounterSeries,
    busiest,
    max_instance_mean_fraction,
    pivot_by_entity,
)
from rackledger.plans.virtualization.names import with_names
from rackledger.plans.virtualization.polls import HOST_POLL_KEY, flatten_host_polls
from rackledger.sources.landing import Landing

DEFAULT_PRICE_PER_KWH = 0.12

# Lower bound of each status, as a percentage of the power cap and of the mean draw, respectively.
POWER_CAP_THRESHOLDS = {95: "CRITICAL_NEAR_CAP", 85: "WARNING_HIGH_CAP"}
POWER_VARIATION_THRESHOLDS = {25: "VARIABLE", 10: "MODERATE"}


def extract_power_readings(series: CounterSeries) -> DataFrame:
    """Return one row per host and poll that has power samples. Energy is taken from the poll's last sample."""
    stats = (
        series.of("host")
        .where_counter(F.col("counter_group") == "power")
        .instance_stats()
    )
    agg_exprs = {
        "avg_watts": busiest(POWER, "avg"),
        "min_watts": busiest(POWER, "min"),
        "max_watts": busiest(POWER, "max"),
        "cap_watts": busiest(POWER_CAP, "avg"),
        "joules": busiest(ENERGY, "last"),
        "draw": max_instance_mean_fraction(POWER),
        "cap": max_instance_mean_fraction(POWER_CAP),
    }
    return pivot_by_entity(stats, "host", agg_exprs)


def compute_host_power(
    readings: DataFrame, hosts: DataFrame, price_per_kwh: float
) -> DataFrame:
    """Join power readings to flattened host rows and add cost, efficiency and status columns.

    The minimum draw in a poll is treated as idle power.
    """
    watts = F.col("avg_watts")
    draw = F.col("draw")
    cap = F.col("cap")
    energy_kwh = F.col("joules") / JOULES_PER_KWH
    cap_status = percent_band(
        to_exact_numeric(draw.total) * cap.samples,
        to_exact_numeric(cap.total) * draw.samples,
        POWER_CAP_THRESHOLDS,
    )
    consumption_status = (
        F.when(watts.isNull(), "NO_DATA")
        .when(watts > 500, "HIGH_CONSUMPTION")
        .when(watts > 300, "MEDIUM_CONSUMPTION")
        .when(watts > 0, "NORMAL_CONSUMPTION")
        .otherwise("UNKNOWN")
    )
    variation_status = percent_band(
        to_exact_numeric(F.col("max_watts") - F.col("min_watts")) * draw.samples,
        draw.total,
        POWER_VARIATION_THRESHOLDS,
    )
    idle_watts = F.when(F.col("power_state") == "poweredOn", F.col("min_watts"))
    derived_cols = {
        "energy_kwh": energy_kwh,
        "cost": positive_or_null(energy_kwh) * price_per_kwh,
        "cap_percent": 100 * watts / positive_or_null("cap_watts"),
        "watts_per_ghz": positive_or_null(watts)
        / (positive_or_null("cpu_capacity_mhz") / MHZ_PER_GHZ),
        "watts_per_used_ghz": positive_or_null(watts)
        / (positive_or_null("cpu_usage_mhz") / MHZ_PER_GHZ),
        "idle_watts": idle_watts,
        "active_watts": watts - idle_watts,
        "power_status": F.coalesce(cap_status, consumption_status),
        "stability": F.when(watts > 0, fill_null(variation_status, "STABLE")).otherwise(
            "UNKNOWN"
        ),
    }
    return (
        readings.join(hosts, HOST_POLL_KEY, "left")
        .withColumns(derived_cols)
        .drop("draw", "cap")
    )


def compute_daily_energy(
    readings: DataFrame, hosts: DataFrame, price_per_kwh: float
) -> DataFrame:
    """Aggregate energy, cost and peak concurrent draw per datacenter and UTC day. Missed polls are not imputed."""
    daily_keys = ["vcenter_uuid", "datacenter_moid", "usage_date"]
    enriched_df = (
        readings.where("joules IS NOT NULL OR avg_watts IS NOT NULL")
        .join(hosts.where("datacenter_moid IS NOT NULL"), HOST_POLL_KEY)
        .withColumn("usage_date", utc_date("collection_timestamp"))
    )
    # Grouping sets produce per-poll rows (for the totals and peak) and per-host rows (for the host count) in one pass.
    poll_keys = [*daily_keys, "collection_timestamp"]
    host_keys = [*daily_keys, "host_moid"]
    subtotals = enriched_df.groupingSets(
        [poll_keys, host_keys], *poll_keys, "host_moid"
    ).agg(F.sum("joules").alias("joules"), F.sum("avg_watts").alias("watts"))
    is_poll_row = F.col("collection_timestamp").isNotNull()
    energy_kwh = F.sum(F.when(is_poll_row, F.col("joules"))) / JOULES_PER_KWH
    return subtotals.groupBy(daily_keys).agg(
        F.count("host_moid").alias("host_count"),
        F.count("collection_timestamp").alias("poll_count"),
        energy_kwh.alias("energy_kwh"),
        (energy_kwh * price_per_kwh).alias("cost"),
        F.max(F.when(is_poll_row, F.col("watts"))).alias("peak_watts"),
    )


@job
def host_power_profile(
    spark: SparkSession,
    landing_dir: str,
    *,
    price_per_kwh: float = DEFAULT_PRICE_PER_KWH
) -> DataFrame:
    """Report power draw, energy cost, power cap utilization and stability per host and poll."""
    landing = Landing(spark, landing_dir)
    readings = extract_power_readings(CounterSeries.landed(landing))
    return compute_host_power(
        readings, flatten_host_polls(landing.table("host_polls")), price_per_kwh
    ).select(
        *HOST_POLL_KEY,
        "avg_watts",
        "min_watts",
        "max_watts",
        "energy_kwh",
        "cost",
        "cap_percent",
        "watts_per_ghz",
        "active_watts",
        "power_status",
        "stability",
    )


@job
def datacenter_energy_cost(
    spark: SparkSession,
    landing_dir: str,
    *,
    price_per_kwh: float = DEFAULT_PRICE_PER_KWH
) -> DataFrame:
    """Report total host energy, cost and peak draw per datacenter and day."""
    landing = Landing(spark, landing_dir)
    readings = extract_power_readings(CounterSeries.landed(landing))
    daily_energy = compute_daily_energy(
        readings, flatten_host_polls(landing.table("host_polls")), price_per_kwh
    )
    return with_names(
        daily_energy, landing.table("inventory_scans"), "datacenter"
    ).select(
        "vcenter_uuid",
        "datacenter_moid",
        "usage_date",
        "datacenter_name",
        "host_count",
        "poll_count",
        "energy_kwh",
        "cost",
        "peak_watts",
    )
