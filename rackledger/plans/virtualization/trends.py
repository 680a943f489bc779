"""Long-term trend analysis: daily percentiles, datastore forecasts and CPU anomalies."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.functions.times import DAY, to_microseconds, utc_date
from rackledger.functions.units import GB, positive_or_null
from rackledger.jobs import DEFAULT_AS_OF, job
from rackledger.operators.lookup import broadcast_if_small
from rackledger.plans.virtualization.counters import (
    CPU_USAGE,
    AGGREGATE_INSTANCE,
    CounterSeries,
)
from rackledger.sinks.tables import SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

VM = ["vcenter_uuid", "vm_moid"]
DATASTORE_KEY = ["vcenter_uuid", "datastore_moid"]

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Limits the rank error of a percentile to 0.1% of the sample count.
PERCENTILE_ACCURACY = 1000

CPU_BASELINES = SnapshotTable("vm_cpu_baselines", replace_by=VM)


def get_scaled_samples(series: CounterSeries) -> DataFrame:
    """Return the samples of counters with a known divisor, with ``value`` scaled to the counter's natural unit."""
    return (
        series.samples()
        .where("divisor IS NOT NULL")
        .withColumn("value", F.col("value") / F.col("divisor"))
    )


def daily_percentiles(samples: DataFrame) -> DataFrame:
    """Compute statistics per vCenter, entity type, counter and UTC day.

    Percentiles and the entity count use mergeable sketches, whose size is bounded regardless of group size.
    """
    group_keys = ["vcenter_uuid", "entity_type", "counter_name", "usage_date"]
    return (
        samples.withColumn("usage_date", utc_date("collection_timestamp"))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("sample_count"),
            F.avg("value").alias("value_avg"),
            F.min("value").alias("value_min"),
            F.max("value").alias("value_max"),
            F.percentile_approx(
                "value", list(QUANTILES.values()), PERCENTILE_ACCURACY
            ).alias("quantiles"),
            F.hll_sketch_agg("entity_moid").alias("entities"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .withColumn("approx_entities", F.hll_sketch_estimate("entities"))
        .drop("quantiles", "entities")
    )


def compute_datastore_usage(host_polls: DataFrame) -> DataFrame:
    """Compute used and free bytes per datastore and poll from the maximum values reported across its hosts."""
    return (
        host_polls.select(
            "vcenter_uuid",
            F.unix_micros("collection_timestamp").alias("at"),
            F.inline("datastores"),
        )
        .where("moid IS NOT NULL AND capacity > 0 AND free_space IS NOT NULL")
        .groupBy("vcenter_uuid", F.col("moid").alias("datastore_moid"), "at")
        .agg(
            (F.max("capacity") - F.max("free_space")).alias("used"),
            F.max("free_space").alias("free"),
        )
    )


def forecast_datastore_usage(usage_df: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast usage by least-squares linear regression for each datastore with at least two data points."""
    latest_df = usage_df.groupBy(DATASTORE_KEY).agg(
        F.max("at").alias("newest_at"),
        F.max_by("used", "at").alias("newest_used"),
        F.max_by("free", "at").alias("newest_free"),
    )
    # Using the latest point as the origin keeps values small and gives a constant series a slope of exactly 0.
    offset_days = (F.col("at") - F.col("newest_at")) / to_microseconds(DAY)
    change_gb = (F.col("used") - F.col("newest_used")) / GB
    regression_df = (
        usage_df.join(broadcast_if_small(latest_df), DATASTORE_KEY)
        .groupBy(DATASTORE_KEY)
        .agg(
            F.count("*").alias("point_count"),
            (F.max("newest_used") / GB).alias("used_gb"),
            (F.max("newest_free") / GB).alias("free_gb"),
            F.regr_slope(change_gb, offset_days).alias("growth_gb_per_day"),
            F.regr_intercept(change_gb, offset_days).alias("offset_gb"),
        )
    )
    growth_rate = F.col("growth_gb_per_day")
    forecast_columns = {
        "forecast_used_gb": F.col("used_gb")
        + F.col("offset_gb")
        + growth_rate * horizon_days,
        "days_to_full": F.col("free_gb") / positive_or_null(growth_rate),
    }
    return (
        regression_df.where("point_count >= 2")
        .withColumns(forecast_columns)
        .drop("offset_gb")
    )


def compute_baselines(samples: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each VM's samples, excluding VMs with zero variance."""
    return (
        samples.groupBy(VM)
        .agg(
            F.count("*").alias("training_samples"),
            F.avg("value").alias("baseline_mean"),
            F.stddev_samp("value").alias("baseline_stddev"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .where("varies")
        .drop("varies")
    )


def score_samples(
    samples: DataFrame, baselines_df: DataFrame, deviations: float
) -> DataFrame:
    """For each VM with a baseline, count the samples more than ``deviations`` standard deviations from its mean."""
    is_anomaly = (
        F.abs(F.col("value") - F.col("baseline_mean"))
        > F.col("baseline_stddev") * deviations
    )
    return (
        samples.join(baselines_df, VM)
        .groupBy(baselines_df.columns)
        .agg(
            F.count("*").alias("scored_samples"),
            F.count_if(is_anomaly).alias("anomaly_count"),
            F.min(F.when(is_anomaly, F.col("collection_timestamp"))).alias(
                "first_anomaly_poll"
            ),
            F.max("value").alias("peak_percent"),
        )
    )


@job
def perf_daily_percentiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate raw samples into daily statistics and approximate percentiles per vCenter and counter."""
    return daily_percentiles(
        get_scaled_samples(
            CounterSeries.landed(Landing(spark, landing_dir)).by_counter()
        )
    )


@job
def datastore_fill_forecast(
    spark: SparkSession, landing_dir: str, *, horizon_days: int = 30
) -> DataFrame:
    """Fit each datastore's growth trend and estimate the days until it is full."""
    return forecast_datastore_usage(
        compute_datastore_usage(Landing(spark, landing_dir).table("host_polls")),
        horizon_days,
    )


@job
def vm_cpu_anomalies(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    score_from: datetime = DEFAULT_AS_OF - timedelta(hours=1),
    deviations: float = 3.0,
    train: bool = True,
) -> DataFrame:
    """Train a CPU baseline per VM on the polls before ``score_from`` and flag anomalous samples from then on.

    Baselines are persisted, and a VM's baseline is replaced only when the landing area has training polls for it again.
    With ``train`` disabled, the stored baselines are used unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cpu_series = (
        CounterSeries.landed(Landing(spark, landing_dir))
        .of("vm", CPU_USAGE)
        .where(F.col("instance") == AGGREGATE_INSTANCE)
    )
    # A negative value is a sentinel for a reading that the host could not collect.
    samples = (
        get_scaled_samples(cpu_series)
        .where("value >= 0")
        .withColumnRenamed("entity_moid", "vm_moid")
    )
    in_scoring_window = F.col("collection_timestamp") >= score_from
    if train:
        baselines_df = warehouse.write(
            CPU_BASELINES, compute_baselines(samples.where(~in_scoring_window))
        )
    else:
        baselines_df = CPU_BASELINES.read(warehouse)
    return score_samples(samples.where(in_scoring_window), baselines_df, deviations)
